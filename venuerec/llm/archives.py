"""WARC archives of web pages and their merged capture index.

``write_archives`` stores every page as a WARC/1.1 record; a payload that occurs
again is stored once, and its later captures are revisit records.
``read_archives`` parses such files, checks payloads against their digests and
returns one sorted run of captures per file.  ``merge_runs`` turns the runs into
one index in the order of URL key and time: captures are dealt out by key range,
and each task merges its share of every run with a loser tree.
"""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator
from math import ceil
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuerec.llm.scratch import Scratch

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORDS_PER_FILE = 5_000
CAPTURES_PER_TASK = 20_000
CAPTURED_AT = "1970-01-01T00:00:00Z"  # for pages without a capture time

CAPTURE_SCHEMA = ("url_key string, captured_at string, capture_id bigint, url string, payload_bytes bigint, "
                  "payload_digest string, record_type string, refers_to bigint, archive string, place int")
CAPTURE_ORDER = ("url_key", "captured_at", "capture_id")


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a string's UTF-8 bytes in upper-case base32."""
    digest = F.sha1(payload)
    characters = []
    for at in range(1, 41, 5):  # five hexadecimal digits are four base32 digits
        bits = F.conv(digest.substr(at, 5), 16, 10).cast("int")
        characters += [F.lit(BASE32).substr(F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1))
                       for shift in (15, 10, 5, 0)]
    return F.concat(*characters)


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", time_column: str | None = None, least_revisit_bytes: int = 0) -> None:
    """Write one record per row into gzip-compressed WARC files in a new folder.

    Of rows with equal payloads of at least ``least_revisit_bytes`` bytes, the one
    with the smallest id is a response record and the others are revisits of it;
    smaller payloads are always responses.  A revisit keeps the HTTP header, so
    the payload's length stays known.  A null payload is empty, a null URL leaves
    the target header out, and rows that repeat an id repeat its record.
    """
    payload = F.coalesce(F.col(payload_column), F.lit(""))
    time = F.date_format(time_column, "yyyy-MM-dd'T'HH:mm:ss'Z'") if time_column else F.lit(CAPTURED_AT)
    rows = pages.select(F.col(id_column).cast("bigint").alias("id"), F.col(url_column).alias("url"),
                        F.coalesce(time, F.lit(CAPTURED_AT)).alias("time"), payload.alias("payload"),
                        F.octet_length(payload).alias("bytes"), payload_digest(payload).alias("digest"))
    shared = (rows.where(F.col("bytes") >= least_revisit_bytes).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    again = (F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
             & (F.col("bytes") >= least_revisit_bytes))

    line = "\r\n"
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{line}Content-Type: text/html; charset=utf-8{line}Content-Length: "),
                    F.col("bytes"), F.lit(line * 2))
    block = F.concat("http", F.when(F.col("again"), "").otherwise(F.col("payload")))
    one_line = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit(f"WARC/1.1{line}WARC-Type: "), F.when(F.col("again"), "revisit").otherwise("response"),
        F.lit(f"{line}WARC-Record-ID: <urn:capture:"), F.coalesce(F.col("id").cast("string"), F.lit("")),
        F.lit(f">{line}WARC-Date: "), "time",
        F.coalesce(F.concat(F.lit(f"{line}WARC-Target-URI: "), one_line), F.lit("")),
        F.lit(f"{line}WARC-Payload-Digest: sha1:"), "digest",
        F.when(F.col("again"), F.concat(
            F.lit(f"{line}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            F.lit(f"{line}WARC-Refers-To: <urn:capture:"), F.col("first"), F.lit(">"))).otherwise(""),
        F.lit(f"{line}Content-Type: application/http; msgtype=response{line}Content-Length: "),
        F.octet_length("block"), F.lit(line * 2), "block")
    # A record ends with two line ends, which is just what the text writer puts after each row.
    (rows.join(shared, "digest", "left").withColumn("again", again).withColumn("http", http)
     .withColumn("block", block).select(record.alias("value"))
     .write.option("lineSep", line * 2).option("maxRecordsPerFile", RECORDS_PER_FILE)
     .option("compression", "gzip").text(path))


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels from the top domain down, then path and query; '' for null."""
    if url is None:
        return ""
    try:
        parts = urlsplit(url.strip())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url.strip().lower()
    labels = host.removeprefix("www.").split(".")
    port = f":{port}" if port and (parts.scheme, port) not in (("http", 80), ("https", 443)) else ""
    return f"{','.join(reversed(labels))}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of a WARC stream, read by the stated lengths."""
    while version := stream.readline():
        if not version.strip():
            continue
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
            name, _, value = line.decode("utf-8", "replace").rstrip("\r\n").partition(":")
            headers[name.lower()] = value[1:]
        block = stream.read(int(headers["content-length"]))
        if len(block) < int(headers["content-length"]):
            raise ValueError("the archive ends within a record")
        yield headers, block


class _Inflated(io.RawIOBase):
    """Reads gzip data of one or many members piece by piece."""

    def __init__(self, data: bytes):
        self.rest, self.member = data, zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while self.rest:
            piece = self.member.decompress(self.rest, len(buffer))
            self.rest = self.member.unconsumed_tail
            if self.member.eof:
                self.rest, self.member = self.member.unused_data, zlib.decompressobj(31)
            if piece:
                buffer[:len(piece)] = piece
                return len(piece)
        piece = self.member.decompress(b"", len(buffer))
        buffer[:len(piece)] = piece
        return len(piece)


def _number(urn: str | None) -> int | None:
    digits = (urn or "").strip("<>").rpartition(":")[2]
    return int(digits) if digits.lstrip("-").isdigit() else None


def parse_archive(name: str, data: bytes) -> pd.DataFrame:
    """One sorted run: the captures of an archive in index order."""
    captures = []
    stream = _Inflated(data) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)
    for headers, block in _records(io.BufferedReader(stream)):
        if headers.get("warc-type") not in ("response", "revisit"):
            continue
        http, _, payload = block.partition(b"\r\n\r\n")
        digest, size = headers["warc-payload-digest"].removeprefix("sha1:"), len(payload)
        if headers["warc-type"] == "revisit":
            size = next(int(x[15:]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
        elif base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"a payload in {name} does not match its digest")
        url = headers.get("warc-target-uri")
        captures.append((url_key(url), headers["warc-date"], _number(headers["warc-record-id"]), url, size, digest,
                         headers["warc-type"], _number(headers.get("warc-refers-to")), name))
    captures.sort(key=_order)
    return pd.DataFrame([(*c, i) for i, c in enumerate(captures)],
                        columns=[f.split()[0] for f in CAPTURE_SCHEMA.split(", ")]
                        ).astype({"capture_id": "Int64", "refers_to": "Int64"})


def _order(capture: tuple) -> tuple:
    """URL key, time and id, a missing id first."""
    return capture[0], capture[1], -(1 << 63) if pd.isna(capture[2]) else capture[2]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Captures of every archive in a folder, as sorted runs: ``archive`` names the run, ``place`` its order."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, data in zip(batch["name"], batch["content"]):
                yield parse_archive(name, data)

    files = spark.read.format("binaryFile").load(path)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("name"), "content").mapInPandas(parse, CAPTURE_SCHEMA)


def merge_sorted(runs: list[list[tuple]], order=_order) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each row costs one comparison per level."""
    runs = [run for run in runs if run]
    width = max(1, len(runs))
    heads, rows = [iter(run) for run in runs], [None] * width
    done = (1,)

    def advance(run: int) -> tuple:
        rows[run] = next(heads[run], None) if run < len(heads) else None
        return done if rows[run] is None else (0, order(rows[run]), run)

    # Leaves stand at width..2*width-1; an inner node keeps the loser of its two sides.
    winners = [done] * width + [advance(run) for run in range(width)]
    losers = [done] * width
    for node in range(width - 1, 0, -1):
        winners[node], losers[node] = sorted((winners[2 * node], winners[2 * node + 1]))
    best = winners[1]
    while best != done:
        run = best[2]
        yield rows[run]
        best, node = advance(run), (run + width) // 2
        while node:
            if losers[node] < best:
                losers[node], best = best, losers[node]
            node //= 2


def merge_runs(captures: DataFrame) -> DataFrame:
    """The captures in one global order of URL key, time and id.

    Ordered by (``index_part``, ``index_row``).  Key ranges hold about
    CAPTURES_PER_TASK captures each; as the id is part of the key, a URL with very
    many captures spans several ranges.
    """
    parts = max(1, ceil(captures.count() / CAPTURES_PER_TASK))

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches) or [pd.DataFrame()])
        if rows.empty:
            return
        runs = [list(run.itertuples(index=False, name=None)) for _, run in rows.groupby("archive", sort=False)]
        part = rows["index_part"].iloc[0]
        merged = pd.DataFrame(list(merge_sorted(runs)), columns=rows.columns).assign(index_part=part)
        merged["index_row"] = range(len(merged))
        yield merged.astype({"capture_id": "Int64", "refers_to": "Int64"})

    dealt = (captures.repartitionByRange(parts, *CAPTURE_ORDER).withColumn("index_part", F.spark_partition_id())
             .sortWithinPartitions("archive", "place"))
    return dealt.mapInPandas(merge, f"{CAPTURE_SCHEMA}, index_part int, index_row int")


def archive_and_index(pages: DataFrame, path: str, **columns) -> DataFrame:
    """Write the pages to archives under ``path``, read these back and return their merged index."""
    write_archives(pages, path, **columns)
    spark = pages.sparkSession
    return merge_runs(Scratch(spark, "capture-runs").write(read_archives(spark, path)))
