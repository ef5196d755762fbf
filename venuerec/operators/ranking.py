"""Ranking operators: per-group top-k, global top-k and dense row numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuerec.session import new_run_dir


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column],
                    k, rank_col: str | None = None) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order_cols`` order.

    ``k`` may be an int or a column (a per-row limit, such as a search's own k);
    ``k <= 0`` keeps nothing.  With a constant ``k`` Spark plans a
    ``WindowGroupLimit`` that trims each group before the shuffle, so a hot
    group never ships more than ``k`` rows per map task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    name = rank_col or "_rank"
    limit = F.lit(k) if isinstance(k, int) else k
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= limit)
    if rank_col is None:
        ranked = ranked.drop(name)
    return ranked


def top_k(df: DataFrame, order_cols: list[Column], k: int) -> DataFrame:
    """Global top ``k`` (Spark plans ``TakeOrderedAndProject``); ``k <= 0`` gives none."""
    if k <= 0:
        return df.limit(0)
    return df.orderBy(*order_cols).limit(k)


def dense_row_ids(df: DataFrame, order_cols: list[Column], id_col: str = "id",
                  partitions: int | None = None) -> DataFrame:
    """Number rows 1..N without gaps in a total order, independent of partitioning.

    The rows are range-partitioned on the order, sorted inside each partition
    and written once as Parquet under the session's checkpoint folder, so the
    split is fixed even if tasks are retried and the input is computed only
    once.  Each written file holds one consecutive range; files are ordered by
    their part number (then name), and a row's id is the row count of the files before
    its own plus its ``_metadata.row_index`` inside the file.  Only one small
    row per file is combined in one place.  ``order_cols`` must be a total
    order for the ids to be reproducible.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = new_run_dir(spark, "numbered")
    (df.repartitionByRange(n, *order_cols)
     .sortWithinPartitions(*order_cols)
     .write.mode("errorifexists").parquet(out))
    written = spark.read.parquet(out)
    data_cols = written.columns
    rows = written.select(*data_cols,
                          F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).cast("long").alias("_part"),
                          F.col("_metadata.file_name").alias("_file"),
                          F.col("_metadata.row_index").alias("_row"))
    counts = rows.groupBy("_part", "_file").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part", "_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = rows.join(F.broadcast(offsets), ["_part", "_file"]).withColumn(
        id_col, (F.col("_offset") + F.col("_row") + 1).cast("long"))
    return numbered.select(id_col, *[c for c in data_cols if c != id_col])
