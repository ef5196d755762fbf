"""Scores of users for businesses, computed as products of matrix blocks.

A score sums C(a,b) * s(u,b) over the businesses b a user rated.  There are far
more such products, and far more scores, than reviews, so they are neither
shuffled nor joined row by row.  The (user, business) table of each place is cut
into blocks instead.  Spark sends each block the ratings of its users and the
co-occurrence edges of its businesses, and one task multiplies them with numpy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuerec.session import materialize

PAIRS_PER_TASK = 32_000_000
# (users, businesses) of a block: when a few scores per user are kept, and when all are.
TOP_BLOCK = (262_144, 8_192)
FULL_BLOCK = (32_768, 128)
# Scores held, and products made, at a time within a block.
SCORES_AT_ONCE = 2_000_000
PRODUCTS_AT_ONCE = 2_000_000


def _layout(users: DataFrame, items: DataFrame, place: list[str], size: tuple[int, int]) -> tuple[DataFrame, int]:
    """One row per place with the number of its blocks and of those before it, and the number of tasks."""
    places = (users.groupBy(*place).agg(F.count(F.lit(1)).alias("users"))
              .join(items.groupBy(*place).agg(F.count(F.lit(1)).alias("items")), place)
              .select(*place, (F.col("users") * F.col("items")).alias("pairs"),
                      F.ceil(F.col("users") / size[0]).alias("user_blocks"),
                      F.ceil(F.col("items") / size[1]).alias("item_blocks")))
    earlier = Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    blocks = F.sum(F.col("user_blocks") * F.col("item_blocks")).over(earlier)
    layout = materialize(places.select("*", F.coalesce(F.sum("pairs").over(earlier), F.lit(0)).alias("pairs_before"),
                                       F.coalesce(blocks, F.lit(0)).alias("blocks_before")), "score-blocks")
    return layout, (layout.agg(F.sum("pairs")).first()[0] or 0) // PAIRS_PER_TASK + 1


def _dealt(rows: DataFrame, layout: DataFrame, tasks: int, place: list[str], user_block: Column,
           item_block: Column) -> DataFrame:
    """``rows`` once for each block that needs them; tasks take blocks one after another, of about equal size in all."""
    within = F.col("user_block") * F.col("item_blocks") + F.col("item_block")
    pairs = F.col("pairs") / (F.col("user_blocks") * F.col("item_blocks"))
    task = F.floor((F.col("pairs_before") + within * pairs) / PAIRS_PER_TASK)
    return (rows.join(F.broadcast(layout), place)
            .withColumn("user_block", user_block).withColumn("item_block", item_block)
            .select(F.least(task, F.lit(tasks - 1)).cast("int").alias("task"),
                    (F.col("blocks_before") + within).alias("block"), *[c for c in rows.columns if c not in place])
            .repartitionById(tasks, "task"))


def _numbers(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Each value's number among the distinct values, and those."""
    encoded = column.combine_chunks().dictionary_encode()
    if isinstance(encoded, pa.ChunkedArray):
        encoded = encoded.combine_chunks()
    return encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), encoded.dictionary


def _summed(cell: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct cells, ascending, each with the sum of its values."""
    bits = len(cell).bit_length()
    order = np.sort(cell << bits | np.arange(len(cell))) & ((1 << bits) - 1)  # several times faster than argsort
    cell = cell[order]
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    return cell[first], np.add.reduceat(value[order], first)


def _best(user: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Where each user's k best scores are, and those that tie with the last; users are in ascending order."""
    order = np.lexsort((-score, user))
    first = np.flatnonzero(np.diff(user, prepend=-1))
    rows = np.diff(first, append=len(user))
    last = score[order[first + np.minimum(rows, k) - 1]]
    return order[score[order] >= np.repeat(last, rows)]


def _multiply(rated: pa.Table, edges: pa.Table, k: int | None, unseen: bool):
    """Tables of the scores in one block; with ``k``, each user's k best and those that tie with the last.

    Only scores that have a product are held, so the work follows the products and not the size of the block.
    """
    a, items = _numbers(edges["item_a"])
    b, linked = _numbers(edges["item_b"])
    order = np.argsort(b, kind="stable")
    own = np.flatnonzero(pc.equal(edges["item_a"], edges["item_b"]).to_numpy())
    total, itself = np.zeros(len(items)), np.full(len(linked), -1)
    total[a[own]] = edges["row_total"].to_numpy()[own]
    itself[b[own]] = a[own]
    a, count = a[order], edges["co_count"].to_numpy()[order]
    starts = np.concatenate([[0], np.cumsum(np.bincount(b, minlength=len(linked)))])

    user, users = _numbers(rated["user_id"])
    item = pc.fill_null(pc.index_in(rated["item_b"], value_set=linked), -1).to_numpy()
    order = np.argsort(user, kind="stable")
    order = order[item[order] >= 0]
    user, item, stars = user[order], item[order], rated["stars_sum"].to_numpy()[order]
    start, length = starts[item], starts[item + 1] - starts[item]
    products = np.concatenate([[0], np.cumsum(length)])  # made before each rating
    bounds = np.searchsorted(user, np.arange(len(users) + 1))
    before = products[bounds]  # made before each user

    width, first = len(items), 0
    while first < len(users):
        last = max(first + 1, np.searchsorted(before, before[first] + SCORES_AT_ONCE, "right") - 1)
        parts, low, end = [], bounds[first], bounds[last]
        while low < end:
            fits = np.searchsorted(products, products[low] + PRODUCTS_AT_ONCE, "right") - 1
            high = min(end, max(low + 1, fits))
            times = length[low:high]
            edge = np.arange(products[low], products[high]) + np.repeat(start[low:high] - products[low:high], times)
            parts.append(_summed(np.repeat((user[low:high] - first) * width, times) + a[edge],
                                 count[edge] * np.repeat(stars[low:high], times)))
            low = high
        if parts:
            cell, sums = parts[0] if len(parts) == 1 else _summed(*map(np.concatenate, zip(*parts)))
            if unseen:
                mine = slice(bounds[first], end)
                seen = ((user[mine] - first) * width + itself[item[mine]])[itself[item[mine]] >= 0]
                kept = np.ones(len(cell), bool)
                kept[np.searchsorted(cell, seen)] = False
                cell, sums = cell[kept], sums[kept]
            u, i = np.divmod(cell, width)
            scores = sums / total[i]
            if k is not None:
                best = _best(u, scores, k)
                u, i, scores = u[best], i[best], scores[best]
            yield pa.table([users.take(pa.array(u + first)), items.take(pa.array(i)), pa.array(scores)],
                           names=["user_id", "business_id", "score"])
        first = last


def block_scores(rated: DataFrame, edges: DataFrame, users: DataFrame, items: DataFrame, place: list[str],
                 k: int | None = None, unseen: bool = True) -> DataFrame:
    """(user_id, business_id, score) for every user and the businesses of the user's place.

    ``rated`` (user_id, item_b, stars_sum) and ``edges`` (item_a, item_b, co_count,
    row_total) also have the columns of ``place``: those of the user, and of item_a.
    ``users`` and ``items`` have one row with these columns per user and business.
    With ``unseen``, businesses a user rated are left out.  With ``k``, a user's
    best ``k`` are among the rows, but most others are not.
    """
    layout, tasks = _layout(users, items, place, FULL_BLOCK if k is None else TOP_BLOCK)

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))

    def one(key: str, n: str) -> Column:
        return F.pmod(F.xxhash64(key), F.col(n))

    left = _dealt(rated, layout, tasks, place, one("user_id", "user_blocks"), every("item_blocks"))
    # A total is the same in all of a business's edges; the one to itself, which always exists, carries it.
    edges = edges.withColumn("row_total", F.when(F.col("item_a") == F.col("item_b"), F.col("row_total")).otherwise(0))
    right = _dealt(edges, layout, tasks, place, every("user_blocks"), one("item_a", "item_blocks"))
    user_type, item_type = dict(left.dtypes)["user_id"], dict(right.dtypes)["item_a"]

    def multiply(ratings: pa.Table, links: pa.Table) -> pa.Table:
        none = pa.table([ratings["user_id"].slice(0, 0), links["item_a"].slice(0, 0), pa.array([], pa.float64())],
                        names=["user_id", "business_id", "score"])
        made = _multiply(ratings, links, k, unseen) if len(ratings) and len(links) else []
        return pa.concat_tables([none, *made])

    return (left.groupBy("task", "block").cogroup(right.groupBy("task", "block"))
            .applyInArrow(multiply, f"user_id {user_type}, business_id {item_type}, score double"))
