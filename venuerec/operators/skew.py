"""Splitting hot join keys.

Review data is heavy-tailed: one business can carry a large share of all
reviews and one user can write a large share of them.  An equi-join on such a
key sends all of its rows to one task.  ``salted_join`` spreads each hot key
over several tasks: rows of the larger side get a salt from one of their own
columns, and the other side's rows for that key are repeated once per salt.

The hot keys are a table, never a list on the driver, so neither their number
nor their salts have a limit.  Where no key is hot, the join stays plain.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuerec.session import materialize

DEFAULT_HOT_KEY_ROWS = 200_000
# A self-join makes the square of a key's rows, which are cheap to make and summed at once.
PAIRS_PER_ROW = 100


def hot_keys(df: DataFrame, key: str, rows_per_task: int | None, self_join: bool = False) -> DataFrame | None:
    """(hot_key, salts) for each key whose join is too much for one task; None if there is none.

    A key is hot with more than ``rows_per_task`` rows.  With ``self_join`` it is
    also hot when its rows make more than ``PAIRS_PER_ROW`` times as many pairs.
    ``rows_per_task`` None finds nothing.
    """
    if rows_per_task is None:
        return None
    rows = F.col("rows").cast("double")
    tasks = rows / rows_per_task
    if self_join:
        tasks = F.greatest(tasks, rows * rows / (PAIRS_PER_ROW * rows_per_task))
    found = materialize(df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("hot_key"))
                        .agg(F.count(F.lit(1)).alias("rows")).where(tasks > 1)
                        .select("hot_key", F.least(F.ceil(tasks), F.col("rows")).alias("salts")), "hot-keys")
    return None if found.isEmpty() else found


def _join(big: DataFrame, other: DataFrame, on: list[str], how: str, also: Column | None) -> DataFrame:
    """Equi-join on columns of the same name and, where given, on a condition over the other columns."""
    if also is None:
        return big.join(other, on, how)
    matched = other.select(*(F.col(c).alias(f"_matched_{c}" if c in on else c) for c in other.columns))
    equal = reduce(and_, (F.col(c) == F.col(f"_matched_{c}") for c in on))
    return big.join(matched, equal & also, how).drop(*(f"_matched_{c}" for c in on))


def salted_join(big: DataFrame, other: DataFrame, on: list[str], hot_column: str, hot: DataFrame | None,
                salt_from: str, how: str = "inner", also: Column | None = None) -> DataFrame:
    """Equi-join ``big`` with ``other`` on ``on``, splitting the hot values of ``hot_column``.

    ``hot`` is a table of ``hot_keys``.  ``salt_from`` is a column of ``big`` that
    spreads a hot key's rows evenly (for example the user when joining on the
    business).  ``also`` is a further condition.  Without hot keys this is a plain join.
    """
    if how not in ("inner", "left", "left_semi"):
        raise ValueError("salted_join supports inner, left and left_semi joins")
    if hot is None:
        return _join(big, other, on, how, also)

    def with_salts(side: DataFrame) -> DataFrame:
        return (side.join(hot, F.col(hot_column) == F.col("hot_key"), "left")
                .withColumn("salts", F.coalesce("salts", F.lit(1))).drop("hot_key"))

    big_s = with_salts(big).withColumn("_salt", F.pmod(F.xxhash64(salt_from), F.col("salts"))).drop("salts")
    other_s = with_salts(other).withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("salts") - 1)))
    return _join(big_s, other_s.drop("salts"), on + ["_salt"], how, also).drop("_salt")
