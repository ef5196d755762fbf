"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(data_dir: str, sql: str, tables: dict | None = None) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every Parquet table of ``data_dir`` as a view."""
    con = duckdb.connect()
    for name in sorted(os.listdir(data_dir)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    for name, frame in (tables or {}).items():
        con.register(name, frame)
    return con.execute(sql).df()


def _norm_value(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple((k, _norm_value(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm_value(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time(0) else v
    return v


def normalise_rows(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm_value(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def pandas_rows(frame: pd.DataFrame) -> list[tuple]:
    frame = frame.astype(object).where(frame.notna(), None)
    return [tuple(r) for r in frame.itertuples(index=False, name=None)]


def assert_same_rows(spark_df, expected: pd.DataFrame, digits: int = 9) -> None:
    got_cols = list(spark_df.columns)
    assert got_cols == list(expected.columns), (got_cols, list(expected.columns))
    got = normalise_rows(spark_rows(spark_df), digits)
    want = normalise_rows(pandas_rows(expected), digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference: {a} != {b}"
