"""Comparison of Spark results with DuckDB results of the same SQL over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        v = v.replace(tzinfo=None)
        if v.time() == datetime.time(0):
            return v.date()
        return v
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)), key=repr)


def close(a, b, rel=1e-9, abs_=1e-12) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    if ordered:
        ga = [tuple(_norm(v) for v in r) for r in got.itertuples(index=False)]
        gb = [tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)]
    else:
        ga, gb = rows(got), rows(expected)
    assert len(ga) == len(gb)
    bad = [(x, y) for x, y in zip(ga, gb) if not close(x, y)]
    assert not bad, bad[:3]
