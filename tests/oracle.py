"""Comparison of a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["purchases", "demand_history", "pricing_scenarios", "price_plans"]


def duck_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in list(v))
    if isinstance(v, np.generic):
        return v.item()
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key_value(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.date):
        return pd.Timestamp(v)
    return v


def _sort_key(row):
    return tuple((v is None, "" if isinstance(v, (int, float)) else str(type(v)), _key_value(v)) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same(spark_df, data_dir: str, sql: str, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Spark and DuckDB return the same multiset of rows (floats within tolerance)."""
    left = spark_df.toPandas()
    right = duck_result(data_dir, sql)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    cols = list(left.columns)
    lrows = sorted(_rows(left, cols), key=_sort_key)
    rrows = sorted(_rows(right, cols), key=_sort_key)
    bad = [(a, b) for a, b in zip(lrows, rrows) if not all(_close(x, y, rel, abs_) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
