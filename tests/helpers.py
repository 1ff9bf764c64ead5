"""Comparing a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not hasattr(v, "tolist"):
        v = v.item()
    if isinstance(v, (float,)) or type(v).__name__.startswith("float"):
        v = float(v)
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(df: pd.DataFrame, columns, digits: int = 6):
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x, digits) for x in rec))
    return sorted(out, key=repr)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
        return math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def assert_same_rows(spark_df, expected: pd.DataFrame, digits: int = 6, columns=None):
    """Equal as multisets of rows; floats compared with a relative tolerance of 1e-9."""
    got = spark_df.toPandas()
    columns = columns or list(got.columns)
    assert list(expected.columns) == list(got.columns), (list(expected.columns), list(got.columns))
    a, b = rows_of(got, columns, digits), rows_of(expected, columns, digits)
    assert len(a) == len(b), (len(a), len(b))
    exact_a, exact_b = rows_of(got, columns, 15), rows_of(expected, columns, 15)
    order_a = sorted(range(len(a)), key=lambda i: repr(a[i]))
    order_b = sorted(range(len(b)), key=lambda i: repr(b[i]))
    diff = [(exact_a[i], exact_b[j]) for i, j in zip(order_a, order_b) if not _close(exact_a[i], exact_b[j])]
    assert not diff, diff[:5]
