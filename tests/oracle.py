"""Comparison of Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

RAW_VIEWS = ["raw_blocks", "raw_receipts", "raw_logs", "raw_headers", "raw_logs_backfill", "watchlist"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def data_folder(root: str, name: str) -> str:
    """A data folder under the test data root; the test is skipped when it is not there."""
    import pytest

    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} folder under {root}")
    return path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for v in RAW_VIEWS:
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{folder}/{v}.parquet')")
    return con


def _norm(v, rel: float):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if rel == 0 or v == 0:
            return v
        return float(f"{v:.{max(1, int(-math.log10(rel)))}g}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, rel=1e-12):
    return sorted((tuple(_norm(x, rel) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, rel=1e-12):
    return sorted((tuple(_norm(x, rel) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql, rel=0.0):
    got = rows_of_spark(df, rel)
    want = rows_of_duck(con, sql, rel)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
