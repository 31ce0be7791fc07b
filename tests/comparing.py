"""Input folders, DuckDB views and row comparison for tests."""

from __future__ import annotations

import math
import os

import duckdb


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def normalized(rows) -> list[tuple]:
    """Rows as sorted tuples, floats rounded, for multiset comparison."""
    def norm(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        return v
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
