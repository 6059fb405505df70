"""Compare a Spark query with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "sketch_specs", "bloom_adds", "cuckoo_changes", "counter_increments", "latency_samples",
    "item_lookups", "merge_requests", "digest_queries", "key_commands",
)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "replace") and hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def canonical(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, folder: str, sql: str) -> int:
    """Assert equal column names and equal multisets of rows; return the row count."""
    cols, want = duck_rows(folder, sql)
    assert list(spark_df.columns) == list(cols)
    got = canonical(tuple(r) for r in spark_df.collect())
    want = canonical(want)
    assert len(got) == len(want)
    assert got == want
    return len(got)
