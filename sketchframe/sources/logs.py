"""Command logs: reading, collapsing redeliveries, and quarantine rules.

The logs are delivered at least once: a redelivered row repeats the name,
``seq`` and payload of a call under a new message id. A *logical call* is one
(name, seq); the copy kept is the one with the smallest message id, which is
the first to arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchframe.functions.hashing import item_key

TABLES = (
    "sketch_specs",
    "bloom_adds",
    "cuckoo_changes",
    "counter_increments",
    "latency_samples",
    "item_lookups",
    "merge_requests",
    "digest_queries",
    "key_commands",
)

CUCKOO_OPS = {"add": "add", "insert": "add", "addnx": "addnx", "del": "del", "delete": "del"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet`` files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def logical_calls(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """One row per distinct ``keys``: the copy with the smallest ``id_col``.

    One hash aggregation on the keys; a hot name is spread by its ``seq``.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    # The smallest row is the copy with the smallest id, which so moves only once; rows without an id come last.
    others = [c for c in rest if c != id_col]
    first = F.min(F.struct(F.col(id_col).isNull().alias("_none"), id_col, *others)).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rest])


def bloom_calls(adds: DataFrame) -> DataFrame:
    """Logical Bloom add calls with their item key (text as UTF-8, else bytes).

    Delivery time plays no part in applying a call, so it is not read.
    """
    calls = logical_calls(adds.drop("received_ts"), ["filter_name", "seq"], "msg_id")
    return calls.withColumn("key", item_key("item", "item_bytes"))


def cuckoo_op(col: str = "op"):
    """Normalized cuckoo op: add, addnx or del; null when unknown."""
    norm = F.lower(F.trim(F.col(col)))
    expr = F.lit(None).cast("string")
    for raw, op in reversed(list(CUCKOO_OPS.items())):
        expr = F.when(norm == raw, F.lit(op)).otherwise(expr)
    return expr


def cuckoo_calls(changes: DataFrame) -> DataFrame:
    """Logical cuckoo calls with the normalized op in ``nop`` (delivery time is not read)."""
    calls = logical_calls(changes.drop("received_ts"), ["filter_name", "seq"], "msg_id")
    return calls.withColumn("nop", cuckoo_op("op"))


def counter_calls(increments: DataFrame) -> DataFrame:
    """Logical Count-Min / Top-K increment calls."""
    return logical_calls(increments, ["sketch_name", "seq"], "msg_id")


def distinct_samples(samples: DataFrame) -> DataFrame:
    """One row per (digest, event time, value); a repeat is a redelivery."""
    return logical_calls(samples, ["digest_name", "event_ts", "value"], "sample_id")
