"""Inputs shared by the jobs: the logs, resolved specs and acceptance rules.

Every job takes ``(spark, folder)`` where ``folder`` holds the tables as
``<name>.parquet``. Jobs that store state write under a fresh run folder of
the session's checkpoint root (see :mod:`sketchframe.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from sketchframe.functions.hashing import utc_day
from sketchframe.sources.logs import counter_calls, read_table
from sketchframe.sources.specs import resolve_specs, valid_specs


def specs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sketch_specs")


def spec_rejections(spark: SparkSession, folder: str, family: str | None = None) -> DataFrame:
    """Specs that are rejected, with their reason (optionally of one family)."""
    r = resolve_specs(specs(spark, folder)).where(F.col("status") != "ok")
    if family is not None:
        r = r.where(F.col("family") == family)
    return r.select("sketch_name", "family", F.col("status").alias("reason"))


def cms_dims(spark: SparkSession, folder: str) -> DataFrame:
    """Valid Count-Min specs: sketch_name, width, depth."""
    return valid_specs(specs(spark, folder), "cms").select(
        "sketch_name", F.col("cms_width").alias("width"), F.col("cms_depth").alias("depth")
    )


def topk_params(spark: SparkSession, folder: str) -> DataFrame:
    """Valid Top-K specs: sketch_name, k, width, depth, decay."""
    return valid_specs(specs(spark, folder), "topk").select(
        "sketch_name", F.col("topk_k").alias("k"), F.col("topk_width").alias("width"),
        F.col("topk_depth").alias("depth"), F.col("topk_decay").alias("decay"),
    )


def counter_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names of valid Count-Min and Top-K sketches with their family."""
    r = resolve_specs(specs(spark, folder))
    return r.where((F.col("status") == "ok") & F.col("family").isin("cms", "topk")).select("sketch_name", "family")


def counter_row_status(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    """Every counter_increments row with ``reason`` (null when accepted), ``family`` and the columns ``more``."""
    inc = read_table(spark, folder, "counter_increments").select(
        "msg_id", "sketch_name", "seq", "event_ts", "item", "increment", *more)
    names = counter_names(spark, folder)
    x = inc.join(names, "sketch_name", "left")
    reason = (
        F.when(F.col("family").isNull(), F.lit("unknown_sketch"))
        .when(F.col("item").isNull(), F.lit("null_item"))
        .when(F.col("increment").isNull(), F.lit("null_increment"))
        .when(F.col("increment") < 0, F.lit("negative_increment"))
    )
    return x.withColumn("reason", reason)


def counter_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Increment rows (each copy) that no Count-Min or Top-K sketch accepts."""
    return counter_row_status(spark, folder).where(F.col("reason").isNotNull()).select(
        "msg_id", "sketch_name", "seq", "reason"
    )


def accepted_counter_calls(spark: SparkSession, folder: str, family: str) -> DataFrame:
    """Accepted logical calls of one family (``cms`` or ``topk``), one per (name, seq)."""
    rows = counter_row_status(spark, folder).where(F.col("reason").isNull() & (F.col("family") == family))
    return counter_calls(rows.drop("reason", "family"))


def stored_by_day(calls: DataFrame, path: str) -> DataFrame:
    """``calls`` written under ``path`` by the UTC ``day`` of their event time, so that a day reads only its own."""
    calls.withColumn("day", utc_day("event_ts")).write.partitionBy("day").parquet(path)
    return calls.sparkSession.read.schema(StructType([*calls.schema.fields, StructField("day", DateType())])).parquet(path)
