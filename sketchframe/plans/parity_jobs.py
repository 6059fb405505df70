"""Sketches built on slices of a log and merged must answer like sketches of the whole log.

This is what makes incremental and distributed builds safe: a day's sketch
can be built where and when that day's data lands, and merged later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchframe.functions.hashing import utc_day
from sketchframe.operators.bloom import bloom_build, bloom_union
from sketchframe.operators.cms import cms_build, cms_rollup
from sketchframe.operators.tdigest import empty_tdigest, tdigest_add, tdigest_quantiles, tdigest_rollup
from sketchframe.plans import bloom_jobs, common, tdigest_jobs
from sketchframe.sources.logs import bloom_calls, read_table

RANK_TOLERANCE = 0.01
PERCENTILES = (0.5, 0.9, 0.99)


def _cell_mismatches(whole: DataFrame, merged: DataFrame, key: str, cell: list[str], value: str) -> DataFrame:
    """Per sketch key: whether any cell differs between two cell tables (a missing cell counts as 0)."""
    a = whole.select(key, *cell, F.col(value).alias("_a"))
    b = merged.select(key, *cell, F.col(value).alias("_b"))
    j = a.join(b, [key, *cell], "full")
    return j.groupBy(key).agg(
        F.bool_or(~F.coalesce(F.col("_a"), F.lit(0)).eqNullSafe(F.coalesce(F.col("_b"), F.lit(0)))).alias("_bad"))


def _report(family: str, names: DataFrame, key: str, bad: DataFrame) -> DataFrame:
    x = names.select(key).distinct().join(bad, key, "left")
    return x.agg(
        F.count(F.lit(1)).alias("sketches"),
        F.count(F.when(F.coalesce(F.col("_bad"), F.lit(False)), True)).alias("mismatches"),
    ).select(F.lit(family).alias("family"), "sketches", "mismatches")


def cms_parity(spark: SparkSession, folder: str) -> DataFrame:
    calls = common.accepted_counter_calls(spark, folder, "cms").withColumn("day", utc_day("event_ts"))
    dims = common.cms_dims(spark, folder)
    whole = cms_build(calls, dims, ["sketch_name"], "item", "increment")
    day_dims = calls.select("sketch_name", "day").distinct().join(dims, "sketch_name")
    days = cms_build(calls, day_dims, ["sketch_name", "day"], "item", "increment")
    merged = cms_rollup(days, ["sketch_name"])
    bad = _cell_mismatches(whole.cells, merged.cells, "sketch_name", ["depth_ix", "slot"], "cnt")
    totals = whole.meta.select("sketch_name", F.col("total").alias("_t")).join(
        merged.meta.select("sketch_name", F.col("total").alias("_m")), "sketch_name", "left")
    bad_total = totals.select("sketch_name", (~F.coalesce(F.col("_m"), F.lit(0)).eqNullSafe(F.col("_t"))).alias("_bt"))
    bad = bad.join(bad_total, "sketch_name", "full").select(
        "sketch_name", (F.coalesce("_bad", F.lit(False)) | F.coalesce("_bt", F.lit(False))).alias("_bad"))
    return _report("cms", dims, "sketch_name", bad)


def bloom_parity(spark: SparkSession, folder: str) -> DataFrame:
    spec_params = bloom_jobs.bloom_spec_params(spark, folder)
    calls = bloom_jobs.call_status(bloom_calls(read_table(spark, folder, "bloom_adds")), spec_params).where(
        F.col("reason").isNull()).withColumn("day", utc_day("event_ts"))
    distinct = calls.groupBy("filter_name").agg(F.countDistinct("key").alias("_distinct"))
    # One size per filter for the whole log and every day: the declared capacity or the distinct count.
    sized = bloom_jobs.filter_params(spec_params, calls).join(distinct, "filter_name").select(
        "filter_name", F.greatest(F.col("capacity"), F.col("_distinct")).cast("long").alias("capacity"), "error_rate")
    whole, _ = bloom_build(calls, sized, ["filter_name"], "key", "seq")
    day_params = calls.select("filter_name", "day").distinct().join(sized, "filter_name")
    days, _ = bloom_build(calls, day_params, ["filter_name", "day"], "key", "seq")
    merged = bloom_union(days, ["filter_name"])
    bad = _cell_mismatches(whole.cells, merged.cells, "filter_name", ["layer", "word"], "bits")
    return _report("bloom", sized, "filter_name", bad)


def tdigest_parity(spark: SparkSession, folder: str) -> DataFrame:
    samples = tdigest_jobs.accepted_samples(spark, folder).withColumn("day", utc_day("event_ts"))
    params = tdigest_jobs.digest_params(spark, folder)
    whole = tdigest_add(empty_tdigest(params, ["digest_name"]), samples, "value")
    day_params = samples.select("digest_name", "day").distinct().join(params, "digest_name")
    days = tdigest_add(empty_tdigest(day_params, ["digest_name", "day"]), samples, "value")
    merged = tdigest_rollup(days, ["digest_name"])
    # Same count and extremes as the whole digest.
    m = whole.meta.select("digest_name", "n", "min", "max").join(
        merged.meta.select("digest_name", F.col("n").alias("_n"), F.col("min").alias("_min"),
                           F.col("max").alias("_max")), "digest_name", "left")
    same = (F.coalesce(F.col("_n"), F.lit(0)).eqNullSafe(F.col("n")) & F.col("_min").eqNullSafe(F.col("min"))
            & F.col("_max").eqNullSafe(F.col("max")))
    bad_meta = m.select("digest_name", (~same).alias("_bm"))
    # Merged percentiles within the rank tolerance of the exact accepted values.
    qs = params.select("digest_name", F.explode(F.array(*[F.lit(q) for q in PERCENTILES])).alias("q"))
    qv = tdigest_quantiles(merged, qs).where(~F.isnan("value"))
    counts = samples.select("digest_name", F.col("value").alias("_v")).join(qv, "digest_name").groupBy(
        "digest_name", "q", "value").agg(
        F.sum(F.when(F.col("_v") < F.col("value"), 1).otherwise(0)).alias("_lt"),
        F.sum(F.when(F.col("_v") <= F.col("value"), 1).otherwise(0)).alias("_le"),
        F.count(F.lit(1)).alias("_cnt"))
    off = (F.col("_lt") / F.col("_cnt") > F.col("q") + RANK_TOLERANCE) | (
        F.col("_le") / F.col("_cnt") < F.col("q") - RANK_TOLERANCE)
    bad_rank = counts.groupBy("digest_name").agg(F.bool_or(off).alias("_br"))
    bad = bad_meta.join(bad_rank, "digest_name", "left").select(
        "digest_name", (F.coalesce("_bm", F.lit(False)) | F.coalesce("_br", F.lit(False))).alias("_bad"))
    return _report("tdigest", params, "digest_name", bad)


def partial_sketch_merge_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Per family (cms, bloom, tdigest): sketches compared and how many differ after merging day slices."""
    return cms_parity(spark, folder).unionByName(bloom_parity(spark, folder)).unionByName(
        tdigest_parity(spark, folder))
