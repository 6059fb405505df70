"""t-digest jobs over the latency samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sketchframe.functions.hashing import utc_day, utc_hour
from sketchframe.functions.scan import ordered_scan
from sketchframe.operators.sketch import Sketch
from sketchframe.operators.tdigest import (
    cdf_expr,
    compress,
    curves,
    empty_tdigest,
    nan_if_null,
    quantile_expr,
    tdigest_add,
    tdigest_cdf,
    tdigest_info,
    tdigest_quantiles,
    tdigest_rollup,
)
from sketchframe.plans import common
from sketchframe.session import materialize, new_run_dir
from sketchframe.sources.logs import distinct_samples, read_table
from sketchframe.sources.specs import SPEC_VALIDATION_SQL, valid_specs
from sketchframe.sources.store import load, save

KEY = ("digest_name",)
QUANTILE_GRID = (0.0, 0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 0.999, 1.0)
CDF_THRESHOLDS = (1.0, 10.0, 50.0, 100.0, 250.0, 1000.0, 10000.0)
BASELINE_DAYS = 7
PERCENTILES = (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))


def digest_params(spark: SparkSession, folder: str) -> DataFrame:
    """Valid t-digest specs: digest_name, compression."""
    return valid_specs(common.specs(spark, folder), "tdigest").select(
        F.col("sketch_name").alias("digest_name"), F.col("tdigest_compression").alias("compression")
    )


def sample_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every latency sample row with ``reason`` (null when it can enter a digest)."""
    samples = read_table(spark, folder, "latency_samples")
    names = digest_params(spark, folder).select("digest_name", F.lit(True).alias("_known"))
    v = F.col("value")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_digest"))
        .when(v.isNull(), F.lit("null_value"))
        .when(F.isnan(v), F.lit("nan_value"))
        .when(v.isin(float("inf"), float("-inf")), F.lit("infinite_value"))
    )
    return samples.join(names, "digest_name", "left").withColumn("reason", reason).drop("_known")


def accepted_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted samples, one per (digest, event time, value)."""
    rows = sample_status(spark, folder).where(F.col("reason").isNull()).drop("reason")
    return distinct_samples(rows)


def tdigest_value_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Sample rows that cannot enter a digest, with the first failing reason."""
    return sample_status(spark, folder).where(F.col("reason").isNotNull()).select("sample_id", "digest_name", "reason")


def build_digests(spark: SparkSession, folder: str, samples: DataFrame | None = None) -> Sketch:
    s = accepted_samples(spark, folder) if samples is None else samples
    return tdigest_add(empty_tdigest(digest_params(spark, folder), KEY), s, "value")


def summary(sk: Sketch) -> DataFrame:
    """n, exact extremes (NaN when empty) and p50, p90, p99 per digest."""
    by = sk.keys
    qs = _named_grid(sk.meta.select(*by), PERCENTILES)
    vals = tdigest_quantiles(sk, qs).groupBy(*by).pivot("pname", [n for n, _ in PERCENTILES]).agg(F.first("value"))
    return sk.meta.join(vals, by, "left").select(
        *by, "n", nan_if_null("min"), nan_if_null("max"), *[nan_if_null(n) for n, _ in PERCENTILES]
    )


def tdigest_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Digest every accepted sample; store digests, quarantine and rejected specs."""
    run = new_run_dir(spark, "tdigest_ingest")
    sk = build_digests(spark, folder)
    save(sk, f"{run}/state/tdigest")
    tdigest_value_validation(spark, folder).write.parquet(f"{run}/quarantine")
    common.spec_rejections(spark, folder, "tdigest").write.parquet(f"{run}/spec_rejections")
    return materialize(summary(load(spark, f"{run}/state/tdigest", "tdigest")), f"{run}/summary")


def _grid(sk: Sketch, name: str, values) -> DataFrame:
    """Each digest key repeated once per grid value (a fixed, small fan-out)."""
    return sk.meta.select(*sk.keys, F.explode(F.array(*[F.lit(float(v)) for v in values])).alias(name))


def _named_grid(keys: DataFrame, named) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(n).alias("pname"), F.lit(float(q)).alias("q")) for n, q in named])
    return keys.select("*", F.inline(pairs))


def tdigest_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """A fixed grid of quantiles for every digest."""
    sk = build_digests(spark, folder)
    return tdigest_quantiles(sk, _grid(sk, "q", QUANTILE_GRID)).select("digest_name", "q", "value")


def tdigest_cdf_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated share of samples at or below each fixed threshold, per digest."""
    sk = build_digests(spark, folder)
    return tdigest_cdf(sk, _grid(sk, "x", CDF_THRESHOLDS)).select("digest_name", "x", "share")


def tdigest_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Exact smallest and largest accepted sample per digest (NaN when empty)."""
    s = accepted_samples(spark, folder)
    ext = s.groupBy("digest_name").agg(F.min("value").alias("min"), F.max("value").alias("max"))
    return digest_params(spark, folder).join(ext, "digest_name", "left").select(
        "digest_name", nan_if_null("min"), nan_if_null("max")
    )


def tdigest_info_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compression, exact sample count and stored centroids per digest."""
    return tdigest_info(build_digests(spark, folder)).select("digest_name", "compression", "n", "centroids")


def digest_query_answer(spark: SparkSession, folder: str) -> DataFrame:
    """Answer each stored quantile, CDF, min or max query against the digests."""
    return digest_answers(spark, folder, build_digests(spark, folder))


def digest_answers(spark: SparkSession, folder: str, sk: Sketch) -> DataFrame:
    """Answers of ``sk`` to every stored digest query."""
    q = read_table(spark, folder, "digest_queries").withColumn("kind", F.lower(F.trim("kind")))
    c = curves(sk)
    x = q.join(c, "digest_name", "left")
    arg = F.col("arg")
    finite = arg.isNotNull() & ~F.isnan(arg) & ~arg.isin(float("inf"), float("-inf"))
    status = (
        F.when(~F.col("kind").isin("quantile", "cdf", "min", "max") | F.col("kind").isNull(), F.lit("unknown_kind"))
        .when(F.col("n").isNull(), F.lit("missing_digest"))
        .when((F.col("kind") == "quantile") & ~(finite & (arg >= 0) & (arg <= 1)), F.lit("bad_arg"))
        .when((F.col("kind") == "cdf") & ~finite, F.lit("bad_arg"))
        .otherwise(F.lit("ok"))
    )
    empty = F.col("n") == 0
    nan = F.lit(float("nan"))
    answer = (
        F.when(F.col("kind") == "min", F.when(empty, nan).otherwise(F.col("min")))
        .when(F.col("kind") == "max", F.when(empty, nan).otherwise(F.col("max")))
        .when(F.col("kind") == "quantile", quantile_expr(F.col("knots"), F.col("n"), F.col("min"), F.col("max"), arg))
        .when(F.col("kind") == "cdf", cdf_expr(F.col("knots"), F.col("n"), F.col("min"), F.col("max"), arg))
    )
    x = x.withColumn("status", status)
    return x.select("query_id", "digest_name", "kind", "status",
                    F.when(F.col("status") == "ok", answer).cast("double").alias("answer"))


def tdigest_hourly_to_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Hour digests merged into day digests; daily n, extremes, median and p99."""
    s = accepted_samples(spark, folder).withColumn("hour", utc_hour("event_ts"))
    params = digest_params(spark, folder)
    hour_params = s.select("digest_name", "hour").distinct().join(params, "digest_name")
    hours = tdigest_add(empty_tdigest(hour_params, ("digest_name", "hour")), s, "value")
    days = rollup_days(hours)
    qs = _named_grid(days.meta.select("digest_name", "day"), (("p50", 0.5), ("p99", 0.99)))
    vals = tdigest_quantiles(days, qs).groupBy("digest_name", "day").pivot("pname", ["p50", "p99"]).agg(F.first("value"))
    return days.meta.join(vals, ["digest_name", "day"]).select("digest_name", "day", "n", "min", "max", "p50", "p99")


def rollup_days(hours: Sketch) -> Sketch:
    """Merge (digest, hour) digests into (digest, day) digests."""
    day = utc_day("hour")
    meta = hours.meta.withColumn("day", day).groupBy("digest_name", "day").agg(
        F.max("compression").alias("compression"), F.sum("n").cast("long").alias("n"),
        F.min("min").alias("min"), F.max("max").alias("max"), F.first("hash").alias("hash"),
    )
    cells = hours.cells.withColumn("day", day).drop("hour").join(
        meta.select("digest_name", "day", "compression"), ["digest_name", "day"]
    )
    return Sketch("tdigest", ("digest_name", "day"), meta, compress(cells, ["digest_name", "day"], F.col("compression")))


def tdigest_rank_error_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Worst rank error of the quantile grid against the exact accepted values.

    Each accepted value meets the (at most ten) grid answers of its digest in
    an equi-join on the digest name, and the exact shares below and at each
    answer are counted in one aggregation.
    """
    s = accepted_samples(spark, folder)
    sk = build_digests(spark, folder, s)
    qv = tdigest_quantiles(sk, _grid(sk, "q", QUANTILE_GRID)).where(~F.isnan("value"))
    counts = (
        s.select("digest_name", F.col("value").alias("value_s")).join(qv, "digest_name")
        .groupBy("digest_name", "q", "value").agg(
            F.sum(F.when(F.col("value_s") < F.col("value"), 1).otherwise(0)).alias("_lt"),
            F.sum(F.when(F.col("value_s") <= F.col("value"), 1).otherwise(0)).alias("_le"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    lo = F.col("_lt") / F.col("_n")
    hi = F.col("_le") / F.col("_n")
    err = F.greatest(F.lit(0.0), lo - F.col("q"), F.col("q") - hi)
    return counts.groupBy("digest_name").agg(F.first("_n").cast("long").alias("n"), F.max(err).alias("max_rank_error"))


def tdigest_reset_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply TDIGEST.RESET commands in time order; report each target's state after it.

    Samples up to a reset are dropped from the digest; later samples stay.
    ``after_n`` counts the target's accepted samples after the reset and
    before its next reset. The digests after all resets are stored.
    """
    run = new_run_dir(spark, "tdigest_reset")
    cmds = read_table(spark, folder, "key_commands").where(F.upper(F.trim("command")) == "TDIGEST.RESET")
    params = digest_params(spark, folder)
    s = accepted_samples(spark, folder)
    known = params.select(F.col("digest_name").alias("target_name"), F.lit(True).alias("_ok"))
    number = F.row_number().over(Window.partitionBy("target_name").orderBy("issued_at", "command_id"))
    c = cmds.join(known, "target_name", "left").withColumn("_reset", number.cast("long"))
    # One scan in time order gives each sample the last reset before it; a sample of the same instant comes first.
    resets = c.select(F.col("target_name").alias("digest_name"), (F.unix_micros("issued_at") * 2 + 1).alias("_at"), "_reset")
    timed = s.join(resets.select("digest_name").distinct(), "digest_name", "left_semi").select(
        "digest_name", (F.unix_micros("event_ts") * 2).alias("_at"), F.lit(None).cast("long").alias("_reset"))
    timed = ordered_scan(timed.unionByName(resets), ["digest_name"], "_at", F.lit(0), F.col("_reset"))
    after = timed.where("_reset is null and _M is not null").groupBy(
        F.col("digest_name").alias("target_name"), F.col("_M").alias("_reset")).agg(F.count(F.lit(1)).alias("after_n"))
    counted = c.join(after, ["target_name", "_reset"], "left").fillna(0, ["after_n"])
    last = cmds.groupBy(F.col("target_name").alias("digest_name")).agg(F.max("issued_at").alias("_last"))
    kept = s.join(last, "digest_name", "left").where(F.col("_last").isNull() | (F.col("event_ts") > F.col("_last")))
    save(tdigest_add(empty_tdigest(params, KEY), kept.drop("_last"), "value"), f"{run}/state/tdigest")
    ok = F.coalesce(F.col("_ok"), F.lit(False))
    return counted.select(
        "command_id", "target_name",
        F.when(ok, F.lit("ok")).otherwise(F.lit("missing_digest")).alias("status"),
        ok.alias("exists"),
        F.when(ok, F.col("after_n")).cast("long").alias("after_n"),
    )


# Reference SQL (DuckDB dialect): sample rows that cannot enter a digest, each
# copy with the first failing reason.
VALUE_VALIDATION_SQL = f"""
WITH spec AS ({SPEC_VALIDATION_SQL}),
d AS (SELECT sketch_name AS digest_name FROM spec WHERE status = 'ok' AND family = 'tdigest'),
r AS (
  SELECT s.sample_id, s.digest_name,
    CASE
      WHEN d.digest_name IS NULL THEN 'unknown_digest'
      WHEN s.value IS NULL THEN 'null_value'
      WHEN isnan(s.value) THEN 'nan_value'
      WHEN isinf(s.value) THEN 'infinite_value'
    END AS reason
  FROM latency_samples s LEFT JOIN d ON s.digest_name = d.digest_name
)
SELECT sample_id, digest_name, reason FROM r WHERE reason IS NOT NULL
"""

# Reference SQL (DuckDB dialect): exact extremes of the accepted samples per
# digest, NaN for a digest without any.
MIN_MAX_SQL = f"""
WITH spec AS ({SPEC_VALIDATION_SQL}),
d AS (SELECT sketch_name AS digest_name FROM spec WHERE status = 'ok' AND family = 'tdigest'),
ok AS (SELECT digest_name, value FROM latency_samples WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value))
SELECT d.digest_name, coalesce(min(ok.value), 'NaN'::DOUBLE) AS min, coalesce(max(ok.value), 'NaN'::DOUBLE) AS max
FROM d LEFT JOIN ok ON d.digest_name = ok.digest_name
GROUP BY d.digest_name
"""


def tdigest_slow_days(spark: SparkSession, folder: str) -> DataFrame:
    """What share of each day's samples was above the 99th percentile of the seven days before, per digest.

    Every day is digested once. A day's baseline is the merge of the digests
    before it, so each digest is reused by seven baselines and no sample moves twice.
    """
    run = new_run_dir(spark, "slow_days")
    samples = accepted_samples(spark, folder).withColumn("day", utc_day("event_ts")).select("digest_name", "day", "value")
    samples = materialize(samples, f"{run}/samples")
    by = ("digest_name", "day")
    days = tdigest_add(empty_tdigest(samples.select(*by).distinct().join(digest_params(spark, folder), "digest_name"), by), samples, "value")
    days = days.with_frames(materialize(days.meta, f"{run}/days/meta"), materialize(days.cells, f"{run}/days/cells"))

    def for_later_days(frame: DataFrame) -> DataFrame:
        later = F.explode(F.sequence(F.date_add("past", 1), F.date_add("past", BASELINE_DAYS)))
        return frame.withColumnRenamed("day", "past").withColumn("day", later).join(days.meta.select(*by), list(by), "left_semi")

    past = Sketch("tdigest", (*by, "past"), for_later_days(days.meta), for_later_days(days.cells))
    baseline = tdigest_rollup(past, list(by))
    limit = tdigest_quantiles(baseline, baseline.meta.select(*by, F.col("n").alias("baseline_n"), F.lit(0.99).alias("q")))
    limit = materialize(limit.withColumnRenamed("value", "baseline_p99"), f"{run}/baselines")
    shares = tdigest_cdf(days, limit, "baseline_p99").join(days.meta.select(*by, "n"), list(by))
    return shares.select(*by, "n", "baseline_n", "baseline_p99", (1 - F.col("share")).alias("slow_share"))
