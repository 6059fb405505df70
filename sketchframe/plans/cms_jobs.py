"""Count-Min jobs over the increment log.

Each public function takes ``(spark, folder)`` and returns a DataFrame. Jobs
that keep state write it under a fresh run folder and return their replies
read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchframe.functions.hashing import utc_day, utc_hour
from sketchframe.functions.ranking import top_per_group
from sketchframe.operators.cms import cms_add, cms_build, cms_estimate, empty_cms
from sketchframe.operators.sketch import Sketch
from sketchframe.plans import common
from sketchframe.session import materialize, new_run_dir
from sketchframe.sources.logs import read_table
from sketchframe.sources.specs import SPEC_VALIDATION_SQL
from sketchframe.sources.store import save

KEY = ("sketch_name",)


def build_cms(spark: SparkSession, folder: str, calls: DataFrame | None = None) -> tuple[Sketch, DataFrame]:
    """Sketches of every valid Count-Min spec from all accepted calls (or stored ``calls``), and those calls."""
    calls = common.accepted_counter_calls(spark, folder, "cms") if calls is None else calls
    dims = common.cms_dims(spark, folder)
    return cms_build(calls, dims, KEY, "item", "increment"), calls


def cms_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Apply increments in seq order; reply per call with the estimate after it.

    Writes the sketches, the replies, the quarantined rows and rejected specs.
    """
    run = new_run_dir(spark, "cms_ingest")
    # The sketch and the replies each use the calls several times.
    calls = common.accepted_counter_calls(spark, folder, "cms").select("sketch_name", "seq", "item", "increment")
    calls = materialize(calls, f"{run}/calls")
    sk, replies = cms_add(empty_cms(common.cms_dims(spark, folder), KEY), calls, "item", "increment", "seq", f"{run}/added")
    save(sk, f"{run}/state/cms")
    common.counter_quarantine(spark, folder).write.parquet(f"{run}/quarantine")
    common.spec_rejections(spark, folder, "cms").write.parquet(f"{run}/spec_rejections")
    return materialize(replies.select("sketch_name", "seq", "estimate"), f"{run}/replies")


def cms_info(spark: SparkSession, folder: str) -> DataFrame:
    """Width, depth and exact total weight per valid Count-Min spec."""
    calls = common.accepted_counter_calls(spark, folder, "cms")
    totals = calls.groupBy("sketch_name").agg(F.sum("increment").cast("long").alias("total"))
    return (
        common.cms_dims(spark, folder)
        .join(totals, "sketch_name", "left")
        .select("sketch_name", "width", "depth", F.coalesce("total", F.lit(0)).cast("long").alias("total"))
    )


def item_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Per sketch and distinct item: exact weight, estimate, overestimate, total, width, depth."""
    sk, calls = build_cms(spark, folder)
    exact = calls.groupBy("sketch_name", "item").agg(F.sum("increment").cast("long").alias("exact"))
    est = cms_estimate(sk, exact, "item")
    return (
        exact.join(est, ["sketch_name", "item"])
        .join(sk.meta.select("sketch_name", "width", "depth", "total"), "sketch_name")
        .withColumn("over", F.col("estimate") - F.col("exact"))
    )


def cms_item_estimates(spark: SparkSession, folder: str) -> DataFrame:
    return item_estimates(spark, folder).select("sketch_name", "item", "exact", "estimate", "over")


def cms_frequency_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate per lookup on a valid Count-Min sketch; null for a null item."""
    sk, _ = build_cms(spark, folder)
    return cms_lookup_answers(spark, folder, sk)


def cms_lookup_answers(spark: SparkSession, folder: str, sk: Sketch) -> DataFrame:
    """Answers of ``sk`` to the lookups that name one of its sketches."""
    lookups = read_table(spark, folder, "item_lookups").join(sk.names(), "sketch_name", "left_semi")
    est = cms_estimate(sk, lookups, "item")
    return lookups.join(est, ["sketch_name", "item"], "left").select(
        "lookup_id", "sketch_name",
        F.when(F.col("item").isNotNull(), F.coalesce("estimate", F.lit(0))).cast("long").alias("estimate"),
    )


def cms_heavy_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items whose estimate reaches 1% of the sketch's exact total."""
    e = item_estimates(spark, folder)
    return e.where(F.col("estimate") >= F.col("total") * F.lit(0.01)).select("sketch_name", "item", "estimate", "total")


def cms_overestimate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per sketch: items, total, the 2/width bound, worst overestimate and bound breaches."""
    e = item_estimates(spark, folder).withColumn("bound", F.lit(2.0) / F.col("width") * F.col("total"))
    return e.groupBy("sketch_name").agg(
        F.count(F.lit(1)).alias("items"),
        F.first("total").alias("total"),
        F.first("bound").alias("bound"),
        F.max("over").alias("max_over"),
        F.count(F.when(F.col("over") > F.col("bound"), True)).alias("breaches"),
    )


def cms_increment_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Increment rows that cannot be applied, with the first failing reason."""
    return common.counter_quarantine(spark, folder)


def cms_hourly_rollup_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Hour sketches per name, summed into day sketches; daily estimates per item."""
    calls = common.accepted_counter_calls(spark, folder, "cms").withColumn("hour", utc_hour("event_ts"))
    dims = common.cms_dims(spark, folder)
    hour_dims = calls.select("sketch_name", "hour").distinct().join(dims, "sketch_name")
    hours = cms_build(calls, hour_dims, ("sketch_name", "hour"), "item", "increment")
    days = rollup(hours, ("sketch_name", "day"), utc_day("hour"), "day")
    exact = calls.withColumn("day", utc_day("event_ts")).select("sketch_name", "day", "item").distinct()
    est = cms_estimate(days, exact, "item")
    return est.join(days.meta.select("sketch_name", "day", F.col("total").alias("day_total")), ["sketch_name", "day"]).select(
        "sketch_name", "day", "item", F.col("estimate").alias("day_estimate"), "day_total"
    )


def rollup(sk: Sketch, new_by: tuple[str, ...], expr, name: str) -> Sketch:
    """Sum sketches into coarser keys: ``name`` is computed by ``expr`` from the old keys."""
    meta = sk.meta.withColumn(name, expr).groupBy(*new_by).agg(
        F.first("width").alias("width"), F.first("depth").alias("depth"),
        F.sum("total").cast("long").alias("total"), F.first("hash").alias("hash"),
    )
    cells = sk.cells.withColumn(name, expr).groupBy(*new_by, "depth_ix", "slot").agg(
        F.sum("cnt").cast("long").alias("cnt")
    )
    return Sketch("cms", tuple(new_by), meta, cells)


def cms_theme_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sketches of equal dimensions merged into one; estimates for the 100 heaviest items."""
    sk, calls = build_cms(spark, folder)
    grouped = Sketch(
        "cms", ("width", "depth"),
        sk.meta.groupBy("width", "depth").agg(F.sum("total").cast("long").alias("total"), F.first("hash").alias("hash")),
        sk.cells.join(sk.meta.select("sketch_name", "width", "depth"), "sketch_name")
        .groupBy("width", "depth", "depth_ix", "slot").agg(F.sum("cnt").cast("long").alias("cnt")),
    )
    exact = (
        calls.join(sk.meta.select("sketch_name", "width", "depth"), "sketch_name")
        .groupBy("width", "depth", "item").agg(F.sum("increment").cast("long").alias("exact"))
    )
    top = top_per_group(exact, ["width", "depth"], [F.col("exact").desc(), F.col("item").asc()], 100)
    est = cms_estimate(grouped, top, "item")
    return top.join(est, ["width", "depth", "item"]).join(
        grouped.meta.select("width", "depth", F.col("total").alias("group_total")), ["width", "depth"]
    ).select("width", "depth", "item", "exact", "estimate", "group_total")


# Reference SQL (DuckDB dialect): increment rows no Count-Min or Top-K sketch
# accepts, each copy with the first failing reason.
INCREMENT_VALIDATION_SQL = f"""
WITH spec AS ({SPEC_VALIDATION_SQL}),
valid AS (SELECT sketch_name FROM spec WHERE status = 'ok' AND family IN ('cms', 'topk')),
r AS (
  SELECT i.msg_id, i.sketch_name, i.seq,
    CASE
      WHEN v.sketch_name IS NULL THEN 'unknown_sketch'
      WHEN i.item IS NULL THEN 'null_item'
      WHEN i.increment IS NULL THEN 'null_increment'
      WHEN i.increment < 0 THEN 'negative_increment'
    END AS reason
  FROM counter_increments i LEFT JOIN valid v ON i.sketch_name = v.sketch_name
)
SELECT msg_id, sketch_name, seq, reason FROM r WHERE reason IS NOT NULL
"""

# Reference SQL (DuckDB dialect): dimensions of every valid Count-Min spec and
# the exact weight of its accepted logical calls.
CMS_INFO_SQL = f"""
WITH spec AS ({SPEC_VALIDATION_SQL}),
cms AS (SELECT sketch_name, cms_width AS width, cms_depth AS depth FROM spec WHERE status = 'ok' AND family = 'cms'),
calls AS (
  SELECT sketch_name, seq, arg_min(increment, msg_id) AS increment
  FROM counter_increments
  WHERE item IS NOT NULL AND increment IS NOT NULL AND increment >= 0
  GROUP BY sketch_name, seq
)
SELECT c.sketch_name, c.width, c.depth, coalesce(sum(k.increment), 0)::BIGINT AS total
FROM cms c LEFT JOIN calls k ON c.sketch_name = k.sketch_name
GROUP BY c.sketch_name, c.width, c.depth
"""
