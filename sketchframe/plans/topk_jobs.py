"""Top-K jobs over the increment log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchframe.functions.hashing import utc_day
from sketchframe.functions.ranking import top_per_group
from sketchframe.operators.sketch import Sketch
from sketchframe.operators.topk import empty_topk, topk_add, topk_count, topk_list, topk_merge
from sketchframe.plans import common
from sketchframe.session import materialize, new_run_dir
from sketchframe.sources.logs import read_table
from sketchframe.sources.specs import SPEC_VALIDATION_SQL
from sketchframe.sources.store import materialize_sketch

KEY = ("sketch_name",)


def build_topk(spark: SparkSession, folder: str, weighted: bool = True,
               calls: DataFrame | None = None) -> tuple[Sketch, DataFrame]:
    """Summaries of every valid Top-K spec from all accepted calls (or stored ``calls``), and those calls."""
    calls = common.accepted_counter_calls(spark, folder, "topk") if calls is None else calls
    sk, _ = topk_add(empty_topk(common.topk_params(spark, folder), KEY), calls, "item",
                     "increment" if weighted else None)
    return sk, calls


def topk_ingest_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Final list of the k heaviest items per sketch; writes state and quarantine."""
    run = new_run_dir(spark, "topk_ingest")
    sk, _ = build_topk(spark, folder)
    sk = materialize_sketch(sk, f"{run}/state/topk")
    common.counter_quarantine(spark, folder).write.parquet(f"{run}/quarantine")
    common.spec_rejections(spark, folder, "topk").write.parquet(f"{run}/spec_rejections")
    return materialize(topk_list(sk), f"{run}/list")


def topk_unweighted_add(spark: SparkSession, folder: str) -> DataFrame:
    """Lists when every accepted call counts once, whatever its increment."""
    sk, _ = build_topk(spark, folder, weighted=False)
    return topk_list(sk)


def topk_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Per lookup on a Top-K sketch: whether the item is listed, and its estimate."""
    sk, _ = build_topk(spark, folder)
    return topk_lookup_answers(spark, folder, sk)


def topk_lookup_answers(spark: SparkSession, folder: str, sk: Sketch) -> DataFrame:
    """Answers of ``sk`` to the lookups that name one of its summaries."""
    lookups = read_table(spark, folder, "item_lookups").join(sk.names(), "sketch_name", "left_semi")
    counts = topk_count(sk, lookups.where(F.col("item").isNotNull()), "item")
    listed = topk_list(sk).select("sketch_name", "item", F.lit(True).alias("_listed"))
    x = lookups.join(counts, ["sketch_name", "item"], "left").join(listed, ["sketch_name", "item"], "left")
    has = F.col("item").isNotNull()
    return x.select(
        "lookup_id", "sketch_name",
        F.when(has, F.coalesce("_listed", F.lit(False))).alias("in_top"),
        F.when(has, F.coalesce("count", F.lit(0))).cast("long").alias("count"),
    )


def topk_info(spark: SparkSession, folder: str) -> DataFrame:
    """Parameters, exact total weight and distinct items per valid Top-K spec."""
    calls = common.accepted_counter_calls(spark, folder, "topk")
    agg = calls.groupBy("sketch_name").agg(
        F.sum("increment").cast("long").alias("total"), F.countDistinct("item").alias("distinct_items")
    )
    return common.topk_params(spark, folder).join(agg, "sketch_name", "left").select(
        "sketch_name", "k", "width", "depth", "decay",
        F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        F.coalesce("distinct_items", F.lit(0)).cast("long").alias("distinct_items"),
    )


def topk_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated count next to the exact weight for every distinct item of every sketch."""
    sk, calls = build_topk(spark, folder)
    exact = calls.groupBy("sketch_name", "item").agg(F.sum("increment").cast("long").alias("exact"))
    return exact.join(topk_count(sk, exact, "item"), ["sketch_name", "item"]).select(
        "sketch_name", "item", "exact", "count"
    )


def topk_daily_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """A separate list per sketch and UTC event day, from that day's calls alone."""
    calls = common.accepted_counter_calls(spark, folder, "topk").withColumn("day", utc_day("event_ts"))
    params = calls.select("sketch_name", "day").distinct().join(common.topk_params(spark, folder), "sketch_name")
    sk, _ = topk_add(empty_topk(params, ("sketch_name", "day")), calls, "item", "increment")
    return topk_list(sk).select("sketch_name", "day", "rank", "item", "count")


def topk_daily_evictions(spark: SparkSession, folder: str) -> DataFrame:
    """Feed one UTC event day at a time; items entering and leaving each list per day.

    The loop runs once per day over all sketches together; state is written
    after each day, so lineage stays one day long.
    """
    run = new_run_dir(spark, "topk_daily")
    calls = common.accepted_counter_calls(spark, folder, "topk").withColumn("day", utc_day("event_ts"))
    calls = materialize(calls, f"{run}/calls")
    days = [r["day"] for r in calls.select("day").distinct().orderBy("day").collect()]
    sk = empty_topk(common.topk_params(spark, folder), KEY)
    for day in days:
        before = topk_list(sk).select("sketch_name", "item")
        sk, _ = topk_add(sk, calls.where(F.col("day") == F.lit(day)), "item", "increment")
        sk = materialize_sketch(sk, f"{run}/state/{day.isoformat()}")
        after = topk_list(sk).select("sketch_name", "item")
        entered = after.join(before, ["sketch_name", "item"], "left_anti").withColumn("change", F.lit("entered"))
        evicted = before.join(after, ["sketch_name", "item"], "left_anti").withColumn("change", F.lit("evicted"))
        part = entered.unionByName(evicted).withColumn("day", F.lit(day))
        part.write.mode("append").parquet(f"{run}/changes")
    if not days:
        return spark.createDataFrame([], "sketch_name string, day date, item string, change string")
    return spark.read.parquet(f"{run}/changes").select("sketch_name", "day", "item", "change")


def topk_global_merge(spark: SparkSession, folder: str) -> DataFrame:
    """All summaries with equal k merged into one leaderboard per k."""
    sk, _ = build_topk(spark, folder)
    merged = topk_merge(sk, ["k"])
    return topk_list(merged).select("k", "rank", "item", "count")


def topk_recall_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Recall of each list against the exact k heaviest items, and the worst count error."""
    sk, calls = build_topk(spark, folder)
    exact = calls.groupBy("sketch_name", "item").agg(F.sum("increment").cast("long").alias("exact"))
    k = sk.meta.select("sketch_name", "k", "total")
    exact_top = top_per_group(exact.join(k, "sketch_name"), ["sketch_name"],
                              [F.col("exact").desc(), F.col("item").asc()], F.col("k"), salt_on="item")
    listed = topk_list(sk).join(exact, ["sketch_name", "item"])
    hits = listed.join(exact_top.select("sketch_name", "item"), ["sketch_name", "item"], "left_semi")
    n_top = exact_top.groupBy("sketch_name").agg(F.count(F.lit(1)).alias("_n"))
    n_hit = hits.groupBy("sketch_name").agg(F.count(F.lit(1)).alias("_h"))
    err = listed.groupBy("sketch_name").agg(F.max(F.col("exact") - F.col("count")).alias("max_error"))
    return (
        n_top.join(k, "sketch_name").join(n_hit, "sketch_name", "left").join(err, "sketch_name", "left")
        .select("sketch_name", "k", "total",
                (F.coalesce("_h", F.lit(0)) / F.col("_n")).alias("recall"),
                F.coalesce("max_error", F.lit(0)).cast("long").alias("max_error"))
    )


# Reference SQL (DuckDB dialect): parameters of every valid Top-K spec, the
# exact weight of its accepted calls and the number of distinct items.
TOPK_INFO_SQL = f"""
WITH spec AS ({SPEC_VALIDATION_SQL}),
topk AS (
  SELECT s.sketch_name, t.topk_k::INTEGER AS k, coalesce(t.topk_width, 2000)::BIGINT AS width,
         coalesce(t.topk_depth, 7)::INTEGER AS depth, coalesce(t.topk_decay, 0.925)::DOUBLE AS decay
  FROM spec s JOIN sketch_specs t ON s.sketch_name = t.sketch_name
  WHERE s.status = 'ok' AND s.family = 'topk'
),
calls AS (
  SELECT sketch_name, seq, arg_min(increment, msg_id) AS increment, arg_min(item, msg_id) AS item
  FROM counter_increments
  WHERE item IS NOT NULL AND increment IS NOT NULL AND increment >= 0
  GROUP BY sketch_name, seq
)
SELECT t.sketch_name, t.k, t.width, t.depth, t.decay,
       coalesce(sum(c.increment), 0)::BIGINT AS total, count(DISTINCT c.item)::BIGINT AS distinct_items
FROM topk t LEFT JOIN calls c ON t.sketch_name = c.sketch_name
GROUP BY t.sketch_name, t.k, t.width, t.depth, t.decay
"""
