"""Rollups of Count-Min sketches through a hierarchy of any depth, and alerts from daily sketches."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchframe.functions.hashing import depth_slots, utc_day
from sketchframe.operators.cms import cms_build, cms_estimate, cms_merge
from sketchframe.plans import common
from sketchframe.session import materialize, new_run_dir
from sketchframe.sources.logs import read_table
from sketchframe.sources.store import save

LEAST_SURGE = 50
WEEK = 7


def resolve_rollups(members: DataFrame, sketches: DataFrame, run: str) -> tuple[DataFrame, DataFrame]:
    """``leaves(rollup_name, sketch_name, weight)`` of sound rollups, and ``failed(rollup_name, reason)``.

    ``members(rollup_name, member_name, weight)`` form a graph and
    ``sketches(sketch_name, width, depth)`` are what it may end in. Each pass
    settles the rollups whose members are all settled, so there are as many
    passes as levels, whatever the number of rollups. What never settles
    contains itself or a rollup that does.
    """
    weight = F.coalesce("weight", F.lit(1))
    members = members.groupBy("rollup_name", "member_name").agg(F.sum(weight).alias("weight"), F.min(weight).alias("least"))
    names = members.select(F.col("rollup_name").alias("member_name"), F.lit(True).alias("nested")).distinct()
    members = members.join(names, "member_name", "left").join(sketches.withColumnRenamed("sketch_name", "member_name"), "member_name", "left")
    own = F.col("nested").isNull()
    members = materialize(members.withColumn("width", F.when(own, F.col("width"))).withColumn("depth", F.when(own, F.col("depth"))), f"{run}/members")
    settled = materialize(members.limit(0).select(
        F.col("rollup_name").alias("name"), F.col("width").alias("w"), F.col("depth").alias("d"), F.lit("").alias("reason")), f"{run}/settled")
    leaves = materialize(members.limit(0).select("rollup_name", F.col("member_name").alias("sketch_name"), "weight"), f"{run}/leaves")
    for level in count(1):
        left = members.join(settled.select(F.col("name").alias("rollup_name")), "rollup_name", "left_anti")
        known = left.join(settled, F.col("nested") & (F.col("member_name") == F.col("name")), "left")
        size = F.struct(F.coalesce("width", "w").alias("w"), F.coalesce("depth", "d").alias("d"))
        ready = known.groupBy("rollup_name").agg(
            F.bool_or(F.col("nested").isNotNull() & F.col("name").isNull()).alias("waits"),
            F.bool_or(own & F.col("width").isNull()).alias("missing"), F.bool_or(F.coalesce(F.col("reason") != "", F.lit(False))).alias("broken"),
            (F.min("least") < 0).alias("negative"), F.min(size).alias("lo"), F.max(size).alias("hi")).where("not waits")
        reason = (F.when(F.col("missing"), "missing_member").when(F.col("broken"), "failed_member")
                  .when(F.col("negative"), "negative_weight").when(F.col("lo") != F.col("hi"), "sizes_differ").otherwise(""))
        new = materialize(ready.select(F.col("rollup_name").alias("name"), "lo.w", "lo.d", reason.alias("reason")), f"{run}/settled-{level}")
        if new.isEmpty():
            break
        sound = members.join(new.where("reason = ''").select(F.col("name").alias("rollup_name")), "rollup_name")
        below = leaves.select(F.col("rollup_name").alias("member_name"), "sketch_name", F.col("weight").alias("times"))
        through = sound.where("nested").join(below, "member_name").select("rollup_name", "sketch_name", (F.col("weight") * F.col("times")).alias("weight"))
        direct = sound.where("nested is null").select("rollup_name", F.col("member_name").alias("sketch_name"), "weight")
        found = direct.unionByName(through).groupBy("rollup_name", "sketch_name").agg(F.sum("weight").alias("weight"))
        leaves = leaves.unionByName(materialize(found, f"{run}/leaves-{level}"))
        settled = settled.unionByName(new)
    failed = settled.where("reason != ''").select(F.col("name").alias("rollup_name"), "reason").unionByName(
        left.select("rollup_name", F.lit("contains_itself_or_such").alias("reason")).distinct())
    return leaves, failed


def cms_rollup_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Item estimates at every level of a hierarchy of Count-Min sketches, next to the exact weights.

    The sketch of each rollup and the failed rollups are stored.
    """
    run = new_run_dir(spark, "rollup_tree")
    dims = common.cms_dims(spark, folder)
    leaves, failed = resolve_rollups(read_table(spark, folder, "rollup_members"), dims, f"{run}/plan")
    failed.write.parquet(f"{run}/failed")
    calls = materialize(common.accepted_counter_calls(spark, folder, "cms").select("sketch_name", "item", "increment"), f"{run}/calls")
    used = leaves.select("sketch_name").distinct()
    sketch = cms_build(calls.join(used, "sketch_name", "left_semi"), dims.join(used, "sketch_name", "left_semi"), ["sketch_name"], "item", "increment")
    merged = cms_merge(sketch, leaves, "rollup_name", "sketch_name", "weight")
    rollups = leaves.select(F.col("rollup_name").alias("sketch_name")).distinct()
    merged = merged.with_frames(*(materialize(part.join(rollups, "sketch_name", "left_semi"), f"{run}/merged/{name}")
                                  for name, part in (("meta", merged.meta), ("cells", merged.cells))))
    save(merged, f"{run}/state")

    items = calls.groupBy("sketch_name", "item").agg(F.sum("increment").alias("n"))
    exact = items.join(leaves, "sketch_name").groupBy(F.col("rollup_name").alias("sketch_name"), "item").agg(
        F.sum(F.col("n") * F.col("weight")).cast("long").alias("exact"))
    exact = materialize(exact, f"{run}/exact")
    return exact.join(cms_estimate(merged, exact, "item"), ["sketch_name", "item"]).join(merged.meta.select("sketch_name", "total"), "sketch_name").select(
        F.col("sketch_name").alias("rollup_name"), "item", "exact", "estimate", "total")


def cms_daily_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Items that a sketch counted more often on one day than in the seven days before together.

    Every day has one sketch. A week is never merged as a whole: only the
    counters of items that were frequent enough on the day are added up over it.
    """
    run = new_run_dir(spark, "daily_surges")
    calls = common.accepted_counter_calls(spark, folder, "cms").withColumn("day", utc_day("event_ts"))
    calls = materialize(calls.select("sketch_name", "day", "item", "increment"), f"{run}/calls")
    dims = common.cms_dims(spark, folder)
    days = calls.select("sketch_name", "day").distinct()
    sketch = cms_build(calls, dims.join(days, "sketch_name"), ["sketch_name", "day"], "item", "increment")
    sketch = sketch.with_frames(materialize(sketch.meta, f"{run}/days/meta"), materialize(sketch.cells, f"{run}/days/cells"))
    first = F.date_add(F.lit(calls.agg(F.min("day")).first()[0]).cast("date"), WEEK)
    frequent = cms_estimate(sketch, calls.where(F.col("day") >= first), "item").where(F.col("estimate") >= LEAST_SURGE)
    frequent = materialize(frequent.withColumnRenamed("estimate", "day_estimate"), f"{run}/frequent")

    def before(day: Column) -> Column:
        return F.explode(F.sequence(F.date_sub(day, WEEK), F.date_sub(day, 1)))

    slots = frequent.join(dims, "sketch_name").select(
        "sketch_name", F.col("day").alias("on"), "item", "day_estimate",
        F.posexplode(depth_slots(F.col("item").cast("binary"), F.col("depth"), F.col("width"))).alias("depth_ix", "slot"))
    counted = slots.withColumn("day", before(F.col("on"))).join(sketch.cells, ["sketch_name", "day", "depth_ix", "slot"], "left")
    week = counted.groupBy("sketch_name", "on", "item", "day_estimate", "depth_ix").agg(F.sum(F.coalesce("cnt", F.lit(0))).alias("n"))
    week = week.groupBy("sketch_name", "on", "item", "day_estimate").agg(F.min("n").cast("long").alias("week_estimate"))
    return week.where("day_estimate > week_estimate").select("sketch_name", F.col("on").alias("day"), "item", "day_estimate", "week_estimate")
