"""Lookups answered as the service would have at their moment.

A lookup is placed among the calls of the sketch that stood under its name at
that time, as one more command that changes nothing. The ordered operators then
reply to it as to any call, so no sketch is built per lookup, and a name's log
is cut into blocks however long it is. Bloom filters need no order: each of
their bits remembers when it was first set.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchframe.functions.hashing import item_key
from sketchframe.operators.bloom import bloom_add, bloom_present_since, empty_bloom
from sketchframe.operators.cms import cms_add, empty_cms
from sketchframe.operators.cuckoo import cuckoo_apply, empty_cuckoo
from sketchframe.operators.topk import topk_replay
from sketchframe.plans import bloom_jobs, common, cuckoo_jobs
from sketchframe.plans.lifetime_jobs import deletes, in_spans, replay
from sketchframe.session import materialize, new_run_dir
from sketchframe.sources.logs import bloom_calls, cuckoo_calls, read_table
from sketchframe.sources.specs import (
    BLOOM_DEFAULT_CAPACITY,
    BLOOM_DEFAULT_ERROR_RATE,
    CUCKOO_DEFAULT_BUCKET_SIZE,
    CUCKOO_DEFAULT_CAPACITY,
    CUCKOO_DEFAULT_EXPANSION,
    CUCKOO_DEFAULT_MAX_ITERATIONS,
)

LIFE = ["name", "span"]  # what tells the sketches apart that stood under one name


def declared(lives: DataFrame, params: DataFrame, family: str) -> DataFrame:
    """Lifetimes of one family with the parameters of their spec; null where a call made the sketch."""
    name, *rest = params.columns
    one = params.groupBy(F.col(name).alias("name")).agg(F.min(F.struct(*rest)).alias("p"))
    x = lives.where(F.col("made.family") == family).join(one, "name", "left")
    return x.select(*LIFE, "made", *[F.when(F.col("made_by") == "spec", F.col(f"p.{c}")).alias(c) for c in rest])


def live_calls(calls: DataFrame, times: DataFrame, lives: DataFrame, family: str) -> DataFrame:
    """``calls(name, at, kind, seq, ..)`` that reached a standing sketch of their family, with its ``span``."""
    made = lives.where(F.col("made.family") == family).select(*LIFE, F.struct("made.at", "made.kind", "made.seq").alias("made"))
    return in_spans(calls, times, "at").join(made, LIFE).where(F.struct("at", "kind", "seq") >= F.col("made")).drop("made", "kind")


def in_order(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` with their ``order`` by sketch and time, lookups last of their instant."""
    rows = rows.orderBy("family", *LIFE, "at", "look", "seq").withColumn("place", F.monotonically_increasing_id())
    rows = materialize(rows, path)
    # The number holds the partition above bit 33 and the row below it: close the gaps between partitions.
    row = F.col("place").bitwiseAND((1 << 33) - 1)
    longest = rows.agg(F.max(row)).first()[0] or 0
    return rows.withColumn("order", F.shiftright("place", 33) * (longest + 1) + row).drop("place")


def bloom_answers(spark: SparkSession, folder: str, times: DataFrame, lives: DataFrame, lookups: DataFrame, run: str) -> DataFrame:
    calls = bloom_calls(read_table(spark, folder, "bloom_adds")).where("key is not null").select(
        F.col("filter_name").alias("name"), F.col("event_ts").alias("at"), F.lit(1).alias("kind"), "seq", "key")
    calls = materialize(live_calls(calls, times, lives, "bloom"), f"{run}/bloom-calls")
    params = declared(lives, bloom_jobs.bloom_spec_params(spark, folder), "bloom").drop("made").fillna(
        {"capacity": BLOOM_DEFAULT_CAPACITY, "error_rate": BLOOM_DEFAULT_ERROR_RATE, "expansion": 1, "scaling": True})
    params = materialize(params, f"{run}/bloom-params")
    fixed = params.where("not scaling")
    _, replies = bloom_add(empty_bloom(fixed, LIFE), calls.join(fixed.select(*LIFE), LIFE), "key", "seq", f"{run}/bloom-work")
    held = calls.join(replies.where("rejected").select(*LIFE, "seq"), [*LIFE, "seq"], "left_anti")
    # A scaling filter grows with its items, so it is sized to all that it will ever hold.
    items = held.groupBy(*LIFE).agg(F.countDistinct("key").alias("items"))
    sized = params.join(items, LIFE, "left").withColumn("capacity", F.greatest("capacity", F.coalesce("items", F.lit(0))))
    since = bloom_present_since(held, sized, lookups, LIFE, "key", "at")
    present = F.coalesce(F.col("since") <= F.col("at"), F.lit(False))
    return lookups.join(since, [*LIFE, "key"], "left").select("row", present.alias("present"), F.lit(None).cast("long").alias("count"))


def ordered_answers(spark: SparkSession, folder: str, times: DataFrame, lives: DataFrame, lookups: DataFrame, run: str) -> DataFrame:
    """Answers of cuckoo filters, Count-Min and Top-K sketches."""
    changes = cuckoo_calls(read_table(spark, folder, "cuckoo_changes")).where("item is not null and nop is not null").select(
        F.col("filter_name").alias("name"), F.col("event_ts").alias("at"), F.lit(2).alias("kind"), "seq", "item",
        F.col("nop").alias("op"), F.lit(0).cast("long").alias("weight"))
    logs = [live_calls(changes, times, lives, "cuckoo").withColumn("family", F.lit("cuckoo"))]
    for family in ("cms", "topk"):
        counted = common.accepted_counter_calls(spark, folder, family).select(
            F.col("sketch_name").alias("name"), F.col("event_ts").alias("at"), F.lit(3).alias("kind"), "seq", "item",
            F.lit("add").alias("op"), F.col("increment").alias("weight"))
        logs.append(live_calls(counted, times, lives, family).withColumn("family", F.lit(family)))
    calls = reduce(DataFrame.unionByName, logs).withColumn("look", F.lit(False)).withColumn("row", F.lit(None).cast("long"))
    looks = lookups.where("item is not null").select(
        *LIFE, "at", F.col("row").alias("seq"), "item", F.lit("look").alias("op"), F.lit(0).cast("long").alias("weight"), "family",
        F.lit(True).alias("look"), "row")
    log = in_order(calls.unionByName(looks), f"{run}/log")

    def of(family: str) -> DataFrame:
        return log.where(F.col("family") == family)

    params = declared(lives, cuckoo_jobs.cuckoo_spec_params(spark, folder), "cuckoo").withColumn(
        "capacity", F.coalesce("capacity", "made.capacity")).fillna({
            "capacity": CUCKOO_DEFAULT_CAPACITY, "bucket_size": CUCKOO_DEFAULT_BUCKET_SIZE,
            "max_iterations": CUCKOO_DEFAULT_MAX_ITERATIONS, "expansion": CUCKOO_DEFAULT_EXPANSION})
    _, copies = cuckoo_apply(empty_cuckoo(params, LIFE), of("cuckoo"), cuckoo_jobs.item_bytes(), "op", "order")
    copies = copies.where("look").select("row", (F.col("copies") > 0).alias("present"), F.col("copies").alias("count"))

    sizes = declared(lives, common.cms_dims(spark, folder), "cms")
    _, estimates = cms_add(empty_cms(sizes, LIFE), of("cms"), "item", "weight", order_by="order")
    estimates = of("cms").where("look").select("order", "row").join(estimates, "order").select(
        "row", F.lit(None).cast("boolean").alias("present"), F.col("estimate").alias("count"))

    lists = declared(lives, common.topk_params(spark, folder).select("sketch_name", "k"), "topk")
    listed = topk_replay(lists, of("topk").select(*LIFE, "order", "look", "item", "weight"), LIFE, f"{run}/topk")
    listed = of("topk").where("look").select("order", "row").join(listed, "order").select(
        "row", F.col("in_top").alias("present"), "count")
    return copies.unionByName(estimates).unionByName(listed)


def lookup_replay_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every lookup answered by the sketch that stood under its name then, from the calls that had reached it.

    Where no sketch stood, ``family`` is null and the item is absent. A lookup
    without an item, or of a t-digest, has no answer.
    """
    run = new_run_dir(spark, "lookup_replay")
    lives, times = replay(spark, folder, run), deletes(spark, folder)
    rows = read_table(spark, folder, "item_lookups").select(
        "lookup_id", F.col("sketch_name").alias("name"), F.col("looked_up_at").alias("at"), "item",
        item_key("item", "item_bytes").alias("key"), F.monotonically_increasing_id().alias("row"))
    # A delete of the same instant comes before the lookup.
    rows = in_spans(rows, times, "at", after_deletes=True).join(lives.select(*LIFE, "made"), LIFE, "left")
    rows = materialize(rows.withColumn("family", F.when(F.col("made.at") <= F.col("at"), F.col("made.family"))).drop("made"), f"{run}/lookups")
    answers = bloom_answers(spark, folder, times, lives, rows.where("family = 'bloom' and key is not null"), run).unionByName(
        ordered_answers(spark, folder, times, lives, rows.where("family in ('cuckoo', 'cms', 'topk')"), run))
    none = F.col("family").isNull()
    return rows.join(answers, "row", "left").select(
        "lookup_id", F.col("name").alias("sketch_name"), "family", F.when(none, False).otherwise(F.col("present")).alias("present"),
        F.when(none, 0).otherwise(F.col("count")).cast("long").alias("count"))
