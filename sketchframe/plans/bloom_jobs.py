"""Bloom filter jobs over the add log and the lookups."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchframe.functions.hashing import item_key
from sketchframe.operators.bloom import bloom_add, bloom_build, bloom_info, bloom_probe, empty_bloom
from sketchframe.operators.recent import seen_recently
from sketchframe.operators.sketch import Sketch
from sketchframe.plans import common
from sketchframe.session import commit_attempt, committed_attempt, materialize, new_run_dir
from sketchframe.sources.logs import bloom_calls, read_table
from sketchframe.sources.specs import (
    BLOOM_DEFAULT_CAPACITY,
    BLOOM_DEFAULT_ERROR_RATE,
    BLOOM_DEFAULT_EXPANSION,
    normalized_family,
    valid_specs,
)
from sketchframe.sources.store import load, save

KEY = ("filter_name",)


def bloom_spec_params(spark: SparkSession, folder: str) -> DataFrame:
    """Valid Bloom specs as filter parameters."""
    return valid_specs(common.specs(spark, folder), "bloom").select(
        F.col("sketch_name").alias("filter_name"),
        F.col("bloom_capacity").alias("capacity"),
        F.col("bloom_error_rate").alias("error_rate"),
        F.col("bloom_expansion").alias("expansion"),
        (~F.col("bloom_non_scaling")).alias("scaling"),
    )


def bloom_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names that denote a Bloom filter: any bloom spec row or any name in the add log."""
    s = common.specs(spark, folder).where(normalized_family("family") == "bloom").select(
        F.col("sketch_name").alias("filter_name"))
    a = read_table(spark, folder, "bloom_adds").select("filter_name")
    return s.unionByName(a).distinct()


def first_creators(calls: DataFrame) -> DataFrame:
    """Per filter, the first call that may create it."""
    return calls.where(F.col("key").isNotNull() & ~F.col("no_create")).groupBy("filter_name").agg(F.min("seq").alias("_created"))


def call_status(calls: DataFrame, spec_params: DataFrame, creators: DataFrame | None = None) -> DataFrame:
    """Logical calls with ``reason``: null_item, missing_filter (no_create before the filter exists), or null.

    A filter exists from its valid spec, or from its first applied call that
    may create it; one aggregate per filter finds that call, no window. Where
    the caller has stored :func:`first_creators`, Spark knows how few they are
    and need not move the calls to join them.
    """
    creators = first_creators(calls) if creators is None else creators
    declared = spec_params.select("filter_name", F.lit(True).alias("_declared"))
    x = calls.join(creators, "filter_name", "left").join(declared, "filter_name", "left")
    missing = F.col("no_create") & F.col("_declared").isNull() & (F.col("_created").isNull() | (F.col("seq") < F.col("_created")))
    reason = F.when(F.col("key").isNull(), F.lit("null_item")).when(missing, F.lit("missing_filter"))
    return x.withColumn("reason", reason).drop("_created", "_declared")


def stored_calls(calls: DataFrame, spec_params: DataFrame, run: str) -> DataFrame:
    """:func:`call_status` of ``calls``, which are written once under ``run``; keys and reasons are worked out when read."""
    calls = materialize(calls.drop("key"), f"{run}/calls").withColumn("key", item_key("item", "item_bytes"))
    return call_status(calls, materialize(spec_params, f"{run}/declared"), materialize(first_creators(calls), f"{run}/creators"))


def filter_params(spec_params: DataFrame, applied: DataFrame) -> DataFrame:
    """Parameters of every filter: its valid spec, else the defaults for auto-created ones."""
    auto = applied.select("filter_name").distinct().join(spec_params.select("filter_name"), "filter_name", "left_anti")
    auto = auto.select(
        "filter_name", F.lit(BLOOM_DEFAULT_CAPACITY).cast("long").alias("capacity"),
        F.lit(BLOOM_DEFAULT_ERROR_RATE).alias("error_rate"), F.lit(BLOOM_DEFAULT_EXPANSION).alias("expansion"),
        F.lit(True).alias("scaling"),
    )
    return spec_params.unionByName(auto)


@dataclass
class BloomRun:
    run_dir: str
    sketch: Sketch
    calls: DataFrame
    replies: DataFrame
    params: DataFrame


def run_ingest(spark: SparkSession, folder: str, job: str = "bloom_ingest", timed: bool = False) -> BloomRun:
    """Apply the whole add log in seq order; write filters, replies, quarantine and spec rejections.

    The calls keep their event time only if ``timed``.
    """
    run = new_run_dir(spark, job)
    spec_params = bloom_spec_params(spark, folder)
    adds = read_table(spark, folder, "bloom_adds")
    calls = stored_calls(bloom_calls(adds if timed else adds.drop("event_ts")), spec_params, run)
    applied = calls.where(F.col("reason").isNull())
    params = materialize(filter_params(spec_params, applied), f"{run}/params")
    sk, replies = bloom_add(empty_bloom(params, KEY), applied, "key", "seq", f"{run}/work")
    save(sk, f"{run}/state/bloom")
    replies = materialize(replies.select("filter_name", "seq", "is_new", "rejected", "layer"), f"{run}/replies")
    calls.where(F.col("reason").isNotNull()).select("msg_id", "filter_name", "seq", "reason").write.parquet(
        f"{run}/quarantine")
    common.spec_rejections(spark, folder, "bloom").write.parquet(f"{run}/spec_rejections")
    return BloomRun(run, load(spark, f"{run}/state/bloom", "bloom"), calls, replies, params)


def bloom_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Per logical call: whether its item was new to the filter, or rejected by a full one."""
    return run_ingest(spark, folder).replies.select("filter_name", "seq", "is_new", "rejected")


@dataclass
class LookupFilters:
    sketch: Sketch
    held: DataFrame
    params: DataFrame


def lookup_filters(spark: SparkSession, folder: str) -> LookupFilters:
    """Filters holding exactly the items the whole add log leaves in them, built for lookups.

    Per-call replies need the ordered layer loop of :func:`run_ingest`, but a
    lookup only asks whether an item is held. A scaling filter never rejects,
    so after the whole log it holds every distinct accepted item: one
    unordered pass builds a single layer sized to that count (at least the
    declared capacity) at the filter's error rate, so false positives stay
    within it. A non-scaling filter can reject, so its one layer goes through
    the ordered add, which for a single layer is one round. ``held`` lists
    the distinct (filter_name, key) accepted into each filter.
    """
    run = new_run_dir(spark, "bloom_lookup_filters")
    spec_params = bloom_spec_params(spark, folder)
    calls = call_status(bloom_calls(read_table(spark, folder, "bloom_adds")), spec_params)
    applied = materialize(calls.where(F.col("reason").isNull()).select("filter_name", "seq", "key"), f"{run}/applied")
    params = materialize(filter_params(spec_params, applied), f"{run}/params")
    scaling = params.where("scaling")
    distinct = applied.join(scaling.select("filter_name"), "filter_name").groupBy("filter_name").agg(
        F.countDistinct("key").alias("_distinct"))
    sized = scaling.join(distinct, "filter_name", "left").withColumn(
        "capacity", F.greatest(F.col("capacity"), F.coalesce(F.col("_distinct"), F.lit(0))).cast("long")
    ).drop("_distinct")
    bulk, _ = bloom_build(applied.join(sized.select("filter_name"), "filter_name"), sized, KEY, "key", "seq")
    fixed = params.where(~F.col("scaling"))
    held = applied.join(sized.select("filter_name"), "filter_name").select("filter_name", "key")
    both = bulk
    if fixed.limit(1).count() > 0:
        fixed_calls = applied.join(fixed.select("filter_name"), "filter_name")
        ordered, replies = bloom_add(empty_bloom(fixed, KEY), fixed_calls, "key", "seq", f"{run}/work")
        both = Sketch("bloom", KEY, bulk.meta.unionByName(ordered.meta), bulk.cells.unionByName(ordered.cells))
        kept = fixed_calls.join(replies.where(~F.col("rejected")).select("filter_name", "seq"), ["filter_name", "seq"])
        held = held.unionByName(kept.select("filter_name", "key"))
    held = held.distinct()
    save(both, f"{run}/state/bloom")
    return LookupFilters(load(spark, f"{run}/state/bloom", "bloom"), held, params)


def membership(spark: SparkSession, folder: str, sk: Sketch | None = None) -> DataFrame:
    """Lookups on Bloom names with ``maybe`` (null when the lookup has no item)."""
    if sk is None:
        sk = lookup_filters(spark, folder).sketch
    lookups = read_table(spark, folder, "item_lookups").join(
        bloom_names(spark, folder).withColumnRenamed("filter_name", "sketch_name"), "sketch_name", "left_semi")
    x = lookups.withColumn("key", item_key("item", "item_bytes")).withColumn("filter_name", F.col("sketch_name"))
    return bloom_probe(sk, x, "key", ["lookup_id"]).drop("key", "filter_name")


def bloom_membership_check(spark: SparkSession, folder: str) -> DataFrame:
    return membership(spark, folder).select("lookup_id", "sketch_name", "maybe")


LOOKUP_COLS = ("lookup_id", "sketch_name", "looked_up_at", "item", "item_bytes")


def bloom_semi_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Lookups whose item may be in the named filter (approximate semi-join)."""
    return membership(spark, folder).where(F.col("maybe")).select(*LOOKUP_COLS)


def bloom_anti_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Lookups whose item is certainly not in the named filter (approximate anti-join)."""
    return membership(spark, folder).where(~F.col("maybe")).select(*LOOKUP_COLS)


def bloom_first_seen_items(spark: SparkSession, folder: str) -> DataFrame:
    """The calls that added a new item, with the item as given: a first-seen dedup of the log."""
    r = run_ingest(spark, folder, timed=True)
    return r.replies.where("is_new").join(r.calls, ["filter_name", "seq"]).select(
        "filter_name", "seq", "event_ts", "item", "item_bytes")


def bloom_non_scaling_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted, rejected and duplicate calls per non-scaling filter."""
    r = run_ingest(spark, folder)
    ns = r.params.where(~F.col("scaling")).select("filter_name", "capacity")
    applied = r.calls.where(F.col("reason").isNull()).join(ns, "filter_name").select("filter_name", "capacity", "seq", "key")
    first = applied.groupBy("filter_name", "key").agg(F.min("seq").alias("_first"))
    replies = r.replies.join(ns.select("filter_name"), "filter_name")
    x = applied.join(first, ["filter_name", "key"]).join(replies, ["filter_name", "seq"])
    dup = ~F.col("is_new") & ~F.col("rejected") & (F.col("seq") > F.col("_first"))
    return x.groupBy("filter_name", "capacity").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("is_new"), True)).alias("accepted"),
        F.count(F.when(F.col("rejected"), True)).alias("rejected"),
        F.count(F.when(dup, True)).alias("duplicates"),
    )


def bloom_scaling_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Layers grown by scaling filters fed past their capacity, with each layer's size and items."""
    r = run_ingest(spark, folder)
    m = r.sketch.meta.where("scaling")
    grown = m.groupBy("filter_name").agg(F.max("layer").alias("_top")).where(F.col("_top") > 0)
    return m.join(grown, "filter_name", "left_semi").select(
        "filter_name", "layer", F.col("capacity").alias("layer_capacity"),
        F.col("error_rate").alias("layer_error_rate"), "n_items")


def bloom_bulk_build(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Single-layer filters from all adds, unordered: (info rows, error rows)."""
    spec_params = bloom_spec_params(spark, folder)
    calls = call_status(bloom_calls(read_table(spark, folder, "bloom_adds")), spec_params).where(
        F.col("key").isNotNull())
    distinct = calls.groupBy("filter_name").agg(F.countDistinct("key").alias("_distinct"))
    p = filter_params(spec_params, calls).join(distinct, "filter_name")
    over = F.col("_distinct") > F.col("capacity")
    errors = p.where(over & ~F.col("scaling")).select(
        "filter_name", "capacity", F.col("_distinct").alias("distinct_items"),
        F.lit("non_scaling_over_capacity").alias("reason"))
    sized = p.where(~(over & ~F.col("scaling"))).withColumn(
        "capacity", F.when(over, F.col("_distinct")).otherwise(F.col("capacity")).cast("long"))
    sk, _ = bloom_build(calls.join(sized.select("filter_name"), "filter_name"), sized, KEY, "key", "seq")
    info = bloom_info(sk).select("filter_name", "capacity", "error_rate", "n_bits", "n_hashes",
                                 F.col("n_items").cast("long"), "fill_ratio")
    return info, errors


def bloom_bulk_build_info(spark: SparkSession, folder: str) -> DataFrame:
    """Sizing and contents of unordered single-layer builds; over-capacity non-scaling filters go to errors."""
    run = new_run_dir(spark, "bloom_bulk_build")
    info, errors = bloom_bulk_build(spark, folder)
    errors.write.parquet(f"{run}/errors")
    return info


def bloom_false_positive_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Observed false-positive rate per filter against the exact set of added items."""
    r = lookup_filters(spark, folder)
    m = membership(spark, folder, r.sketch).where(F.col("item").isNotNull() | F.col("item_bytes").isNotNull())
    m = m.withColumn("key", item_key("item", "item_bytes"))
    held = r.held.select(F.col("filter_name").alias("sketch_name"), "key").withColumn("_held", F.lit(True))
    rate = r.params.select(F.col("filter_name").alias("sketch_name"), "error_rate")
    x = m.join(held, ["sketch_name", "key"], "left").withColumn("_held", F.coalesce("_held", F.lit(False)))
    g = x.groupBy("sketch_name").agg(
        F.count(F.when(F.col("_held"), True)).alias("present_lookups"),
        F.count(F.when(~F.col("_held"), True)).alias("absent_lookups"),
        F.count(F.when(~F.col("_held") & F.col("maybe"), True)).alias("false_positives"),
    )
    return g.join(rate, "sketch_name", "left").select(
        F.col("sketch_name").alias("filter_name"), "error_rate", "present_lookups", "absent_lookups",
        "false_positives",
        F.when(F.col("absent_lookups") > 0, F.col("false_positives") / F.col("absent_lookups")).alias("observed_rate"),
    )


def daily_update(spark: SparkSession, folder: str, state_dir: str, stop_after: int | None = None) -> DataFrame:
    """Apply the add log one UTC event day at a time, resuming from ``state_dir``.

    A day is written to a fresh attempt folder (filters and replies) and then
    committed by a ``_DONE`` table naming that attempt. A committed day is
    skipped, so a rerun writes nothing and a stopped run resumes at the next
    day; an attempt that died before its commit is ignored. ``stop_after``
    ends the run after that many newly applied days.
    """
    spec_params = bloom_spec_params(spark, folder)
    calls = call_status(bloom_calls(read_table(spark, folder, "bloom_adds")), spec_params)
    inputs = new_run_dir(spark, "bloom_daily_inputs")
    applied = common.stored_by_day(calls.where(F.col("reason").isNull()).drop("reason"), f"{inputs}/calls")
    params = materialize(filter_params(spec_params, applied), f"{inputs}/params")
    days = [r["day"] for r in applied.select("day").distinct().orderBy("day").collect()]
    start = empty_bloom(params, KEY)
    sk = start.with_frames(start.meta.limit(0), start.cells)
    committed = []
    done = 0
    for day in days:
        d = f"{state_dir}/day={day.isoformat()}"
        attempt = committed_attempt(spark, d)
        if attempt is None:
            if stop_after is not None and done >= stop_after:
                break
            attempt = f"{d}/attempt-{uuid.uuid4().hex[:12]}"
            todays = applied.where(F.col("day") == F.lit(day))
            # Filters first seen today get their layer 0 now.
            new = params.join(todays.select("filter_name").distinct(), "filter_name", "left_semi").join(
                sk.meta.select("filter_name").distinct(), "filter_name", "left_anti")
            sk = sk.with_frames(sk.meta.unionByName(empty_bloom(new, KEY).meta), sk.cells)
            sk2, replies = bloom_add(sk, todays, "key", "seq", f"{attempt}/work")
            save(sk2, f"{attempt}/state")
            replies.select("filter_name", "seq", "is_new", "rejected").withColumn("day", F.lit(day)).write.parquet(
                f"{attempt}/replies")
            commit_attempt(spark, d, attempt)
            done += 1
        sk = load(spark, f"{attempt}/state", "bloom")
        committed.append(f"{attempt}/replies")
    if not committed:
        return spark.createDataFrame([], "day date, filter_name string, seq bigint, is_new boolean, rejected boolean")
    return spark.read.parquet(*committed).select("day", "filter_name", "seq", "is_new", "rejected")


def bloom_daily_incremental_update(spark: SparkSession, folder: str) -> DataFrame:
    """Day-by-day application of the add log with per-day stored state; replies equal one run's."""
    state_dir = f"{new_run_dir(spark, 'bloom_daily')}"
    return daily_update(spark, folder, state_dir)


def bloom_recent_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each call's item already came to its filter within about three days; what is live at the end is stored."""
    run = new_run_dir(spark, "bloom_recent")
    calls = materialize(bloom_calls(read_table(spark, folder, "bloom_adds")).select("filter_name", "seq", "event_ts", "key"), f"{run}/calls")
    declared = bloom_spec_params(spark, folder).select("filter_name", "error_rate")
    rates = calls.select("filter_name").distinct().join(declared, "filter_name", "left").fillna(BLOOM_DEFAULT_ERROR_RATE, ["error_rate"])
    replies, live = seen_recently(calls, rates, "filter_name", "key", "seq", "event_ts", f"{run}/work")
    live.write.parquet(f"{run}/state")
    return replies
