"""Cuckoo filter jobs over the change log and the lookups."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sketchframe.functions.hashing import utc_day
from sketchframe.functions.scan import ordered_scan
from sketchframe.operators.cuckoo import cuckoo_add_all, cuckoo_apply, cuckoo_count, cuckoo_info, empty_cuckoo, op_steps
from sketchframe.operators.sketch import Sketch
from sketchframe.plans import common
from sketchframe.session import materialize, new_run_dir
from sketchframe.sources.logs import cuckoo_calls, cuckoo_op, read_table
from sketchframe.sources.specs import (
    CUCKOO_DEFAULT_BUCKET_SIZE,
    CUCKOO_DEFAULT_CAPACITY,
    CUCKOO_DEFAULT_EXPANSION,
    CUCKOO_DEFAULT_MAX_ITERATIONS,
    SPEC_VALIDATION_SQL,
    normalized_family,
    valid_specs,
)
from sketchframe.sources.store import load, save

KEY = ("filter_name",)
STALE_HOURS = 168


def item_bytes() -> Column:
    """The cuckoo item as bytes (its UTF-8 encoding); nothing is trimmed or folded."""
    return F.col("item").cast("binary")


def cuckoo_spec_params(spark: SparkSession, folder: str) -> DataFrame:
    return valid_specs(common.specs(spark, folder), "cuckoo").select(
        F.col("sketch_name").alias("filter_name"), F.col("cuckoo_capacity").alias("capacity"),
        F.col("cuckoo_bucket_size").alias("bucket_size"), F.col("cuckoo_max_iterations").alias("max_iterations"),
        F.col("cuckoo_expansion").alias("expansion"),
    )


def cuckoo_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names that denote a cuckoo filter: any cuckoo spec row or any name in the change log."""
    s = common.specs(spark, folder).where(normalized_family("family") == "cuckoo").select(
        F.col("sketch_name").alias("filter_name"))
    return s.unionByName(read_table(spark, folder, "cuckoo_changes").select("filter_name")).distinct()


def first_creators(rows: DataFrame) -> DataFrame:
    """Per filter, the first row that may create it."""
    usable = cuckoo_op("op").isNotNull() & F.col("item").isNotNull()
    return rows.where(usable & ~F.col("no_create")).groupBy("filter_name").agg(F.min("seq").alias("_created"))


def change_status(rows: DataFrame, spec_params: DataFrame, creators: DataFrame | None = None) -> DataFrame:
    """``reason`` per row: unknown_op, null_item, missing_filter, or null when applied.

    ``creators`` are the stored :func:`first_creators` of ``rows``, if the caller has them.
    """
    rows = rows.withColumn("nop", cuckoo_op("op"))
    creators = first_creators(rows) if creators is None else creators
    declared = spec_params.select("filter_name", F.lit(True).alias("_declared"))
    x = rows.join(creators, "filter_name", "left").join(declared, "filter_name", "left")
    missing = F.col("no_create") & F.col("_declared").isNull() & (
        F.col("_created").isNull() | (F.col("seq") < F.col("_created")))
    reason = (
        F.when(F.col("nop").isNull(), F.lit("unknown_op"))
        .when(F.col("item").isNull(), F.lit("null_item"))
        .when(missing, F.lit("missing_filter"))
    )
    return x.withColumn("reason", reason).drop("_declared")


def stored_calls(calls: DataFrame, spec_params: DataFrame, run: str) -> DataFrame:
    """:func:`change_status` of ``calls``, which are written once under ``run``."""
    calls = materialize(calls, f"{run}/calls")
    return change_status(calls, materialize(spec_params, f"{run}/declared"), materialize(first_creators(calls), f"{run}/creators"))


def filter_params(spec_params: DataFrame, applied: DataFrame) -> DataFrame:
    """Spec parameters, else defaults (capacity from the creating call's hint) for auto-created filters."""
    first = applied.where(~F.col("no_create")).groupBy("filter_name").agg(
        F.min_by("capacity_hint", "seq").alias("_hint"))
    auto = first.join(spec_params.select("filter_name"), "filter_name", "left_anti").select(
        "filter_name",
        F.when(F.col("_hint") > 0, F.col("_hint")).otherwise(F.lit(CUCKOO_DEFAULT_CAPACITY)).cast("long").alias("capacity"),
        F.lit(CUCKOO_DEFAULT_BUCKET_SIZE).alias("bucket_size"),
        F.lit(CUCKOO_DEFAULT_MAX_ITERATIONS).alias("max_iterations"),
        F.lit(CUCKOO_DEFAULT_EXPANSION).alias("expansion"),
    )
    return spec_params.unionByName(auto)


@dataclass
class CuckooRun:
    run_dir: str
    sketch: Sketch
    calls: DataFrame
    replies: DataFrame


def run_changelog(spark: SparkSession, folder: str, job: str = "cuckoo_changelog") -> CuckooRun:
    """Apply the whole change log in seq order; write filters, replies, quarantine and spec rejections."""
    run = new_run_dir(spark, job)
    spec = cuckoo_spec_params(spark, folder)
    calls = stored_calls(cuckoo_calls(read_table(spark, folder, "cuckoo_changes")), spec, run)
    applied = calls.where(F.col("reason").isNull())
    params = materialize(filter_params(spec, applied), f"{run}/params")
    sk, replies = cuckoo_apply(empty_cuckoo(params, KEY), applied, item_bytes(), "nop", "seq", f"{run}/replies", ["event_ts"])
    replies = replies.select("filter_name", "seq", F.col("nop").alias("op"), "reply", "copies", "event_ts")
    save(sk, f"{run}/state/cuckoo")
    cuckoo_op_quarantine_rows(spark, folder).write.parquet(f"{run}/quarantine")
    common.spec_rejections(spark, folder, "cuckoo").write.parquet(f"{run}/spec_rejections")
    return CuckooRun(run, load(spark, f"{run}/state/cuckoo", "cuckoo"), calls, replies)


def cuckoo_changelog_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Per logical call: the reply and the item's copies after it."""
    return run_changelog(spark, folder).replies.select("filter_name", "seq", "op", "reply", "copies")


def cuckoo_op_quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    spec = cuckoo_spec_params(spark, folder)
    rows = change_status(read_table(spark, folder, "cuckoo_changes"), spec)
    return rows.where(F.col("reason").isNotNull()).select("msg_id", "filter_name", "seq", "reason")


def cuckoo_op_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows (each delivered copy) that cannot be applied, with the first failing reason."""
    return cuckoo_op_quarantine_rows(spark, folder)


def lookup_answers(spark: SparkSession, folder: str, sk: Sketch) -> DataFrame:
    """Lookups on cuckoo names with ``exists`` and ``count`` (null for a null item)."""
    lookups = read_table(spark, folder, "item_lookups").join(
        cuckoo_names(spark, folder).withColumnRenamed("filter_name", "sketch_name"), "sketch_name", "left_semi")
    has = lookups.where(F.col("item").isNotNull()).withColumn("filter_name", F.col("sketch_name"))
    counted = cuckoo_count(sk, has.select("lookup_id", "filter_name", "item"), item_bytes()).select("lookup_id", "count")
    x = lookups.join(counted, "lookup_id", "left")
    nul = F.col("item").isNull()
    cnt = F.when(nul, F.lit(None)).otherwise(F.coalesce("count", F.lit(0))).cast("long")
    return x.withColumn("count", cnt).withColumn("exists", F.when(nul, F.lit(None)).otherwise(F.col("count") > 0))


def cuckoo_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each looked-up item may be present in its cuckoo filter, and its copies."""
    sk = run_changelog(spark, folder).sketch
    return lookup_answers(spark, folder, sk).select("lookup_id", "sketch_name", "exists", "count")


def cuckoo_semi_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Lookups whose item may be present in the named cuckoo filter."""
    sk = run_changelog(spark, folder).sketch
    return lookup_answers(spark, folder, sk).where("exists").select("lookup_id", "sketch_name", "looked_up_at", "item")


def cuckoo_filter_info(spark: SparkSession, folder: str) -> DataFrame:
    """Sizing and insert/delete counters per filter, after the whole change log."""
    return cuckoo_info(run_changelog(spark, folder).sketch).select(
        "filter_name", "capacity", "n_buckets", "bucket_size", "n_filters", "max_iterations", "expansion",
        "inserted", "deleted")


def cuckoo_add_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Filters built from all add calls at once; stored copies per distinct item."""
    sk, adds = add_batch(spark, folder)
    items = adds.select("filter_name", "item").distinct()
    return cuckoo_count(sk, items, item_bytes(), "copies").select("filter_name", "item", "copies")


def add_batch(spark: SparkSession, folder: str) -> tuple[Sketch, DataFrame]:
    """Unordered filters from every add call (one per logical call), and those calls."""
    spec = cuckoo_spec_params(spark, folder)
    calls = cuckoo_calls(read_table(spark, folder, "cuckoo_changes")).where(F.col("item").isNotNull())
    adds = calls.where(F.col("nop") == "add")
    params = filter_params(spec, calls.withColumn("no_create", F.lit(False)))
    return cuckoo_add_all(empty_cuckoo(params, KEY), adds, item_bytes()), adds


def cuckoo_delete_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Deletes applied in seq order to the filters of all adds: removed or not, and copies left."""
    sk, _ = add_batch(spark, folder)
    calls = cuckoo_calls(read_table(spark, folder, "cuckoo_changes")).where(F.col("item").isNotNull())
    dels = calls.where(F.col("nop") == "del")
    _, replies = cuckoo_apply(sk, dels, item_bytes(), "nop", "seq")
    return replies.select("filter_name", "seq", F.col("reply").alias("deleted"), F.col("copies").alias("remaining"))


def cuckoo_add_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Only add-if-absent calls, in seq order from empty filters: which ones inserted."""
    spec = cuckoo_spec_params(spark, folder)
    calls = cuckoo_calls(read_table(spark, folder, "cuckoo_changes")).where(F.col("item").isNotNull())
    nx = calls.where(F.col("nop") == "addnx")
    params = filter_params(spec, calls.withColumn("no_create", F.lit(False)))
    _, replies = cuckoo_apply(empty_cuckoo(params, KEY), nx, item_bytes(), "nop", "seq")
    return replies.select("filter_name", "seq", F.col("reply").alias("added"))


def cuckoo_live_set_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per filter and UTC event day: successful adds and deletes, and copies live at day end."""
    r = run_changelog(spark, folder)
    x = r.replies.withColumn("day", utc_day("event_ts"))
    g = x.groupBy("filter_name", "day").agg(
        F.count(F.when(F.col("reply") & F.col("op").isin("add", "addnx"), True)).alias("adds"),
        F.count(F.when(F.col("reply") & (F.col("op") == "del"), True)).alias("deletes"),
    )
    w = Window.partitionBy("filter_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return g.withColumn("live_copies", F.sum(F.col("adds") - F.col("deletes")).over(w).cast("long")).select(
        "filter_name", "day", "adds", "deletes", "live_copies")


def exact_copies(applied: DataFrame) -> DataFrame:
    """The exact multiset model: each item's copies after all applied calls, in seq order."""
    a, b = op_steps(F.col("nop"))
    x = ordered_scan(applied.select("filter_name", "item", "seq", "nop"), ["filter_name", "item"], "seq", a, b,
                     block_keys=["filter_name"])
    x = x.withColumn("_n", F.col("_S") + F.greatest(F.lit(0), F.col("_M")))
    return x.groupBy("filter_name", "item").agg(F.max_by("_n", "seq").cast("long").alias("exact"))


def cuckoo_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per filter: lookups against the exact live multiset, false presences and count mismatches."""
    r = run_changelog(spark, folder)
    ans = lookup_answers(spark, folder, r.sketch).where(F.col("item").isNotNull())
    exact = exact_copies(r.calls.where(F.col("reason").isNull())).withColumnRenamed("filter_name", "sketch_name")
    x = ans.join(exact, ["sketch_name", "item"], "left").withColumn("exact", F.coalesce("exact", F.lit(0)))
    present = F.col("exact") > 0
    return x.groupBy(F.col("sketch_name").alias("filter_name")).agg(
        F.count(F.when(present, True)).alias("exact_present"),
        F.count(F.when(~present, True)).alias("exact_absent"),
        F.count(F.when(~present & F.col("exists"), True)).alias("false_present"),
        F.count(F.when(F.col("count") != F.col("exact"), True)).alias("count_mismatch"),
    )


def cuckoo_dump_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Save every filter, restore it in a new session, and compare info and lookups."""
    from sketchframe.sources.store import SketchStoreError

    r = run_changelog(spark, folder)
    path = f"{r.run_dir}/dump"
    save(r.sketch, path)
    try:
        save(r.sketch, path)
        raise AssertionError("a second save to the same path must be refused")
    except SketchStoreError:
        pass
    other = spark.newSession()
    restored = load(other, path, "cuckoo")
    before_info = cuckoo_info(r.sketch)
    after_info = cuckoo_info(restored)
    info_cols = [c for c in before_info.columns if c != "filter_name"]
    info_eq = before_info.alias("b").join(after_info.alias("a"), "filter_name", "full").select(
        "filter_name", F.coalesce(F.expr(" AND ".join(f"(b.{c} <=> a.{c})" for c in info_cols)), F.lit(False)).alias("info_equal"))
    before = lookup_answers(spark, folder, r.sketch).select("lookup_id", "sketch_name", "exists", "count")
    after = lookup_answers(other, folder, restored).select("lookup_id", F.col("exists").alias("e2"), F.col("count").alias("c2"))
    same = before.join(after, "lookup_id", "full").withColumn(
        "_same", F.col("exists").eqNullSafe(F.col("e2")) & F.col("count").eqNullSafe(F.col("c2")))
    look_eq = same.groupBy(F.col("sketch_name").alias("filter_name")).agg(F.bool_and("_same").alias("lookups_equal"))
    return info_eq.join(look_eq, "filter_name", "left").select(
        "filter_name", "info_equal", F.coalesce("lookups_equal", F.lit(True)).alias("lookups_equal"))


# Reference SQL (DuckDB dialect): cuckoo change rows that cannot be applied,
# each copy with the first failing reason. A no-create call needs a valid spec
# or an earlier call that created the filter.
OP_QUARANTINE_SQL = f"""
WITH spec AS ({SPEC_VALIDATION_SQL}),
declared AS (SELECT sketch_name FROM spec WHERE status = 'ok' AND family = 'cuckoo'),
c AS (
  SELECT *, CASE lower(trim(op))
      WHEN 'add' THEN 'add' WHEN 'insert' THEN 'add' WHEN 'addnx' THEN 'addnx'
      WHEN 'del' THEN 'del' WHEN 'delete' THEN 'del' END AS nop
  FROM cuckoo_changes
),
creators AS (
  SELECT filter_name, min(seq) AS created FROM c
  WHERE nop IS NOT NULL AND item IS NOT NULL AND NOT no_create GROUP BY filter_name
),
r AS (
  SELECT c.msg_id, c.filter_name, c.seq,
    CASE
      WHEN c.nop IS NULL THEN 'unknown_op'
      WHEN c.item IS NULL THEN 'null_item'
      WHEN c.no_create AND d.sketch_name IS NULL AND (k.created IS NULL OR c.seq < k.created) THEN 'missing_filter'
    END AS reason
  FROM c LEFT JOIN creators k ON c.filter_name = k.filter_name
         LEFT JOIN declared d ON c.filter_name = d.sketch_name
)
SELECT msg_id, filter_name, seq, reason FROM r WHERE reason IS NOT NULL
"""


def cuckoo_stale_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items that entered a live set over seven days before the last change and never left it.

    Copies are counted exactly, item by item, so collisions of filters play no part.
    """
    changes = read_table(spark, folder, "cuckoo_changes")
    calls = change_status(cuckoo_calls(changes).drop("nop"), cuckoo_spec_params(spark, folder)).where("reason is null")
    a, b = op_steps(F.col("nop"))
    calls = ordered_scan(calls.select("filter_name", "item", "seq", "event_ts", "nop"), ["filter_name", "item"], "seq", a, b,
                         block_keys=["filter_name"], exclusive=True)
    none = F.lit(0)
    after, before = F.col("_S") + F.greatest(none, F.col("_M")), F.col("_Sx") + F.greatest(none, F.col("_Mx"))
    entered = F.when((before == 0) & (after > 0), F.col("seq"))
    items = calls.groupBy("filter_name", "item").agg(
        F.max_by("event_ts", entered).alias("since"), F.max_by(after, "seq").cast("long").alias("copies"))
    last = changes.agg(F.max(F.unix_micros("event_ts"))).first()[0]
    return items.where((F.col("copies") > 0) & (F.unix_micros("since") < F.lit(last) - STALE_HOURS * 3_600_000_000))
