"""Jobs across all five sketch families: specs, inventory, lookups, save, load, drop."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sketchframe.operators.bloom import bloom_add, empty_bloom
from sketchframe.operators.cuckoo import cuckoo_apply, empty_cuckoo
from sketchframe.operators.sketch import Sketch
from sketchframe.plans import bloom_jobs, cms_jobs, common, cuckoo_jobs, tdigest_jobs, topk_jobs
from sketchframe.session import materialize, new_run_dir, path_exists
from sketchframe.sources.logs import bloom_calls, cuckoo_calls, logical_calls, read_table
from sketchframe.sources.specs import SPEC_VALIDATION_SQL, resolve_specs
from sketchframe.sources.store import SketchStoreError, drop, load, materialize_sketch, save

FAMILY_KEYS = {"bloom": "filter_name", "cuckoo": "filter_name", "cms": "sketch_name", "topk": "sketch_name",
               "tdigest": "digest_name"}


# Reference SQL (DuckDB dialect) for sketch_spec_validate's output columns.
SPEC_VALIDATION_RESULT_SQL = f"SELECT sketch_name, family, status, p1, p2 FROM ({SPEC_VALIDATION_SQL})"


def sketch_spec_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Every spec with its normalized family, status and resolved main parameters."""
    return resolve_specs(common.specs(spark, folder)).select("sketch_name", "family", "status", "p1", "p2")


def _log_stats(df: DataFrame, log: str, name: str, id_col: str) -> DataFrame:
    payload = [c for c in df.columns if c not in (id_col, "received_ts")]
    per_call = df.groupBy(name, "seq").agg(
        F.count(F.lit(1)).alias("_rows"),
        (F.min(F.struct(*payload)) != F.max(F.struct(*payload))).alias("_conflict"),
        F.min("received_ts").alias("_first_rx"),
        F.min("event_ts").alias("_ev_lo"),
        F.max("event_ts").alias("_ev_hi"),
    )
    late = (F.unix_micros("_first_rx") - F.unix_micros("_ev_lo")) > F.lit(3_600_000_000)
    return per_call.groupBy(F.col(name).alias("name")).agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("_conflict"), True)).alias("conflicts"),
        F.count(F.when(late, True)).alias("late_calls"),
        F.min("_ev_lo").alias("first_event"),
        F.max("_ev_hi").alias("last_event"),
    ).select(F.lit(log).alias("log"), "*")


def command_log_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per log and name: rows, logical calls, conflicting copies, late calls and event span."""
    parts = [
        _log_stats(read_table(spark, folder, "bloom_adds"), "bloom_adds", "filter_name", "msg_id"),
        _log_stats(read_table(spark, folder, "cuckoo_changes"), "cuckoo_changes", "filter_name", "msg_id"),
        _log_stats(read_table(spark, folder, "counter_increments"), "counter_increments", "sketch_name", "msg_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class AllSketches:
    run_dir: str
    sketches: dict
    fed: dict


def counted_sketches(spark: SparkSession, folder: str, run: str) -> tuple[dict[str, Sketch], dict[str, DataFrame]]:
    """Count-Min, Top-K and t-digest sketches of the whole logs and the calls that they took, stored under ``run``.

    Redelivered rows are dropped once for all of them, and what follows reads
    the stored sketches instead of building them from the logs again.
    """
    rows = common.counter_row_status(spark, folder).where("reason is null").drop("reason", "event_ts")
    calls = logical_calls(rows, ["sketch_name", "family", "seq"], "msg_id").drop("seq", "msg_id")
    calls = materialize(calls, f"{run}/counter-calls")
    samples = tdigest_jobs.sample_status(spark, folder).where("reason is null").select("digest_name", "event_ts", "value")
    samples = materialize(samples.distinct().drop("event_ts"), f"{run}/samples")
    fed = {**{family: calls.where(F.col("family") == family).drop("family") for family in ("cms", "topk")}, "tdigest": samples}
    built = {"cms": cms_jobs.build_cms(spark, folder, fed["cms"])[0],
             "topk": topk_jobs.build_topk(spark, folder, calls=fed["topk"])[0],
             "tdigest": tdigest_jobs.build_digests(spark, folder, samples)}
    return {family: materialize_sketch(sketch, f"{run}/built/{family}") for family, sketch in built.items()}, fed


def build_all(spark: SparkSession, folder: str) -> AllSketches:
    """The five ingest jobs' sketches after their whole tables (valid specs never fed included)."""
    b = bloom_jobs.run_ingest(spark, folder)
    c = cuckoo_jobs.run_changelog(spark, folder)
    run = new_run_dir(spark, "all_sketches")
    counted, fed = counted_sketches(spark, folder, run)
    applied = {"bloom": b.calls.where("reason is null"), "cuckoo": c.calls.where("reason is null")}
    return AllSketches(run, {"bloom": b.sketch, "cuckoo": c.sketch, **counted}, {**applied, **fed})


def items_per_sketch(family: str, sk: Sketch) -> DataFrame:
    """Each sketch's item counter from its info: Bloom new items, cuckoo inserted,
    CMS and Top-K total weight, t-digest sample count."""
    key = FAMILY_KEYS[family]
    if family == "bloom":
        x = sk.meta.groupBy(key).agg(F.sum("n_items").alias("items"))
    elif family == "cuckoo":
        x = sk.meta.select(key, F.col("n_items").alias("items"))
    elif family in ("cms", "topk"):
        x = sk.meta.select(key, F.col("total").alias("items"))
    else:
        x = sk.meta.select(key, F.col("n").alias("items"))
    return x.select(F.col(key).alias("sketch_name"), F.lit(family).alias("family"), F.col("items").cast("long"))


def save_all(a: AllSketches, path: str) -> DataFrame:
    """Save every family under ``path/<family>``; refuse if any target already exists."""
    spark = next(iter(a.sketches.values())).meta.sparkSession
    if any(path_exists(spark, f"{path}/{f}") for f in a.sketches):
        raise SketchStoreError(f"refusing to overwrite existing save under {path}")
    for fam, sk in a.sketches.items():
        save(sk, f"{path}/{fam}")
    out = None
    for fam in a.sketches:
        part = items_per_sketch(fam, load(spark, f"{path}/{fam}", fam))
        out = part if out is None else out.unionByName(part)
    return out


def sketch_save_all(spark: SparkSession, folder: str) -> DataFrame:
    """Save every sketch of every family; one row per sketch with its item counter."""
    a = build_all(spark, folder)
    return save_all(a, f"{a.run_dir}/save")


def answers(spark: SparkSession, folder: str, family: str, sk: Sketch) -> DataFrame:
    """(answer_id, a, b) rows of a family's lookup or query job against ``sk``."""
    if family == "bloom":
        x = bloom_jobs.membership(spark, folder, sk)
        return x.select(F.col("lookup_id").alias("id"), F.col("maybe").cast("double").alias("a"),
                        F.lit(None).cast("double").alias("b"))
    if family == "cuckoo":
        x = cuckoo_jobs.lookup_answers(spark, folder, sk)
        return x.select(F.col("lookup_id").alias("id"), F.col("exists").cast("double").alias("a"),
                        F.col("count").cast("double").alias("b"))
    if family == "cms":
        x = cms_jobs.cms_lookup_answers(spark, folder, sk)
        return x.select(F.col("lookup_id").alias("id"), F.col("estimate").cast("double").alias("a"),
                        F.lit(None).cast("double").alias("b"))
    if family == "topk":
        x = topk_jobs.topk_lookup_answers(spark, folder, sk)
        return x.select(F.col("lookup_id").alias("id"), F.col("in_top").cast("double").alias("a"),
                        F.col("count").cast("double").alias("b"))
    x = tdigest_jobs.digest_answers(spark, folder, sk)
    return x.select(F.col("query_id").alias("id"), F.col("answer").alias("a"), F.lit(None).cast("double").alias("b"))


def _same(x: str, y: str):
    both_nan = F.isnan(F.col(x)) & F.isnan(F.col(y))
    return F.coalesce(both_nan, F.lit(False)) | F.col(x).eqNullSafe(F.col(y))


def sketch_load_all(spark: SparkSession, folder: str) -> DataFrame:
    """Save all sketches, restore them in a new session, and count answers that changed."""
    a = build_all(spark, folder)
    path = f"{a.run_dir}/save"
    save_all(a, path)
    other = spark.newSession()
    out = None
    for fam, sk in a.sketches.items():
        before = answers(spark, folder, fam, sk)
        restored = load(other, f"{path}/{fam}", fam)
        after = answers(other, folder, fam, restored).select("id", F.col("a").alias("a2"), F.col("b").alias("b2"))
        j = before.join(after, "id", "full")
        part = j.agg(
            F.count(F.lit(1)).alias("answers"),
            F.count(F.when(~(_same("a", "a2") & _same("b", "b2")), True)).alias("changed"),
        ).select(F.lit(fam).alias("family"), "answers", "changed")
        out = part if out is None else out.unionByName(part)
    return out


def sketch_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Drop every key-command target from the saved state of all families; report which existed."""
    a = build_all(spark, folder)
    save_all(a, f"{a.run_dir}/save")
    targets = read_table(spark, folder, "key_commands").select("target_name").distinct()
    hit = None
    for fam, sk in a.sketches.items():
        key = FAMILY_KEYS[fam]
        rest, existed = drop(sk, targets.withColumnRenamed("target_name", key))
        save(rest, f"{a.run_dir}/after_drop/{fam}")
        part = existed.select(F.col(key).alias("target_name"), "existed")
        hit = part if hit is None else hit.unionByName(part)
    return hit.groupBy("target_name").agg(F.bool_or("existed").alias("existed"))


def family_of_names(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup name -> family: a valid spec's family, else Bloom, else cuckoo names."""
    r = resolve_specs(common.specs(spark, folder))
    valid = r.where(F.col("status") == "ok").select(F.col("sketch_name").alias("name"), F.col("family").alias("_spec"))
    bloom = bloom_jobs.bloom_names(spark, folder).select(F.col("filter_name").alias("name"), F.lit("bloom").alias("_b"))
    cuck = cuckoo_jobs.cuckoo_names(spark, folder).select(F.col("filter_name").alias("name"), F.lit("cuckoo").alias("_c"))
    names = valid.select("name").unionByName(bloom.select("name")).unionByName(cuck.select("name")).distinct()
    x = names.join(valid, "name", "left").join(bloom, "name", "left").join(cuck, "name", "left")
    fam = F.when(F.col("_spec").isin("cms", "topk", "bloom", "cuckoo"), F.col("_spec")).otherwise(F.coalesce("_b", "_c"))
    return x.select("name", fam.alias("family")).where(F.col("family").isNotNull())


def lookup_answer_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every lookup answered by the family its name belongs to, in one batch."""
    b = bloom_jobs.membership(spark, folder).select(
        "lookup_id", F.col("maybe").alias("present"), F.lit(None).cast("long").alias("count"), F.lit("bloom").alias("_f"))
    c = cuckoo_jobs.lookup_answers(spark, folder, cuckoo_jobs.run_changelog(spark, folder).sketch).select(
        "lookup_id", F.col("exists").alias("present"), "count", F.lit("cuckoo").alias("_f"))
    m = cms_jobs.cms_frequency_lookup(spark, folder).select(
        "lookup_id", F.lit(None).cast("boolean").alias("present"), F.col("estimate").alias("count"), F.lit("cms").alias("_f"))
    t = topk_jobs.topk_lookup(spark, folder).select(
        "lookup_id", F.col("in_top").alias("present"), "count", F.lit("topk").alias("_f"))
    ans = b.unionByName(c).unionByName(m).unionByName(t)
    fams = family_of_names(spark, folder).withColumnRenamed("name", "sketch_name")
    lookups = read_table(spark, folder, "item_lookups").join(fams, "sketch_name", "left")
    x = lookups.join(ans, (lookups["lookup_id"] == ans["lookup_id"]) & (lookups["family"] == ans["_f"]), "left").drop(
        ans["lookup_id"])
    status = (
        F.when(F.col("family").isNull(), F.lit("missing_sketch"))
        .when(F.col("item").isNull() & ((F.col("family") != "bloom") | F.col("item_bytes").isNull()), F.lit("null_item"))
        .otherwise(F.lit("ok"))
    )
    ok = status == "ok"
    return x.select(
        "lookup_id", "sketch_name", "family", status.alias("status"),
        F.when(ok, F.col("present")).alias("present"), F.when(ok, F.col("count")).cast("long").alias("count"),
    )


def sketch_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every name in specs or logs: family, declared, exists, logical and accepted calls."""
    r = resolve_specs(common.specs(spark, folder))
    valid = r.where(F.col("status") == "ok").select(F.col("sketch_name").alias("name"), F.col("family").alias("_spec"))
    spec_names = common.specs(spark, folder).select(F.col("sketch_name").alias("name"))

    bspec = bloom_jobs.bloom_spec_params(spark, folder)
    bcalls = bloom_jobs.call_status(bloom_calls(read_table(spark, folder, "bloom_adds")), bspec)
    b = bcalls.groupBy(F.col("filter_name").alias("name")).agg(
        F.count(F.lit(1)).alias("_calls"), F.count(F.when(F.col("reason").isNull(), True)).alias("_acc")
    ).withColumn("_log", F.lit("bloom"))
    cspec = cuckoo_jobs.cuckoo_spec_params(spark, folder)
    ccalls = cuckoo_jobs.change_status(cuckoo_calls(read_table(spark, folder, "cuckoo_changes")).drop("nop"), cspec)
    c = ccalls.groupBy(F.col("filter_name").alias("name")).agg(
        F.count(F.lit(1)).alias("_calls"), F.count(F.when(F.col("reason").isNull(), True)).alias("_acc")
    ).withColumn("_log", F.lit("cuckoo"))
    inc = common.counter_row_status(spark, folder)
    k = logical_calls(inc, ["sketch_name", "seq"], "msg_id").groupBy(F.col("sketch_name").alias("name")).agg(
        F.count(F.lit(1)).alias("_calls"), F.count(F.when(F.col("reason").isNull(), True)).alias("_acc")
    ).withColumn("_log", F.lit("counter"))
    samples = tdigest_jobs.sample_status(spark, folder)
    d = logical_calls(samples, ["digest_name", "event_ts", "value"], "sample_id").groupBy(
        F.col("digest_name").alias("name")).agg(
        F.count(F.lit(1)).alias("_calls"), F.count(F.when(F.col("reason").isNull(), True)).alias("_acc")
    ).withColumn("_log", F.lit("digest"))
    logs = b.unionByName(c).unionByName(k).unionByName(d)
    per_name = logs.groupBy("name").agg(
        F.sum("_calls").cast("long").alias("logical_calls"), F.sum("_acc").cast("long").alias("accepted"),
        F.max(F.when(F.col("_log") == "bloom", F.col("_acc"))).alias("_bacc"),
        F.max(F.when(F.col("_log") == "cuckoo", F.col("_acc"))).alias("_cacc"),
        F.bool_or(F.col("_log") == "bloom").alias("_inb"), F.bool_or(F.col("_log") == "cuckoo").alias("_inc"),
    )
    names = spec_names.unionByName(logs.select("name")).distinct()
    x = names.join(valid, "name", "left").join(per_name, "name", "left")
    family = F.coalesce(
        F.col("_spec"),
        F.when(F.col("_inb"), F.lit("bloom")).when(F.col("_inc"), F.lit("cuckoo")),
    )
    exists = F.col("_spec").isNotNull() | (F.coalesce("_bacc", F.lit(0)) > 0) | (F.coalesce("_cacc", F.lit(0)) > 0)
    return x.select(
        F.col("name").alias("sketch_name"), family.alias("family"), F.col("_spec").isNotNull().alias("declared"),
        exists.alias("exists"), F.coalesce("logical_calls", F.lit(0)).cast("long").alias("logical_calls"),
        F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
    )


def apply_deletes(spark: SparkSession, folder: str, last: DataFrame, run: str) -> dict[str, Sketch]:
    """Save every sketch as the deletes leave it; ``last(target_name, deleted_at)`` has one row per deleted name.

    A deleted sketch is dropped. Bloom and cuckoo calls after the delete create
    their filter anew, with default parameters; calls on the other families
    have no sketch any more.
    """
    def since(table: str) -> DataFrame:
        log = read_table(spark, folder, table)
        return log.join(last, F.col("filter_name") == F.col("target_name"), "left").where(
            F.col("deleted_at").isNull() | (F.col("event_ts") > F.col("deleted_at"))).drop("target_name", "deleted_at", "event_ts")

    gone = last.select(F.col("target_name").alias("filter_name"))
    spec = bloom_jobs.bloom_spec_params(spark, folder).join(gone, "filter_name", "left_anti")
    calls = bloom_jobs.stored_calls(bloom_calls(since("bloom_adds")), spec, f"{run}/bloom").where("reason is null")
    filters = empty_bloom(bloom_jobs.filter_params(spec, calls), ["filter_name"])
    sketches = {"bloom": bloom_add(filters, calls, "key", "seq", f"{run}/bloom-work")[0]}

    spec = cuckoo_jobs.cuckoo_spec_params(spark, folder).join(gone, "filter_name", "left_anti")
    calls = cuckoo_jobs.stored_calls(cuckoo_calls(since("cuckoo_changes")), spec, f"{run}/cuckoo").where("reason is null")
    filters = empty_cuckoo(cuckoo_jobs.filter_params(spec, calls), ["filter_name"])
    sketches["cuckoo"] = cuckoo_apply(filters, calls, cuckoo_jobs.item_bytes(), "nop", "seq", f"{run}/cuckoo/replies")[0]

    for family, sketch in counted_sketches(spark, folder, run)[0].items():
        sketches[family] = drop(sketch, last.withColumnRenamed("target_name", FAMILY_KEYS[family]))[0]
    for family, sketch in sketches.items():
        save(sketch, f"{run}/state/{family}")
    return {family: load(spark, f"{run}/state/{family}", family) for family in sketches}


def key_command_apply(spark: SparkSession, folder: str) -> DataFrame:
    """DEL commands in time order: whether each target was a sketch at that time."""
    return run_deletes(spark, folder)[0]


def run_deletes(spark: SparkSession, folder: str) -> tuple[DataFrame, dict[str, Sketch]]:
    """Reply to each DEL and store what all of them leave: ``(replies, sketches)``.

    A name is a sketch at time t when a valid spec declares it and no earlier
    DEL removed it, or when a Bloom or cuckoo call with event time in
    (previous DEL, t] auto-created it.
    """
    run = new_run_dir(spark, "key_commands")
    commands = read_table(spark, folder, "key_commands").where(F.upper(F.trim("command")) == "DEL")
    turn = F.row_number().over(Window.partitionBy("target_name").orderBy("issued_at", "command_id"))
    commands = materialize(commands.withColumn("turn", turn), f"{run}/commands")
    last = materialize(commands.groupBy("target_name").agg(F.max("issued_at").alias("deleted_at")), f"{run}/last")
    valid = resolve_specs(common.specs(spark, folder)).where(F.col("status") == "ok").select(
        F.col("sketch_name").alias("target_name"), F.lit(True).alias("_declared"))
    # Only calls on the names of commands matter here.
    named = last.select(F.col("target_name").alias("filter_name"))
    adds, changes = (read_table(spark, folder, log).join(named, "filter_name", "left_semi") for log in ("bloom_adds", "cuckoo_changes"))
    bcalls = bloom_calls(adds).where(F.col("key").isNotNull() & ~F.col("no_create"))
    ccalls = cuckoo_calls(changes).where(
        F.col("nop").isNotNull() & F.col("item").isNotNull() & ~F.col("no_create"))
    creators = bcalls.select(F.col("filter_name").alias("target_name"), "event_ts").unionByName(
        ccalls.select(F.col("filter_name").alias("target_name"), "event_ts"))
    # Each call counts for the first DEL on its name that follows it.
    times = commands.groupBy("target_name").agg(F.sort_array(F.collect_list("issued_at")).alias("times"))
    follows = F.size(F.filter("times", lambda t: t < F.col("event_ts"))) + 1
    made = creators.join(times, "target_name").select("target_name", follows.alias("turn")).distinct().withColumn(
        "_made", F.lit(True))
    known = commands.join(valid, "target_name", "left").join(made, ["target_name", "turn"], "left")
    existed = (F.col("_declared").isNotNull() & (F.col("turn") == 1)) | F.col("_made").isNotNull()
    replies = known.select("command_id", "target_name", existed.alias("existed"))
    return replies, apply_deletes(spark, folder, last, run)


# Reference SQL (DuckDB dialect): per log and name, rows, logical calls,
# calls whose copies disagree, calls first received over an hour late, and the
# event-time span.
LOG_DEDUP_SQL = """
WITH calls AS (
  SELECT 'bloom_adds' AS log, filter_name AS name, seq, count(*) AS n_rows,
         count(DISTINCT {'e': event_ts, 'i': item, 'b': item_bytes, 'c': no_create}) > 1 AS conflict,
         min(received_ts) AS first_rx, min(event_ts) AS ev_lo, max(event_ts) AS ev_hi
  FROM bloom_adds GROUP BY filter_name, seq
  UNION ALL
  SELECT 'cuckoo_changes', filter_name, seq, count(*),
         count(DISTINCT {'e': event_ts, 'o': op, 'i': item, 'h': capacity_hint, 'c': no_create}) > 1,
         min(received_ts), min(event_ts), max(event_ts)
  FROM cuckoo_changes GROUP BY filter_name, seq
  UNION ALL
  SELECT 'counter_increments', sketch_name, seq, count(*),
         count(DISTINCT {'e': event_ts, 'i': item, 'n': increment}) > 1,
         min(received_ts), min(event_ts), max(event_ts)
  FROM counter_increments GROUP BY sketch_name, seq
)
SELECT log, name, sum(n_rows)::BIGINT AS rows, count(*)::BIGINT AS calls,
       count(*) FILTER (WHERE conflict)::BIGINT AS conflicts,
       count(*) FILTER (WHERE first_rx - ev_lo > INTERVAL 1 HOUR)::BIGINT AS late_calls,
       min(ev_lo) AS first_event, max(ev_hi) AS last_event
FROM calls GROUP BY log, name
"""
