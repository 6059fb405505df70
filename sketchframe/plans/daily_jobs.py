"""All five ingest jobs as one daily batch per UTC event day, resuming from stored state.

Each (day, family) is applied to the state stored after the previous day and
written to a fresh attempt folder: the new sketch, the day's replies and the
day's quarantined calls. A ``_DONE`` table naming the attempt then commits it.
A committed (day, family) is skipped, so a rerun writes nothing, a stopped run
resumes at the first uncommitted one, and an attempt that died before its
commit is ignored. Because every operator continues from stored state exactly
as one long batch would, per-call replies equal those of the single-run jobs.

Acceptance of a call never depends on the day it lands in: the rules (known
op, item present, no-create only on an existing filter, valid name, finite
value) are decided once over the whole log, which is then stored by day, so a
day reads only its own calls.

The families do not depend on each other, so they run side by side.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchframe.operators.bloom import bloom_add, empty_bloom
from sketchframe.operators.cms import cms_add, empty_cms
from sketchframe.operators.cuckoo import cuckoo_apply, empty_cuckoo
from sketchframe.operators.sketch import Sketch
from sketchframe.operators.tdigest import empty_tdigest, tdigest_add
from sketchframe.operators.topk import empty_topk, topk_add
from sketchframe.plans import bloom_jobs, common, cuckoo_jobs, tdigest_jobs
from sketchframe.session import commit_attempt, committed_attempt, materialize, new_run_dir
from sketchframe.sources.logs import bloom_calls, cuckoo_calls, logical_calls, read_table
from sketchframe.sources.store import load, save

FAMILIES = ("bloom", "cuckoo", "cms", "topk", "tdigest")


@dataclass
class FamilyLog:
    """One family's calls with ``day`` and ``reason`` (null when applied), and how to apply a day."""

    key: str
    calls: DataFrame
    start: Sketch
    params: DataFrame | None = None


def family_log(spark: SparkSession, folder: str, family: str, run: str) -> FamilyLog:
    """One family's logical calls with their decision, written once for the whole run."""
    if family == "bloom":
        spec = bloom_jobs.bloom_spec_params(spark, folder)
        calls = common.stored_by_day(bloom_jobs.call_status(bloom_calls(read_table(spark, folder, "bloom_adds")), spec), run)
        params = materialize(bloom_jobs.filter_params(spec, calls.where("reason is null")), f"{run}-params")
        return FamilyLog("filter_name", calls, empty_bloom(spec, ["filter_name"]), params)
    if family == "cuckoo":
        spec = cuckoo_jobs.cuckoo_spec_params(spark, folder)
        rows = cuckoo_calls(read_table(spark, folder, "cuckoo_changes")).drop("nop")
        calls = common.stored_by_day(cuckoo_jobs.change_status(rows, spec), run)
        params = materialize(cuckoo_jobs.filter_params(spec, calls.where("reason is null")), f"{run}-params")
        return FamilyLog("filter_name", calls, empty_cuckoo(spec, ["filter_name"]), params)
    if family == "tdigest":
        # Copies of a rejected sample are one call too.
        samples = logical_calls(tdigest_jobs.sample_status(spark, folder), ["digest_name", "event_ts", "value"], "sample_id")
        start = empty_tdigest(tdigest_jobs.digest_params(spark, folder), ["digest_name"])
        return FamilyLog("digest_name", common.stored_by_day(samples, run), start)
    rows = logical_calls(common.counter_row_status(spark, folder), ["sketch_name", "seq"], "msg_id")
    if family == "topk":
        start = empty_topk(common.topk_params(spark, folder), ["sketch_name"])
        return FamilyLog("sketch_name", common.stored_by_day(rows.where(F.col("family") == "topk"), run), start)
    # Increments naming no valid Count-Min or Top-K sketch are counted with the Count-Min log.
    rows = rows.where(F.col("family").isNull() | (F.col("family") == "cms"))
    return FamilyLog("sketch_name", common.stored_by_day(rows, run), empty_cms(common.cms_dims(spark, folder), ["sketch_name"]))


def _apply_day(family: str, log: FamilyLog, sk: Sketch, todays: DataFrame, work: str) -> tuple[Sketch, DataFrame | None]:
    if family in ("bloom", "cuckoo"):
        # Filters first applied today are created now, with their declared or default parameters.
        new = log.params.join(todays.select(log.key).distinct(), log.key, "left_semi").join(
            sk.meta.select(log.key).distinct(), log.key, "left_anti")
        made = (empty_bloom(new, [log.key]) if family == "bloom" else empty_cuckoo(new, [log.key])).meta
        sk = sk.with_frames(sk.meta.unionByName(made), sk.cells)
    if family == "bloom":
        return bloom_add(sk, todays, "key", "seq", work)
    if family == "cuckoo":
        new, replies = cuckoo_apply(sk, todays, cuckoo_jobs.item_bytes(), "nop", "seq", f"{work}/replies")
        return new, replies.select("filter_name", "seq", F.col("nop").alias("op"), "reply", "copies")
    if family == "cms":
        new, replies = cms_add(sk, todays, "item", "increment", order_by="seq", stored=f"{work}/added")
        return new, replies
    if family == "topk":
        new, evicted = topk_add(sk, todays, "item", "increment", stored=work)
        return new, evicted
    return tdigest_add(sk, todays, "value"), None


def daily_family(spark: SparkSession, folder: str, state_dir: str, family: str, inputs: str,
                 stop_after: int | None = None) -> DataFrame:
    """Apply one family day by day; ``stop_after`` ends after that many newly committed days."""
    log = family_log(spark, folder, family, f"{inputs}/{family}")
    days = sorted(r["day"] for r in log.calls.select("day").distinct().collect())
    current, done, applied = log.start, [], 0
    for day in days:
        where = f"{state_dir}/day={day.isoformat()}/{family}"
        attempt = committed_attempt(spark, where)
        if attempt is None:
            if stop_after is not None and applied >= stop_after:
                break
            attempt = f"{where}/attempt-{uuid.uuid4().hex[:12]}"
            todays = log.calls.where(F.col("day") == F.lit(day))
            new, replies = _apply_day(family, log, current, todays.where("reason is null"), f"{attempt}/work")
            save(new, f"{attempt}/state")
            if replies is not None:
                replies.write.parquet(f"{attempt}/replies")
            todays.where("reason is not null").write.parquet(f"{attempt}/quarantine")
            commit_attempt(spark, where, attempt)
            applied += 1
        current = load(spark, f"{attempt}/state", log.start.kind)
        done.append(day)
    accepted = F.col("reason").isNull()
    return log.calls.where(F.col("day").isin(done)).groupBy(F.lit(family).alias("family"), "day").agg(
        F.count(F.when(accepted, True)).alias("calls"), F.count(F.when(~accepted, True)).alias("quarantined"))


def daily_batch(spark: SparkSession, folder: str, state_dir: str, stop_after: int | None = None) -> DataFrame:
    """Apply every family day by day under ``state_dir``; see :func:`daily_family`.

    Returns one row per family and day with the logical calls applied and
    the calls quarantined that day, for the days committed so far.
    """
    inputs = new_run_dir(spark, "daily_batch_inputs")
    with ThreadPoolExecutor(len(FAMILIES)) as pool:
        parts = list(pool.map(lambda f: daily_family(spark, folder, state_dir, f, inputs, stop_after), FAMILIES))
    return reduce(DataFrame.unionByName, parts)


def daily_batch_all_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Per family and UTC event day: logical calls applied and calls quarantined, applied from stored state."""
    return daily_batch(spark, folder, new_run_dir(spark, "daily_batch"))
