"""The daily batch: replies equal the single-run jobs, a rerun writes nothing, a stopped run resumes."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from sketchframe.plans import bloom_jobs, cms_jobs, cuckoo_jobs, tdigest_jobs
from sketchframe.plans.daily_jobs import FAMILIES, daily_batch
from sketchframe.session import committed_attempt, new_run_dir
from sketchframe.sources.store import load

LOGS = {"bloom_adds": "event_ts", "cuckoo_changes": "event_ts", "counter_increments": "event_ts",
        "latency_samples": "event_ts"}


def _two_day_copy(spark, src: str) -> str:
    """The odd tables cut to their first two UTC event days, written to a fresh folder."""
    out = new_run_dir(spark, "test-daily-input")
    spark.read.parquet(f"{src}/sketch_specs.parquet").write.parquet(f"{out}/sketch_specs.parquet")
    for t, ts in LOGS.items():
        df = spark.read.parquet(f"{src}/{t}.parquet")
        df.where(F.col(ts) < F.lit("2026-03-03 00:00:00").cast("timestamp")).write.parquet(f"{out}/{t}.parquet")
    return out


def _replies(spark, state_dir, family):
    paths = [p for p in glob.glob(f"{state_dir}/day=*/{family}/attempt-*/replies")
             if os.path.exists(os.path.join(os.path.dirname(os.path.dirname(p)), "_DONE"))]
    return spark.read.parquet(*paths)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_daily_batch_equals_single_run_and_resumes(spark, odd_dir):
    folder = _two_day_copy(spark, odd_dir)
    state = new_run_dir(spark, "test-daily-state")
    part = daily_batch(spark, folder, state, stop_after=1)
    assert {(r["family"], str(r["day"])) for r in part.collect()} == {(f, "2026-03-01") for f in FAMILIES}
    full = daily_batch(spark, folder, state)
    summary = _rows(full, ["family", "day", "calls", "quarantined"])
    assert len(summary) == 10
    attempts = sorted(glob.glob(f"{state}/day=*/*/attempt-*"))
    again = daily_batch(spark, folder, state)
    assert _rows(again, ["family", "day", "calls", "quarantined"]) == summary
    assert sorted(glob.glob(f"{state}/day=*/*/attempt-*")) == attempts

    b = ["filter_name", "seq", "is_new", "rejected"]
    assert _rows(_replies(spark, state, "bloom"), b) == _rows(bloom_jobs.bloom_ingest(spark, folder), b)
    c = ["filter_name", "seq", "op", "reply", "copies"]
    assert _rows(_replies(spark, state, "cuckoo"), c) == _rows(cuckoo_jobs.cuckoo_changelog_apply(spark, folder), c)
    m = ["sketch_name", "seq", "estimate"]
    assert _rows(_replies(spark, state, "cms"), m) == _rows(cms_jobs.cms_ingest(spark, folder), m)


def _last_state(spark, state_dir, family):
    attempt = committed_attempt(spark, sorted(glob.glob(f"{state_dir}/day=*/{family}"))[-1])
    return load(spark, f"{attempt}/state", family)


def test_last_day_holds_filters_that_were_never_fed(spark, odd_dir):
    """Declared filters without a call exist in the stored state, as after a single run; bad samples count once."""
    folder = _two_day_copy(spark, odd_dir)
    spare = spark.read.parquet(f"{odd_dir}/sketch_specs.parquet")
    for family in ("bloom", "cuckoo"):
        one = spare.where((F.lower(F.trim("family")) == family) & (F.col("capacity") > 10)).orderBy("sketch_name").limit(1)
        one.withColumn("sketch_name", F.lit(f"never-fed-{family}")).write.mode("append").parquet(f"{folder}/sketch_specs.parquet")
    state = new_run_dir(spark, "test-daily-state")
    summary = {(r["family"], str(r["day"])): r["quarantined"] for r in daily_batch(spark, folder, state).collect()}
    for family in ("bloom", "cuckoo"):
        assert not _last_state(spark, state, family).meta.where(f"filter_name = 'never-fed-{family}'").isEmpty()
    bad = tdigest_jobs.sample_status(spark, folder).where("reason is not null").select(
        "digest_name", "event_ts", "value", F.to_date("event_ts").alias("day")).distinct().groupBy("day").count().collect()
    assert {str(r["day"]): r["count"] for r in bad} == {d: n for (f, d), n in summary.items() if f == "tdigest" and n}
