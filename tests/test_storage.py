"""Stored and exact bytes of sketches against the files on disk and a plain count of items."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path

import pytest

from sketchframe.plans import admin_jobs, common, tdigest_jobs
from sketchframe.plans.storage_jobs import exact_bytes, storage_report


def test_bytes_add_up_to_the_saved_files(spark, sf_small):
    built = admin_jobs.build_all(spark, sf_small)
    path = f"{built.run_dir}/save"
    saved = {(r.sketch_name, r.family) for r in admin_jobs.save_all(built, path).collect()}
    rows = storage_report(spark, sf_small, path).collect()
    assert {(r.sketch_name, r.family) for r in rows} == saved and len(rows) == len(saved)
    on_disk = sum(f.stat().st_size for f in Path(path.removeprefix("file:")).rglob("*.parquet") if f.is_file())
    assert sum(r.stored_bytes for r in rows) == pytest.approx(on_disk, abs=len(rows))

    items, samples = defaultdict(set), defaultdict(int)
    for family in ("cms", "topk"):
        for r in common.accepted_counter_calls(spark, sf_small, family).select("sketch_name", "item").collect():
            items[r.sketch_name, family].add(r.item)
    for r in tdigest_jobs.accepted_samples(spark, sf_small).select("digest_name").collect():
        samples[r.digest_name] += 1
    live = defaultdict(int)
    log = built.sketches["cuckoo"].cells.groupBy("filter_name").count().collect()
    live.update({r.filter_name: r["count"] for r in log})
    for r in rows:
        if r.family in ("cms", "topk"):
            assert r.exact_bytes == sum(len(i.encode()) + 8 for i in items[r.sketch_name, r.family])
        elif r.family == "tdigest":
            assert r.exact_bytes == 8 * samples[r.sketch_name]
        elif r.family == "cuckoo":
            assert r.exact_bytes >= 8 * live[r.sketch_name] and (r.exact_bytes > 0) == (live[r.sketch_name] > 0)
    assert any(r.family == "bloom" and r.exact_bytes > 0 for r in rows)

    # The calls that the build has stored give the same, and the logs are not read again.
    assert not any(sf_small in file for calls in built.fed.values() for file in calls.inputFiles())
    again = {(r.sketch_name, r.family): r.exact_bytes for r in exact_bytes(built.fed).collect()}
    assert again == {(r.sketch_name, r.family): r.exact_bytes for r in rows if (r.sketch_name, r.family) in again}
    assert all(r.exact_bytes == 0 for r in rows if (r.sketch_name, r.family) not in again)
