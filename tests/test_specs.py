"""Spec validation on hand-built odd specs, against the reference SQL and fixed expectations."""

from __future__ import annotations

import math

from oracle import assert_same
from sketchframe.plans.admin_jobs import SPEC_VALIDATION_RESULT_SQL, sketch_spec_validate
from sketchframe.session import new_run_dir

COLUMNS = (
    "sketch_name string, family string, created_at timestamp, owner_team string, capacity bigint, "
    "error_rate double, expansion int, non_scaling boolean, bucket_size int, max_iterations int, "
    "cms_width bigint, cms_depth int, cms_error double, cms_probability double, topk_k int, topk_width bigint, "
    "topk_depth int, topk_decay double, compression int, notes string"
)


def _spec(name, family, **kw):
    fields = [c.split()[0] for c in COLUMNS.split(", ")]
    row = dict.fromkeys(fields)
    row.update(sketch_name=name, family=family, owner_team="t", **kw)
    return tuple(row[f] for f in fields)


def test_odd_specs(spark):
    import datetime

    ts = datetime.datetime(2026, 3, 1)
    rows = [
        _spec("b-ok", " Bloom", created_at=ts, capacity=1000, error_rate=0.01),
        _spec("b-cap0", "bloom", created_at=ts, capacity=0, error_rate=0.01),
        _spec("b-err", "BLOOM", created_at=ts, capacity=10, error_rate=1.5),
        _spec("b-err0", "bloom", created_at=ts, capacity=10, error_rate=0.0),
        _spec("c-default", "cuckoo", created_at=ts, capacity=10),
        _spec("m-both", "CMS", created_at=ts, cms_width=16, cms_depth=4, cms_error=0.01, cms_probability=0.01),
        _spec("m-prob", "cms", created_at=ts, cms_error=0.01, cms_probability=0.01),
        _spec("m-none", "cms", created_at=ts, cms_width=0, cms_depth=4),
        _spec("k-ok", " topk", created_at=ts, topk_k=30),
        _spec("k-bad", "topk", created_at=ts, topk_k=0),
        _spec("d-default", "tdigest", created_at=ts),
        _spec("d-zero", "tdigest", created_at=ts, compression=0),
        _spec("x", "hyperloglog", created_at=ts, notes="made-up family for the test"),
    ]
    folder = new_run_dir(spark, "test-specs")
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/sketch_specs.parquet")
    got = {r["sketch_name"]: (r["family"], r["status"], r["p1"], r["p2"])
           for r in sketch_spec_validate(spark, folder).collect()}
    assert got["b-ok"] == ("bloom", "ok", 1000.0, 0.01)
    assert got["b-cap0"][1] == "bad_capacity" and got["b-err"][1] == "bad_error_rate"
    assert got["b-err0"][1] == "bad_error_rate"
    assert got["c-default"] == ("cuckoo", "ok", 10.0, 2.0)
    assert got["m-both"] == ("cms", "ok", 16.0, 4.0)
    assert got["m-prob"] == ("cms", "ok", 200.0, 7.0)
    assert got["m-none"][1:] == ("bad_dimensions", None, None)
    assert got["k-ok"] == ("topk", "ok", 30.0, 14000.0)
    assert got["k-bad"][1] == "bad_k"
    assert got["d-default"][1:3] == ("ok", 100.0) and got["d-default"][3] is None
    assert got["d-zero"][1] == "bad_compression"
    assert got["x"][1] == "bad_family" and not any(isinstance(v, float) and math.isnan(v) for v in got["x"][2:] if v)
    assert_same(sketch_spec_validate(spark, folder), folder, SPEC_VALIDATION_RESULT_SQL)
