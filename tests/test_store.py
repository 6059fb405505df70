"""Saving and loading sketches: exact round trips and refused overwrites."""

from __future__ import annotations

import pytest

from sketchframe.operators.cms import cms_build, cms_estimate
from sketchframe.session import new_run_dir
from sketchframe.sources.store import SketchStoreError, drop, load, save


def test_round_trip_answers_the_same(spark):
    calls = spark.createDataFrame([("a", "x", 2), ("a", "y", 1), ("b", "x", 5)], "k string, item string, w long")
    dims = spark.createDataFrame([("a", 16, 4), ("b", 16, 4), ("c", 16, 4)], "k string, width long, depth int")
    sk = cms_build(calls, dims, ["k"], "item", "w")
    path = new_run_dir(spark, "test-store") + "/cms"
    save(sk, path)
    with pytest.raises(SketchStoreError):
        save(sk, path)
    with pytest.raises(SketchStoreError):
        load(spark, path, "bloom")
    back = load(spark, path, "cms")
    assert back.by == ("k",)
    probe = calls.select("k", "item")
    before = sorted(tuple(r) for r in cms_estimate(sk, probe, "item").collect())
    after = sorted(tuple(r) for r in cms_estimate(back, probe, "item").collect())
    assert before == after
    rest, existed = drop(back, spark.createDataFrame([("a",), ("zz",)], "k string"))
    assert {r["k"]: r["existed"] for r in existed.collect()} == {"a": True, "zz": False}
    assert sorted(r["k"] for r in rest.meta.collect()) == ["b", "c"]
