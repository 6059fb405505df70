"""Count-Min sketches: sizing, the never-under guarantee, ordered replies and merges."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sketchframe.functions.hashing import depth_slots
from sketchframe.operators.cms import cms_add, cms_build, cms_estimate, cms_merge, dims_from_error, empty_cms


def test_dimensions_from_error_and_probability():
    assert dims_from_error(0.01, 0.01) == (200, 7)
    with pytest.raises(ValueError):
        dims_from_error(0.0, 0.01)


def _calls(spark, rows):
    return spark.createDataFrame(rows, "k string, seq long, item string, w long")


def _items():
    # Odd items: case, blanks, tabs, the empty string and two Unicode forms of one word.
    return ["foo", "Foo", " foo", "foo\t", "", "café", "café", "bar", "baz"]


def test_estimates_never_under_and_exact_when_wide(spark):
    rnd = random.Random(1)
    rows = [("a" if i % 3 else "b", i, rnd.choice(_items()), rnd.choice([0, 1, 2, 10 ** 12])) for i in range(400)]
    calls = _calls(spark, rows)
    exact = defaultdict(int)
    for k, _s, it, w in rows:
        exact[(k, it)] += w
    for width, depth, must_equal in ((3, 2, False), (1 << 20, 4, True)):
        dims = spark.createDataFrame([("a", width, depth), ("b", width, depth)], "k string, width long, depth int")
        sk = cms_build(calls, dims, ["k"], "item", "w")
        est = {(r["k"], r["item"]): r["estimate"] for r in cms_estimate(sk, calls, "item").collect()}
        assert set(est) == set(exact)
        for key, v in exact.items():
            assert est[key] >= v
            if must_equal:
                assert est[key] == v
        totals = {r["k"]: r["total"] for r in sk.meta.collect()}
        assert totals["a"] == sum(w for k, _s, _i, w in rows if k == "a")


def test_ordered_replies_match_sequential_model(spark):
    rnd = random.Random(5)
    rows = [("a", i, rnd.choice(_items()), rnd.choice([1, 2, 3])) for i in range(150)]
    calls = _calls(spark, rows)
    dims = spark.createDataFrame([("a", 4, 3)], "k string, width long, depth int")
    sk0 = empty_cms(dims, ["k"])
    # Start from a non-empty sketch so old counters count too.
    sk1, _ = cms_add(sk0, calls.where("seq < 40"), "item", "w")
    _, replies = cms_add(sk1, calls.where("seq >= 40"), "item", "w", order_by="seq")
    got = {r["seq"]: r["estimate"] for r in replies.collect()}

    slots_df = calls.select("item").distinct().select(
        "item", depth_slots(F.col("item").cast("binary"), F.lit(3), F.lit(4)).alias("slots"))
    slots = {r["item"]: r["slots"] for r in slots_df.collect()}
    table = defaultdict(int)
    for _k, seq, it, w in rows:
        for d, s in enumerate(slots[it]):
            table[(d, s)] += w
        if seq >= 40:
            assert got[seq] == min(table[(d, s)] for d, s in enumerate(slots[it]))
    assert len(got) == 110


def test_weighted_merge_equals_sketch_of_weighted_union(spark):
    rows = [("a", i, f"x{i % 7}", 1) for i in range(30)] + [("b", i, f"x{i % 5}", 2) for i in range(20)]
    calls = _calls(spark, rows)
    dims = spark.createDataFrame([("a", 8, 3), ("b", 8, 3), ("c", 8, 3)], "k string, width long, depth int")
    sk = cms_build(calls, dims, ["k"], "item", "w")
    plan = spark.createDataFrame([("c", "a", 2), ("c", "b", 3)], "dest string, src string, weight long")
    merged = cms_merge(sk, plan)
    union = calls.withColumn("w", F.when(F.col("k") == "a", F.col("w") * 2).otherwise(F.col("w") * 3)).withColumn(
        "k", F.lit("c"))
    direct = cms_build(union, dims.where("k = 'c'"), ["k"], "item", "w")
    cells = lambda s: sorted(tuple(r) for r in s.cells.where("k = 'c'").select("depth_ix", "slot", "cnt").collect())
    assert cells(merged) == cells(direct)
    tot = merged.meta.where("k = 'c'").first()["total"]
    assert tot == 2 * 30 + 3 * 40
    # Merging again overwrites the destination instead of adding to it.
    again = cms_merge(merged, plan)
    assert cells(again) == cells(direct)
