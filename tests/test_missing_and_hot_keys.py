"""Probes of keys without a sketch keep their rows, and splitting a hot key changes no guarantee."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from sketchframe.functions.ranking import top_per_group
from sketchframe.operators.cms import cms_build, cms_estimate
from sketchframe.operators.cuckoo import cuckoo_add_all, cuckoo_probe, empty_cuckoo
from sketchframe.operators.tdigest import empty_tdigest, tdigest_add, tdigest_cdf, tdigest_quantiles
from sketchframe.operators.topk import empty_topk, topk_add, topk_count, topk_probe


def test_probes_answer_for_keys_without_a_sketch(spark):
    asked = spark.createDataFrame([("a", "x"), ("a", "y"), ("none", "x")], "s string, item string")
    calls = spark.createDataFrame([("a", "x", 2)], "s string, item string, w long")

    cuckoo = empty_cuckoo(spark.createDataFrame([("a", 100, 2, 20, 1)], "s string, capacity long, bucket_size int, max_iterations int, expansion int"), ["s"])
    cuckoo = cuckoo_add_all(cuckoo, calls, F.col("item").cast("binary"))
    got = {(r["s"], r["item"]): (r["exists"], r["count"]) for r in cuckoo_probe(cuckoo, asked, F.col("item").cast("binary")).collect()}
    assert got == {("a", "x"): (True, 1), ("a", "y"): (False, 0), ("none", "x"): (False, 0)}

    cms = cms_build(calls, spark.createDataFrame([("a", 1000, 4)], "s string, width long, depth int"), ["s"], "item", "w")
    assert {(r["s"], r["item"]): r["estimate"] for r in cms_estimate(cms, asked, "item").collect()} == {
        ("a", "x"): 2, ("a", "y"): 0, ("none", "x"): 0}

    topk = empty_topk(spark.createDataFrame([("a", 3, 100, 4, 0.9)], "s string, k int, width long, depth int, decay double"), ["s"])
    topk, _ = topk_add(topk, calls, "item", "w")
    assert {(r["s"], r["item"]): r["count"] for r in topk_count(topk, asked, "item").collect()} == {
        ("a", "x"): 2, ("a", "y"): 0, ("none", "x"): 0}
    assert {(r["s"], r["item"]) for r in topk_probe(topk, asked, "item").where("in_top").collect()} == {("a", "x")}

    digest = tdigest_add(empty_tdigest(spark.createDataFrame([("a", 100)], "s string, compression int"), ["s"]), calls, "w")
    points = spark.createDataFrame([("a", 0.5), ("none", 0.5)], "s string, q double")
    assert {r["s"]: r["value"] for r in tdigest_quantiles(digest, points).collect()} == {"a": 2.0, "none": None}
    shares = {r["s"]: r["share"] for r in tdigest_cdf(digest, points.withColumnRenamed("q", "x")).collect()}
    assert shares == {"a": 0.0, "none": None}


def test_percentiles_hold_when_a_digest_is_cut_into_small_parts(spark):
    dice = random.Random(3)
    values = sorted(dice.lognormvariate(3, 1) for _ in range(20_000))
    rows = spark.createDataFrame([("a", v) for v in values], "s string, v double")
    empty = empty_tdigest(spark.createDataFrame([("a", 100)], "s string, compression int"), ["s"])
    points = spark.createDataFrame([("a", q) for q in (0.01, 0.25, 0.5, 0.9, 0.999)], "s string, q double")
    for part_rows in (500, 1 << 20):
        digest = tdigest_add(empty, rows, "v", part_rows=part_rows)
        for r in tdigest_quantiles(digest, points).collect():
            rank = sum(v <= r["value"] for v in values) / len(values)
            assert math.isclose(rank, r["q"], abs_tol=0.01)


def test_top_rows_are_the_same_when_a_group_is_cut_into_small_parts(spark):
    rows = spark.range(3000).select(F.pmod("id", F.lit(2)).alias("g"), F.col("id").alias("item"), F.lit(5).alias("k"))
    for part_rows in (100, 1 << 20):
        top = top_per_group(rows, ["g"], [F.col("item").desc()], F.col("k"), salt_on="item", part_rows=part_rows)
        assert sorted(r["item"] for r in top.collect()) == list(range(2990, 3000))
