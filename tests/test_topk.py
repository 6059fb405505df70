"""Top-K summaries: the Misra-Gries error bound over several batches, lists and merges."""

from __future__ import annotations

import random
from collections import Counter

from sketchframe.operators.topk import empty_topk, topk_add, topk_count, topk_list, topk_merge


def _params(spark, rows):
    return spark.createDataFrame(rows, "k string, k_ int, width long, depth int, decay double").withColumnRenamed(
        "k_", "kk")


def _empty(spark, rows):
    p = spark.createDataFrame(rows, "s string, k int, width long, depth int, decay double")
    return empty_topk(p, ["s"])


def test_counts_stay_within_the_error_bound(spark):
    rnd = random.Random(2)
    # Heavy-tailed items; c = max(k, width * depth) = 6 counters, far fewer than the items.
    sk = _empty(spark, [("a", 3, 3, 2, 0.9)])
    exact = Counter()
    for batch in range(3):
        rows = [("a", f"i{int(rnd.paretovariate(1.2)) % 40}", rnd.choice([1, 1, 2])) for _ in range(300)]
        for _s, it, w in rows:
            exact[it] += w
        sk, _ev = topk_add(sk, spark.createDataFrame(rows, "s string, item string, w long"), "item", "w")
    meta = sk.meta.first()
    assert meta["total"] == sum(exact.values())
    assert meta["max_error"] <= meta["total"] / (meta["c"] + 1)
    probe = spark.createDataFrame([("a", it) for it in exact], "s string, item string")
    est = {r["item"]: r["count"] for r in topk_count(sk, probe, "item").collect()}
    for it, true in exact.items():
        assert est[it] <= true <= est[it] + meta["max_error"]
    top = [r["item"] for r in topk_list(sk).orderBy("rank").collect()]
    assert len(top) <= 3
    # Any item heavier than the bound must be listed among the counters.
    assert exact.most_common(1)[0][0] in top


def test_list_is_exact_while_items_fit(spark):
    rows = [("a", it, w) for it, w in (("x", 5), ("y", 3), ("z", 3), ("", 1), ("X", 4))]
    sk, ev = topk_add(_empty(spark, [("a", 3, 10, 1, 0.9)]), spark.createDataFrame(rows, "s string, item string, w long"),
                      "item", "w")
    top = [(r["rank"], r["item"], r["count"]) for r in topk_list(sk).orderBy("rank").collect()]
    assert top == [(1, "x", 5), (2, "X", 4), (3, "y", 3)]
    assert ev.count() == 0
    # A new heavy item pushes the third one out; the eviction is reported.
    more = spark.createDataFrame([("a", "w", 10)], "s string, item string, w long")
    sk2, ev2 = topk_add(sk, more, "item", "w")
    assert [r["item"] for r in ev2.collect()] == ["y"]
    assert [r["item"] for r in topk_list(sk2).orderBy("rank").collect()] == ["w", "x", "X"]


def test_merge_sums_counters(spark):
    sk = _empty(spark, [("a", 2, 10, 1, 0.9), ("b", 2, 10, 1, 0.9)])
    rows = [("a", "x", 3), ("a", "y", 1), ("b", "y", 5), ("b", "z", 2)]
    sk, _ = topk_add(sk, spark.createDataFrame(rows, "s string, item string, w long"), "item", "w")
    merged = topk_merge(sk, ["k"])
    top = [(r["item"], r["count"]) for r in topk_list(merged).orderBy("rank").collect()]
    assert top == [("y", 6), ("x", 3)]


def test_probe_tells_listed_items(spark):
    from sketchframe.operators.topk import topk_probe

    rows = [("a", "x", 5), ("a", "y", 3), ("a", "z", 1)]
    sk, _ = topk_add(_empty(spark, [("a", 2, 10, 1, 0.9)]), spark.createDataFrame(rows, "s string, item string, w long"),
                     "item", "w")
    probe = spark.createDataFrame([("a", "x"), ("a", "z"), ("a", "never")], "s string, item string")
    assert {r["item"]: r["in_top"] for r in topk_probe(sk, probe, "item").collect()} == {
        "x": True, "z": False, "never": False}
