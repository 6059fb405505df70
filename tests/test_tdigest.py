"""t-digests: the fixed small cases, empty digests, rank accuracy and merges."""

from __future__ import annotations

import math
import random

from sketchframe.operators.tdigest import (
    empty_tdigest,
    tdigest_add,
    tdigest_cdf,
    tdigest_info,
    tdigest_merge,
    tdigest_quantiles,
    tdigest_reset,
)


def _digests(spark, names, compression=100):
    p = spark.createDataFrame([(n, compression) for n in names], "d string, compression int")
    return empty_tdigest(p, ["d"])


def _values(spark, rows):
    return spark.createDataFrame([(d, float(v)) for d, v in rows], "d string, v double")


def _q(sk, spark, name, qs):
    df = spark.createDataFrame([(name, float(q)) for q in qs], "d string, q double")
    return {r["q"]: r["value"] for r in tdigest_quantiles(sk, df).collect()}


def _cdf(sk, spark, name, xs):
    df = spark.createDataFrame([(name, float(x)) for x in xs], "d string, x double")
    return {r["x"]: r["share"] for r in tdigest_cdf(sk, df).collect()}


def test_small_fixed_cases_and_empty(spark):
    sk = tdigest_add(_digests(spark, ["a", "empty"]), _values(spark, [("a", v) for v in (1, 1, 1, 100, 100)]), "v")
    assert _cdf(sk, spark, "a", [50])[50.0] == 0.6
    assert _q(sk, spark, "a", [0.5])[0.5] == 1.0
    q = _q(sk, spark, "empty", [0.5])
    assert math.isnan(q[0.5])
    assert math.isnan(_cdf(sk, spark, "empty", [1])[1.0])
    mm = {r["d"]: (r["min"], r["max"]) for r in sk.meta.collect()}
    assert mm["a"] == (1.0, 100.0)


def test_rank_error_is_small(spark):
    rnd = random.Random(4)
    vals = [round(rnd.lognormvariate(3, 1.2), 1) for _ in range(20000)]  # rounding makes ties
    vals += [-1.0, 0.0, 0.0, 1e9]
    sk = tdigest_add(_digests(spark, ["a"]), _values(spark, [("a", v) for v in vals]), "v")
    s = sorted(vals)
    n = len(s)
    qs = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    got = _q(sk, spark, "a", qs)
    import bisect
    prev = -math.inf
    for q in qs:
        v = got[q]
        assert v >= prev  # monotone
        prev = v
        lo, hi = bisect.bisect_left(s, v) / n, bisect.bisect_right(s, v) / n
        assert lo - 0.01 <= q <= hi + 0.01, (q, v, lo, hi)
    info = tdigest_info(sk).first()
    assert info["n"] == n and info["centroids"] <= 2 * 100 + 2


def test_merge_keeps_destination_and_reset_empties(spark):
    sk = tdigest_add(_digests(spark, ["a", "b"]), _values(spark, [("a", 1.0), ("a", 2.0), ("b", 3.0)]), "v")
    plan = spark.createDataFrame([("a", "b")], "dest string, src string")
    merged = tdigest_merge(sk, plan)
    m = {r["d"]: (r["n"], r["min"], r["max"]) for r in merged.meta.collect()}
    assert m["a"] == (3, 1.0, 3.0)
    assert m["b"] == (1, 3.0, 3.0)
    reset = tdigest_reset(merged, spark.createDataFrame([("a",)], "d string"))
    r = {x["d"]: x for x in tdigest_info(reset).collect()}
    assert r["a"]["n"] == 0 and r["a"]["centroids"] == 0 and r["a"]["compression"] == 100
    assert math.isnan(_q(reset, spark, "a", [0.5])[0.5])
