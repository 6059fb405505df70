"""Cuckoo filters: sizing, and change-log replies against a sequential model."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sketchframe.operators.cuckoo import cuckoo_add_all, cuckoo_apply, cuckoo_count, cuckoo_info, empty_cuckoo, with_cell


def _params(spark, rows):
    return spark.createDataFrame(rows, "f string, capacity long, bucket_size int, max_iterations int, expansion int")


def test_sizing_follows_capacity_and_bucket_size(spark):
    sk = empty_cuckoo(_params(spark, [("a", 10, 2, 20, 1), ("b", 200, 10, 20, 4), ("c", 64000, 2, 20, 1)]), ["f"])
    info = {r["f"]: r for r in cuckoo_info(sk).collect()}
    assert info["a"]["n_buckets"] == 8 and info["a"]["bucket_size"] == 2 and info["a"]["n_filters"] == 1
    assert info["b"]["n_buckets"] == 32 and info["b"]["expansion"] == 4
    assert info["c"]["n_buckets"] == 32768
    assert info["a"]["inserted"] == 0 and info["a"]["deleted"] == 0


def test_changelog_replies_match_sequential_model(spark):
    rnd = random.Random(11)
    ops = ["add", "addnx", "del"]
    items = ["x", "X", "x ", "", "y", "z", "never-added"]
    rows = []
    for i in range(300):
        op = rnd.choice(ops)
        it = "never-added" if op == "del" and rnd.random() < 0.1 else rnd.choice(items[:-1])
        rows.append(("a" if i % 4 else "b", i, op, it))
    log = spark.createDataFrame(rows, "f string, seq long, op string, item string")
    # Few buckets and 4-bit fingerprints so that items collide.
    params = _params(spark, [("a", 4, 2, 20, 1), ("b", 4, 2, 20, 1)])
    sk0 = empty_cuckoo(params, ["f"], fp_bits=4)
    key = F.col("item").cast("binary")
    sk1, replies = cuckoo_apply(sk0, log, key, "op", "seq")
    got = {r["seq"]: (r["reply"], r["copies"]) for r in replies.collect()}

    cells = {(r["f"], r["item"]): (r["bucket"], r["fp"])
             for r in with_cell(log.select("f", "item").distinct(), sk0.meta, ["f"], key).collect()}
    counts = {}
    ins = {"a": 0, "b": 0}
    dels = {"a": 0, "b": 0}
    for f, seq, op, it in rows:
        c = (f, *cells[(f, it)])
        n = counts.get(c, 0)
        if op == "add":
            reply, n = True, n + 1
        elif op == "addnx":
            reply = n == 0
            n = 1 if n == 0 else n
        else:
            reply = n > 0
            n = max(n - 1, 0)
        counts[c] = n
        if reply and op != "del":
            ins[f] += 1
        if reply and op == "del":
            dels[f] += 1
        assert got[seq] == (reply, n), (seq, op, it)

    info = {r["f"]: r for r in cuckoo_info(sk1).collect()}
    assert info["a"]["deleted"] == dels["a"] and info["a"]["inserted"] == ins["a"] - dels["a"]
    probe = spark.createDataFrame([("a", "x"), ("a", "never-seen"), ("b", "y")], "f string, item string")
    answered = {(r["f"], r["item"]): r["count"] for r in cuckoo_count(sk1, probe, key).collect()}
    for (f, it), v in answered.items():
        assert v == counts.get((f, *cells.get((f, it), (None, None))), v)


def test_unordered_add_counts_every_copy(spark):
    params = _params(spark, [("a", 1024, 2, 20, 1)])
    adds = spark.createDataFrame([("a", "foo"), ("a", "foo"), ("a", "bar"), ("a", "")], "f string, item string")
    sk = cuckoo_add_all(empty_cuckoo(params, ["f"]), adds, F.col("item").cast("binary"))
    probe = spark.createDataFrame([("a", "foo"), ("a", "bar"), ("a", ""), ("a", "baz")], "f string, item string")
    got = {r["item"]: r["count"] for r in cuckoo_count(sk, probe, F.col("item").cast("binary")).collect()}
    assert got["foo"] == 2 and got["bar"] == 1 and got[""] == 1 and got["baz"] == 0


def test_probe_and_bloom_style_filters(spark):
    from sketchframe.operators.bloom import bloom_anti, bloom_build, bloom_semi
    from sketchframe.operators.cuckoo import cuckoo_probe

    adds = spark.createDataFrame([("a", "foo"), ("a", "foo"), ("a", "")], "f string, item string")
    key = F.col("item").cast("binary")
    sk = cuckoo_add_all(empty_cuckoo(_params(spark, [("a", 1024, 2, 20, 1)]), ["f"]), adds, key)
    probe = spark.createDataFrame([(1, "a", "foo"), (2, "a", None), (3, "a", "bar")], "id int, f string, item string")
    got = {r["id"]: (r["exists"], r["count"]) for r in cuckoo_probe(sk, probe, key).collect()}
    assert got == {1: (True, 2), 2: (None, None), 3: (False, 0)}

    calls = adds.withColumn("key", key).withColumn("seq", F.lit(1).cast("long"))
    params = spark.createDataFrame([("a", 100, 0.01)], "f string, capacity long, error_rate double")
    bsk, _ = bloom_build(calls, params, ["f"], "key", "seq")
    rows = probe.withColumn("key", key)
    assert {r["id"] for r in bloom_semi(bsk, rows, "key", ["id"]).collect()} == {1}
    assert {r["id"] for r in bloom_anti(bsk, rows, "key", ["id"]).collect()} <= {3}
