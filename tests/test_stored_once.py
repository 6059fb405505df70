"""Ordered adds move and write each call once, so that disk use stays near the size of the log."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sketchframe.operators.bloom import bloom_add, empty_bloom
from sketchframe.operators.cms import cms_add, empty_cms
from sketchframe.operators.cuckoo import cuckoo_apply, empty_cuckoo
from sketchframe.operators.topk import empty_topk, topk_add
from sketchframe.session import new_run_dir


def test_bloom_calls_are_written_once(spark):
    params = spark.createDataFrame([(f, 50, 0.01, 2, f != "c") for f in "abc"],
                                   "f string, capacity long, error_rate double, expansion int, scaling boolean")
    calls = spark.range(900).select(
        F.element_at(F.array(*map(F.lit, "abc")), (F.col("id") % 3 + 1).cast("int")).alias("f"), F.col("id").alias("seq"),
        F.concat(F.lit("item-"), F.col("id") % 700).cast("binary").alias("key"))
    run = new_run_dir(spark, "test-written-once")
    _, replies = bloom_add(empty_bloom(params, ["f"]), calls, "key", "seq", run)
    assert replies.count() == 900
    tables = [spark.read.parquet(where) for where, _, files in os.walk(run) if any(f.endswith(".parquet") for f in files)]
    assert sum(t.where("seq is not null").count() for t in tables if "seq" in t.columns) == 900


def test_cuckoo_state_is_made_from_stored_replies(spark):
    params = spark.createDataFrame([("a", 64, 2, 20, 1)], "f string, capacity long, bucket_size int, max_iterations int, expansion int")
    log = spark.createDataFrame([("a", i, "del" if i % 4 == 3 else "add", f"item-{i % 9}") for i in range(80)], "f string, seq long, op string, item string")
    key = F.col("item").cast("binary")
    stored = new_run_dir(spark, "test-replies")
    plain, expected = cuckoo_apply(empty_cuckoo(params, ["f"]), log, key, "op", "seq")
    sketch, replies = cuckoo_apply(empty_cuckoo(params, ["f"]), log, key, "op", "seq", stored)
    assert "item" not in replies.columns
    assert all(stored in file for file in sketch.cells.inputFiles())
    columns = ["f", "seq", "reply", "copies"]
    assert sorted(replies.select(columns).collect()) == sorted(expected.select(columns).collect())
    assert sorted(sketch.cells.collect()) == sorted(plain.cells.collect())


def test_counter_state_is_made_from_stored_sums(spark):
    log = new_run_dir(spark, "test-log")
    spark.range(60).selectExpr("'a' as s", "concat('item-', id * id % 13) as item", "id as w", "id as seq").write.parquet(log)
    first, second = (spark.read.parquet(log).where(f"seq % 2 = {i}") for i in (0, 1))
    counts = empty_cms(spark.createDataFrame([("a", 5, 2)], "s string, width long, depth int"), ["s"])
    best = empty_topk(spark.createDataFrame([("a", 2, 4, 1, 0.9)], "s string, k int, width long, depth int, decay double"), ["s"])
    for add, empty in ((cms_add, counts), (topk_add, best)):
        run = new_run_dir(spark, "test-sums")
        plain, gone = add(add(empty, first, "item", "w")[0], second, "item", "w")
        stored, left = add(add(empty, first, "item", "w", stored=f"{run}/1")[0], second, "item", "w", stored=f"{run}/2")
        assert not any(log in file for table in (stored.meta, stored.cells) for file in table.inputFiles())
        assert sorted(stored.meta.collect()) == sorted(plain.meta.collect())
        assert sorted(stored.cells.collect()) == sorted(plain.cells.collect())
        if gone is not None:
            assert not any(log in file for file in left.inputFiles()) and sorted(left.collect()) == sorted(gone.collect())
