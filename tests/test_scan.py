"""The blocked running scan against a plain sequential loop."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from sketchframe.functions.scan import ordered_scan
from sketchframe.session import new_run_dir


def _model(rows):
    """Per key in seq order: S (running sum of a) and M (running max of b - S)."""
    out = {}
    state = {}
    for key, seq, a, b in sorted(rows, key=lambda r: (r[0], r[1])):
        s, m = state.get(key, (0, None))
        s += a
        m = b - s if m is None else max(m, b - s)
        state[key] = (s, m)
        out[(key, seq)] = (s, m)
    return out


def test_scan_matches_loop_across_blocks(spark):
    rnd = random.Random(7)
    rows = []
    for key in ("hot", "cold", ""):
        n = 300 if key == "hot" else 17
        seqs = rnd.sample(range(1, 10_000), n)  # gaps and unsorted arrival
        for s in seqs:
            rows.append((key, s, rnd.choice([1, -1, 0, 5]), rnd.choice([0, 1])))
    df = spark.createDataFrame(rows, "k string, seq long, a long, b long")
    # Tiny blocks force many blocks per key and the cross-block prefix.
    got = ordered_scan(df, ["k"], "seq", F.col("a"), F.col("b"), rows_per_block=8, exclusive=True).collect()
    want = _model(rows)
    assert len(got) == len(rows)
    for r in got:
        s, m = want[(r["k"], r["seq"])]
        assert r["_S"] == s
        assert r["_M"] == m
        assert r["_Sx"] == s - r["a"]


def test_closed_form_counts_equal_sequential_updates(spark):
    """n := max(n + a, b) from a start n0 equals S + greatest(n0, M)."""
    rnd = random.Random(3)
    ops = [(1, 0), (-1, 0), (0, 1)]
    rows = []
    for i in range(200):
        a, b = rnd.choice(ops)
        rows.append(("x", i, a, b))
    df = spark.createDataFrame(rows, "k string, seq long, a long, b long")
    got = {r["seq"]: r["_S"] + max(2, r["_M"])
           for r in ordered_scan(df, ["k"], "seq", F.col("a"), F.col("b"), rows_per_block=16).collect()}
    n = 2
    for _k, seq, a, b in rows:
        n = max(n + a, b)
        assert got[seq] == n


def test_scan_starts_from_earlier_values_and_moves_rows_once(spark):
    log, run = new_run_dir(spark, "test-scan-log"), new_run_dir(spark, "test-scan")
    spark.range(400).selectExpr("if(id < 300, 'hot', 'cold') as k", "id % 7 as cell", "id as seq").write.parquet(log)
    start = spark.createDataFrame([("hot", 1, 50), ("cold", 2, 60), ("cold", 99, 1)], "k string, cell long, _n0 long")
    got = ordered_scan(spark.read.parquet(log), ["k", "cell"], "seq", F.lit(1), block_keys=["k"], rows_per_block=100,
                       start=start, stored=run)
    rows = got.collect()
    assert len(rows) == 400
    seen = Counter()
    for r in sorted(rows, key=lambda r: r.seq):
        seen[r.k, r.cell] += 1
        assert r._S == seen[r.k, r.cell]
        assert r._n0 == {("hot", 1): 50, ("cold", 2): 60}.get((r.k, r.cell))
    # Rows are dealt by their cell and block at once, and not by ``k`` before.
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(k#" in plan and not re.search(r"hashpartitioning\(k#\d+, \d+\)", plan)
