"""Bloom replies against a plain sequential model that uses the same hash positions."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from sketchframe.operators import bits, bloom
from sketchframe.operators.bloom import bloom_add, bloom_probe, empty_bloom, layer_meta, with_hashes
from sketchframe.session import new_run_dir
from sketchframe.sources.store import materialize_sketch


@pytest.fixture(autouse=True, params=["gathered", "spread", "both"])
def how_filters_are_added(request, monkeypatch):
    """Every test holds for filters that one task takes whole, for those spread over tasks, and for a mixture."""
    monkeypatch.setattr(bloom, "WHOLE_CALLS", {"gathered": 1 << 20, "spread": 0, "both": 35}[request.param])


def _layer_sizes(spark, params, n_layers):
    rows = []
    for layer in range(n_layers):
        rows += layer_meta(params, ["f"], F.lit(layer)).select("f", "layer", "capacity", "n_bits", "n_hashes").collect()
    return {(r["f"], r["layer"]): (r["capacity"], r["n_bits"], r["n_hashes"]) for r in rows}


def _positions(h1, h2, m, k):
    a = h1 % m
    b = (h2 % (m - 1)) + 1 if m > 1 else 0
    return [(a + i * b) % m for i in range(k)]


def _model(calls, hashes, sizes, scaling):
    """Sequential scalable Bloom filter: list of (f, seq) -> (is_new, rejected)."""
    out = {}
    layers = {}
    for f, seq, key in sorted(calls):
        h1, h2 = hashes[key]
        ls = layers.setdefault(f, [])

        def present(lst):
            for li, (bits, _n) in enumerate(lst):
                cap, m, k = sizes[(f, li)]
                if all(p in bits for p in _positions(h1, h2, m, k)):
                    return True
            return False

        if present(ls):
            out[(f, seq)] = (False, False)
            continue
        if not ls or ls[-1][1] >= sizes[(f, len(ls) - 1)][0]:
            if ls and not scaling[f]:
                out[(f, seq)] = (False, True)
                continue
            ls.append((set(), 0))
        li = len(ls) - 1
        cap, m, k = sizes[(f, li)]
        bits, n = ls[li]
        bits.update(_positions(h1, h2, m, k))
        ls[li] = (bits, n + 1)
        out[(f, seq)] = (True, False)
    return out


def test_bloom_add_matches_sequential_model(spark):
    # Tiny filters so that layers fill and false positives occur.
    params = spark.createDataFrame(
        [("a", 3, 0.2, 2, True), ("b", 4, 0.3, 1, True), ("c", 5, 0.25, 2, False), ("d", 2, 0.1, 3, True)],
        "f string, capacity long, error_rate double, expansion int, scaling boolean",
    )
    rows = []
    seq = 0
    for f, n_items, repeat in (("a", 40, 3), ("b", 30, 2), ("c", 25, 2), ("d", 50, 4)):
        for i in range(n_items):
            seq += 7
            rows.append((f, seq, f"item-{i % (n_items // repeat + 1)}".encode()))
    calls = spark.createDataFrame(rows, "f string, seq long, key binary")
    sk = empty_bloom(params, ["f"])
    run = new_run_dir(spark, "test-bloom-" + uuid.uuid4().hex[:6])
    sk2, replies = bloom_add(sk, calls, "key", "seq", run)
    got = {(r["f"], r["seq"]): (r["is_new"], r["rejected"]) for r in replies.collect()}

    hashed = with_hashes(calls, "key").select("key", "_h1", "_h2").distinct().collect()
    hashes = {bytes(r["key"]): (r["_h1"], r["_h2"]) for r in hashed}
    sizes = _layer_sizes(spark, params, 12)
    scaling = {"a": True, "b": True, "c": False, "d": True}
    want = _model([(f, s, bytes(k)) for f, s, k in rows], hashes, sizes, scaling)
    assert got == want

    # Every added item probes present afterwards.
    probes = calls.withColumn("id", F.col("seq"))
    answered = bloom_probe(sk2, probes, "key", ["id"]).collect()
    added = {(f, s) for (f, s), (new, _rej) in want.items() if new}
    for r in answered:
        if (r["f"], r["seq"]) in added:
            assert r["maybe"]


def test_bloom_add_continues_from_state(spark):
    """Two batches give the same replies as one batch over both."""
    params = spark.createDataFrame([("a", 4, 0.2, 2, True)], "f string, capacity long, error_rate double, expansion int, scaling boolean")
    rows = [("a", i, f"x{i % 13}".encode()) for i in range(1, 60)]
    calls = spark.createDataFrame(rows, "f string, seq long, key binary")
    run = new_run_dir(spark, "test-bloom-two")
    _, whole = bloom_add(empty_bloom(params, ["f"]), calls, "key", "seq", run + "/whole")
    sk1, first = bloom_add(empty_bloom(params, ["f"]), calls.where("seq < 30"), "key", "seq", run + "/b1")
    _, second = bloom_add(sk1, calls.where("seq >= 30"), "key", "seq", run + "/b2")
    one = sorted((r["seq"], r["is_new"], r["rejected"]) for r in whole.collect())
    two = sorted((r["seq"], r["is_new"], r["rejected"]) for r in first.unionByName(second).collect())
    assert one == two


def test_filter_of_seventy_layers_has_no_false_negative(spark):
    """Layers of ten items, filled in two batches: every item stays present, before and after a reload."""
    params = spark.createDataFrame([("a", 10, 0.001, 1, True)], "f string, capacity long, error_rate double, expansion int, scaling boolean")
    calls = spark.createDataFrame([("a", i, f"item-{i}".encode()) for i in range(760)], "f string, seq long, key binary")
    run = new_run_dir(spark, "test-bloom-layers")
    sk, _ = bloom_add(empty_bloom(params, ["f"]), calls.where("seq < 400"), "key", "seq", run + "/b1")
    sk, _ = bloom_add(materialize_sketch(sk, run + "/state"), calls.where("seq >= 400"), "key", "seq", run + "/b2")
    sk = materialize_sketch(sk, run + "/final")
    held = {r["layer"]: r["n_items"] for r in sk.meta.collect()}
    top = max(held)
    assert top >= 70 and all(held[layer] == 10 for layer in range(top))
    assert all(r["maybe"] for r in bloom_probe(sk, calls, "key", ["seq"]).collect())
    _, again = bloom_add(sk, calls.withColumn("seq", F.col("seq") + 1000), "key", "seq", run + "/b3")
    assert again.where("is_new").isEmpty()


def test_replies_do_not_depend_on_how_layers_are_cut(spark, monkeypatch):
    """Layers cut into ranges of bits, and asked in parts, answer like the sequential model."""
    monkeypatch.setattr(bits, "RANGE_BITS", 256)
    monkeypatch.setattr(bits, "PART_ROWS", 8)
    params = spark.createDataFrame(
        [("a", 5, 0.2, 1, True), ("b", 60, 0.3, 2, True), ("c", 70, 0.25, 2, False)],
        "f string, capacity long, error_rate double, expansion int, scaling boolean")
    rows = [(f, 3 * i, f"item-{i % 170}".encode()) for f in "abc" for i in range(200)]
    calls = spark.createDataFrame(rows, "f string, seq long, key binary")
    run = new_run_dir(spark, "test-bloom-ranges")
    sk, first = bloom_add(empty_bloom(params, ["f"]), calls.where("seq < 240"), "key", "seq", run + "/b1")
    sk = materialize_sketch(sk, run + "/state")
    _, second = bloom_add(sk, calls.where("seq >= 240"), "key", "seq", run + "/b2")
    got = {(r["f"], r["seq"]): (r["is_new"], r["rejected"]) for r in first.unionByName(second).collect()}
    hashes = {bytes(r["key"]): (r["_h1"], r["_h2"]) for r in with_hashes(calls, "key").select("key", "_h1", "_h2").distinct().collect()}
    assert got == _model(rows, hashes, _layer_sizes(spark, params, 40), {"a": True, "b": True, "c": False})
