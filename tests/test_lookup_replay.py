"""Lookups answered as of their moment, against a plain replay."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

from sketchframe.operators.bloom import bloom_present_since
from sketchframe.operators.topk import topk_replay
from sketchframe.plans import common
from sketchframe.plans.lifetime_jobs import sketch_lifetimes
from sketchframe.plans.replay_jobs import lookup_replay_as_of
from sketchframe.session import new_run_dir
from sketchframe.sources.logs import bloom_calls, cuckoo_calls


def test_lists_are_followed_across_slices(spark):
    dice = Random(5)
    rows, want = [], {}
    totals = defaultdict(Counter)
    for order in range(3000):
        name, item = dice.choice("aab"), str(int(dice.paretovariate(0.7)) % 40)
        look = dice.random() < 0.2
        weight = 0 if look else dice.choice([0, 1, 1, 5])
        rows.append((name, order, look, item, weight))
        if look:
            best = sorted(totals[name].items(), key=lambda c: (-c[1], c[0]))[:4 if name == "a" else 50]
            want[order] = (item in dict(best), totals[name][item])
        else:
            totals[name][item] += weight
    log = spark.createDataFrame(rows, "name string, order long, look boolean, item string, weight long")
    sizes = spark.createDataFrame([("a", 4), ("b", 50)], "name string, k int")
    got = topk_replay(sizes, log, ["name"], new_run_dir(spark, "test-lists"), slice_rows=70).collect()
    assert {r.order: (r.in_top, r["count"]) for r in got} == want


def test_items_are_present_from_their_first_call(spark):
    calls = spark.createDataFrame([("f", f"i{i % 500}".encode(), i) for i in range(1000)], "name string, key binary, at long")
    params = spark.createDataFrame([("f", 500, 0.01), ("empty", 10, 0.01)], "name string, capacity long, error_rate double")
    probes = spark.createDataFrame([(n, f"i{i}".encode()) for n in ("f", "empty") for i in range(2500)], "name string, key binary")
    got = {(r.name, bytes(r.key)): r.since for r in bloom_present_since(calls, params, probes, ["name"], "key", "at").collect()}
    early = [i for i in range(500) if got["f", f"i{i}".encode()] < i]
    assert all(got["f", f"i{i}".encode()] <= i for i in range(500)) and len(early) < 15
    assert len(got) - 500 < 50 and not any(name == "empty" for name, _ in got)


def test_lookups_see_only_what_came_before_them(spark, sf_small):
    lives = defaultdict(list)
    for r in sketch_lifetimes(spark, sf_small).collect():
        lives[r.sketch_name].append(r)
    calls = defaultdict(list)
    for r in bloom_calls(spark.read.parquet(f"{sf_small}/bloom_adds.parquet")).where("key is not null").collect():
        calls["bloom", r.filter_name].append((r.event_ts, r.seq, bytes(r.key), "add", 0))
    for r in cuckoo_calls(spark.read.parquet(f"{sf_small}/cuckoo_changes.parquet")).where("item is not null and nop is not null").collect():
        calls["cuckoo", r.filter_name].append((r.event_ts, r.seq, r.item.encode(), r.nop, 0))
    for family in ("cms", "topk"):
        for r in common.accepted_counter_calls(spark, sf_small, family).collect():
            calls[family, r.sketch_name].append((r.event_ts, r.seq, r.item.encode(), "add", r.increment))
    for log in calls.values():
        log.sort(key=lambda c: c[:2])
    sizes = {r.sketch_name: r.k for r in common.topk_params(spark, sf_small).collect()}

    got = {r.lookup_id: r for r in lookup_replay_as_of(spark, sf_small).collect()}
    lookups = spark.read.parquet(f"{sf_small}/item_lookups.parquet").collect()
    assert len(got) == len(lookups)
    seen, absent, wrong, above = Counter(), 0, 0, 0
    for look in lookups:
        answer = got[look.lookup_id]
        at = look.looked_up_at
        life = next((x for x in lives[look.sketch_name] if x.made_at <= at and (x.removed_at is None or x.removed_at > at)), None)
        if life is None:
            assert (answer.family, answer.present, answer["count"]) == (None, False, 0)
            continue
        assert answer.family == life.family
        seen[life.family] += 1
        item = look.item.encode() if look.item is not None else look.item_bytes if life.family == "bloom" else None
        if item is None or life.family == "tdigest":
            assert (answer.present, answer["count"]) == (None, None)
            continue
        log = [c for c in calls[life.family, look.sketch_name] if life.made_at <= c[0] <= at]
        if life.family == "bloom":
            held = bytes(item) in {c[2] for c in log}
            assert answer["count"] is None and (answer.present or not held)
            absent, wrong = absent + (not held), wrong + (answer.present and not held)
        elif life.family == "cuckoo":
            n = 0
            for op in (c[3] for c in log if c[2] == item):
                n = n + 1 if op == "add" else max(n, 1) if op == "addnx" else max(n - 1, 0)
            assert (answer.present, answer["count"]) == (n > 0, n)
        else:
            totals = Counter()
            for c in log:
                totals[c[2]] += c[4]
            if life.family == "cms":
                assert answer.present is None and answer["count"] >= totals[item]
                above += answer["count"] > totals[item]
            else:
                best = sorted(totals.items(), key=lambda c: (-c[1], c[0]))[:sizes[look.sketch_name]]
                assert (answer.present, answer["count"]) == (item in dict(best), totals[item])
    assert min(seen[f] for f in ("bloom", "cuckoo", "cms", "topk")) > 0
    assert wrong <= 0.03 * absent + 3 and above <= 0.1 * seen["cms"]
