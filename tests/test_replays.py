"""Lifetimes, recent items, rollups and surges against plain models, on the small tables and on made-up rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from sketchframe.operators.recent import seen_recently
from sketchframe.plans import common
from sketchframe.plans.bloom_jobs import bloom_recent_dedup
from sketchframe.plans.cuckoo_jobs import cuckoo_stale_items
from sketchframe.plans.lifetime_jobs import LIFETIMES_SQL, replay, sketch_lifetimes
from sketchframe.plans.rollup_jobs import cms_daily_surges, cms_rollup_tree, resolve_rollups
from sketchframe.plans.tdigest_jobs import accepted_samples, tdigest_slow_days
from sketchframe.session import new_run_dir
from sketchframe.sources.logs import bloom_calls

START = datetime(2026, 3, 1)


def test_lifetimes_equal_reference_sql(spark, sf_small):
    assert assert_same(sketch_lifetimes(spark, sf_small), sf_small, LIFETIMES_SQL) > 0


def _tables(spark, like, tables):
    out = new_run_dir(spark, "test-replays")
    for name, rows in tables.items():
        schema = spark.read.parquet(f"{like}/{name}.parquet").schema
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(rows, schema).write.parquet(f"{out}/{name}.parquet")
    return out


def test_deletes_end_lifetimes_and_first_uses_start_new_ones(spark, odd_dir):
    def at(hour):
        return START + timedelta(hours=hour)

    spec = {"owner_team": "t", "family": " Bloom", "capacity": 50, "error_rate": 0.01}
    add = {"no_create": False, "item": "x"}
    calls = [("a", 3, {}), ("b", 1, {"no_create": True}), ("b", 2, {"item": None}), ("b", 4, {}), ("a", 6, {}), ("a", 8, {})]
    folder = _tables(spark, odd_dir, {
        "sketch_specs": [{**spec, "sketch_name": "a", "created_at": at(1)}, {**spec, "sketch_name": "b", "created_at": at(5)},
                         {**spec, "sketch_name": "c", "created_at": at(1), "capacity": 0}],
        "bloom_adds": [{**add, **more, "msg_id": i, "filter_name": n, "seq": i, "event_ts": at(h), "received_ts": at(h)}
                       for i, (n, h, more) in enumerate(calls)],
        "cuckoo_changes": [{**add, "msg_id": 90 + i, "filter_name": "q", "seq": i, "event_ts": at(i), "received_ts": at(i), "op": op,
                            "capacity_hint": 9} for i, op in enumerate(["del", " INSERT", "add"])],
        "key_commands": [{"command_id": i, "issued_at": at(h), "command": " del", "target_name": n}
                         for i, (n, h) in enumerate([("a", 6), ("a", 7), ("b", 9), ("none", 1)])],
    })
    run = new_run_dir(spark, "test-lifetimes")
    got = {(r["name"], r.made["at"]): (r.made["family"], r.made_by, r.removed_at, r.made["capacity"]) for r in replay(spark, folder, run).collect()}
    # The call at 6 meets the filter before the delete of the same instant, so only the call at 8 makes a new one.
    assert got == {("a", at(1)): ("bloom", "spec", at(6), 50), ("a", at(8)): ("bloom", "call", None, None),
                   ("b", at(4)): ("bloom", "call", at(9), None), ("q", at(1)): ("cuckoo", "call", None, 9)}
    failed = spark.read.parquet(f"{run}/failed_creates").collect()
    assert {(r.sketch_name, r.reason) for r in failed} == {("b", "name_taken"), ("c", "bad_capacity")}
    refused = spark.read.parquet(f"{run}/refused_calls").collect()
    assert {(r.sketch_name, r.seq) for r in refused} == {("b", 1), ("q", 0)}


def test_items_are_forgotten_after_three_to_four_days(spark):
    hours = [0, 5, 60, 130, 235, 236, 400]
    rows = [("f", 10 * i, START + timedelta(hours=h), b"same") for i, h in enumerate(hours)]
    rows += [("f", 1000 + i, START + timedelta(hours=500 + i / 100), f"new{i}".encode()) for i in range(3000)]
    calls = spark.createDataFrame(rows, "name string, seq long, at timestamp, key binary")
    rates = spark.createDataFrame([("f", 0.02)], "name string, error_rate double")
    replies, live = seen_recently(calls, rates, "name", "key", "seq", "at", new_run_dir(spark, "test-recent"))
    got = {r.seq: r.seen for r in replies.collect()}
    assert [got[10 * i] for i in range(7)] == [False, True, True, True, False, True, False]
    assert len(got) == len(rows) and sum(got[1000 + i] for i in range(3000)) <= 3000 * 0.02 + 3 * (3000 * 0.02) ** 0.5
    assert live.agg(F.min("slice")).first()[0] * 24 >= (START + timedelta(hours=400)).timestamp() / 3600


def test_rollups_of_any_depth_and_why_others_fail(spark):
    links = [("top", "mid", 2), ("top", "s1", None), ("mid", "s1", 3), ("mid", "s2", 1), ("mid", "s2", 1), ("deep", "top", 1),
             ("loop", "pool", 1), ("pool", "loop", 1), ("over", "loop", 1), ("gone", "nowhere", 1), ("above", "gone", 1),
             ("minus", "s1", -1), ("mixed", "s1", 1), ("mixed", "wide", 1), ("none", "s1", 0)]
    members = spark.createDataFrame(links, "rollup_name string, member_name string, weight long")
    sketches = spark.createDataFrame([("s1", 10, 3), ("s2", 10, 3), ("wide", 20, 3)], "sketch_name string, width long, depth int")
    leaves, failed = resolve_rollups(members, sketches, new_run_dir(spark, "test-rollups"))
    assert {tuple(r) for r in leaves.collect()} == {
        ("mid", "s1", 3), ("mid", "s2", 2), ("top", "s1", 7), ("top", "s2", 4), ("deep", "s1", 7), ("deep", "s2", 4), ("none", "s1", 0)}
    assert dict(map(tuple, failed.collect())) == {
        "loop": "contains_itself_or_such", "pool": "contains_itself_or_such", "over": "contains_itself_or_such", "gone": "missing_member",
        "above": "failed_member", "minus": "negative_weight", "mixed": "sizes_differ"}


@pytest.fixture(scope="module")
def counted(spark, sf_small):
    """Exact weights by sketch, day and item."""
    calls = common.accepted_counter_calls(spark, sf_small, "cms").select("sketch_name", F.to_date("event_ts").alias("day"), "item", "increment")
    exact = Counter()
    for name, day, item, n in calls.collect():
        exact[name, day, item] += n
    return exact


def test_rollup_estimates_cover_exact_weights(spark, sf_small, counted):
    links = defaultdict(list)
    for r in spark.read.parquet(f"{sf_small}/rollup_members.parquet").collect():
        links[r.rollup_name].append((r.member_name, 1 if r.weight is None else r.weight))

    def weigh(name, item):
        return sum(w * weigh(m, item) for m, w in links[name]) if name in links else items[name, item]

    items = Counter()
    for (name, _, item), n in counted.items():
        items[name, item] += n
    got = cms_rollup_tree(spark, sf_small).collect()
    assert got and all(r.exact == weigh(r.rollup_name, r.item) <= r.estimate for r in got)
    totals = Counter()
    for r in got:
        totals[r.rollup_name] += r.exact
    assert all(totals[r.rollup_name] == r.total for r in got)


def test_surges_are_found_wherever_exact_weights_are_clear(spark, sf_small, counted):
    got = {(r.sketch_name, r.day, r.item): r for r in cms_daily_surges(spark, sf_small).collect()}
    width = {r.sketch_name: r.width for r in common.cms_dims(spark, sf_small).collect()}
    totals, first = Counter(), min(day for _, day, _ in counted)
    for (name, day, _), n in counted.items():
        totals[name, day] += n
    clear = 0
    for (name, day, item), n in counted.items():
        week = [day - timedelta(days=i) for i in range(1, 8)]
        before = sum(counted[name, d, item] for d in week)
        if day < first + timedelta(days=7):
            assert (name, day, item) not in got
        elif n >= 50 and n > before + 4 * sum(totals[name, d] for d in week) / width[name]:
            clear += 1
            assert got[name, day, item].day_estimate >= n and got[name, day, item].week_estimate >= before
    assert clear > 0


def test_recent_items_of_the_add_log(spark, sf_small):
    got = {(r.filter_name, r.seq): r.seen for r in bloom_recent_dedup(spark, sf_small).collect()}
    calls = bloom_calls(spark.read.parquet(f"{sf_small}/bloom_adds.parquet")).where("key is not null").orderBy("seq").collect()
    assert len(got) == len(calls)
    last, fresh, wrong = {}, 0, 0
    for r in calls:
        name, before = (r.filter_name, bytes(r.key)), last.get((r.filter_name, bytes(r.key)))
        hours = (r.event_ts - before).total_seconds() / 3600 if before else 1000
        if hours <= 72:
            assert got[r.filter_name, r.seq]
        elif hours > 96:
            fresh, wrong = fresh + 1, wrong + got[r.filter_name, r.seq]
        last[name] = r.event_ts
    assert wrong <= 0.02 * fresh


def test_items_that_never_left(spark, odd_dir):
    def at(day):
        return START + timedelta(days=day)

    log = [("a", 0, "add"), ("a", 1, "add"), ("b", 0, "add"), ("b", 1, "del"), ("b", 2, "addnx"), ("c", 0, "add"), ("c", 1, "del"),
           ("d", 3, "add"), ("", 0, "addnx"), ("e", 0, "del"), ("e", 1, "add"), ("e", 9, "addnx"), ("f", 9.9, "add")]
    folder = _tables(spark, odd_dir, {"sketch_specs": [], "cuckoo_changes": [
        {"msg_id": i, "filter_name": "q", "seq": i, "event_ts": at(d), "received_ts": at(d), "op": op, "item": item, "no_create": False}
        for i, (item, d, op) in enumerate(log)]})
    assert {(r.item, r.since, r.copies) for r in cuckoo_stale_items(spark, folder).collect()} == {
        ("a", at(0), 2), ("b", at(2), 1), ("", at(0), 1), ("e", at(1), 1)}


def test_slow_days_follow_the_week_before(spark, sf_small):
    values = defaultdict(list)
    for r in accepted_samples(spark, sf_small).select("digest_name", F.to_date("event_ts").alias("day"), "value").collect():
        values[r.digest_name, r.day].append(r.value)
    got = {(r.digest_name, r.day): r for r in tdigest_slow_days(spark, sf_small).collect()}
    want = set()
    for (name, day), own in values.items():
        base = [v for i in range(1, 8) for v in values.get((name, day - timedelta(days=i)), [])]
        if base:
            want.add((name, day))
            r = got[name, day]
            assert (r.n, r.baseline_n) == (len(own), len(base))
            slack = 0.02 + 1 / len(base)
            assert sum(v < r.baseline_p99 for v in base) / len(base) <= 0.99 + slack
            assert sum(v <= r.baseline_p99 for v in base) / len(base) >= 0.99 - slack
            above, level = (sum(f(v) for v in own) / len(own) for f in (lambda v: v > r.baseline_p99, lambda v: v >= r.baseline_p99))
            assert above - 0.02 - 1 / len(own) <= r.slow_share <= level + 0.02 + 1 / len(own)
            assert r.slow_share == 0 or r.baseline_p99 < max(own)
            assert r.slow_share == 1 or r.baseline_p99 >= min(own)
    assert set(got) == want and want
