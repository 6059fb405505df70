"""Approximate jobs against exact answers computed by DuckDB on the odd tables.

Sketch answers cannot equal exact ones, so each test checks the guarantee the
job promises: Count-Min never under, Top-K never over, t-digest percentiles
within a rank tolerance, Bloom never calls a repeated item new.
"""

from __future__ import annotations

import bisect
import math
from collections import defaultdict

from oracle import duck_rows
from sketchframe.plans import bloom_jobs, cms_jobs, cuckoo_jobs, tdigest_jobs, topk_jobs

# Accepted logical increment calls of valid sketches of one family, one row per (sketch, seq).
ACCEPTED_CALLS = """
WITH spec AS (
  SELECT sketch_name, lower(trim(family)) AS fam FROM sketch_specs
  WHERE (lower(trim(family)) = 'cms' AND ((cms_width > 0 AND cms_depth > 0)
          OR (cms_error > 0 AND cms_error < 1 AND cms_probability > 0 AND cms_probability < 1)))
     OR (lower(trim(family)) = 'topk' AND topk_k > 0)
)
SELECT i.sketch_name, i.seq, arg_min(i.item, i.msg_id) AS item, arg_min(i.increment, i.msg_id) AS increment
FROM counter_increments i JOIN spec s ON i.sketch_name = s.sketch_name AND s.fam = '{fam}'
WHERE i.item IS NOT NULL AND i.increment IS NOT NULL AND i.increment >= 0
GROUP BY i.sketch_name, i.seq
"""


def _exact_totals(folder, fam):
    _, rows = duck_rows(folder, f"SELECT sketch_name, item, sum(increment)::BIGINT FROM ({ACCEPTED_CALLS.format(fam=fam)}) "
                                "GROUP BY sketch_name, item")
    return {(s, i): w for s, i, w in rows}


def test_count_min_estimates_never_under(spark, odd_dir):
    exact = _exact_totals(odd_dir, "cms")
    got = {(r["sketch_name"], r["item"]): r for r in cms_jobs.cms_item_estimates(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for key, w in exact.items():
        assert got[key]["exact"] == w
        assert got[key]["estimate"] >= w
        assert got[key]["over"] == got[key]["estimate"] - w


def test_count_min_replies_never_under_running_totals(spark, odd_dir):
    _, calls = duck_rows(odd_dir, ACCEPTED_CALLS.format(fam="cms"))
    running = defaultdict(int)
    want = {}
    for s, seq, item, w in sorted(calls, key=lambda r: (r[0], r[1])):
        running[(s, item)] += w
        want[(s, seq)] = running[(s, item)]
    got = {(r["sketch_name"], r["seq"]): r["estimate"] for r in cms_jobs.cms_ingest(spark, odd_dir).collect()}
    assert set(got) == set(want)
    assert all(got[k] >= v for k, v in want.items())


def test_top_k_counts_never_over(spark, odd_dir):
    exact = _exact_totals(odd_dir, "topk")
    rows = topk_jobs.topk_count_job(spark, odd_dir).collect()
    assert {(r["sketch_name"], r["item"]) for r in rows} == set(exact)
    for r in rows:
        assert r["exact"] == exact[(r["sketch_name"], r["item"])]
        assert 0 <= r["count"] <= r["exact"]


def test_t_digest_percentiles_within_rank_tolerance(spark, odd_dir):
    _, samples = duck_rows(odd_dir, """
        SELECT DISTINCT digest_name, event_ts, value FROM latency_samples
        WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)""")
    values = defaultdict(list)
    for d, _ts, v in samples:
        values[d].append(v)
    for r in tdigest_jobs.tdigest_ingest(spark, odd_dir).collect():
        vs = sorted(values.get(r["digest_name"], []))
        assert r["n"] == len(vs)
        if not vs:
            continue
        assert (r["min"], r["max"]) == (vs[0], vs[-1])
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            below, at_or_below = bisect.bisect_left(vs, v) / len(vs), bisect.bisect_right(vs, v) / len(vs)
            assert at_or_below >= q - 0.01 and below <= q + 0.01, (r["digest_name"], q, v)


def test_bloom_repeats_are_never_new(spark, odd_dir):
    _, calls = duck_rows(odd_dir, """
        SELECT filter_name, seq, arg_min(coalesce(encode(item), item_bytes), msg_id) AS k
        FROM bloom_adds GROUP BY filter_name, seq""")
    seen = set()
    repeat = set()
    for f, seq, k in sorted(calls, key=lambda r: (r[0], r[1])):
        if k is None:
            continue
        if (f, bytes(k)) in seen:
            repeat.add((f, seq))
        seen.add((f, bytes(k)))
    rows = bloom_jobs.bloom_ingest(spark, odd_dir).collect()
    assert rows
    for r in rows:
        if (r["filter_name"], r["seq"]) in repeat:
            assert not r["is_new"]
        if r["rejected"]:
            assert not r["is_new"]


def test_daily_rollup_never_under_and_totals_exact(spark, odd_dir):
    _, rows = duck_rows(odd_dir, f"""
        WITH c AS ({ACCEPTED_CALLS.format(fam='cms')}),
        t AS (SELECT i.sketch_name, i.seq, CAST(arg_min(i.event_ts, i.msg_id) AS DATE) AS day
              FROM counter_increments i GROUP BY i.sketch_name, i.seq)
        SELECT c.sketch_name, t.day, c.item, sum(c.increment)::BIGINT AS w,
               sum(sum(c.increment)) OVER (PARTITION BY c.sketch_name, t.day)::BIGINT AS day_total
        FROM c JOIN t ON c.sketch_name = t.sketch_name AND c.seq = t.seq
        GROUP BY c.sketch_name, t.day, c.item""")
    exact = {(s, d, i): (w, tot) for s, d, i, w, tot in rows}
    got = cms_jobs.cms_hourly_rollup_daily(spark, odd_dir).collect()
    assert {(r["sketch_name"], r["day"], r["item"]) for r in got} == set(exact)
    for r in got:
        w, tot = exact[(r["sketch_name"], r["day"], r["item"])]
        assert r["day_estimate"] >= w
        assert r["day_total"] == tot


def test_top_k_leaderboards_are_ranked_and_never_over(spark, odd_dir):
    exact = _exact_totals(odd_dir, "topk")
    _, ks = duck_rows(odd_dir, "SELECT sketch_name, topk_k FROM sketch_specs WHERE lower(trim(family)) = 'topk' AND topk_k > 0")
    k_of = dict(ks)
    lists = defaultdict(list)
    for r in topk_jobs.topk_ingest_leaderboard(spark, odd_dir).collect():
        lists[r["sketch_name"]].append(r)
    assert lists
    for name, rows in lists.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) <= k_of[name]
        assert all(a["count"] >= b["count"] for a, b in zip(rows, rows[1:]))
        for r in rows:
            assert r["count"] <= exact[(name, r["item"])]


def test_digest_queries_statuses_and_tolerances(spark, odd_dir):
    _, samples = duck_rows(odd_dir, """
        SELECT DISTINCT digest_name, event_ts, value FROM latency_samples
        WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)""")
    values = defaultdict(list)
    for d, _ts, v in samples:
        values[d].append(v)
    _, digests = duck_rows(odd_dir, """
        SELECT sketch_name FROM sketch_specs
        WHERE lower(trim(family)) = 'tdigest' AND (compression IS NULL OR compression > 0)""")
    known = {d for (d,) in digests}
    _, queries = duck_rows(odd_dir, "SELECT query_id, digest_name, lower(trim(kind)), arg FROM digest_queries")
    got = {r["query_id"]: r for r in tdigest_jobs.digest_query_answer(spark, odd_dir).collect()}
    assert set(got) == {q for q, *_ in queries}
    for qid, name, kind, arg in queries:
        r = got[qid]
        finite = arg is not None and not math.isnan(arg) and not math.isinf(arg)
        if kind not in ("quantile", "cdf", "min", "max"):
            want = "unknown_kind"
        elif name not in known:
            want = "missing_digest"
        elif (kind == "quantile" and not (finite and 0 <= arg <= 1)) or (kind == "cdf" and not finite):
            want = "bad_arg"
        else:
            want = "ok"
        assert r["status"] == want, (qid, kind, arg)
        if want != "ok":
            assert r["answer"] is None
            continue
        vs = sorted(values.get(name, []))
        if not vs:
            assert math.isnan(r["answer"])
            continue
        a, n = r["answer"], len(vs)
        if kind == "min":
            assert a == vs[0]
        elif kind == "max":
            assert a == vs[-1]
        elif kind == "cdf":
            assert abs(a - bisect.bisect_right(vs, arg) / n) <= 0.01
        else:
            assert bisect.bisect_right(vs, a) / n >= arg - 0.01 and bisect.bisect_left(vs, a) / n <= arg + 0.01


def test_heavy_items_include_every_truly_heavy_item(spark, odd_dir):
    exact = _exact_totals(odd_dir, "cms")
    totals = defaultdict(int)
    for (s, _i), w in exact.items():
        totals[s] += w
    got = {(r["sketch_name"], r["item"]): r for r in cms_jobs.cms_heavy_items(spark, odd_dir).collect()}
    heavy = {k for k, w in exact.items() if totals[k[0]] > 0 and w >= 0.01 * totals[k[0]]}
    assert heavy <= set(got)
    for (s, i), r in got.items():
        assert r["total"] == totals[s]
        assert r["estimate"] >= exact[(s, i)]
        assert r["estimate"] >= 0.01 * totals[s]


def test_bloom_audit_counts_are_consistent(spark, odd_dir):
    audit = {r["filter_name"]: r for r in bloom_jobs.bloom_false_positive_audit(spark, odd_dir).collect()}
    checked = bloom_jobs.bloom_membership_check(spark, odd_dir).where("maybe IS NOT NULL").groupBy(
        "sketch_name").count().collect()
    assert audit
    for r in checked:
        a = audit[r["sketch_name"]]
        assert a["present_lookups"] + a["absent_lookups"] == r["count"]
        assert 0 <= a["false_positives"] <= a["absent_lookups"]
        if a["absent_lookups"]:
            assert a["observed_rate"] == a["false_positives"] / a["absent_lookups"]


def test_cuckoo_semi_filter_keeps_exactly_the_present_lookups(spark, odd_dir):
    looked = {r["lookup_id"]: r for r in cuckoo_jobs.cuckoo_lookup(spark, odd_dir).collect()}
    kept = {r["lookup_id"] for r in cuckoo_jobs.cuckoo_semi_filter(spark, odd_dir).collect()}
    assert kept == {i for i, r in looked.items() if r["exists"]}
    for r in looked.values():
        if r["exists"] is not None:
            assert r["exists"] == (r["count"] > 0)
