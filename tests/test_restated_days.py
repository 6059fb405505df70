"""Day sketches restated by late calls, against reference SQL and on made-up arrivals."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

from oracle import assert_same
from pyspark.sql import functions as F

from sketchframe.plans.cms_jobs import cms_hourly_rollup_daily
from sketchframe.plans.restated_jobs import RESTATED_DAYS_SQL, cms_restated_days, publish_all
from sketchframe.session import new_run_dir

START = datetime(2026, 3, 1, 12)


def test_restated_days_equal_reference_sql(spark, odd_dir):
    got = cms_restated_days(spark, odd_dir)
    assert assert_same(got, odd_dir, RESTATED_DAYS_SQL) > 0
    last = got.groupBy("sketch_name", "event_day").agg(F.max_by("day_total", "run_day").alias("day_total"))
    daily = cms_hourly_rollup_daily(spark, odd_dir).select("sketch_name", F.col("day").alias("event_day"), "day_total").distinct()
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, daily.collect()))


def test_late_calls_restate_a_day_once_and_repeated_runs_change_nothing(spark):
    """Call 1 comes again a day later; call 3 belongs to the first day but arrives on the second."""
    rows = [(1, "c", 1, 0, "x", 5, 0), (2, "c", 2, 0, "y", 1, 0), (3, "c", 1, 0, "x", 5, 1), (4, "c", 3, 0, "x", 2, 1), (5, "c", 4, 1, "x", 7, 1),
            (6, "c", 3, 0, "x", 2, 2)]
    rows = [(m, n, s, START + timedelta(days=e), i, w, date(2026, 3, 1 + r)) for m, n, s, e, i, w, r in rows]
    arrivals = spark.createDataFrame(
        rows, "msg_id long, sketch_name string, seq long, event_ts timestamp, item string, increment long, run_day date")
    dims = spark.createDataFrame([("c", 100, 3)], "sketch_name string, width long, depth int")
    state = new_run_dir(spark, "test-restated")
    first = publish_all(arrivals.where("run_day = '2026-03-01'"), dims, state).collect()
    assert [tuple(r) for r in first] == [("c", date(2026, 3, 1), date(2026, 3, 1), 2, 6, 6, False)]
    want = {("c", date(2026, 3, 1), date(2026, 3, 1), 2, 6, 6, False), ("c", date(2026, 3, 1), date(2026, 3, 2), 1, 2, 8, True),
            ("c", date(2026, 3, 2), date(2026, 3, 2), 1, 7, 7, False)}
    assert {tuple(r) for r in publish_all(arrivals, dims, state).collect()} == want
    files = sorted(str(f) for f in os.walk(state))
    again = publish_all(arrivals, dims, state)
    assert {tuple(r) for r in again.collect()} == want and sorted(str(f) for f in os.walk(state)) == files
