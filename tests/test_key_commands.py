"""Delete commands: replies and stored state on a small set of made-up tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from sketchframe.plans.admin_jobs import run_deletes
from sketchframe.session import new_run_dir

START = datetime(2026, 3, 1)


def _at(hours):
    return START + timedelta(hours=hours)


def _tables(spark, odd_dir):
    """Empty copies of the tables, filled with a few rows that the test states."""
    out = new_run_dir(spark, "test-key-commands")

    def write(name, rows):
        like = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        full = [tuple(r.get(f.name) for f in like.schema.fields) for r in rows]
        spark.createDataFrame(full, like.schema).write.parquet(f"{out}/{name}.parquet")

    spec = {"created_at": START, "owner_team": "t"}
    write("sketch_specs", [
        {**spec, "sketch_name": "declared", "family": "bloom", "capacity": 500, "error_rate": 0.01, "expansion": 2,
         "non_scaling": False},
        {**spec, "sketch_name": "kept", "family": "bloom", "capacity": 77, "error_rate": 0.01, "expansion": 2,
         "non_scaling": False},
        {**spec, "sketch_name": "counter", "family": "cms", "cms_width": 50, "cms_depth": 3},
        {**spec, "sketch_name": "other", "family": "cms", "cms_width": 50, "cms_depth": 3},
    ])
    calls = [("declared", 1), ("declared", 9), ("auto", 2), ("kept", 2), ("late", 8)]
    write("bloom_adds", [{"msg_id": i, "filter_name": n, "seq": i, "event_ts": _at(h), "received_ts": _at(h),
                          "item": f"item{i}", "no_create": False} for i, (n, h) in enumerate(calls)])
    write("cuckoo_changes", [{"msg_id": 50, "filter_name": "cuckoo", "seq": 1, "event_ts": _at(1), "received_ts": _at(1),
                              "op": "add", "item": "x", "no_create": False}])
    write("counter_increments", [{"msg_id": 60, "sketch_name": "counter", "seq": 1, "event_ts": _at(9), "received_ts": _at(9),
                                  "item": "x", "increment": 3}])
    write("latency_samples", [])
    commands = [("DEL", "declared", 5), (" del", "declared", 6), ("DEL", "auto", 1), ("DEL", "auto", 5), ("DEL", "late", 5),
                ("DEL", "counter", 5), ("DEL", "cuckoo", 5), ("TDIGEST.RESET", "kept", 5), ("DEL", "nothing", 5)]
    write("key_commands", [{"command_id": i, "issued_at": _at(h), "command": c, "target_name": n}
                           for i, (c, n, h) in enumerate(commands)])
    return out


def test_deletes_reply_and_leave_the_right_state(spark, odd_dir):
    replies, sketches = run_deletes(spark, _tables(spark, odd_dir))
    assert {r["command_id"]: r["existed"] for r in replies.collect()} == {
        0: True, 1: False, 2: False, 3: True, 4: False, 5: True, 6: True, 8: False}
    # Of both logs, only calls on the names of commands are gathered for the replies.
    assert replies._jdf.queryExecution().optimizedPlan().toString().count("Join LeftSemi") >= 2
    capacity = {r["filter_name"]: r["capacity"] for r in sketches["bloom"].meta.collect()}
    # Deleted filters come back with default parameters, and only through later calls.
    assert set(capacity) == {"declared", "kept", "late"} and capacity["kept"] == 77 and capacity["declared"] != 500
    assert sketches["bloom"].meta.where("filter_name = 'declared'").first()["n_items"] == 1
    assert sketches["cuckoo"].meta.isEmpty()
    assert [r["sketch_name"] for r in sketches["cms"].meta.collect()] == ["other"]
