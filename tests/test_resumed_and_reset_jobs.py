"""Resets, day-by-day filters and the report on grown filters, against plain models."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from sketchframe.operators.bloom import bloom_add, bloom_info, empty_bloom
from sketchframe.plans.bloom_jobs import bloom_ingest, daily_update
from sketchframe.plans.tdigest_jobs import accepted_samples, digest_params, tdigest_reset_job
from sketchframe.session import new_run_dir
from sketchframe.sources.logs import read_table


def test_resets_count_the_samples_up_to_the_next_one(spark, sf_small):
    commands = read_table(spark, sf_small, "key_commands").where("upper(trim(command)) = 'TDIGEST.RESET'").orderBy(
        "issued_at", "command_id").collect()
    samples = [tuple(r) for r in accepted_samples(spark, sf_small).select("digest_name", "event_ts").collect()]
    digests = {r["digest_name"] for r in digest_params(spark, sf_small).collect()}
    want = {}
    for i, c in enumerate(commands):
        later = [d["issued_at"] for d in commands[i + 1:] if d["target_name"] == c["target_name"]]
        n = sum(name == c["target_name"] and ts > c["issued_at"] and not (later and ts > later[0]) for name, ts in samples)
        known = c["target_name"] in digests
        want[c["command_id"]] = (c["target_name"], "ok" if known else "missing_digest", known, n if known else None)
    got = {r[0]: tuple(r)[1:] for r in tdigest_reset_job(spark, sf_small).collect()}
    assert got == want and any(v[3] for v in want.values())


def test_filters_updated_by_day_reply_as_one_run(spark, odd_dir):
    folder = new_run_dir(spark, "test-bloom-days")
    read_table(spark, odd_dir, "sketch_specs").write.parquet(f"{folder}/sketch_specs.parquet")
    adds = read_table(spark, odd_dir, "bloom_adds")
    adds.where(F.col("event_ts") < F.lit("2026-03-03 00:00:00").cast("timestamp")).write.parquet(f"{folder}/bloom_adds.parquet")
    state = new_run_dir(spark, "test-bloom-state")
    assert daily_update(spark, folder, state, stop_after=1).select("day").distinct().count() == 1
    columns = ["filter_name", "seq", "is_new", "rejected"]
    got = daily_update(spark, folder, state).select(*columns).collect()
    assert got and sorted(map(tuple, got)) == sorted(map(tuple, bloom_ingest(spark, folder).select(*columns).collect()))


def test_info_sums_all_layers_of_a_grown_filter(spark):
    params = spark.createDataFrame([("f", 4, 0.001, 2, True), ("unused", 9, 0.01, 2, True)],
                                   "name string, capacity long, error_rate double, expansion int, scaling boolean")
    calls = spark.range(20).select(F.lit("f").alias("name"), "id", F.col("id").cast("string").cast("binary").alias("key"))
    sk, replies = bloom_add(empty_bloom(params, ["name"]), calls, "key", "id", new_run_dir(spark, "test-info"))
    new = replies.where("is_new").count()
    got = {r["name"]: r for r in bloom_info(sk).collect()}

    def bits(capacity, rate):
        return math.ceil(-capacity * math.log(rate) / math.log(2) ** 2)

    grown = got["f"]
    assert new >= 19 and (grown["capacity"], grown["layers"], grown["n_items"]) == (4, 3, new)  # 4 + 8 + 16 places
    assert grown["n_bits"] == sum(bits(4 * 2**i, 0.001 / 2 ** (i + 1)) for i in range(3)) and 0 < grown["fill_ratio"] < 0.6
    assert (got["unused"]["layers"], got["unused"]["n_items"], got["unused"]["fill_ratio"]) == (1, 0, 0)
