"""Bloom jobs on the test tables: no false negatives, and the lookup filters agree with the ordered ingest."""

from __future__ import annotations

from pyspark.sql import functions as F

from sketchframe.functions.hashing import item_key
from sketchframe.plans import bloom_jobs
from sketchframe.sources.logs import read_table


def test_lookups_have_no_false_negatives(spark, odd_dir):
    r = bloom_jobs.lookup_filters(spark, odd_dir)
    m = bloom_jobs.membership(spark, odd_dir, r.sketch).withColumn("key", item_key("item", "item_bytes"))
    held = r.held.withColumnRenamed("filter_name", "sketch_name").withColumn("_held", F.lit(True))
    x = m.join(held, ["sketch_name", "key"], "left")
    assert x.where(F.col("_held") & ~F.col("maybe")).count() == 0
    # Lookups without an item get no answer.
    assert x.where(F.col("key").isNull() & F.col("maybe").isNotNull()).count() == 0
    lookups = read_table(spark, odd_dir, "item_lookups")
    names = bloom_jobs.bloom_names(spark, odd_dir).withColumnRenamed("filter_name", "sketch_name")
    assert m.count() == lookups.join(names, "sketch_name", "left_semi").count()


def test_lookup_filters_hold_what_the_ordered_ingest_accepted(spark, sf_small):
    ingest = bloom_jobs.run_ingest(spark, sf_small)
    accepted = ingest.calls.join(ingest.replies.where(~F.col("rejected")), ["filter_name", "seq"]).select(
        "filter_name", "key").distinct()
    lf = bloom_jobs.lookup_filters(spark, sf_small)
    assert accepted.exceptAll(lf.held).count() == 0
    assert lf.held.exceptAll(accepted).count() == 0
    # Every held item probes present in both the ingest's filters and the lookup filters.
    probe = lf.held.withColumn("id", F.monotonically_increasing_id())
    from sketchframe.operators.bloom import bloom_probe
    for sk in (ingest.sketch, lf.sketch):
        assert bloom_probe(sk, probe, "key", ["id"]).where(~F.col("maybe")).count() == 0
