"""What sketches cost: their stored bytes next to the size of the exact data they stand for."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchframe.functions.hashing import item_key
from sketchframe.plans import admin_jobs, bloom_jobs, common, cuckoo_jobs, tdigest_jobs
from sketchframe.sources.logs import bloom_calls, cuckoo_calls, read_table

COUNT_BYTES = 8  # of one exact counter or sample


def stored_bytes(spark: SparkSession, path: str, key: str) -> DataFrame:
    """``sketch_name, stored_bytes`` of one family saved under ``path``; the bytes add up to the size of its data files.

    A file is split among its sketches by their rows. Files without rows of a
    sketch, such as the manifest, are split evenly.
    """
    # Only names and lengths are read, not the contents.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(path)
    files = files.select(F.col("_metadata.file_path").alias("file"), F.col("length").alias("bytes"))
    rows = reduce(DataFrame.unionByName, (
        spark.read.parquet(f"{path}/{part}").select(F.col("_metadata.file_path").alias("file"), F.col(key).alias("sketch_name"))
        for part in ("meta", "cells"))).groupBy("file", "sketch_name").agg(F.count(F.lit(1)).alias("rows"))
    of_file = rows.groupBy("file").agg(F.sum("rows").alias("all"))
    own = rows.join(of_file, "file").join(files, "file").groupBy("sketch_name").agg(
        F.sum(F.col("bytes") * F.col("rows") / F.col("all")).alias("own"))
    shared = files.join(of_file, "file", "left_anti").agg(F.coalesce(F.sum("bytes"), F.lit(0)).alias("shared"))
    each = shared.first()[0] / max(own.count(), 1)
    return own.select("sketch_name", F.round(F.col("own") + F.lit(float(each))).cast("long").alias("stored_bytes"))


def accepted_calls(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Per family, the calls of the logs that its sketches take."""
    adds = bloom_jobs.call_status(bloom_calls(read_table(spark, folder, "bloom_adds")), bloom_jobs.bloom_spec_params(spark, folder))
    changes = cuckoo_jobs.change_status(
        cuckoo_calls(read_table(spark, folder, "cuckoo_changes")), cuckoo_jobs.cuckoo_spec_params(spark, folder))
    return {"bloom": adds.where("reason is null"), "cuckoo": changes.where("reason is null"),
            **{family: common.accepted_counter_calls(spark, folder, family) for family in ("cms", "topk")},
            "tdigest": tdigest_jobs.accepted_samples(spark, folder)}


def exact_bytes(calls: dict[str, DataFrame]) -> DataFrame:
    """``sketch_name, family, exact_bytes``: the distinct items of each sketch, with a counter where it counts."""
    parts = [("bloom", calls["bloom"].select(F.col("filter_name").alias("sketch_name"), "key").distinct(), 0)]
    copies = cuckoo_jobs.exact_copies(calls["cuckoo"])
    held = copies.where("exact > 0").select(F.col("filter_name").alias("sketch_name"), item_key("item").alias("key"))
    parts.append(("cuckoo", held, COUNT_BYTES))
    for family in ("cms", "topk"):
        parts.append((family, calls[family].select("sketch_name", item_key("item").alias("key")).distinct(), COUNT_BYTES))
    samples = calls["tdigest"].select(F.col("digest_name").alias("sketch_name"), F.lit(b"").alias("key"))
    parts.append(("tdigest", samples, COUNT_BYTES))
    return reduce(DataFrame.unionByName, (
        items.groupBy("sketch_name").agg(F.sum(F.octet_length("key") + F.lit(more)).cast("long").alias("exact_bytes")).withColumn(
            "family", F.lit(family)) for family, items, more in parts))


def storage_report(spark: SparkSession, folder: str, path: str, calls: dict[str, DataFrame] | None = None) -> DataFrame:
    """The report on sketches that are saved under ``path/<family>``; ``calls`` are the stored :func:`accepted_calls`, if there are any."""
    stored = reduce(DataFrame.unionByName, (
        stored_bytes(spark, f"{path}/{family}", key).withColumn("family", F.lit(family))
        for family, key in admin_jobs.FAMILY_KEYS.items()))
    return stored.join(exact_bytes(calls or accepted_calls(spark, folder)), ["sketch_name", "family"], "left").select(
        "sketch_name", "family", "stored_bytes", F.coalesce("exact_bytes", F.lit(0)).cast("long").alias("exact_bytes"))


def sketch_storage_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Save every sketch; its stored bytes, and the bytes that its exact data would take."""
    built = admin_jobs.build_all(spark, folder)
    admin_jobs.save_all(built, f"{built.run_dir}/save")
    return storage_report(spark, folder, f"{built.run_dir}/save", built.fed)
