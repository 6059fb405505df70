"""Saving, restoring and dropping sketches.

A saved sketch is a folder with three Parquet tables: ``meta``, ``cells`` and
``manifest`` (kind, format version, key columns, hash scheme). Saving to a
folder that already holds a save is refused, the counterpart of creating a
sketch twice; loading checks kind and format version before any data is read.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchframe.functions.hashing import HASH_SCHEME
from sketchframe.operators.sketch import FORMAT_VERSION, Sketch
from sketchframe.session import one_row, path_exists


class SketchStoreError(Exception):
    """A save or load that must not proceed."""


def save(sk: Sketch, path: str) -> None:
    """Write ``sk`` under ``path``; refuse a path that already exists."""
    spark = sk.meta.sparkSession
    if path_exists(spark, path):
        raise SketchStoreError(f"refusing to overwrite existing save at {path}")
    manifest = one_row(spark, "kind string, format_version int, by string, hash string",
                       sk.kind, FORMAT_VERSION, json.dumps(list(sk.by)), HASH_SCHEME)
    sk.meta.write.parquet(f"{path}/meta")
    sk.cells.write.parquet(f"{path}/cells")
    manifest.write.parquet(f"{path}/manifest")


def load(spark: SparkSession, path: str, kind: str | None = None) -> Sketch:
    """Read a saved sketch, checking its kind and format version."""
    rows = spark.read.parquet(f"{path}/manifest").collect()
    if len(rows) != 1:
        raise SketchStoreError(f"{path} has no single manifest row")
    m = rows[0]
    if kind is not None and m["kind"] != kind:
        raise SketchStoreError(f"{path} holds a {m['kind']} sketch, not {kind}")
    if m["format_version"] != FORMAT_VERSION:
        raise SketchStoreError(f"{path} has format version {m['format_version']}, expected {FORMAT_VERSION}")
    if m["hash"] != HASH_SCHEME:
        raise SketchStoreError(f"{path} uses hash scheme {m['hash']}, expected {HASH_SCHEME}")
    by = tuple(json.loads(m["by"]))
    return Sketch(m["kind"], by, spark.read.parquet(f"{path}/meta"), spark.read.parquet(f"{path}/cells"))


def materialize_sketch(sk: Sketch, path: str) -> Sketch:
    """Save and reload, so later steps start from written state, not lineage."""
    save(sk, path)
    return load(sk.meta.sparkSession, path, sk.kind)


def drop(sk: Sketch, names: DataFrame) -> tuple[Sketch, DataFrame]:
    """Remove the sketches named in ``names`` (columns ``by``).

    Returns the remaining sketch and one row per distinct name with
    ``existed``. Dropping a missing name is not an error.
    """
    by = sk.keys
    targets = names.select(*by).distinct()
    present = sk.meta.select(*by).distinct().withColumn("_hit", F.lit(True))
    existed = targets.join(present, by, "left").select(*by, F.coalesce("_hit", F.lit(False)).alias("existed"))
    meta = sk.meta.join(targets, by, "left_anti")
    cells = sk.cells.join(targets, by, "left_anti")
    return sk.with_frames(meta, cells), existed
