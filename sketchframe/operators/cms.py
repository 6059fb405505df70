"""Count-Min sketches per key: build, ordered increments, estimates, merges.

State: ``meta(by.., width, depth, total, hash)`` and sparse
``cells(by.., depth_ix, slot, cnt)``. Row ``d`` of a sketch maps an item to
``xxhash64(d, item) mod width``; the estimate is the smallest of the item's
``depth`` counters, so it never falls below the true weight.

Plans: a build is explode-to-slots and a partial-then-final ``sum``; an
ordered increment adds a blocked running sum per cell; a query explodes the
distinct probed items, joins cells and takes ``min``. No Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchframe.functions.hashing import HASH_SCHEME, depth_slots
from sketchframe.functions.scan import ordered_scan
from sketchframe.operators.sketch import Sketch
from sketchframe.session import materialize


def dims_from_error(error: float, probability: float) -> tuple[int, int]:
    """Width and depth for an error share of the total and a failure probability."""
    import math

    if not (0 < error < 1 and 0 < probability < 1):
        raise ValueError("error and probability must lie in (0, 1)")
    return math.ceil(2.0 / error), math.ceil(math.log2(1.0 / probability))


def empty_cms(dims: DataFrame, by: Sequence[str]) -> Sketch:
    """Empty sketches for the keys of ``dims`` (columns ``by``, width, depth)."""
    by = tuple(by)
    meta = dims.select(*by, F.col("width").cast("long"), F.col("depth").cast("int"),
                       F.lit(0).cast("long").alias("total"), F.lit(HASH_SCHEME).alias("hash"))
    cells = meta.limit(0).select(*by, F.lit(0).alias("depth_ix"), F.lit(0).cast("long").alias("slot"),
                                 F.lit(0).cast("long").alias("cnt"))
    return Sketch("cms", by, meta, cells)


def _slots(df: DataFrame, meta: DataFrame, by: Sequence[str], item: str, how: str = "inner") -> DataFrame:
    """One row per counter of each row's item; with ``how`` left, a row without counters for a key without a sketch."""
    x = df.join(meta.select(*by, *[F.col(c).alias("_" + c) for c in ("width", "depth")]), list(by), how)
    slots = depth_slots(F.col(item).cast("binary"), F.col("_depth"), F.col("_width"))
    return x.select("*", F.posexplode_outer(slots).alias("depth_ix", "slot")).drop("_width", "_depth")


def cms_build(calls: DataFrame, dims: DataFrame, by: Sequence[str], item: str, weight: str) -> Sketch:
    """Sketches of the whole ``calls`` table, unordered.

    ``dims`` names every sketch to create (even ones without calls) with its
    width and depth. Calls of keys missing from ``dims`` are ignored.
    """
    return cms_add(empty_cms(dims, by), calls, item, weight)[0]


def cms_add(sk: Sketch, calls: DataFrame, item: str, weight: str,
            order_by: str | None = None, stored: str | None = None) -> tuple[Sketch, DataFrame | None]:
    """Add weighted calls; with ``order_by``, also reply per call.

    The reply ``estimate`` is the item's estimate right after the call:
    the old counter plus the running sum of the batch in each of its cells,
    then the minimum over rows. Without ``order_by`` the add is a plain
    aggregate and no reply is computed. With ``stored``, what the calls add to
    each counter is written there once for all parts of the new state.
    """
    by = sk.keys
    x = _slots(calls, sk.meta, by, item)
    batch = x.groupBy(*by, "depth_ix", "slot").agg(F.sum(weight).cast("long").alias("cnt"))
    if stored is not None:
        batch = materialize(batch, stored)
    cells = (
        sk.cells.unionByName(batch)
        .groupBy(*by, "depth_ix", "slot")
        .agg(F.sum("cnt").cast("long").alias("cnt"))
    )
    added = batch.where(F.col("depth_ix") == 0).groupBy(*by).agg(F.sum("cnt").cast("long").alias("_add"))
    meta = (
        sk.meta.join(added, by, "left")
        .withColumn("total", F.col("total") + F.coalesce(F.col("_add"), F.lit(0)))
        .drop("_add")
    )
    replies = None
    if order_by is not None:
        scanned = ordered_scan(x, [*by, "depth_ix", "slot"], order_by, F.col(weight), block_keys=by,
                               start=sk.cells.withColumnRenamed("cnt", "_n0"), stored=None if stored is None else f"{stored}-sizes")
        replies = scanned.groupBy(*by, order_by).agg(
            F.min(F.coalesce(F.col("_n0"), F.lit(0)) + F.col("_S")).cast("long").alias("estimate")
        )
    return sk.with_frames(meta, cells), replies


def cms_estimate(sk: Sketch, keys: DataFrame, item: str) -> DataFrame:
    """Estimate per distinct (by.., item) of ``keys``: 0 for a key without a sketch.

    Items are exploded once per distinct key, joined to the cells and reduced
    with ``min``; a missing cell counts 0.
    """
    by = sk.keys
    distinct = keys.select(*by, item).where(F.col(item).isNotNull()).distinct()
    x = _slots(distinct, sk.meta, by, item, how="left")
    x = x.join(sk.cells, [*by, "depth_ix", "slot"], "left")
    return x.groupBy(*by, item).agg(F.min(F.coalesce(F.col("cnt"), F.lit(0))).cast("long").alias("estimate"))


def cms_merge(sk: Sketch, plan: DataFrame, dest: str = "dest", src: str = "src", weight: str = "weight") -> Sketch:
    """Overwrite each destination with the weighted sum of its sources.

    ``plan`` has one row per (destination, source, weight), with destination
    and source values of the single ``by`` column; all sources of one
    destination must share dimensions (the caller checks). Destinations are
    replaced whole; other sketches are kept.
    """
    (key,) = sk.by
    p = plan.select(F.col(dest).alias("_dest"), F.col(src).alias(key), F.col(weight).cast("long").alias("_w"))
    src_cells = sk.cells.join(p, key).select(
        F.col("_dest").alias(key), "depth_ix", "slot", (F.col("cnt") * F.col("_w")).alias("cnt")
    )
    new_cells = src_cells.groupBy(key, "depth_ix", "slot").agg(F.sum("cnt").cast("long").alias("cnt"))
    src_meta = sk.meta.join(p, key)
    new_meta = src_meta.groupBy(F.col("_dest").alias(key)).agg(
        F.first("width").alias("width"), F.first("depth").alias("depth"),
        F.sum(F.col("total") * F.col("_w")).cast("long").alias("total"), F.first("hash").alias("hash"),
    )
    dests = p.select(F.col("_dest").alias(key)).distinct()
    kept_meta = sk.meta.join(dests, key, "left_anti")
    kept_cells = sk.cells.join(dests, key, "left_anti")
    return sk.with_frames(kept_meta.unionByName(new_meta), kept_cells.unionByName(new_cells))


def cms_info(sk: Sketch) -> DataFrame:
    return sk.meta.select(*sk.by, "width", "depth", "total")


def cms_rollup(sk: Sketch, group_by: Sequence[str]) -> Sketch:
    """Merge sketches into coarser keys ``group_by`` (a subset of ``by``) by summing cells.

    All sketches rolled into one key must share width and depth (the caller
    checks); a time-bucketed sketch rolls up into a longer bucket this way.
    """
    group_by = list(group_by)
    meta = sk.meta.groupBy(*group_by).agg(
        F.first("width").alias("width"), F.first("depth").alias("depth"),
        F.sum("total").cast("long").alias("total"), F.first("hash").alias("hash"),
    )
    cells = sk.cells.groupBy(*group_by, "depth_ix", "slot").agg(F.sum("cnt").cast("long").alias("cnt"))
    return Sketch("cms", tuple(group_by), meta, cells)
