"""t-digests per key: build, merge, reset, quantiles and CDF.

State: ``meta(by.., compression, n, min, max, hash)`` and
``cells(by.., mean, weight, pure)``. ``min`` and ``max`` are exact; a
centroid is ``pure`` when it holds one distinct value, and then its mean is
that value exactly.

Compression groups centroids by the t-digest scale function: sort by mean,
take each centroid's mid-rank ``q``, and group by
``floor(delta / pi * (asin(2q - 1) + pi / 2))``, which allows at most
``delta + 1`` centroids and keeps them small near both tails. A build first
counts each distinct value, compresses within ``(key, hash(value) mod 64)``
at ten times the compression, then compresses the union per key, so one hot
key is spread over 64 tasks and only a bounded number of centroids reaches
the per-key window.

Answers read one curve per key: it starts at ``(min, 0)`` and ends at
``(max, n)``; a pure centroid adds a vertical step at its value, any other a
knot at its mean and mid-rank. CDF reads the curve at ``x`` (taking the top
of a step, so it is ``P(X <= x)``); a quantile reads it backwards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sketchframe.functions.hashing import HASH_SCHEME
from sketchframe.operators.sketch import Sketch

PART_ROWS = 1 << 20  # samples of a digest that one task compresses first
FIRST_STAGE_FACTOR = 10


def empty_tdigest(params: DataFrame, by) -> Sketch:
    """Empty digests for ``params`` rows (``by``, compression)."""
    by = tuple(by)
    meta = params.select(
        *by, F.col("compression").cast("int"), F.lit(0).cast("long").alias("n"),
        F.lit(None).cast("double").alias("min"), F.lit(None).cast("double").alias("max"),
        F.lit(HASH_SCHEME).alias("hash"),
    )
    cells = meta.limit(0).select(*by, F.lit(0.0).alias("mean"), F.lit(0).cast("long").alias("weight"),
                                 F.lit(True).alias("pure"))
    return Sketch("tdigest", by, meta, cells)


def _scale_bucket(q: Column, delta: Column) -> Column:
    return F.floor(delta / F.lit(math.pi) * (F.asin(F.lit(2.0) * q - F.lit(1.0)) + F.lit(math.pi / 2)))


def compress(cents: DataFrame, group: list[str], delta: Column) -> DataFrame:
    """Regroup centroids ``(group.., mean, weight, pure)`` under compression ``delta``.

    ``delta`` may reference columns of ``cents`` (a per-key compression).
    """
    w_order = Window.partitionBy(*group).orderBy("mean", "weight", "pure")
    w_all = Window.partitionBy(*group)
    x = (
        cents.withColumn("_cum", F.sum("weight").over(w_order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_tot", F.sum("weight").over(w_all))
        .withColumn("_q", (F.col("_cum") - F.col("weight") / F.lit(2.0)) / F.col("_tot"))
        .withColumn("_b", _scale_bucket(F.col("_q"), delta))
    )
    g = x.groupBy(*group, "_b").agg(
        F.sum(F.col("mean") * F.col("weight")).alias("_mw"),
        F.sum("weight").cast("long").alias("weight"),
        F.min("mean").alias("_lo"),
        F.max("mean").alias("_hi"),
        F.bool_and("pure").alias("_pure"),
    )
    pure = F.col("_pure") & (F.col("_lo") == F.col("_hi"))
    return g.select(
        *group,
        F.when(pure, F.col("_lo")).otherwise(F.col("_mw") / F.col("weight")).alias("mean"),
        "weight",
        pure.alias("pure"),
    )


def tdigest_add(sk: Sketch, df: DataFrame, value: str, part_rows: int = PART_ROWS) -> Sketch:
    """Add the finite values of ``df`` to the digests of their keys.

    Values of keys without a digest are ignored. Non-finite values must be
    filtered by the caller (they are quarantined, not added). A digest's new
    samples are cut into parts of about ``part_rows`` that are compressed apart.
    """
    by = sk.keys
    params = sk.meta.select(*by, "compression")
    v = df.join(sk.meta.select(*by), by).select(*by, F.col(value).cast("double").alias("value"))
    counted = v.groupBy(*by, "value").agg(F.count(F.lit(1)).alias("weight"))
    stats = v.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("value").alias("_min"), F.max("value").alias("_max")
    )
    parts = params.join(stats, by).select(*by, "compression", F.ceil(F.col("_n") / part_rows).alias("_parts"))
    first = counted.join(parts, by).select(
        *by, F.pmod(F.xxhash64("value"), F.col("_parts")).alias("_part"), F.col("value").alias("mean"), "weight",
        F.lit(True).alias("pure"), "compression")
    stage1 = compress(first, [*by, "_part"], F.col("compression") * F.lit(FIRST_STAGE_FACTOR)).drop("_part")
    meta = (
        sk.meta.join(stats, by, "left")
        .withColumn("n", F.col("n") + F.coalesce(F.col("_n"), F.lit(0)))
        .withColumn("min", F.least(F.col("min"), F.col("_min")))
        .withColumn("max", F.greatest(F.col("max"), F.col("_max")))
        .drop("_n", "_min", "_max")
    )
    union = sk.cells.unionByName(stage1).join(params, by)
    cells = compress(union, by, F.col("compression"))
    return sk.with_frames(meta, cells)


def tdigest_merge(sk: Sketch, plan: DataFrame, dest: str = "dest", src: str = "src") -> Sketch:
    """Fold sources into destinations, keeping each destination's own data.

    ``plan`` has one row per (destination, source) of the single key column;
    a destination that already exists counts as one of its own sources (once,
    even if listed). The result's compression is the largest involved.
    """
    (key,) = sk.by
    p = plan.select(F.col(dest).alias("_dest"), F.col(src).alias(key))
    self_src = plan.select(F.col(dest).alias("_dest"), F.col(dest).alias(key))
    p = p.unionByName(self_src).distinct()
    src_meta = sk.meta.join(p, key)
    new_meta = src_meta.groupBy(F.col("_dest").alias(key)).agg(
        F.max("compression").alias("compression"), F.sum("n").cast("long").alias("n"),
        F.min("min").alias("min"), F.max("max").alias("max"), F.first("hash").alias("hash"),
    )
    src_cells = sk.cells.join(p, key).select(F.col("_dest").alias(key), "mean", "weight", "pure")
    cells = compress(src_cells.join(new_meta.select(key, "compression"), key), [key], F.col("compression"))
    dests = p.select(F.col("_dest").alias(key)).distinct()
    meta = sk.meta.join(dests, key, "left_anti").unionByName(new_meta)
    kept = sk.cells.join(dests, key, "left_anti")
    return sk.with_frames(meta, kept.unionByName(cells))


def tdigest_reset(sk: Sketch, names: DataFrame) -> Sketch:
    """Empty the named digests but keep them (compression stays)."""
    by = sk.keys
    t = names.select(*by).distinct().withColumn("_reset", F.lit(True))
    meta = sk.meta.join(t, by, "left").select(
        *by, "compression",
        F.when(F.col("_reset"), F.lit(0)).otherwise(F.col("n")).cast("long").alias("n"),
        F.when(F.col("_reset"), F.lit(None)).otherwise(F.col("min")).cast("double").alias("min"),
        F.when(F.col("_reset"), F.lit(None)).otherwise(F.col("max")).cast("double").alias("max"),
        "hash",
    )
    return sk.with_frames(meta, sk.cells.join(t.select(*by), by, "left_anti"))


def curves(sk: Sketch) -> DataFrame:
    """One row per digest: (by.., n, min, max, knots array<struct<x, y>>).

    The array has at most ``2 * (compression + 1) + 2`` entries, so it is
    bounded by the compression, not by the data.
    """
    by = sk.keys
    w = Window.partitionBy(*by).orderBy("mean", "weight", "pure").rowsBetween(Window.unboundedPreceding, -1)
    c = sk.cells.withColumn("_before", F.coalesce(F.sum("weight").over(w), F.lit(0)).cast("double"))
    lists = c.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct(F.col("mean"), F.col("_before"), F.col("weight").cast("double").alias("w"),
                                             F.col("pure")))).alias("_c")
    )
    knots = F.flatten(
        F.transform(
            F.col("_c"),
            lambda e: F.when(
                e["pure"],
                F.array(F.struct(e["mean"].alias("x"), e["_before"].alias("y")),
                        F.struct(e["mean"].alias("x"), (e["_before"] + e["w"]).alias("y"))),
            ).otherwise(F.array(F.struct(e["mean"].alias("x"), (e["_before"] + e["w"] / 2).alias("y")))),
        )
    )
    m = sk.meta.join(lists, by, "left")
    full = F.concat(
        F.array(F.struct(F.col("min").alias("x"), F.lit(0.0).alias("y"))),
        F.coalesce(knots, F.array().cast("array<struct<x:double,y:double>>")),
        F.array(F.struct(F.col("max").alias("x"), F.col("n").cast("double").alias("y"))),
    )
    return m.select(*by, "n", "min", "max", full.alias("knots"))


def _at(arr: Column, i: Column) -> Column:
    return F.element_at(arr, i)


def quantile_expr(knots: Column, n: Column, mn: Column, mx: Column, q: Column) -> Column:
    """Value at fraction ``q`` from a knot curve; NaN for an empty digest."""
    t = q * n.cast("double")
    idx = F.element_at(F.filter(F.sequence(F.lit(1), F.size(knots)), lambda i: _at(knots, i)["y"] >= t), 1)
    lo, hi = _at(knots, idx - 1), _at(knots, idx)
    dy = hi["y"] - lo["y"]
    interp = F.when(dy > 0, lo["x"] + (t - lo["y"]) / dy * (hi["x"] - lo["x"])).otherwise(hi["x"])
    v = F.when(idx <= 1, mn).otherwise(interp)
    v = F.least(F.greatest(v, mn), mx)
    return F.when(n == 0, F.lit(float("nan"))).when(q <= 0, mn).when(q >= 1, mx).otherwise(v)


def cdf_expr(knots: Column, n: Column, mn: Column, mx: Column, x: Column) -> Column:
    """Share of values ``<= x`` from a knot curve; NaN for an empty digest."""
    idx = F.size(F.filter(knots, lambda k: k["x"] <= x))
    lo, hi = _at(knots, idx), _at(knots, idx + 1)
    dx = hi["x"] - lo["x"]
    y = F.when(dx > 0, lo["y"] + (x - lo["x"]) / dx * (hi["y"] - lo["y"])).otherwise(lo["y"])
    share = y / n.cast("double")
    return (
        F.when(n == 0, F.lit(float("nan")))
        .when(x < mn, F.lit(0.0))
        .when(x >= mx, F.lit(1.0))
        .otherwise(share)
    )


def tdigest_quantiles(sk: Sketch, qs: DataFrame, q: str = "q") -> DataFrame:
    """Append to fractions ``qs`` (by.., q, ...) the digest's ``value``; null for a key without a digest."""
    by = sk.keys
    c = curves(sk)
    x = qs.join(c, by, "left")
    return x.select(*qs.columns, quantile_expr(F.col("knots"), F.col("n"), F.col("min"), F.col("max"),
                                          F.col(q)).alias("value"))


def tdigest_cdf(sk: Sketch, xs: DataFrame, x: str = "x") -> DataFrame:
    """Append to values ``xs`` (by.., x, ...) the ``share`` at or below; null for a key without a digest."""
    by = sk.keys
    c = curves(sk)
    j = xs.join(c, by, "left")
    return j.select(*xs.columns, cdf_expr(F.col("knots"), F.col("n"), F.col("min"), F.col("max"),
                                     F.col(x)).alias("share"))


def tdigest_info(sk: Sketch) -> DataFrame:
    by = sk.keys
    counts = sk.cells.groupBy(*by).agg(F.count(F.lit(1)).alias("centroids"))
    return sk.meta.join(counts, by, "left").select(
        *by, "compression", "n", F.coalesce("centroids", F.lit(0)).cast("long").alias("centroids")
    )


def nan_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(float("nan"))).alias(c)


def tdigest_rollup(sk: Sketch, group_by: list[str]) -> Sketch:
    """Merge digests into coarser keys ``group_by`` (a subset of ``by``) and recompress.

    Counts add up and extremes stay exact; the result takes the largest
    compression of its members. Only centroids move, never raw values.
    """
    group_by = list(group_by)
    meta = sk.meta.groupBy(*group_by).agg(
        F.max("compression").alias("compression"), F.sum("n").cast("long").alias("n"),
        F.min("min").alias("min"), F.max("max").alias("max"), F.first("hash").alias("hash"),
    )
    cents = sk.cells.select(*group_by, "mean", "weight", "pure").join(meta.select(*group_by, "compression"), group_by)
    return Sketch("tdigest", tuple(group_by), meta, compress(cents, group_by, F.col("compression")))
