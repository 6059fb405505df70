"""Bloom filters that forget: one slice per day, and only the last four are asked.

A call sets its item's bits in the slice of its day and is answered from that
slice and the three before it. So an item counts as seen for at least 72 hours
after its last call and for less than 96, and forgetting means dropping whole
slices. Each bit remembers the first call that set it, which lets all calls be
answered at once, as if they had come one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchframe.functions.hashing import base_hashes
from sketchframe.operators.bits import all_set, packed, ranges_of
from sketchframe.operators.bloom import n_bits_expr, n_hashes_expr
from sketchframe.session import materialize

SLICES = 4
LEAST = 100  # items that each slice has room for, as very small filters err more often than planned
_DAY = 86_400_000_000  # microseconds


def seen_recently(calls: DataFrame, rates: DataFrame, name: str, key: str, order: str, at: str, run: str) -> tuple[DataFrame, DataFrame]:
    """``(name, order, seen)`` per call, and the bits ``(name, slice, word, bits)`` that are still live at the end.

    ``order`` is unique per name and grows with the time ``at``; ``rates(name,
    error_rate)`` has one row for every name. Of the calls that bring something
    new, at most that share is answered wrongly.
    """
    calls = calls.where(F.col(key).isNotNull()).select(name, F.col(key).alias("_key"), order, at).withColumn(
        "slice", F.floor(F.unix_micros(at) / F.lit(_DAY)))
    # Within a day only an item's first call is in question: the others follow it by less than a day.
    first = calls.groupBy(name, "_key", "slice").agg(F.min(order).alias("_first"))
    h1, h2 = base_hashes(F.col("_key"))
    first = materialize(first.withColumn("_h1", h1).withColumn("_h2", h2), f"{run}/first")
    rate = F.col("error_rate") / SLICES
    sizes = first.groupBy(name, "slice").agg(F.count(F.lit(1)).alias("n")).join(rates, name).select(
        name, "slice", "n", n_bits_expr(F.greatest("n", F.lit(LEAST)), rate).alias("n_bits"), n_hashes_expr(rate).alias("n_hashes"))
    sizes = materialize(sizes.withColumns({"_ranges": ranges_of(F.col("n")), "_parts": F.lit(1).cast("long")}).drop("n"), f"{run}/sizes")

    asked = first.withColumn("_of", F.col("slice")).withColumn("slice", F.explode(F.sequence(F.col("slice") - SLICES + 1, "slice")))
    asked = asked.drop("_key").join(sizes, [name, "slice"]).withColumns({
        "layer": F.col("slice"), "_block": F.col("slice"), "_when": F.col("_first"), "_sets": F.col("slice") == F.col("_of"), "_asks": F.lit(True)})
    held = all_set(asked, None, [name], ["_first"]).withColumn("_known", F.lit(True))
    answered = first.select(name, "_key", "slice", "_first").join(held, [name, "_first"], "left")
    seen = F.col("_known").isNotNull() | (F.col(order) > F.col("_first"))
    replies = calls.join(answered, [name, "_key", "slice"]).select(name, order, seen.alias("seen"))

    last = sizes.groupBy(name).agg(F.max("slice").alias("_last"))
    live = first.join(last, name).where(F.col("slice") > F.col("_last") - SLICES).join(sizes, [name, "slice"])
    return replies, packed(live.withColumn("layer", F.col("slice")), [name]).withColumnRenamed("layer", "slice")
