"""Ordered running scans that stay parallel under skew.

Several sketch commands reply in call order: a Count-Min increment returns the
count after it, a cuckoo delete succeeds only if a copy is left. Those replies
are running aggregates over the calls of one key in ``seq`` order. A plain
``Window.partitionBy(key).orderBy(seq)`` would put every call of a hot key in
one task, so the scan here is blocked:

1. cut each key's calls into seq ranges of about ``rows_per_block`` rows;
2. run the window inside each (key, block), which Spark spreads over tasks;
3. where a key has several blocks, summarize each, take an exclusive prefix
   over the (few) blocks, and add that prefix back to the rows of the block.

The scan computes, per row in order, ``S`` (inclusive running sum of ``a``)
and, when ``b`` is given, ``M`` (inclusive running max of ``b - S``). Every
update of the form ``n := max(n + a, b)`` then has the closed form
``n = S + greatest(n0, M)`` for a starting value ``n0``; with no ``b`` it is
``n = n0 + S``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sketchframe.session import materialize

DEFAULT_ROWS_PER_BLOCK = 1 << 16


def ordered_scan(
    df: DataFrame,
    part_cols: Sequence[str],
    order_col: str,
    a: Column,
    b: Column | None = None,
    block_keys: Sequence[str] | None = None,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
    exclusive: bool = False,
    start: DataFrame | None = None,
    stored: str | None = None,
) -> DataFrame:
    """Append ``_S`` (and ``_M`` when ``b`` is given) to every row of ``df``.

    With ``exclusive`` the values before the row are added too: ``_Sx`` and
    ``_Mx`` (null when no earlier row has a ``b``), so that a caller can read
    the state both before and after each row.

    ``part_cols`` are the scan keys and ``order_col`` orders rows within a key;
    it must be unique per key. ``block_keys`` (default ``part_cols``) decide
    the seq ranges; they must be a subset of ``part_cols`` so that a range
    never mixes keys. Using a coarser block key (the sketch name instead of a
    counter cell) sizes blocks by the sketch's calls. Rows with a null scan key
    are left out.

    ``start(part_cols.., _n0)`` holds at most one value per key from before all
    rows. It is appended to them, null where a key has none, without moving the
    rows once more.

    With ``stored``, the size of each block key is written there first. Spark
    then knows how few they are and need not move the rows to join them.
    """
    part_cols = list(part_cols)
    block_keys = list(block_keys) if block_keys is not None else part_cols
    x = df.where(reduce(and_, (F.col(c).isNotNull() for c in part_cols))).withColumn("_a", a.cast("long"))
    if b is not None:
        x = x.withColumn("_b", b.cast("long"))

    stats = (
        x.groupBy(*block_keys)
        .agg(F.min(order_col).alias("_lo"), F.max(order_col).alias("_hi"), F.count(F.lit(1)).alias("_cnt"))
        .withColumn("_nb", F.greatest(F.lit(1), F.ceil(F.col("_cnt") / F.lit(rows_per_block))).cast("long"))
        .withColumn("_w", F.floor((F.col("_hi") - F.col("_lo")) / F.col("_nb")).cast("long") + 1)
        .select(*block_keys, "_lo", "_w", (F.col("_nb") > 1).alias("_many"))
    )
    if stored is not None:
        stats = materialize(stats, stored)
    x = x.join(stats, block_keys).withColumn(
        "_blk", F.floor((F.col(order_col) - F.col("_lo")) / F.col("_w")).cast("long")
    ).drop("_lo", "_w")

    inner = (
        Window.partitionBy(*part_cols, "_blk")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def scanned(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("_s", F.sum("_a").over(inner))
        return rows if b is None else rows.withColumn("_m", F.max(F.col("_b") - F.col("_s")).over(inner))

    aggs = [F.sum("_a").alias("_A")]
    if b is not None:
        aggs.append(F.max(F.col("_b") - F.col("_s")).alias("_MB"))
    before = Window.partitionBy(*part_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = scanned(x.where("_many")).groupBy(*part_cols, "_blk").agg(*aggs)
    blocks = blocks.withColumn("_P", F.coalesce(F.sum("_A").over(before), F.lit(0)).cast("long"))
    cols = [*part_cols, "_blk", "_P"]
    if b is not None:
        blocks = blocks.withColumn("_Q", F.max(F.col("_MB") - F.col("_P")).over(before))
        cols.append("_Q")
    blocks = blocks.select(*cols)
    if start is not None:
        alone = start.join(stats.where("not _many").select(*block_keys), block_keys, "left_semi").withColumn("_blk", F.lit(0).cast("long"))
        blocks = blocks.join(start, part_cols, "left").unionByName(alone, allowMissingColumns=True)

    x = scanned(x)
    if b is not None and exclusive:
        prior = inner.rowsBetween(Window.unboundedPreceding, -1)
        x = x.withColumn("_mx", F.max(F.col("_b") - F.col("_s")).over(prior))
    x = x.join(blocks, [*part_cols, "_blk"], "left").withColumn("_P", F.coalesce("_P", F.lit(0)).cast("long"))

    x = x.withColumn("_S", F.col("_P") + F.col("_s"))
    if exclusive:
        x = x.withColumn("_Sx", F.col("_S") - F.col("_a"))
    if b is not None:
        x = x.withColumn("_M", F.greatest(F.col("_Q"), F.col("_m") - F.col("_P")))
        if exclusive:
            x = x.withColumn("_Mx", F.greatest(F.col("_Q"), F.col("_mx") - F.col("_P")))
    drop = ["_a", "_b", "_s", "_m", "_mx", "_blk", "_many", "_P", "_Q"]
    return x.drop(*[c for c in drop if c in x.columns])
