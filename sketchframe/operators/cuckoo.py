"""Cuckoo filters per key: membership with counts and deletes.

State: ``meta(by.., capacity, n_buckets, bucket_size, fp_bits, max_iterations,
expansion, n_items, n_deleted, hash)`` and sparse ``cells(by.., bucket, fp, n)``.

An item has a fingerprint ``fp = 1 + h_fp mod (2^fp_bits - 1)`` and two
candidate buckets ``i1 = h mod n_buckets`` and ``i2 = i1 XOR (xxhash64(fp) mod
n_buckets)``. A lookup only ever depends on the fingerprint and that bucket
pair, so the copies of an item are counted under the cell
``(least(i1, i2), fp)``: entries never need relocating and the table never
fills. Two items collide only when they share fingerprint and bucket pair;
then they share a count, exactly as in a cuckoo filter, and deleting one can
remove the other's copy. ``fp_bits`` (default 32) controls that rate.

Every operation on a count has the form ``n := max(n + a, b)``: add is
``(1, 0)``, add-if-absent ``(0, 1)``, delete ``(-1, 0)``. An ordered change
log is therefore one blocked running scan per cell (see
:func:`sketchframe.functions.scan.ordered_scan`), with no per-row Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sketchframe.functions.hashing import HASH_SCHEME
from sketchframe.functions.scan import ordered_scan
from sketchframe.operators.sketch import Sketch
from sketchframe.session import materialize

DEFAULT_FP_BITS = 32
OP_STEPS = {"add": (1, 0), "addnx": (0, 1), "del": (-1, 0)}


def n_buckets_expr(capacity: Column, bucket_size: Column) -> Column:
    """Smallest power of two at least ``capacity / bucket_size`` (exact at powers of two)."""
    n = F.greatest(F.ceil(capacity / bucket_size).cast("long"), F.lit(1).cast("long"))
    p = F.pow(F.lit(2.0), F.ceil(F.log2(n.cast("double")))).cast("long")
    return F.when(p / 2 >= n, p / 2).when(p < n, p * 2).otherwise(p).cast("long")


def empty_cuckoo(params: DataFrame, by, fp_bits: int = DEFAULT_FP_BITS) -> Sketch:
    """Empty filters for ``params(by.., capacity, bucket_size, max_iterations, expansion)``."""
    if not 1 < fp_bits <= 32:
        raise ValueError("fp_bits must be in 2..32")
    by = tuple(by)
    meta = params.select(
        *by,
        F.col("capacity").cast("long"),
        n_buckets_expr(F.col("capacity"), F.col("bucket_size")).alias("n_buckets"),
        F.col("bucket_size").cast("int"),
        F.lit(fp_bits).alias("fp_bits"),
        F.col("max_iterations").cast("int"),
        F.col("expansion").cast("int"),
        F.lit(0).cast("long").alias("n_items"),
        F.lit(0).cast("long").alias("n_deleted"),
        F.lit(HASH_SCHEME).alias("hash"),
    )
    cells = meta.limit(0).select(*by, F.lit(0).cast("long").alias("bucket"), F.lit(0).cast("long").alias("fp"),
                                 F.lit(0).cast("long").alias("n"))
    return Sketch("cuckoo", by, meta, cells)


def with_cell(df: DataFrame, meta: DataFrame, by, key: Column, how: str = "inner") -> DataFrame:
    """Join ``df`` to its filter's meta and add the item's cell ``(bucket, fp)``; null without a filter when ``how`` is left."""
    x = df.join(meta.select(*by, F.col("n_buckets").alias("_nb"), F.col("fp_bits").alias("_fb")), list(by), how)
    fp = F.pmod(F.xxhash64(key, F.lit("fingerprint")), F.expr("shiftleft(1L, _fb)") - 1) + 1
    i1 = F.pmod(F.xxhash64(key), F.col("_nb"))
    x = x.withColumn("fp", fp).withColumn("_i1", i1)
    i2 = F.col("_i1").bitwiseXOR(F.pmod(F.xxhash64(F.col("fp")), F.col("_nb")))
    return x.withColumn("bucket", F.least(F.col("_i1"), i2)).drop("_nb", "_fb", "_i1")


def op_steps(op: Column) -> tuple[Column, Column]:
    """The ``(a, b)`` of ``n := max(n + a, b)`` for a normalized op."""
    a = F.when(op == "add", 1).when(op == "del", -1).otherwise(0)
    b = F.when(op == "addnx", 1).otherwise(0)
    return a, b


def cuckoo_apply(sk: Sketch, log: DataFrame, key: Column, op: str, order: str,
                 stored: str | None = None, keep: Sequence[str] = ()) -> tuple[Sketch, DataFrame]:
    """Apply an ordered change log; reply per row with ``reply`` and ``copies``.

    ``log`` rows carry ``by`` columns, a unique ``order`` per key, a
    normalized ``op`` (add, addnx, del) and a non-null item from which ``key``
    is computed. ``reply`` is true for add, true for add-if-absent when no
    copy was present, and true for delete when one was; ``copies`` is the
    cell's count after the row. Keys of the log must exist in ``sk``.

    With ``stored``, the replies are written there, with only the columns
    ``keep`` of the log besides, and the new state is made from them. So the
    log is scanned once, however often state and replies are read.
    """
    by = sk.keys
    x = with_cell(log, sk.meta, by, key)
    if stored is not None:
        x = x.select(*dict.fromkeys([*by, order, op, *keep, "bucket", "fp"]))
    a, b = op_steps(F.col(op))
    x = ordered_scan(x, [*by, "bucket", "fp"], order, a, b, block_keys=by, exclusive=True,
                     start=sk.cells.withColumnRenamed("n", "_n0"), stored=None if stored is None else f"{stored}-sizes")
    x = x.withColumn("_n0", F.coalesce("_n0", F.lit(0)))
    after = F.col("_S") + F.greatest(F.col("_n0"), F.col("_M"))
    before = F.col("_Sx") + F.greatest(F.col("_n0"), F.col("_Mx"))
    x = x.withColumn("copies", after.cast("long")).withColumn("_before", before.cast("long"))
    reply = (
        F.when(F.col(op) == "add", F.lit(True))
        .when(F.col(op) == "addnx", F.col("_before") == 0)
        .otherwise(F.col("_before") > 0)
    )
    replies = x.withColumn("reply", reply).drop("_S", "_M", "_Sx", "_Mx", "_n0", "_before")
    if stored is not None:
        replies = materialize(replies, stored)
    return _fold(sk, replies, op, order), replies


def _fold(sk: Sketch, replies: DataFrame, op: str, order: str) -> Sketch:
    """New state from replied rows: each touched cell's last count, and item counters."""
    by = sk.keys
    last = replies.groupBy(*by, "bucket", "fp").agg(F.max_by("copies", F.col(order)).alias("n"))
    cells = (
        sk.cells.join(last.select(*by, "bucket", "fp"), [*by, "bucket", "fp"], "left_anti")
        .unionByName(last.select(*by, "bucket", "fp", F.col("n").cast("long")))
        .where(F.col("n") > 0)
    )
    won = F.col("reply")
    counts = replies.groupBy(*by).agg(
        F.count(F.when(won & F.col(op).isin("add", "addnx"), True)).alias("_ins"),
        F.count(F.when(won & (F.col(op) == "del"), True)).alias("_del"),
    )
    meta = (
        sk.meta.join(counts, by, "left")
        .withColumn("n_items", F.col("n_items") + F.coalesce("_ins", F.lit(0)) - F.coalesce("_del", F.lit(0)))
        .withColumn("n_deleted", F.col("n_deleted") + F.coalesce("_del", F.lit(0)))
        .drop("_ins", "_del")
    )
    return sk.with_frames(meta, cells)


def cuckoo_add_all(sk: Sketch, adds: DataFrame, key: Column) -> Sketch:
    """Add every row once, unordered: a plain count per cell."""
    by = sk.keys
    x = with_cell(adds, sk.meta, by, key)
    batch = x.groupBy(*by, "bucket", "fp").agg(F.count(F.lit(1)).alias("n"))
    cells = sk.cells.unionByName(batch).groupBy(*by, "bucket", "fp").agg(F.sum("n").cast("long").alias("n"))
    ins = batch.groupBy(*by).agg(F.sum("n").alias("_ins"))
    meta = sk.meta.join(ins, by, "left").withColumn(
        "n_items", F.col("n_items") + F.coalesce("_ins", F.lit(0))).drop("_ins")
    return sk.with_frames(meta, cells)


def cuckoo_count(sk: Sketch, df: DataFrame, key: Column, out: str = "count") -> DataFrame:
    """Append the cell count of each row's item: 0 when the cell is empty or the key has no filter."""
    by = sk.keys
    x = with_cell(df, sk.meta, by, key, how="left")
    return x.join(sk.cells, [*by, "bucket", "fp"], "left").withColumn(
        out, F.coalesce(F.col("n"), F.lit(0)).cast("long")).drop("n", "bucket", "fp")


def cuckoo_info(sk: Sketch) -> DataFrame:
    by = sk.keys
    return sk.meta.select(
        *by, "capacity", "n_buckets", "bucket_size", F.lit(1).alias("n_filters"), "max_iterations", "expansion",
        F.col("n_items").alias("inserted"), F.col("n_deleted").alias("deleted"),
    )


def cuckoo_probe(sk: Sketch, df: DataFrame, key: Column) -> DataFrame:
    """Append ``exists`` and ``count`` to each row of ``df`` (null for a null item).

    ``exists`` false means the item is certainly absent now, as it is where the
    key has no filter.
    """
    x = cuckoo_count(sk, df.withColumn("_k", key), F.col("_k"))
    null = F.col("_k").isNull()
    return x.withColumn("count", F.when(null, F.lit(None)).otherwise(F.col("count")).cast("long")).withColumn(
        "exists", F.when(null, F.lit(None)).otherwise(F.col("count") > 0)).drop("_k")
