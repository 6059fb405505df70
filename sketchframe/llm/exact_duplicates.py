"""Exact duplicates by naming fixed-size blocks.

Texts are equal when they are identical after each run of white space became
one space. Every normalised text is cut into blocks of a fixed number of bytes.
The distinct blocks are sorted and numbered; two blocks get the same number
exactly when their bytes are equal. Adjacent pairs of numbers are then sorted
and numbered in the same way, again and again, until each document is left with
one number. Documents with as many blocks and the same number are equal: no
step relies on the odds of a hash.

Only the step that numbers the blocks moves text, once, and it moves each
distinct block of a task once, so a text copied a billion times costs no more
than its tasks. Elsewhere a block travels as its 128-bit fingerprint. That is
safe because the numbering step holds the bytes: it checks that no two
different blocks share a fingerprint and takes another seed if they do.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sketchframe.llm.frames import SPACES, Steps, as_row, text_of

BLOCK_BYTES = 2048


def normalised(text_col: str) -> Column:
    return F.regexp_replace(text_of(text_col), SPACES, " ")


def _fingerprint(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(block, F.lit(2 * seed)).alias("a"), F.xxhash64(F.lit(2 * seed + 1), block).alias("b"))


def _blocks(block_bytes: int) -> Column:
    """The blocks of the binary column ``body``; an empty text is one empty block."""
    last = F.greatest(F.octet_length("body") - 1, F.lit(0))
    starts = F.sequence(F.lit(0), F.floor(last / block_bytes).cast("int"))
    return F.transform(starts, lambda i: F.substring(F.col("body"), i * block_bytes + 1, F.lit(block_bytes)))


def _numbered(distinct: DataFrame, by: str, *keep: str) -> DataFrame:
    """Sort distinct values and give each its own integer."""
    return distinct.sortWithinPartitions(by).select(*keep, F.monotonically_increasing_id().alias("name"))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
    fingerprint=_fingerprint,
) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest id among equal texts and that row is ``kept``.
    A null text equals an empty one. Rows that repeat an id and a text are
    copies like any other: one of them is kept. A null id ranks after all
    others. An empty table gives an empty result. Other columns are ignored.
    """
    steps = Steps(docs, "exact-duplicates")
    body = docs.select(F.col(id_col).alias("doc_id"), normalised(text_col).cast("binary").alias("body"))

    for seed in count():
        distinct = body.select(F.explode(_blocks(block_bytes)).alias("block")).select(
            fingerprint(F.col("block"), seed).alias("print"), "block").distinct()
        names = steps.write(_numbered(distinct, "block", "print"), f"blocks-{seed}")
        if names.groupBy("print").count().where("count > 1").isEmpty():
            break

    texts = steps.write(
        body.select(
            F.monotonically_increasing_id().alias("row_id"), "doc_id", F.sha2("body", 256).alias("text_sha256"),
            F.transform(_blocks(block_bytes), lambda b: fingerprint(b, seed)).alias("prints"),
        ), "texts")
    parts = texts.select("row_id", F.size("prints").alias("blocks"), F.posexplode("prints").alias("place", "print"))
    parts = parts.join(names, "print").select("row_id", "blocks", "place", "name", F.col("blocks").alias("left"))

    whole = []
    for level in count():
        parts = steps.write(parts, f"level-{level}")
        whole.append(parts.where("left = 1").select("row_id", "blocks", "name"))
        longer = parts.where("left > 1")
        if longer.isEmpty():
            break
        pairs = longer.groupBy("row_id", "blocks", "left", F.floor(F.col("place") / 2).cast("int").alias("place")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("second"),
        ).withColumn("pair", F.struct("first", "second"))
        names = steps.write(_numbered(pairs.select("pair").distinct(), "pair", "pair"), f"pairs-{level}")
        parts = pairs.join(names, "pair").select(
            "row_id", "blocks", "place", "name", F.ceil(F.col("left") / 2).cast("int").alias("left"))

    identity = whole[0]
    for more in whole[1:]:
        identity = identity.unionByName(more)
    named = steps.write(identity.join(texts.drop("prints"), "row_id"), "identities")
    groups = steps.write(
        named.groupBy("blocks", "name").agg(
            F.count(F.lit(1)).alias("group_size"),
            F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_id")).alias("keep"),
        ).where("group_size > 1"), "groups")
    alone = F.col("group_size").isNull()
    return named.join(groups, ["blocks", "name"], "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row_id") == F.col("keep.row_id"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, with all their columns."""
    steps = Steps(docs, "drop-exact-duplicates")
    found = steps.write(exact_duplicates(docs, id_col, text_col), "found")
    kept = found.groupBy("doc_id", "text_sha256").agg(
        F.max("kept").alias("kept"), F.count(F.lit(1)).alias("times")).where("kept")
    rows = as_row(docs, id=F.col(id_col), sha=F.sha2(normalised(text_col).cast("binary"), 256))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("sha") == F.col("text_sha256"))
    out = rows.join(kept, same, "left_semi")
    if not kept.where("times > 1").isEmpty():
        out = out.dropDuplicates(["id", "sha"])
    return out.select("row.*")
