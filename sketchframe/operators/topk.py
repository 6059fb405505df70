"""Top-K heavy hitters per key as a mergeable Misra-Gries summary.

State: ``meta(by.., k, width, depth, decay, c, total, max_error, hash)`` and
``cells(by.., item, cnt)`` holding at most ``c = max(k, width * depth)``
counters per key. An add sums the batch per item (partial aggregation before
the shuffle), adds it to the kept counters, and prunes: keep the top ``c`` by
(count desc, item asc) and subtract the ``(c+1)``-th count from each. Then
``cnt <= true weight <= cnt + N / (c + 1)``, and counts are exact while a key
has at most ``c`` distinct items. Merging two summaries is the same prune over
their summed counters.

The list is the top ``k`` counters. Evictions are reported per batch: items
listed before the batch and not after it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchframe.functions.hashing import HASH_SCHEME
from sketchframe.functions.ranking import top_per_group
from sketchframe.functions.scan import DEFAULT_ROWS_PER_BLOCK, ordered_scan
from sketchframe.operators.sketch import Sketch
from sketchframe.session import materialize


def empty_topk(params: DataFrame, by) -> Sketch:
    """Empty summaries for ``params`` rows (``by``, k, width, depth, decay)."""
    by = tuple(by)
    meta = params.select(
        *by, F.col("k").cast("int"), F.col("width").cast("long"), F.col("depth").cast("int"),
        F.col("decay").cast("double"),
        F.greatest(F.col("k").cast("long"), F.col("width") * F.col("depth")).cast("long").alias("c"),
        F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("max_error"),
        F.lit(HASH_SCHEME).alias("hash"),
    )
    cells = meta.limit(0).select(*by, F.lit("").alias("item"), F.lit(0).cast("long").alias("cnt"))
    return Sketch("topk", by, meta, cells)


def _prune(counts: DataFrame, meta: DataFrame, by: list[str], stored: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Keep the top ``c`` counters per key and subtract the ``(c+1)``-th count: ``(kept, cut, ranked)``.

    With ``stored``, the ranked counters are written there.
    """
    x = counts.join(meta.select(*dict.fromkeys([*by, "c"])), by)
    ranked = top_per_group(
        x, by, [F.col("cnt").desc(), F.col("item").asc()], F.col("c") + 1, rank_col="_r", salt_on="item"
    )
    if stored is not None:
        ranked = materialize(ranked, stored)
    cut = ranked.groupBy(*by).agg(F.max(F.when(F.col("_r") > F.col("c"), F.col("cnt"))).alias("_cut"))
    kept = (
        ranked.where(F.col("_r") <= F.col("c"))
        .join(cut, by)
        .select(*by, "item", (F.col("cnt") - F.coalesce(F.col("_cut"), F.lit(0))).cast("long").alias("cnt"))
    )
    return kept, cut, ranked


def topk_add(sk: Sketch, calls: DataFrame, item: str, weight: str | None = None,
             stored: str | None = None) -> tuple[Sketch, DataFrame]:
    """Add calls (weight 1 each when ``weight`` is None); returns the sketch and evictions.

    Evictions are rows (by.., item) listed before the batch but not after it.
    With ``stored``, the summed calls and the ranked counters are written there,
    so that state and evictions are made from them and not from the calls again.
    """
    by = sk.keys
    w = F.col(weight) if weight is not None else F.lit(1)
    batch = (
        calls.join(sk.meta.select(*by), by)
        .groupBy(*by, F.col(item).alias("item"))
        .agg(F.sum(w).cast("long").alias("cnt"))
    )
    if stored is not None:
        batch = materialize(batch, f"{stored}/batch")
    summed = sk.cells.unionByName(batch).groupBy(*by, "item").agg(F.sum("cnt").cast("long").alias("cnt"))
    cells, cut, ranked = _prune(summed, sk.meta, by, None if stored is None else f"{stored}/ranked")
    added = batch.groupBy(*by).agg(F.sum("cnt").cast("long").alias("_add"))
    meta = (
        sk.meta.join(added, by, "left").join(cut, by, "left")
        .withColumn("total", F.col("total") + F.coalesce(F.col("_add"), F.lit(0)))
        .withColumn("max_error", F.col("max_error") + F.coalesce(F.col("_cut"), F.lit(0)))
        .drop("_add", "_cut")
    )
    # Pruning subtracts the same from all counters of a key, so it leaves their order.
    listed = ranked.join(sk.meta.select(*by, "k"), by).where("_r <= k").select(*by, "item")
    evicted = topk_list(sk).select(*by, "item").join(listed, [*by, "item"], "left_anti")
    return sk.with_frames(meta, cells), evicted


def topk_merge(sk: Sketch, group_by: list[str], c: str = "c") -> Sketch:
    """Merge summaries into coarser keys ``group_by`` (columns of ``meta``).

    Counters are summed per (group, item) and pruned with the group's
    smallest ``c``; the group's ``k`` is its largest member ``k``.
    """
    by = sk.keys
    member = sk.meta.select(*by, *[g for g in group_by if g not in by])
    aggs = {
        "k": F.max("k"), "width": F.min("width"), "depth": F.min("depth"), "decay": F.min("decay"),
        "c": F.min(c), "total": F.sum("total").cast("long"), "max_error": F.sum("max_error").cast("long"),
        "hash": F.first("hash"),
    }
    meta = sk.meta.groupBy(*group_by).agg(*[e.alias(n) for n, e in aggs.items() if n not in group_by])
    summed = (
        sk.cells.join(member, by).groupBy(*group_by, "item").agg(F.sum("cnt").cast("long").alias("cnt"))
    )
    cells, cut, _ = _prune(summed, meta, list(group_by))
    meta = meta.join(cut, list(group_by), "left").withColumn(
        "max_error", F.col("max_error") + F.coalesce(F.col("_cut"), F.lit(0))
    ).drop("_cut")
    return Sketch("topk", tuple(group_by), meta, cells)


def topk_list(sk: Sketch) -> DataFrame:
    """The top ``k`` items per key: (by.., rank, item, count), count desc then item asc."""
    by = sk.keys
    x = sk.cells.join(sk.meta.select(*dict.fromkeys([*by, "k"])), by)
    ranked = top_per_group(x, by, [F.col("cnt").desc(), F.col("item").asc()], F.col("k"), salt_on="item")
    return ranked.select(*by, F.col("rank").cast("int"), "item", F.col("cnt").alias("count"))


def topk_count(sk: Sketch, keys: DataFrame, item: str) -> DataFrame:
    """Estimated count per (by.., item) of ``keys``; 0 for an item with no counter or a key without a sketch."""
    by = sk.keys
    k = keys.select(*by, item).distinct()
    return k.join(sk.cells.withColumnRenamed("item", item), [*by, item], "left").select(
        *by, item, F.coalesce(F.col("cnt"), F.lit(0)).cast("long").alias("count")
    )


def topk_info(sk: Sketch) -> DataFrame:
    return sk.meta.select(*sk.by, "k", "width", "depth", "decay", "total")


def topk_probe(sk: Sketch, keys: DataFrame, item: str) -> DataFrame:
    """Per distinct (by.., item) of ``keys``: whether the item is in the current top ``k`` list."""
    by = sk.keys
    listed = topk_list(sk).select(*by, F.col("item").alias(item), F.lit(True).alias("in_top"))
    k = keys.select(*by, item).distinct()
    return k.join(listed, [*by, item], "left").select(*by, item, F.coalesce("in_top", F.lit(False)).alias("in_top"))


def _follow_list() -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that follows one list through a slice of its log and answers the lookups in it."""
    def follow(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("order", kind="stable")
        best: list[tuple[int, str]] = []  # the list, heaviest first
        held: dict[str, int] = {}
        answers = []
        for order, look, item, total, k in zip(*(rows[c] for c in ("order", "look", "item", "total", "k"))):
            if look:
                answers.append((order, item in held))
                continue
            if item in held:
                del best[bisect_left(best, (-held[item], item))]
            insort(best, (-total, item))
            held[item] = total
            if len(best) > k:
                del held[best.pop()[1]]
        return pd.DataFrame(answers, columns=["order", "in_top"])

    return follow


def topk_replay(sizes: DataFrame, log: DataFrame, by: Sequence[str], run_dir: str,
                slice_rows: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Answer lookups in the middle of a log: ``order, in_top, count`` as of each one.

    ``log(by.., order, look, item, weight)`` holds the calls of each key and the
    lookups among them (``look``, with weight 0); ``order`` is a whole number,
    unique in the table. ``sizes(by.., k)`` names the lists.

    An item's count is its running total. Totals only grow, so the list in a
    slice of the log can only hold items listed when the slice begins and those
    called in it. The list at the beginning is merged from the best items of
    the slices before: they are merged in advance over runs of 1, 2, 4, ..
    slices, and a few such runs cover any beginning. No task ever reads more
    of a key than one slice.
    """
    by = list(by)
    rows = log.join(sizes.select(*by, "k"), by)
    rows = ordered_scan(rows, [*by, "item"], "order", F.col("weight"), block_keys=by, stored=f"{run_dir}/sizes")
    rows = rows.select(*by, "order", "look", "item", "k", F.col("_S").alias("total"),
                       F.floor(F.col("order") / slice_rows).cast("long").alias("slice"))
    rows = materialize(rows, f"{run_dir}/totals")
    looks = rows.where("look")
    heaviest = [F.col("total").desc(), F.col("item").asc()]

    ends = rows.where("not look").groupBy(*by, "k", "slice", "item").agg(F.max("total").alias("total"))
    ends = top_per_group(ends, [*by, "slice"], heaviest, F.col("k"), salt_on="item").drop("rank")
    last = looks.agg(F.max("slice")).first()[0] or 0
    levels = F.sequence(F.lit(0), F.lit(int(last).bit_length()))
    runs = ends.select("*", F.explode(levels).alias("level")).withColumn("run", F.expr("shiftright(slice, level)"))
    runs = runs.groupBy(*by, "k", "level", "run", "item").agg(F.max("total").alias("total"))
    runs = top_per_group(runs, [*by, "level", "run"], heaviest, F.col("k"), salt_on="item").drop("rank", "k")

    begins = looks.select(*by, "k", "slice").distinct()
    cover = begins.select("*", F.explode(levels).alias("level")).withColumn("run", F.expr("shiftright(slice, level)"))
    cover = cover.where("run % 2 = 1").withColumn("run", F.col("run") - 1)
    start = cover.join(runs, [*by, "level", "run"]).groupBy(*by, "k", "slice", "item").agg(F.max("total").alias("total"))
    start = materialize(top_per_group(start, [*by, "slice"], heaviest, F.col("k"), salt_on="item"), f"{run_dir}/starts")

    # Calls that stay below a full list of the beginning change nothing.
    full = start.where("rank = k").select(*by, "slice", F.col("total").alias("least"))
    calls = rows.where("not look").join(begins.drop("k"), [*by, "slice"]).join(full, [*by, "slice"], "left").where(
        F.col("least").isNull() | (F.col("total") >= F.col("least"))).drop("least")
    start = start.select(*by, F.lit(-1).cast("long").alias("order"), F.lit(False).alias("look"), "item", "k", "total", "slice")
    found = start.unionByName(calls).unionByName(looks).groupBy(*by, "slice").applyInPandas(_follow_list(), "order long, in_top boolean")
    return looks.select("order", F.col("total").alias("count")).join(found, "order")
