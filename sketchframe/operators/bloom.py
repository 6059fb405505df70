"""Scalable Bloom filters per key, held as DataFrames.

State: ``meta(by.., layer, capacity, error_rate, n_bits, n_hashes,
base_capacity, base_error_rate, expansion, scaling, n_items, hash)`` with one
row per layer, and sparse ``cells(by.., layer, word, bits)`` where bit ``i``
of ``bits`` is bit ``64 * word + i`` of the layer. Positions come from two
``xxhash64`` values by double hashing, reduced modulo each layer's size.

Layer ``l`` of a scaling filter holds ``capacity * expansion^l`` items at
error rate ``p / 2^(l+1)``, so the rates sum below ``p``; a non-scaling
filter has one layer at rate ``p``. Sizes follow
``n_bits = ceil(-capacity * ln(rate) / ln(2)^2)``, ``n_hashes = ceil(-log2(rate))``.

Ordered adds reply per call whether the item was new. A call is new when no
layer holds all of its bits from before the call, and new items fill the layers
in order, so a call's layer follows from how many new items came before it.

A filter with a bounded number of calls is gathered by one task, which applies
them one after another. So each call moves once, and small filters need no
passes. The calls of a larger filter are spread over tasks: a batch starts from
the guess that every first occurrence is new. One pass then
ranks the calls, finds for each bit the earliest call that sets it, and tests
every call against all layers at once. Calls that turn out to be present shift
the ranks of later ones, so passes repeat until nothing moves. Only filters in
which something moved take part again, and the number of passes depends on the
rare false positives, not on the number of layers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from sketchframe.functions.hashing import HASH_SCHEME, base_hashes, double_hash_positions
from sketchframe.functions.scan import ordered_scan
from sketchframe.operators.bits import AFTER, all_set, blocks_of, in_blocks, packed, parts_of, ranges_of
from sketchframe.operators.fill import filler
from sketchframe.operators.sketch import Sketch
from sketchframe.session import materialize

_LN2_SQ = math.log(2) ** 2
META_COLS = (
    "layer", "capacity", "error_rate", "n_bits", "n_hashes", "base_capacity", "base_error_rate",
    "expansion", "scaling", "n_items", "hash",
)


SIZES = ("n_bits", "n_hashes", "_ranges", "_parts")

# What one task takes of a filter, at most: calls of a batch, bits of a layer, and calls times layers.
WHOLE_CALLS = 1 << 20
WHOLE_BITS = 1 << 26
WHOLE_TESTS = 1 << 30


def n_bits_expr(capacity: Column, rate: Column) -> Column:
    return F.ceil(-capacity.cast("double") * F.log(rate) / F.lit(_LN2_SQ)).cast("long")


def n_hashes_expr(rate: Column) -> Column:
    return F.ceil(-F.log2(rate)).cast("int")


def layer_size(layer: Column) -> tuple[Column, Column]:
    """Capacity and error rate of ``layer`` from the columns ``capacity, error_rate, expansion, scaling``."""
    capacity = (F.col("capacity") * F.pow(F.col("expansion").cast("double"), layer.cast("double"))).cast("long")
    # From layer 999 on, the rate stays at the smallest that a double holds well.
    rate = F.when(F.col("scaling"), F.col("error_rate") / F.pow(F.lit(2.0), F.least(layer + 1, F.lit(1000)).cast("double"))).otherwise(
        F.col("error_rate")
    )
    return capacity, rate


def layer_meta(params: DataFrame, by: Sequence[str], layer: Column) -> DataFrame:
    """Meta rows of ``layer`` for ``params(by.., capacity, error_rate, expansion, scaling)``."""
    cap, rate = layer_size(layer)
    return params.select(
        *by,
        layer.cast("int").alias("layer"),
        cap.alias("capacity"),
        rate.alias("error_rate"),
        n_bits_expr(cap, rate).alias("n_bits"),
        n_hashes_expr(rate).alias("n_hashes"),
        F.col("capacity").cast("long").alias("base_capacity"),
        F.col("error_rate").cast("double").alias("base_error_rate"),
        F.col("expansion").cast("int").alias("expansion"),
        F.col("scaling").cast("boolean").alias("scaling"),
        F.lit(0).cast("long").alias("n_items"),
        F.lit(HASH_SCHEME).alias("hash"),
    )


def empty_bloom(params: DataFrame, by: Sequence[str]) -> Sketch:
    """Filters with one empty layer 0 for ``params(by.., capacity, error_rate, expansion, scaling)``."""
    by = tuple(by)
    meta = layer_meta(params, by, F.lit(0))
    cells = meta.limit(0).select(*by, "layer", F.lit(0).cast("long").alias("word"), F.lit(0).cast("long").alias("bits"))
    return Sketch("bloom", by, meta, cells)


def with_hashes(df: DataFrame, key: str) -> DataFrame:
    h1, h2 = base_hashes(F.col(key))
    return df.withColumn("_h1", h1).withColumn("_h2", h2)


def explode_positions(df: DataFrame) -> DataFrame:
    """Rows with ``_h1, _h2, n_bits, n_hashes`` to one row per (row, word, bit)."""
    pos = F.explode(double_hash_positions(F.col("_h1"), F.col("_h2"), F.col("n_hashes"), F.col("n_bits")))
    x = df.select("*", pos.alias("_pos"))
    return x.withColumn("word", F.shiftright(F.col("_pos"), 6)).withColumn("_bit", F.col("_pos").bitwiseAND(63))


def probe_layers(sk: Sketch, rows: DataFrame, row_id: Sequence[str], layers: DataFrame | None = None) -> DataFrame:
    """Which rows ``(row_id.., by.., _h1, _h2)`` are present in any of the given layers.

    ``layers`` (default: all of ``sk.meta``) selects the layers to test. A row
    is present in a layer when all its bits are set there. Returns
    ``(row_id.., present)`` for the rows that are present.
    """
    by = sk.keys
    rows = rows.select(*dict.fromkeys([*row_id, *by, "_h1", "_h2"]))
    asking = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"))
    lay = (sk.meta if layers is None else layers).join(asking, by).withColumn("_items", F.col("n_items"))
    lay = in_blocks(lay, "base_capacity")
    blocks = blocks_of(lay, by, "_rows")
    lay = lay.join(blocks.select(*by, "_block", "_parts"), [*by, "_block"]).select(*by, "layer", "_block", *SIZES)
    asks = rows.join(blocks, by).withColumns(
        {"layer": F.col("_high"), "_when": F.lit(AFTER), "_sets": F.lit(False), "_asks": F.lit(True)})
    return all_set(asks, sk.cells.join(lay, [*by, "layer"]), by, row_id).select(*row_id).distinct().withColumn("present", F.lit(True))


def bloom_probe(sk: Sketch, df: DataFrame, key: str, row_id: Sequence[str]) -> DataFrame:
    """Append ``maybe`` to ``df``: null for a null key, false when the filter has no layer with bits."""
    by = sk.keys
    rows = with_hashes(df.where(F.col(key).isNotNull()).select(*dict.fromkeys([*row_id, *by, key])), key)
    p = probe_layers(sk, rows, row_id)
    out = df.join(p, list(row_id), "left")
    return out.withColumn("maybe", F.when(F.col(key).isNull(), F.lit(None)).otherwise(F.coalesce("present", F.lit(False)))).drop("present")


def union_bits(a: DataFrame, b: DataFrame, by: Sequence[str]) -> DataFrame:
    return a.unionByName(b).groupBy(*by, "layer", "word").agg(F.bit_or("bits").alias("bits"))


def _layer_of_rank(rank: Column) -> Column:
    """The layer that takes the batch's ``rank``-th new item of a filter; null when it is full and cannot grow.

    Uses the filter's ``capacity``, ``expansion`` and ``scaling``, the ``open``
    layer and its ``room``. Layers after it hold a geometric series of items.
    """
    beyond = (rank - F.col("room")).cast("double")
    growth = F.col("expansion").cast("double")
    first = F.col("capacity") * F.pow(growth, (F.col("open") + 1).cast("double"))

    def held_by(n: Column) -> Column:
        return F.when(growth == 1, first * n).otherwise(first * (F.pow(growth, n) - 1) / F.greatest(growth - 1, F.lit(1)))

    estimate = F.when(growth == 1, beyond / first).otherwise(F.log(1 + beyond * (growth - 1) / first) / F.log(growth))
    least = F.greatest(F.floor(estimate) - 1, F.lit(0)).cast("double")
    # The estimate may be off by one at the edge of a layer.
    more = sum((F.when(held_by(least + i) < beyond, 1).otherwise(0) for i in range(4)), F.lit(0))
    return F.when(beyond <= 0, F.col("open")).when(F.col("scaling"), F.col("open") + least.cast("int") + more)


def _layers(filters: DataFrame, top: DataFrame, by: list[str]) -> DataFrame:
    """The layers of ``filters`` from the open one to ``_top``, in blocks; a layer takes no more than its capacity of the ``_calls``."""
    layers = filters.join(top, by).withColumn("layer", F.explode(F.sequence("open", "_top")))
    capacity, rate = layer_size(F.col("layer"))
    layers = layers.withColumns({"_holds": capacity, "n_bits": n_bits_expr(capacity, rate), "n_hashes": n_hashes_expr(rate)})
    held = F.when(F.col("layer") == F.col("open"), F.col("_holds") - F.col("room")).otherwise(0)
    return in_blocks(layers.withColumn("_items", F.least(F.col("_holds"), F.col("_calls") + held)), "capacity")


def _settle(pending: DataFrame, filters: DataFrame, old_cells: DataFrame, by: list[str], order: str, run_dir: str) -> DataFrame:
    """Find which pending calls are new, and their layers: adds ``is_new`` and ``layer``.

    A call that is neither present nor has a layer is rejected.
    """
    settled = []
    guess = pending.withColumn("_new", F.lit(True))
    for turn in count():
        ranked = ordered_scan(guess, by, order, F.col("_new").cast("int"), stored=f"{run_dir}/sizes-{turn}")
        rank = F.col("_S") + F.when(F.col("_new"), 0).otherwise(1)
        ranked = materialize(ranked.withColumn("layer", _layer_of_rank(rank)).drop("_S"), f"{run_dir}/ranked-{turn}")

        # Layers that were full before this batch have been tested already.
        last = F.coalesce("layer", "open")
        layers = _layers(filters, ranked.groupBy(*by).agg(F.max(last).alias("_top")), by)
        blocks = blocks_of(layers, by, "_calls")
        rows = ranked.select(*by, order, "_new", "_h1", "_h2", F.col("layer").isNull().alias("_full"), last.alias("layer"),
                             "capacity", "error_rate", "expansion", "scaling").join(blocks, by).where("_low <= layer")
        capacity, rate = layer_size(F.col("layer"))
        inside = F.col("layer") <= F.col("_high")
        rows = rows.withColumns({
            "n_bits": F.when(inside, n_bits_expr(capacity, rate)).otherwise(F.col("n_bits")),
            "n_hashes": F.when(inside, n_hashes_expr(rate)).otherwise(F.col("n_hashes")),
            "_when": F.col(order), "_sets": F.col("_new") & inside & ~F.col("_full"), "_asks": F.lit(True)})
        sizes = layers.where("layer = open").join(blocks.select(*by, "_block", "_parts"), [*by, "_block"])
        cells = old_cells.join(sizes.select(*by, "layer", "_block", *SIZES), [*by, "layer"])
        present = all_set(rows, cells, by, [order]).withColumn("_present", F.lit(True))
        tested = ranked.join(present, [*by, order], "left").withColumn("_now", F.col("_present").isNull()).drop("_present")
        tested = materialize(tested, f"{run_dir}/tested-{turn}")
        moved = materialize(tested.where("_now != _new").select(*by).distinct(), f"{run_dir}/moved-{turn}")
        settled.append(tested.join(moved, by, "left_anti"))
        if moved.isEmpty():
            break
        guess = tested.join(moved, by).drop("layer", "_new").withColumnRenamed("_now", "_new")
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out.withColumnRenamed("_new", "is_new").drop("_now")


def _fed_filters(meta: DataFrame, rows: DataFrame, by: list[str]) -> DataFrame:
    """The filters that ``rows`` call: parameters, ``open`` layer and its ``room``, number of ``_calls``, and whether one task may take them ``_whole``."""
    last = meta.groupBy(*by).agg(F.max(F.struct("layer", "n_items", "capacity")).alias("_last"))
    filters = meta.where("layer = 0").select(
        *by, F.col("base_capacity").alias("capacity"), F.col("base_error_rate").alias("error_rate"), "expansion", "scaling",
    ).join(last, by).select(
        *by, "capacity", "error_rate", "expansion", "scaling", F.col("_last.layer").alias("open"),
        F.greatest(F.col("_last.capacity") - F.col("_last.n_items"), F.lit(0)).alias("room"))
    filters = filters.join(rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_calls")), by)
    filters = filters.withColumn("_top", F.coalesce(_layer_of_rank(F.col("_calls")), F.col("open")))
    capacity, rate = layer_size(F.col("_top"))
    whole = (F.col("_calls") <= WHOLE_CALLS) & (n_bits_expr(capacity, rate) <= WHOLE_BITS) & (
        F.col("_calls") * (F.col("_top") + 1) <= WHOLE_TESTS)
    return filters.withColumn("_whole", F.coalesce(whole, F.lit(False)))


def _add_whole(sk: Sketch, rows: DataFrame, filters: DataFrame, order: str, run_dir: str) -> tuple[Sketch, DataFrame]:
    """Apply the calls of each filter in one task, which holds its layers one by one."""
    by = sk.keys
    room = F.greatest(F.col("capacity") - F.col("n_items"), F.lit(0))
    layers = sk.meta.join(filters.select(*by, "open"), by).select(
        *by, "layer", "n_bits", "n_hashes", F.when(F.col("layer") == F.col("open"), room).otherwise(0).alias("room"))
    more = filters.where("_top > open").withColumn("layer", F.explode(F.sequence(F.col("open") + 1, "_top")))
    capacity, rate = layer_size(F.col("layer"))
    layers = layers.unionByName(more.select(
        *by, "layer", n_bits_expr(capacity, rate).alias("n_bits"), n_hashes_expr(rate).alias("n_hashes"), capacity.alias("room")))
    words = sk.cells.join(filters.select(*by), by, "left_semi")
    state = layers.unionByName(words, allowMissingColumns=True)

    types = {f.name: f.dataType for f in rows.schema.fields}
    schema = StructType([*[StructField(c, types[c]) for c in [*by, order]], StructField("is_new", BooleanType()), StructField(
        "rejected", BooleanType()), StructField("layer", IntegerType()), StructField("word", LongType()), StructField("bits", LongType())])
    done = rows.groupBy(*by).cogroup(state.groupBy(*by)).applyInArrow(filler(by, order), schema)
    done = materialize(done, f"{run_dir}/whole")
    replies = done.where("word is null").drop("word", "bits")
    added = replies.where("is_new").groupBy(*by, "layer").agg(F.count(F.lit(1)).alias("_added"))
    added = materialize(added, f"{run_dir}/whole-added")
    cells = sk.cells.join(added, [*by, "layer"], "left_anti").unionByName(done.where("word is not null").select(*by, "layer", "word", "bits"))
    return sk.with_frames(_grown(sk.meta, added, filters, by), cells), replies


def _grown(meta: DataFrame, added: DataFrame, filters: DataFrame, by: list[str]) -> DataFrame:
    """``meta`` with the items ``added(by.., layer, _added)``, in new layers too."""
    grown = added.join(meta.select(*by, "layer"), [*by, "layer"], "left_anti").withColumnRenamed("layer", "_l").join(filters, by)
    return meta.unionByName(layer_meta(grown, by, F.col("_l"))).join(added, [*by, "layer"], "left").withColumn(
        "n_items", F.col("n_items") + F.coalesce("_added", F.lit(0))).drop("_added")


def _add_in_passes(sk: Sketch, rows: DataFrame, filters: DataFrame, order: str, run_dir: str) -> tuple[Sketch, DataFrame]:
    """Apply the calls of filters that are too large for one task."""
    by, meta = sk.keys, sk.meta
    # Repeats of an item within the batch reply like its first call, but are never new.
    item = [*by, "_h1", "_h2"]
    rows = materialize(rows.join(rows.groupBy(*item).agg(F.min(order).alias("_first")), item), f"{run_dir}/rows")
    repeats = rows.where(F.col(order) != F.col("_first")).select(*by, order, "_first")
    rows = rows.where(F.col(order) == F.col("_first")).drop("_first")

    present = probe_layers(sk, rows, [*by, order], meta.where("n_items > 0"))
    present = materialize(present.where("present").select(*by, order), f"{run_dir}/present")
    pending = rows.join(present, [*by, order], "left_anti").join(filters.drop("_calls", "_top", "_whole"), by)
    open_cells = sk.cells.join(filters.select(*by, F.col("open").alias("layer")), [*by, "layer"])
    settled = materialize(
        _settle(pending, filters.drop("_top", "_whole"), open_cells, by, order, f"{run_dir}/settle"), f"{run_dir}/settled")

    stored = settled.where("is_new and layer is not null")
    direct = present.select(*by, order, F.lit(False).alias("is_new"), F.lit(False).alias("rejected"),
                            F.lit(None).cast("int").alias("layer"))
    full = F.col("layer").isNull()
    direct = direct.unionByName(settled.select(
        *by, order, (F.col("is_new") & ~full).alias("is_new"), (F.col("is_new") & full).alias("rejected"),
        F.when(F.col("is_new"), F.col("layer")).alias("layer")))
    repeated = repeats.join(direct.select(*by, F.col(order).alias("_first"), "rejected"), [*by, "_first"]).select(
        *by, order, F.lit(False).alias("is_new"), "rejected", F.lit(None).cast("int").alias("layer"))

    added = stored.groupBy(*by, "layer").agg(F.count(F.lit(1)).alias("_added"))
    meta = _grown(meta, added, filters, by)
    sizes = meta.join(added, [*by, "layer"]).select(*by, "layer", "n_bits", "n_hashes", ranges_of(F.col("_added")).alias("_ranges"))
    bits = packed(stored.select(*by, "layer", "_h1", "_h2").join(sizes, [*by, "layer"]), by)
    return sk.with_frames(meta, union_bits(sk.cells, bits, by)), direct.unionByName(repeated)


def bloom_add(sk: Sketch, calls: DataFrame, key: str, order: str, run_dir: str) -> tuple[Sketch, DataFrame]:
    """Apply ordered adds; reply per call with ``is_new``, ``rejected`` and ``layer``.

    ``calls`` has one row per call: ``by`` columns, a unique ``order`` per key
    and a non-null binary ``key``; every key must already have a layer in
    ``sk`` (create filters with :func:`empty_bloom` first). ``calls`` is read
    more than once, so it should be stored. Intermediate state is written
    under ``run_dir``.
    """
    by = sk.keys
    # Items of equal hashes share all their bits, so the hashes stand for the item.
    rows = with_hashes(calls.select(*by, order, key), key).drop(key)
    meta = materialize(sk.meta, f"{run_dir}/meta")
    filters = materialize(_fed_filters(meta, rows, by), f"{run_dir}/filters")
    large = filters.where("not _whole")
    if large.isEmpty():
        return _add_whole(sk.with_frames(meta, sk.cells), rows, filters, order, run_dir)

    def part(how: str) -> tuple[Sketch, DataFrame]:
        return sk.with_frames(*(x.join(large.select(*by), by, how) for x in (meta, sk.cells))), rows.join(large.select(*by), by, how)

    a, replies = _add_whole(*part("left_anti"), filters.where("_whole"), order, run_dir)
    b, more = _add_in_passes(*part("left_semi"), large, order, run_dir)
    return sk.with_frames(a.meta.unionByName(b.meta), a.cells.unionByName(b.cells)), replies.unionByName(more)


def bloom_build(calls: DataFrame, params: DataFrame, by: Sequence[str], key: str, order: str) -> tuple[Sketch, DataFrame]:
    """One single-layer filter per key from all calls, unordered.

    ``params(by.., capacity, error_rate)`` sizes each layer (the caller has
    already raised capacity to the distinct count where needed). ``n_items``
    counts distinct items that were the earliest, by ``order`` of their first
    call, to touch a clear bit. Returns the sketch and per-key fill counts.
    """
    by = tuple(by)
    p = params.select(*by, "capacity", "error_rate", F.lit(1).alias("expansion"), F.lit(False).alias("scaling"))
    meta = layer_meta(p, by, F.lit(0))
    items = calls.groupBy(*by, key).agg(F.min(order).alias(order))
    held = items.groupBy(*by).agg(F.count(F.lit(1)).alias("_items"))
    n = F.col("_items")
    sizes = meta.join(held, list(by)).withColumns({"_ranges": ranges_of(n), "_parts": parts_of(n, n), "_block": F.lit(0).cast("long")})
    sizes = sizes.select(*by, "layer", "_block", *SIZES)
    rows = with_hashes(items, key).join(sizes, list(by))
    cells = packed(rows, by)
    asks = rows.drop(key).withColumns({"_when": F.col(order), "_sets": F.lit(True), "_asks": F.lit(True)})
    known = all_set(asks, None, by, [order]).groupBy(*by).agg(F.count(F.lit(1)).alias("_known"))
    n_new = held.join(known, list(by), "left").select(*by, (F.col("_items") - F.coalesce("_known", F.lit(0))).alias("_n"))
    meta = meta.join(n_new, list(by), "left").withColumn("n_items", F.coalesce("_n", F.lit(0)).cast("long")).drop("_n")
    return Sketch("bloom", by, meta, cells), items


def bloom_info(sk: Sketch) -> DataFrame:
    """Per key: capacity and error rate of layer 0, total bits, hashes, items, fill ratio, layers."""
    by = sk.keys
    set_bits = sk.cells.groupBy(*by).agg(F.sum(F.bit_count("bits")).alias("_set"))
    agg = sk.meta.groupBy(*by).agg(
        F.min_by("capacity", "layer").alias("capacity"), F.min_by("error_rate", "layer").alias("error_rate"),
        F.sum("n_bits").alias("n_bits"), F.min_by("n_hashes", "layer").alias("n_hashes"),
        F.sum("n_items").alias("n_items"), F.count(F.lit(1)).alias("layers"),
    )
    return agg.join(set_bits, list(by), "left").withColumn(
        "fill_ratio", F.coalesce("_set", F.lit(0)) / F.col("n_bits")).drop("_set")


def bloom_present_since(calls: DataFrame, params: DataFrame, probes: DataFrame, by: Sequence[str], key: str, at: str) -> DataFrame:
    """Since when each distinct ``(by.., key)`` of ``probes`` has tested positive; no row where it never does.

    ``calls(by.., key, at)`` are the items that single-layer filters of
    ``params(by.., capacity, error_rate)`` took in. Each bit keeps the earliest
    time at which it was set, so one filter answers for every moment: an item
    is present from the time its last bit was set.
    """
    by = list(by)
    p = params.select(*by, "capacity", "error_rate", F.lit(1).alias("expansion"), F.lit(False).alias("scaling"))
    sizes = layer_meta(p, by, F.lit(0)).select(*by, "n_bits", "n_hashes")

    def bits(rows: DataFrame) -> DataFrame:
        return explode_positions(with_hashes(rows, key).join(sizes, by))

    bit = [*by, "word", "_bit"]
    wanted = bits(probes.select(*by, key).distinct()).select(*bit, key)
    taken = bits(calls.groupBy(*by, key).agg(F.min(at).alias("_at")))
    taken = taken.join(wanted.select(*bit).distinct(), bit, "left_semi").groupBy(*bit).agg(F.min("_at").alias("_at"))
    found = wanted.join(taken, bit, "left").groupBy(*by, key).agg(
        F.max("_at").alias("since"), F.bool_and(F.col("_at").isNotNull()).alias("_all"))
    return found.where("_all").drop("_all")


def bloom_union(sk: Sketch, group_by: Sequence[str]) -> Sketch:
    """Combine single-layer filters of equal size into coarser keys ``group_by`` by bitwise or.

    Filters built with the same bit count and hashes (for example one per
    day of a log) combine into the filter of all their items; ``n_items`` is
    then an upper bound, as items may repeat across members.
    """
    group_by = list(group_by)
    meta = sk.meta.groupBy(*group_by, "layer").agg(
        *[F.first(c).alias(c) for c in META_COLS if c not in ("layer", "n_items")],
        F.sum("n_items").cast("long").alias("n_items"),
    )
    cells = sk.cells.groupBy(*group_by, "layer", "word").agg(F.bit_or("bits").alias("bits"))
    return Sketch("bloom", tuple(group_by), meta, cells)


def bloom_semi(sk: Sketch, df: DataFrame, key: str, row_id: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``key`` may be in their key's filter: an approximate ``left_semi`` join.

    Every row whose item was added is kept; an absent item is kept only as a
    false positive, at about the filter's error rate.
    """
    return bloom_probe(sk, df, key, row_id).where(F.col("maybe")).drop("maybe")


def bloom_anti(sk: Sketch, df: DataFrame, key: str, row_id: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``key`` is certainly not in their key's filter: an approximate ``left_anti`` join.

    Rows with a null key are neither kept by :func:`bloom_semi` nor here.
    """
    return bloom_probe(sk, df, key, row_id).where(~F.col("maybe")).drop("maybe")
