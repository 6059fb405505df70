"""Setting and testing the bits of Bloom filter layers where they are gathered.

An item has a dozen bits or more in a layer. Moving one row per bit would cost
many times the log itself, so a row travels whole, with its two hashes, and its
positions are worked out by the task that gathers the layer. Only what is found
comes back.

Neighbouring small layers form one block, so an item asks them all at once,
however many layers a filter has grown. A layer with many items is a block of
its own, cut into ranges of bits. The rows that ask a block are dealt into
parts. So no task gathers more of a filter than a fixed number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sketchframe.functions.hashing import double_hash_positions

RANGE_BITS = 1 << 22  # bits that the items of one block or range set, at most
PART_ROWS = 1 << 18  # rows that ask a block together, unless it holds more items itself
BEFORE, AFTER = -(1 << 63), (1 << 63) - 1


def ranges_of(items: Column) -> Column:
    """Into how many ranges of bits a layer with ``n_hashes`` and up to ``items`` items is cut."""
    return F.greatest(F.ceil(items * F.col("n_hashes") / RANGE_BITS), F.lit(1)).cast("long")


def parts_of(items: Column, asking: Column) -> Column:
    """Into how many parts the ``asking`` rows of a block with up to ``items`` items are dealt."""
    return F.greatest(F.ceil(asking / F.greatest(items * 2, F.lit(PART_ROWS))), F.lit(1)).cast("long")


def in_blocks(layers: DataFrame, capacity: str) -> DataFrame:
    """``layers(layer, expansion, n_hashes, _items)`` with their ``_block`` and ``_ranges``; ``capacity`` is that of layer 0."""
    growth, layer = F.col("expansion").cast("double"), F.col("layer").cast("double")
    below = F.col(capacity) * F.when(growth == 1, layer).otherwise((F.pow(growth, layer) - 1) / F.greatest(growth - 1, F.lit(1)))
    large = F.col("_items") * F.col("n_hashes") * 2 > RANGE_BITS
    block = F.when(large, F.col("layer")).otherwise(-1 - F.floor(below * F.col("n_hashes") / RANGE_BITS)).cast("long")
    return layers.withColumn("_block", block).withColumn("_ranges", F.when(large, ranges_of(F.col("_items"))).otherwise(1).cast("long"))


def blocks_of(layers: DataFrame, by: Sequence[str], asking: str) -> DataFrame:
    """One row per block of :func:`in_blocks`: its layers ``_low`` to ``_high``, the sizes of the last, and its parts."""
    found = layers.groupBy(*by, "_block", "_ranges").agg(
        F.min("layer").alias("_low"), F.max("layer").alias("_high"), F.max_by("n_bits", "layer").alias("n_bits"),
        F.max("n_hashes").alias("n_hashes"), F.sum("_items").alias("_items"), F.max(asking).alias("_asking"))
    return found.withColumn("_parts", parts_of(F.col("_items"), F.col("_asking"))).drop("_items", "_asking")


def _width() -> Column:
    return (F.ceil(F.col("n_bits") / F.col("_ranges") / 64) * 64).cast("long")


def _to_ranges(rows: DataFrame) -> DataFrame:
    """Rows once per range of their layer that holds any of their bits."""
    places = double_hash_positions(F.col("_h1"), F.col("_h2"), F.col("n_hashes"), F.col("n_bits"))
    ranges = F.array_distinct(F.transform(places, lambda p: F.floor(p / F.col("_width")).cast("long")))
    one = F.array(F.lit(0).cast("long"))
    return rows.withColumn("_width", _width()).withColumn("_range", F.explode(F.when(F.col("_ranges") == 1, one).otherwise(ranges)))


def _finder(out: Sequence[str]) -> Callable:
    out = list(out)

    def find(table):
        import numpy as np
        import pyarrow as pa

        def column(name):
            return table[name].to_numpy()

        h1, h2, when, layers, sizes, hashes = (column(c) for c in ("_h1", "_h2", "_when", "layer", "n_bits", "n_hashes"))
        at, whole = table["_range"][0].as_py(), table["_ranges"][0].as_py() == 1
        stored, setting = column("_stored"), column("_sets")
        asking = np.flatnonzero(column("_asks"))
        setting = np.flatnonzero(setting | stored)
        setting = setting[np.lexsort((when[setting], layers[setting]))]
        numbers, starts = np.unique(layers[setting], return_index=True)
        rows, found, of = [], [], []
        for number, mine in zip(numbers, np.split(setting, starts[1:])):
            n_bits, k = int(sizes[mine[0]]), int(hashes[mine[0]])
            width = int(column("_width")[mine[0]])

            def places_of(rows, i):
                step = h2[rows] % max(n_bits - 1, 1) + 1 if n_bits > 1 else 0
                return (h1[rows] % n_bits + i * step) % n_bits

            words, new = mine[stored[mine]], mine[~stored[mine]]
            row, bit = np.nonzero(np.unpackbits(h2[words].astype("<i8").view(np.uint8), bitorder="little").reshape(-1, 64))
            places = places_of(new[:, None], np.arange(k)).ravel()
            inside = slice(None) if whole else places // width == at
            places, times = places[inside], np.repeat(when[new], k)[inside]
            places = np.concatenate([h1[words][row] * 64 + bit, places])
            times = np.concatenate([np.full(len(row), -(1 << 63)), times])
            places, first = np.unique(places, return_index=True)
            since = times[first]

            left = asking[layers[asking] >= number] if len(places) else asking[:0]
            hits = np.zeros(len(left), np.int64)
            for i in range(k):
                if not len(left):
                    break
                place = places_of(left, i)
                inside = np.ones(len(left), bool) if whole else place // width == at
                near = np.minimum(np.searchsorted(places, place), len(places) - 1)
                keep = (places[near] == place) & (since[near] < when[left]) | ~inside
                left, hits = left[keep], (hits + inside)[keep]
            rows.append(left)
            found.append(hits)
            of.append(np.full(len(left), k))
            if len(left):
                asking = np.setdiff1d(asking, left, assume_unique=True)
        rows, found, of = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (rows, found, of))
        return table.select(out).take(pa.array(rows)).append_column("_found", [found]).append_column("_of", [of])

    return find


def all_set(rows: DataFrame, cells: DataFrame | None, by: Sequence[str], ids: Sequence[str]) -> DataFrame:
    """The distinct ``(by.., ids..)`` of asking ``rows`` that found all their bits in one layer set before them.

    Every row belongs to a ``_block`` with ``_ranges`` and ``_parts``. Where it
    ``_sets``, it sets its bits in its ``layer`` at the whole number ``_when``;
    where it ``_asks``, it asks all layers of the block up to ``layer`` for bits
    set before ``_when``; each takes part once per block. ``n_bits`` and ``n_hashes`` are those of the layer
    that it sets, else of the last in the block. The words of ``cells(by..,
    layer, word, bits)``, with the same sizes, were set before all rows.
    """
    keys, ids = [*by, "_block"], [c for c in ids if c not in by]
    all_parts = F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)
    rows = _to_ranges(rows).withColumn("_own", F.pmod(F.xxhash64("_h1"), F.col("_parts")))
    rows = rows.withColumn("_part", F.explode(F.when(F.col("_sets"), all_parts).otherwise(F.array("_own"))))
    rows = rows.withColumn("_asks", F.col("_asks") & (F.col("_part") == F.col("_own"))).withColumn("_stored", F.lit(False))
    types = {f.name: f.dataType for f in rows.schema.fields}
    gathered = [*keys, *ids, "layer", "_range", "_ranges", "_part", "_width", "n_bits", "n_hashes", "_when", "_sets", "_asks", "_stored", "_h1", "_h2"]
    schema = StructType([*[StructField(c, types[c]) for c in [*keys, *ids]], StructField("_found", LongType()), StructField("_of", LongType())])
    rows = rows.select(*gathered)
    if cells is not None:
        old = cells.withColumn("_width", _width()).withColumns({
            **{c: F.lit(None).cast(types[c]) for c in ids}, "_range": F.floor(F.col("word") * 64 / F.col("_width")).cast("long"),
            "_part": F.explode(all_parts), "_when": F.lit(BEFORE), "_sets": F.lit(False), "_asks": F.lit(False), "_stored": F.lit(True),
            "_h1": F.col("word"), "_h2": F.col("bits")})
        rows = rows.unionByName(old.select(*gathered))
    found = rows.groupBy(*keys, "_range", "_part").applyInArrow(
        _finder([*keys, *ids]), schema)
    # Dealt once, for both steps that follow and for joins on the same columns.
    found = found.repartition(*by, *ids).groupBy(*keys, *ids, "_of").agg(F.sum("_found").alias("_found")).where("_found = _of")
    return found.select(*by, *ids).distinct()


def _packer(keys: Sequence[str]) -> Callable:
    keys = list(keys)

    def pack(table):
        import numpy as np

        n_bits, k, width, at = (table[name][0].as_py() for name in ("n_bits", "n_hashes", "_width", "_range"))
        h1, h2 = table["_h1"].to_numpy(), table["_h2"].to_numpy()
        start, step = h1 % n_bits, h2 % max(n_bits - 1, 1) + 1 if n_bits > 1 else np.zeros_like(h2)
        places = ((start[:, None] + np.arange(k) * step[:, None]) % n_bits).ravel()
        places = np.unique(places[places // width == at])
        words, first = np.unique(places >> 6, return_index=True)
        bits = np.bitwise_or.reduceat(np.left_shift(np.int64(1), places & 63), first)
        return table.select(keys).take(np.zeros(len(words), np.int64)).append_column("word", [words]).append_column("bits", [bits])

    return pack


def packed(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """The words ``(by.., layer, word, bits)`` that ``rows(by.., layer, _h1, _h2, n_bits, n_hashes, _ranges)`` set."""
    keys = [*by, "layer"]
    rows = _to_ranges(rows).select(*keys, "_range", "_width", "n_bits", "n_hashes", "_h1", "_h2")
    schema = StructType([*[StructField(c, rows.schema[c].dataType) for c in keys], StructField("word", LongType()), StructField("bits", LongType())])
    return rows.groupBy(*keys, "_range").applyInArrow(_packer(keys), schema)
