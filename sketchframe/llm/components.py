"""Connected components of a large graph: whole blocks of edges at once, then a few joins per pass."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchframe.llm.frames import Steps, map_arrow

BLOCK_EDGES = 1 << 19  # edges that one task joins by itself


def smallest_reachable(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` vertices the smallest one that the edges ``a, b`` connect it with."""
    least = np.arange(n)
    while True:
        one, two = least[a], least[b]
        if (one == two).all():
            return least
        np.minimum.at(least, np.maximum(one, two), np.minimum(one, two))
        while (least != least[least]).any():
            least = least[least]


def _join_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges ``(v, root)`` that connect what the edges ``(v, root)`` of this task do."""
    held = [b for b in batches if b.num_rows]
    if held:
        edges = pa.Table.from_batches(held).combine_chunks()
        names = pa.chunked_array([*edges["v"].chunks, *edges["root"].chunks]).combine_chunks().unique()
        names = names.take(pc.array_sort_indices(names))
        ends = [pc.index_in(edges[c], names).to_numpy() for c in ("v", "root")]
        least = smallest_reachable(*ends, len(names))
        others = np.flatnonzero(least != np.arange(len(names)))
        yield pa.RecordBatch.from_arrays([names.take(pa.array(others)), names.take(pa.array(least[others]))], ["v", "root"])


def connected_components(edges: DataFrame, steps: Steps, name: str, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """``(v, root)`` for each vertex of ``edges(a, b)`` that is not itself the smallest of its component.

    First each task joins a block of edges by itself, which leaves one edge per
    vertex and block. Where there is only one block, that is the result.
    Otherwise each pass hangs the neighbours of a vertex under its smallest
    neighbour, first the larger ones and then the smaller ones, so that paths
    shrink to stars in a number of passes that grows with the logarithm of
    their length. The table never holds more rows than there are edges, and the
    smallest neighbours are written before they are joined, so Spark can split
    the join for a vertex with very many neighbours.
    """
    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("v", "root"))).first())

    edges = edges.where("a != b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("root"))
    blocks = -(-edges.count() // block_edges) or 1
    edges = steps.write(map_arrow(edges.repartition(blocks), _join_block, edges.schema), f"{name}-joined")
    if blocks == 1:
        return edges
    before = state(edges)
    for turn in count(1):
        both = edges.union(edges.select(F.col("root").alias("v"), F.col("v").alias("root")))
        least = steps.write(both.groupBy("v").agg(F.min("root").alias("m")), f"{name}-least-{turn}").select(
            F.col("v").alias("u"), F.least("u", "m").alias("m"))
        larger = both.join(least, F.col("v") == F.col("u")).where("root > u").select(
            F.col("root").alias("v"), F.col("m").alias("root"))
        larger = steps.write(larger, f"{name}-larger-{turn}")
        least = steps.write(larger.groupBy("v").agg(F.min("root").alias("m")), f"{name}-low-{turn}").select(
            F.col("v").alias("u"), "m")
        joined = larger.join(least, F.col("v") == F.col("u"))
        smaller = joined.where("root != m").select(F.col("root").alias("v"), F.col("m").alias("root"))
        after = steps.write(smaller.union(least.select("u", "m")).distinct(), f"{name}-smaller-{turn}")
        now = state(after)
        if now == before:
            return after
        edges, before = after, now
