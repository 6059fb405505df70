"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are found by Lloyd's rounds: assign every part to its nearest
entry, then move each entry to the mean of its parts. Cover trees save most of
the comparisons. Each block of vectors is kept as one tree per part position,
in which a node's points lie within its radius and a child's radius is at most
half its parent's. If the nearest entry of a node's centre leads by more than
twice the radius, the triangle inequality gives it the whole subtree, whose sum
is the difference of two running sums. Only nodes in doubt are opened, down to
single comparisons.

The trees are built once and written; every round reads them again and sends
back one sum per codebook entry. All arithmetic is on whole numbers, so the
result does not depend on how the table is cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sketchframe.llm.frames import Steps, map_arrow
from sketchframe.llm.whole_vectors import matrix_of, whole_vectors

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
BLOCK_ROWS = 4096  # vectors whose parts share the trees of one row of the written table
_LEAF = 16  # points of a node that are not split further
_TREE = {"points": "<i4", "owners": "<i4", "lo": "<i4", "hi": "<i4", "radius": "<f8", "parent": "<i4", "level": "<i4"}


def _ranges(lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """All indexes of the ranges ``lo`` to ``hi``, in a row."""
    size = hi - lo
    return np.arange(size.sum()) + np.repeat(lo - np.concatenate([[0], np.cumsum(size)[:-1]]), size)


@dataclass(frozen=True)
class CoverTrees:
    """One cover tree per part position over the same vectors.

    ``points`` are ordered so that every node is a range ``lo`` to ``hi`` whose
    first point is its centre. ``owners`` tells which vector a point belongs to.
    ``parent`` is a node's place in the level above it.
    """

    points: np.ndarray
    owners: np.ndarray
    lo: np.ndarray
    hi: np.ndarray
    radius: np.ndarray
    parent: np.ndarray
    level: np.ndarray

    @staticmethod
    def of(vectors: np.ndarray, parts: int) -> CoverTrees:
        n = len(vectors)
        points = vectors.reshape(n, parts, -1).transpose(1, 0, 2).reshape(parts * n, -1).astype(np.int64)
        owners = np.tile(np.arange(n), parts)
        lo = np.arange(parts) * n
        reach = ((points - np.repeat(points[lo], n, axis=0)) ** 2).sum(axis=1)  # squared distance to the own centre
        levels = []
        parent, hi = np.zeros(parts, np.int64), lo + n
        while len(lo):
            widest = np.maximum.reduceat(np.append(reach, 0), np.stack([lo, hi], axis=1).ravel())[::2]
            levels.append((lo, hi, np.sqrt(widest), parent, np.full(len(lo), len(levels))))
            split = np.flatnonzero((hi - lo > _LEAF) & (widest > 0))
            members = _ranges(lo[split], hi[split])
            node = np.repeat(np.arange(len(split)), (hi - lo)[split])
            limit = widest[split]
            child, left = np.zeros(len(members), np.int64), np.arange(len(members))
            turn = 0
            while len(left):
                # The first uncovered point of each node is the centre of its next child.
                of = node[left]
                first = np.flatnonzero(np.diff(of, prepend=-1))
                centre = np.repeat(left[first], np.diff(np.append(first, len(left))))
                away = ((points[members[left]] - points[members[centre]]) ** 2).sum(axis=1)
                covered = 4 * away <= limit[of]
                child[left[covered]] = turn
                reach[members[left[covered]]] = away[covered]
                left, turn = left[~covered], turn + 1
            order = np.argsort(node * max(turn, 1) + child, kind="stable")
            for values in (points, owners, reach):
                values[members] = values[members[order]]
            node, child = node[order], child[order]
            start = np.flatnonzero((np.diff(node, prepend=-1) != 0) | (np.diff(child, prepend=-1) != 0))
            lo, parent = members[start], split[node[start]]
            hi = lo + np.diff(np.append(start, len(members)))
        return CoverTrees(points, owners, *map(np.concatenate, zip(*levels)))

    def nearest(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ranges of points and the entry of their part's codebook that is nearest to all of them."""
        span = len(self.points) // len(codebooks)
        found = [(np.zeros(0, np.int64),) * 3]
        doubtful = np.ones(1, bool)
        for level in range(self.level[-1] + 1 if len(self.level) else 0):
            on = self.level == level
            lo, hi, radius, parent = self.lo[on], self.hi[on], self.radius[on], self.parent[on]
            open_ = np.flatnonzero(doubtful[parent]) if level else np.arange(len(lo))
            best, lead = _closest(self.points[lo[open_]], lo[open_] // span, codebooks)
            sure = lead > 2 * radius[open_]
            found.append((lo[open_[sure]], hi[open_[sure]], best[sure]))
            rest = open_[~sure]
            doubtful = np.zeros(len(lo), bool)
            doubtful[rest] = True
            ends = rest[(hi[rest] - lo[rest] <= _LEAF) | (radius[rest] == 0)]
            single = _ranges(lo[ends], hi[ends])
            found.append((single, single + 1, _closest(self.points[single], single // span, codebooks)[0]))
        return tuple(map(np.concatenate, zip(*found)))


def _closest(points: np.ndarray, part: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the first of equals, and by how much it leads the second."""
    best, lead = np.zeros(len(points), np.int64), np.full(len(points), np.inf)
    for at in range(0, len(points), 4096):
        some = slice(at, at + 4096)
        away = np.zeros((len(points[some]), codebooks.shape[1]), np.int64)
        for place in range(points.shape[1]):
            away += (points[some, place, None] - codebooks[part[some], :, place]) ** 2
        best[some] = away.argmin(axis=1)
        if codebooks.shape[1] > 1:
            near, next_ = np.sqrt(np.partition(away, 1, axis=1)[:, :2].astype(np.float64)).T
            lead[some] = next_ - near - 1e-9 * (1 + next_)  # never more than the true lead
    return best, lead


def _stored(trees: CoverTrees) -> list[bytes]:
    return [getattr(trees, name).astype(kind).tobytes() for name, kind in _TREE.items()]


def _read(batch: pa.RecordBatch, row: int) -> CoverTrees:
    values = {name: np.frombuffer(batch.column(name)[row].as_py(), kind) for name, kind in _TREE.items()}
    whole = {name: v if name == "radius" else v.astype(np.int64) for name, v in values.items()}
    whole["points"] = whole["points"].reshape(len(whole["owners"]), -1)
    return CoverTrees(**whole)


def encode_vectors(
    table: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``vec_id, label, code, error, label_error, codebooks_sha256`` of each vector that can be coded.

    Components count as ``floor(scale * x)``. ``code`` has two hexadecimal
    digits for each of ``parts`` equal parts: the number of its nearest entry,
    the first of equals. The codebooks start as the parts of the ``entries``
    vectors with the smallest ids. ``error`` is the squared distance between a
    vector and what its code stands for, ``label_error`` its sum over rows with
    an equal label, where nulls are equal.

    Left out are vectors that are null, of an unusual length, or hold a null,
    endless or huge component. Rows that repeat an id are coded one by one; a
    null id ranks last. With fewer vectors than ``entries`` the codebooks are
    shorter. An empty table gives an empty result. Other columns are ignored.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    steps = Steps(table, "encode-vectors")
    rows = whole_vectors(table, vector_col, scale, F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"))
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).toArrow()
    start = matrix_of(first["vector"]) if first.num_rows else np.zeros((0, parts), np.int64)
    width, rest = divmod(start.shape[1], parts)
    if rest:
        raise ValueError(f"vectors of {start.shape[1]} components do not fall into {parts} equal parts")
    codebooks = np.ascontiguousarray(start.reshape(len(start), parts, width).transpose(1, 0, 2))
    names = [f"{n} binary" for n in _TREE]
    own = T.StructType([T.StructField("vec_ids", T.ArrayType(rows.schema["vec_id"].dataType)),
                        T.StructField("labels", T.ArrayType(rows.schema["label"].dataType)),
                        *T.StructType.fromDDL(", ".join(names)).fields])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, block_rows):
                part = batch.slice(at, block_rows)
                lists = [pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(c))
                         for c in ("vec_id", "label")]
                trees = [pa.array([b], pa.binary()) for b in _stored(CoverTrees.of(matrix_of(part.column("vector")), parts))]
                yield pa.RecordBatch.from_arrays([*lists, *trees], own.names)

    trees = steps.write(map_arrow(rows, build, own), "trees")
    for _ in range(rounds if len(start) else 0):
        codebooks = _moved(trees, codebooks)

    coded = T.StructType([rows.schema["vec_id"], rows.schema["label"], *T.StructType.fromDDL("code string, error long").fields])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                tree = _read(batch, row)
                lo, hi, entry = tree.nearest(codebooks)
                spots, entry = _ranges(lo, hi), np.repeat(entry, hi - lo)
                n = len(tree.owners) // parts
                away = ((tree.points[spots] - codebooks[spots // n, entry]) ** 2).sum(axis=1)
                chosen, error = np.zeros((n, parts), np.uint8), np.zeros((n, parts), np.int64)
                chosen[tree.owners[spots], spots // n] = entry
                error[tree.owners[spots], spots // n] = away
                digits = chosen.tobytes().hex()
                codes = [digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_ids")[row].values, batch.column("labels")[row].values,
                    pa.array(codes, pa.string()), pa.array(error.sum(axis=1))], coded.names)

    out = steps.write(map_arrow(trees, code, coded), "codes")
    by_label = out.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return out.join(by_label, F.col("label").eqNullSafe(F.col("of"))).drop("of").withColumn("codebooks_sha256", F.lit(digest))


def _moved(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the mean of the parts nearest to it; entries without parts stay."""
    parts, entries, places = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, places + 1), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                tree = _read(batch, row)
                lo, hi, entry = tree.nearest(codebooks)
                running = np.zeros((len(tree.points) + 1, places + 1), np.int64)
                np.cumsum(tree.points, axis=0, out=running[1:, :-1])
                running[:, -1] = np.arange(len(running))
                part = lo // (len(tree.points) // parts)
                np.add.at(total, part * entries + entry, running[hi] - running[lo])
        spots = np.flatnonzero(total[:, -1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(spots), pa.array(list(total[spots]), pa.list_(pa.int64()))], ["entry", "total"])

    # One row per entry and task goes through the shuffle, and one per entry to the driver.
    sums = [F.sum(F.col("total")[i]).alias(f"s{i}") for i in range(places + 1)]
    found = map_arrow(trees, add_up, "entry long, total array<long>").groupBy("entry").agg(*sums).toArrow()
    moved = codebooks.reshape(parts * entries, places).copy()
    if found.num_rows:
        total = np.stack([found[f"s{i}"].to_numpy() for i in range(places + 1)], axis=1)
        moved[found["entry"].to_numpy()] = total[:, :-1] // total[:, -1:]
    return moved.reshape(codebooks.shape)
