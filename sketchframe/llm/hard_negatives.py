"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

The search is a threshold join in the manner of L2AP. The components of a block
of rows are taken in a fixed order, strongest first, and kept as an inverted
index: one list of rows per group of components. By the Cauchy-Schwarz
inequality the norm of what remains of a row bounds what it can still add to a
score, so a row is left out of the lists from where that bound alone stays below
every anchor's threshold. Partial scores are added up list by list, rows that no
anchor can still use are dropped on the way, and only pairs that may reach the
threshold are scored in full.

Thresholds start high and are lowered, step by step, for the anchors whose
windows are not full yet. Anchors and rows meet in blocks of bounded size, so no
task depends on the size of the table or of a label.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sketchframe.llm.frames import Steps
from sketchframe.llm.whole_vectors import matrix_of, whole_vectors

SCALE = 256
BLOCK_ROWS = 1 << 14  # rows, and anchors, that meet in one task
LISTS = 4  # groups of components with a list each
STEPS = (0.8, 0.6, 0.4, 0.2, 0.1)  # thresholds for positives, as shares of the highest possible score
_TOGETHER = 256  # anchors whose partial scores are held at once

Pick = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class ScoreIndex:
    """The inverted index of one block of rows."""

    def __init__(self, rows: np.ndarray) -> None:
        self.order = np.argsort(-(rows ** 2).sum(axis=0), kind="stable")
        self.rows = np.ascontiguousarray(rows[:, self.order])
        self.cuts = np.linspace(0, rows.shape[1], LISTS + 1).astype(int)
        self.rest = self._rest(self.rows)

    def _rest(self, vectors: np.ndarray) -> np.ndarray:
        """The norm of what remains of each vector before every list, and 0 after the last."""
        tails = np.cumsum((vectors ** 2)[:, ::-1], axis=1)[:, ::-1]
        return np.sqrt(np.hstack([tails, np.zeros((len(vectors), 1))])[:, self.cuts])

    def join(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``anchor, row, score`` of every pair whose inner product reaches the anchor's threshold."""
        anchors = anchors[:, self.order]
        rest = self._rest(anchors)
        least = least - 1e-6 * (1 + np.abs(least)) - 1e-9 * rest[:, 0] * self.rest[:, 0].max(initial=0)
        # From its first list on in which no anchor's threshold can be reached by the rest alone, a row is not listed.
        with np.errstate(divide="ignore", invalid="ignore"):
            bound = np.where(least[:, None] > 0, least[:, None] / rest, -np.inf).min(axis=0)
        listed = (self.rest[:, :-1] >= bound[:-1]).sum(axis=1)
        alive = np.flatnonzero(listed)
        score = np.zeros((len(anchors), len(alive)))
        for i, (lo, hi) in enumerate(zip(self.cuts[:-1], self.cuts[1:])):
            on = listed[alive] > i
            score[:, on] += anchors[:, lo:hi] @ self.rows[alive[on], lo:hi].T
            seen = np.minimum(listed[alive], i + 1)
            possible = score + rest[:, seen] * self.rest[alive, seen] >= least[:, None]
            useful = possible.any(axis=0)
            alive, score, possible = alive[useful], score[:, useful], possible[:, useful]
        a, r = np.nonzero(possible)
        r = alive[r]
        exact = np.concatenate([np.zeros(0), *[
            np.einsum("ij,ij->i", anchors[a[at:at + 65536]], self.rows[r[at:at + 65536]]) for at in range(0, len(a), 65536)]])
        kept = exact >= least[a]
        return a[kept], r[kept], exact[kept]


def search(anchors: np.ndarray, rows: np.ndarray, steps: np.ndarray, pick: Pick) -> np.ndarray:
    """What ``pick`` chooses for each anchor once its windows are full, or at its last threshold.

    ``steps`` holds the falling thresholds of each anchor. ``pick`` gets the
    pairs found for some anchors and returns its choice, a row each that starts
    with the anchor, and which anchors are done.
    """
    index, chosen = ScoreIndex(rows), []
    for at in range(0, len(anchors), _TOGETHER):
        left = np.arange(at, min(at + _TOGETHER, len(anchors)))
        for turn in range(steps.shape[1]):
            a, r, score = index.join(anchors[left], steps[left, turn])
            choice, full = pick(left[a], r, score)
            done = full[left] | (turn == steps.shape[1] - 1)
            chosen.append(choice[np.isin(choice[:, 0].astype(int), left[done])])
            left = left[~done]
            if not len(left):
                break
    return np.concatenate(chosen)


def _first(of: np.ndarray, k: int) -> np.ndarray:
    """The places of the first ``k`` of each run of equal values."""
    start = np.flatnonzero(np.diff(of, prepend=-1))
    return np.flatnonzero(np.arange(len(of)) - np.repeat(start, np.diff(np.append(start, len(of)))) < k)


def _best_positives(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of a block for each anchor of the same label."""
    a_id, r_id = anchors["anchor_id"].to_numpy(), rows["row_id"].to_numpy()
    found = np.zeros((0, 3))
    if len(a_id) and len(r_id):
        a, r = (matrix_of(t["vector"]).astype(np.float64) for t in (anchors, rows))
        most = np.sqrt((a ** 2).sum(axis=1)) * np.sqrt((r ** 2).sum(axis=1)).max()
        steps = np.hstack([most[:, None] * np.array(STEPS), np.full((len(a), 1), -np.inf)])

        def pick(i: np.ndarray, j: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            other = a_id[i] != r_id[j]
            i, j, score = i[other], j[other], score[other]
            best = np.lexsort((r_id[j], -score, i))
            best = best[_first(i[best], k)]
            return np.stack([i[best], j[best], score[best]], axis=1), np.bincount(i[best], minlength=len(a)) == k

        found = search(a, r, steps, pick)
    i, j = found[:, 0].astype(int), found[:, 1].astype(int)
    return pa.table({"anchor": anchors["anchor"].take(pa.array(i)), "positive_id": pa.array(r_id[j], pa.int64()),
                     "positive_score": pa.array(found[:, 2].astype(np.int64))})


def _best_negatives(anchors: pa.Table, rows: pa.Table, k: int, percent: int) -> pa.Table:
    """The ``k`` best rows of a block in the window below each positive of each anchor."""
    found = np.zeros((0, 4))
    if anchors.num_rows and rows.num_rows:
        labels = pa.chunked_array([*anchors["label"].chunks, *rows["label"].chunks]).combine_chunks().dictionary_encode()
        a_label, r_label = np.split(labels.indices.to_numpy(), [anchors.num_rows])
        r_id = rows["row_id"].to_numpy()
        high = anchors["scores"].combine_chunks()
        size = high.value_lengths().to_numpy()
        top = np.full((len(size), size.max()), np.nan)
        top[np.arange(size.max()) < size[:, None]] = high.flatten().to_numpy()
        top[top < 0] = np.nan  # a window below a negative score is empty
        first, last = np.nanmax(top, axis=1), np.nanmin(top, axis=1) * percent / 100
        steps = first[:, None] + (last - first)[:, None] * np.linspace(0.1, 1, 5)

        def pick(i: np.ndarray, j: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            fit = (a_label[i] != r_label[j]) & (score <= first[i])
            i, j, score = i[fit], j[fit], score[fit]
            order = np.lexsort((r_id[j], -score, i))
            i, j, score = i[order], j[order], score[order]
            chosen, full = [], np.ones(len(top), bool)
            for n, limit in enumerate(top.T):
                inside = np.flatnonzero((score <= limit[i]) & (100 * score >= percent * limit[i]))
                best = inside[_first(i[inside], k)]
                chosen.append(np.stack([i[best], np.full(len(best), n), j[best], score[best]], axis=1))
                full &= np.isnan(limit) | (np.bincount(i[best], minlength=len(top)) == k)
            return np.concatenate(chosen), full

        found = search(*(matrix_of(t["vector"]).astype(np.float64) for t in (anchors, rows)), steps, pick)
    i, n, j = (found[:, c].astype(int) for c in range(3))
    return pa.table({"anchor": anchors["anchor"].take(pa.array(i)), "n": pa.array(n, pa.int32()),
                     "negative_id": rows["row_id"].take(pa.array(j)), "negative_score": pa.array(found[:, 3].astype(np.int64))})


def _dealt(frame: DataFrame, own: str, other: str) -> DataFrame:
    """Each row in one of the ``own`` blocks of its side, once for every block of the ``other`` side."""
    mine = F.pmod(F.xxhash64("place"), F.col(own)).alias(f"{own}_at")
    meets = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(f"{other}_at")
    return frame.select(*[c for c in frame.columns if c not in (own, other)], mine, meets)


def _meet(anchors: DataFrame, rows: DataFrame, block_rows: int, within: str | None = None) -> tuple:
    """Both sides dealt to blocks, so that every anchor meets every row, or those with an equal ``within``, in one task."""
    sides = ("anchor_blocks", anchors), ("row_blocks", rows)
    blocks = F.ceil(F.count(F.lit(1)) / block_rows)
    if within:
        left, right = (frame.groupBy(within).agg(blocks.alias(name)) for name, frame in sides)
        plan = left.join(right, within)
        anchors, rows = anchors.join(plan, within), rows.join(plan, within)
    else:
        plan = {name: F.lit(frame.agg(blocks).first()[0]) for name, frame in sides}
        anchors, rows = anchors.withColumns(plan), rows.withColumns(plan)
    keys = [*([within] if within else []), "anchor_blocks_at", "row_blocks_at"]
    return (_dealt(anchors, "anchor_blocks", "row_blocks").groupBy(*keys),
            _dealt(rows, "row_blocks", "anchor_blocks").groupBy(*keys))


def hard_negatives(
    table: DataFrame,
    is_anchor: Column,
    label: Column | None = None,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: int = SCALE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the inner product of two vectors whose components count as
    ``floor(scale * x)``. The positives of an anchor are its best ``positives``
    rows of the same label. The negatives of a positive are the best
    ``negatives`` rows of other labels that score at most as high and at least
    ``percent`` in a hundred of it. Equal scores rank by id.

    ``is_anchor`` picks the anchors; ``label`` replaces the column
    ``label_col``. Ids are whole numbers. Rows take no part if their id or
    label is null or their vector is null, of an unusual length, or holds a
    null, endless or huge component. Rows that repeat an id are rows of their
    own, but never a positive of that id. An anchor without a positive or
    without negatives has no rows. An empty table gives an empty result.
    """
    steps = Steps(table, "hard-negatives")
    label = F.col(label_col) if label is None else label
    rows = whole_vectors(table, vector_col, scale, F.col(id_col).cast("long").alias("row_id"), label.alias("label"),
                         F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = rows.where("row_id is not null and label is not null").withColumn("place", F.monotonically_increasing_id())
    rows = steps.write(rows, "rows")
    anchors = steps.write(rows.where("is_anchor").select(
        F.col("place").alias("anchor"), F.col("row_id").alias("anchor_id"), "label", "vector", "place"), "anchor-rows")
    rows = rows.drop("is_anchor")

    left, right = _meet(anchors, rows, block_rows, "label")
    near = left.cogroup(right).applyInArrow(
        lambda a, b: _best_positives(a, b, positives), "anchor long, positive_id long, positive_score long")
    turn = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("positive_score"), "positive_id"))
    near = steps.write(near.withColumn("turn", turn).where(F.col("turn") <= positives), "positives")
    best = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("turn", "positive_id", "positive_score"))).alias("best"))
    best = steps.write(
        anchors.join(best, "anchor").withColumn("scores", F.transform("best", lambda p: p["positive_score"].cast("double"))),
        "anchors")
    left, right = _meet(best.drop("best").where("scores[0] >= 0"), rows, block_rows)
    found = left.cogroup(right).applyInArrow(
        lambda a, b: _best_negatives(a, b, negatives, percent), "anchor long, n int, negative_id long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "n").orderBy(F.desc("negative_score"), "negative_id"))
    found = found.withColumn("rank", rank).where(F.col("rank") <= negatives)
    positive = F.col("best")[F.col("n")]
    return found.join(best.select("anchor", "anchor_id", "best"), "anchor").select(
        "anchor_id", positive["positive_id"].alias("positive_id"), "rank", "negative_id",
        positive["positive_score"].alias("positive_score"), "negative_score")
