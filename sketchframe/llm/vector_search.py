"""Approximate nearest neighbours with learned partitions.

A bounded sample of the vectors is linked to its nearest neighbours, and this
graph is cut into parts of equal size with as few cut links as possible. A
small neural network then learns in which parts the neighbours of a vector lie.
It files every vector under its most probable part and sends every query to as
many of the most probable parts as it takes to find the wanted share of true
neighbours; that number is measured on vectors kept back from training. Within
the parts, the query is compared exactly. A query whose parts hold too few
vectors goes on to all others.

Parts are searched in blocks: a part however large, or one that holds a vector
repeated a million times, is spread over many tasks, and so are its queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sketchframe.llm.frames import Steps, map_arrow

SAMPLE = 6000  # vectors that the partition is learned from, at least
SAMPLE_SHARE = 64  # from large tables, one vector in so many
MOST_SAMPLE = 1 << 16
PART_ROWS = 800  # vectors of the table per part, as long as the sample allows
PART_SAMPLE = 80  # vectors of the sample per part
LINKS = 10
BLOCK_ROWS = 1 << 14
RECALL = 0.97  # on the vectors kept back; the table itself is denser, so its recall is no lower


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def neighbours(queries: np.ndarray, among: np.ndarray, k: int, same: bool = False) -> np.ndarray:
    """Rows of ``among`` with the largest cosine, for unit vectors, a few queries at a time."""
    found = []
    for at in range(0, len(queries), 512):
        near = queries[at:at + 512] @ among.T
        if same:
            near[np.arange(len(near)), at + np.arange(len(near))] = -2
        found.append(np.argpartition(-near, min(k, near.shape[1] - 1), axis=1)[:, :k])
    return np.concatenate(found)


def partition_graph(vectors: np.ndarray, links: np.ndarray, parts: int, turns: int = 15) -> np.ndarray:
    """Parts of nearly equal size that cut few links.

    Halving along the main direction gives a balanced start. Then vertices move
    to the part that holds most of their neighbours, those that gain most first,
    as long as that part has room.
    """
    part = np.zeros(len(vectors), np.int64)
    todo = [(np.arange(len(vectors)), 0, parts)]
    while todo:
        rows, first, n = todo.pop()
        part[rows] = first
        if n > 1:
            centred = vectors[rows] - vectors[rows].mean(axis=0)
            main = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            rows, half = rows[np.argsort(centred @ main, kind="stable")], n // 2
            cut = len(rows) * half // n
            todo += [(rows[:cut], first, half), (rows[cut:], first + half, n - half)]
    a = np.repeat(np.arange(len(vectors)), links.shape[1])
    a, b = np.concatenate([a, links.ravel()]), np.concatenate([links.ravel(), a])
    room = int(1.05 * len(vectors) / parts) + 1
    for _ in range(turns):
        held = np.zeros((len(vectors), parts), np.int32)
        np.add.at(held, (a, part[b]), 1)
        best = held.argmax(axis=1)
        gain = held.max(axis=1) - held[np.arange(len(part)), part]
        size = np.bincount(part, minlength=parts)
        moved = 0
        for i in np.argsort(-gain, kind="stable"):
            if gain[i] <= 0:
                break
            if size[best[i]] < room:
                size[part[i]] -= 1
                size[best[i]] += 1
                part[i] = best[i]
                moved += 1
        if not moved:
            break
    return part


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer that gives the odds of each part, and how many parts to search."""

    inner: np.ndarray
    outer: np.ndarray
    visits: int

    def rank(self, vectors: np.ndarray) -> np.ndarray:
        """All parts for each unit vector, most probable first."""
        hidden = np.maximum(vectors @ self.inner[:-1] + self.inner[-1], 0)
        return np.argsort(-(hidden @ self.outer[:-1] + self.outer[-1]), axis=1, kind="stable")


def fit_router(vectors: np.ndarray, rows: int, k: int, recall: float = RECALL, hidden: int = 128) -> Router:
    """Learn the parts from a sample of a table of ``rows`` vectors."""
    x = _unit(vectors.astype(np.float32))
    kept_back = np.arange(len(x)) % 8 == 7
    parts = max(1, min(rows // PART_ROWS, int((~kept_back).sum()) // PART_SAMPLE))
    dice = np.random.default_rng(0)
    inner = dice.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1] + 1, hidden)).astype(np.float32)
    outer = np.zeros((hidden + 1, parts), np.float32)
    if parts == 1:
        return Router(inner, outer, 1)
    train = x[~kept_back]
    links = neighbours(train, train, min(LINKS, len(train) - 1), same=True)
    part = partition_graph(train, links, parts)
    aim = np.zeros((len(train), parts), np.float32)
    for column in (np.arange(len(train)), *links.T):
        np.add.at(aim, (np.arange(len(train)), part[column]), 1)
    aim /= aim.sum(axis=1, keepdims=True)

    weights = [inner, outer]
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(25):
        for rows_now in np.array_split(dice.permutation(len(train)), -(-len(train) // 256)):
            step += 1
            one = np.ones((len(rows_now), 1), np.float32)
            first = np.hstack([train[rows_now], one])
            second = np.hstack([np.maximum(first @ weights[0], 0), one])
            odds = second @ weights[1]
            odds = np.exp(odds - odds.max(axis=1, keepdims=True))
            error = (odds / odds.sum(axis=1, keepdims=True) - aim[rows_now]) / len(rows_now)
            back = (error @ weights[1][:-1].T) * (second[:, :-1] > 0)
            for i, slope in enumerate((first.T @ back, second.T @ error)):  # Adam
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                spread[i] = 0.999 * spread[i] + 0.001 * slope ** 2
                size = mean[i] / (1 - 0.9 ** step) / (np.sqrt(spread[i] / (1 - 0.999 ** step)) + 1e-8)
                weights[i] -= 0.003 * size
    router = Router(*weights, 1)
    filed = router.rank(x)[:, 0]
    ranks = np.argsort(router.rank(x[kept_back]), axis=1)
    true = neighbours(x[kept_back], train, min(k, len(train)))
    depth = np.sort(np.take_along_axis(ranks, filed[~kept_back][true], axis=1).ravel())
    return Router(*weights, int(depth[min(int(np.ceil(recall * len(depth))), len(depth) - 1)]) + 1)


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, vector)`` of doubles: no nulls, no endless components, not all zero, one common length."""
    rows = table.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    fine = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & fine & F.exists("vector", lambda v: v != 0))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == F.lit(common["n"] if common else 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _best(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest rows of a block for each query of a block."""
    rows = rows.sort_by("vec_id")
    q_id, v_id = queries["query_id"].to_numpy(), rows["vec_id"].to_numpy()
    out: list[tuple] = []
    if len(q_id) and len(v_id):
        q, v = _matrix(queries["vector"]), _matrix(rows["vector"])
        q_size, v_size = np.sqrt((q * q).sum(axis=1)), np.sqrt((v * v).sum(axis=1))
        unit_q, unit_v = q / q_size[:, None], (v / v_size[:, None]).T
        for at in range(0, len(q), 256):
            # Rounded, so that equal vectors tie and the smaller id comes first.
            near = np.round(unit_q[at:at + 256] @ unit_v, 12)
            near[q_id[at:at + 256, None] == v_id[None, :]] = -2
            least = np.partition(near, -min(k, len(v_id)), axis=1)[:, -min(k, len(v_id))]
            for i, row in enumerate(near, at):
                found = np.flatnonzero((row >= least[i - at]) & (row > -2))
                found = found[np.argsort(-row[found], kind="stable")[:k]]
                exact = (v[found] * q[i]).sum(axis=1) / (v_size[found] * q_size[i])
                out += [(q_id[i], v_id[j], s) for j, s in zip(found, exact)]
    return pa.table({name: pa.array([o[i] for o in out], kind) for i, (name, kind) in enumerate(
        (("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())))})


def nearest(
    table: DataFrame,
    is_query: Column,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample: int = SAMPLE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the largest cosine for each query row.

    ``is_query`` picks the queries by the column ``vec_id``; every other row is
    a candidate. Ids are whole numbers. Ties go to the smaller id. Vectors that
    are null, zero, of an unusual length, or hold a null or endless component
    take no part. Rows that repeat an id are candidates one by one, but never
    for a query of that id. An empty table gives an empty result.
    """
    steps = Steps(table, "nearest")
    rows = usable_vectors(table, id_col, vector_col).withColumn("vec_id", F.col("vec_id").cast("long"))
    total = rows.count()
    sample = max(sample, min(total // SAMPLE_SHARE, MOST_SAMPLE))
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).collect()
    router = fit_router(np.array([r["vector"] for r in chosen]), total, k) if chosen else None

    def route(batches: Iterator[pa.RecordBatch], visits: int | None) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                ranked = router.rank(_unit(_matrix(b.column(1)).astype(np.float32)))[:, :visits]
                yield pa.RecordBatch.from_arrays(
                    [b.column(0), b.column(1), pa.array(list(ranked.astype(np.int32)), pa.list_(pa.int32()))],
                    ["vec_id", "vector", "parts"])

    routed = "vec_id long, vector array<double>, parts array<int>"
    filed = map_arrow(rows, lambda batches: route(batches, 1), routed)
    filed = steps.write(filed.select("vec_id", "vector", F.element_at("parts", 1).alias("part")), "filed")
    queries = steps.write(map_arrow(filed.where(is_query).drop("part"), lambda batches: route(batches, None), routed), "queries")
    blocks = filed.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("row_blocks"))

    def search(asked: DataFrame, name: str) -> DataFrame:
        """The best rows for each of ``asked(vec_id, vector, part)`` in that part."""
        # Blocks per part, for its rows and for the queries sent to it: a few numbers for each part.
        sent = asked.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("query_blocks"))
        plan = F.broadcast(steps.write(blocks.join(sent, "part"), f"plan-{name}"))

        def dealt(column: str, own: str, other: str, frame: DataFrame) -> DataFrame:
            """Each row goes to one block of its own side and meets every block of the other."""
            mine = F.pmod(F.xxhash64("vec_id", F.lit(own)), F.col(own)).alias(own)
            return frame.join(plan, "part").select("part", F.col("vec_id").alias(column), "vector", mine,
                                                   F.explode(F.sequence(F.lit(1), F.col(other))).alias(other))

        left = dealt("query_id", "query_blocks", "row_blocks", asked).withColumn("row_blocks", F.col("row_blocks") - 1)
        right = dealt("vec_id", "row_blocks", "query_blocks", filed).withColumn("query_blocks", F.col("query_blocks") - 1)
        keys = ["part", "query_blocks", "row_blocks"]
        found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
            lambda a, b: _best(a, b, k), "query_id long, vec_id long, score double")
        return steps.write(found, name)

    visits = router.visits if router else 1
    found = search(queries.select("vec_id", "vector", F.explode(F.slice("parts", 1, visits)).alias("part")), "found")
    enough = found.groupBy(F.col("query_id").alias("vec_id")).count().where(F.col("count") >= k)
    short = queries.join(enough, "vec_id", "left_anti").select(
        "vec_id", "vector", F.explode(F.slice("parts", visits + 1, 1 << 20)).alias("part"))
    found = found.unionByName(search(short, "found-elsewhere"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
