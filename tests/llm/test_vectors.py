"""Codes and hard negatives of vectors against plain versions over all pairs, on rows made up for the test."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sketchframe.llm.hard_negatives import ScoreIndex, hard_negatives
from sketchframe.llm.vector_codes import CoverTrees, encode_vectors

TABLE = "vec_id long, embedding array<double>, label int, code string"


def _rows(n, seed, width=16):
    dice = np.random.default_rng(seed)
    x = dice.normal(size=(12, width))[dice.integers(0, 12, n)] + 0.4 * dice.normal(size=(n, width))
    x[n // 2:n // 2 + n // 6] = x[0]  # a very common vector
    labels = [None if i % 97 == 0 else int(i % 3) for i in range(n)]
    rows = [(int(i), v.tolist(), label, "x") for i, (v, label) in enumerate(zip(x, labels))]
    odd = [None, [float("nan")] * width, [float("inf")] * width, [None] * width, [1.0]]
    return rows + [(5000 + 700 * i, v, 1, "x") for i, v in enumerate(odd)] + [rows[5], (7, rows[9][1], 2, "x")]


def _usable(rows):
    fine = [r for r in rows if r[1] and len(r[1]) > 1 and all(v is not None and np.isfinite(v) for v in r[1])]
    return fine, np.floor(256 * np.array([r[1] for r in fine])).astype(np.int64)


def _plain_codes(rows, parts, entries, rounds):
    rows, x = _usable(sorted(_usable(rows)[0], key=lambda r: r[:2]))
    x = x.reshape(len(x), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        away = ((x.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        near = away.argmin(axis=2)
        for p in range(parts if turn < rounds else 0):
            for e in range(len(books[p])):
                if (near[p] == e).any():
                    books[p, e] = x[near[p] == e, p].sum(axis=0) // (near[p] == e).sum()
    errors = away.min(axis=2).sum(axis=0)
    by_label = {}
    for r, e in zip(rows, errors):
        by_label[r[2]] = by_label.get(r[2], 0) + int(e)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return sorted((r[0], "".join(f"{c:02x}" for c in near[:, i]), int(errors[i]), by_label[r[2]], digest)
                  for i, r in enumerate(rows))


@pytest.mark.parametrize("entries, block_rows", [(64, 4096), (5, 100), (1, 300)])
def test_codes_match_plain_rounds(spark, entries, block_rows):
    rows = _rows(900, 1)
    table = spark.createDataFrame(rows, TABLE).repartition(3)
    got = encode_vectors(table, parts=4, entries=entries, block_rows=block_rows).drop("label").collect()
    assert sorted(map(tuple, got)) == _plain_codes(rows, 4, entries, 2)


def test_every_point_lies_within_the_radius_of_its_nodes():
    trees = CoverTrees.of(np.random.default_rng(2).integers(-99, 99, (700, 8)), 2)
    for lo, hi, radius in zip(trees.lo, trees.hi, trees.radius):
        assert np.sqrt(((trees.points[lo:hi] - trees.points[lo]) ** 2).sum(axis=1)).max() == radius
    below = trees.level > 0
    above = {level: trees.radius[trees.level == level] for level in set(trees.level.tolist())}
    assert all(r <= above[level - 1][p] / 2 for r, level, p in zip(trees.radius[below], trees.level[below], trees.parent[below]))


def test_few_or_no_vectors_can_be_coded(spark):
    table = spark.createDataFrame([(None, [1.5] * 16, None, "x"), (3, [-0.001] * 16, None, "x")], TABLE)
    got = {r.vec_id: (r.code, r.error, r.label_error) for r in encode_vectors(table).collect()}
    assert got == {3: ("00" * 16, 0, 0), None: ("01" * 16, 0, 0)}
    assert encode_vectors(table.where("false")).collect() == []


def _plain_negatives(rows, every, k=5, percent=80):
    rows, x = _usable([r for r in rows if r[2] is not None])
    out = []
    for a, row in enumerate(rows):
        if row[0] % every:
            continue
        score = x @ x[a]
        order = sorted(range(len(rows)), key=lambda i: (-score[i], rows[i][0]))
        for p in [i for i in order if rows[i][2] == row[2] and rows[i][0] != row[0]][:k]:
            fit = [i for i in order if rows[i][2] != row[2] and percent * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(row[0], rows[p][0], n, rows[i][0], score[p], score[i]) for n, i in enumerate(fit[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [150, 1 << 14])
def test_hard_negatives_match_all_pairs(spark, block_rows):
    rows = _rows(900, 3)
    table = spark.createDataFrame(rows, TABLE).repartition(3)
    got = hard_negatives(table, F.col("vec_id") % 20 == 0, block_rows=block_rows).collect()
    want = _plain_negatives(rows, 20)
    assert len(want) > 200 and sorted(map(tuple, got)) == want


def test_index_finds_all_pairs_above_any_threshold():
    dice = np.random.default_rng(4)
    rows, anchors = dice.integers(-50, 50, (500, 12)).astype(float), dice.integers(-50, 50, (40, 12)).astype(float)
    index = ScoreIndex(rows)
    for least in (-np.inf, 0, 5000, 12000, 10 ** 6):
        a, r, score = index.join(anchors, np.full(40, float(least)))
        exact = anchors @ rows.T
        assert sorted(zip(a, r, score)) == [(i, j, exact[i, j]) for i, j in zip(*np.nonzero(exact >= least))]


def test_no_anchor_or_no_positive_gives_no_negatives(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 1, "x"), (1, [1.0, 1.0], 2, "x")], TABLE)
    assert hard_negatives(table, F.col("vec_id") == 0).collect() == []
    assert hard_negatives(table, F.lit(False)).collect() == []
    assert hard_negatives(table.where("false"), F.lit(True)).collect() == []
