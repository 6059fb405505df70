"""Exact and near duplicates against brute force, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sketchframe.llm.components import connected_components
from sketchframe.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from sketchframe.llm.frames import Steps
from sketchframe.llm.near_duplicates import drop_near_duplicates, near_duplicates

COLUMNS = "doc_id long, text string, name string, row string, kept string"


def _frame(spark, rows):
    return spark.createDataFrame([(i, t, "n", "r", None) for i, t in rows], COLUMNS)


def _odd_rows():
    dice = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    long = " ".join(dice.choices(words, k=3000))
    rows = [(1, None), (2, ""), (3, " \t"), (4, long), (5, long.replace(" ", " \n ")), (6, long + "x"), (7, "short"),
            (8, "short"), (8, "short"), (9, "Short"), (None, "short"), (10, "a b"), (11, "a b"), (12, long[:-1])]
    return rows + [(20 + i, " ".join(dice.choices(words, k=5))) for i in range(20)]


@pytest.mark.parametrize("block_bytes", [7, 2048])
def test_exact_duplicates_equal_grouping_by_text(spark, block_bytes):
    rows = _odd_rows()
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = Counter()
    for text, ids in groups.items():
        keep = min(i for i in ids if i is not None)
        for i in ids:
            want[i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()] += 1
    got = exact_duplicates(_frame(spark, rows), block_bytes=block_bytes).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_blocks_with_one_fingerprint_get_another_seed(spark):
    def weak(block, seed):
        return F.struct(F.length(block).alias("a"), F.lit(0).alias("b")) if seed == 0 else F.struct(F.xxhash64(block).alias("a"))

    rows = [(1, "aaaa"), (2, "bbbb"), (3, "aaaa")]
    got = exact_duplicates(_frame(spark, rows), fingerprint=weak).collect()
    assert {(r.doc_id, r.keep_id) for r in got} == {(1, 1), (2, 2), (3, 1)}


def test_dropping_exact_duplicates_keeps_whole_rows(spark):
    docs = _frame(spark, _odd_rows())
    kept = drop_exact_duplicates(docs)
    assert kept.schema == docs.schema
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in _odd_rows()})


def _shingles(text, n):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", words) if w]
    return frozenset(tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))) if words else frozenset()


def _components(rows, n, percent):
    sets = [_shingles(t, n) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    least = defaultdict(list)
    for i, (doc, _) in enumerate(rows):
        least[find(i)].append(doc)
    return Counter((doc, len(sets[i]), min(x for x in least[find(i)] if x is not None)) for i, (doc, _) in enumerate(rows))


def _near_copies(groups, copies, edits, seed=5):
    dice = random.Random(seed)
    rows, n = [], 100
    for _ in range(groups):
        words = [f"w{dice.randrange(10 ** 6)}" for _ in range(dice.choice([6, 60, 300]))]
        for _ in range(copies):
            new = list(words)
            for _ in range(dice.randrange(edits + 1)):
                new[dice.randrange(len(new))] = f"x{dice.randrange(10 ** 6)}"
            rows.append((n, " ".join(new)))
            n += 1
    return rows


@pytest.mark.parametrize("leaf, words", [(4, 5), (400, 4)])
def test_near_duplicates_equal_all_pairs(spark, leaf, words):
    """With small nodes the trees must branch several times."""
    copies = _near_copies(25, 6, 5)
    rows = [*copies, (1, None), (2, ""), (3, "one"), (4, "One "), (5, "one two"), (6, "a b c d e"), (6, "a b c d e"),
            *[(None, text) for _, text in copies[::3]]]
    got = near_duplicates(_frame(spark, rows), leaf=leaf, words=words).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == _components(rows, words, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_one_large_group_of_near_copies_is_one_component(spark):
    rows = _near_copies(1, 300, 2, seed=8)
    got = near_duplicates(_frame(spark, rows), leaf=20, depth=3).collect()
    want = _components(rows, 5, 80)
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want


def test_copies_that_resemble_only_their_originals_join_them(spark):
    """The copies are made up; each has its own edits, so two of them share about 70 % and copy and original 84 %."""
    dice = random.Random(4)
    rows = []
    for original in range(2):
        words = [f"w{original}-{i}" for i in range(300)]
        for copy in range(150):
            new = list(words)
            for at in dice.sample(range(2, 60), 5) if copy != 70 else ():
                new[at * 5 - 3] = f"x{original}-{copy}-{at}"
            rows.append((1000 * original + copy, " ".join(new)))
    got = near_duplicates(_frame(spark, rows), leaf=20).collect()
    want = _components(rows, 5, 80)
    assert len({component for _, _, component in want}) == 2
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want


def test_dropping_near_duplicates_keeps_whole_rows(spark):
    rows = _near_copies(5, 4, 1)
    docs = _frame(spark, rows)
    kept = drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {c for _, _, c in _components(rows, 5, 80)}


@pytest.mark.parametrize("block_edges", [9, 1000])
def test_components_of_a_long_path_and_a_star(spark, block_edges):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), Steps(spark.range(1), "test"), "test", block_edges)
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(1, 41)} | {(i, 100) for i in range(101, 130)}


def test_empty_tables_give_empty_results(spark):
    none = _frame(spark, [])
    assert exact_duplicates(none).collect() == near_duplicates(none).collect() == []
    assert drop_exact_duplicates(none).collect() == drop_near_duplicates(none).collect() == []
