"""Source mixing, and all steps together."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from sketchframe.llm.mixing import Target, mix_sources

COLUMNS = "doc_id long, text string, source string, weight int"


def _docs(spark, sizes):
    rows = [(10_000 * s + i, "word " * 9, name, 0) for s, (name, n) in enumerate(sizes.items()) for i in range(n)]
    return spark.createDataFrame(rows, COLUMNS)


def test_every_document_is_used_and_scarce_sources_repeat(spark):
    docs = _docs(spark, {"big": 2000, "small": 200, None: 100})
    used = mix_sources(docs, Target(entropy=1.0, repeats=3.0), block_tokens=40).collect()
    times = Counter(r.doc_id for r in used)
    assert len(times) == 2300
    rows = mix_sources(docs, Target(entropy=1.0, repeats=3.0), block_tokens=40, with_rows=True)
    assert Counter(r.doc_id for r in rows.collect()) == times
    by_source = Counter(r.source for r in used)
    assert by_source["big"] == 2000 and by_source[None] == pytest.approx(300, rel=0.02)
    assert max(times.values()) == 3
    tokens = sum(r.n_tokens for r in used)
    for source, n in by_source.items():
        weight = next(r.weight for r in used if r.source == source)
        assert 10 * n / tokens == pytest.approx(weight, rel=0.05)
    # Any stretch of the mix holds about the same share of each source.
    first = Counter(r.source for r in sorted(used, key=lambda r: r.place)[:len(used) // 4])
    assert first["small"] / sum(first.values()) == pytest.approx(by_source["small"] / len(used), rel=0.3)


def test_a_budget_is_met_by_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, f"word {i} " * 5, "a", 0) for i in range(1000)], COLUMNS)
    used = mix_sources(docs, Target(repeats=5, budget=5500), block_tokens=40).collect()
    assert sum(r.n_tokens for r in used) == pytest.approx(5500, abs=100)


def test_entropy_and_budget(spark):
    docs = _docs(spark, {"a": 800, "b": 200})
    even = mix_sources(docs, Target(entropy=1.0, repeats=10, budget=4000), block_tokens=40).collect()
    assert Counter(r.source for r in even)["a"] == pytest.approx(200, rel=0.05)
    most = mix_sources(docs, Target(entropy=1.0, repeats=2, budget=100_000), block_tokens=40).collect()
    assert set(Counter(r.doc_id for r in most).values()) == {2} and len(most) == 2000
    natural = mix_sources(docs, Target(entropy=0.1, repeats=10)).collect()
    assert {r.exponent for r in natural} == {1.0} and len(natural) == 1000


def test_odd_rows_come_back_whole(spark):
    rows = [(1, None, None, 1), (1, None, None, 1), (None, "", "a", None), (2, "x " * 100_000, "a", 2)]
    docs = spark.createDataFrame(rows, COLUMNS)
    used = mix_sources(docs, with_rows=True)
    assert used.schema == docs.schema
    assert {tuple(r) for r in used.collect()} == set(rows)
    assert mix_sources(docs.where("false")).collect() == []


def test_pipeline_steps_fit_together(spark, odd_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    import corpus_pipeline

    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, odd_dir).collect()
    held = defaultdict(int)
    for r in packed:
        held[r.sequence_id] += r.length
    assert 0 < len({r.doc_id for r in packed}) < docs.count() and max(held.values()) <= 4096
    assert len(held) <= sum(held.values()) / 4096 * 1.02 + 1
