"""Toxicity against all examples and on texts it has not seen. Words and texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from sketchframe.llm.toxicity import ExampleIndex, count_uses, score_toxicity, unit_weights

PLAIN = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
RUDE = ["grubble", "snarf", "blort", "quinch"]


def _text(dice, toxic):
    words = dice.choices(PLAIN, k=dice.randrange(20, 60))
    for _ in range(dice.randrange(2, 5) if toxic else 0):
        words.insert(dice.randrange(len(words)), dice.choice(RUDE).title() + dice.choice(["", "!", ","]))
    return " ".join(words)


def test_nearest_examples_are_exact():
    dice = np.random.default_rng(1)
    terms = [np.sort(dice.choice(40, dice.integers(0, 6), replace=False)) for _ in range(500)]
    counts = [dice.integers(1, 5, len(t)) for t in terms]
    idf = dice.uniform(1, 8, 40)
    index = ExampleIndex.of(terms, counts, dice.integers(0, 2, 500), np.ones(500), idf)
    dense = np.zeros((500, 40))
    for i, (t, c) in enumerate(zip(terms, counts)):
        dense[i, t] = unit_weights(t, c, idf)
    for i in range(0, 500, 7):
        if len(terms[i]):
            near = np.round(dense @ dense[i], 12)
            want = [j for j in np.lexsort((np.arange(500), -near))[:9] if near[j] > 0]
            best, cosine = index.nearest(terms[i], counts[i], 9)
            assert np.allclose(cosine, near[want]) and set(best) <= set(np.flatnonzero(near >= near[want[-1]] - 1e-11))


def _labelled(spark, n=900):
    dice = random.Random(2)
    toxic = [int(dice.random() < 0.2) for _ in range(n)]
    rows = [(i, _text(dice, t), "x") for i, t in enumerate(toxic)]
    odd = [(None, None, "x"), (7001, "", "x"), (7002, "12 !?", "x"), (3, "snarf blort snarf", "x"), (None, "Snarf! blort", "x"),
           (7003, "wa wb " * 50_000 + "snarf grubble", "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score string")
    labels = [(i, t) for i, t in enumerate(toxic)] + [(None, 1), (5, None), (6, toxic[6]), (99_999, 1)]
    return docs, spark.createDataFrame(labels, "doc_id long, toxic int"), toxic


def test_unseen_texts_get_fitting_scores_and_evidence(spark):
    docs, labels, toxic = _labelled(spark)
    got = score_toxicity(docs, labels.where("doc_id % 3 != 0 or doc_id is null"), F.col("score").alias("kept"), most_examples=300).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 and r.kept == "x" for r in got)
    unseen = [r for r in got if r.doc_id is not None and r.doc_id % 3 == 0 and 3 < r.doc_id < 900]
    assert np.mean([(r.score >= 0.3) == bool(toxic[r.doc_id]) for r in unseen]) > 0.98
    assert all(toxic[e.doc_id] == e.toxic for r in unseen for e in r.evidence if e.doc_id is not None and e.doc_id < 900)
    one = {r.doc_id: r for r in got if r.doc_id and r.doc_id > 7000}
    assert one[7001].score == one[7002].score < 0.1 and one[7001].evidence == []
    assert one[7003].score > 0.5
    assert sorted(r.score > 0.5 for r in got if r.doc_id is None) == [False, True]


def test_without_both_kinds_every_text_gets_the_same_score(spark):
    docs, labels, _ = _labelled(spark, 30)
    assert {r.score for r in score_toxicity(docs, labels.where("toxic = 0")).collect()} == {0.0}
    assert {r.score for r in score_toxicity(docs, labels.where("false")).collect()} == {0.0}
    assert score_toxicity(docs.where("false"), labels).collect() == []


def test_uses_of_terms_are_added_up_over_tasks(spark):
    rows = spark.range(400).repartition(7).selectExpr("if(id % 4 = 0, array(), array(1, cast(2 + id % 3 as int))) as terms")
    assert count_uses(rows, 6).tolist() == [0, 300, 100, 100, 100, 0]
    assert count_uses(rows.where("false"), 2).tolist() == [0, 0]
