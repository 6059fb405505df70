"""Learned operators: accuracy on rows that they have not seen, made up by the test."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from sketchframe.llm import language_id
from sketchframe.llm.language_id import codewords, identify_languages, learn_languages
from sketchframe.llm.site_quality import drop_unfit, judge_quality
from sketchframe.llm.text_scoring import ByteModel, byte_weights, gram_shares, score_texts, stretches, unpacked, words_of
from sketchframe.llm.vector_search import fit_router, nearest

SYLLABLES = {"aa": ["the", "ing", "and", "wh"], "bb": ["eau", "oux", "que", "le"], "cc": ["sch", "ung", "der", "keit"]}


def _text(dice, lang, n=30, longest=3):
    return " ".join("".join(dice.choices(SYLLABLES[lang], k=dice.randrange(1, longest + 1))) for _ in range(n))


def test_codewords_are_far_apart():
    code = codewords(12)
    assert min((code[i] != code[j]).sum() for i in range(12) for j in range(i)) >= 8


def test_languages_of_unseen_texts(spark):
    dice = random.Random(1)
    rows = [(i, _text(dice, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    odd = [(900, None, "aa"), (901, "", "aa"), (902, "12 ²!", "bb"), (903, "1", None), (None, "the and whing", None)]
    docs = spark.createDataFrame([(*r, 0) for r in rows + odd], "doc_id long, text string, lang string, score int")
    model = learn_languages(docs.where("doc_id % 5 != 0"))
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    unseen = [(lang, got[i]) for i, _, lang in rows if i % 5 == 0]
    assert np.mean([r.lang_pred == lang for lang, r in unseen]) > 0.95
    assert {got[i].lang_pred for i in (900, 901, 902, 903)} == {"und"} and got[None].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in got.values())


def test_repeated_ids_keep_to_the_sample_limit(spark, monkeypatch):
    dice = random.Random(3)
    docs = spark.createDataFrame([(None if i % 2 else 5, _text(dice, lang), lang) for i in range(300) for lang in ("aa", "bb")],
                                 "doc_id long, text string, lang string")
    taught = []
    monkeypatch.setattr(language_id, "fit_model", lambda features, languages: taught.extend(languages))
    learn_languages(docs, per_language=20)
    assert Counter(taught) == {"aa": 20, "bb": 20}


def test_without_examples_every_language_is_unknown(spark):
    docs = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, lang string")
    assert learn_languages(docs) is None
    assert [r.lang_pred for r in identify_languages(docs, None).collect()] == ["und"]
    assert identify_languages(docs.where("false"), None).collect() == []


def _rated(spark):
    """Texts with symbols between words are junk; half the documents of site s2 are, few elsewhere."""
    dice = random.Random(2)
    rows, labels = [], []
    for i in range(500):
        site = f"s{i % 5}"
        junk = dice.random() < (0.6 if site == "s2" else 0.08)
        text = _text(dice, "aa")
        rows.append((i, text.replace(" ", "### ") if junk else text, site, "en", i))
        labels.append((i, int(not junk)))
    rows += [(900, None, None, None, 0), (901, "", "s1", None, 0), (None, "the and", "s9", "en", 0), (2, "### " * 50, "s2", "en", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, kept long")
    return docs, spark.createDataFrame(labels, "doc_id long, quality int")


def test_quality_of_unseen_texts_and_of_sites(spark):
    docs, labels = _rated(spark)
    judged = judge_quality(docs, labels.where("doc_id % 2 = 0"), F.col("quality") == 0).collect()
    assert len(judged) == docs.count()
    truth = {r.doc_id: r.quality for r in labels.collect()}
    unseen = [r for r in judged if r.doc_id is not None and r.doc_id % 2 and r.doc_id in truth]
    assert np.mean([r.kept == bool(truth[r.doc_id]) for r in unseen]) > 0.97
    share = {r.doc_id: r.site_share for r in judged}
    assert share[2] > 0.4 > 0.2 > share[1]


def test_dropping_unfit_rows_tells_repeated_ids_apart(spark):
    docs, labels = _rated(spark)
    kept = drop_unfit(docs, labels, F.col("quality") == 0)
    assert kept.schema == docs.schema
    assert "### " * 50 not in {r.text for r in kept.where("doc_id = 2").collect()}
    assert drop_unfit(docs, labels.where("false"), F.col("quality") == 0).count() == docs.count()
    assert drop_unfit(docs.where("false"), labels, F.col("quality") == 0).collect() == []


def _model(spark, grams):
    rows = gram_shares(spark.createDataFrame(list(grams.items()), "key long, n long")).toArrow()
    return rows, ByteModel.of(*unpacked(rows))


def test_estimates_form_a_distribution(spark):
    texts = [words_of("some words and more words"), words_of("")]
    rows, model = _model(spark, Counter(int(g) for _, grams in stretches(texts) for g in grams))
    sums = Counter()
    for context, shares in zip(rows["context"].to_pylist(), rows["shares"].to_pylist()):
        sums[context] += sum(shares)
    assert np.allclose(list(sums.values()), 1, atol=1e-5)
    weights = byte_weights(*[a.astype(t) for a, t in zip(model.events(texts), (np.int64, float))])
    assert np.allclose(weights.sum(axis=1), 1)
    assert replace(model, weights=weights).log10(texts).sum() > model.log10(texts).sum()


def test_every_context_has_its_own_counts_and_frequency(spark):
    """More contexts than 2 ** 15, the last ones seen far more than 2 ** 15 times."""
    contexts = np.arange(40_000) * 97_001
    grams = contexts * 256 + contexts % 251
    counts = np.where(np.arange(40_000) < 39_990, 1, 1 << (np.arange(40_000) - 39_990 + 16).clip(0))
    _, model = _model(spark, dict(zip(grams.tolist(), counts.tolist())))
    buckets, shares = model.look_up(grams)
    assert np.all(shares[:, -1] == 1)
    assert buckets[-10:].tolist() == list(range(16, 26)) and set(buckets[:-10].tolist()) == {1}


def test_scores_match_counts_and_beat_them_on_unseen_texts(spark):
    dice = random.Random(4)
    texts = [_text(dice, "aa", dice.randrange(5, 60), 7).title() for _ in range(300)] + [None, "", "Zebra\x0bzebra"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "the and", "x"), (7, texts[7], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 10).collect()
    out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0
    words = [[*(t or "").lower().split(), "\n"] for _, t, _ in rows]
    counts = Counter(w for (i, _, _), ws in zip(rows, words) if not out(i) for w in ws)
    total = sum(counts.values())
    want = Counter()
    for (i, _, _), ws in zip(rows, words):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws)
        want[i, out(i), len(ws), sum(counts[w] > 0 for w in ws), total, round(base, 6)] += 1
    assert Counter((*tuple(r)[:5], round(r.base_score, 6)) for r in got) == want
    unseen = [r for r in got if r.held_out]
    # Word counts alone are no distribution over all words until unseen ones are spelled out, here with even bytes.
    spelled = sum((len(w) + 1) * math.log10(1 / 256) for (i, _, _), ws in zip(rows, words) if out(i) for w in ws if not counts[w])
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + spelled / 2
    assert score_texts(docs.where("false"), F.lit(2)).collect() == []


def test_probabilities_of_all_words_stay_within_one(spark):
    """Every word of up to three of the letters a and b, and the end sign, as the first word of a text."""
    words = ["".join(w) for n in (1, 2, 3) for w in product("ab", repeat=n)]
    learned = [(i, " ".join(random.Random(i).choices(words[:9], k=6))) for i in range(200)]
    docs = spark.createDataFrame([*learned, *[(1000 + i, w) for i, w in enumerate(["", *words])]], "doc_id long, text string")
    fold = F.when(F.col("doc_id") >= 1000, 0).when(F.col("doc_id") % 7 == 0, 1).otherwise(2)
    scores = {r.doc_id: r.score for r in score_texts(docs, fold).where("held_out").collect()}
    # A text is its word and the end sign, so these texts exclude each other.
    assert 0.001 < sum(10 ** s for s in scores.values()) <= 1


def _vectors(n, seed=6):
    dice = np.random.default_rng(seed)
    return dice.normal(size=(20, 16))[dice.integers(0, 20, n)] * 2 + dice.normal(size=(n, 16))


@pytest.mark.parametrize("block_rows", [64, 1 << 14])
def test_neighbours_are_found_and_scored_exactly(spark, block_rows):
    x = _vectors(3000)
    x[100:140] = x[100]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    rows += [(5000, None, 0), (5050, [0.0] * 16, 0), (5100, [float("nan")] * 16, 0), (5150, [1.0], 0), (5200, [None] * 16, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector int")
    got = {}
    for r in nearest(table, F.col("vec_id") % 50 == 0, sample=2000, block_rows=block_rows).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    hits = 0
    for i in range(0, 3000, 50):
        near = np.round(unit @ unit[i], 12)
        near[i] = -2
        best = np.lexsort((np.arange(3000), -near))[:5]
        found = sorted(got[i])
        assert [f[0] for f in found] == [1, 2, 3, 4, 5]
        assert all(math.isclose(f[2], near[f[1]], abs_tol=1e-11) for f in found)
        hits += len({f[1] for f in found} & set(best.tolist()))
    assert set(got) == set(range(0, 3000, 50)) and hits / 300 > 0.9
    assert [f[1] for f in sorted(got[100])] == [101, 102, 103, 104, 105]


def test_every_query_is_answered_where_most_vectors_are_equal(spark):
    dice = np.random.default_rng(8)
    x = np.ones((4000, 16)) + dice.normal(size=(4000, 16)) * 1e-6
    odd = np.arange(0, 4000, 500)
    x[odd] = dice.normal(size=(len(odd), 16)) * 5
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    times = Counter(r.query_id for r in nearest(table, F.col("vec_id") % 50 == 0).collect())
    assert times == dict.fromkeys(range(0, 4000, 50), 5)


def test_router_visits_few_parts_of_clustered_vectors():
    router = fit_router(_vectors(4000), 40_000, 5)
    assert router.outer.shape[1] > 30 and router.visits < router.outer.shape[1] / 2


def test_too_few_vectors_give_what_there_is(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.rank, r.vec_id) for r in nearest(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1)]
    assert nearest(table.where("false"), F.col("vec_id") == 0).collect() == []
