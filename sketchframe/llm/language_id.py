"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. One binary classifier per bit predicts
it from the character n-grams of the text, and the language whose codeword fits
the predictions best wins. A few wrong bits do no harm, because codewords differ
in many. When fitting the codewords, each bit's squared loss is weighted by how
reliable its classifier proved on texts that it was not fitted on. If the two
best codewords fit almost equally well, the text is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sketchframe.llm.frames import map_arrow

SIZE = 1 << 12  # hashed n-grams
BITS = 31
PER_LANGUAGE = 400  # texts of each language that the classifiers are fitted on
_LETTER = regex.compile(r"\p{L}")
_STRETCH = 1 << 20


def ngrams(text: str) -> np.ndarray:
    """Square roots of the shares of hashed 1- to 3-byte runs in the whole lower-cased text."""
    raw = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    counts = np.zeros(SIZE)
    for at in range(0, len(raw), _STRETCH):
        part = raw[at:at + _STRETCH + 2].astype(np.uint32)
        run = part
        for n in (1, 2, 3):
            if n > 1:
                run = run[:-1] * np.uint32(257) + part[n - 1:]
            counts += np.bincount((run * np.uint32(2654435761)) >> np.uint32(20), minlength=SIZE)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def codewords(n: int, bits: int = BITS) -> np.ndarray:
    """``n`` rows of +1 and -1, each row far from all others and no two columns splitting alike if avoidable."""
    best, far = None, -1
    for seed in range(200):
        code = np.random.default_rng(seed).choice([-1.0, 1.0], (n, bits))
        apart = min((int((code[i] != code[:i]).sum(axis=1).min()) for i in range(1, n)), default=bits)
        if apart > far:
            best, far = code, apart
    return best


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray  # n-grams by bits, the last row is the constant
    trust: np.ndarray  # per bit

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best language of each row and its share against all others, 0 to 1."""
        margins = np.clip(features @ self.weights[:-1] + self.weights[-1], -1, 1)
        loss = ((margins[:, None, :] - self.code[None]) ** 2 * self.trust).sum(axis=2)
        fit = np.exp(-8 * (loss - loss.min(axis=1, keepdims=True)))
        return loss.argmin(axis=1), fit.max(axis=1) / fit.sum(axis=1)


def fit_model(features: np.ndarray, languages: list[str], ridge: float = 1e-2) -> LanguageModel:
    """Binary ridge classifiers for all bits; a fifth of the texts measures how far to trust each."""
    names = sorted(set(languages))
    code = codewords(len(names))
    wanted = code[[names.index(x) for x in languages]]

    def solve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        middle = x.mean(axis=0)
        centred = (x - middle).astype(np.float64)
        w = centred.T @ np.linalg.solve(centred @ centred.T + ridge * np.eye(len(x)), y - y.mean(axis=0))
        return np.vstack([w, y.mean(axis=0) - middle @ w]).astype(np.float32)

    test = np.arange(len(features)) % 5 == 4
    trust = np.ones(code.shape[1])
    if test.any():
        trial = solve(features[~test], wanted[~test])
        right = np.sign(features[test] @ trial[:-1] + trial[-1]) == wanted[test]
        trust = np.maximum(2 * right.mean(axis=0) - 1, 0.01)
    return LanguageModel(names, code, solve(features, wanted), (trust / trust.sum()).astype(np.float32))


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                    per_language: int = PER_LANGUAGE) -> LanguageModel | None:
    """Fit a model on at most ``per_language`` texts of each language, chosen by a hash of the id.

    Only their n-gram shares come to the driver. Rows without text, letters or
    language teach nothing; with no other rows there is no model.
    """
    usable = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).cast("string").alias("text"),
                         F.xxhash64(id_col).alias("order")).where(r"lang is not null and text rlike '\\p{L}'")
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    chosen = usable.select("lang", "order").withColumn("turn", turn).where(F.col("turn") <= per_language).drop("turn")
    # A few hundred keys per language, so they may be sent to every task; only the chosen texts move.
    sample = usable.join(F.broadcast(chosen), ["lang", "order"]).select("lang", "order", "text")
    # Rows that repeat an id are chosen together: keep to the limit.
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("order", F.xxhash64("text")))
    sample = sample.withColumn("turn", turn).where(F.col("turn") <= per_language).drop("turn")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            shares = pa.array([ngrams(t).tobytes() for t in b.column(2).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), shares], ["lang", "order", "shares"])

    rows = sorted(map_arrow(sample, describe, "lang string, order long, shares binary").collect(), key=lambda r: r["order"])
    if not rows:
        return None
    return fit_model(np.stack([np.frombuffer(r["shares"], np.float32) for r in rows]), [r["lang"] for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text",
                       *keep: Column) -> DataFrame:
    """One row per input row: ``doc_id``, the ``keep`` columns, ``lang_pred, score, ambiguous``.

    Only the text decides. A text that is null or has no letter is ``und`` with
    score 0, as is everything without a model. Rows that repeat an id are
    predicted one by one. An empty table gives an empty result.
    """
    chosen = docs.select(F.col(text_col).cast("string").alias("text"), F.col(id_col).alias("doc_id"), *keep)
    schema = T.StructType([*chosen.schema.fields[1:], *T.StructType.fromDDL(
        "lang_pred string, score double, ambiguous boolean").fields])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = ["und"] * batch.num_rows, np.zeros(batch.num_rows)
            for at in range(0, batch.num_rows if model else 0, 256):
                texts = batch.column(0)[at:at + 256].to_pylist()
                rows = [i for i, t in enumerate(texts) if t and _LETTER.search(t)]
                if rows:
                    best, share = model.predict(np.stack([ngrams(texts[i]) for i in rows]))
                    for i, b, s in zip(rows, best, share):
                        names[at + i], scores[at + i] = model.languages[b], s
            doubt = [n != "und" and s < 0.6 for n, s in zip(names, scores)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(names, pa.string()), pa.array(scores), pa.array(doubt, pa.bool_())],
                schema.names)

    return map_arrow(chosen, predict, schema)
