"""Toxicity by the nearest labelled examples, with the examples as evidence.

A text is described by telling terms: words that labelled examples of one kind
use far more often than those of the other. Its weights are those of TF-IDF, with
document frequencies from the whole corpus. The examples with the largest cosine
vote, near ones more than distant ones, and each vote counts for as many labelled
documents as the example stands for, so the score is a share of toxic documents.

The examples lie in an inverted index whose lists are cut into blocks. The
largest weight of a term within a block bounds what any example there can score.
Blocks are read in order of their bounds until no other can hold a nearer
example, so the nearest are exact while most of the index is never read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sketchframe.llm.frames import Steps, map_arrow

EXAMPLES = 4096  # most labelled documents of each kind that are kept as examples
TERMS = 4096  # most telling terms
NEIGHBOURS = 15
BLOCK = 64  # examples per block of the index
_CLEAR = 5.0  # standard errors between a term's shares among both kinds, high enough for millions of terms
_WORDS = re.compile(r"[^\W\d_]+")


def terms_of(text: str | None) -> list[str]:
    """All runs of letters, in lower case."""
    return _WORDS.findall((text or "").lower())


@dataclass(frozen=True)
class ExampleIndex:
    """Examples in blocks, by term: ``at[t, b]`` to ``at[t, b + 1]`` are the places of term ``t`` in block ``b``."""

    idf: np.ndarray
    toxic: np.ndarray
    votes: np.ndarray  # labelled documents that each example stands for
    blank: float  # share of toxic documents among those without any telling term
    at: np.ndarray
    highest: np.ndarray  # terms by blocks
    example: np.ndarray
    weight: np.ndarray

    @staticmethod
    def of(terms: list[np.ndarray], counts: list[np.ndarray], toxic: np.ndarray, votes: np.ndarray, idf: np.ndarray) -> ExampleIndex:
        """An index of examples in the given order; those without terms only set ``blank``."""
        empty = np.array([not len(t) for t in terms], bool)
        blank = (votes * toxic)[empty].sum() / max(votes[empty].sum(), 1)
        blocks = -(-len(terms) // BLOCK)
        sizes = [len(t) for t in terms]
        term = np.concatenate([np.zeros(0, np.int64), *terms]).astype(np.int64)
        example = np.repeat(np.arange(len(terms)), sizes)
        weight = np.concatenate([np.zeros(0), *[unit_weights(t, c, idf) for t, c in zip(terms, counts)]])
        order = np.lexsort((example, term))
        term, example, weight = term[order], example[order], weight[order]
        cell = term * blocks + example // BLOCK
        at = np.searchsorted(cell, np.arange(len(idf) * blocks + 1))
        highest = np.zeros(len(idf) * blocks)
        np.maximum.at(highest, cell, weight)
        at = at[np.arange(len(idf))[:, None] * blocks + np.arange(blocks + 1)]
        return ExampleIndex(idf, toxic, votes, float(blank), at, highest.reshape(len(idf), blocks), example, weight)

    def nearest(self, terms: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the largest cosine above 0, the first of equals, and their cosines."""
        own = unit_weights(terms, counts, self.idf)
        bound = own @ self.highest[terms] * (1 + 1e-9)
        order = np.argsort(-bound, kind="stable")
        order = order[bound[order] > 0]
        best, near = np.zeros(0, np.int64), np.zeros(0)
        for i in range(0, len(order), 4):
            if len(near) == k and bound[order[i]] < near[-1]:
                break
            blocks = order[i:i + 4]
            lo, hi = self.at[terms][:, blocks].ravel(), self.at[terms][:, blocks + 1].ravel()
            size = hi - lo
            spots = np.arange(size.sum()) + np.repeat(lo - np.cumsum(size) + size, size)
            weight = self.weight[spots] * np.repeat(np.repeat(own, len(blocks)), size)
            example, which = np.unique(self.example[spots], return_inverse=True)
            best, near = np.append(best, example), np.append(near, np.round(np.bincount(which, weight), 12))
            first = np.lexsort((best, -near))[:k]
            best, near = best[first], near[first]
        return best, near

    def score(self, terms: np.ndarray, counts: np.ndarray, k: int) -> tuple[float, np.ndarray, np.ndarray]:
        """The share of toxic documents to expect, and the examples that say so with their cosines."""
        if not len(terms):
            return self.blank, np.zeros(0, np.int64), np.zeros(0)
        best, near = self.nearest(terms, counts, k)
        # One more vote for the share among texts without telling terms decides where no example is near.
        votes = self.votes[best] * near ** 2 / (1.05 - near)
        return float((votes @ self.toxic[best] + self.blank) / (votes.sum() + 1)), best, near


def unit_weights(terms: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF weights of length 1."""
    weight = (1 + np.log(counts)) * idf[terms]
    return weight / np.sqrt((weight ** 2).sum()) if len(weight) else weight


def _choose_examples(labels: DataFrame, most: int, steps: Steps) -> tuple[DataFrame, dict[int, float]]:
    """``of, toxic`` of at most ``most`` labelled documents of each kind, and how many documents each stands for."""
    labels = steps.write(labels.groupBy("of").agg(F.max("toxic").alias("toxic")), "labels")
    sizes = dict(labels.groupBy("toxic").count().collect())
    order, chosen = F.xxhash64("of"), None
    for toxic, size in sorted(sizes.items()):
        # Filtering by hash first leaves little more than the wanted number to sort.
        share = F.pmod(order, F.lit(1 << 20)) < int(min(1.2 * most / size + 1e-4, 1) * (1 << 20))
        some = labels.where((F.col("toxic") == toxic) & share).orderBy(F.shiftright(order, 20), "of").limit(most)
        chosen = some if chosen is None else chosen.union(some)
    chosen = steps.write(labels.limit(0) if chosen is None else chosen, "chosen")
    return chosen, {r["toxic"]: sizes[r["toxic"]] / r["count"] for r in chosen.groupBy("toxic").count().collect()}


def _telling_terms(examples: DataFrame, most: int) -> list[str]:
    """Words used by at least twice as large a share of one kind of ``(of, toxic, text)`` as of the other."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [sorted(set(terms_of(t))) for t in b.column(2).to_pylist()]
            at = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
            yield pa.RecordBatch.from_arrays(
                [b.column(0).take(at), b.column(1).take(at), pa.array([w for f in found for w in f], pa.string())], words.names)

    words = T.StructType([examples.schema["of"], *T.StructType.fromDDL("toxic int, term string").fields])
    sizes = dict(examples.select("of", "toxic").distinct().groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return []
    used = map_arrow(examples, spell, words).distinct().groupBy("term").agg(
        (F.count_if(F.col("toxic") == 1) / sizes[1]).alias("a"), (F.count_if(F.col("toxic") == 0) / sizes[0]).alias("b"))
    share = (F.col("a") * sizes[1] + F.col("b") * sizes[0]) / (sizes[0] + sizes[1])
    errors = F.abs(F.col("a") - F.col("b")) / F.sqrt(share * (1 - share) * (1 / sizes[0] + 1 / sizes[1]) + 1e-12)
    clear = (F.greatest("a", "b") >= 2 * F.least("a", "b")) & (errors >= _CLEAR)
    return [r["term"] for r in used.where(clear).orderBy(errors.desc(), "term").limit(most).select("term").collect()]


def count_uses(rows: DataFrame, n: int) -> np.ndarray:
    """In how many ``rows(terms)`` each of ``n`` terms occurs; a task passes on its totals, not its terms."""
    def totals(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
        used = np.zeros(n, np.int64)
        for b in batches:
            held = b.column(0).flatten().to_numpy()
            used += held.reshape(-1, width).sum(0) if width else np.bincount(held, minlength=n)
        yield pa.RecordBatch.from_arrays([pa.array([used.tolist()], pa.list_(pa.int64()))], ["uses"])

    if not n:
        return np.zeros(0, np.int64)
    schema = T.StructType.fromDDL("uses array<bigint>")
    by_task = map_arrow(rows, lambda batches: totals(batches, 0), schema)
    found = map_arrow(by_task.repartition(1), lambda batches: totals(batches, n), schema).collect()
    return np.array([r["uses"] for r in found], np.int64).reshape(-1, n).sum(0)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *keep: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    most_examples: int = EXAMPLES,
    most_terms: int = TERMS,
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """One row per input row: ``doc_id``, the ``keep`` columns, ``score, evidence``.

    ``labels`` holds the ids to learn from, with 1 for toxic and 0 for clean;
    where an id has both it is toxic, and other values teach nothing. ``score``
    is 0 to 1. ``evidence`` lists the nearest examples: their id, cosine and
    label. Only the text decides.

    A text that is null, empty or without any telling term gets the share of
    toxic documents among such examples, and no evidence. Without examples of
    both kinds no term is telling. Rows that repeat an id are scored one by one;
    as an example they count once. An empty table gives an empty result.
    """
    steps = Steps(docs, "score-toxicity")
    labels = labels.select(F.col(id_col).alias("of"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1)")
    chosen, votes = _choose_examples(labels, most_examples, steps)
    texts = docs.select(F.col(text_col).cast("string").alias("text"), F.col(id_col).alias("doc_id"), *keep)
    # The chosen ids are a few thousand at most, so they are sent to every task and only their texts move on.
    examples = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("of")).select("of", "toxic", "text")
    known = {term: i for i, term in enumerate(_telling_terms(examples, most_terms))}

    described = T.StructType([*texts.schema.fields[1:], *T.StructType.fromDDL("terms array<int>, counts array<int>").fields])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            held = []
            for at in range(0, b.num_rows, 500):
                for text in b.column(0)[at:at + 500].to_pylist():
                    held.append(sorted(Counter(known[w] for w in terms_of(text) if w in known).items()))
            columns = [pa.array([[pair[i] for pair in h] for h in held], pa.list_(pa.int32())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*b.columns[1:], *columns], described.names)

    rows = steps.write(map_arrow(texts, describe, described), "terms")
    idf = np.log(1 + rows.count()) - np.log(np.maximum(count_uses(rows.select("terms"), len(known)), 1))
    shown = rows.join(F.broadcast(chosen), F.col("doc_id") == F.col("of")).groupBy("of").agg(
        F.min("toxic").alias("toxic"), F.min(F.struct("terms", "counts")).alias("one"))
    # Examples with the same strongest term lie together, which keeps the bounds of the blocks tight.
    found = shown.select("of", "toxic", "one.terms", "one.counts").orderBy(F.xxhash64("of")).toArrow()
    terms, counts = ([np.array(x, np.int64) for x in found[c].to_pylist()] for c in ("terms", "counts"))
    strongest = [t[np.argmax(unit_weights(t, c, idf))] if len(t) else -1 for t, c in zip(terms, counts)]
    order = np.argsort(np.array(strongest, np.int64), kind="stable")
    toxic = found["toxic"].to_numpy()[order]
    index = ExampleIndex.of([terms[i] for i in order], [counts[i] for i in order], toxic,
                            np.array([votes[t] for t in toxic.tolist()], float), idf)
    names = found["of"].combine_chunks().take(pa.array(order))
    scored = T.StructType([*texts.schema.fields[1:], T.StructField("score", T.DoubleType()), T.StructField(
        "evidence", T.ArrayType(T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType),
                                              *T.StructType.fromDDL("cosine double, toxic int").fields])))])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            results = [index.score(np.array(t, np.int64), np.array(c, np.int64), neighbours)
                       for t, c in zip(b.column("terms").to_pylist(), b.column("counts").to_pylist())]
            ends = np.cumsum([0, *[len(r[1]) for r in results]]).astype(np.int32)
            best = np.concatenate([np.zeros(0, np.int64), *[r[1] for r in results]])
            near = np.concatenate([np.zeros(0), *[r[2] for r in results]])
            evidence = pa.StructArray.from_arrays(
                [names.take(pa.array(best)), pa.array(near), pa.array(index.toxic[best].astype(np.int32))], ["doc_id", "cosine", "toxic"])
            yield pa.RecordBatch.from_arrays([*b.columns[:-2], pa.array([r[0] for r in results], pa.float64()),
                                              pa.ListArray.from_arrays(pa.array(ends), evidence)], scored.names)

    return map_arrow(rows, score, scored)
