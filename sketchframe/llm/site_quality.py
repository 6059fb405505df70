"""Quality of documents, judged by their text and by where they come from.

A document classifier gives the odds that a text is unfit for training. What is
known about its site and the section of the site then shifts these odds. The
share of unfit documents of a site is estimated from the classifier's own
probabilities over all its documents, and drawn towards the share of the whole
corpus, the more so the fewer documents the site has; sections are drawn towards
their site in the same way. How strongly to draw is measured from how much sites
really differ. All of this is grouped aggregation, however large a site is.

The classifier is a ridge logistic regression over the profile of characters,
repetition of words and lines, and a short list of telling words. It is fitted
on a bounded number of labelled documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sketchframe.llm.frames import Steps, as_row, map_arrow, text_of

PER_CLASS = 2500  # labelled documents of each class that the classifier is fitted on
WORDS = 300  # telling words
_LEAST_SEEN = 5  # labelled documents that must hold a telling word
_EDGE = b".,;:!?\"'()[]{}*&%$#|-"


def words_of(text: str) -> list[bytes]:
    return [w for w in (w.strip(_EDGE) for w in text.lower().encode().split()) if w]


def style(text: str, words: list[bytes]) -> np.ndarray:
    """Profile of the ASCII characters, how much words and lines repeat, and length."""
    raw = np.bincount(np.minimum(np.frombuffer(text.encode(), np.uint8), 128), minlength=129)
    lines = [x for x in text.split("\n") if x.strip()]
    most = max(Counter(words).values(), default=0) / max(len(words), 1)
    distinct = len(set(words)) / max(len(words), 1)
    return np.concatenate([np.sqrt(raw / max(raw.sum(), 1)), [
        distinct * np.log1p(len(words)) / 10, most, len(set(lines)) / max(len(lines), 1), np.log1p(len(text)) / 10]])


@dataclass(frozen=True)
class QualityModel:
    telling: dict[bytes, int]
    weights: np.ndarray

    def features(self, text: str) -> np.ndarray:
        words = words_of(text)
        held = np.zeros(len(self.telling))
        held[[self.telling[w] for w in self.telling.keys() & set(words)]] = 1
        return np.concatenate([[1.0], style(text, words), held])

    def log_odds(self, text: str) -> float:
        return float(np.clip(self.features(text) @ self.weights, -12, 12))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: np.ndarray, turns: int = 25) -> np.ndarray:
    """Newton's method for ridge logistic regression."""
    w = np.zeros(x.shape[1])
    for _ in range(turns):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - ridge * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit_quality(texts: list[str], unfit: list[bool], prior: float) -> QualityModel:
    """``prior`` is the share of unfit documents among all labelled ones; the sample may hold another."""
    y = np.array(unfit, float)
    seen = [set(words_of(t)) for t in texts]
    every, bad = Counter(w for s in seen for w in s), Counter(w for s, u in zip(seen, unfit) if u for w in s)
    good_n, bad_n = max(len(y) - y.sum(), 1), max(y.sum(), 1)

    def tells(w: bytes) -> float:
        a, b = bad[w] / bad_n, (every[w] - bad[w]) / good_n
        return abs(a - b) / np.sqrt((a + b) / 2 * (1 / good_n + 1 / bad_n))

    ranked = sorted((w for w, n in every.items() if n >= _LEAST_SEEN), key=lambda w: (-tells(w), w))[:WORDS]
    model = QualityModel({w: i for i, w in enumerate(ranked)}, np.zeros(0))
    x = np.stack([model.features(t) for t in texts])
    ridge = np.full(x.shape[1], 0.3)
    ridge[0] = 1e-6
    weights = fit_logistic(x, y, ridge)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    weights[0] += np.log(prior / (1 - prior)) - np.log(share / (1 - share))
    return QualityModel(model.telling, weights)


def learn_quality(docs: DataFrame, labels: DataFrame, unfit: Column, id_col: str = "doc_id", text_col: str = "text",
                  per_class: int = PER_CLASS) -> QualityModel | None:
    """Fit on at most ``per_class`` labelled documents of each class, chosen by a hash of the id.

    Rows of ``labels`` for which ``unfit`` is null teach nothing. Without
    examples of both classes there is no model.
    """
    known = labels.select(F.col(id_col).alias("of"), unfit.alias("unfit")).where("unfit is not null")
    first = [known.where(F.col("unfit") == c).orderBy(F.xxhash64("of"), "of").limit(per_class) for c in (True, False)]
    sample = first[0].unionByName(first[1])
    shares = {r["unfit"]: r["count"] for r in known.groupBy("unfit").count().collect()}
    if len(shares) < 2:
        return None
    # The sample has at most 2 * per_class ids, so it may be sent to every task.
    chosen = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text")).join(
        F.broadcast(sample), F.col("id") == F.col("of")).select("id", "text", "unfit")
    # Rows that repeat an id are chosen together: keep to the limit.
    turn = F.row_number().over(Window.partitionBy("unfit").orderBy(F.xxhash64("id"), "id", F.xxhash64("text")))
    chosen = chosen.withColumn("turn", turn).where(F.col("turn") <= per_class).drop("turn")
    rows = sorted(chosen.collect())
    if len({r["unfit"] for r in rows}) < 2:
        return None
    return fit_quality([r["text"] for r in rows], [r["unfit"] for r in rows], shares[True] / sum(shares.values()))


def _odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_shares(scored: DataFrame, levels: Sequence[str], steps: Steps) -> tuple[DataFrame, float]:
    """The estimated unfit share of each finest section ``(levels.., share)``, and that of the corpus.

    ``scored`` has the level columns and ``p``. A group's own mean and the
    share of the group above it are weighted ``n`` to ``m``, where ``m`` follows
    from comparing the spread of ``p`` within groups with that between them.
    """
    finest = steps.write(scored.groupBy(*levels).agg(
        F.count(F.lit(1)).alias("n"), F.sum("p").alias("s"), F.sum(F.col("p") * F.col("p")).alias("q")), "sections")
    total = finest.agg(F.sum("n").alias("n"), F.sum("s").alias("s")).first()
    corpus = min(max((total["s"] or 0) / (total["n"] or 1), 1e-4), 1 - 1e-4)
    above, keys = None, []
    for level in levels:
        keys.append(level)
        groups = finest.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in "nsq"])
        if above is None:
            groups = groups.withColumn("up", F.lit(corpus))
        else:
            up = above.select(*[F.col(k).alias(f"_{k}") for k in keys[:-1]], F.col("share").alias("up"))
            same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys[:-1]]
            groups = groups.join(up, same).drop(*[f"_{k}" for k in keys[:-1]])
        groups = steps.write(groups, f"groups-{level}")
        r = groups.agg(
            F.sum(F.col("q") - F.col("s") * F.col("s") / F.col("n")).alias("within"), F.sum("n").alias("n"),
            F.count(F.lit(1)).alias("k"),
            F.sum(F.col("n") * F.pow(F.col("s") / F.col("n") - F.col("up"), 2)).alias("between")).first()
        noise = max(r["within"] or 0, 0) / max((r["n"] or 0) - (r["k"] or 0), 1)
        real = ((r["between"] or 0) - (r["k"] or 0) * noise) / (r["n"] or 1)
        m = min(noise / real, 1e6) if real > 0 else 1e6
        above = groups.select(*keys, ((F.col("s") + m * F.col("up")) / (F.col("n") + m)).alias("share"))
    return steps.write(above, "shares"), corpus


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    unfit: Column,
    levels: Sequence[str] = ("source", "lang"),
    id_col: str = "doc_id",
    text_col: str = "text",
    most: float = 0.5,
) -> DataFrame:
    """One row per input row: ``doc_id, text_key, doc_odds, site_share, unfit_probability, kept``.

    ``unfit`` says, over the columns of ``labels``, which documents should go;
    ``levels`` name the columns of site and section. A document is kept unless
    its probability exceeds ``most``. ``doc_odds`` are natural log odds.

    A null text counts as empty. Null sites and sections are groups of their
    own. Rows that repeat an id are judged one by one; ``text_key`` tells them
    apart. Without a model every document is kept. An empty table gives an
    empty result. Other columns are ignored.
    """
    steps = Steps(docs, "judge-quality")
    model = learn_quality(docs, labels, unfit, id_col, text_col)
    names = [f"level{i}" for i in range(len(levels))]
    chosen = docs.select(text_of(text_col).alias("text"), F.col(id_col).alias("doc_id"),
                         F.xxhash64(text_of(text_col)).alias("text_key"),
                         *[F.col(c).alias(n) for c, n in zip(levels, names)])
    schema = T.StructType([*chosen.schema.fields[1:], T.StructField("doc_odds", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            odds = [model.log_odds(t.as_py()) if model else -12.0 for t in b.column(0)]
            yield pa.RecordBatch.from_arrays([*b.columns[1:], pa.array(odds, pa.float64())], schema.names)

    scored = steps.write(map_arrow(chosen, score, schema), "scored")
    shares, corpus = site_shares(scored.withColumn("p", 1 / (1 + F.exp(-F.col("doc_odds")))), names, steps)
    shares = shares.select(*[F.col(n).alias(f"_{n}") for n in names], F.col("share").alias("site_share"))
    same = [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in names]
    odds = F.col("doc_odds") + _odds(F.greatest(F.least("site_share", F.lit(1 - 1e-4)), F.lit(1e-4))) - _odds(F.lit(corpus))
    return scored.join(shares, same).select(
        "doc_id", "text_key", "doc_odds", "site_share", (1 / (1 + F.exp(-odds))).alias("unfit_probability")).withColumn(
        "kept", F.col("unfit_probability") <= most)


def drop_unfit(docs: DataFrame, labels: DataFrame, unfit: Column, id_col: str = "doc_id", text_col: str = "text",
               **options) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns."""
    judged = judge_quality(docs, labels, unfit, id_col=id_col, text_col=text_col, **options)
    kept = judged.where("kept").select("doc_id", "text_key").distinct()
    rows = as_row(docs, id=F.col(id_col), key=F.xxhash64(text_of(text_col)))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key"))
    return rows.join(kept, same, "left_semi").select("row.*")
