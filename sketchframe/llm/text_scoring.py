"""Scores texts with a language model by deleted interpolation.

A text is its lower-cased words in a row and an end sign. Two kinds of estimate
predict each word. One is the word's share of all words, 0 for unseen ones. The
other spells the word byte by byte, mixing the estimates of contexts of 0 to 4
bytes with an even spread, so that no word is impossible. Each adds up to at
most 1 over all words, and so does their mixture.

How much weight each estimate gets depends on how often its context was seen.
The weights of each such bucket are learned by expectation maximisation on
counts that the estimates have not seen: on texts left out of the byte counts,
and with each word's own occurrence deleted from its count.

All counts are exact and kept in tables that grow with the corpus: those of
words, and those of bytes by their whole context. The texts are dealt to parts,
and each part is read beside the estimates for the contexts that occur in it,
which are far fewer than its bytes. The frequent words, a bounded number since
each makes up a fixed share of the corpus, are looked up where the text is
read; rare ones are joined with their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from sketchframe.llm.frames import Steps, map_arrow
from sketchframe.llm.near_duplicates import runs

LONGEST = 4  # bytes of the longest context
PART = 1 << 25  # bytes of text that share one table of estimates
FREQUENT = 1 << 18  # a word is frequent if it is at least one in so many
BUCKETS = 16  # of word frequencies, each twice as wide as the last
CONTEXT_BUCKETS = 64  # the same for contexts of bytes: enough for any count
LEVELS = 14  # of byte estimates, when counting for the mixture weights
_END = b"\n"  # cannot occur in a word
_STRETCH = 1 << 20
_LEARN, _TUNE, _TEST = 0, 1, 2
_WORD, _GRAM, _CONTEXT = 0, 1, 2


def words_of(text: str | None) -> list[bytes]:
    """Words between spaces and the characters 9 to 13, A-Z as a-z, and the end sign."""
    return [*(text or "").encode().lower().split(), _END]


def hash_words(texts: list[list[bytes]]) -> np.ndarray:
    """Signed 64-bit hashes of all words in a row."""
    hashes = [xxh3_64_intdigest(w) for words in texts for w in words]
    return np.array(hashes, np.uint64).view(np.int64)


def stretches(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each byte of the texts: the number of its word in a row, and its gram.

    A word is spelled with the space after it. A gram is the byte after its
    longest context, as one number.
    """
    pad = _END * LONGEST
    raw = np.frombuffer(b"".join(pad + b" ".join(words) for words in texts), np.uint8)
    # The bytes before a text only serve as its first context.
    sizes = [n for words in texts for n in (LONGEST, *[len(w) + 1 for w in words[:-1]], 1)]
    real = np.array([r for words in texts for r in (False, *[True] * len(words))], bool)
    numbers = np.repeat(np.where(real, np.cumsum(real) - 1, -1), sizes)
    for at in range(0, len(raw), _STRETCH):
        lo = max(at - LONGEST, 0)
        part, number = raw[lo:at + _STRETCH].astype(np.int64), numbers[lo:at + _STRETCH]
        spots = np.flatnonzero(number[at - lo:] >= 0) + at - lo
        grams = part[spots]
        for n in range(1, LONGEST + 1):
            grams += part[spots - n] << (8 * n)
        yield number[spots], grams


def ending(grams: np.ndarray | Column, size: int) -> np.ndarray | Column:
    """The last ``size`` bytes of each gram or context, as a number that no ending of another size has."""
    return grams % (1 << (8 * size)) + (1 << (8 * size))


def learn_weights(buckets: np.ndarray, parts: np.ndarray, counts: np.ndarray, size: int, turns: int = 60) -> np.ndarray:
    """Mixture weights per bucket by expectation maximisation, from estimates (a row each) and how often they occurred."""
    kinds = parts.shape[1]
    weights = np.full((size, kinds), 1 / kinds)
    for _ in range(turns):
        share = weights[buckets] * parts
        share *= (counts / np.maximum(share.sum(axis=1), 1e-300))[:, None]
        total = np.stack([np.bincount(buckets, share[:, i], minlength=size) for i in range(kinds)], axis=1)
        total = total + 0.01  # a bucket without events keeps a little of everything
        weights = total / total.sum(axis=1, keepdims=True)
    return weights


def total_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(keys, return_inverse=True)
    return keys, np.bincount(at, counts, minlength=len(keys)).astype(np.int64)


@dataclass(frozen=True)
class ByteModel:
    """Estimates by sorted gram ending, the bucket of each of the sorted longest contexts, and the mixture weights."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray  # buckets by estimates, the even spread last

    @staticmethod
    def of(grams: np.ndarray, shares: np.ndarray, buckets: np.ndarray, weights: np.ndarray | None = None) -> ByteModel:
        """A model of grams from :func:`unpacked`; without ``weights`` they are even."""
        if weights is None:
            weights = np.full((CONTEXT_BUCKETS, LONGEST + 2), 1 / (LONGEST + 2))
        order = np.argsort(grams)
        grams, shares, buckets = grams[order], shares[order], buckets[order]
        longest = np.searchsorted(grams, 1 << (8 * (LONGEST + 1)))
        contexts, first = np.unique(grams[longest:] >> 8, return_index=True)
        return ByteModel(grams, shares, contexts, buckets[longest:][first], weights)

    def look_up(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each gram the bucket of its longest context, 0 if never seen, and its estimates by context length."""
        def found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
            if not len(keys):
                return np.zeros(len(wanted), values.dtype)
            spot = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            return np.where(keys[spot] == wanted, values[spot], 0)

        buckets = found(self.contexts, self.buckets, ending(grams >> 8, LONGEST)).astype(np.int64)
        return buckets, np.stack([found(self.grams, self.shares, ending(grams, n + 1)) for n in range(LONGEST + 1)], axis=1)

    def events(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers that stand for a bucket and the levels of all estimates of a byte, and how often each occurs."""
        found, often = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for _, grams in stretches(texts):
            grams, n = np.unique(grams, return_counts=True)
            event, shares = self.look_up(grams)
            for share in shares.T:
                with np.errstate(divide="ignore"):
                    level = np.clip(LEVELS - 1 + np.log2(share), 1, LEVELS - 1).round().astype(np.int64)
                event = event * LEVELS + np.where(share > 0, level, 0)
            found.append(event)
            often.append(n)
        return total_by_key(np.concatenate(found), np.concatenate(often))

    def log10(self, texts: list[list[bytes]]) -> np.ndarray:
        """The log10 probability of spelling each word of all texts in a row."""
        total = np.zeros(sum(map(len, texts)))
        for number, grams in stretches(texts):
            grams, at = np.unique(grams, return_inverse=True)
            buckets, shares = self.look_up(grams)
            weights = self.weights[buckets]
            p = weights[:, -1] / 256 + (weights[:, :-1] * shares).sum(axis=1)
            lo = number[0] if len(number) else 0
            sums = np.bincount(number - lo, np.log10(p)[at])
            total[lo:lo + len(sums)] += sums
        return total


def byte_weights(events: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The mixture weights that suit the events of :meth:`ByteModel.events` best."""
    levels = []
    for _ in range(LONGEST + 1):
        events, level = np.divmod(events, LEVELS)
        levels.append(np.where(level > 0, 2.0 ** (level - (LEVELS - 1)), 0))
    parts = np.stack([*levels[::-1], np.full(len(counts), 1 / 256)], axis=1)
    return learn_weights(events, parts, counts, CONTEXT_BUCKETS)


def gram_shares(grams: DataFrame) -> DataFrame:
    """``context, following, shares, bucket`` for all context lengths, from the counts ``(key, n)`` of whole grams.

    ``shares`` are the maximum likelihood estimates of the bytes ``following``
    the ``context``, and ``bucket`` tells how often that context was seen.
    """
    endings = F.array(*[ending(F.col("key"), n + 1) for n in range(LONGEST + 1)])
    every = grams.select(F.explode(endings).alias("gram"), "n").groupBy("gram").agg(F.sum("n").alias("n"))
    following = F.struct(F.col("gram").bitwiseAND(255).cast("smallint").alias("byte"), "n")
    # At most 256 bytes can follow a context.
    contexts = every.groupBy(F.shiftright("gram", 8).alias("context")).agg(F.sum("n").alias("seen"), F.collect_list(following).alias("all"))
    return contexts.select(
        "context", F.col("all.byte").alias("following"), F.transform("all", lambda f: (f.n / F.col("seen")).cast("float")).alias("shares"),
        F.floor(F.log2(F.col("seen") + 1)).cast("tinyint").alias("bucket"))


def unpacked(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The grams in rows of :func:`gram_shares`, with their shares and buckets."""
    sizes = pc.list_value_length(rows["following"]).to_numpy()
    grams = np.repeat(rows["context"].to_numpy() << 8, sizes) + pc.list_flatten(rows["following"]).to_numpy()
    return grams, pc.list_flatten(rows["shares"]).to_numpy(), np.repeat(rows["bucket"].to_numpy(), sizes)


@dataclass(frozen=True)
class FrequentWords:
    """Counts of the frequent words, by sorted hash, among ``total`` words."""

    keys: np.ndarray
    counts: np.ndarray
    total: int

    def count(self, hashes: np.ndarray) -> np.ndarray:
        """The count of each word, 0 where it is not frequent."""
        if not len(self.keys):
            return np.zeros(len(hashes), np.int64)
        spot = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[spot] == hashes, self.counts[spot], 0)

    def buckets(self, counts: np.ndarray, texts: list[list[bytes]]) -> np.ndarray:
        """For each word the bucket of the word before it: 0 for none or a rare one."""
        before = np.concatenate([[0], counts[:-1]])
        before[np.cumsum([0, *map(len, texts[:-1])])] = 0
        share = before * (FREQUENT / max(self.total, 1))
        return np.where(before > 0, np.clip(1 + np.log2(np.maximum(share, 1)), 1, BUCKETS - 1), 0).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(kind, part, key, n)`` of ``(text, role, part)``: words, grams to learn from, and the longest contexts of each part."""
    held: dict[tuple[int, int], list] = {}

    def rows(kind: int, part: int, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(keys), kind, np.int32)), pa.array(np.full(len(keys), part, np.int32)),
            pa.array(keys.astype(np.int64)), pa.array(n.astype(np.int64))], ["kind", "part", "key", "n"])

    def add(kind: int, part: int, keys: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        pending = held.setdefault((kind, part), [])
        pending.append((keys, n))
        if sum(len(k) for k, _ in pending[1:]) > 1 << 20:
            pending[:] = [total_by_key(*map(np.concatenate, zip(*pending)))]
            if len(pending[0][0]) > 1 << 21:
                yield rows(kind, part, *pending.pop())

    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            piece = batch.slice(at, 500)
            texts, role, parts = [words_of(t) for t in piece.column(0).to_pylist()], piece.column(1).to_numpy(), piece.column(2).to_numpy()
            hashes = hash_words([w for w, r in zip(texts, role) if r != _TEST])
            yield from add(_WORD, 0, *np.unique(hashes, return_counts=True))
            for part, of in sorted(set(zip(parts.tolist(), role.tolist()))):
                for _, grams in stretches([w for w, p, r in zip(texts, parts, role) if (p, r) == (part, of)]):
                    grams, n = np.unique(grams, return_counts=True)
                    if of == _LEARN:
                        yield from add(_GRAM, 0, grams, n)
                    contexts = np.unique(grams >> 8)
                    yield from add(_CONTEXT, part, contexts, np.ones(len(contexts), np.int64))
    for (kind, part), pending in held.items():
        if pending:
            yield rows(kind, part, *total_by_key(*map(np.concatenate, zip(*pending))))


def _dealt(texts: DataFrame) -> DataFrame:
    """``texts(source, text, role, ..)`` with a ``part`` of about ``PART`` bytes; texts to tune on have their own parts."""
    size, sources = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.coalesce(F.max("source"), F.lit(0)) + 1).first()
    split = max(round(size / PART / sources), 1)
    parts = sources * split if split > 1 else min(sources, size // PART + 1)
    part = (F.col("source") * split + F.pmod(F.xxhash64("text"), F.lit(split))) % parts
    return texts.withColumn("part", (part * 2 + (F.col("role") == _TUNE).cast("int")).cast("int")).drop("source")


def _beside(texts: DataFrame, tables: DataFrame) -> DataFrame:
    """The rows of each part of ``tables``, followed by its texts."""
    both = tables.withColumn("is_text", F.lit(0)).unionByName(texts.withColumn("is_text", F.lit(1)), allowMissingColumns=True)
    return both.repartition("part").sortWithinPartitions("part", "is_text")


def _with_models(batches: Iterator[pa.RecordBatch], weights: np.ndarray | None) -> Iterator[tuple[ByteModel, pa.RecordBatch]]:
    """Up to 500 texts at a time with the model of their part, from rows of :func:`_beside`."""
    part, held, model = None, [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        parts, is_text = batch.column("part").to_numpy(), batch.column("is_text").to_numpy()
        for lo, hi in runs(parts * 2 + is_text):
            if parts[lo] != part:
                part, held, model = parts[lo], [(np.zeros(0, np.int64), np.zeros(0, np.float32), np.zeros(0, np.int8))], None
            if not is_text[lo]:
                held.append(unpacked(batch.select(["context", "following", "shares", "bucket"]).slice(lo, hi - lo)))
                continue
            if model is None:
                model, held = ByteModel.of(*map(np.concatenate, zip(*held)), weights), []
            for at in range(lo, hi, 500):
                yield model, batch.slice(at, min(500, hi - at))


def _word_weights(spelled: DataFrame, words: DataFrame, total: int) -> np.ndarray:
    """How far to trust a word's share, by bucket of the word before it.

    ``spelled(key, bucket, log_p)`` are words of texts to tune on. Their own
    occurrence is deleted from their count.
    """
    rest = F.when(F.col("n") > 1, F.round(4 * F.log10((F.col("n") - 1) / F.lit(total))))
    share = F.coalesce(rest, F.lit(-800.0)).alias("share")  # no other occurrence: next to nothing
    events = spelled.join(words, "key").groupBy("bucket", share, F.round(4 * F.col("log_p")).alias("log_p")).count().toArrow()
    if not events.num_rows:
        return np.full(BUCKETS, 0.5)
    parts = 10.0 ** np.maximum(np.stack([events[c].to_numpy() / 4 for c in ("share", "log_p")], axis=1), -200)
    learned = learn_weights(events["bucket"].to_numpy(), parts, events["count"].to_numpy().astype(float), BUCKETS)
    return np.clip(learned[:, 0], 1e-6, 1 - 1e-6)


def score_texts(
    docs: DataFrame,
    fold: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    ``fold`` deals the rows to ten folds: 0 is held out from all learning, 1
    tunes the mixture weights, the others fill the byte counts; a null fold
    counts as one of those. Word counts come from all rows that are not held
    out. ``base_score`` uses them alone, with 0.1 added to each and one unseen
    word allowed for; ``score`` is the model's. Both are log10 probabilities of
    the whole text.

    A null or empty text is its end sign alone. Rows that repeat an id are
    counted and scored one by one. An empty table gives an empty result. Other
    columns are ignored.
    """
    steps = Steps(docs, "score-texts")
    role = F.when(fold == 0, _TEST).when(fold == 1, _TUNE).otherwise(_LEARN)
    rows = docs.select(F.col(text_col).cast("string").alias("text"), role.alias("role"), F.col(id_col).alias("doc_id"))
    rows = _dealt(steps.write(rows.withColumn("source", F.spark_partition_id()), "texts", "zstd"))

    counted = map_arrow(rows.select("text", "role", "part"), _count, "kind int, part int, key long, n long")
    counts = steps.write(counted.groupBy("kind", "part", "key").agg(F.sum("n").alias("n")), "counts")
    words = counts.where(F.col("kind") == _WORD).select("key", "n")
    total, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    floor = total + 0.1 * (vocabulary + 1)
    # At most FREQUENT words can reach this count.
    often = words.where(F.col("n") * FREQUENT >= total).orderBy("key").toArrow()
    frequent = FrequentWords(often["key"].to_numpy(), often["n"].to_numpy(), total)
    contexts = F.array(*[ending(F.col("key"), n) for n in range(LONGEST + 1)])
    needed = counts.where(F.col("kind") == _CONTEXT).select("part", F.explode(contexts).alias("context")).distinct()
    shares = gram_shares(counts.where(F.col("kind") == _GRAM).select("key", "n"))
    tables = steps.write(needed.join(shares, "context").select("part", *shares.columns), "tables", "zstd")
    tuning = _beside(rows.where(F.col("role") == _TUNE).select("part", "text"), tables.where("part % 2 = 1"))

    def count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for model, part in _with_models(batches, None):
            events = model.events([words_of(t) for t in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([pa.array(e) for e in events], ["event", "n"])

    events = map_arrow(tuning, count_events, "event long, n long").groupBy("event").agg(F.sum("n").alias("n")).toArrow()
    weights = byte_weights(events["event"].to_numpy(), events["n"].to_numpy().astype(float))

    def spell(model: ByteModel, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        hashes = hash_words(texts)
        seen = frequent.count(hashes)
        return hashes, seen, frequent.buckets(seen, texts), model.log10(texts)

    def spell_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for model, part in _with_models(batches, weights):
            hashes, _, bucket, log_p = spell(model, [words_of(t) for t in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(bucket), pa.array(log_p)], ["key", "bucket", "log_p"])

    trust = _word_weights(map_arrow(tuning, spell_words, "key long, bucket long, log_p double"), words, total)
    schema = T.StructType([docs.select(F.col(id_col).alias("doc_id")).schema[0], *T.StructType.fromDDL(
        "held_out boolean, n_tokens long, n_known long, base_score double, score double,"
        "rare array<struct<key: long, bucket: tinyint, log_p: float>>").fields])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for model, part in _with_models(batches, weights):
            texts = [words_of(t) for t in part.column("text").to_pylist()]
            hashes, seen, bucket, log_p = spell(model, texts)
            sizes, hit = np.array([len(t) for t in texts]), seen > 0
            of = np.repeat(np.arange(len(texts)), sizes)
            log_p += np.log10(1 - trust[bucket])
            base = np.log10((seen[hit] + 0.1) / floor)
            known = np.log10(trust[bucket[hit]] * seen[hit] / max(total, 1) + 10.0 ** log_p[hit])
            rare = pa.StructArray.from_arrays([
                pa.array(hashes[~hit]), pa.array(bucket[~hit].astype(np.int8)), pa.array(log_p[~hit].astype(np.float32)),
            ], ["key", "bucket", "log_p"])
            ends = np.concatenate([[0], np.cumsum(np.bincount(of[~hit], minlength=len(texts)))]).astype(np.int32)

            def per_text(values: np.ndarray) -> pa.Array:
                return pa.array(np.bincount(of[hit], values, minlength=len(texts)))

            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(part.column("role").to_numpy() == _TEST), pa.array(sizes.astype(np.int64)),
                pa.array(np.bincount(of[hit], minlength=len(texts)).astype(np.int64)), per_text(base), per_text(known),
                pa.ListArray.from_arrays(pa.array(ends), rare)], schema.names)

    scored = steps.write(map_arrow(_beside(rows, tables), score, schema).withColumn("row_id", F.monotonically_increasing_id()), "scored")
    count = F.coalesce("n", F.lit(0))
    known = F.col("rare.log_p").cast("double")
    weight = F.element_at(F.array(*[F.lit(float(t)) for t in trust]), F.col("rare.bucket") + 1)
    rest = scored.select("row_id", F.explode("rare").alias("rare")).withColumn("key", F.col("rare.key"))
    rest = rest.join(words, "key", "left").groupBy("row_id").agg(
        F.count("n").alias("more_known"), F.sum(F.log10((count + 0.1) / F.lit(floor))).alias("more_base"),
        # A long unseen word may be too unlikely for a power of ten.
        F.sum(F.when(count == 0, known).otherwise(F.log10(weight * count / F.lit(max(total, 1)) + F.pow(F.lit(10.0), known)))).alias(
            "more_score"))
    return scored.drop("rare").join(rest, "row_id", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))
