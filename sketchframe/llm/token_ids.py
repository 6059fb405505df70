"""Token ids of whole texts, as little-endian unsigned 32-bit integers in a byte string."""

from __future__ import annotations

import os
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

WORD_VOCABULARY = "word_bpe_49k.json"
TOGETHER = 2000  # texts that are encoded at once
_MARK = "\0"  # a word that hardly any text contains
_MOST_WORDS = 1 << 20  # words remembered per worker process; more are encoded anew


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content, read once here and sent to the executors with the code.

    ``path`` is a file of the tokenizers library; by default the word-level
    vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY), encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Encodes texts with one tokenizer, remembering words that it has seen.

    Where a tokenizer treats white space as a mere separator, the ids of a text
    are those of its words in a row, so each different word is encoded once.
    New words are encoded many at a time, with a special token between them
    where the tokenizer has one. Any other tokenizer gets whole texts.
    """

    def __init__(self, spec: str) -> None:
        self._tokenizer = Tokenizer.from_str(spec)
        self._known: dict[str, bytes] = {}
        a, b = self._ids(["a1 b"])[0], b"".join(self._ids(["a1", "b"]))
        self._by_word = a == b == self._ids(["\n a1 \t b "])[0]
        self._mark = self._ids([_MARK])[0]
        self._special = [t.content.lower() for t in self._tokenizer.get_added_tokens_decoder().values()]
        normalizer = self._tokenizer.normalizer
        self._any_case = normalizer is not None and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        self._stops_apart = self._ids(["ab.cd, e.. f,.g"]) == self._ids(["ab .cd , e .. f ,.g"])

    def _ids(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words, encoded many at a time with a mark between them."""
        for i in range(0, len(words), 1000):
            part = words[i:i + 1000]
            ids = np.frombuffer(self._ids([f" {_MARK} ".join(part)])[0], "<u4")
            ends = np.append(np.flatnonzero(ids == np.frombuffer(self._mark, "<u4")[0]), len(ids))
            if len(self._mark) == 4 and len(ends) == len(part):
                raw, starts = ids.tobytes(), np.append(0, ends[:-1] + 1)
                self._known.update(zip(part, [raw[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())]))
            else:  # a word contains the mark itself
                self._known.update(zip(part, self._ids(part)))

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """The ids of each text; a null text counts as empty."""
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "")
        if not self._by_word:
            return self._ids(texts.to_pylist())
        lower = pc.ascii_lower(texts)
        plain = not any(pc.any(pc.match_substring(lower, t)).as_py() for t in self._special)
        if plain and self._any_case:
            texts = lower
        if plain and self._stops_apart:
            texts = pc.replace_substring_regex(texts, "([A-Za-z])([.,])", r"\1 \2")
        # This cuts at space and the characters 9 to 13, nothing else.
        words = pc.ascii_split_whitespace(texts)
        numbered = words.flatten().dictionary_encode()
        different, spots = numbered.dictionary.to_pylist(), numbered.indices.to_numpy()
        if len(self._known) > _MOST_WORDS:
            self._known.clear()
        self._learn([w for w in different if w not in self._known])
        ids = [self._known[w] for w in different]
        raw = np.frombuffer(b"".join(ids), "<u4")
        size = np.array([len(i) // 4 for i in ids], np.int64)
        start, sizes = (np.cumsum(size) - size)[spots], size[spots]
        ends = np.append(0, np.cumsum(sizes))
        out = raw[np.arange(ends[-1]) + np.repeat(start - ends[:-1], sizes)].tobytes()
        cuts = (4 * ends[words.offsets.to_numpy() - words.offsets[0].as_py()]).tolist()
        return [out[a:b] for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=2)
def encoder(spec: str) -> Encoder:
    """One encoder per worker process and tokenizer. Spark's cores are the parallelism."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(spec)
