"""Token store and packing: exact round trips against the tokenizers library."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sketchframe.llm.packing import best_fit_decreasing, pack_documents
from sketchframe.llm.token_ids import Encoder
from sketchframe.llm.token_store import pack_block, read_tokens, unpack_block, write_tokens
from sketchframe.session import new_run_dir

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_vocabulary = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
TEXTS = [None, "", " \n", "Plain words.", "İstanbul ΑΣ Σ", "é ́x\x1cy z", "<|endoftext|> a<|endoftext|>b",
         "don't 123", "word " * 3000, "x" * 5000, "A.B, c.\x00 \x00 d.", "É.K. ıı. a.b.c.,d"]


def _ids(texts, name="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, name))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@needs_vocabulary
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_library(name):
    with open(os.path.join(FOLDER, name), encoding="utf-8") as f:
        spec = f.read()
    encoder = Encoder(spec)
    for texts in (TEXTS, ["<|EndOfText|> A.b"], ["A.b, C."]):
        assert [np.frombuffer(g, "<u4").tolist() for g in encoder.encode(texts)] == _ids(texts, name)


@given(st.lists(st.integers(0, 2 ** 32 - 1), min_size=1, max_size=70), st.booleans())
@settings(max_examples=60, deadline=None)
def test_blocks_survive_planes(ids, bits):
    planes = pack_block(np.array(ids, np.uint32), bits)
    assert len(planes) == (32 if bits else 4)
    assert unpack_block(planes, len(ids)).tolist() == ids


@needs_vocabulary
@pytest.mark.parametrize("bits", [False, True])
def test_store_returns_every_id_in_order(spark, bits):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)][::-1] + [(None, "none", "x"), (3, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, chunk string")
    path = f"{new_run_dir(spark, 'test')}/tokens"
    write_tokens(docs, path, end_id=2, block_ids=100, chunk_ids=300, bits=bits)
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    start, want = 0, []
    for (doc, _, _), ids in zip(rows, _ids([r[1] for r in rows])):
        want.append((doc, start, [*ids, 2]))
        start += len(ids) + 1
    got = [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_tokens(spark, path).collect()]
    assert sorted(got, key=lambda r: r[1]) == want


def _fits(pieces, capacity):
    """Every sequence is filled from 0 without gaps; returns how many there are."""
    held = defaultdict(list)
    for sequence, offset, length in pieces:
        held[sequence].append((offset, length))
    for parts in held.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(held)


@given(st.lists(st.integers(1, 37), max_size=80))
@settings(max_examples=80, deadline=None)
def test_packing_equals_plain_best_fit(lengths):
    sequence, offset = best_fit_decreasing(np.array(lengths, np.int64), 37)
    room = []
    for need in sorted(lengths, reverse=True):
        tightest = min((r for r in room if r >= need), default=None)
        if tightest is None:
            room.append(37 - need)
        else:
            room[room.index(tightest)] -= need
    assert _fits(zip(sequence, offset, lengths), 37) == len(room)


@needs_vocabulary
@pytest.mark.parametrize("group_pieces", [3, 1000])
def test_packed_documents_are_whole(spark, group_pieces):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, offset int")
    got = pack_documents(docs, end_id=1, length=64, group_pieces=group_pieces).collect()
    _fits([(r.sequence_id, r.offset, r.length) for r in got], 64)
    want = set()
    for doc, ids in enumerate(_ids(TEXTS)):
        ids = np.array([*ids, 1], "<u4")
        for piece, at in enumerate(range(0, len(ids), 64)):
            part = ids[at:at + 64]
            want.add((doc, piece, at, len(part), zlib.crc32(part.tobytes())))
    assert {tuple(r)[:5] for r in got} == want and len(got) == len(want)


@needs_vocabulary
def test_rows_that_repeat_are_dealt_to_many_groups(spark):
    docs = spark.createDataFrame([(7, "same words")] * 400, "doc_id long, text string")
    got = pack_documents(docs, end_id=1, length=64, group_pieces=40).collect()
    assert len(got) == 400 and max(Counter(r.sequence_id % 10 for r in got).values()) < 100


@needs_vocabulary
def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    path = f"{new_run_dir(spark, 'test')}/tokens"
    write_tokens(none, path, end_id=2)
    assert read_tokens(spark, path).collect() == pack_documents(none, end_id=1).collect() == []
