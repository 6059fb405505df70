"""Packing tokenised documents into as few fixed-length training sequences as possible.

Best-fit decreasing: pieces are taken longest first, and each goes to the open
sequence in which it leaves the least room. A segment tree over the remaining
capacities finds that sequence in logarithmic time. Only documents longer than
a sequence are cut.

The packing works on lengths alone. Large corpora are dealt into groups of a
bounded number of pieces that are packed apart; a group leaves about one
sequence partly filled, out of tens of thousands.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sketchframe.llm.frames import Steps, map_arrow
from sketchframe.llm.token_ids import TOGETHER, encoder, tokenizer_json

GROUP_PIECES = 1 << 17


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of every piece; lengths lie in 1 to ``capacity``."""
    size = 1 << capacity.bit_length()
    tree = [False] * (2 * size)  # leaf size + r: some sequence has r places left; a node: so has one below it
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        # The smallest remaining capacity of at least `need`: climb until a neighbour on the right has one, then descend.
        node = size + need
        if not tree[node]:
            while node > 1 and (node % 2 or not tree[node + 1]):
                node //= 2
            node = node + 1 if node > 1 else 0
        if node:
            while node < size:
                node = 2 * node + (not tree[2 * node])
            room = node - size
            at = open_at[room].pop()
            if not open_at[room]:
                tree[node] = False
                while node > 1:
                    node //= 2
                    tree[node] = tree[2 * node] or tree[2 * node + 1]
        else:
            room, at, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = at, capacity - room
        room -= need
        if room:
            open_at[room].append(at)
            node = size + room
            while node and not tree[node]:
                tree[node] = True
                node //= 2
    return sequence, offset


def token_pieces(docs: DataFrame, end_id: int, length: int, tokenizer: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of each piece of at most ``length`` ids."""
    spec = tokenizer_json(tokenizer)
    end = np.array([end_id], "<u4").tobytes()
    schema = T.StructType([
        T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, rows = [], []
            for at in range(0, batch.num_rows, TOGETHER):
                for i, ids in enumerate(encoder(spec).encode(batch.column(1)[at:at + TOGETHER]), at):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * length)):
                        part = ids[start:start + 4 * length]
                        of.append(i)
                        rows.append((piece, start // 4, len(part) // 4, crc32(part)))
            piece, start, size, crc = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(of, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                pa.array(size, pa.int64()), pa.array(crc, pa.int64())], schema.names)

    return map_arrow(docs.select(id_col, F.col(text_col).cast("string")), cut, schema)


def pack_documents(
    docs: DataFrame,
    end_id: int,
    length: int = 4096,
    tokenizer: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Every document ends with ``end_id``; a null or empty text is that id alone.
    Rows that repeat an id are packed like any other. An empty table gives an
    empty result. Other columns are ignored.
    """
    pieces = Steps(docs, "pack-documents").write(
        token_pieces(docs, end_id, length, tokenizer, id_col, text_col).withColumn("place", F.monotonically_increasing_id()),
        "pieces")
    groups = -(-pieces.count() // group_pieces) or 1
    schema = T.StructType([*pieces.drop("place").schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def pack(key: tuple, group: pa.Table) -> pa.Table:
        sequence, offset = best_fit_decreasing(group["length"].to_numpy(), length)
        group = group.drop_columns("group").append_column("sequence_id", pa.array(sequence * groups + key[0].as_py()))
        return group.append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("place"), F.lit(groups))).drop("place")
    return dealt.groupBy("group").applyInArrow(pack, schema)
