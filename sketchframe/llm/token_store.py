"""A compact store for the token ids of a corpus.

Ids are cut into blocks of a fixed number of ids. A block is transposed into
planes, all first bytes together, then all second bytes and so on (or bit by
bit), because planes are far more alike in themselves than ids are. Each plane
is compressed with zstandard.

The store is a Parquet table with one row per chunk. A chunk holds whole
documents, so any chunk can be read alone, and its other columns are the index:
the shard and place of the chunk, how many ids it has, and which documents lie
where. Spark's commit makes a finished store complete and free of repeats even
if executors were lost on the way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sketchframe.llm.frames import map_arrow
from sketchframe.llm.token_ids import TOGETHER, encoder, tokenizer_json

BLOCK_IDS = 1 << 14
CHUNK_IDS = 1 << 20


def pack_block(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The compressed planes of one block of unsigned 32-bit ids, lowest plane first."""
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    planes = np.unpackbits(rows, axis=1, bitorder="little").T if bits else rows.T
    if bits:
        planes = np.packbits(planes, axis=1, bitorder="little")
    squeeze = zstandard.ZstdCompressor().compress
    return [squeeze(np.ascontiguousarray(p).tobytes()) for p in planes]


def unpack_block(planes: list[bytes], n: int) -> np.ndarray:
    """The inverse of :func:`pack_block`; 4 planes are bytes, 32 are bits."""
    grow = zstandard.ZstdDecompressor().decompress
    raw = np.stack([np.frombuffer(grow(p), np.uint8) for p in planes])
    if len(planes) == 32:
        raw = np.packbits(np.unpackbits(raw, axis=1, count=n, bitorder="little").T, axis=1, bitorder="little")
        return np.ascontiguousarray(raw).view("<u4").ravel()
    return np.ascontiguousarray(raw.T).view("<u4").ravel()


def write_tokens(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_ids: int = BLOCK_IDS,
    chunk_ids: int = CHUNK_IDS,
    bits: bool = False,
) -> None:
    """Encode every whole text, end it with ``end_id`` and store all ids in ascending order of id.

    A null or empty text is stored as its end id alone. Rows that repeat an id
    are stored side by side; null ids come first. An empty table gives an
    empty store. Other columns are ignored.
    """
    spec = tokenizer_json(tokenizer)
    end = np.array([end_id], "<u4").tobytes()
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("shard", T.IntegerType()), T.StructField("chunk", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("n_ids", T.LongType()), T.StructField("doc_ids", T.ArrayType(id_type)),
        T.StructField("doc_lengths", T.ArrayType(T.LongType())), T.StructField("block_ids", T.IntegerType()),
        T.StructField("blocks", T.ArrayType(T.ArrayType(T.BinaryType()))),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, chunk, start = TaskContext.get().partitionId(), 0, 0
        types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), None, pa.list_(pa.int64()), pa.int32(),
                 pa.list_(pa.list_(pa.binary()))]

        def row(names: list, held: list[bytes], id_type: pa.DataType) -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            blocks = [pack_block(ids[i:i + block_ids], bits) for i in range(0, len(ids), block_ids)]
            values = [shard, chunk, start, len(ids), names, [len(h) // 4 for h in held], block_ids, blocks]
            kinds = [t or pa.list_(id_type) for t in types]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], schema.names)

        names, held, size, kind = [], [], 0, None
        for batch in batches:
            kind = batch.column(0).type
            texts = batch.column(1)
            for at in range(0, len(texts), TOGETHER):
                ids = encoder(spec).encode(texts[at:at + TOGETHER])
                for name, one in zip(batch.column(0)[at:at + TOGETHER].to_pylist(), ids):
                    names.append(name)
                    held.append(one + end)
                    size += len(held[-1]) // 4
                    if size >= chunk_ids:
                        yield row(names, held, kind)
                        names, held, size, chunk, start = [], [], 0, chunk + 1, start + size
        if held:
            yield row(names, held, kind)

    ordered = docs.select(id_col, F.col(text_col).cast("string")).repartitionByRange(id_col)
    map_arrow(ordered.sortWithinPartitions(id_col, text_col), pack, schema).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of each stored document.

    ``start`` counts the ids of all documents before it and ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    store = spark.read.parquet(path)
    # One number for each task that wrote the store, so a single task may add them up and every task may hold them.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = store.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    chunks = store.join(F.broadcast(shards), "shard").select(
        (F.col("before") + F.col("start")).alias("start"), "n_ids", "doc_ids", "doc_lengths", "block_ids", "blocks")
    schema = T.StructType([
        T.StructField("doc_id", store.schema["doc_ids"].dataType.elementType), T.StructField("start", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType()),
    ])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                first, n_ids, _, lengths, block_ids, blocks = (c[0] for c in one.columns)
                left, parts = n_ids.as_py(), []
                for planes in blocks.as_py():
                    parts.append(unpack_block(planes, min(left, block_ids.as_py())))
                    left -= len(parts[-1])
                raw, lengths = np.concatenate(parts).tobytes(), lengths.as_py()
                ends = list(accumulate(lengths))
                first = first.as_py()
                yield pa.RecordBatch.from_arrays([
                    one.column("doc_ids")[0].values, pa.array([first + e - n for e, n in zip(ends, lengths)], pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array([raw[4 * (e - n):4 * e] for e, n in zip(ends, lengths)], pa.binary()),
                ], schema.names)

    return map_arrow(chunks, unpack, schema)
