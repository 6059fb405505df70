"""Item normalization and hash positions, as plain column expressions.

Everything here stays inside whole-stage codegen: no Python runs per row.
Hashes are Spark's ``xxhash64``; the scheme name is stored with every sketch
so that sketches built with different hashes are never merged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SCHEME = "xxhash64-v1"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def item_key(item: str | Column, item_bytes: str | Column | None = None) -> Column:
    """The item as bytes: the text's UTF-8 bytes, else the raw bytes.

    A text item and its UTF-8 encoding are therefore the same item. Nothing is
    trimmed or case-folded.
    """
    text = F.col(item) if isinstance(item, str) else item
    key = text.cast("binary")
    if item_bytes is not None:
        raw = F.col(item_bytes) if isinstance(item_bytes, str) else item_bytes
        key = F.coalesce(key, raw)
    return key


def base_hashes(key: Column) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of an item key, for double hashing."""
    h1 = F.xxhash64(key)
    h2 = F.xxhash64(key, F.lit("second"))
    return h1, h2


def double_hash_positions(h1: Column, h2: Column, n_hashes: Column, n_bits: Column) -> Column:
    """``n_hashes`` bit positions in ``[0, n_bits)`` by Kirsch-Mitzenmacher double hashing.

    Position i is ``(a + i * b) mod n_bits`` with ``a = h1 mod n_bits`` and a
    step ``b`` in ``[1, n_bits)``, so positions never collapse to one bit.
    """
    a = F.pmod(h1, n_bits)
    b = F.when(n_bits > 1, F.pmod(h2, F.greatest(n_bits - 1, F.lit(1))) + 1).otherwise(F.lit(0))
    return F.transform(
        F.sequence(F.lit(0), (n_hashes - 1).cast("int")),
        lambda i: F.pmod(a + i.cast("long") * b, n_bits),
    )


def depth_slots(key: Column, depth: Column, width: Column) -> Column:
    """One counter slot per Count-Min row: ``xxhash64(row, item) mod width``.

    Each row uses its own seed, so rows hash independently.
    """
    return F.transform(
        F.sequence(F.lit(0), (depth - 1).cast("int")),
        lambda d: F.pmod(F.xxhash64(d, key), width),
    )


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Start of the UTC hour of a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))
