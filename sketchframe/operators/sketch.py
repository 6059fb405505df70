"""The sketch value: two DataFrames and the key columns they share.

``meta`` has one row per sketch key (per layer for Bloom filters) with the
parameters and totals; ``cells`` holds the counters or bits, sparse, and may
span many partitions for one key. Operators never mutate a sketch: they return
a new one whose DataFrames are built lazily from the old ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

KINDS = ("bloom", "cuckoo", "cms", "topk", "tdigest")
FORMAT_VERSION = 1


@dataclass(frozen=True)
class Sketch:
    kind: str
    by: tuple[str, ...]
    meta: DataFrame
    cells: DataFrame

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(f"unknown sketch kind {self.kind!r}")

    @property
    def keys(self) -> list[str]:
        return list(self.by)

    def with_frames(self, meta: DataFrame, cells: DataFrame) -> Sketch:
        return Sketch(self.kind, self.by, meta, cells)

    def names(self) -> DataFrame:
        """Distinct keys of the sketches that exist."""
        return self.meta.select(*self.by).distinct()
