"""Vectors of whole numbers, on which sums and comparisons are exact on any machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 20  # components beyond this size would overflow when squared


def whole_vectors(table: DataFrame, vector_col: str, scale: int, *keep: Column) -> DataFrame:
    """The ``keep`` columns and ``vector``, whose components are ``floor(scale * x)``.

    Rows are left out if their vector is null, holds a null, NaN, endless or
    huge component, or does not have the length that most vectors have.
    """
    def fine(v: Column) -> Column:
        return v.isNotNull() & ~F.isnan(v) & (F.abs(v) < LARGEST)

    rows = table.select(F.col(vector_col).cast("array<double>").alias("vector"), *keep).where(F.forall("vector", fine))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == F.lit(common["n"] if common else 0))
    return rows.withColumn("vector", F.transform("vector", lambda v: F.floor(v * scale)))


def matrix_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
