"""Top rows per group without funnelling a hot group through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Spark prunes ranking windows before the shuffle (WindowGroupLimit) only up
# to spark.sql.optimizer.windowGroupLimitThreshold, 1000 by default.
_PARTIAL_LIMIT_MAX = 1000
PART_ROWS = 1 << 20  # rows of a group that one task ranks first


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: Column | int,
    rank_col: str = "rank",
    salt_on: str | None = None,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Rows ranked 1..n per group by ``order`` (ties must be broken by ``order``).

    ``n`` may be a per-row column (for example a per-sketch ``k``). For a
    constant ``n`` up to 1000 Spark keeps only each partition's top ``n``
    before the shuffle. Otherwise, when ``salt_on`` names a column, a group is
    dealt by its hash into parts of about ``part_rows`` rows; only the top ``n``
    of each part reach the per-group window, so a hot group is ranked in parallel.
    """
    group_cols = list(group_cols)
    limit = F.lit(n) if isinstance(n, int) else n
    x = df
    if salt_on is not None and not (isinstance(n, int) and n <= _PARTIAL_LIMIT_MAX):
        parts = df.groupBy(*group_cols).agg(F.ceil(F.count(F.lit(1)) / part_rows).alias("_parts"))
        x = x.join(parts, group_cols).withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_on)), F.col("_parts"))).drop("_parts")
        w0 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
        x = x.withColumn("_r0", F.row_number().over(w0)).where(F.col("_r0") <= limit).drop("_r0", "_salt")
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return x.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= limit)
