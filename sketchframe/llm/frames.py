"""Helpers shared by the corpus operators: whole rows as one column, and written steps."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sketchframe.session import new_run_dir

# Words are separated by these characters only: space, tab, line feed, vertical tab, form feed, return.
SPACES = r"[\x20\x09-\x0D]+"
_SENT = "sketchframe.code.sent"


class Steps:
    """Writes the intermediate tables of one run under a fresh shared folder.

    A written table cuts the lineage and outlives any executor.
    """

    def __init__(self, df: DataFrame, job: str) -> None:
        self._root = new_run_dir(df.sparkSession, job)

    def write(self, df: DataFrame, name: str, codec: str | None = None) -> DataFrame:
        """``df`` written and read back; ``codec`` replaces the session's compression."""
        df.write.parquet(f"{self._root}/{name}", compression=codec)
        return df.sparkSession.read.parquet(f"{self._root}/{name}")


def as_row(docs: DataFrame, **columns: Column) -> DataFrame:
    """``docs`` with every original column inside ``row``, next to the given ``columns``.

    Columns that an operator adds can then never clash with those of its input.
    """
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       *[c.alias(n) for n, c in columns.items()])


def text_of(text_col: str) -> Column:
    """The text column; a null text counts as empty."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def map_arrow(df: DataFrame, function: Callable, schema: StructType | str) -> DataFrame:
    """``df.mapInArrow`` for functions of this package, which is sent along once per session."""
    spark = df.sparkSession
    if spark.conf.get(_SENT, None) is None:
        package = Path(__file__).parents[1]
        archive = Path(tempfile.mkdtemp(prefix="code-")) / f"{package.name}.zip"
        with ZipFile(archive, "w") as z:
            for file in sorted(package.rglob("*.py")):
                z.write(file, file.relative_to(package.parent))
        spark.addArtifacts(str(archive), pyfile=True)
        spark.conf.set(_SENT, "true")
    return df.mapInArrow(function, schema)


def narrowed(df: DataFrame, column: str, wanted: DataFrame, bits: int = 24) -> DataFrame:
    """``df`` without most rows whose ``column`` has no equal in the first column of ``wanted``.

    Rows that ``wanted`` holds are never lost; an exact join must follow. It
    then moves few rows, however large ``df`` is. The hashes of the wanted values are
    marked in a table of ``2 ** bits`` bits, which is sent to every task whatever
    the number of values.
    """
    def slot(value: Column) -> Column:
        return F.xxhash64(value).bitwiseAND(F.lit((1 << bits) - 1))

    def bit(value: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), slot(value).bitwiseAND(F.lit(63)).cast("int"))

    value = F.col(wanted.columns[0])
    marks = wanted.groupBy(F.shiftright(slot(value), 6).alias("_word")).agg(F.bit_or(bit(value)).alias("_marks"))
    held = df.join(F.broadcast(marks), F.shiftright(slot(F.col(column)), 6) == F.col("_word"))
    return held.where(F.col("_marks").bitwiseAND(bit(F.col(column))) != 0).drop("_word", "_marks")
