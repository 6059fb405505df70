"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)`` and
returns a DataFrame; :func:`run` writes the result of each and gives it to the
next one. All but the last return rows of ``documents`` with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sketchframe.llm.exact_duplicates import drop_exact_duplicates
from sketchframe.llm.frames import Steps
from sketchframe.llm.jobs import unfit_labels
from sketchframe.llm.mixing import mix_sources
from sketchframe.llm.near_duplicates import drop_near_duplicates
from sketchframe.llm.packing import pack_documents
from sketchframe.llm.site_quality import drop_unfit
from sketchframe.sources.logs import read_table


def keep_fit(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents that are of poor quality or toxic, judged by their text and their source."""
    return drop_unfit(docs, read_table(spark, folder, "labels"), unfit_labels())


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document at least once; those of scarce sources up to twice."""
    return mix_sources(docs, with_rows=True)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each document, or piece of a long one, in sequences of 4,096 tokens."""
    return pack_documents(docs, end_id=1, length=4096)


STAGES = [
    ("quality", keep_fit),
    ("exact duplicates", keep_one_of_equal),
    ("near duplicates", keep_one_of_similar),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    steps = Steps(docs, "corpus-pipeline")
    for i, (name, stage) in enumerate(STAGES):
        docs = steps.write(stage(spark, docs, folder), f"{i}-{name.replace(' ', '-')}")
    return docs
