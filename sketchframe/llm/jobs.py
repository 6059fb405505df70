"""The corpus jobs: each applies one operator to a whole table of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchframe.llm.exact_duplicates import exact_duplicates
from sketchframe.llm.hard_negatives import hard_negatives
from sketchframe.llm.language_id import identify_languages, learn_languages
from sketchframe.llm.mixing import mix_sources
from sketchframe.llm.near_duplicates import near_duplicates
from sketchframe.llm.packing import pack_documents
from sketchframe.llm.personal_data import personal_data
from sketchframe.llm.site_quality import judge_quality
from sketchframe.llm.text_scoring import score_texts
from sketchframe.llm.token_store import read_tokens, write_tokens
from sketchframe.llm.toxicity import score_toxicity
from sketchframe.llm.vector_codes import encode_vectors
from sketchframe.llm.vector_search import nearest
from sketchframe.session import new_run_dir
from sketchframe.sources.logs import read_table


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every use of every document in a mix that lifts scarce sources, at most doubling them."""
    return mix_sources(read_table(spark, folder, "documents"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the row that stays of its group of equal texts."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def token_store_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, read back from a written token store."""
    path = f"{new_run_dir(spark, 'token-store')}/tokens"
    write_tokens(read_table(spark, folder, "documents"), path, end_id=2)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), end_id=1, length=4096)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the group it is connected to by sharing four fifths of its four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: what plain rules find, and disguised forms on top."""
    return personal_data(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of those that state one."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs, model, "doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))


def unfit_labels() -> Column:
    """Which labelled documents should not be trained on: those of poor quality and toxic ones."""
    return (F.col("quality") == 0) | (F.coalesce("toxic", F.lit(0)) == 1)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document is fit for training, by its text and by its source."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return judge_quality(docs, labels, unfit_labels()).drop("text_key")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of each document, under word counts and under a language model of nine tenths of them."""
    return score_texts(read_table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 10)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as sixteen codebook numbers, with what the code loses."""
    return encode_vectors(read_table(spark, folder, "embeddings"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from three quarters of the labelled ones."""
    def held_out(doc_id: Column) -> Column:
        return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))

    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = score_toxicity(docs, labels.where(~held_out(F.col("doc_id"))), held_out(F.col("doc_id")).alias("held_out"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector. Each seventh vector moves to the next of the ten classes, as a wrong label would."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, label)
