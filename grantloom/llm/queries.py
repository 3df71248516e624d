"""Corpus jobs over a folder of tables: ``(spark, folder) -> DataFrame``.

Each applies one operator to a whole table and returns ids and digests of what
the operator made, so that a result can be compared without the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantloom.llm import (
    code_length, decontamination, id_files, odd_sketches, packing, prefix_counts, quality, repeats, similarity_join,
)
from grantloom.session import work_dir
from grantloom.tables import read_table

# Tokens of one training sequence.
SEQUENCE_LENGTH = 2048


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document and its place in a training sequence."""
    pieces = packing.pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_path(), SEQUENCE_LENGTH)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one sequence."""
    docs = read_table(spark, sf_dir, "documents")
    return (prefix_counts.prefix_token_counts(docs, tokenizer_path())
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > SEQUENCE_LENGTH).alias("over_limit")))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similarity_join.similar_documents(read_table(spark, sf_dir, "documents"))


def kept_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents stay when one of each group of near copies is kept."""
    return odd_sketches.near_duplicates(read_table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document, and where."""
    return decontamination.benchmark_leaks(read_table(spark, sf_dir, "documents"),
                                           read_table(spark, sf_dir, "benchmark"))


def remainder_of_id(modulus: int) -> Column:
    """The row's fold: CRC-32 of its id as text, modulo ``modulus``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document; one third of the labels is held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = remainder_of_id(3) == 1
    labels = read_table(spark, sf_dir, "labels").where(~held_out).select("doc_id", "quality")
    weights = quality.train_quality_model(docs, labels)
    return (docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), weights).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents to compressed files and read them back."""
    path = work_dir(spark, "token-ids")
    id_files.write_token_ids(read_table(spark, sf_dir, "documents"), path, tokenizer_path())
    return id_files.read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur more than once."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return repeats.without_repeats(docs).select(
        "doc_id", "repeats.n_words", "repeats.n_removed", F.sha2(F.col("repeats.text").cast("binary"), 256).alias("kept_sha256"))


def document_code_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under a model learned from six sevenths of them."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = remainder_of_id(7) == 2
    return code_length.score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
