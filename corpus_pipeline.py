"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, folder)`` and returns what it keeps of ``docs``,
with the same columns; the last returns packed pieces.  ``folder`` holds the tables
``labels`` and ``benchmark``.  ``run`` writes each stage's result under
``spark.checkpoint.dir`` and gives the next stage the written copy, so a lost
executor never repeats an earlier stage.

An empty table passes through all stages; rows whose text is null are judged as
empty texts; columns other than the id, the text and its length are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantloom.llm.decontamination import benchmark_leaks
from grantloom.llm.packing import pack_documents
from grantloom.llm.quality import quality_score, train_quality_model
from grantloom.llm.queries import SEQUENCE_LENGTH, tokenizer_path
from grantloom.llm.repeats import without_repeats
from grantloom.llm.similarity_join import similar_documents
from grantloom.llm.stages import broadcast_if_small, written
from grantloom.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    weights = train_quality_model(docs, read_table(spark, folder, "labels"))
    return docs.where(quality_score(F.col("text"), weights) >= 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one of its rows.

    A document is an id with a text: a row delivered twice stays once, and different
    texts under one id are judged each on its own.
    """
    keyed = docs.withColumn("_document", F.struct("doc_id", F.xxhash64("text").alias("text_key")))
    groups = similar_documents(keyed, id_col="_document")
    rows = groups.groupBy("_document").agg(F.count("*").alias("n"), F.min("component_id").alias("kept"))
    marked = written(rows.select("_document", "n", (F.col("kept") != F.col("_document")).alias("_is_copy"))
                     .where("_is_copy or n > 1").drop("n"), "pipeline-copies")
    # Only rows that were delivered more than once are shuffled.
    found = keyed.join(broadcast_if_small(marked, F.lit(32)), "_document", "left")
    once = found.where("_is_copy is null").select(docs.columns)
    return once.unionAll(found.where("not _is_copy").dropDuplicates(["_document"]).select(docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out passages that occur more than once; texts without any stay as they are."""
    found = without_repeats(docs, result_col="_repeats")
    text = F.when(F.col("_repeats.n_removed") > 0, F.col("_repeats.text")).otherwise(F.col("text"))
    cut = found.withColumn("text", text).drop("_repeats")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    leaks = written(benchmark_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct(),
                    "pipeline-leaks")
    return docs.join(broadcast_if_small(leaks, F.lit(8)), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, tokenizer_path(), SEQUENCE_LENGTH)


STAGES = [
    ("quality", keep_good_texts),
    ("near_copies", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
