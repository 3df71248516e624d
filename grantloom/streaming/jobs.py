"""Incremental versions of the link and annotation jobs (Structured Streaming).

Both jobs read landed files as a stream, keep their progress in a checkpoint
folder, and can be stopped and restarted any number of times without losing
or repeating output:

* publication edges: a stateless stream-static join (the project lookup is
  static) written by the file sink, whose commit log makes each micro-batch
  appear exactly once;
* abstract mentions: repeated abstract rows are dropped by a streaming
  de-duplication on (application_id, line_no), then every micro-batch is
  annotated as a batch and written to its own ``batch=<id>`` folder with
  overwrite, so a replayed batch replaces its earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grantloom.functions.nulls import is_usable
from grantloom.functions.text import annotatable
from grantloom.operators import annotate as A
from grantloom.operators import links as L

LINK_SCHEMA = "pmid bigint, project_number string, export_year int"
ABSTRACT_SCHEMA = "application_id bigint, abstract_text string, export_year int, line_no bigint"


def _file_stream(spark: SparkSession, folder: str, schema: str, files_per_batch: int,
                 name_filter: str | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    return reader.parquet(folder)


def start_publication_edges(spark: SparkSession, links_folder: str, projects: DataFrame, sink_dir: str,
                            checkpoint_dir: str, files_per_batch: int = 100, name_filter: str | None = None,
                            available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Stream the link files landing in ``links_folder`` (optionally only
    names matching ``name_filter``) into has_publication edges."""
    links = _file_stream(spark, links_folder, LINK_SCHEMA, files_per_batch, name_filter)
    edges = L.publication_edges(links, projects)
    writer = (edges.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", sink_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 second")
    return writer.start()


def read_publication_edges(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The accumulated edges (only committed batches are visible)."""
    return spark.read.schema("src string, dst string, type string").parquet(sink_dir)


def start_abstract_mentions(spark: SparkSession, abstracts_folder: str, projects: DataFrame, vocab: DataFrame,
                            stopwords: DataFrame, sink_dir: str, checkpoint_dir: str,
                            files_per_batch: int = 100, name_filter: str | None = None,
                            available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Stream the abstract files landing in ``abstracts_folder`` into
    vocabulary mentions of titled projects."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    entries = A.vocabulary_entries(vocab, stopwords)
    titled = projects.where(is_usable("project_title")).select("application_id").distinct()
    sink = sink_dir.rstrip("/")

    def annotate_batch(batch: DataFrame, batch_id: int) -> None:
        texts = (batch.where(annotatable("abstract_text"))
                 .join(titled, "application_id", "left_semi")
                 .select("application_id", "line_no", F.col("abstract_text").alias("text")))
        mentions = A.find_mentions(texts, ["application_id", "line_no"], "text", entries)
        mentions.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    rows = (_file_stream(spark, abstracts_folder, ABSTRACT_SCHEMA, files_per_batch, name_filter)
            .dropDuplicates(["application_id", "line_no"]))
    writer = rows.writeStream.foreachBatch(annotate_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 second")
    return writer.start()


def read_abstract_mentions(spark: SparkSession, sink_dir: str) -> DataFrame:
    schema = ("application_id bigint, line_no bigint, token_start int, token_count int, term string, "
              "batch bigint")
    return (spark.read.schema(schema).parquet(sink_dir)
            .select("application_id", "line_no", "token_start", "token_count", "term"))
