"""Streaming jobs run to completion over the landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantloom.session import work_dir
from grantloom.streaming import jobs
from grantloom.tables import Tables


def _landing(base_dir: str, table: str) -> str:
    """A stream path for a table that is one file or a folder of parts.

    Written as a pattern, because a plain path to a single file is refused.
    """
    return f"{base_dir.rstrip('/')}/{{{table}}}.parquet"


def stream_publication_edges(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the link files into edges until caught up; return the sink."""
    out = (out_dir or work_dir(spark, "stream-edges")).rstrip("/")
    query = jobs.start_publication_edges(spark, _landing(base_dir, "publication_links"),
                                         Tables(spark, base_dir).grant_projects, f"{out}/edges", f"{out}/checkpoint")
    query.awaitTermination()
    return jobs.read_publication_edges(spark, f"{out}/edges")


def stream_annotate_abstracts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the abstract files into mentions until caught up; return the sink."""
    out = (out_dir or work_dir(spark, "stream-mentions")).rstrip("/")
    t = Tables(spark, base_dir)
    query = jobs.start_abstract_mentions(spark, _landing(base_dir, "grant_abstracts"), t.grant_projects,
                                         t.vocab_terms, t.stop_words, f"{out}/mentions", f"{out}/checkpoint")
    query.awaitTermination()
    return jobs.read_abstract_mentions(spark, f"{out}/mentions")
