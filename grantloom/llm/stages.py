"""Written intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.session import work_dir

# A table up to this size is sent to every task instead of shuffling what it is joined with.
BROADCAST_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, row_bytes: Column) -> DataFrame:
    """``df``, marked for a broadcast join if its rows sum up to ``BROADCAST_BYTES`` at most.

    Texts are by far the widest column of a corpus, so a join that leaves them in
    place saves most of its shuffle.  ``df`` is read twice and should be a written table.
    """
    total = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if total <= BROADCAST_BYTES else df


def written(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: later steps see one fixed copy of the rows, and a
    lost executor repeats reads, not the work before them.
    """
    path = work_dir(df.sparkSession, name)
    writer = df.write.option("compression", "zstd")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
