"""The landing folder: which landed files are exports, of what kind and key.

A file counts only when its base name fully matches one of five anchored,
case-sensitive patterns; backups, temporary files, hidden files and notes are
left out.  The captured number is the export year or the snapshot epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Export file name patterns by kind; the group captures the year or epoch.
FILE_PATTERNS = {
    "projects": r"^RePORTER_PRJ_C_FY(\d{4})\.zip$",
    "abstracts": r"^RePORTER_PRJABS_C_FY(\d{4})\.zip$",
    "publinks": r"^RePORTER_PUBLINK_C_(\d{4})\.zip$",
    "patents": r"^Patents_(\d+)\.csv$",
    "trials": r"^ClinicalStudies_(\d+)\.csv$",
}
SNAPSHOT_KINDS = ("patents", "trials")


def landing_catalog(listing: DataFrame) -> DataFrame:
    """``listing(path, size_bytes, ...)`` -> ``(kind, key, path, size)``."""
    base = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    kind = F.lit(None).cast("string")
    key = F.lit(None).cast("string")
    for name, pattern in reversed(list(FILE_PATTERNS.items())):
        hit = base.rlike(pattern)
        kind = F.when(hit, F.lit(name)).otherwise(kind)
        key = F.when(hit, F.regexp_extract(base, pattern, 1)).otherwise(key)
    return (listing.select(kind.alias("kind"), key.cast("decimal(38,0)").cast("bigint").alias("key"),
                           "path", F.col("size_bytes").alias("size"))
            .where(F.col("kind").isNotNull()))


def list_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A listing ``(path, size_bytes, modified_at)`` of every file under
    ``folder`` (recursively), read from file metadata only."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select(F.col("path"), F.col("length").alias("size_bytes"),
                    F.col("modificationTime").alias("modified_at")))


def latest_snapshots(catalog: DataFrame) -> DataFrame:
    """One row per snapshot kind: the file with the greatest epoch (ties by
    path).  The catalog is one row per file, so the window is small."""
    w = Window.partitionBy("kind").orderBy(F.col("key").desc(), F.col("path").asc())
    return (catalog.where(F.col("kind").isin(*SNAPSHOT_KINDS))
            .withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select("kind", "key", "path"))


def file_counts(catalog: DataFrame) -> DataFrame:
    return catalog.groupBy("kind").agg(F.count(F.lit(1)).alias("n_files"),
                                       F.sum("size").cast("bigint").alias("total_bytes"))
