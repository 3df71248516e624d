"""Jobs over the listing of the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantloom.sources import landing as LD
from grantloom.tables import Tables


def landing_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return LD.landing_catalog(Tables(spark, base_dir).landing_files)


def latest_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return LD.latest_snapshots(landing_catalog(spark, base_dir))


def file_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return LD.file_counts(landing_catalog(spark, base_dir))
