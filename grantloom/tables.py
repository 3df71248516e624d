"""Access to the landed tables of one data folder.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``.  Reads
are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "grant_projects", "grant_abstracts", "publication_links", "patent_snapshots",
    "trial_snapshots", "annotator_records", "search_projects", "vocab_terms",
    "curie_prefixes", "stop_words", "landing_files",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, folder).grant_projects``.

    Each table's DataFrame is created once per accessor, so its footer and
    schema are read once however many steps of a job use it.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base_dir, name)
        return self._frames[name]
