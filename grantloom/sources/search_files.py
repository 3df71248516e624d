"""Saved search-API responses and search-result CSV files.

A saved page is one JSON document ``{"meta": {...}, "results": [...]}``.
Pages are read with the declared record schema and unwrapped into one row
per record; a page without ``results`` fails the read.

Search results are saved as CSV with a header, quotes doubled, and nested
(array and struct) fields written as JSON text in which NULL fields are
present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

CSV_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": '""', "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000", "emptyValue": "", "mode": "FAILFAST", "encoding": "UTF-8",
}


def read_search_pages(spark: SparkSession, path: str, record_schema: str) -> DataFrame:
    """Rows of every saved page under ``path`` (one JSON document per file)."""
    pages = (spark.read.schema(f"results array<{record_schema}>, meta string")
             .option("multiLine", "true").option("mode", "FAILFAST").json(path))
    checked = pages.select(F.when(F.col("results").isNull(),
                                  F.raise_error(F.lit("search page without a 'results' list")))
                           .otherwise(F.col("results")).alias("results"))
    return checked.select(F.inline("results"))


def nested_as_json(df: DataFrame) -> DataFrame:
    """Arrays, structs and maps as JSON text that keeps NULL fields; NULL
    values stay NULL."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (ArrayType, StructType, MapType)):
            cols.append(F.to_json(F.col(f.name), {"ignoreNullFields": "false"}).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(cols)


def write_search_csv(df: DataFrame, path: str) -> None:
    """Save search results as CSV (nested fields as JSON text); replaces
    earlier output."""
    nested_as_json(df).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_search_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read saved search results back, every column as text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.options(**CSV_READ_OPTIONS).option("enforceSchema", "false").schema(schema).csv(path)
