"""Gzip tab-separated staging files.

Written with a header and no index, quotes doubled, values with tabs, quotes
or line breaks quoted, nothing trimmed, and NULL distinguishable from the
empty string (NULL is an empty field, the empty string is ``""``).  Read back
with a declared schema, multi-line quoted values intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WRITE_OPTIONS = {
    "sep": "\t", "header": "true", "compression": "gzip", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "", "emptyValue": '""', "encoding": "UTF-8", "lineSep": "\n",
}
READ_OPTIONS = {
    "sep": "\t", "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    # An unquoted empty field is NULL and a quoted one the empty string: the
    # reader maps empty fields to a sentinel that no text contains.
    "nullValue": "\u0000", "emptyValue": "", "mode": "FAILFAST", "encoding": "UTF-8",
    "enforceSchema": "false",
}


def write_tsv_gz(df: DataFrame, path: str) -> None:
    """Write ``df`` as gzip TSV parts under ``path``, replacing earlier output."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_tsv_gz(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read gzip TSV parts with a header, binding the declared schema."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
