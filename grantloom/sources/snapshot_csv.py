"""Patent and clinical-trial snapshot CSV files.

Snapshots are UTF-8 CSV with a header; titles may hold quoted line breaks
and doubled quotes.  The read is strict: a line with the wrong number of
fields or broken quoting fails the job instead of being skipped.  Each row
gets ``row_ord``, its position in its file (the source order used when one
id has several rows).

A quote that is never closed makes everything after it one field, which the CSV
parser accepts in the last column.  Such a file has an odd number of quote
characters, since quotes inside a field are doubled; they are counted first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

READ_OPTIONS = {
    "header": "true", "multiLine": "true", "quote": '"', "escape": '"', "mode": "FAILFAST",
    "enforceSchema": "false", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "nullValue": "\u0000", "emptyValue": "",
    "unescapedQuoteHandling": "RAISE_ERROR",
}
# Row position inside one partition: the low 33 bits of the generated id.  A
# multi-line CSV file is never split, so one partition is one file.
_POSITION_MASK = (1 << 33) - 1


class UnbalancedQuotes(ValueError):
    pass


def check_quotes(spark: SparkSession, path: str) -> None:
    """Fail, naming the files, if a quote is left open in any file at ``path``."""
    lines = spark.read.text(path).select(F.input_file_name().alias("file"), F.regexp_count("value", F.lit('"')).alias("quotes"))
    odd = lines.groupBy("file").agg(F.sum("quotes").alias("quotes")).where("quotes % 2 = 1")
    files = [row.file for row in odd.orderBy("file").limit(20).collect()]
    if files:
        raise UnbalancedQuotes(f"a quoted field is never closed in {', '.join(files)}")


def read_snapshot_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of the snapshot file(s) at ``path`` with ``row_ord``.

    ``schema`` names the header columns (bound by name).  Fields missing from
    a line, extra fields and unterminated quotes fail the read.
    """
    check_quotes(spark, path)
    fields = _parse_datatype_string(schema).fieldNames()
    field_count = len(fields)
    raw = (spark.read.options(**READ_OPTIONS).schema(schema + ", _corrupt string")
           .option("columnNameOfCorruptRecord", "_corrupt").option("mode", "PERMISSIVE").csv(path))
    with_pos = raw.withColumn("row_ord", F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_MASK)))
    checked = with_pos.withColumn("_corrupt", F.when(
        F.col("_corrupt").isNotNull(),
        # The message also names the first field, so that a query needing no
        # data column (a count) still parses the lines it checks.
        F.raise_error(F.concat(F.lit(f"malformed snapshot line (expected {field_count} fields): "),
                               F.substring(F.col("_corrupt"), 1, 200), F.lit(" near "),
                               F.coalesce(F.col(f"`{fields[0]}`"), F.lit(""))))))
    return checked.where(F.col("_corrupt").isNull()).drop("_corrupt")
