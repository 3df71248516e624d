"""Yearly exports delivered as zipped Latin-1 CSV files.

Each zip is read on an executor (``binaryFile`` then ``mapInPandas``): only
its first member is decoded, as ISO-8859-1 CSV with a header.  Columns bind
by each file's own header, so years with reordered, missing or extra columns
line up by name.  A line with more fields than the header is skipped and
counted; a short line is padded with NULLs.  Values stay text here; typing
and the null-token rule are applied in Spark afterwards.

A zip cannot be split, so one file is one task; the rows are spread over the
cluster right after the scan.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantloom.functions.nulls import null_if_token

BATCH_ROWS = 20_000


def _decode_zip(path: str, content: bytes, columns: list[str]) -> Iterator[dict]:
    csv.field_size_limit(sys.maxsize)
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        first = zf.infolist()[0]
        with zf.open(first) as raw:
            text = io.TextIOWrapper(raw, encoding="iso-8859-1", newline="")
            reader = csv.reader(text)
            header = next(reader, None)
            if header is None:
                return
            index = {name: i for i, name in enumerate(header)}
            width = len(header)
            for ordinal, fields in enumerate(reader):
                if not fields:
                    continue
                if len(fields) > width:
                    yield {"_path": path, "_row": ordinal, "_skipped": True}
                    continue
                row = {"_path": path, "_row": ordinal, "_skipped": False}
                for name in columns:
                    i = index.get(name)
                    row[name] = fields[i] if i is not None and i < len(fields) else None
                yield row


def _frame(rows: list[dict], columns: list[str]) -> pd.DataFrame:
    data = {"_path": pd.Series([r["_path"] for r in rows], dtype=object),
            "_row": pd.Series([r["_row"] for r in rows], dtype="int64"),
            "_skipped": pd.Series([r["_skipped"] for r in rows], dtype=bool)}
    for c in columns:
        data[c] = pd.Series([r.get(c) for r in rows], dtype=object)
    return pd.DataFrame(data)


def _decoder(columns: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for path, content in zip(files["path"], files["content"]):
                buffer = []
                for row in _decode_zip(path, content, columns):
                    buffer.append(row)
                    if len(buffer) >= BATCH_ROWS:
                        yield _frame(buffer, columns)
                        buffer = []
                if buffer:
                    yield _frame(buffer, columns)
    return run


def scan_zipped_csv(spark: SparkSession, path: str | list[str], columns: list[str]) -> DataFrame:
    """Raw text rows of the first member of every zip under ``path``:
    ``(_path, _row, _skipped, <columns>...)``.  Skipped (too long) lines come
    back with ``_skipped`` true and NULL fields."""
    paths = path if isinstance(path, list) else [path]
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
             .option("recursiveFileLookup", "true").load(paths).select("path", "content"))
    schema = ", ".join(["_path string", "_row bigint", "_skipped boolean", *[f"`{c}` string" for c in columns]])
    return files.mapInPandas(_decoder(columns), schema)


def typed(col: str, dtype: str) -> Column:
    """Text to the declared type after the null-token rule; integers pass
    through decimal so that ``12.0`` is accepted."""
    value = null_if_token(col)
    if dtype in ("bigint", "int"):
        return value.try_cast("decimal(38,6)").try_cast(dtype).alias(col)
    if dtype == "string":
        return value.alias(col)
    return value.try_cast(dtype).alias(col)


def typed_rows(raw: DataFrame, schema: dict[str, str]) -> DataFrame:
    """The rows of ``scan_zipped_csv`` that were read, in their declared types."""
    return raw.where(~F.col("_skipped")).select(
        *[typed(c, t) for c, t in schema.items()], F.col("_path").alias("source_path"), F.col("_row").alias("source_row"))


def skipped_lines(raw: DataFrame) -> DataFrame:
    """``(path, n_skipped)`` for every file with lines that were too long."""
    return raw.where("_skipped").groupBy(F.col("_path").alias("path")).agg(F.count(F.lit(1)).alias("n_skipped"))


def read_zipped_csv(spark: SparkSession, path: str | list[str], schema: dict[str, str],
                    partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed rows of zipped CSV exports and the skipped-line report.

    ``schema`` maps header names to Spark types.  Each of the two results decodes the
    files; write the rows of ``scan_zipped_csv`` first where both are needed.
    """
    raw = scan_zipped_csv(spark, path, list(schema))
    target = partitions or spark.sparkContext.defaultParallelism
    return typed_rows(raw.where(~F.col("_skipped")).repartition(target), schema), skipped_lines(raw)
