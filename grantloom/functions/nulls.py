"""Null tokens: text values that the export reader treats as missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Field values read as missing, compared exactly (case-sensitive, untrimmed):
# the default missing-value markers of the CSV reader the exports were built for.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def null_if_token(col: Column | str) -> Column:
    """The value, or NULL when it is NULL or one of the null tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*NULL_TOKENS), c)


def is_usable(col: Column | str) -> Column:
    """True when the value is present and not a null token."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~c.isin(*NULL_TOKENS)


def normalize_nulls(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Apply the null-token rule to every string column (or the given ones)."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select([null_if_token(F.col(f"`{c}`")).alias(c) if c in targets else F.col(f"`{c}`")
                      for c in df.columns])
