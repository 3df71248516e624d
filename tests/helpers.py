"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

from grantloom.tables import TABLES


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = Path(base_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 6))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return (2, tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x) for x in v))
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            import datetime
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    return (5, v)


def rows_of_spark(df):
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql):
    return sorted(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same_rows(spark_rows, duck_rows, label=""):
    if spark_rows != duck_rows:
        sset, dset = set(spark_rows), set(duck_rows)
        only_s = [r for r in spark_rows if r not in dset][:5]
        only_d = [r for r in duck_rows if r not in sset][:5]
        raise AssertionError(f"{label}: spark {len(spark_rows)} rows, sql {len(duck_rows)} rows\n"
                             f"only spark: {only_s}\nonly sql: {only_d}")
