"""Reference SQL kept beside the jobs.

Some jobs have an equivalent plain SQL statement over the landed tables
(registered as views under their table names).  The statements live in
``<query>.sql`` files in this folder; the test suite runs them in DuckDB and
compares the result with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
