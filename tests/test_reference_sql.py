"""Each job that has reference SQL beside it gives the same rows as that SQL
run in DuckDB over the same tables (as multisets, columns in order)."""

import importlib
import pkgutil

import pytest

import grantloom.plans as plans_pkg
from grantloom.plans.reference import reference_sql, reference_sql_names
from helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark


def _job(name):
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        module = importlib.import_module(f"grantloom.plans.{info.name}")
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, sf_mid, name):
    df = _job(name)(spark, sf_mid)
    con = duck(sf_mid)
    sql_cols = [d[0] for d in con.execute(reference_sql(name)).description]
    assert df.columns == sql_cols
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, reference_sql(name)), name)


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    df = _job(name)(spark, odd_dir)
    con = duck(odd_dir)
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, reference_sql(name)), name)
