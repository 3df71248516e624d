import json

import pytest

from grantloom.functions import annotatable, clean_text, flatten_newlines, newline_escape, node_id, null_if_token
from grantloom.operators import search as S
from grantloom.sources.landing import file_counts, landing_catalog, latest_snapshots


def test_text_functions(spark):
    rows = [(" a'b\n", ), ("x\r\ny", ), ("\t\xa0 keep \x1f", ), (None, ), ("N/A", ), ("  N/A", ), ("n.a.", ), ("", )]
    df = spark.createDataFrame(rows, "s string")
    got = df.select(clean_text("s").alias("c"), flatten_newlines("s").alias("f"), newline_escape("s").alias("n"),
                    null_if_token("s").alias("t"), annotatable("s").alias("ok")).collect()
    assert got[0].c == "a\\'b\\n" and got[0].n == " a'b\\n"
    assert got[1].f == "x  y" and got[1].c == "x\\r\\ny"
    assert got[2].c == "keep"
    assert got[3].c is None and got[3].t is None and got[3].ok is False
    assert got[4].t is None and got[5].t == "  N/A" and got[6].t == "n.a." and got[7].t is None


def test_gate_lengths(spark):
    vals = ["123456789", "1234567890", "\t" * 12, "\xa0" * 12, "ab" + " " * 8, None]
    got = [r.ok for r in spark.createDataFrame([(v,) for v in vals], "s string")
           .select(annotatable("s").alias("ok")).collect()]
    assert got == [False, True, False, False, True, False]


def test_node_id_keeps_null(spark):
    r = spark.createDataFrame([(None,), (5,)], "k bigint").select(node_id("project", "k").alias("i")).collect()
    assert [x.i for x in r] == [None, "nihreporter.project:5"]


def test_landing_catalog_rules(spark):
    import datetime
    now = datetime.datetime(2025, 1, 1)
    paths = ["Patents_9.csv", "Patents_10.csv", "RePORTER_PRJ_C_FY2020.zip.bak", "notes.txt", "old/RePORTER_PRJ_C_FY2019.zip",
             "RePORTER_PRJ_C_FY2019.zip", ".DS_Store", "ClinicalStudies_1600000000.csv.tmp", "reporter_prj_c_fy2018.zip",
             "RePORTER_PRJABS_C_FY1990.zip", "RePORTER_PUBLINK_C_2001.zip", "ClinicalStudies_5.csv"]
    listing = spark.createDataFrame([(p, 10, now) for p in paths], "path string, size_bytes bigint, modified_at timestamp")
    cat = {r.path: (r.kind, r.key) for r in landing_catalog(listing).collect()}
    assert cat == {"Patents_9.csv": ("patents", 9), "Patents_10.csv": ("patents", 10),
                   "old/RePORTER_PRJ_C_FY2019.zip": ("projects", 2019), "RePORTER_PRJ_C_FY2019.zip": ("projects", 2019),
                   "RePORTER_PRJABS_C_FY1990.zip": ("abstracts", 1990), "RePORTER_PUBLINK_C_2001.zip": ("publinks", 2001),
                   "ClinicalStudies_5.csv": ("trials", 5)}
    latest = {r.kind: r.path for r in latest_snapshots(landing_catalog(listing)).collect()}
    assert latest == {"patents": "Patents_10.csv", "trials": "ClinicalStudies_5.csv"}
    counts = {r.kind: (r.n_files, r.total_bytes) for r in file_counts(landing_catalog(listing)).collect()}
    assert counts["projects"] == (2, 20)


def test_search_rules(spark):
    with pytest.raises(ValueError):
        S.search_condition({"no_such_criterion": [1]})
    df = spark.createDataFrame([(1, 100), (2, None), (3, 900)], "appl_id bigint, award_amount bigint")
    got = sorted(r.appl_id for r in df.where(S.search_condition({"award_amount_range": (None, 500)})).collect())
    assert got == [1]
    assert df.where(S.search_condition({"fiscal_years": []})).count() == 3
