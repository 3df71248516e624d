"""Whole search requests against plain Python, deep pages included."""

import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from grantloom.operators import search as S

SCHEMA = ("appl_id bigint, project_num string, fiscal_year int, award_amount bigint, subproject_id string, "
          "organization struct<org_name:string,org_state:string>, project_start_date timestamp, is_new boolean")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    # Made-up records; every tenth is served twice.
    rows = [(i, f"P{i % 90}", rng.choice([None, 2018, 2019, 2020]), rng.choice([None, 5, 10, 20]), rng.choice([None, "7"]),
             (f"Org {i % 3}", rng.choice(["CA", "NY", None])),
             datetime(2019, 12, 31 - i % 2, 23, 30, tzinfo=timezone.utc), rng.random() < 0.5) for i in range(700)]
    return rows + rows[::10]


@pytest.fixture(scope="module")
def records(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def by(*keys):
    return lambda row: tuple((row[k] is None, row[k]) if row[k] is not None else (True, 0) for k in keys)


@pytest.mark.parametrize("offset, top_rows", [(0, 1000), (7, 1000), (0, 0), (100, 0), (10_000, 0)])
def test_criteria_fields_sorting_and_paging(records, rows, monkeypatch, offset, top_rows):
    monkeypatch.setattr(S, "TOP_ROWS", top_rows)
    found = S.search_request(records, {"org_states": ["CA", "NY"], "exclude_subprojects": True}, ["appl_id", "award_amount", "is_new"],
                             ["is_new"], sort_field="fiscal_year", offset=offset, limit=60)
    matching = sorted({r for r in rows if r[5][1] and r[4] is None}, key=by(2, 0, 1))
    assert found.columns == ["position", "appl_id", "award_amount"]
    assert [tuple(r) for r in found.orderBy("position").collect()] == [
        (place, r[0], r[3]) for place, r in enumerate(matching)][offset:offset + 60]


def test_relevance_puts_the_closest_first(records, rows):
    criteria = {"fiscal_years": [2019], "award_amount_range": (10, None), "newly_added_projects_only": True}
    found = S.search_request(records, criteria, ["appl_id"], limit=1000, use_relevance=True)
    score = {r[0]: (r[2] == 2019) + ((r[3] or 0) >= 10) + r[7] for r in rows}
    expected = sorted((i for i, s in score.items() if s), key=lambda i: (-score[i], i))
    assert [r.appl_id for r in found.orderBy("position").collect()] == expected


def test_a_page_beyond_a_million_rows(spark):
    df = spark.range(1_500_000).select((F.lit(3_000_000) - F.col("id") * 2).alias("n"))
    page = S.any_page(df, ["n"], offset=1_200_000, limit=5).orderBy("position").collect()
    assert [(r.position, r.n) for r in page] == [(1_200_000 + i, 2 + 2 * (1_200_000 + i)) for i in range(5)]


def test_date_ranges_are_days_in_utc(spark, records, rows):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            found = records.where(S.search_condition({"project_start_date": ("2019-12-31", "2019-12-31")}))
            assert found.count() == sum(r[6].day == 31 for r in rows)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_unknown_criteria_and_fields_are_errors(records):
    with pytest.raises(ValueError, match="colour"):
        S.search_request(records, {"colour": ["red"]})
    with pytest.raises(ValueError, match="colour"):
        S.search_request(records, {}, include_fields=["colour"])
