"""Year-by-year refresh equals the full build, and reapplying is a no-op."""

import pytest
from pyspark.sql import functions as F

from grantloom.plans import graph as plan
from grantloom.plans import refresh
from grantloom.plans.refresh import applied_years, refresh_graph

PROJECT_COLS = ("application_id bigint, activity string, administering_ic string, application_type string, "
                "award_notice_date string, budget_start string, budget_end string, core_project_num string, "
                "fy int, org_name string, org_city string, org_state string, org_country string, pi_ids string, "
                "pi_names string, project_start string, project_end string, project_title string, "
                "total_cost bigint, direct_cost_amt bigint, export_year int")


def _project(app, core, title, year):
    return (app, "R01", "CA", "1", None, None, None, core, year, f"ORG {app}", None, "MA", None, None, None,
            None, None, title, 1000 * app, None, year)


def _tables(spark, base):
    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{base}/{name}.parquet")

    # Made-up rows over three export years; application 2's abstract arrives a
    # year after the project, and links of 2020 name a core whose second
    # application only lands in 2022.
    put("grant_projects", [_project(1, "R01A", "Small ring study", 2020), _project(2, "R01B", "Gear trial", 2020),
                           _project(3, "R01A", "Ring gear", 2022), _project(4, None, "Widget", 2021)], PROJECT_COLS)
    put("grant_abstracts", [(1, "ononst binds bolt", 2020, 1), (2, "small ring and gear", 2021, 2),
                            (4, "rewh and thatin", 2021, 3), (4, "rewh and thatin", 2022, 3)],
        "application_id bigint, abstract_text string, export_year int, line_no bigint")
    put("publication_links", [(11, "R01A", 2020), (12, "R01B", 2021), (11, "R01A", 2022)],
        "pmid bigint, project_number string, export_year int")
    put("patent_snapshots", [("1", "A", "R01A", None, 100, 0)],
        "patent_id string, patent_title string, project_id string, patent_org_name string, "
        "snapshot_epoch bigint, line_no bigint")
    put("trial_snapshots", [("NCT1", "S", "R01B", None, 100, 0)],
        "trial_id string, study string, core_project_number string, study_status string, "
        "snapshot_epoch bigint, line_no bigint")
    put("vocab_terms", [("ring", "MESH", "D001", "Ring", 0.9), ("small ring", "MESH", "D002", "Small Ring", 0.9),
                        ("gear", "HGNC", "11", "GEAR1", 0.9), ("bolt", "CHEBI", "CHEBI:15", "bolt", 0.9),
                        ("ononst", "MESH", "D001", "Ring (synonym)", 0.9), ("rewh", "UP", "P01", "Rewh", 0.9),
                        ("thatin", "UNIPROT", "P01", "Thatin", 0.9), ("widget", "NOSUCH", "1", "Widget", 0.9)],
        "norm_text string, db string, id string, entry_name string, score double")
    put("curie_prefixes", [("mesh", "mesh", None), ("hgnc", "hgnc", None), ("chebi", "chebi", "CHEBI"),
                           ("up", "uniprot", None), ("uniprot", "uniprot", None)],
        "alias string, prefix string, embedded_prefix string")
    put("stop_words", [("the",), ("and",)], "word string")


def _nodes(df):
    return sorted((r.id, r.label, r.p) for r in df.select("id", "label", F.to_json("properties").alias("p")).collect())


def test_refresh_equals_full_build(spark, tmp_path):
    base = str(tmp_path / "tables")
    _tables(spark, base)
    state = str(tmp_path / "state")
    nodes, edges = refresh_graph(spark, base, state)
    full = plan.read_built_graph(spark, plan.build_graph_tables(spark, base, str(tmp_path / "full")))
    assert _nodes(nodes) == _nodes(full.nodes)
    assert sorted(map(tuple, edges.collect())) == sorted(map(tuple, full.edges.collect()))
    assert [a.year for a in applied_years(spark, state)] == [2020, 2021, 2022]
    again_nodes, again_edges = refresh_graph(spark, base, state)
    assert _nodes(again_nodes) == _nodes(nodes)
    assert again_edges.count() == edges.count()
    assert len(applied_years(spark, state)) == 3


def test_a_year_writes_only_what_it_changes(spark, tmp_path):
    base, state = str(tmp_path / "tables"), str(tmp_path / "state")
    _tables(spark, base)
    refresh_graph(spark, base, state)
    changes = {a.year: spark.read.parquet(a.changes) for a in applied_years(spark, state)}
    records = {year: sorted(r.application_id for r in df.where("kind = 'record'").collect()) for year, df in changes.items()}
    assert records == {2020: [1, 2], 2021: [2, 4], 2022: [3, 4]}
    nodes = {r.id for r in changes[2022].where("kind = 'node'").collect()}
    assert nodes == {"nihreporter.project:3", "pubmed:11"}
    # Earlier links of the core that application 3 joins, and the link that landed with it.
    links = sorted((r.src[-1], r.dst) for r in changes[2022].where("kind = 'link'").collect())
    assert links == [("1", "pubmed:11"), ("3", "google.patent:US1"), ("3", "pubmed:11"), ("3", "pubmed:11")]


def test_a_stopped_run_resumes_after_the_last_year_done(spark, tmp_path, monkeypatch):
    base, state = str(tmp_path / "tables"), str(tmp_path / "state")
    _tables(spark, base)
    apply = refresh.year_changes

    def stop_at_2022(landed, texts, year):
        if year == 2022:
            raise InterruptedError
        return apply(landed, texts, year)

    monkeypatch.setattr(refresh, "year_changes", stop_at_2022)
    with pytest.raises(InterruptedError):
        refresh_graph(spark, base, state)
    applied = []
    monkeypatch.setattr(refresh, "year_changes", lambda landed, texts, year: applied.append(year) or apply(landed, texts, year))
    nodes, edges = refresh_graph(spark, base, state)
    assert applied == [2022]
    full = plan.read_built_graph(spark, plan.build_graph_tables(spark, base, str(tmp_path / "full")))
    assert _nodes(nodes) == _nodes(full.nodes) and edges.count() == full.edges.count()


def test_rows_that_land_late_are_applied(spark, tmp_path):
    base, state = str(tmp_path / "tables"), str(tmp_path / "state")
    _tables(spark, base)
    before = refresh_graph(spark, base, state)[1].count()
    # Made-up late rows of a year already applied: a link, and an abstract.
    spark.createDataFrame([(13, "R01A", 2021)], "pmid bigint, project_number string, export_year int").write.mode(
        "append").parquet(f"{base}/publication_links.parquet")
    spark.createDataFrame([(3, "a late bolt", 2021, 9)], "application_id bigint, abstract_text string, export_year int, "
                          "line_no bigint").write.mode("append").parquet(f"{base}/grant_abstracts.parquet")
    nodes, edges = refresh_graph(spark, base, state)
    full = plan.read_built_graph(spark, plan.build_graph_tables(spark, base, str(tmp_path / "full")))
    assert _nodes(nodes) == _nodes(full.nodes)
    assert sorted(map(tuple, edges.collect())) == sorted(map(tuple, full.edges.collect()))
    assert edges.count() > before
    assert [a.year for a in applied_years(spark, state)] == [2020, 2021, 2021, 2022, 2022]
