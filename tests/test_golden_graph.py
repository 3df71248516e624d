"""A small graph worked out by hand from the rules: 15 graph nodes and 14 kept
edges out of 19 export nodes and 17 export edges."""

import pytest
from pyspark.sql import functions as F
from grantloom.plans import graph as plan

PROJECT_COLS = ("application_id bigint, activity string, administering_ic string, application_type string, "
                "award_notice_date string, budget_start string, budget_end string, core_project_num string, "
                "fy int, org_name string, org_city string, org_state string, org_country string, pi_ids string, "
                "pi_names string, project_start string, project_end string, project_title string, "
                "total_cost bigint, direct_cost_amt bigint, export_year int")


def _project(app, core, title):
    return (app, "R01", "CA", "1", None, None, None, core, 2020, f"ORG {app}", None, "MA", None, None, None,
            None, None, title, 1000 * app, None, 2020)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("golden"))

    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{base}/{name}.parquet")

    put("grant_projects", [_project(1, "R01A", "Small ring study"), _project(2, "R01A", "Gear trial"),
                           _project(3, "R01A", None), _project(4, None, "Widget"),
                           _project(5, "R01B", "Nothing here")], PROJECT_COLS)
    put("grant_abstracts", [(1, "ononst binds bolt", 2020, 1), (2, "orre", 2020, 2), (3, "bolt bolt bolt", 2020, 3),
                            (4, "rewh and thatin", 2020, 4), (5, None, 2020, 5), (99, "orphan ring text", 2020, 6)],
        "application_id bigint, abstract_text string, export_year int, line_no bigint")
    put("patent_snapshots", [("1", "A\r\nB", "R01A", None, 100, 0), ("1", "Other", "R01B", None, 100, 1),
                             ("2", "C", "ZZZ", None, 100, 2), ("3", "Old", "R01A", None, 50, 0)],
        "patent_id string, patent_title string, project_id string, patent_org_name string, "
        "snapshot_epoch bigint, line_no bigint")
    put("trial_snapshots", [("NCT1", "S", "R01B", None, 100, 0), ("NCT1", "S", "R01B", None, 100, 1),
                            ("NCT2", "T", None, None, 100, 2)],
        "trial_id string, study string, core_project_number string, study_status string, "
        "snapshot_epoch bigint, line_no bigint")
    put("publication_links", [(11, "R01A", 2020), (11, "R01B", 2020), (12, "ZZZ", 2020)],
        "pmid bigint, project_number string, export_year int")
    put("vocab_terms", [("ring", "MESH", "D001", "Ring", 0.9), ("small ring", "MESH", "D002", "Small Ring", 0.9),
                        ("gear", "HGNC", "11", "GEAR1", 0.9), ("gear", "MESH", "D003", "Gear", 0.6),
                        ("bolt", "CHEBI", "CHEBI:15", "bolt", 0.9), ("cold", "MESH", "D004", "Cold", 0.7),
                        ("cold", "DOID", "DOID:10", "common cold", 0.7), ("widget", "NOSUCH", "1", "Widget", 0.9),
                        ("rewh", "UP", "P01", "Rewh protein", 0.9), ("thatin", "UNIPROT", "P01", "Thatin protein", 0.9),
                        ("orre", "GO", "GO:0000001", "orre process", 0.9), ("ononst", "MESH", "D001", "Ring (synonym)", 0.9),
                        ("orre the", "EFO", "0000002", "Orre phrase", 0.9), ("th of the", "EFO", "0000003", "Long phrase", 0.9),
                        ("th th", "EFO", "0000004", "Repeat phrase", 0.9), ("inoran", "HP", "HP:0000005", "Inoran", 0.9),
                        ("the", "HGNC", "99", "THE1", 0.9)],
        "norm_text string, db string, id string, entry_name string, score double")
    put("curie_prefixes", [("mesh", "mesh", None), ("hgnc", "hgnc", None), ("efo", "efo", None),
                           ("chebi", "chebi", "CHEBI"), ("doid", "doid", "DOID"), ("go", "go", "GO"), ("hp", "hp", "HP"),
                           ("up", "uniprot", None), ("uniprot", "uniprot", None)],
        "alias string, prefix string, embedded_prefix string")
    put("stop_words", [("the",), ("of",), ("and",), ("a",), ("in",)], "word string")
    out = plan.build_graph_tables(spark, base, f"{base}/graph")
    return plan.read_built_graph(spark, out), out


def test_node_and_edge_counts(golden):
    graph, _ = golden
    labels = {r.label: r["count"] for r in graph.nodes.groupBy("label").count().collect()}
    assert labels == {"ResearchProject": 4, "BioEntity": 5, "Patent": 2, "ClinicalTrial": 2, "Publication": 2}
    types = {r.type: r["count"] for r in graph.edges.groupBy("type").count().collect()}
    assert types == {"has_grounded_term": 6, "has_patent": 3, "has_clinical_trial": 2, "has_publication": 3}


def test_names_and_rejections(spark, golden):
    graph, out = golden
    props = {r.id: r.properties for r in graph.nodes.collect()}
    assert props["google.patent:US1"] == {"name": "A  B"}
    assert props["uniprot:P01"] == {"name": "Rewh protein"}
    assert props["chebi:15"] == {"name": "bolt"}
    assert props["nihreporter.project:4"]["title"] == "Widget"
    assert "core_project_num" not in props["nihreporter.project:4"]
    assert props["pubmed:11"] == {}
    parallel = graph.edges.where((F.col("src") == "nihreporter.project:4") & (F.col("dst") == "uniprot:P01"))
    assert parallel.count() == 2
    rejected = plan.rejected_edges(spark, out).collect()
    assert len(rejected) == 3
    assert sum(1 for r in rejected if r.src == "nihreporter.project:3") == 2
    assert sum(1 for r in rejected if r.dst is None) == 1


def test_rejected_edges_report(spark, golden):
    from grantloom.plans.graph_queries import rejected_edges_report

    _, out = golden
    base = out.rsplit("/", 1)[0]
    got = {(r.type, r.reason): (r.n_edges, r.n_sources) for r in rejected_edges_report(spark, base).collect()}
    assert got == {("has_patent", "unknown_source"): (1, 1), ("has_publication", "unknown_source"): (1, 1),
                   ("has_grounded_term", "null_target"): (1, 1)}


def test_queries_over_the_saved_graph(spark, golden):
    from grantloom.plans import graph_queries as jobs

    _, out = golden
    project = "nihreporter.project:"

    def ask(job):
        # The tables' folder does not exist, so only the saved graph can answer.
        return job(spark, "/no/such/folder", out).collect()

    paths = [tuple(row) for row in ask(jobs.match_paths)]
    assert paths == [(f"{project}{i}", "ResearchProject", "has_patent", "google.patent:US1", "Patent") for i in (1, 2, 5)]
    assert len(ask(jobs.smoke_paths)) == 14
    overview = {row.type: tuple(row)[3:] for row in ask(jobs.saved_graph_overview)}
    assert overview == {"has_grounded_term": (5, 3, 5, 0), "has_patent": (3, 3, 1, 1),
                        "has_clinical_trial": (1, 1, 1, 1), "has_publication": (3, 3, 1, 1)}
    funding = {row.entity_id: tuple(row)[2:] for row in ask(jobs.entity_funding_outputs)}
    assert funding == {"hgnc:11": (1, 2000, 1, 0, 1), "uniprot:P01": (1, 4000, 0, 0, 0),
                       **{entity: (1, 1000, 1, 0, 1) for entity in ("chebi:15", "mesh:D001", "mesh:D002")}}
    assert {row.application_id: row.component for row in ask(jobs.linked_project_components)} == {1: 1, 2: 1, 5: 1, 4: 4}


def test_repeated_application_ids_stop_the_build(spark, tmp_path):
    projects = spark.createDataFrame([(i % 30, "x") for i in range(60)] + [(99, "y")], "application_id bigint, t string")
    with pytest.raises(plan.DuplicateApplicationIds, match="30 repeated application ids"):
        plan.check_unique_applications(projects, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/duplicate_application_ids").count() == 30
