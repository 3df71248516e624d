"""Bulk-import graph files: role-bearing headers, fixed schemas when a
dataset is empty, multi-line values, and a rerun replacing earlier output."""

import glob
import gzip

import pytest
from pyspark.sql import functions as F

from grantloom.plans import graph
from grantloom.sources.graph_files import DATASETS, FILE_COLUMNS, read_graph_files, write_graph_files


def _tables(spark, n_edges):
    out = {}
    for name in DATASETS:
        cols = FILE_COLUMNS[name]
        types = {"fiscal_year": "int", "total_cost": "bigint"}
        schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in cols)
        out[name] = spark.createDataFrame([], schema)
    out["patent_nodes"] = spark.createDataFrame([("google.patent:US1", "Patent", "A\nB\t\"q\"")],
                                                "id string, label string, name string")
    edges = [(f"nihreporter.project:{i}", "pubmed:1", "has_publication") for i in range(n_edges)]
    out["patent_trial_publink_project_edges"] = spark.createDataFrame(edges, "src string, dst string, type string")
    return out


def test_graph_files_round_trip(spark, tmp_path):
    out = str(tmp_path / "files")
    write_graph_files(_tables(spark, 3), out)
    header = gzip.open(glob.glob(f"{out}/project_entity_edges/*.gz")[0]).readline().decode()
    assert header == ":START_ID\t:END_ID\t:TYPE\n"
    back = read_graph_files(spark, out)
    assert back["project_entity_edges"].count() == 0
    assert back["project_entity_edges"].columns == ["src", "dst", "type"]
    assert back["research_project_nodes"].columns == FILE_COLUMNS["research_project_nodes"]
    assert back["patent_nodes"].collect()[0].name == "A\nB\t\"q\""
    assert back["patent_trial_publink_project_edges"].count() == 3
    write_graph_files(_tables(spark, 1), out)
    assert read_graph_files(spark, out)["patent_trial_publink_project_edges"].count() == 1


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_import_keeps_the_first_row_of_an_id_and_reports_skipped_edges(spark, request, tmp_path, which):
    base = request.getfixturevalue(which)
    edges = graph.import_graph_files(spark, base, f"{tmp_path}/files", f"{tmp_path}/skipped")
    loaded, _ = graph.import_graph(spark, f"{tmp_path}/files")
    name = F.coalesce(*[F.col("properties")[key] for key in ("name", "study", "title")])
    found = {r.id: r.name for r in loaded.nodes.select("id", name.alias("name")).collect()}
    expected = {r.id: r.name for r in graph.dedupe_node_ids(spark, base).collect()}
    assert found == expected
    flagged = graph.drop_dangling_edges(spark, base)
    assert edges.count() == flagged.where("kept").count()
    skipped = {r.type: r.n for r in flagged.where("not kept").groupBy("type").agg(F.count("*").alias("n")).collect()}
    assert {r.type: r.n_skipped for r in spark.read.parquet(f"{tmp_path}/skipped").collect()} == skipped
