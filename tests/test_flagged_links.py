"""Link edges flagged before they fan out."""

from pyspark.sql import functions as F

from grantloom.operators import graph as G
from grantloom.operators import links as L


def test_links_flagged_before_they_fan_out(spark):
    links = spark.createDataFrame([("patent", "A", "1"), ("patent", "A", "1"), ("trial", "A", "NCT1"), ("publication", "B", "7"),
                                   ("publication", "X", "7"), ("publication", None, "7"), ("publication", "A", None)],
                                  "kind string, core string, key string")
    projects = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B"), (4, None), (5, "N/A")], "application_id bigint, core_project_num string")
    nodes = spark.createDataFrame([(i,) for i in ("nihreporter.project:1", "nihreporter.project:3", "google.patent:US1", "pubmed:7")], "id string")
    expected = G.flag_edges(L.joined_link_edges(L.fan_out(links, projects)), nodes)
    found = L.flagged_link_edges(links, projects, nodes)
    assert found.columns == expected.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_targets_made_from_the_links_need_no_search(spark):
    links = spark.createDataFrame([("patent", "A", "1"), ("patent", "A", "1"), ("trial", "A", "NCT1"), ("publication", "B", "7"),
                                   ("publication", "B", "8"), ("publication", None, "7"), ("publication", "A", None)],
                                  "kind string, core string, key string")
    projects = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B"), (4, None)], "application_id bigint, core_project_num string")
    # The vocabulary names publication 7.
    renamed = spark.createDataFrame([("pubmed:7", "BioEntity")], "id string, label string")
    nodes = renamed.union(spark.createDataFrame(
        [("nihreporter.project:1", "ResearchProject"), ("nihreporter.project:3", "ResearchProject"), ("google.patent:US1", "Patent"),
         ("clinicaltrials:NCT1", "ClinicalTrial"), ("pubmed:8", "Publication")], "id string, label string"))
    expected = G.describe_edges(L.joined_link_edges(L.fan_out(links, projects)), nodes)
    for found in (L.described_link_edges(links, projects, nodes), L.described_link_edges(links, projects, nodes, renamed)):
        assert found.columns == expected.columns
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_few_bytes_of_links_are_joined_by_several_tasks(spark):
    links = spark.range(200).selectExpr("'publication' as kind", "concat('C', id % 50) as core", "cast(id as string) as key")
    projects = spark.range(500).selectExpr("id as application_id", "concat('C', id % 50) as core_project_num")
    nodes = projects.selectExpr("concat('nihreporter.project:', application_id) as id", "'ResearchProject' as label")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        edges = L.described_link_edges(links, projects, nodes).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(edges) == 2000
    assert len({edge.task for edge in edges}) > 1
