"""Edges as a build saves them, and links of very frequent core numbers."""

from pyspark.sql import functions as F
from grantloom.operators import links as L
from grantloom.plans.graph import build_graph_tables, read_built_graph


def _rows(df):
    return sorted(map(str, df.collect()))


def test_links_of_a_frequent_core_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(L, "CORE_SLICE", 10)
    links = spark.range(300).selectExpr("if(id < 280, 'A', 'B') as core", "id div 2 as pmid")
    projects = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B"), (4, None)], "application_id bigint, core_project_num string")
    before = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        joined = L.fan_out(links, projects).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    expected = [(core, i // 2, app) for i in range(300) for core, app in ([("A", 1), ("A", 2)] if i < 280 else [("B", 3)])]
    assert sorted((r.core, r.pmid, r.application_id) for r in joined) == sorted(expected)
    assert len({r.task for r in joined if r.core == "A"}) > 1
