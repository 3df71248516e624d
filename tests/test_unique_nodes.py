"""One node per id, with publications taken apart from the others."""

from pyspark.sql import functions as F

from grantloom.operators import graph as G


def test_publications_are_not_sorted_and_entities_come_first(spark):
    entity = spark.createDataFrame([("e:1", "b", "x:1", (5, 0)), ("e:1", "a", "x:2", (4, 1)), ("pubmed:2", "c", "x:3", (1, 0)), (None, "d", "y", (1, 1))],
                                   "id string, name string, raw_curie string, first_ord struct<application_id:bigint,pos:int>")
    patent = spark.createDataFrame([("google.patent:US1", "t", 2), ("google.patent:US1", "s", 1)], "id string, name string, line_no bigint")
    publication = spark.createDataFrame([("pubmed:1",), ("pubmed:1",), ("pubmed:2",), (None,)], "id string")
    found = G.unique_nodes(publication=publication, entity=entity, patent=patent)
    assert sorted((r.id, r.label, r.properties) for r in found.collect()) == [
        ("e:1", "BioEntity", {"name": "a"}), ("google.patent:US1", "Patent", {"name": "s"}),
        ("pubmed:1", "Publication", {}), ("pubmed:2", "BioEntity", {"name": "c"})]
    plain = G.dedupe_node_ids(G.node_table(publication=publication, entity=entity, patent=patent))
    assert sorted(map(str, found.collect())) == sorted(map(str, plain.collect()))
    publications = G.unique_nodes(publication=publication, entity=entity.limit(0)).where(F.col("label") == "Publication")
    assert publications.count() == 2


def test_projects_with_different_ids_are_not_sorted(spark):
    entity = spark.createDataFrame([("nihreporter.project:2", "c", "x:3", (1, 0))],
                                   "id string, name string, raw_curie string, first_ord struct<application_id:bigint,pos:int>")
    columns = [F.lit("v").alias(name) for name, _ in G.PROJECT_PROPERTIES]
    project = spark.range(1, 4).select(F.when(F.col("id") < 3, F.concat(F.lit("nihreporter.project:"), "id")).alias("id"), *columns)
    publication = spark.createDataFrame([("pubmed:1",)], "id string")
    found = G.unique_nodes(publication=publication, entity=entity, unique_project=project)
    assert sorted(map(str, found.collect())) == sorted(map(str, G.unique_nodes(publication=publication, entity=entity, project=project).collect()))
    assert {r.id: r.label for r in found.collect()} == {
        "nihreporter.project:1": "ResearchProject", "nihreporter.project:2": "BioEntity", "pubmed:1": "Publication"}
