"""What a delivery changes, on a made-up graph and on tables."""

from grantloom.operators import graph as G
from grantloom.plans.graph import before_latest_delivery, graph_changes, read_built_graph, write_graph
from grantloom.tables import Tables


def test_changes_of_small_graphs(spark):
    def graph(nodes, edges):
        return G.Graph(spark.createDataFrame(nodes, "id string, label string, properties map<string,string>"),
                       spark.createDataFrame(edges, "src string, dst string, type string"))

    old = graph([("a", "X", {"p": "1", "q": "2"}), ("b", "X", {}), ("c", "X", {"p": "1"})], [("a", "b", "t"), ("a", "c", "t")])
    new = graph([("a", "X", {"q": "2", "p": "1"}), ("c", "X", {"p": "2"}), ("d", "Y", {})],
                [("a", "c", "t"), ("a", "c", "t"), ("a", "c", "u"), ("c", "d", "t"), ("c", "d", "t")])
    assert sorted(map(tuple, G.edge_changes(old, new).collect())) == [
        ("a", "b", "t", "removed"), ("a", "c", "u", "added"), ("c", "d", "t", "added")]
    assert sorted(map(tuple, G.node_changes(old, new).collect())) == [
        ("b", "X", {}, "removed"), ("c", "X", {"p": "2"}, "changed"), ("d", "Y", {}, "added")]


def test_old_edges_with_the_changes_are_the_new_edges(spark, sf_small, tmp_path):
    changes = {change: set() for change in ("added", "removed")}
    for row in graph_changes(spark, sf_small, str(tmp_path)).collect():
        changes[row.change].add(row[:3])
    old, new = ({tuple(e) for e in read_built_graph(spark, f"{tmp_path}/{side}").edges.distinct().collect()} for side in ("old", "new"))
    assert changes["added"] and old - changes["removed"] | changes["added"] == new
    assert changes["removed"] <= old and not changes["added"] & old
    built = read_built_graph(spark, write_graph(spark, before_latest_delivery(Tables(spark, sf_small)), f"{tmp_path}/built"))
    assert {tuple(e) for e in built.edges.distinct().collect()} == old
    nodes = spark.read.parquet(f"{tmp_path}/node_changes")
    assert {r.change for r in nodes.collect()} >= {"added"}
