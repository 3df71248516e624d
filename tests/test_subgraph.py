"""Parts of a graph around chosen nodes against a breadth-first search."""

from collections import defaultdict

from grantloom.plans.graph import build_graph_tables, read_built_graph
from grantloom.plans.graph_queries import cut_subgraph, project_output_counts


def brute(nodes, edges, starts, steps, followed):
    links = defaultdict(set)
    for src, dst, kind in edges:
        if followed is None or kind in followed:
            links[src].add(dst)
            links[dst].add(src)
    distance, last = {s: 0 for s in starts}, set(starts)
    for step in range(1, steps + 1):
        last = {other for node in last for other in links[node]} - distance.keys()
        distance |= dict.fromkeys(last, step)
    inside = {(a, b) for src, dst, _ in edges if src in distance and dst in distance for a, b in ((src, dst), (dst, src))}
    return {(i, nodes[i], d, sum(a == i for a, _ in inside)) for i, d in distance.items()}


def test_cut_subgraph(spark, sf_small, scratch):
    whole = build_graph_tables(spark, sf_small, f"{scratch}/whole")
    graph = read_built_graph(spark, whole)
    nodes = {r.id: r.label for r in graph.nodes.collect()}
    edges = [tuple(r) for r in graph.edges.select("src", "dst", "type").collect()]
    patents = sorted(i for i, label in nodes.items() if label == "Patent")[:3]
    chosen = f"id in {tuple(patents)}"
    for number, (steps, followed) in enumerate([(0, None), (2, None), (3, ["has_patent"])]):
        out = f"{scratch}/part{number}"
        found = cut_subgraph(spark, sf_small, whole, out, chosen, followed, steps).collect()
        expected = brute(nodes, edges, patents, steps, followed)
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected
        properties = {r.id: r.properties for r in graph.nodes.collect()}
        assert all(r.properties == properties[r.id] for r in read_built_graph(spark, out).nodes.collect())
        assert project_output_counts(spark, sf_small, out).count() == sum(label == "ResearchProject" for _, label, *_ in expected)
    assert cut_subgraph(spark, sf_small, whole, starts="false").count() == 0


def test_default_start_nodes_are_trials_on_viruses(spark, sf_mid):
    found = cut_subgraph(spark, sf_mid)
    assert {r.label for r in found.where("distance = 0").collect()} <= {"ClinicalTrial"}
    assert found.where("distance = 1 and label <> 'ResearchProject'").count() == 0
