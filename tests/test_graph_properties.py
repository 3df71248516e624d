"""Graph queries against direct single-process computations on a built graph."""

from collections import defaultdict

import pytest
from grantloom.plans import graph as plan
from grantloom.plans import graph_queries as jobs


@pytest.fixture(scope="module")
def built(spark, sf_small):
    return plan.built_graph(spark, sf_small)


def test_unique_ids_and_valid_edges(built):
    ids = [r.id for r in built.nodes.select("id").collect()]
    assert len(ids) == len(set(ids)) and None not in ids
    ids = set(ids)
    for e in built.edges.collect():
        assert e.src in ids and e.dst in ids


def test_components_brute_force(spark, sf_small, built):
    got = {r.application_id: (r.component, r.size) for r in jobs.linked_project_components(spark, sf_small).collect()}
    projects = [int(r.id.split(":")[1]) for r in built.nodes.where("label = 'ResearchProject'").collect()]
    parent = {p: p for p in projects}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_target = defaultdict(list)
    for e in built.edges.where("type <> 'has_grounded_term'").collect():
        by_target[e.dst].append(int(e.src.split(":")[1]))
    for members in by_target.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for p in projects:
        groups[find(p)].append(p)
    expected = {p: (min(g), len(g)) for g in groups.values() for p in g}
    assert got == expected
