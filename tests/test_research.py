"""Experts, uptake, annotator comparison and vocabulary gaps against plain Python."""

from collections import defaultdict

import pandas as pd
import pytest

from brute_annotate import  mentions_of, toks, usable
from grantloom.operators.research import entity_experts, research_uptake
from grantloom.plans.graph import built_graph, entity_edges
from grantloom.tables import Tables

PROJECT = "nihreporter.project:"


@pytest.fixture(scope="module")
def tables(sf_mid):
    return lambda name: pd.read_parquet(f"{sf_mid}/{name}.parquet")


@pytest.fixture(scope="module")
def graph(spark, sf_mid):
    return built_graph(spark, sf_mid)


@pytest.fixture(scope="module")
def mentioned(graph):
    """Entities of every project node."""
    found = defaultdict(set)
    for edge in graph.edges.where("type = 'has_grounded_term'").collect():
        found[edge.src].add(edge.dst)
    return found


@pytest.fixture(scope="module")
def grants(tables):
    """Core project number of each application, or its own id."""
    projects = tables("grant_projects")
    return {int(a): core if usable(core) else int(a) for a, core in zip(projects.application_id, projects.core_project_num)}


def top_entity(tables):
    """Normalised identifier of the best vocabulary row of each term."""
    prefixes = {r.alias: r for r in tables("curie_prefixes").itertuples()}
    best = {}
    for r in tables("vocab_terms").itertuples():
        key = (-r.score, r.db, r.id, r.entry_name or "")
        term = " ".join(toks(r.norm_text))
        if term not in best or key < best[term]:
            best[term] = key
    found = {}
    for term, (_, db, local, _) in best.items():
        prefix = prefixes.get(db.lower())
        if prefix is not None:
            embedded = f"{prefix.embedded_prefix}:"
            found[term] = f"{prefix.prefix}:{local.removeprefix(embedded) if usable(prefix.embedded_prefix) else local}"
    return found


def test_entity_experts(spark, sf_mid, tables, graph, mentioned, grants):
    worked = defaultdict(dict)
    for r in tables("grant_projects").itertuples():
        people = {p.replace("(contact)", "").strip() for p in r.pi_ids.split(";")} - {""} if usable(r.pi_ids) else set()
        for entity in mentioned.get(f"{PROJECT}{r.application_id}", ()):
            for person in people:
                years = worked[entity].setdefault(person, {})
                grant = grants[r.application_id]
                years[grant] = max(years.get(grant, 0), r.fy)
    expected = set()
    for entity, people in worked.items():
        ranked = sorted((-len(years), -max(years.values()), person) for person, years in people.items())
        expected |= {(entity, rank, person, -n, -last) for rank, (n, last, person) in enumerate(ranked[:10], 1)}
    assert any(rank == 10 for _, rank, *_ in expected)
    found = entity_experts(graph, Tables(spark, sf_mid).grant_projects).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_research_uptake(spark, sf_mid, tables, graph, mentioned):
    entity_of, stops = top_entity(tables), set(tables("stop_words").word)
    entries = {term for term in (" ".join(toks(t)) for t in tables("vocab_terms").norm_text) if term and term.split()[0] not in stops}
    longest = max(len(e.split()) for e in entries)
    nodes = {r.id: r for r in graph.nodes.where("label <> 'Publication'").collect()}
    found = defaultdict(set)
    for edge in graph.edges.where("type in ('has_patent', 'has_clinical_trial')").distinct().collect():
        text = nodes[edge.dst].properties.get("name") or nodes[edge.dst].properties.get("study")
        if usable(text):
            terms = {term for _, _, term in mentions_of(toks(text), entries, longest)}
            for entity in {entity_of.get(term) for term in terms} & mentioned.get(edge.src, set()):
                found[entity, edge.dst].add(edge.src)
    expected = {(*key, len(sources), min(int(nodes[s].properties["fiscal_year"]) for s in sources)) for key, sources in found.items()}
    t = Tables(spark, sf_mid)
    rows = research_uptake(graph, t.vocab_terms, t.stop_words, t.curie_prefixes).collect()
    assert expected and len(rows) == len(expected) and {tuple(r) for r in rows} == expected
