"""Queries over the validated graph.

Each takes the folder of a saved graph (``build_graph`` with ``out_dir``), so that
one build serves many queries; without it, a graph is built from the raw exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantloom.functions.ids import EDGE_TYPES, NODE_LABELS, NODE_PREFIXES
from grantloom.operators import graph_queries as Q
from grantloom.operators import research
from grantloom.operators.components import connected_components
from grantloom.operators.similar_projects import similar_projects as most_similar
from grantloom.operators.subgraph import neighbour_counts, nodes_within, save_subgraph
from grantloom.plans.graph import build_graph_tables, built_graph, read_built_graph, rejected_edges
from grantloom.session import work_dir
from grantloom.tables import Tables


def match_paths(spark: SparkSession, base_dir: str, graph_dir: str | None = None) -> DataFrame:
    """The first 25 has_patent paths into Patent nodes, by src then dst."""
    return Q.match_paths(built_graph(spark, base_dir, graph_dir), None, "has_patent", "Patent", 25)


def smoke_paths(spark: SparkSession, base_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Any 25 relationships of the graph with their end labels."""
    return Q.smoke_paths(built_graph(spark, base_dir, graph_dir), 25)


def term_cooccurrence(spark: SparkSession, base_dir: str, graph_dir: str | None = None) -> DataFrame:
    return Q.term_cooccurrence(built_graph(spark, base_dir, graph_dir), min_projects=1)


def similar_projects(spark: SparkSession, base_dir: str, graph_dir: str | None = None) -> DataFrame:
    """For every project the ten most similar projects of other grants, by the entities both mention."""
    return most_similar(built_graph(spark, base_dir, graph_dir))


def project_output_counts(spark: SparkSession, base_dir: str, graph_dir: str | None = None) -> DataFrame:
    return Q.project_output_counts(built_graph(spark, base_dir, graph_dir))


def entity_project_counts(spark: SparkSession, base_dir: str, graph_dir: str | None = None) -> DataFrame:
    return Q.entity_project_counts(built_graph(spark, base_dir, graph_dir))


def entity_trends_by_ic_year(spark: SparkSession, base_dir: str, graph_dir: str | None = None) -> DataFrame:
    return Q.entity_trends_by_ic_year(built_graph(spark, base_dir, graph_dir))


def linked_project_components(spark: SparkSession, base_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Projects clustered by shared patents, trials or publications."""
    graph = built_graph(spark, base_dir, graph_dir)
    start = len(NODE_PREFIXES["project"]) + 1
    app = F.expr(f"CAST(substr(id, {start}) AS BIGINT)")
    vertices = graph.nodes.where(F.col("label") == NODE_LABELS["project"]).select(app.alias("v"))
    link_types = [EDGE_TYPES["patent"], EDGE_TYPES["trial"], EDGE_TYPES["publication"]]
    links = (graph.edges.where(F.col("type").isin(*link_types))
             .select(F.expr(f"CAST(substr(src, {start}) AS BIGINT)").alias("v"), F.col("dst").alias("target")))
    comps = connected_components(spark, vertices, links)
    return comps.select(F.col("v").alias("application_id"), "component", "size")


def rejected_edges_report(spark: SparkSession, base_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Edges left out of the graph, counted per edge type and reason: a NULL
    target (an entity whose prefix is unknown), a source project that is not
    a node (untitled or unannotated), or a target that is not a node."""
    out = graph_dir or build_graph_tables(spark, base_dir)
    ids = read_built_graph(spark, out).nodes.select("id")
    rejected = rejected_edges(spark, out)
    src_ok = ids.select(F.col("id").alias("src"), F.lit(True).alias("src_ok"))
    dst_ok = ids.select(F.col("id").alias("dst"), F.lit(True).alias("dst_ok"))
    flagged = rejected.join(src_ok, "src", "left").join(dst_ok, "dst", "left")
    reason = (F.when(F.col("dst").isNull(), "null_target")
              .when(F.col("src_ok").isNull(), "unknown_source")
              .otherwise("unknown_target"))
    return (flagged.groupBy("type", reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("n_edges"), F.countDistinct("src").alias("n_sources")))


def entity_pair_lift(spark: SparkSession, base_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Entity pairs mentioned together in at least two projects, with lift."""
    return Q.entity_pair_lift(built_graph(spark, base_dir, graph_dir), min_projects=2)


def saved_graph_overview(spark: SparkSession, base_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Which kinds of nodes the saved graph links, and how many of them.

    Builds and saves the graph first unless ``graph_dir`` already holds one."""
    saved = graph_dir or build_graph_tables(spark, base_dir, work_dir(spark, "saved-graph"))
    return Q.link_overview(read_built_graph(spark, saved))


def entity_funding_outputs(spark: SparkSession, base_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Money and outputs of the projects that mention each entity."""
    return Q.entity_funding_outputs(built_graph(spark, base_dir, graph_dir))


def entity_experts(spark: SparkSession, base_dir: str, graph_dir: str | None = None) -> DataFrame:
    """For every entity the ten investigators with the most grants on it."""
    return research.entity_experts(built_graph(spark, base_dir, graph_dir), Tables(spark, base_dir).grant_projects)


def research_uptake(spark: SparkSession, base_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Patents and trials that take up an entity which the grants behind them study."""
    t = Tables(spark, base_dir)
    return research.research_uptake(built_graph(spark, base_dir, graph_dir), t.vocab_terms, t.stop_words, t.curie_prefixes)


def cut_subgraph(spark: SparkSession, base_dir: str, graph_dir: str | None = None, out_dir: str | None = None,
                 starts: str = "label = 'ClinicalTrial' and contains(lower(properties['study']), 'virus')",
                 edge_types: list[str] | None = None, steps: int = 2) -> DataFrame:
    """Save the graph around chosen nodes to a new folder; its nodes, with distance and neighbours.

    ``starts`` is a condition on nodes (here trials on viruses) and ``edge_types`` limits what is
    followed from them.  Every graph query reads the saved part when given ``out_dir`` as its ``graph_dir``.
    """
    graph, out = built_graph(spark, base_dir, graph_dir), (out_dir or work_dir(spark, "subgraph")).rstrip("/")
    reached = nodes_within(graph, graph.nodes.where(starts), steps, f"{out}/reached", edge_types)
    save_subgraph(graph, reached, out)
    part = read_built_graph(spark, out)
    return (part.nodes.join(reached, "id").join(neighbour_counts(part.edges), "id", "left")
            .select("id", "label", "distance", F.coalesce("n_neighbours", F.lit(0)).alias("n_neighbours")))
