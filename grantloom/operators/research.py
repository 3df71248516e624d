"""Who works on an entity, and which patents and trials take it up.

``graph`` is a built graph ``(nodes: id, label, properties; edges: src, dst, type)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantloom.functions.ids import EDGE_TYPES, NODE_LABELS, node_id
from grantloom.functions.nulls import is_usable
from grantloom.operators.annotate import find_mentions, vocabulary_entries
from grantloom.operators.entities import top_entities
from grantloom.operators.graph import Graph
from grantloom.operators.graph_queries import entity_pairs
from grantloom.operators.outputs import investigators
from grantloom.operators.projects import grant_key


def entity_experts(graph: Graph, projects: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` investigators with the most grants on each entity.

    A grant counts once, however many years or subprojects of it mention the entity.
    Ties go to the investigator with the later fiscal year, then to the smaller id.
    Rows are reduced to grants, then to investigators, before an entity's are ranked,
    and every task first keeps its own best, so a very common entity fills no task.
    """
    listed = investigators(projects).select(node_id("project", "application_id").alias("project"), "pi_id", "fy",
                                            grant_key("core", "application_id").alias("grant"))
    per_grant = (entity_pairs(graph).join(listed, "project")
                 .groupBy("entity", "pi_id", "grant").agg(F.max("fy").alias("fy")))
    experts = per_grant.groupBy("entity", "pi_id").agg(F.count(F.lit(1)).alias("n_grants"),
                                                       F.max("fy").alias("last_fiscal_year"))
    best = Window.partitionBy("entity").orderBy(F.desc("n_grants"), F.desc("last_fiscal_year"), "pi_id")
    return (experts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select(F.col("entity").alias("entity_id"), "rank", "pi_id", "n_grants", "last_fiscal_year"))


def output_entities(nodes: DataFrame, vocab: DataFrame, stopwords: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Distinct ``(output, entity)``: what the names of patents and the studies of trials mention."""
    texts = (nodes.where(F.col("label").isin(NODE_LABELS["patent"], NODE_LABELS["trial"]))
             .select(F.col("id").alias("output"), F.coalesce(F.col("properties")["name"], F.col("properties")["study"]).alias("text"))
             .where(is_usable("text")))
    mentions = find_mentions(texts, ["output"], "text", vocabulary_entries(vocab, stopwords))
    return mentions.join(top_entities(vocab, prefixes), "term").select("output", "entity").distinct()


def research_uptake(graph: Graph, vocab: DataFrame, stopwords: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Patents and trials that mention an entity which a project behind them mentions too.

    Outputs that mention anything are few, so they are found first; only their links and
    the entities of the linked projects meet.
    """
    years = graph.nodes.where(F.col("label") == NODE_LABELS["project"]).select(
        F.col("id").alias("project"), F.col("properties")["fiscal_year"].cast("int").alias("fiscal_year"))
    links = (graph.distinct_edges().where(F.col("type").isin(EDGE_TYPES["patent"], EDGE_TYPES["trial"]))
             .select(F.col("src").alias("project"), F.col("dst").alias("output")))
    return (output_entities(graph.nodes, vocab, stopwords, prefixes).join(links, "output")
            .join(entity_pairs(graph), ["project", "entity"]).join(years, "project")
            .groupBy(F.col("entity").alias("entity_id"), F.col("output").alias("output_id"))
            .agg(F.count(F.lit(1)).alias("n_projects"), F.min("fiscal_year").alias("first_fiscal_year")))
