"""Jobs over the link exports: edges, export nodes, link reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantloom.functions.ids import NODE_LABELS, NODE_PREFIXES, node_id
from grantloom.functions.text import flatten_newlines as flatten
from grantloom.operators import links as L
from grantloom.operators import projects as P
from grantloom.tables import Tables


def patent_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """One has_patent edge per latest-snapshot patent row and application of its core."""
    t = Tables(spark, base_dir)
    return L.patent_edges(t.patent_snapshots, t.grant_projects)


def clinical_trial_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """One has_clinical_trial edge per latest-snapshot trial row and application."""
    t = Tables(spark, base_dir)
    return L.clinical_trial_edges(t.trial_snapshots, t.grant_projects)


def publication_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """One has_publication edge per link row and application of its core."""
    t = Tables(spark, base_dir)
    return L.publication_edges(t.publication_links, t.grant_projects)


def link_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patent, trial and publication edges in one dataset."""
    t = Tables(spark, base_dir)
    return L.link_edges(t.patent_snapshots, t.trial_snapshots, t.publication_links, t.grant_projects)


def patent_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.patent_nodes(Tables(spark, base_dir).patent_snapshots)


def clinical_trial_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.clinical_trial_nodes(Tables(spark, base_dir).trial_snapshots)


def publication_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.publication_nodes(Tables(spark, base_dir).publication_links)


def distinct_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patent, trial and titled-project node rows without whole-row repeats."""
    t = Tables(spark, base_dir)
    projects = (P.drop_null_titles(t.grant_projects)
                .select(node_id("project", "application_id").alias("id"),
                        F.lit(NODE_LABELS["project"]).alias("label"),
                        F.col("project_title").alias("name")))
    trials = L.clinical_trial_nodes(t.trial_snapshots).withColumnRenamed("study", "name")
    return L.patent_nodes(t.patent_snapshots).unionByName(trials).unionByName(projects).distinct()


def flatten_newlines(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return t.patent_snapshots.select("snapshot_epoch", "line_no",
                                     flatten("patent_title").alias("title_flat"))


def node_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (kind, key) with the node identifier of every source key."""
    t = Tables(spark, base_dir)
    parts = [
        t.grant_projects.select(F.lit("project").alias("kind"), F.col("application_id").cast("string").alias("key")),
        t.publication_links.select(F.lit("publication").alias("kind"), F.col("pmid").cast("string").alias("key")),
        t.patent_snapshots.select(F.lit("patent").alias("kind"), F.col("patent_id").alias("key")),
        t.trial_snapshots.select(F.lit("trial").alias("kind"), F.col("trial_id").alias("key")),
    ]
    keys = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3]).distinct()
    prefix = F.create_map(*[x for kind, text in NODE_PREFIXES.items() for x in (F.lit(kind), F.lit(text))])
    return keys.select("kind", "key", F.concat(prefix[F.col("kind")], F.col("key")).alias("node_id"))


def core_project_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.core_project_index(Tables(spark, base_dir).grant_projects)


def duplicate_application_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.duplicate_application_ids(Tables(spark, base_dir).grant_projects)


def link_fanout_by_core(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.link_fanout_by_core(t.patent_snapshots, t.trial_snapshots, t.publication_links, t.grant_projects)


def dangling_link_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.dangling_link_report(t.patent_snapshots, t.trial_snapshots, t.publication_links, t.grant_projects)


def org_patent_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 25 organisations whose titled grants link to the most distinct patents."""
    t = Tables(spark, base_dir)
    return L.org_patent_leaderboard(t.patent_snapshots, t.grant_projects, top=25)


def approx_publications_by_org(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.approx_publications_by_org(t.publication_links, t.grant_projects)

