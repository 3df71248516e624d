"""Reports on what grants led to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantloom.operators import outputs as O
from grantloom.tables import Tables


def _outputs(t: Tables) -> DataFrame:
    return O.core_outputs(t.patent_snapshots, t.trial_snapshots, t.publication_links)


def core_project_outputs_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publications, patents and trials of each core project, per fiscal year of its applications."""
    t = Tables(spark, base_dir)
    return O.core_project_outputs_by_year(t.grant_projects, _outputs(t))


def investigator_portfolios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every investigator's grants: years, money, and the outputs they led to."""
    t = Tables(spark, base_dir)
    return O.investigator_portfolios(t.grant_projects, _outputs(t))


def org_collaborations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Organisations that work together, by the publications their grants have in common."""
    t = Tables(spark, base_dir)
    return O.org_collaborations(t.grant_projects, t.publication_links)
