"""Jobs over the project and abstract exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantloom.functions import text as T
from grantloom.functions.ids import term_curie
from grantloom.functions.nulls import null_if_token
from grantloom.operators import projects as P
from grantloom.operators.search import paged_extract as paged
from grantloom.session import work_dir
from grantloom.tables import Tables


def normalize_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Project text fields with null tokens read as missing."""
    projects = Tables(spark, base_dir).grant_projects
    return projects.select("application_id",
                           *[null_if_token(c).alias(c) for c in
                             ("project_title", "core_project_num", "org_state", "project_start")])


def drop_null_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    projects = Tables(spark, base_dir).grant_projects
    return P.drop_null_titles(projects).select("application_id", "project_title")


def drop_null_abstracts(spark: SparkSession, base_dir: str) -> DataFrame:
    abstracts = Tables(spark, base_dir).grant_abstracts
    return P.drop_null_abstracts(abstracts).select("application_id", "abstract_text", "line_no")


def annotatable_abstracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.annotatable_abstracts(Tables(spark, base_dir).grant_abstracts)


def abstract_gate_report(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Why each abstract row will or will not be annotated.  Rows that will
    not be (any reason but ok) are written whole, with their reason, to a
    quarantine table for review."""
    t = Tables(spark, base_dir)
    flagged = P.abstract_gate_report(t.grant_abstracts, t.grant_projects, keep_columns=True)
    quarantine = (quarantine_dir or work_dir(spark, "abstract-quarantine")).rstrip("/")
    flagged.where(F.col("reason") != "ok").write.mode("overwrite").parquet(quarantine)
    return flagged.select("line_no", "application_id", "reason")


def projects_with_abstracts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return P.projects_with_abstracts(t.grant_projects, t.grant_abstracts)


def project_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.project_attributes(Tables(spark, base_dir).grant_projects)


def clean_text(spark: SparkSession, base_dir: str) -> DataFrame:
    projects = Tables(spark, base_dir).grant_projects
    return projects.select("application_id", T.clean_text("project_title").alias("cleaned"))


def newline_escape(spark: SparkSession, base_dir: str) -> DataFrame:
    abstracts = Tables(spark, base_dir).grant_abstracts
    return abstracts.select("line_no", T.newline_escape("abstract_text").alias("escaped"))


def term_curies(spark: SparkSession, base_dir: str) -> DataFrame:
    vocab = Tables(spark, base_dir).vocab_terms
    return vocab.select("db", "id", term_curie("db", "id").alias("curie"))


def paged_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 30 pages of 500 projects in application-id order."""
    projects = Tables(spark, base_dir).grant_projects.select("application_id")
    return paged(projects, ["application_id"], page_size=500, pages=30).select(
        "page", "row_in_page", "application_id")
