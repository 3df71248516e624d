"""Ingest jobs: staging the landed exports and the interchange round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantloom.functions.nulls import null_if_token
from grantloom.operators import links as L
from grantloom.session import work_dir
from grantloom.sources.annotations_jsonl import read_annotations_jsonl, write_annotations_jsonl
from grantloom.sources.tsv import read_tsv_gz, write_tsv_gz
from grantloom.tables import Tables

# Declared staging schemas, by kind.
STAGED_SCHEMAS = {
    "projects": (
        "application_id bigint, activity string, administering_ic string, application_type string, "
        "award_notice_date string, budget_start string, budget_end string, core_project_num string, fy int, "
        "org_name string, org_city string, org_state string, org_country string, pi_ids string, "
        "pi_names string, project_start string, project_end string, project_title string, total_cost bigint, "
        "direct_cost_amt bigint"),
    "abstracts": "application_id bigint, abstract_text string, export_year int, line_no bigint",
    "publinks": "pmid bigint, project_number string, export_year int",
    "patents": ("patent_id string, patent_title string, project_id string, patent_org_name string, "
                "snapshot_epoch bigint, line_no bigint"),
    "trials": ("trial_id string, study string, core_project_number string, study_status string, "
               "snapshot_epoch bigint, line_no bigint"),
}


class EmptyExport(ValueError):
    pass


def _columns(schema: str) -> list[tuple[str, str]]:
    return [tuple(part.strip().split(" ", 1)) for part in schema.split(",")]


def stage(df: DataFrame, kind: str) -> DataFrame:
    """Declared columns of one kind with the null-token rule on text."""
    return df.select(*[(null_if_token(c) if t == "string" else F.col(c).cast(t)).alias(c)
                       for c, t in _columns(STAGED_SCHEMAS[kind])])


def stage_exports_to(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write the five staging tables under ``out_dir`` (replacing earlier
    output) and return their paths.  Patents and trials keep only their
    latest snapshot.  A kind without rows fails the job, naming the kind."""
    t = Tables(spark, base_dir)
    sources = {
        "projects": t.grant_projects, "abstracts": t.grant_abstracts, "publinks": t.publication_links,
        "patents": L.latest_snapshot(t.patent_snapshots), "trials": L.latest_snapshot(t.trial_snapshots),
    }
    for kind, df in sources.items():
        if df.isEmpty():
            raise EmptyExport(f"no rows landed for {kind}")
    paths = {}
    for kind, df in sources.items():
        paths[kind] = f"{out_dir.rstrip('/')}/{kind}"
        stage(df, kind).write.mode("overwrite").parquet(paths[kind])
    return paths


def read_staged(spark: SparkSession, path: str, kind: str) -> DataFrame:
    return spark.read.schema(STAGED_SCHEMAS[kind]).parquet(path)


def stage_exports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage the exports; return the staged projects table."""
    paths = stage_exports_to(spark, base_dir, out_dir or work_dir(spark, "staging"))
    return read_staged(spark, paths["projects"], "projects")


def staged_tsv_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the abstracts as gzip TSV and read them back unchanged."""
    out_dir = out_dir or work_dir(spark, "tsv")
    abstracts = Tables(spark, base_dir).grant_abstracts.select("application_id", "abstract_text",
                                                               "export_year", "line_no")
    write_tsv_gz(abstracts, out_dir)
    return read_tsv_gz(spark, out_dir, STAGED_SCHEMAS["abstracts"])


def annotations_jsonl_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write annotator records as JSON lines and read them back with a schema
    that knows only part of each record."""
    out_dir = out_dir or work_dir(spark, "records-jsonl")
    write_annotations_jsonl(Tables(spark, base_dir).annotator_records, out_dir)
    back = read_annotations_jsonl(spark, out_dir)
    return back.select("application_id",
                       F.size("title_annotations").cast("int").alias("n_title"),
                       F.size("abstract_annotations").cast("int").alias("n_abstract"),
                       F.get(F.get("title_annotations", 0)["matches"], 0)["term"]["db"].alias("first_db"))
