"""From a landing folder of delivered files to staged tables and the graph.

List the folder (file metadata only), classify the files by name, read every
yearly zip of each kind (first member, Latin-1, bound by header), read the
latest patent and trial snapshot CSVs strictly, and write the typed staging
tables.  ``build_landed_graph`` goes on to annotate, link and assemble the graph.
This is the entry point when the exports arrive as files rather than as tables.

A run writes everything under a folder of its own and publishes it as its last
step (see ``sources.runs``), so what readers see is always one whole run.
"""

from __future__ import annotations

from functools import reduce
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantloom.operators.graph import Graph
from grantloom.plans.graph import read_built_graph, write_graph
from grantloom.plans.ingest import EmptyExport, stage
from grantloom.sources import landing as LD
from grantloom.sources.runs import latest_run, new_run, publish
from grantloom.sources.snapshot_csv import read_snapshot_csv
from grantloom.sources.zipped_csv import scan_zipped_csv, skipped_lines, typed_rows

# Header names of each delivered file kind -> staging column and type.
ZIP_COLUMNS = {
    "projects": {
        "APPLICATION_ID": ("application_id", "bigint"), "ACTIVITY": ("activity", "string"),
        "ADMINISTERING_IC": ("administering_ic", "string"), "APPLICATION_TYPE": ("application_type", "string"),
        "AWARD_NOTICE_DATE": ("award_notice_date", "string"), "BUDGET_START": ("budget_start", "string"),
        "BUDGET_END": ("budget_end", "string"), "CORE_PROJECT_NUM": ("core_project_num", "string"),
        "FY": ("fy", "int"), "ORG_NAME": ("org_name", "string"), "ORG_CITY": ("org_city", "string"),
        "ORG_STATE": ("org_state", "string"), "ORG_COUNTRY": ("org_country", "string"),
        "PI_IDS": ("pi_ids", "string"), "PI_NAMEs": ("pi_names", "string"),
        "PROJECT_START": ("project_start", "string"), "PROJECT_END": ("project_end", "string"),
        "PROJECT_TITLE": ("project_title", "string"), "TOTAL_COST": ("total_cost", "bigint"),
        "DIRECT_COST_AMT": ("direct_cost_amt", "bigint"),
    },
    "abstracts": {"APPLICATION_ID": ("application_id", "bigint"), "ABSTRACT_TEXT": ("abstract_text", "string")},
    "publinks": {"PMID": ("pmid", "bigint"), "PROJECT_NUMBER": ("project_number", "string")},
}
SNAPSHOT_COLUMNS = {
    "patents": {"PATENT_ID": "patent_id", "PATENT_TITLE": "patent_title", "PROJECT_ID": "project_id",
                "ORG_NAME": "patent_org_name"},
    "trials": {"ClinicalTrials.gov ID": "trial_id", "Study": "study", "Core Project Number": "core_project_number",
               "Study Status": "study_status"},
}


def _year_of(path_col: str) -> F.Column:
    return F.regexp_extract(F.col(path_col), r"(\d{4})\.zip$", 1).cast("int")


def stage_landing_folder(spark: SparkSession, folder: str, out_dir: str) -> dict[str, DataFrame]:
    """Stage every kind found in ``folder`` under ``out_dir``; returns the
    staged tables and a ``skipped_lines`` report of over-long lines.  A kind
    without files fails the job, naming the kind."""
    catalog = LD.landing_catalog(LD.list_landing_folder(spark, folder))
    files = {r.kind: [] for r in catalog.select("kind").distinct().collect()}
    for r in catalog.select("kind", "path").collect():
        files[r.kind].append(r.path)
    missing = [k for k in ("projects", "abstracts", "publinks", "patents", "trials") if not files.get(k)]
    if missing:
        raise EmptyExport(f"no files landed for: {', '.join(missing)}")

    out = out_dir.rstrip("/")
    staged, skipped = {}, []
    for kind, columns in ZIP_COLUMNS.items():
        # Decoded once, for the rows and for the report of skipped lines.
        scan_zipped_csv(spark, sorted(files[kind]), list(columns)).write.mode("overwrite").parquet(f"{out}/decoded/{kind}")
        raw = spark.read.parquet(f"{out}/decoded/{kind}")
        year = _year_of("source_path")
        rows = typed_rows(raw, {h: t for h, (_, t) in columns.items()}).select(
            *[F.col(f"`{h}`").alias(c) for h, (c, _) in columns.items()], year.alias("export_year"),
            # Lines are numbered through all years.
            (year.cast("bigint") * (1 << 32) + F.col("source_row")).alias("line_no"))
        stage(rows, kind).write.mode("overwrite").parquet(f"{out}/{kind}")
        staged[kind] = spark.read.parquet(f"{out}/{kind}")
        skipped.append(skipped_lines(raw).withColumn("kind", F.lit(kind)))
    latest = {r.kind: (r.key, r.path) for r in LD.latest_snapshots(catalog).collect()}
    for kind, columns in SNAPSHOT_COLUMNS.items():
        epoch, path = latest[kind]
        schema = ", ".join(f"`{h}` string" for h in columns)
        df = read_snapshot_csv(spark, path, schema)
        df = df.select(*[F.col(f"`{h}`").alias(c) for h, c in columns.items()],
                       F.lit(epoch).cast("bigint").alias("snapshot_epoch"), F.col("row_ord").alias("line_no"))
        stage(df, kind).write.mode("overwrite").parquet(f"{out}/{kind}")
        staged[kind] = spark.read.parquet(f"{out}/{kind}")
    reduce(DataFrame.unionByName, skipped).write.mode("overwrite").parquet(f"{out}/skipped_lines")
    staged["skipped_lines"] = spark.read.parquet(f"{out}/skipped_lines")
    return staged


def build_landed_graph(spark: SparkSession, folder: str, vocab_terms: DataFrame, stop_words: DataFrame,
                       curie_prefixes: DataFrame, out_dir: str) -> str:
    """Build the graph from the files in ``folder`` and publish it in ``out_dir``; returns the run's folder.

    The run holds ``staged`` (the staged tables and ``skipped_lines``) and ``graph`` (``records``,
    ``nodes``, ``edges`` with a ``kept`` flag, ``null_id_nodes``).  A kind without files and repeated
    application ids fail the run, and what was published before stays.
    """
    run = new_run(out_dir)
    staged = stage_landing_folder(spark, folder, f"{run}/staged")
    tables = SimpleNamespace(
        grant_projects=staged["projects"], grant_abstracts=staged["abstracts"], publication_links=staged["publinks"],
        patent_snapshots=staged["patents"], trial_snapshots=staged["trials"],
        vocab_terms=vocab_terms, stop_words=stop_words, curie_prefixes=curie_prefixes)
    write_graph(spark, tables, f"{run}/graph")
    publish(spark, run)
    return run


def landed_graph(spark: SparkSession, out_dir: str) -> Graph:
    """The graph that the latest complete run published in ``out_dir``."""
    run = latest_run(spark, out_dir)
    if run is None:
        raise FileNotFoundError(f"no graph has been published in {out_dir}")
    return read_built_graph(spark, f"{run}/graph")
