"""Search jobs over saved project-search records and the link exports.

Every record search collapses records served twice (identical rows) after
filtering, so the shuffle carries only matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantloom.operators import projects as P
from grantloom.operators import search as S
from grantloom.functions.nulls import null_if_token
from grantloom.session import work_dir
from grantloom.sources.search_files import read_search_csv, write_search_csv
from grantloom.tables import Tables

BASE = ["appl_id", "fiscal_year", "project_num"]


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).search_projects


def search_in_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records in states CA/NY/MA, activity R01/R21, fiscal years 2015-2020."""
    return S.search_projects(_records(spark, base_dir),
                             [*BASE, "activity_code", F.col("organization.org_state").alias("org_state")],
                             org_states=["CA", "NY", "MA"], activity_codes=["R01", "R21"],
                             fiscal_years=list(range(2015, 2021)))


def search_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records with an investigator named like 'kin' at a 'university'."""
    return S.search_projects(_records(spark, base_dir),
                             [*BASE, F.col("organization.org_name").alias("org_name")],
                             pi_names=["kin"], org_names=["university"])


def search_array_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records in spending categories 12, 57 or 200, with how many they share."""
    wanted = [12, 57, 200]
    shared = F.size(F.array_intersect(F.col("spending_categories"),
                                      F.array(*[F.lit(v) for v in wanted]))).cast("int")
    return S.search_projects(_records(spark, base_dir), [*BASE, shared.alias("n_shared")],
                             spending_categories=wanted)


def search_project_num_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose project number is activity R01, IC CA, support year 05."""
    return S.search_projects(_records(spark, base_dir), BASE,
                             project_num_split={"activity_code": "R01", "ic_code": "CA", "support_year": "05"})


def search_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records starting in 2015-2019 with awards of 200,000 to 800,000."""
    return S.search_projects(_records(spark, base_dir), [*BASE, "project_start_date", "award_amount"],
                             project_start_date=("2015-01-01", "2019-12-31"),
                             award_amount_range=(200000, 800000))


def search_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inactive, non-subproject records with more than one investigator."""
    return S.search_projects(_records(spark, base_dir),
                             [*BASE, F.size("principal_investigators").cast("int").alias("n_pis")],
                             include_active_projects=False, exclude_subprojects=True,
                             multi_pi_only=True, newly_added_projects_only=False)


def search_agency_role(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records funded by CA or AI."""
    return S.search_projects(_records(spark, base_dir),
                             [*BASE, F.col("agency_ic_admin.code").alias("admin_code")],
                             agencies=["CA", "AI"], is_agency_admin=False, is_agency_funding=True)


def project_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of 2018-2020 administered by CA or GM, awards 250,000 to
    1,000,000, not subprojects."""
    return S.search_projects(_records(spark, base_dir), [*BASE, "award_amount"],
                             fiscal_years=[2018, 2019, 2020], agencies=["CA", "GM"],
                             award_amount_range=(250000, 1000000), exclude_subprojects=True)


def search_relevance(spark: SparkSession, base_dir: str) -> DataFrame:
    """All records matching any of these, closest first: fiscal years 2018-2020, activity
    R01 or R21, state CA/NY/MA, spending category 12/57/200, an investigator
    named like 'kin'; ties by appl_id."""
    return S.relevance_search(_records(spark, base_dir), BASE,
                              fiscal_years=[2018, 2019, 2020], activity_codes=["R01", "R21"],
                              org_states=["CA", "NY", "MA"], spending_categories=[12, 57, 200],
                              pi_names=["kin"])


def search_request(spark: SparkSession, base_dir: str) -> DataFrame:
    """Awards of 100,000 or more in 2000-2024, no subprojects, by fiscal year: positions 10 to 509."""
    return S.search_request(
        _records(spark, base_dir),
        {"fiscal_years": list(range(2000, 2025)), "exclude_subprojects": True, "award_amount_range": (100_000, None)},
        include_fields=["appl_id", "fiscal_year", "project_num", "award_amount", "organization"],
        exclude_fields=["organization"], sort_field="fiscal_year", offset=10, limit=500)


def select_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.select_fields(_records(spark, base_dir), ["appl_id", "project_num", "organization", "award_amount"],
                           ["award_amount"])


def sorted_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records 1000-1499 by award amount (NULL last), appl_id, project_num."""
    recs = S.distinct_records(_records(spark, base_dir), ["appl_id", "project_num", "award_amount"])
    page = S.sorted_page(recs, ["award_amount", "appl_id", "project_num"], offset=1000, limit=500)
    return page.select("position", "appl_id", "project_num", "award_amount")


def _publication_pairs(links: DataFrame, projects: DataFrame) -> DataFrame:
    """Distinct (core, pmid) link pairs of known cores with the core's latest
    application id."""
    pairs = (links.select(null_if_token("project_number").alias("core_project_num"), "pmid")
             .where(F.col("core_project_num").isNotNull()).distinct())
    return pairs.join(P.latest_application(projects), "core_project_num", "inner")


def search_publications(spark: SparkSession, base_dir: str, core_project_nums=("P30CA099817", "R01CA100001"),
                        pmids=(), appl_ids=()) -> DataFrame:
    """Publications of the given core projects with the latest application.

    The criteria are put on the raw link columns, so they reach the scan."""
    t = Tables(spark, base_dir)
    links = t.publication_links
    if core_project_nums:
        links = links.where(F.col("project_number").isin(*core_project_nums))
    if pmids:
        links = links.where(F.col("pmid").isin(*pmids))
    rows = _publication_pairs(links, t.grant_projects)
    if appl_ids:
        cores = (P.project_cores(t.grant_projects).where(F.col("application_id").isin(*appl_ids))
                 .select("core_project_num").distinct())
        rows = rows.join(cores, "core_project_num", "left_semi")
    return rows.select("core_project_num", "pmid", "appl_id")


def _save_once(rows: DataFrame, out_dir: str, name: str, fields: list[str] | None = None) -> DataFrame:
    """Run an extract once, keep it as ``<name>.parquet``, save its ``fields``
    (all by default) as ``<name>.csv``, and return the kept rows."""
    path = f"{out_dir}/{name}.parquet"
    rows.write.mode("overwrite").parquet(path)
    kept = rows.sparkSession.read.schema(rows.schema).parquet(path)
    write_search_csv((kept.select(fields) if fields else kept).coalesce(1), f"{out_dir}/{name}.csv")
    return kept


def extract_api_publications(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The first 20 pages of 500 publication links by (appl_id, pmid, core),
    saved as ``publication_data.csv``."""
    t = Tables(spark, base_dir)
    pages = S.paged_extract(_publication_pairs(t.publication_links, t.grant_projects), ["appl_id", "pmid", "core_project_num"],
                            page_size=500, pages=20)
    result = pages.select("page", "core_project_num", "pmid", "appl_id")
    out_dir = out_dir or work_dir(spark, "api-extract")
    return _save_once(result, out_dir, "publication_data")


def extract_api_projects(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """``extract_projects`` of the table of search records."""
    return extract_projects(_records(spark, base_dir), out_dir)


def extract_projects(records: DataFrame, out_dir: str | None = None) -> DataFrame:
    """The first 30 pages of 500 project records by appl_id with the 35
    requested fields, saved as ``project_data.csv``."""
    records = S.select_fields(records, list(S.EXTRACT_FIELDS), fill_missing=True).distinct()
    pages = S.paged_extract(records, ["appl_id", "project_num"], page_size=500, pages=30)
    out_dir = out_dir or work_dir(records.sparkSession, "api-extract")
    saved = _save_once(pages, out_dir, "project_data", list(S.EXTRACT_FIELDS))
    return saved.select("page", "row_in_page", "appl_id", "project_num", "core_project_num",
                        "fiscal_year", "award_amount")


def search_csv_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the records as CSV with nested fields as JSON text and read the
    file back as strings."""
    out_dir = out_dir or work_dir(spark, "search-csv")
    records = _records(spark, base_dir)
    write_search_csv(records, out_dir)
    back = read_search_csv(spark, out_dir, records.columns)
    return back.select(F.col("appl_id").cast("bigint").alias("appl_id"),
                       F.col("organization").alias("organization_json"),
                       F.col("principal_investigators").alias("principal_investigators_json"))
