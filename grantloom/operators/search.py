"""Search over saved project records: criteria, field selection, paging.

Searches run as one conjunctive ``where`` over the records so that Catalyst
can push the scalar criteria into the scan; paging uses a bounded top-k and
numbers only the rows it keeps.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantloom.session import work_dir


def _order(cols: list[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in cols]


def sorted_page(df: DataFrame, order: list[str | Column], offset: int = 0, limit: int = 10) -> DataFrame:
    """Rows ``offset`` .. ``offset + limit - 1`` of a total ascending order,
    with their ``position``.  Only ``offset + limit`` rows per partition are
    kept by the top-k, and only those are numbered."""
    ordered = _order(order)
    top = df.orderBy(*ordered).limit(offset + limit)
    numbered = top.withColumn("position", (F.row_number().over(Window.orderBy(*ordered)) - 1).cast("int"))
    return numbered.where(F.col("position") >= offset)


# Up to this many leading rows are found by a top-k; deeper pages count rows by range.
TOP_ROWS = 100_000


def any_page(df: DataFrame, order: list[str | Column], offset: int = 0, limit: int = 10) -> DataFrame:
    """``sorted_page`` for any offset.

    For a deep page the rows are dealt into ordered ranges and counted there.  The counts, one
    number a range, tell which ranges hold the page, and only these are sorted, each by itself.
    """
    if offset + limit <= TOP_ROWS:
        return sorted_page(df, order, offset, limit)
    spark, ordered = df.sparkSession, _order(order)
    path = work_dir(spark, "ordered-ranges")
    df.repartitionByRange(*ordered).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    before, starts = 0, []
    for number, n_rows in sorted(map(tuple, rows.groupBy("_range").count().collect())):
        if before < offset + limit and before + n_rows > offset:
            starts.append((number, before))
        before += n_rows
    first = F.broadcast(spark.createDataFrame(starts, "_range int, _before bigint"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*ordered)) - 1
    return (rows.join(first, "_range").withColumn("position", (place + F.col("_before")).cast("int"))
            .where((F.col("position") >= offset) & (F.col("position") < offset + limit)).drop("_range", "_before"))


def paged_extract(df: DataFrame, order: list[str | Column], page_size: int = 500, pages: int = 20) -> DataFrame:
    """The first ``page_size * pages`` rows in order, with ``page`` (from 1)
    and ``row_in_page`` (from 0)."""
    numbered = sorted_page(df, order, 0, page_size * pages)
    return (numbered.withColumn("page", (F.floor(F.col("position") / page_size) + 1).cast("int"))
            .withColumn("row_in_page", (F.col("position") % page_size).cast("int")))


# Nested schema of one project-search record (snake-case API fields).
PROJECT_RECORD_SCHEMA = (
    "struct<appl_id:bigint,fiscal_year:int,project_num:string,core_project_num:string,"
    "project_serial_num:string,project_num_split:struct<appl_type_code:string,activity_code:string,"
    "ic_code:string,serial_num:string,support_year:string,suffix_code:string>,activity_code:string,"
    "award_type:string,agency_ic_admin:struct<code:string,abbreviation:string,name:string>,"
    "agency_ic_fundings:array<struct<code:string,abbreviation:string,name:string,total_cost:double>>,"
    "organization:struct<org_name:string,org_city:string,org_state:string,org_country:string,"
    "org_zipcode:string,dept_type:string,org_ipf_code:string>,organization_type:struct<name:string,"
    "code:string,is_other:boolean>,cong_dist:string,principal_investigators:array<struct<"
    "profile_id:bigint,first_name:string,middle_name:string,last_name:string,full_name:string,"
    "is_contact_pi:boolean,title:string>>,program_officers:array<struct<first_name:string,"
    "last_name:string,full_name:string>>,spending_categories:array<int>,spending_categories_desc:string,"
    "covid_response:array<string>,award_amount:bigint,direct_cost_amt:bigint,indirect_cost_amt:bigint,"
    "award_notice_date:timestamp,project_start_date:timestamp,project_end_date:timestamp,"
    "budget_start:timestamp,budget_end:timestamp,date_added:timestamp,is_active:boolean,is_new:boolean,"
    "subproject_id:string,opportunity_number:string,funding_mechanism:string,cfda_code:string,"
    "project_title:string,phr_text:string,pref_terms:string,agency_code:string,"
    "full_study_section:struct<srg_code:string,srg_flex:string,sra_designator_code:string,"
    "sra_flex_code:string,group_code:string,name:string>>"
)

# The 35 fields the bulk project extract asks for, as snake-case record fields.
EXTRACT_FIELDS = (
    "appl_id", "activity_code", "agency_ic_admin", "award_type", "award_notice_date", "budget_start",
    "budget_end", "cfda_code", "core_project_num", "organization_type", "opportunity_number",
    "project_num", "agency_ic_fundings", "funding_mechanism", "fiscal_year", "spending_categories_desc",
    "organization", "phr_text", "project_start_date", "project_end_date", "pref_terms", "project_title",
    "project_serial_num", "full_study_section", "subproject_id", "project_num_split", "direct_cost_amt",
    "indirect_cost_amt", "award_amount", "is_active", "is_new", "abstract_text", "agency_code",
    "project_detail_url", "date_added",
)

# List criteria tested by exact membership: criterion -> record field.
LIST_CRITERIA = {
    "fiscal_years": "fiscal_year", "org_cities": "organization.org_city",
    "org_states": "organization.org_state", "project_nums": "project_num",
    "funding_mechanism": "funding_mechanism", "org_countries": "organization.org_country",
    "appl_ids": "appl_id", "activity_codes": "activity_code", "award_types": "award_type",
    "dept_types": "organization.dept_type", "cong_dists": "cong_dist",
    "opportunity_numbers": "opportunity_number", "organization_type": "organization_type.name",
}
# Range criteria (inclusive, either end may be None): criterion -> record field.
DATE_RANGES = {"project_start_date": "project_start_date", "project_end_date": "project_end_date",
               "award_notice_date": "award_notice_date", "date_added": "date_added"}
FLAG_CRITERIA = ("include_active_projects", "exclude_subprojects", "sub_project_only", "multi_pi_only",
                 "newly_added_projects_only")
KNOWN_CRITERIA = (set(LIST_CRITERIA) | set(DATE_RANGES) | set(FLAG_CRITERIA) | {
    "pi_names", "po_names", "org_names", "org_names_exact_match", "pi_profile_ids",
    "spending_categories", "covid_response", "project_num_split", "award_amount_range", "agencies",
    "is_agency_admin", "is_agency_funding", "use_relevance"})


def _contains_any(value: Column, fragments: list[str]) -> Column:
    # Upper case first, so that letters such as the sharp s fold as in casefold().
    low = F.lower(F.upper(value))
    return reduce(lambda a, b: a | b, [low.contains(f.casefold()) for f in fragments])


def _person_matches(people: str, fragments: list[str]) -> Column:
    return F.exists(F.col(people), lambda p: _contains_any(p["full_name"], fragments))


def _between(col: Column, low, high) -> Column:
    cond = col.isNotNull()
    if low is not None:
        cond = cond & (col >= F.lit(low))
    if high is not None:
        cond = cond & (col <= F.lit(high))
    return cond


def _utc_day(day: str | date) -> datetime:
    """Midnight UTC of a day given as a date or as ``YYYY-MM-DD``."""
    return datetime.combine(date.fromisoformat(str(day)[:10]), time(), timezone.utc)


def agency_condition(agencies: list[str], is_admin: bool = False, is_funding: bool = False) -> Column:
    """Agencies as administering IC (default), funding IC, or either."""
    admin = F.col("agency_ic_admin.code").isin(*agencies)
    funding = F.exists(F.col("agency_ic_fundings"), lambda f: f["code"].isin(*agencies))
    if is_funding and not is_admin:
        return funding
    if is_funding and is_admin:
        return admin | funding
    return admin


def criterion_conditions(criteria: dict) -> dict[str, Column]:
    """One boolean column per given criterion.

    Rules: values within a list are alternatives, an empty list is no
    constraint, ranges are inclusive with open ends allowed, a NULL field
    never matches, and an unknown criterion is an error.
    """
    unknown = set(criteria) - KNOWN_CRITERIA
    if unknown:
        raise ValueError(f"unknown search criteria: {sorted(unknown)}")
    out: dict[str, Column] = {}
    for name, field in LIST_CRITERIA.items():
        if criteria.get(name):
            out[name] = F.col(field).isin(*criteria[name])
    if criteria.get("pi_names"):
        out["pi_names"] = _person_matches("principal_investigators", criteria["pi_names"])
    if criteria.get("po_names"):
        out["po_names"] = _person_matches("program_officers", criteria["po_names"])
    if criteria.get("org_names"):
        out["org_names"] = _contains_any(F.col("organization.org_name"), criteria["org_names"])
    if criteria.get("org_names_exact_match"):
        wanted = [v.lower() for v in criteria["org_names_exact_match"]]
        out["org_names_exact_match"] = F.lower(F.col("organization.org_name")).isin(*wanted)
    if criteria.get("pi_profile_ids"):
        ids = F.array(*[F.lit(int(v)) for v in criteria["pi_profile_ids"]])
        out["pi_profile_ids"] = F.arrays_overlap(
            F.transform("principal_investigators", lambda p: p["profile_id"]), ids)
    if criteria.get("spending_categories"):
        cats = F.array(*[F.lit(int(v)) for v in criteria["spending_categories"]])
        out["spending_categories"] = F.arrays_overlap(F.col("spending_categories"), cats)
    if criteria.get("covid_response"):
        vals = F.array(*[F.lit(str(v)) for v in criteria["covid_response"]])
        out["covid_response"] = F.arrays_overlap(F.col("covid_response"), vals)
    if criteria.get("project_num_split"):
        parts = [F.col(f"project_num_split.{k}") == F.lit(v)
                 for k, v in criteria["project_num_split"].items() if v is not None]
        if parts:
            out["project_num_split"] = reduce(lambda a, b: a & b, parts)
    for name, field in DATE_RANGES.items():
        if criteria.get(name):
            low, high = criteria[name]
            # Whole days in UTC, whatever the session's time zone.
            after = None if high is None else _utc_day(high) + timedelta(days=1)
            until = F.lit(True) if after is None else F.col(field) < F.lit(after)
            out[name] = _between(F.col(field), None if low is None else _utc_day(low), None) & until
    if criteria.get("award_amount_range"):
        low, high = criteria["award_amount_range"]
        out["award_amount_range"] = _between(F.col("award_amount"), low, high)
    if criteria.get("agencies"):
        out["agencies"] = agency_condition(criteria["agencies"], criteria.get("is_agency_admin", False),
                                           criteria.get("is_agency_funding", False))
    if criteria.get("include_active_projects") is False:
        out["include_active_projects"] = F.col("is_active") == F.lit(False)
    if criteria.get("exclude_subprojects"):
        out["exclude_subprojects"] = F.col("subproject_id").isNull()
    if criteria.get("sub_project_only"):
        out["sub_project_only"] = F.col("subproject_id").isNotNull()
    if criteria.get("multi_pi_only"):
        out["multi_pi_only"] = F.size(F.col("principal_investigators")) > 1
    if criteria.get("newly_added_projects_only"):
        out["newly_added_projects_only"] = F.col("is_new") == F.lit(True)
    return out


def search_condition(criteria: dict) -> Column:
    conds = list(criterion_conditions(criteria).values())
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def distinct_records(records: DataFrame, columns: list[str | Column]) -> DataFrame:
    """Project records to ``columns`` and collapse served-twice copies.  The
    columns include ``appl_id``, and copies of one appl_id are identical, so
    whole-row distinct of the projection is one row per record."""
    return records.select(*columns).distinct()


def search_projects(records: DataFrame, columns: list[str | Column], **criteria) -> DataFrame:
    """Records matching every criterion, projected to ``columns``.  The filter
    runs before the copies are collapsed, so only matches are shuffled."""
    return distinct_records(records.where(search_condition(criteria)), columns)


def relevant_records(records: DataFrame, criteria: dict) -> DataFrame:
    """Records matching at least one criterion, and how many they match, as ``relevance``."""
    conds = list(criterion_conditions(criteria).values())
    if not conds:
        raise ValueError("relevance search needs at least one criterion")
    score = reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(False)).cast("int") for c in conds])
    return records.select("*", score.alias("relevance")).where(F.col("relevance") > 0)


def relevance_search(records: DataFrame, columns: list[str | Column], **criteria) -> DataFrame:
    """All records matching at least one criterion, closest first:
    ``relevance`` is the number of criteria matched; ties by appl_id.  For one
    page of them, pass the result to ``limit`` or ``sorted_page``."""
    scored = distinct_records(relevant_records(records, criteria), [*columns, "relevance"])
    return scored.orderBy(F.col("relevance").desc(), F.col("appl_id").asc())


def search_request(records: DataFrame, criteria: dict, include_fields: list[str] | None = None,
                   exclude_fields: list[str] | None = None, sort_field: str | None = None, offset: int = 0,
                   limit: int = 500, use_relevance: bool = False) -> DataFrame:
    """One page of the records that match a request, with each record's ``position`` among all matches.

    Every criterion of ``criterion_conditions`` can be given.  A record must match all of them,
    and records are sorted by ``sort_field``, nulls last.  With ``use_relevance`` it must match
    one at least, and those that match most come first.  Ties are sorted by ``appl_id``, then
    ``project_num``.  Records served twice count once.
    """
    fields = select_fields(records.limit(0), include_fields, exclude_fields).columns
    order = [*([sort_field] if sort_field else []), "appl_id", "project_num"]
    if criteria.get("use_relevance", use_relevance):
        found = relevant_records(records, {k: v for k, v in criteria.items() if k != "use_relevance"})
        order = [F.desc("relevance"), *order]
    else:
        found = records.where(search_condition(criteria)).withColumn("relevance", F.lit(None).cast("int"))
    keys = [name for name in dict.fromkeys([sort_field, "appl_id", "project_num"]) if name]
    # Keys have names of their own, since a field may be excluded from the answer and still sort it.
    rows = found.select(F.struct(*keys).alias("_key"), "relevance", F.struct(*fields).alias("_record")).distinct()
    ordered = [F.col(f"_key.{c}").asc_nulls_last() if isinstance(c, str) else c for c in order]
    return any_page(rows, ordered, offset, limit).select("position", "_record.*")


def select_fields(records: DataFrame, include: list[str] | None = None,
                  exclude: list[str] | None = None, fill_missing: bool = False) -> DataFrame:
    """Included fields (all when empty) minus excluded ones, in include order.
    With ``fill_missing`` a requested field the records lack is NULL."""
    names = list(include) if include else list(records.columns)
    drop = set(exclude or [])
    cols = []
    for n in names:
        if n in drop:
            continue
        if n in records.columns:
            cols.append(F.col(n))
        elif fill_missing:
            cols.append(F.lit(None).cast("string").alias(n))
        else:
            raise ValueError(f"unknown field: {n}")
    return records.select(cols)
