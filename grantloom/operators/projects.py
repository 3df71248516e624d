"""Project and abstract tables: null filtering, the annotation input, lookups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.functions.nulls import is_usable, null_if_token
from grantloom.functions.text import MIN_ANNOTATABLE_CHARS, annotatable, is_blank

# The 19 project attribute columns declared for graph nodes, in declared order.
DECLARED_PROJECT_COLUMNS = (
    "activity", "administering_ic", "award_notice_date", "budget_end", "budget_start",
    "core_project_num", "direct_cost_amt", "fy", "org_city", "org_country", "org_dept",
    "org_district", "org_name", "pi_ids", "pi_names", "project_end", "project_start",
    "project_title", "total_cost",
)


def grant_key(core: Column | str, application_id: str) -> Column:
    """What identifies an application's grant: its core project number, or itself where it has none."""
    core = F.col(core) if isinstance(core, str) else core
    return F.struct(core.alias("core"), F.when(core.isNull(), F.col(application_id)).alias("application_id"))


def drop_null_titles(projects: DataFrame) -> DataFrame:
    """Projects whose title is present and not a null token (blank titles stay)."""
    return projects.where(is_usable("project_title"))


def drop_null_abstracts(abstracts: DataFrame) -> DataFrame:
    """Abstract rows whose text is present and not a null token; repeats stay."""
    return abstracts.where(is_usable("abstract_text"))


def annotatable_abstracts(abstracts: DataFrame) -> DataFrame:
    """Every abstract row with ``ok``: whether it passes the annotation gate."""
    return abstracts.select("line_no", "application_id", annotatable("abstract_text").alias("ok"))


def abstract_gate_report(abstracts: DataFrame, projects: DataFrame, keep_columns: bool = False) -> DataFrame:
    """Why each abstract row will or will not be annotated.

    ``reason`` is the first of orphan, untitled, null, blank, short, else ok.
    With ``keep_columns`` every abstract column is kept beside the reason.
    The project side is reduced to one flag per application before the join,
    so only two narrow columns are shuffled from it.
    """
    titled = (projects.select("application_id", is_usable("project_title").alias("titled"))
              .groupBy("application_id").agg(F.max("titled").alias("titled")))
    text = F.col("abstract_text")
    reason = (F.when(F.col("titled").isNull(), "orphan")
              .when(~F.col("titled"), "untitled")
              .when(~is_usable(text), "null")
              .when(is_blank(text), "blank")
              .when(F.length(text) < MIN_ANNOTATABLE_CHARS, "short")
              .otherwise("ok"))
    cols = abstracts.columns if keep_columns else ["line_no", "application_id"]
    return (abstracts.join(titled, "application_id", "left")
            .select(*cols, reason.alias("reason")))


def projects_with_abstracts(projects: DataFrame, abstracts: DataFrame) -> DataFrame:
    """Left join of titled projects to usable abstract rows on application_id.

    A project with k abstract rows appears k times (exact repeats too); one
    without appears once with NULL abstract fields; orphan abstracts vanish.
    """
    titled = drop_null_titles(projects).select("application_id", "project_title")
    texts = drop_null_abstracts(abstracts).select("application_id", "abstract_text", "line_no")
    return (titled.join(texts, "application_id", "left")
            .select("application_id", "project_title", "abstract_text", "line_no"))


def project_cores(projects: DataFrame) -> DataFrame:
    """The flat link lookup: (core_project_num, application_id) for every
    project with a usable core number, whatever its title or year."""
    return (projects.select(null_if_token("core_project_num").alias("core_project_num"),
                            "application_id")
            .where(F.col("core_project_num").isNotNull()))


def core_project_index(projects: DataFrame) -> DataFrame:
    """Applications of each core project: sorted ids, latest id and count."""
    return (project_cores(projects)
            .groupBy("core_project_num")
            .agg(F.sort_array(F.collect_list("application_id")).alias("application_ids"),
                 F.max("application_id").alias("latest_application_id"),
                 F.count(F.lit(1)).cast("int").alias("n_applications")))


def latest_application(projects: DataFrame) -> DataFrame:
    """(core_project_num, appl_id): the greatest application id per core."""
    return (project_cores(projects).groupBy("core_project_num")
            .agg(F.max("application_id").alias("appl_id")))


def duplicate_application_ids(projects: DataFrame) -> DataFrame:
    """Application ids on two or more project rows, with their row count."""
    return (projects.where(F.col("application_id").isNotNull())
            .groupBy("application_id").agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def project_attributes(projects: DataFrame) -> DataFrame:
    """application_id plus the 19 declared columns; absent ones are NULL and
    strings follow the null-token rule."""
    present = {f.name: f.dataType.simpleString() for f in projects.schema.fields}
    cols = [F.col("application_id")]
    for name in DECLARED_PROJECT_COLUMNS:
        if name not in present:
            cols.append(F.lit(None).cast("string").alias(name))
        elif present[name] == "string":
            cols.append(null_if_token(name).alias(name))
        else:
            cols.append(F.col(name))
    return projects.select(cols)


def union_years(frames: list[DataFrame]) -> DataFrame:
    """Concatenate yearly tables by column name; absent columns become NULL."""
    if not frames:
        raise ValueError("union_years needs at least one table")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
