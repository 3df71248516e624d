"""Publications, patents and trials counted per core project, investigator and organisation.

Links are reduced to distinct (core number, output) pairs before they meet
anything else, so repeated link rows cost one row, and each question joins on the
core number only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.functions.nulls import null_if_token
from grantloom.operators.links import all_links, latest_snapshot, publication_links

KINDS = {"publication": "n_publications", "patent": "n_patents", "trial": "n_trials"}


def core_outputs(patents: DataFrame, trials: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct ``(core, kind, key)`` of all links; patents and trials from their latest snapshot."""
    return (all_links(latest_snapshot(patents), latest_snapshot(trials), links)
            .where("core is not null and key is not null").distinct())


def _count_kinds(outputs: DataFrame, key_col: str) -> DataFrame:
    """Distinct outputs of each kind per ``key_col``, one column per kind."""
    counts = [F.count(F.when(F.col("kind") == kind, 1)).alias(name) for kind, name in KINDS.items()]
    return outputs.select(key_col, "kind", "key").distinct().groupBy(key_col).agg(*counts)


def _with_counts(rows: DataFrame, counts: DataFrame, key_col: str) -> DataFrame:
    """``rows`` with the counts of their key, 0 where it has no outputs."""
    kept = [F.col(name) for name in rows.columns]
    return (rows.join(counts, key_col, "left")
            .select(*kept, *(F.coalesce(name, F.lit(0)).alias(name) for name in KINDS.values())))


def core_project_outputs_by_year(projects: DataFrame, outputs: DataFrame) -> DataFrame:
    """Outputs of each core project, repeated for every fiscal year it has applications in."""
    years = (projects.select(null_if_token("core_project_num").alias("core_project_num"), F.col("fy").alias("fiscal_year"))
             .where("core_project_num is not null").groupBy("core_project_num", "fiscal_year")
             .agg(F.count(F.lit(1)).alias("n_applications")))
    return _with_counts(years, _count_kinds(outputs.withColumnRenamed("core", "core_project_num"), "core_project_num"),
                        "core_project_num")


def _entry(listed: Column) -> Column:
    return F.trim(F.replace(listed, F.lit("(contact)"), F.lit("")))


def investigators(projects: DataFrame) -> DataFrame:
    """One row per application and investigator listed on it."""
    names = F.split(null_if_token("pi_names"), ";")
    return (projects.where(null_if_token("pi_ids").isNotNull())
            .select("application_id", null_if_token("core_project_num").alias("core"), "fy", "total_cost",
                    names.alias("names"), F.posexplode(F.split("pi_ids", ";")).alias("place", "listed"))
            .select("application_id", "core", "fy", "total_cost", _entry(F.col("listed")).alias("pi_id"),
                    _entry(F.get("names", F.col("place"))).alias("name"))
            .where("pi_id <> ''")
            .groupBy("application_id", "core", "fy", "total_cost", "pi_id").agg(F.min("name").alias("name")))


def _outputs_led_to(grants: DataFrame, outputs: DataFrame) -> DataFrame:
    """Distinct outputs of each kind per investigator, from distinct ``(pi_id, core)`` and ``(core, kind, key)``.

    The outputs of an investigator's grants are added up, and those that several of the grants share
    are taken off again.  Only these meet the investigators one by one, and only those with several grants.
    """
    def per_investigator(counted: DataFrame, of: dict[str, Column]) -> DataFrame:
        return counted.groupBy("pi_id").agg(*[F.sum(n).alias(name) for name, n in of.items()])

    per_core = outputs.groupBy("core").agg(*[F.count(F.when(F.col("kind") == kind, 1)).alias(name) for kind, name in KINDS.items()])
    every = per_investigator(grants.join(per_core, "core"), {name: F.col(name) for name in KINDS.values()})
    shared = outputs.groupBy("kind", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    several = grants.groupBy("pi_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    again = (outputs.join(shared, ["kind", "key"], "left_semi").join(grants.join(several, "pi_id", "left_semi"), "core")
             .groupBy("pi_id", "kind", "key").agg((F.count(F.lit(1)) - 1).alias("n")).where("n > 0"))
    again = per_investigator(again, {f"again_{name}": F.when(F.col("kind") == kind, F.col("n")) for kind, name in KINDS.items()})
    return every.join(again, "pi_id", "left").select(
        "pi_id", *[(F.col(name) - F.coalesce(f"again_{name}", F.lit(0))).alias(name) for name in KINDS.values()])


def investigator_portfolios(projects: DataFrame, outputs: DataFrame) -> DataFrame:
    """Grants, years, money and outputs of every investigator."""
    listed = investigators(projects)
    sums = listed.groupBy("pi_id").agg(
        F.min("name").alias("name"), F.count(F.lit(1)).alias("n_applications"),
        F.countDistinct("core").alias("n_core_projects"), F.min("fy").alias("first_fy"), F.max("fy").alias("last_fy"),
        F.sum("total_cost").alias("total_cost"))
    grants = listed.select("pi_id", "core").where("core is not null").distinct()
    return _with_counts(sums, _outputs_led_to(grants, outputs), "pi_id")


def org_collaborations(projects: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs of organisations whose grants share publications, and how many."""
    orgs = (projects.select(null_if_token("core_project_num").alias("core"), null_if_token("org_name").alias("org"))
            .where("core is not null and org is not null").distinct())
    published = (publication_links(links).where("core is not null").distinct().join(orgs, "core")
                 .select("pmid", "org").distinct())
    other = published.select("pmid", F.col("org").alias("org_b"))
    return (published.withColumnRenamed("org", "org_a").join(other, "pmid").where("org_a < org_b")
            .groupBy("org_a", "org_b").agg(F.count(F.lit(1)).alias("n_publications")))
