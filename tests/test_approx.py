"""The approximate distinct publication count per organisation stays within
5% of the exact count on every row."""

from pyspark.sql import functions as F

from grantloom.functions.nulls import null_if_token
from grantloom.plans import links as plan
from grantloom.tables import Tables


def test_estimates_within_five_percent(spark, sf_mid):
    t = Tables(spark, sf_mid)
    est = {r.org_name: r.n_publications for r in plan.approx_publications_by_org(spark, sf_mid).collect()}
    projects = t.grant_projects.select(null_if_token("core_project_num").alias("core"),
                                       null_if_token("org_name").alias("org_name"))
    exact = (t.publication_links.select(F.col("project_number").alias("core"), "pmid")
             .join(projects.where(F.col("core").isNotNull() & F.col("org_name").isNotNull()), "core")
             .groupBy("org_name").agg(F.countDistinct("pmid").alias("n")).collect())
    truth = {r.org_name: r.n for r in exact}
    assert set(est) == set(truth)
    for org, n in truth.items():
        assert abs(est[org] - n) <= 0.05 * n, (org, est[org], n)


def test_small_organisations_are_counted_within_five_percent(spark):
    """Made-up organisations with 15 publications each: one publication too few would be 7 % off."""
    projects = spark.range(2000).selectExpr("id AS application_id", "concat('C', id) AS core_project_num",
                                            "concat('ORG ', id) AS org_name")
    links = spark.range(30000).selectExpr("id AS pmid", "concat('C', id % 2000) AS project_number")
    from grantloom.operators.links import approx_publications_by_org

    estimates = approx_publications_by_org(links, projects)
    assert estimates.count() == 2000 and estimates.where("abs(n_publications - 15) > 0.75").isEmpty()
