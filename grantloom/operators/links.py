"""Links from patents, trials and publications to project applications.

Every link names a *core* project number, which many applications share, so
each link fans out to every application of that core.  The joins run on two
narrow columns (core number and key) and the identifier strings are built
after the join.  One centre grant can hold a large share of all links, and each
of them fans out, so few bytes make very many edges: the links of such a core
number are dealt over several tasks, each with the core's applications.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.functions.ids import EDGE_TYPES, NODE_LABELS, NODE_PREFIXES, node_id
from grantloom.functions.nulls import null_if_token
from grantloom.functions.text import flatten_newlines
from grantloom.operators.projects import project_cores

EDGE_COLUMNS = ("src", "dst", "type")

# Link rows of one core number that one task joins to its applications, about.
CORE_SLICE = 20_000


def latest_epoch(snapshots: DataFrame) -> int | None:
    """The greatest snapshot epoch (one scalar brought to the driver)."""
    return snapshots.agg(F.max("snapshot_epoch")).first()[0]


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Rows of the snapshot with the greatest epoch.

    The epoch is resolved first so that the filter reaches the scan as a
    literal (row-group and partition pruning) instead of a join.
    """
    epoch = latest_epoch(snapshots)
    if epoch is None:
        return snapshots.limit(0)
    return snapshots.where(F.col("snapshot_epoch") == F.lit(epoch))


def patent_links(latest_patents: DataFrame) -> DataFrame:
    """(core, patent_id) for rows of the latest patent snapshot."""
    return latest_patents.select(null_if_token("project_id").alias("core"), "patent_id")


def trial_links(latest_trials: DataFrame) -> DataFrame:
    """(core, trial_id) for rows of the latest trial snapshot."""
    return latest_trials.select(null_if_token("core_project_number").alias("core"), "trial_id")


def publication_links(links: DataFrame) -> DataFrame:
    """(core, pmid) for every publication link row."""
    return links.select(null_if_token("project_number").alias("core"), "pmid")


def fan_out(links: DataFrame, projects: DataFrame) -> DataFrame:
    """Join link rows to every application of their core number.

    ``links`` carries a ``core`` column; the result adds ``application_id``.
    NULL and unknown cores give no row; repeated link rows repeat.
    """
    lookup = project_cores(projects).withColumnRenamed("core_project_num", "core")
    links = links.where(F.col("core").isNotNull())
    return links.join(lookup, "core", "inner") if links.isStreaming else join_cores(links, lookup)


def join_cores(links: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join on ``core``, with the links of a very frequent core dealt over several tasks."""
    dealt, copies = deal_cores(links, lookup, links)
    return dealt.join(copies, ["core", "slice"]).drop("slice")


def deal_cores(links: DataFrame, lookup: DataFrame, counted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add ``slice`` to both tables: equal links have the same one, and ``lookup`` has its rows in each slice of their core.

    ``counted`` has the cores of ``links`` as often as they occur, from as few steps as possible.
    """
    # At most one row per CORE_SLICE links.
    frequent = F.broadcast(counted.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CORE_SLICE)
                           .select("core", F.ceil(F.col("n") / CORE_SLICE).cast("int").alias("slices")))
    dealt = (links.join(frequent, "core", "left")
             .withColumn("slice", F.coalesce(F.pmod(F.xxhash64(*links.columns), "slices"), F.lit(0)).cast("int")).drop("slices"))
    copies = (lookup.join(frequent, "core", "left")
              .withColumn("slice", F.explode_outer(F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1))).drop("slices"))
    return dealt, copies


def _edges(joined: DataFrame, kind: str, key: str) -> DataFrame:
    return joined.select(node_id("project", "application_id").alias("src"),
                         node_id(kind, key).alias("dst"),
                         F.lit(EDGE_TYPES[kind]).alias("type"))


def patent_edges(patents: DataFrame, projects: DataFrame) -> DataFrame:
    return _edges(fan_out(patent_links(latest_snapshot(patents)), projects), "patent", "patent_id")


def clinical_trial_edges(trials: DataFrame, projects: DataFrame) -> DataFrame:
    return _edges(fan_out(trial_links(latest_snapshot(trials)), projects), "trial", "trial_id")


def publication_edges(links: DataFrame, projects: DataFrame) -> DataFrame:
    return _edges(fan_out(publication_links(links), projects), "publication", "pmid")


def all_links(latest_patents: DataFrame, latest_trials: DataFrame, links: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every link row as (kind, core, key string) and the columns ``keep``: one
    narrow table that is joined to the projects once instead of three times.
    Takes the rows of the latest patent and trial snapshots."""
    def rows(table: DataFrame, kind: str, core: str, key: str) -> DataFrame:
        return table.select(F.lit(kind).alias("kind"), null_if_token(core).alias("core"),
                            F.col(key).cast("string").alias("key"), *keep)
    return (rows(latest_patents, "patent", "project_id", "patent_id")
            .unionByName(rows(latest_trials, "trial", "core_project_number", "trial_id"))
            .unionByName(rows(links, "publication", "project_number", "pmid")))


def link_edges(patents: DataFrame, trials: DataFrame, links: DataFrame, projects: DataFrame,
               latest: bool = False) -> DataFrame:
    """Patent, trial and publication edges as one dataset, from one join.
    ``latest=True`` means the patent and trial frames are already the rows
    of their latest snapshots."""
    if not latest:
        patents, trials = latest_snapshot(patents), latest_snapshot(trials)
    return joined_link_edges(fan_out(all_links(patents, trials, links), projects))


def joined_link_edges(joined: DataFrame, *keep: str) -> DataFrame:
    """Edges of link rows of any kind, ``(kind, key, application_id)``, and the columns ``keep``."""
    prefix = (F.when(F.col("kind") == "patent", F.lit("google.patent:US"))
              .when(F.col("kind") == "trial", F.lit("clinicaltrials:"))
              .otherwise(F.lit("pubmed:")))
    etype = (F.when(F.col("kind") == "patent", F.lit(EDGE_TYPES["patent"]))
             .when(F.col("kind") == "trial", F.lit(EDGE_TYPES["trial"]))
             .otherwise(F.lit(EDGE_TYPES["publication"])))
    return joined.select(node_id("project", "application_id").alias("src"),
                         F.concat(prefix, F.col("key")).alias("dst"), etype.alias("type"), *keep)


def flagged_link_edges(links: DataFrame, projects: DataFrame, nodes: DataFrame) -> DataFrame:
    """The edges of link rows ``(kind, core, key)`` with ``kept``: both ends are ids of ``nodes``."""
    return described_link_edges(links, projects, nodes.select("id", F.lit("").alias("label"))).select(*EDGE_COLUMNS, "kept")


def described_link_edges(links: DataFrame, projects: DataFrame, nodes: DataFrame, renamed: DataFrame | None = None) -> DataFrame:
    """The edges of link rows ``(kind, core, key)`` as ``operators.graph.describe_edges`` gives them.

    Ends are looked up, and equal rows numbered, once per link row and once per application,
    before the links fan out.  Application ids are unique, so equal edges come from equal links.

    Where ``nodes`` were made from the same ``links``, every target is a node of its own kind but
    for the few that another table names first.  Given as ``renamed``, these spare a search of all nodes.
    """
    nodes, links = nodes.where("id is not null"), links.where("core is not null")
    targets = joined_link_edges(links.withColumn("application_id", F.lit(None).cast("bigint")), "core").drop("src")
    labels = (nodes if renamed is None else F.broadcast(renamed)).select(F.col("id").alias("dst"), F.col("label").alias("dst_label"))
    targets = targets.join(labels, "dst", "left")
    if renamed is not None:
        own = F.create_map(*[F.lit(x) for kind in ("patent", "trial", "publication") for x in (EDGE_TYPES[kind], NODE_LABELS[kind])])
        targets = targets.withColumn("dst_label", F.when(F.col("dst").isNotNull(), F.coalesce("dst_label", own[F.col("type")])))
    sources = (project_cores(projects).select(F.col("core_project_num").alias("core"), node_id("project", "application_id").alias("src"))
               .join(nodes.where(F.col("id").startswith(NODE_PREFIXES["project"]))
                     .select(F.col("id").alias("src"), F.col("label").alias("src_label")), "src", "left"))
    dealt, copies = deal_cores(targets, sources, links)
    # One shuffle serves the count and the join.  Few bytes make very many edges, so its tasks are not merged by size.
    tasks = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = (dealt.repartition(tasks, "core", "slice").groupBy(*dealt.columns).agg(F.count(F.lit(1)).alias("n"))
                .select(*dealt.columns, copy_numbers("n")))
    return numbered.join(copies, ["core", "slice"]).select(
        *EDGE_COLUMNS, F.expr("src_label is not null and dst_label is not null").alias("kept"), "src_label", "dst_label", "copy")


def copy_numbers(n: str) -> Column:
    """One row for each of ``n`` equal ones, numbered from 0 as ``copy``."""
    return F.explode_outer(F.sequence(F.lit(0), F.col(n).cast("int") - 1)).alias("copy")


def union_edges(*edge_tables: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), [e.select(*EDGE_COLUMNS) for e in edge_tables])


def link_fanout_by_core(patents: DataFrame, trials: DataFrame, links: DataFrame,
                        projects: DataFrame) -> DataFrame:
    """Per core number of the projects: applications, link rows, and their
    product, the number of edges the core produces.

    Both sides are aggregated to one row per core before they meet, so the
    shuffle carries counts, not link rows.
    """
    apps = (project_cores(projects).groupBy("core_project_num")
            .agg(F.count(F.lit(1)).alias("n_applications")))
    n_links = (all_links(latest_snapshot(patents), latest_snapshot(trials), links).where(F.col("core").isNotNull())
               .groupBy(F.col("core").alias("core_project_num"))
               .agg(F.count(F.lit(1)).alias("n_links")))
    return (apps.join(n_links, "core_project_num", "left")
            .select("core_project_num", "n_applications",
                    F.coalesce("n_links", F.lit(0)).alias("n_links"))
            .withColumn("n_edges", F.col("n_applications") * F.col("n_links")))


def dangling_link_report(patents: DataFrame, trials: DataFrame, links: DataFrame,
                         projects: DataFrame) -> DataFrame:
    """Link rows whose usable core number matches no application, counted per
    kind and number.  Links are counted per (kind, core) map-side first."""
    counts = (all_links(latest_snapshot(patents), latest_snapshot(trials), links).where(F.col("core").isNotNull())
              .groupBy("kind", F.col("core").alias("core_number"))
              .agg(F.count(F.lit(1)).alias("n_rows")))
    known = project_cores(projects).select(F.col("core_project_num").alias("core_number")).distinct()
    return counts.join(known, "core_number", "left_anti").select("kind", "core_number", "n_rows")


def patent_nodes(patents: DataFrame, latest: bool = False) -> DataFrame:
    """Export patent nodes: one row per distinct (id, flattened title) of the
    latest snapshot, linked or not."""
    return ((patents if latest else latest_snapshot(patents))
            .select(node_id("patent", "patent_id").alias("id"),
                    F.lit(NODE_LABELS["patent"]).alias("label"),
                    flatten_newlines("patent_title").alias("name"))
            .distinct())


def clinical_trial_nodes(trials: DataFrame, latest: bool = False) -> DataFrame:
    """Export trial nodes: one row per distinct (id, study) of the latest snapshot."""
    return ((trials if latest else latest_snapshot(trials))
            .select(node_id("trial", "trial_id").alias("id"),
                    F.lit(NODE_LABELS["trial"]).alias("label"), F.col("study"))
            .distinct())


def publication_nodes(links: DataFrame) -> DataFrame:
    """Export publication nodes: one row per link row, not deduplicated."""
    return links.select(node_id("publication", "pmid").alias("id"),
                        F.lit(NODE_LABELS["publication"]).alias("label"))


def org_patent_leaderboard(patents: DataFrame, projects: DataFrame, top: int = 25) -> DataFrame:
    """Organisations whose titled grants link to the most distinct patents.

    Projects are reduced to distinct (core, org) pairs of titled applications
    before the fan-out join, and (org, patent) pairs are deduplicated with a
    map-side partial aggregate, so the join never multiplies by the number of
    applications per organisation.  The final top-k keeps ``top`` rows per
    partition (TakeOrderedAndProject); only those are ranked.
    """
    from pyspark.sql import Window

    from grantloom.functions.nulls import is_usable

    orgs = (projects.where(is_usable("project_title"))
            .select(null_if_token("core_project_num").alias("core"),
                    null_if_token("org_name").alias("org_name"))
            .where(F.col("core").isNotNull() & F.col("org_name").isNotNull())
            .distinct())
    pairs = (patent_links(latest_snapshot(patents)).where(F.col("core").isNotNull())
             .join(orgs, "core", "inner")
             .select("org_name", "patent_id").distinct())
    counts = pairs.groupBy("org_name").agg(F.count(F.lit(1)).alias("n_patents"))
    best = counts.orderBy(F.col("n_patents").desc(), F.col("org_name").asc()).limit(top)
    order = Window.orderBy(F.col("n_patents").desc(), F.col("org_name").asc())
    return best.select(F.row_number().over(order).cast("int").alias("rank"), "org_name", "n_patents")


def approx_publications_by_org(links: DataFrame, projects: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Approximate distinct publications per organisation (HyperLogLog).

    Sketches are built map-side and merged per organisation, so no set of
    publication ids is ever gathered for one organisation.  A sketch
    counts few publications exactly, and with the default size its standard
    error is below 1%.
    """
    orgs = (projects.select(null_if_token("core_project_num").alias("core"), null_if_token("org_name").alias("org_name"))
            .where("core is not null and org_name is not null").distinct())
    return (publication_links(links).where(F.col("core").isNotNull())
            .join(orgs, "core", "inner")
            .groupBy("org_name")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("pmid", log2_buckets)).cast("double").alias("n_publications")))
