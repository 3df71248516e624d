"""Merge newly landed export years into the graph instead of rebuilding it.

The state folder holds what each applied year adds, and nothing is written twice:

* ``texts-<run>``: the terms found in every title and abstract of the years that one run
  applied.  A text is annotated once; later years read its terms, not the text.
* ``year-<year>-<digest>-<run>``: the year's changes to the graph, of three kinds.
  ``node``: its titled projects and publications (and, with the first year, the snapshots'
  patents and trials).  ``link``: its links to every application landed so far, and earlier
  links to its new applications.  ``record``: the terms of every application that it brings
  or gives an abstract; they replace those of earlier years.

A year reads from earlier ones only narrow columns that its own rows are joined with.  The
graph is the merge of all changes by key: nodes by id, terms by application.

A folder's name has a digest of all rows the year's graph depends on: the export rows up to
the year, and the snapshots and vocabulary.  Spark marks a finished folder, so a stopped run
resumes after the last year done, and applying a year again changes nothing.  Rows that land
late change the digests of their year and of all later ones, and these are applied again.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantloom.functions.ids import node_id
from grantloom.functions.nulls import is_usable, null_if_token
from grantloom.functions.text import flatten_newlines
from grantloom.operators import annotate as A
from grantloom.operators import entities as E
from grantloom.operators import graph as G
from grantloom.operators import links as L
from grantloom.plans.graph import check_unique_applications
from grantloom.session import work_dir
from grantloom.sources.runs import folders_with
from grantloom.tables import Tables

YEARLY_TABLES = ("grant_projects", "grant_abstracts", "publication_links")
SHARED_TABLES = ("patent_snapshots", "trial_snapshots", "vocab_terms", "stop_words", "curie_prefixes")

TERMS = "array<struct<token_start:int,curie:string,name:string>>"
TEXT_SCHEMA = f"export_year int, application_id bigint, field string, line_no bigint, n_rows bigint, terms {TERMS}"
# One row type for all kinds of changes, so that a year is one write.
CHANGE_SCHEMA = (f"kind string, id string, label string, properties map<string,string>, ord {G.ORDER_TYPE}, "
                 f"src string, dst string, type string, application_id bigint, title {TERMS}, "
                 f"abstracts array<struct<n_rows:bigint,terms:{TERMS}>>")


@dataclass(frozen=True)
class AppliedYear:
    year: int
    digest: str
    run: str
    changes: str
    texts: str


def applied_years(spark: SparkSession, state: str) -> list[AppliedYear]:
    """Every finished application of a year, by year."""
    names = folders_with(spark, f"{state}/year-*", "_SUCCESS")
    return sorted((AppliedYear(int(year), digest, run, f"{state}/year-{year}-{digest}-{run}", f"{state}/texts-{run}")
                   for year, digest, run in (name.split("-")[1:] for name in names)), key=lambda a: (a.year, a.run))


def year_digests(t: Tables) -> dict[int, str]:
    """For each export year a digest of all rows that its graph depends on."""

    def hashed(name: str) -> DataFrame:
        table = getattr(t, name)
        year = F.col("export_year").cast("int") if name in YEARLY_TABLES else F.lit(None).cast("int")
        # The hash skips nulls, so which columns are null is hashed as well.
        row = F.xxhash64(*table.columns, *(F.col(c).isNull() for c in table.columns))
        return table.select(F.lit(name).alias("name"), year.alias("year"), row.cast("decimal(20,0)").alias("row"))

    parts = (reduce(DataFrame.unionAll, map(hashed, YEARLY_TABLES + SHARED_TABLES))
             .groupBy("name", "year").agg(F.count("*").alias("n"), F.sum("row").alias("total")).collect())
    parts.sort(key=lambda r: (r.year is not None, r.year or 0, r.name))
    digest, by_year = hashlib.sha256(), {}
    for r in parts:
        digest.update(f"{r.name} {r.year} {r.n} {r.total}\n".encode())
        if r.year is not None:
            by_year[r.year] = digest.hexdigest()[:32]
    return by_year


def annotated_texts(t: Tables, years: list[int]) -> DataFrame:
    """Every usable title and abstract that landed in ``years``, how many equal rows it has, and
    the best candidate of each term in it."""
    landed = F.col("export_year").isin(years)
    projects, abstracts = t.grant_projects.where(landed), t.grant_abstracts.where(landed)
    keys = ["export_year", "application_id", "field", "line_no"]
    mentions = A.find_mentions(A.annotation_texts(projects, abstracts, keep=["export_year"]), keys, "text",
                               A.vocabulary_entries(t.vocab_terms, t.stop_words))
    best = A.ranked_candidates(t.vocab_terms).where("rank = 1").select(
        "term", E.term_curie("db", "id").alias("curie"), F.col("entry_name").alias("name"))
    found = mentions.join(best, "term").select(*keys, F.lit(0).alias("n_rows"), F.struct("token_start", "curie", "name").alias("term"))
    texts = (projects.where(is_usable("project_title"))
             .selectExpr("export_year", "application_id", "'title' as field", "cast(null as bigint) as line_no")
             .unionAll(abstracts.where(is_usable("abstract_text"))
                       .selectExpr("export_year", "application_id", "'abstract' as field", "line_no")))
    return (found.unionByName(texts.withColumn("n_rows", F.lit(1)), allowMissingColumns=True)
            .groupBy(*keys).agg(F.sum("n_rows").alias("n_rows"), F.array_sort(F.collect_list("term")).alias("terms")))


@dataclass(frozen=True)
class Landed:
    """What the tables bring to the graph, each row with the ``export_year`` in which it landed.

    The snapshots have no export year and count as part of the first.
    """

    nodes: DataFrame         # id, label, properties, ord
    links: DataFrame         # kind, core, key
    applications: DataFrame  # application_id, core; titled ones only


def landed_rows(t: Tables, first_year: int) -> Landed:
    titled = t.grant_projects.where(is_usable("project_title"))
    patents = L.latest_snapshot(t.patent_snapshots).withColumn("export_year", F.lit(first_year))
    trials = L.latest_snapshot(t.trial_snapshots).withColumn("export_year", F.lit(first_year))
    year = ["export_year"]
    return Landed(
        G.node_table(
            project=titled.select(node_id("project", "application_id").alias("id"), *G.project_attributes(titled), *year),
            publication=t.publication_links.select(node_id("publication", "pmid").alias("id"), *year).distinct(),
            patent=patents.select(node_id("patent", "patent_id").alias("id"), flatten_newlines("patent_title").alias("name"),
                                  "line_no", *year),
            trial=trials.select(node_id("trial", "trial_id").alias("id"), "study", "line_no", *year), keep=year),
        L.all_links(patents, trials, t.publication_links, keep=year).where("core is not null and key is not null"),
        titled.select("application_id", null_if_token("core_project_num").alias("core"),
                      F.col("export_year").alias("project_year")).where("core is not null"))


def changed_records(texts: DataFrame, year: int) -> DataFrame:
    """The terms of each titled application that is new in ``year`` or gets an abstract in it."""
    changed = texts.where(f"export_year = {year}").select("application_id").distinct()
    return (texts.where(f"export_year <= {year}").join(changed, "application_id").groupBy("application_id")
            .agg(F.expr("max(if(field = 'title', struct(terms), null)).terms").alias("title"),
                 F.expr("collect_list(if(field = 'abstract', struct(n_rows, terms), null))").alias("abstracts"))
            .where("title is not null"))


def year_changes(landed: Landed, texts: DataFrame, year: int) -> DataFrame:
    """What export year ``year`` adds to the graph of the years before it."""
    new = f"export_year = {year}"
    nodes = landed.nodes.where(new).where("id is not null").drop("export_year")
    edges = L.joined_link_edges(
        landed.links.where(new).join(landed.applications.where(f"project_year <= {year}"), "core")
        .unionAll(landed.links.where(f"export_year < {year}").join(landed.applications.where(f"project_year = {year}"), "core")))
    kinds = {"node": nodes, "link": edges, "record": changed_records(texts, year)}
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [rows.withColumn("kind", F.lit(kind)) for kind, rows in kinds.items()])


def merged_graph(spark: SparkSession, years: list[AppliedYear], prefixes: DataFrame) -> G.Graph:
    """The graph that the changes of ``years`` add up to."""
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(*(a.changes for a in years))
    # The folder's name tells which year an application's terms are from.
    records = changes.where("kind = 'record'").select(
        "application_id", "title", "abstracts",
        F.regexp_extract(F.input_file_name(), r"/year-(\d+)-[^/]*/[^/]*$", 1).cast("int").alias("year"))
    latest = records.groupBy("application_id").agg(F.max("year").alias("year"))
    # One record per abstract row, or one for the title alone.
    records = records.join(latest, ["application_id", "year"]).selectExpr("application_id", "title", "inline_outer(abstracts)").selectExpr(
        "application_id", "coalesce(n_rows, 1) as n_rows", """transform(concat(title, coalesce(terms, array())), (term, pos) ->
            struct(pos as pos, term.curie as curie, term.name as name)) as terms""")

    place = F.struct("application_id", "pos", "name")
    entities = (records.selectExpr("application_id", "inline(terms)").where("curie is not null")
                .groupBy(F.col("curie").alias("raw_curie")).agg(F.min(place).alias("first_ord"), F.max(place)["name"].alias("name")))
    nodes = G.dedupe_node_ids(changes.where("kind = 'node'").select("id", "label", "properties", "ord").unionByName(
        G.node_table(entity=E.normalize_curie_column(entities, "raw_curie", prefixes, "id"))))

    named = records.selectExpr("application_id", """explode(flatten(array_repeat(
        array_distinct(transform(terms, term -> term.curie)), cast(n_rows as int)))) as curie""")
    mentions = E.entity_edges(named, prefixes).where("dst is not null")
    return G.Graph(nodes, L.union_edges(changes.where("kind = 'link'"), mentions))


def refresh_graph(spark: SparkSession, base_dir: str, state: str) -> tuple[DataFrame, DataFrame]:
    """Apply every landed export year not yet applied to the rows there are now,
    in ascending order; return the graph (nodes, kept edges)."""
    t = Tables(spark, base_dir)
    digests = year_digests(t)
    done = {a.year: a for a in applied_years(spark, state) if digests.get(a.year) == a.digest}
    todo = sorted(set(digests) - set(done))
    if todo:
        check_unique_applications(t.grant_projects, state)
        run = uuid.uuid4().hex[:12]
        annotated_texts(t, todo).write.parquet(f"{state}/texts-{run}")
        landed = landed_rows(t, min(digests))
        for year in todo:
            done[year] = AppliedYear(year, digests[year], run, f"{state}/year-{year}-{digests[year]}-{run}", f"{state}/texts-{run}")
            texts = _texts_of(spark, [a for a in done.values() if a.year <= year])
            year_changes(landed, texts, year).write.parquet(done[year].changes)
    if not done:
        raise ValueError(f"no export years landed in {base_dir}")
    graph = merged_graph(spark, list(done.values()), t.curie_prefixes)
    return graph.nodes, graph.edges


def _texts_of(spark: SparkSession, years: list[AppliedYear]) -> DataFrame:
    """The annotated texts of these years, each from the run that applied the year."""
    by_run: dict[str, list[int]] = {}
    for applied in years:
        by_run.setdefault(applied.texts, []).append(applied.year)
    return reduce(DataFrame.unionAll, [
        spark.read.schema(TEXT_SCHEMA).parquet(path).where(F.col("export_year").isin(own)) for path, own in by_run.items()])


def refresh_graph_with_year(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Build the graph year by year by merging each export year; the nodes."""
    nodes, _ = refresh_graph(spark, base_dir, (state_dir or work_dir(spark, "refresh")).rstrip("/"))
    return nodes
