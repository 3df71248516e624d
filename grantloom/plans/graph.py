"""Graph jobs: export datasets from annotator records, the validated graph
built from raw exports, and the bulk-import round trip."""

from __future__ import annotations

from functools import reduce
from operator import or_
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantloom.functions.text import flatten_newlines
from grantloom.functions.ids import NODE_LABELS, NODE_PREFIXES, node_id
from grantloom.operators import annotate as A
from grantloom.operators import entities as E
from grantloom.operators import graph as G
from grantloom.operators import links as L
from grantloom.operators import projects as P
from grantloom.session import work_dir
from grantloom.sources.graph_files import DATASETS, read_graph_files, write_graph_files
from grantloom.tables import Tables


# ---------------------------------------------------------------- records

def top_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each external annotation with a match, reduced to its first match."""
    return E.top_matches(Tables(spark, base_dir).annotator_records)


def concat_annotations(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.concat_annotation_texts(Tables(spark, base_dir).annotator_records)


def project_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.project_terms(Tables(spark, base_dir).annotator_records)


def normalize_curies(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return E.normalize_curies(t.vocab_terms, t.curie_prefixes)


def bio_entity_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return E.bio_entity_nodes(t.annotator_records, t.curie_prefixes).select("raw_curie", "id", "label", "name")


def entity_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return E.entity_edges(E.project_terms(t.annotator_records), t.curie_prefixes)


def project_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return G.project_nodes(t.annotator_records, t.grant_projects).drop("application_id")


# ---------------------------------------------------------------- export

def export_tables(t, records: DataFrame | None = None, link_edges: DataFrame | None = None) -> dict[str, DataFrame]:
    """The seven bulk-import datasets from annotation records (external
    shape) and the staged exports, duplicates and dangling edges included.

    Two extra entries, ``_patent_rows`` and ``_trial_rows``, carry the latest
    snapshot rows with their line numbers (the source order of those nodes).
    """
    records = records if records is not None else t.annotator_records
    prefixes = t.curie_prefixes
    patents, trials = L.latest_snapshot(t.patent_snapshots), L.latest_snapshot(t.trial_snapshots)
    return {
        "research_project_nodes": G.project_nodes(records, t.grant_projects),
        "bio_entity_nodes": E.bio_entity_nodes(records, prefixes),
        "patent_nodes": L.patent_nodes(patents, latest=True),
        "clinical_trial_nodes": L.clinical_trial_nodes(trials, latest=True),
        "publication_nodes": L.publication_nodes(t.publication_links),
        "project_entity_edges": E.entity_edges(E.record_curies(records), prefixes),
        "patent_trial_publink_project_edges": link_edges if link_edges is not None else L.link_edges(
            patents, trials, t.publication_links, t.grant_projects, latest=True),
        "_patent_rows": patents.select(node_id("patent", "patent_id").alias("id"),
                                       flatten_newlines("patent_title").alias("name"), "line_no"),
        "_trial_rows": trials.select(node_id("trial", "trial_id").alias("id"), "study", "line_no"),
    }


def _node_sources(exports: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The export nodes by kind, with what their import order follows from."""
    return {"project": exports["research_project_nodes"], "entity": exports["bio_entity_nodes"],
            "patent": exports["_patent_rows"], "trial": exports["_trial_rows"], "publication": exports["publication_nodes"]}


def union_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five export node tables as one ``(id, label, properties)`` table."""
    t = Tables(spark, base_dir)
    ex = export_tables(t)
    return G.node_table(project=ex["research_project_nodes"], entity=ex["bio_entity_nodes"],
                        patent=ex["patent_nodes"].withColumn("line_no", F.lit(0)),
                        trial=ex["clinical_trial_nodes"].withColumn("line_no", F.lit(0)),
                        publication=ex["publication_nodes"]).drop("ord")


def _node_name(nodes: DataFrame) -> DataFrame:
    name = F.coalesce(F.col("properties")["name"], F.col("properties")["study"], F.col("properties")["title"])
    return nodes.select("id", "label", name.alias("name"))


def dedupe_node_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """One export node per id, the first in import order."""
    t = Tables(spark, base_dir)
    return _node_name(G.unique_nodes(**_node_sources(export_tables(t))))


def drop_dangling_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every export edge flagged ``kept`` when both ends are graph nodes."""
    t = Tables(spark, base_dir)
    ex = export_tables(t)
    nodes = G.unique_nodes(**_node_sources(ex))
    edges = L.union_edges(ex["project_entity_edges"], ex["patent_trial_publink_project_edges"])
    return G.flag_edges(edges, nodes)


def in_source_order(exports: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The datasets with the rows of each id in the order in which the sources name it.

    Only entities, patents and trials have different rows for one id."""
    def by_first_line(nodes: str, rows: str, name: str) -> DataFrame:
        first = exports[rows].groupBy("id", name).agg(F.min("line_no").alias("line_no"))
        same = first["id"].eqNullSafe(exports[nodes]["id"]) & first[name].eqNullSafe(exports[nodes][name])
        return exports[nodes].join(first, same).orderBy("line_no").select(exports[nodes]["*"])

    return exports | {
        "bio_entity_nodes": exports["bio_entity_nodes"].orderBy("first_ord", "raw_curie"),
        "patent_nodes": by_first_line("patent_nodes", "_patent_rows", "name"),
        "clinical_trial_nodes": by_first_line("clinical_trial_nodes", "_trial_rows", "study")}


def export_graph_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the seven bulk-import datasets; return each one's row count as
    read back from its files."""
    out_dir = out_dir or work_dir(spark, "graph-files")
    t = Tables(spark, base_dir)
    write_graph_files(in_source_order(export_tables(t)), out_dir)
    written = read_graph_files(spark, out_dir)
    counts = [written[name].select(F.lit(name).alias("dataset")) for name in DATASETS]
    # One row that stands for the dataset itself, so that an empty one is listed too.
    out = spark.createDataFrame([(name,) for name in DATASETS], "dataset string")
    for c in counts:
        out = out.unionByName(c)
    return out.groupBy("dataset").agg((F.count(F.lit(1)) - 1).alias("n_rows"))


def import_graph(spark: SparkSession, in_dir: str) -> tuple[G.Graph, DataFrame]:
    """Load bulk-import datasets: one node per id (first in import order),
    and the edges whose ends are both loaded nodes.  Returns the graph and the
    skipped relationships."""
    files = read_graph_files(spark, in_dir, positions=True)
    first, no_line = F.lit(None).cast("struct<application_id:bigint,pos:int>"), F.lit(0)
    nodes = G.node_table(
        project=files["research_project_nodes"], publication=files["publication_nodes"],
        entity=files["bio_entity_nodes"].withColumn("raw_curie", F.col("position")).withColumn("first_ord", first),
        patent=files["patent_nodes"].withColumn("line_no", no_line),
        trial=files["clinical_trial_nodes"].withColumn("line_no", no_line), keep=["position"])
    # Within a dataset, rows are imported as they stand in its files.
    nodes = nodes.select("id", "label", "properties", F.col("ord").withField("c", F.col("position")).alias("ord"))
    graph_nodes = G.dedupe_node_ids(nodes)
    edges = L.union_edges(files["project_entity_edges"], files["patent_trial_publink_project_edges"])
    kept, rejected = G.drop_dangling_edges(edges, graph_nodes)
    return G.Graph(graph_nodes, kept), rejected


def import_graph_files(spark: SparkSession, base_dir: str, files_dir: str | None = None,
                       report_dir: str | None = None) -> DataFrame:
    """Write the export datasets, load them as the graph loader would, and
    return the loaded relationships.  The number of skipped ones of each type is
    written to ``report_dir``."""
    files_dir = files_dir or work_dir(spark, "graph-files")
    write_graph_files(in_source_order(export_tables(Tables(spark, base_dir))), files_dir)
    graph, skipped = import_graph(spark, files_dir)
    (skipped.groupBy("type").agg(F.count("*").alias("n_skipped"))
     .write.mode("overwrite").parquet(report_dir or work_dir(spark, "skipped-relationships")))
    return graph.edges


# ---------------------------------------------------------------- build

class DuplicateApplicationIds(ValueError):
    pass


def check_unique_applications(projects: DataFrame, out: str, show: int = 20) -> None:
    """Fail if an application id repeats.

    All offenders are written to ``<out>/duplicate_application_ids``; the error
    gives their number, that path and the first ``show`` of them.
    """
    path = f"{out}/duplicate_application_ids"
    P.duplicate_application_ids(projects).write.mode("overwrite").parquet(path)
    dupes = projects.sparkSession.read.parquet(path)
    found = dupes.count()
    if found:
        named = ", ".join(f"{r.application_id} ({r.n_rows} rows)"
                          for r in dupes.orderBy("application_id").limit(show).collect())
        raise DuplicateApplicationIds(f"{found} repeated application ids in the project table, listed in {path}: {named}")


def assemble_graph(spark: SparkSession, t, mentions: DataFrame, out: str,
                   link_edges: DataFrame | None = None, report_null_ids: bool = True) -> str:
    """Nest ``mentions`` into records, build export nodes and edges, keep one
    node per id and flag edges, writing ``records``, ``nodes``,
    ``null_id_nodes`` and ``edges`` (with a ``kept`` flag) under ``out``.

    ``t`` provides the project, abstract, link, snapshot, vocabulary and
    prefix tables, with unique application ids; ``link_edges`` may be given when already computed.  Each
    stage reads the previous stage's written table, which cuts lineage and
    means a lost executor recomputes at most one stage.
    """
    A.annotation_records(t.grant_projects, t.grant_abstracts, mentions, t.vocab_terms) \
        .write.mode("overwrite").parquet(f"{out}/records")
    # Read by the entity nodes and by their edges.
    (E.record_terms(spark.read.parquet(f"{out}/records"), own=True).select("application_id", "terms")
     .write.mode("overwrite").parquet(f"{out}/terms"))
    records = spark.read.parquet(f"{out}/terms")

    exports = export_tables(t, records, link_edges)
    # Read by the nodes and by the report on null ids.
    exports["bio_entity_nodes"].write.mode("overwrite").parquet(f"{out}/entities")
    exports["bio_entity_nodes"] = spark.read.parquet(f"{out}/entities")
    sources = _node_sources(exports)
    others = {kind: table for kind, table in sources.items() if kind != "project"}
    (G.unique_nodes(unique_project=sources["project"], **others)
     .write.mode("overwrite").parquet(f"{out}/nodes"))
    if report_null_ids:
        unnamed = G.node_table(**sources | {"publication": sources["publication"].distinct()}).where(F.col("id").isNull())
        unnamed.drop("ord").write.mode("overwrite").parquet(f"{out}/null_id_nodes")

    nodes = spark.read.parquet(f"{out}/nodes")
    # Entities come first in import order, so a mention's target is one of them or null.
    entities = nodes.where(F.col("label") == NODE_LABELS["entity"])
    projects = nodes.where(F.col("id").startswith(NODE_PREFIXES["project"]))
    if link_edges is None:
        links = L.all_links(L.latest_snapshot(t.patent_snapshots), L.latest_snapshot(t.trial_snapshots), t.publication_links)
        linked = reduce(or_, [F.col("id").startswith(NODE_PREFIXES[kind]) for kind in ("patent", "trial", "publication")])
        described_links = L.described_link_edges(links, t.grant_projects, nodes, renamed=entities.where(linked))
    else:
        described_links = G.describe_edges(link_edges, nodes)
    (G.describe_edges(exports["project_entity_edges"], projects, entities).unionByName(described_links)
     .write.mode("overwrite").parquet(f"{out}/edges"))
    return out


def build_graph_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> str:
    """Annotate, link and assemble the graph from the raw tables; write it
    under ``out_dir`` (see ``assemble_graph``).  Fails first, naming them, if
    application ids repeat."""
    return write_graph(spark, Tables(spark, base_dir), (out_dir or work_dir(spark, "graph")).rstrip("/"))


def write_graph(spark: SparkSession, t, out: str) -> str:
    """``build_graph_tables`` of the tables that ``t`` has as attributes."""
    check_unique_applications(t.grant_projects, out)
    A.annotate_text(t.grant_projects, t.grant_abstracts, t.vocab_terms, t.stop_words) \
        .write.mode("overwrite").parquet(f"{out}/mentions")
    return assemble_graph(spark, t, spark.read.parquet(f"{out}/mentions"), out)


def before_latest_delivery(t: Tables) -> SimpleNamespace:
    """The tables as they were before the latest export year and the latest snapshots landed."""
    yearly, snapshots = ("grant_projects", "grant_abstracts", "publication_links"), ("patent_snapshots", "trial_snapshots")
    years = [getattr(t, name).agg(F.max("export_year")).first()[0] for name in yearly]
    latest_year = max((year for year in years if year is not None), default=None)
    old = {name: getattr(t, name).where(F.col("export_year") < F.lit(latest_year)) for name in yearly}
    old |= {name: getattr(t, name).where(F.col("snapshot_epoch") < F.lit(L.latest_epoch(getattr(t, name)))) for name in snapshots}
    return SimpleNamespace(**old, **{name: getattr(t, name) for name in ("vocab_terms", "stop_words", "curie_prefixes")})


def graph_changes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The edges that the latest delivery adds to the graph or removes from it.

    Both graphs and the changes are written to ``out_dir``: ``old``, ``new``, ``edge_changes`` and
    ``node_changes``.  Texts are annotated once: the old graph takes the mentions of the texts it has.
    """
    t, out = Tables(spark, base_dir), (out_dir or work_dir(spark, "graph-changes")).rstrip("/")
    new = read_built_graph(spark, write_graph(spark, t, f"{out}/new"))
    mentions = spark.read.parquet(f"{out}/new/mentions")
    old = read_built_graph(spark, assemble_graph(spark, before_latest_delivery(t), mentions, f"{out}/old"))
    G.node_changes(old, new).write.mode("overwrite").parquet(f"{out}/node_changes")
    G.edge_changes(old, new).write.mode("overwrite").parquet(f"{out}/edge_changes")
    return spark.read.parquet(f"{out}/edge_changes")


EDGE_FILE_SCHEMA = "src string, dst string, type string, kept boolean"


def read_built_graph(spark: SparkSession, out: str) -> G.Graph:
    nodes = spark.read.parquet(f"{out}/nodes")
    edges = spark.read.parquet(f"{out}/edges").where(F.col("kept"))
    # Saved subgraphs have edges without labels and numbers of copies.
    return G.Graph(nodes, edges.select("src", "dst", "type"), edges if "copy" in edges.columns else None)


def rejected_edges(spark: SparkSession, out: str) -> DataFrame:
    return (spark.read.schema(EDGE_FILE_SCHEMA).parquet(f"{out}/edges")
            .where(~F.col("kept")).select("src", "dst", "type"))


def saved_tables(out: str) -> dict[str, str]:
    """Where ``build_graph_tables`` puts what: ``edges`` holds the kept and,
    flagged as such, the rejected edges."""
    return {name: f"{out.rstrip('/')}/{name}" for name in ("nodes", "edges", "null_id_nodes", "records")}


def built_graph(spark: SparkSession, base_dir: str, graph_dir: str | None = None) -> G.Graph:
    """The graph saved in ``graph_dir``, or a new one built from the tables."""
    return read_built_graph(spark, graph_dir or build_graph_tables(spark, base_dir))


def build_graph(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The validated graph's nodes: ``(id, label, properties)``.

    With ``out_dir`` the graph stays there (``saved_tables`` names its parts),
    and every graph query can read it instead of building its own."""
    return read_built_graph(spark, build_graph_tables(spark, base_dir, out_dir)).nodes
