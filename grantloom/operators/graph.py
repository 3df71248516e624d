"""Graph assembly: export node tables, the combined node table, one node per
id, and edges whose ends are both nodes.

Export level: the seven bulk-import datasets (duplicates and dangling edges
included).  Graph level: one node per id, chosen by source order, and the
edges whose source and target are both graph nodes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.functions.ids import NODE_LABELS, NODE_PREFIXES, node_id
from grantloom.functions.nulls import null_if_token
from grantloom.operators.links import copy_numbers

# Project node properties: (property name, project column), in export order.
PROJECT_PROPERTIES = (
    ("activity", "activity"), ("administering_ic", "administering_ic"),
    ("application_type", "application_type"), ("title", "project_title"), ("fiscal_year", "fy"),
    ("project_start", "project_start"), ("project_end", "project_end"),
    ("budget_start", "budget_start"), ("budget_end", "budget_end"), ("total_cost", "total_cost"),
    ("org_name", "org_name"), ("org_state", "org_state"), ("core_project_num", "core_project_num"),
)

# Position of each node dataset in the bulk import; the first row of an id in
# this order is the one a skip-duplicates import keeps.
IMPORT_ORDER = {"BioEntity": 0, "ResearchProject": 1, "Patent": 2, "ClinicalTrial": 3, "Publication": 4}

ORDER_TYPE = "struct<file:int,a:bigint,b:bigint,c:string>"
PROPERTIES_TYPE = "map<string,string>"


@dataclass
class Graph:
    nodes: DataFrame   # id, label, properties
    edges: DataFrame   # src, dst, type
    # The edges as a build saves them, with src_label, dst_label and copy (see describe_edges).
    described: DataFrame | None = None

    def distinct_edges(self) -> DataFrame:
        """``(src, dst, type)`` without parallel edges.  A saved graph has them numbered, which spares a shuffle."""
        if self.described is None:
            return self.edges.select("src", "dst", "type").distinct()
        return self.described.where("copy = 0").select("src", "dst", "type")

    def labelled_edges(self, distinct: bool = False) -> DataFrame:
        """``(src, src_label, type, dst, dst_label)`` of every edge, or of the distinct ones."""
        if self.described is not None:
            edges = self.described.where("copy = 0") if distinct else self.described
        else:
            src = self.nodes.select(F.col("id").alias("src"), F.col("label").alias("src_label"))
            dst = self.nodes.select(F.col("id").alias("dst"), F.col("label").alias("dst_label"))
            edges = (self.distinct_edges() if distinct else self.edges).join(src, "src").join(dst, "dst")
        return edges.select("src", "src_label", "type", "dst", "dst_label")


def project_attributes(projects: DataFrame) -> list[Column]:
    """The 13 node attributes, from the columns of ``projects``."""
    types = dict(projects.dtypes)
    return [(null_if_token(source) if types[source] == "string" else F.col(source)).alias(name)
            for name, source in PROJECT_PROPERTIES]


def project_nodes(application_ids: DataFrame, projects: DataFrame) -> DataFrame:
    """One node per distinct application id, with the 13 attributes of the
    project row when the application is known (NULL otherwise)."""
    attrs = projects.select("application_id", *project_attributes(projects))
    ids = application_ids.select("application_id").distinct()
    return (ids.join(attrs, "application_id", "left")
            .select(node_id("project", "application_id").alias("id"),
                    F.lit(NODE_LABELS["project"]).alias("label"),
                    *[F.col(p) for p, _ in PROJECT_PROPERTIES], "application_id"))


def _props(*pairs: tuple[str, Column]) -> Column:
    if not pairs:
        return F.create_map().cast(PROPERTIES_TYPE)
    m = F.create_map(*[x for name, value in pairs for x in (F.lit(name), value.cast("string"))])
    return F.map_filter(m, lambda k, v: v.isNotNull()).cast(PROPERTIES_TYPE)


def _order(file_label: str, a: Column | None = None, b: Column | None = None, c: Column | None = None) -> Column:
    return F.struct(F.lit(IMPORT_ORDER[file_label]).alias("file"),
                    (a if a is not None else F.lit(0)).cast("bigint").alias("a"),
                    (b if b is not None else F.lit(0)).cast("bigint").alias("b"),
                    (c if c is not None else F.lit("")).cast("string").alias("c"))


def node_table(project: DataFrame | None = None, entity: DataFrame | None = None,
               patent: DataFrame | None = None, trial: DataFrame | None = None,
               publication: DataFrame | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Combine node tables into ``(id, label, properties, ord)`` and the columns ``keep``.

    ``ord`` is the import order (dataset, then position in it) used to pick
    one node per id.  Inputs: project nodes as from ``project_nodes``; entity
    nodes with raw_curie, id, name, first_ord; patent nodes with id, name and
    a source ``line_no``; trial nodes with id, study, ``line_no``; publication
    nodes with id.
    """
    parts = []
    if entity is not None:
        parts.append(entity.select("id", F.lit(NODE_LABELS["entity"]).alias("label"),
                                   _props(("name", F.col("name"))).alias("properties"),
                                   _order("BioEntity", F.col("first_ord.application_id"),
                                          F.col("first_ord.pos"), F.col("raw_curie")).alias("ord"), *keep))
    if project is not None:
        parts.append(project.select("id", F.lit(NODE_LABELS["project"]).alias("label"),
                                    _props(*[(p, F.col(p)) for p, _ in PROJECT_PROPERTIES]).alias("properties"),
                                    _order("ResearchProject").alias("ord"), *keep))
    if patent is not None:
        parts.append(patent.select("id", F.lit(NODE_LABELS["patent"]).alias("label"),
                                   _props(("name", F.col("name"))).alias("properties"),
                                   _order("Patent", F.col("line_no")).alias("ord"), *keep))
    if trial is not None:
        parts.append(trial.select("id", F.lit(NODE_LABELS["trial"]).alias("label"),
                                  _props(("study", F.col("study"))).alias("properties"),
                                  _order("ClinicalTrial", F.col("line_no")).alias("ord"), *keep))
    if publication is not None:
        parts.append(publication.select("id", F.lit(NODE_LABELS["publication"]).alias("label"),
                                        _props().alias("properties"), _order("Publication").alias("ord"), *keep))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedupe_node_ids(nodes: DataFrame) -> DataFrame:
    """One node per non-null id: the first by ``ord`` (ties broken by the
    node's own values).  A partial aggregate, so an id repeated on many rows
    is reduced map-side."""
    key = F.struct(F.col("ord"), F.col("label"), F.to_json(F.col("properties")).alias("pj"))
    best = F.min_by(F.struct(F.col("label"), F.col("properties")), key)
    return (nodes.where(F.col("id").isNotNull()).groupBy("id").agg(best.alias("b"))
            .select("id", F.col("b.label").alias("label"), F.col("b.properties").alias("properties")))


def unique_nodes(publication: DataFrame, entity: DataFrame, unique_project: DataFrame | None = None,
                 **others: DataFrame) -> DataFrame:
    """One node per non-null id of the tables that ``node_table`` takes, the first in import order.

    Publications are most of the nodes, come last and have nothing but an id, so they are
    neither ordered nor sorted.  Only an entity can have the id of one, where the vocabulary
    names publications.  Project nodes known to have different ids are given as
    ``unique_project``; they stay where they are, too.
    """
    def not_entities(nodes: DataFrame, kind: str) -> DataFrame:
        taken = F.broadcast(entity.where(F.col("id").startswith(NODE_PREFIXES[kind])).select("id"))
        return nodes.where("id is not null").join(taken, "id", "left_anti")

    rest = dedupe_node_ids(node_table(entity=entity, **others))
    if unique_project is not None:
        rest = rest.unionByName(not_entities(node_table(project=unique_project).drop("ord"), "project"))
    new = not_entities(publication.select("id").where("id is not null").distinct(), "publication")
    return rest.unionByName(new.select("id", F.lit(NODE_LABELS["publication"]).alias("label"), _props().alias("properties")))


def flag_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every edge with ``kept``: both ends non-null ids of graph nodes.

    Node ids are unique, so the two lookups are many-to-one left joins.
    """
    ids = nodes.select("id")
    src = ids.select(F.col("id").alias("src"), F.lit(True).alias("_src_ok"))
    dst = ids.select(F.col("id").alias("dst"), F.lit(True).alias("_dst_ok"))
    return (edges.join(src, "src", "left").join(dst, "dst", "left")
            .select("src", "dst", "type",
                    (F.coalesce("_src_ok", F.lit(False)) & F.coalesce("_dst_ok", F.lit(False))).alias("kept")))


def describe_edges(edges: DataFrame, nodes: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Every edge with ``kept`` (see ``flag_edges``), the labels of its ends, and ``copy``, which
    numbers equal edges from 0.  ``targets`` are the nodes that edges can lead to, if not all."""
    src = nodes.select(F.col("id").alias("src"), F.col("label").alias("src_label"))
    dst = (nodes if targets is None else targets).select(F.col("id").alias("dst"), F.col("label").alias("dst_label"))
    return (edges.join(src, "src", "left").groupBy("src", "dst", "type", "src_label").agg(F.count(F.lit(1)).alias("n"))
            .join(dst, "dst", "left")
            .select("src", "dst", "type", F.expr("src_label is not null and dst_label is not null").alias("kept"),
                    "src_label", "dst_label", copy_numbers("n")))


def drop_dangling_edges(edges: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split edges into (kept, rejected)."""
    flagged = flag_edges(edges, nodes)
    return (flagged.where("kept").drop("kept"), flagged.where("NOT kept").drop("kept"))


def edge_changes(old: Graph, new: Graph) -> DataFrame:
    """``(src, dst, type, change)``: distinct edges that only one graph has, ``added`` or ``removed``."""
    def edges(graph: Graph, is_new: bool) -> DataFrame:
        return graph.distinct_edges().withColumn("is_new", F.lit(is_new))
    return (edges(old, False).unionAll(edges(new, True)).groupBy("src", "dst", "type")
            .agg(F.min("is_new").alias("low"), F.max("is_new").alias("high")).where("low = high")
            .select("src", "dst", "type", F.when(F.col("low"), "added").otherwise("removed").alias("change")))


def node_changes(old: Graph, new: Graph) -> DataFrame:
    """``(id, label, properties, change)``: nodes that are ``added``, ``removed`` or ``changed``.

    A changed node has another label or other properties; the new ones are returned.
    """
    def nodes(graph: Graph, side: str) -> DataFrame:
        return graph.nodes.select("id", F.struct("label", "properties").alias(side),
                                  F.struct("label", F.sort_array(F.map_entries("properties"))).alias(f"{side}_values"))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.col("old_values") != F.col("new_values"), "changed"))
    return (nodes(old, "old").join(nodes(new, "new"), "id", "full").withColumn("change", change).where("change is not null")
            .select("id", F.coalesce("new", "old").alias("node"), "change").select("id", "node.*", "change"))
