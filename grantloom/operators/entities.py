"""Entities named by annotation records: raw CURIEs, normalisation, terms.

A raw CURIE is the lower-cased source db, a colon, and the identifier with
its case kept.  Normalisation splits at the first colon, looks the prefix up
among the aliases of a caller-supplied ``prefixes(alias, prefix,
embedded_prefix)`` table (unknown gives NULL), uses the canonical prefix, and
drops a leading ``<embedded_prefix>:`` from the local part, so
``chebi:CHEBI:15`` becomes ``chebi:15``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.functions.ids import EDGE_TYPES, NODE_LABELS, node_id, term_curie
from grantloom.operators.annotate import ranked_candidates

ANNOTATION_TERMS = "array<struct<pos:int,curie:string,name:string>>"


def normalize_curie_column(df: DataFrame, raw: str, prefixes: DataFrame, out: str = "id") -> DataFrame:
    """Add ``out``: the normalised form of the raw CURIE column ``raw``.

    The prefix table is a small dimension (one row per alias); the join is a
    broadcast when its size allows, which the planner checks.
    """
    lookup = prefixes.select(F.col("alias").alias("_alias"), F.col("prefix").alias("_prefix"),
                             F.col("embedded_prefix").alias("_embedded"))
    split = df.withColumn("_alias", F.lower(F.substring_index(F.col(raw), ":", 1))).withColumn(
        "_local", F.expr(f"substr(`{raw}`, instr(`{raw}`, ':') + 1)"))
    joined = split.join(lookup, "_alias", "left")
    strip = F.col("_embedded").isNotNull() & F.col("_local").startswith(F.concat(F.col("_embedded"), F.lit(":")))
    local = F.when(strip, F.expr("substr(_local, length(_embedded) + 2)")).otherwise(F.col("_local"))
    normalised = F.when(F.col("_prefix").isNotNull() & F.col(raw).contains(":"),
                        F.concat(F.col("_prefix"), F.lit(":"), local))
    return joined.withColumn(out, normalised).drop("_alias", "_local", "_prefix", "_embedded")


def normalize_curies(vocab: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Each distinct (db, id) of the vocabulary as raw and normalised CURIE."""
    raw = vocab.select(term_curie("db", "id").alias("raw_curie")).distinct()
    return normalize_curie_column(raw, "raw_curie", prefixes, "curie").select("raw_curie", "curie")


def top_entities(vocab: DataFrame, prefixes: DataFrame) -> DataFrame:
    """``(term, entity)``: the normalised identifier of each term's first-ranked candidate."""
    first = ranked_candidates(vocab).where("rank = 1").select("term", term_curie("db", "id").alias("raw_curie"))
    return (normalize_curie_column(first, "raw_curie", prefixes, "entity").where("entity is not null")
            .select("term", "entity"))


def _first_terms(list_col: str, offset: Column | None, own: bool) -> Column:
    """Annotations of one list with a non-empty match list, as (pos, curie,
    name) of the first match; ``pos`` continues after ``offset``."""
    base = offset if offset is not None else F.lit(0)

    def first(a: Column) -> Column:
        match = F.get(a["matches"], 0)
        return match if own else match["term"]
    return F.filter(
        F.transform(F.coalesce(F.col(list_col), F.array()), lambda a, i: F.struct(
            (i + base).alias("pos"),
            F.when(F.size(a["matches"]) > 0, term_curie(first(a)["db"], first(a)["id"])).alias("curie"),
            first(a)["entry_name"].alias("name"))),
        lambda t: t["curie"].isNotNull())


def record_terms(records: DataFrame, own: bool = False) -> DataFrame:
    """Add ``terms``: title then abstract annotations that have at least one
    match, as (pos, raw CURIE, name) of their first match.  Records that have them stay as they are.

    The external annotator puts each match under ``term``; ``own`` records (``annotation_records``) do not."""
    if "terms" in records.columns:
        return records
    n_title = F.size(F.coalesce(F.col("title_annotations"), F.array()))
    return records.withColumn("terms", F.concat(_first_terms("title_annotations", None, own),
                                                _first_terms("abstract_annotations", n_title, own))
                              .cast(ANNOTATION_TERMS))


def top_matches(records: DataFrame) -> DataFrame:
    """One row per annotation with a match: its first match's term."""
    def side(field: str) -> DataFrame:
        return (records.select("application_id", F.posexplode(F.coalesce(F.col(f"{field}_annotations"),
                                                                          F.array())).alias("pos", "a"))
                .where(F.size("a.matches") > 0)
                .select("application_id", F.lit(field).alias("field"), F.col("pos").cast("int"),
                        F.get("a.matches", 0)["term"]["db"].alias("db"),
                        F.get("a.matches", 0)["term"]["id"].alias("id"),
                        F.get("a.matches", 0)["term"]["entry_name"].alias("entry_name")))
    return side("title").unionByName(side("abstract"))


def concat_annotation_texts(records: DataFrame) -> DataFrame:
    """Texts of the title annotations followed by the abstract annotations."""
    def texts(c: str) -> Column:
        return F.transform(F.coalesce(F.col(c), F.array()), lambda a: a["text"])
    return records.select("application_id", F.concat(texts("title_annotations"),
                                                      texts("abstract_annotations")).alias("texts"))


def project_terms(records: DataFrame) -> DataFrame:
    """One row per record and distinct raw CURIE, with the name of the last
    annotation (title first, then abstract) that gives it.

    Resolved inside each record's row, so no shuffle is needed.
    """
    with_terms = record_terms(records)
    per_record = F.transform(
        F.array_distinct(F.transform("terms", lambda t: t["curie"])),
        lambda c: F.struct(c.alias("curie"),
                           F.element_at(F.filter("terms", lambda t: t["curie"] == c), -1)["name"].alias("name")))
    return (with_terms.select("application_id", F.explode(per_record).alias("t"))
            .select("application_id", "t.curie", "t.name"))


def record_curies(records: DataFrame) -> DataFrame:
    """One row per record and distinct raw CURIE, as in ``project_terms`` but without names."""
    curies = F.array_distinct(F.transform("terms", lambda t: t["curie"]))
    return record_terms(records).select("application_id", F.explode(curies).alias("curie"))


def term_occurrences(records: DataFrame) -> DataFrame:
    """Every (application_id, pos, curie, name) occurrence across records."""
    return (record_terms(records).select("application_id", F.explode("terms").alias("t"))
            .select("application_id", "t.pos", "t.curie", "t.name"))


def bio_entity_nodes(records: DataFrame, prefixes: DataFrame) -> DataFrame:
    """One node per raw CURIE over all records: the name at its last
    occurrence (by application id, then place in the record), the place of its
    first occurrence as ``first_ord``, and the normalised ``id``.

    The per-CURIE reduction is a partial (map-side) aggregate, so a very
    common entity does not gather its occurrences in one task.
    """
    occ = term_occurrences(records)
    place = F.struct(F.col("application_id"), F.col("pos"), F.col("name"))
    per_curie = occ.groupBy(F.col("curie").alias("raw_curie")).agg(
        F.max_by("name", place).alias("name"),
        F.min(F.struct("application_id", "pos")).alias("first_ord"))
    return normalize_curie_column(per_curie, "raw_curie", prefixes, "id").select(
        "raw_curie", "id", F.lit(NODE_LABELS["entity"]).alias("label"), "name", "first_ord")


def entity_edges(terms: DataFrame, prefixes: DataFrame) -> DataFrame:
    """One has_grounded_term edge per record term, to the normalised CURIE."""
    norm = normalize_curie_column(terms, "curie", prefixes, "dst")
    return norm.select(node_id("project", "application_id").alias("src"), "dst",
                       F.lit(EDGE_TYPES["entity"]).alias("type"))
