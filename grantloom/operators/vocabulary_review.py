"""What the vocabulary finds and what it lacks.

``compare_annotators`` sets the entities of the vocabulary annotation beside those of an
external annotator; ``vocabulary_gaps`` lists frequent phrases that no entry covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.functions.ids import NODE_PREFIXES
from grantloom.functions.nulls import is_usable, null_if_token
from grantloom.functions.text import tokens
from grantloom.operators.annotate import annotate_text, annotation_texts
from grantloom.operators.entities import entity_edges, project_terms, top_entities
from grantloom.operators.projects import grant_key

# Tokens of the longest phrase that is reported.
PHRASE_TOKENS = 3


def compare_annotators(records: DataFrame, projects: DataFrame, abstracts: DataFrame, vocab: DataFrame,
                       stopwords: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Per entity, the projects in which both annotations find it, or only one of them.

    Only titled projects with external records are compared, so no others are annotated.
    """
    compared = (projects.where(is_usable("project_title")).select("application_id")
                .join(records.select("application_id"), "application_id", "left_semi").distinct())
    start = len(NODE_PREFIXES["project"]) + 1
    external = (entity_edges(project_terms(records.join(compared, "application_id", "left_semi")), prefixes)
                .select(F.expr(f"cast(substr(src, {start}) as bigint)").alias("application_id"), F.col("dst").alias("entity")))
    mentions = annotate_text(projects.join(compared, "application_id", "left_semi"),
                             abstracts.join(compared, "application_id", "left_semi"), vocab, stopwords)
    own = mentions.join(top_entities(vocab, prefixes), "term").select("application_id", "entity")
    sides = (external.withColumn("side", F.lit(1)).unionByName(own.withColumn("side", F.lit(2)))
             .where("entity is not null").distinct()
             .groupBy("application_id", "entity").agg(F.sum("side").alias("sides")))

    def n(sides_found: int) -> Column:
        return F.count(F.when(F.col("sides") == sides_found, 1))
    return sides.groupBy(F.col("entity").alias("entity_id")).agg(
        n(3).alias("n_both"), n(1).alias("n_external_only"), n(2).alias("n_own_only"))


def _phrases(section: str) -> Column:
    """All runs of up to ``PHRASE_TOKENS`` tokens of a section that hold no null."""
    def runs(length: int) -> Column:
        found = F.transform(section, lambda _, i: F.slice(section, i + 1, length))
        whole = F.filter(found, lambda run: (F.size(run) == length) & F.forall(run, lambda token: token.isNotNull()))
        return F.transform(whole, lambda run: F.array_join(run, " "))
    return F.array_distinct(F.concat(*(runs(length) for length in range(1, PHRASE_TOKENS + 1))))


def vocabulary_gaps(projects: DataFrame, abstracts: DataFrame, stopwords: DataFrame, mentions: DataFrame,
                    min_grants: int = 5) -> DataFrame:
    """Phrases outside all mentions that at least ``min_grants`` grants use.

    ``mentions`` are those of ``annotate_text``.  A text is cut into the sections between
    its mentions, and stop words are blanked there, so no phrase crosses either.
    """
    keys = ["application_id", "field", F.coalesce("line_no", F.lit(-1)).alias("line")]
    covered = (mentions.select(*keys, F.struct("token_start", "token_count").alias("mention"))
               .groupBy("application_id", "field", "line").agg(F.array_sort(F.collect_set("mention")).alias("mentions")))
    stops = stopwords.agg(F.collect_set("word").alias("stops"))
    texts = (annotation_texts(projects, abstracts).select(*keys, tokens("text").alias("toks"))
             .join(covered, ["application_id", "field", "line"], "left").withColumn("stops", stops.scalar()))
    # A section begins where a mention ends (or the text begins) and ends where the next one begins.
    begins = "concat(array(0), transform(coalesce(mentions, array()), m -> m.token_start + m.token_count))"
    ends = "concat(transform(coalesce(mentions, array()), m -> m.token_start), array(size(toks)))"
    sections = (texts.select("application_id", "toks", "stops", F.explode(F.expr(
                    f"zip_with({begins}, {ends}, (b, e) -> named_struct('begin', b, 'end', e))")).alias("s"))
                .where("s.end > s.begin")
                .select("application_id", F.expr("transform(slice(toks, s.begin + 1, s.end - s.begin), "
                                                 "t -> if(array_contains(stops, t), null, t))").alias("section")))
    used = (sections.select("application_id", F.explode(_phrases("section")).alias("phrase"))
            .where(F.col("phrase").rlike(r"\p{L}")))
    grants = (projects.where(is_usable("project_title"))
              .select("application_id", grant_key(null_if_token("core_project_num"), "application_id").alias("grant")))
    return (used.join(grants, "application_id").select("phrase", "grant").distinct()
            .groupBy("phrase").agg(F.count(F.lit(1)).alias("n_grants")).where(F.col("n_grants") >= min_grants))
