"""Context disambiguation of ambiguous vocabulary mentions.

A term is ambiguous when its vocabulary rows name more than one entity
(db, id).  The intended entity is chosen from the words around the mention,
with a model learned from the corpus itself:

1. Every abstract's mentions are found as in annotation, and each mention's
   context is the tokens within ``window`` positions on either side.
2. An entity's profile is the context-word counts of its *unambiguous*
   mentions, i.e. mentions of synonyms that name only that entity.
3. A candidate's score for an ambiguous mention is the sum, over the
   mention's context words, of the pointwise mutual information between the
   word and the entity (positive part), from the profile counts.  The one
   corpus-wide total in that formula is brought to the driver as a number.
4. The best-scoring candidate wins; without evidence (all scores zero) the
   ranked prior (vocabulary score, then db, id) decides.

All steps are equi-joins and grouped counts.  Texts are annotated once: the mentions
are written with their possible entities, and so are the profiles.  A context word
comes with its mention's entities, so it is counted where it is cut out, and only the
words around ambiguous mentions are shuffled one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantloom.functions.text import annotatable, tokens
from grantloom.operators import annotate as A
from grantloom.session import work_dir

KEYS = ["application_id", "line_no"]


def context_words(mentions: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """``(keys..., token_start, word)`` and the other columns of ``mentions``: up to ``window``
    tokens on each side of every mention.

    A text's mentions and its copies are brought together, so that it is shuffled once.
    """
    found = [F.col(c) for c in mentions.columns if c not in KEYS]
    nested = mentions.groupBy(*KEYS).agg(F.collect_list(F.struct(*found)).alias("found"))
    different = texts.groupBy(*KEYS).agg(F.collect_set("text").alias("texts"))
    around = F.expr(f"""concat(slice(toks, greatest(token_start - {window}, 0) + 1, least(token_start, {window})),
                               slice(toks, token_start + token_count + 1, {window}))""")
    return (different.join(nested, KEYS).select(*KEYS, "found", F.explode("texts").alias("text"))
            .select(*KEYS, tokens("text").alias("toks"), "found").select(*KEYS, "toks", F.inline("found"))
            .select(*KEYS, *found, F.explode(around).alias("word")).drop("token_count"))


def disambiguate_mentions(abstracts: DataFrame, vocab: DataFrame, stopwords: DataFrame | None = None,
                          window: int = 10) -> DataFrame:
    """One row per ambiguous abstract mention with the chosen entity.

    Columns: application_id, line_no, token_start, term, db, id, entry_name,
    context_score, prior_rank (the chosen candidate's vocabulary rank) and
    n_candidates.
    """
    spark, out = vocab.sparkSession, work_dir(vocab.sparkSession, "disambiguation")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    texts = abstracts.where(annotatable("abstract_text")).select(*KEYS, F.col("abstract_text").alias("text"))
    stops = stopwords if stopwords is not None else spark.createDataFrame([], "word string")
    stop_words = stops.select("word").distinct()

    ranked = A.ranked_candidates(vocab)
    entity_rank = (ranked.groupBy("term", "db", "id")
                   .agg(F.min("rank").alias("prior_rank"), F.min_by("entry_name", "rank").alias("entry_name")))
    entities = entity_rank.groupBy("term").agg(F.collect_list(F.struct("db", "id")).alias("entities"))
    mentions = written(A.find_mentions(texts, KEYS, "text", A.vocabulary_entries(vocab, stops)).join(entities, "term"), "mentions")

    # Profiles from unambiguous mentions: (db, id, word) counts.
    sure = mentions.where("size(entities) = 1").select(*KEYS, "token_start", "token_count", F.inline("entities"))
    profile = written(context_words(sure, texts, window).join(stop_words, "word", "left_anti")
                      .groupBy("db", "id", "word").agg(F.count(F.lit(1)).alias("n_ew")), "profiles")
    entity_total = profile.groupBy("db", "id").agg(F.sum("n_ew").alias("n_e"))
    word_total = profile.groupBy("word").agg(F.sum("n_ew").alias("n_w"))
    grand = profile.agg(F.sum("n_ew")).first()[0] or 0
    pmi = (profile.join(entity_total, ["db", "id"]).join(word_total, "word")
           .select("db", "id", "word",
                   F.greatest(F.lit(0.0), F.log((F.col("n_ew") * F.lit(grand)) / (F.col("n_e") * F.col("n_w"))))
                   .alias("pmi")))

    unsure = mentions.where("size(entities) > 1")
    candidates = (unsure.select(*KEYS, "token_start", "term", F.size("entities").cast("long").alias("n_candidates"))
                  .join(entity_rank, "term"))
    # Looked up for a mention's own candidates only, so a common word meets few entities.
    evidence = (context_words(unsure.select(*KEYS, "token_start", "token_count", "entities"), texts, window)
                .join(stop_words, "word", "left_anti").select(*KEYS, "token_start", "word", F.inline("entities"))
                .join(pmi.where("pmi > 0"), ["db", "id", "word"])
                .groupBy(*KEYS, "token_start", "db", "id").agg(F.sum("pmi").alias("context_score")))
    scored = candidates.join(evidence, [*KEYS, "token_start", "db", "id"], "left").withColumn(
        "context_score", F.coalesce("context_score", F.lit(0.0)))
    best = Window.partitionBy(*KEYS, "token_start").orderBy(F.col("context_score").desc(), "prior_rank")
    return (scored.withColumn("_r", F.row_number().over(best)).where("_r = 1")
            .select(*KEYS, "token_start", "term", "db", "id", "entry_name", "context_score", "prior_rank",
                    "n_candidates"))
