"""Dictionary annotation of project titles and abstracts.

Matching rules (our statement of what the external annotator does):

1. Tokens are maximal runs of Unicode letters and digits of the lower-cased
   text.  Vocabulary texts are tokenised the same way and joined with single
   spaces; that joined form is the mention's ``term``.
2. A candidate is a run of consecutive tokens equal to a vocabulary entry
   that does not start with a stop word.  Punctuation between tokens does not
   break a run.
3. Left to right, the longest candidate at a position is kept and matching
   resumes after it, so mentions of one text never overlap.
4. The candidates of a mention are the distinct vocabulary rows of its term,
   ranked by score descending, then db, id and entry name.

Plan: a small index tells how long the entries are that begin with a token.  It
has one row per bucket of token hashes, so its size is bounded whatever the
vocabulary's, and it is broadcast.  Only token runs that begin like an entry are
built; tokens that merely share a bucket with one cost a run that no entry equals.
The runs meet the vocabulary in an equi-join that adaptive execution broadcasts
when the vocabulary is small and shuffles otherwise.  Only the (few) matched
candidates are shuffled by text to resolve overlaps; text bodies are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantloom.functions.nulls import is_usable
from grantloom.functions.text import annotatable, tokens

# Rows of the index of first tokens, at most.
START_BUCKETS = 1 << 18

MENTION_STRUCT = "struct<pos:int,nl:int,term:string>"
MATCH_TYPE = "array<struct<db:string,id:string,entry_name:string,score:double>>"


def vocabulary_entries(vocab: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Distinct matchable entries ``(term, n_tokens)``: tokenised vocabulary
    texts that are not empty and do not start with a stop word."""
    toks = vocab.select(tokens("norm_text").alias("toks"))
    entries = (toks.where(F.size("toks") > 0)
               .select(F.array_join("toks", " ").alias("term"),
                       F.size("toks").alias("n_tokens"),
                       F.get("toks", 0).alias("first"))
               .distinct())
    stops = stopwords.select(F.col("word").alias("first")).distinct()
    return entries.join(stops, "first", "left_anti").select("term", "n_tokens")


def entry_starts(entries: DataFrame) -> DataFrame:
    """``(bucket, lengths)``: the token counts of the entries whose first token falls into the bucket."""
    first = F.substring_index("term", " ", 1)
    return entries.groupBy(_bucket(first).alias("bucket")).agg(F.collect_set("n_tokens").alias("lengths"))


def _bucket(token: Column) -> Column:
    return F.pmod(F.xxhash64(token), F.lit(START_BUCKETS))


def resolve_overlaps(candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the left-to-right, longest-first, non-overlapping candidates of
    each text.  Groups are one text's matched candidates."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col("pos"), (-F.col("len")).alias("nl"), F.col("term"))))
    walk = F.expr(
        "aggregate(cands, named_struct('next', 0, 'kept', "
        f"cast(array() as array<{MENTION_STRUCT}>)), "
        "(acc, c) -> CASE WHEN c.pos >= acc.next "
        "THEN named_struct('next', c.pos - c.nl, 'kept', concat(acc.kept, array(c))) ELSE acc END, "
        "acc -> acc.kept)")
    kept = (candidates.groupBy(*keys).agg(ordered.alias("cands"))
            .select(*keys, F.explode(walk).alias("m")))
    return kept.select(*keys, F.col("m.pos").cast("int").alias("token_start"),
                       (-F.col("m.nl")).cast("int").alias("token_count"), F.col("m.term").alias("term"))


def find_mentions(texts: DataFrame, keys: list[str], text_col: str, entries: DataFrame,
                  partitions: int | None = None) -> DataFrame:
    """Mentions ``(keys..., token_start, token_count, term)`` in ``texts``.

    ``partitions`` spreads the texts over that many tasks first.  It helps where one
    file holds many texts in a single row group, which one task would annotate.
    """
    if partitions:
        texts = texts.select(*keys, text_col).repartition(partitions)
    # An outer explode keeps the optimizer from tokenising once more to filter on the number of tokens.
    begins = (texts.select(*keys, tokens(text_col).alias("toks"))
              .select(*keys, "toks", F.posexplode_outer("toks").alias("pos", "token"))
              .join(F.broadcast(entry_starts(entries)), _bucket(F.col("token")) == F.col("bucket")))
    runs = (begins.select(*keys, "toks", "pos", F.explode_outer("lengths").alias("len"))
            .where(F.col("pos") + F.col("len") <= F.size("toks"))
            .select(*keys, "pos", "len", F.array_join(F.slice("toks", F.col("pos") + 1, F.col("len")), " ").alias("term")))
    candidates = runs.join(entries.select("term"), "term", "inner")
    return resolve_overlaps(candidates, keys)


def annotation_texts(projects: DataFrame, abstracts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The texts to annotate, ``(application_id, field, line_no, text)`` and the
    columns ``keep``: usable titles, and abstracts that pass the gate.  Abstracts are
    not yet restricted to titled projects; that happens on the (small) mentions."""
    titles = (projects.where(is_usable("project_title"))
              .select("application_id", F.lit("title").alias("field"),
                      F.lit(None).cast("long").alias("line_no"), F.col("project_title").alias("text"), *keep))
    texts = (abstracts.where(annotatable("abstract_text"))
             .select("application_id", F.lit("abstract").alias("field"), "line_no",
                     F.col("abstract_text").alias("text"), *keep))
    return titles.unionByName(texts)


def annotate_text(projects: DataFrame, abstracts: DataFrame, vocab: DataFrame,
                  stopwords: DataFrame, partitions: int | None = None) -> DataFrame:
    """Kept mentions of titles and abstracts of titled projects.

    Exact repeated abstract rows share (application_id, line_no), so their
    candidates collapse in the overlap walk and they count once.
    """
    entries = vocabulary_entries(vocab, stopwords)
    keys = ["application_id", "field", "line_no"]
    mentions = find_mentions(annotation_texts(projects, abstracts), keys, "text", entries, partitions)
    titled = projects.where(is_usable("project_title")).select("application_id").distinct()
    return (mentions.join(titled, "application_id", "left_semi")
            .select("application_id", "field", "line_no", "token_start", "token_count", "term"))


def ranked_candidates(vocab: DataFrame) -> DataFrame:
    """Distinct vocabulary rows per term with their 1-based ``rank``.
    Windows are per term, bounded by the vocabulary."""
    rows = vocab.select(F.array_join(tokens("norm_text"), " ").alias("term"),
                        "db", "id", "entry_name", "score").distinct()
    order = Window.partitionBy("term").orderBy(F.col("score").desc_nulls_last(), "db", "id",
                                               F.col("entry_name").asc_nulls_first())
    return rows.withColumn("rank", F.row_number().over(order).cast("int"))


def ground_mentions(mentions: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row per mention and ranked candidate of its term."""
    return (mentions.join(ranked_candidates(vocab), "term", "inner")
            .select("application_id", "field", "line_no", "token_start", "rank",
                    "db", "id", "entry_name", "score"))


def term_matches(vocab: DataFrame) -> DataFrame:
    """``(term, matches)``: the ranked candidates of each term as one array,
    best first.  Built once per term, then attached to mentions by a join."""
    ranked = ranked_candidates(vocab)
    grouped = ranked.groupBy("term").agg(
        F.array_sort(F.collect_list(F.struct("rank", "db", "id", "entry_name", "score"))).alias("m"))
    return grouped.select("term", F.expr(
        "transform(m, x -> named_struct('db', x.db, 'id', x.id, 'entry_name', x.entry_name, "
        "'score', x.score))").cast(MATCH_TYPE).alias("matches"))


def annotation_records(projects: DataFrame, abstracts: DataFrame, mentions: DataFrame,
                       vocab: DataFrame) -> DataFrame:
    """One record per titled project and usable abstract row (left join),
    numbered ``record_ord`` by line_no (NULL last), with the title and abstract
    mentions nested in token order and their candidates best first.  Lists are
    empty, never NULL."""
    titled = projects.where(is_usable("project_title")).select("application_id")
    rows = abstracts.where(is_usable("abstract_text")).select("application_id", "line_no")
    order = Window.partitionBy("application_id").orderBy(F.col("line_no").asc_nulls_last())
    records = (titled.join(rows, "application_id", "left")
               .withColumn("record_ord", (F.row_number().over(order) - 1).cast("int")))

    nested = mentions.join(term_matches(vocab), "term", "left").select(
        "application_id", "field", "line_no",
        F.struct(F.col("token_start"), F.col("term").alias("text"), "token_count",
                 F.col("matches")).alias("a"))
    ann_type = ("array<struct<text:string,token_start:int,token_count:int,matches:" + MATCH_TYPE + ">>")

    def lists(field: str, keys: list[str]) -> DataFrame:
        grouped = (nested.where(F.col("field") == field).groupBy(*keys)
                   .agg(F.array_sort(F.collect_list("a")).alias("a")))
        return grouped.select(*keys, F.expr(
            "transform(a, x -> named_struct('text', x.text, 'token_start', x.token_start, "
            "'token_count', x.token_count, 'matches', x.matches))").cast(ann_type).alias(f"{field}_annotations"))

    empty = F.array().cast(ann_type)
    return (records
            .join(lists("title", ["application_id"]), "application_id", "left")
            .join(lists("abstract", ["application_id", "line_no"]), ["application_id", "line_no"], "left")
            .select("application_id", "record_ord",
                    F.coalesce("title_annotations", empty).alias("title_annotations"),
                    F.coalesce("abstract_annotations", empty).alias("abstract_annotations")))
