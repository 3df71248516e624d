"""Quality classifier, code lengths, fingerprints and chat examples."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from grantloom.llm.chat import chat_digest, chat_examples
from grantloom.llm.code_length import score_texts
from grantloom.llm.context_tree import DEPTH, Branches, crown_table, text_grams
from grantloom.llm.fingerprints import containment, distinct_shingles, fingerprint, merge_fingerprints, resemblance
from grantloom.llm.quality import quality_score, train_quality_model
from grantloom.llm.words import split_words


def test_quality_on_held_out_labels(spark, sf_mid):
    docs, labels = (spark.read.parquet(f"{sf_mid}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.col("doc_id") % 3 == 0
    weights = train_quality_model(docs, labels.where(~held_out))
    scored = docs.join(labels.where(held_out), "doc_id").select("quality", quality_score(F.col("text"), weights).alias("score"))
    rows = scored.collect()
    assert len(rows) > 50 and sum((row.score >= 0.5) == (row.quality == 1) for row in rows) >= 0.97 * len(rows)


def test_quality_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (2, 0), (5, None), (77, 1)], "doc_id bigint, quality int")
    for some, taught in ((odd_docs, labels), (odd_docs, labels.where("false")), (no_docs, labels)):
        weights = train_quality_model(some, taught)
        scores = odd_docs.select(quality_score(F.col("text"), weights).alias("s")).collect()
        assert all(0 <= row.s <= 1 for row in scores)
    assert {row.s for row in scores} == {0.5}


def test_tree_probabilities_sum_to_one():
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["the", "then", "thin", "é", "a"]) for _ in range(40)) for _ in range(30)]
    grams, counts = np.unique(text_grams(split_words(pa.array(texts)))[0], return_counts=True)
    contexts = np.append(np.unique(grams >> np.uint64(8))[::9], np.uint64(0x7A7A7A7A7A))
    every = (contexts[:, None] << np.uint64(8) | np.arange(256, dtype=np.uint64)).ravel()
    all_grams = np.union1d(grams, every)
    seen = np.zeros(len(all_grams))
    seen[np.searchsorted(all_grams, grams)] = counts
    tree = Branches(all_grams, seen)
    chances = 10 ** tree.log10_probabilities(crown_table(*tree.crown_rows()))
    assert DEPTH == 5 and np.allclose(chances[np.searchsorted(all_grams, every)].reshape(-1, 256).sum(axis=1), 1)


def test_scores_against_plain_counts(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    texts = {row.doc_id: re.findall("[^\x20\x09-\x0D]+", (row.text or "").translate(
        {c: c + 32 for c in range(65, 91)})) + [None] for row in docs.collect()}
    counts = Counter(word for i, words in texts.items() if i % 5 for word in words)
    total, distinct = sum(counts.values()), len(counts)
    rows = score_texts(docs, F.col("doc_id") % 5 != 0).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = texts[row.doc_id]
        assert (row.n_tokens, row.train_tokens) == (len(words), total)
        assert row.n_known == sum(counts[w] > 0 for w in words)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
    held = [row for row in rows if row.doc_id % 5 == 0]
    n_bytes = sum(len(w.encode()) + 1 if w else 1 for row in held for w in texts[row.doc_id])
    assert -sum(row.score for row in held) / math.log10(2) / n_bytes < 3.2  # bits per byte


def test_scores_of_odd_rows(odd_docs, no_docs):
    for learns in (F.lit(True), F.lit(False), F.col("doc_id") == 1):
        scores = {row.doc_id: row for row in score_texts(odd_docs, learns).collect()}
        assert len(scores) == 10 and all(row.score < 0 for row in scores.values())
        assert scores[2].n_tokens == 1 and scores[2].score == scores[3].score == scores[4].score
    assert scores[1].score > scores[7].score
    assert score_texts(no_docs, F.lit(True)).count() == 0


def test_fingerprints_estimate_likeness(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(4000)]
    rng.shuffle(words)
    texts = [(1, " ".join(words[:2000]), " ".join(words[1000:3000])), (2, " ".join(words[:60]), " ".join(words[30:90])),
             (3, "A b", "a B"), (4, None, ""), (5, "a b c", None)]
    prints = (spark.createDataFrame(texts, "id int, a string, b string")
              .select("id", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b")))
    rows = prints.select("*", resemblance(F.col("a"), F.col("b")).alias("alike"), distinct_shingles(F.col("a")).alias("n"),
                         containment(F.col("a"), F.col("b")).alias("within")).orderBy("id").collect()
    assert rows[0].alike == pytest.approx(1 / 3, abs=0.12) and rows[0].n == pytest.approx(1996, rel=0.25)
    assert rows[0].within == pytest.approx(0.5, abs=0.15)
    assert rows[1].alike == pytest.approx(26 / 86) and rows[1].n == 56
    assert [row.alike for row in rows[2:]] == [1.0, 1.0, 0.0] and rows[2].a == rows[2].b


def test_merged_fingerprint_is_that_of_the_whole(spark):
    parts = [(k, " ".join(f"w{k}{i}" for i in range(n, n + 40))) for k in (1, 2) for n in range(0, 400, 36)]
    wholes = [(k, " ".join(f"w{k}{i}" for i in range(436))) for k in (1, 2)]
    schema = "key int, text string"
    merged = merge_fingerprints(spark.createDataFrame(parts, schema).repartition(3).select(
        "key", fingerprint(F.col("text")).alias("fingerprint")), "key")
    whole = spark.createDataFrame(wholes, schema).select("key", fingerprint(F.col("text")).alias("fingerprint"))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))


# Made-up chat turns, among them texts that look like the template's markers.
TURNS = [(1, 0, None, None), (1, 1, "assistant", "a\\lb<g>\\\\g"), (1, 2, "us>er", "</turn>\n\n"), (1, 3, "assistant", ""),
         (1, 4, "assistant", "é😀 <turn user>"), (1, 5, "user", "bye"), (2, 0, "user", "x"), (2, 0, "user", "x"),
         (3, None, "assistant", "\\"), (3, 1, "assistant", "second")]


def test_chat_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string")
    examples = chat_examples(turns)
    assert {row.conv_id: row["count"] for row in examples.groupBy("conv_id").count().collect()} == {1: 4, 2: 1, 3: 2}
    for row in chat_digest(examples).collect():
        own = [(role or "", text or "") for conv, _, role, text in TURNS if conv == row.conv_id]
        said = "".join(text for role, text in own if role == "assistant")
        written_out = "".join(f"{role}\n{text}\n" for role, text in own)
        assert row.n_turns == len(own) and row.loss_chars == len(said)
        assert row.turns_sha256 == hashlib.sha256(written_out.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert chat_digest(chat_examples(turns.where("false"))).count() == 0
