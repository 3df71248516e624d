import random

import pytest
from pyspark.sql import Row

from brute_annotate import brute_mentions, mentions_of
from grantloom.operators import annotate as A
from grantloom.tables import Tables


def _mentions(spark, base_dir):
    t = Tables(spark, base_dir)
    m = A.annotate_text(t.grant_projects, t.grant_abstracts, t.vocab_terms, t.stop_words)
    return {(r.application_id, r.field, r.line_no, r.token_start, r.token_count, r.term) for r in m.collect()}, m


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_mentions_match_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    got, df = _mentions(spark, base)
    assert df.count() == len(got), "a mention key appears twice"
    assert got == brute_mentions(base)


def _frame(spark, titles, abstracts, vocab, stops):
    projects = spark.createDataFrame([Row(application_id=i, project_title=t) for i, t in titles],
                                     "application_id long, project_title string")
    abs_df = spark.createDataFrame([Row(application_id=i, abstract_text=t, line_no=n) for i, t, n in abstracts],
                                   "application_id long, abstract_text string, line_no long")
    vocab_df = spark.createDataFrame([Row(norm_text=v, db=d, id=i, entry_name=e, score=s) for v, d, i, e, s in vocab],
                                     "norm_text string, db string, id string, entry_name string, score double")
    stop_df = spark.createDataFrame([Row(word=w) for w in stops], "word string")
    return projects, abs_df, vocab_df, stop_df


def test_self_overlap_and_longest_match(spark):
    p, a, v, s = _frame(spark, [(1, "th th th th"), (2, "A small ring, ring-gear")],
                        [(2, "Small-Ring of the gear studies", 7)],
                        [("th th", "EFO", "4", "Repeat", 0.9), ("ring", "MESH", "D1", "Ring", 0.9),
                         ("small ring", "MESH", "D2", "Small Ring", 0.9), ("gear", "HGNC", "11", "GEAR1", 0.9),
                         ("the", "HGNC", "99", "THE1", 0.9), ("the gear", "X", "1", "x", 0.5)],
                        ["the", "of"])
    rows = {(r.application_id, r.field, r.token_start, r.token_count, r.term)
            for r in A.annotate_text(p, a, v, s).collect()}
    assert rows == {(1, "title", 0, 2, "th th"), (1, "title", 2, 2, "th th"),
                    (2, "title", 1, 2, "small ring"), (2, "title", 3, 1, "ring"), (2, "title", 4, 1, "gear"),
                    (2, "abstract", 0, 2, "small ring"), (2, "abstract", 4, 1, "gear")}


@pytest.mark.parametrize("buckets", [A.START_BUCKETS, 3])
def test_long_entries_and_shared_beginnings(spark, monkeypatch, buckets):
    monkeypatch.setattr(A, "START_BUCKETS", buckets)
    rng = random.Random(9)
    # Made-up entries of up to 14 tokens over few words, so that many begin alike.
    entries = {" ".join(rng.choice("abcd") for _ in range(n)) for n in (1, 2, 3, 5, 10, 11, 14) for _ in range(6)} - {"a", "b"}
    texts = [" ".join(rng.choice("abcde") for _ in range(rng.randrange(40))) for _ in range(40)]
    texts += [f"{rng.choice('ab')} {entry} {rng.choice(sorted(entries))}" for entry in sorted(entries)]
    found = A.find_mentions(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), ["id"], "text",
                            spark.createDataFrame([(e, e.count(" ") + 1) for e in entries], "term string, n_tokens int"),
                            partitions=3)
    assert {tuple(r) for r in found.collect()} == {
        (i, *mention) for i, text in enumerate(texts) for mention in mentions_of(text.split(), entries, 14)}


def test_gate_and_untitled(spark):
    # 12 tabs and 9 characters are not annotated; 'ab' + 8 spaces passes the gate.
    p, a, v, s = _frame(spark, [(1, "N/A"), (2, "x")],
                        [(1, "ring ring ring", 1), (2, "\t" * 12, 2), (2, "ring ring", 3), (2, "ring      ", 4)],
                        [("ring", "MESH", "D1", "Ring", 0.9)], [])
    rows = {(r.application_id, r.line_no, r.token_start) for r in A.annotate_text(p, a, v, s).collect()}
    assert rows == {(2, 4, 0)}


def test_ground_ranks_and_records(spark):
    p, a, v, s = _frame(spark, [(1, "cold gear"), (2, "nothing")],
                        [(1, "gear gear gear", 5), (1, "gear gear gear", 5), (1, "short", 6)],
                        [("gear", "MESH", "D3", "Gear", 0.6), ("gear", "HGNC", "11", "GEAR1", 0.9),
                         ("cold", "MESH", "D4", "Cold", 0.7), ("cold", "DOID", "DOID:10", "common cold", 0.7),
                         ("cold", "DOID", "DOID:10", "common cold", 0.7)], [])
    m = A.annotate_text(p, a, v, s)
    ranks = {(r.token_start, r.rank, r.db) for r in A.ground_mentions(m, v).where("field = 'title'").collect()}
    assert ranks == {(0, 1, "DOID"), (0, 2, "MESH"), (1, 1, "HGNC"), (1, 2, "MESH")}
    rec = {(r.application_id, r.record_ord): r for r in A.annotation_records(p, a, m, v).collect()}
    assert sorted(rec) == [(1, 0), (1, 1), (1, 2), (2, 0)]
    assert [x.text for x in rec[(1, 0)].title_annotations] == ["cold", "gear"]
    assert [x.token_start for x in rec[(1, 1)].abstract_annotations] == [0, 1, 2]
    assert rec[(1, 2)].abstract_annotations == []
    assert rec[(2, 0)].title_annotations == [] and rec[(2, 0)].abstract_annotations == []
    assert [x.db for x in rec[(1, 0)].title_annotations[1].matches] == ["HGNC", "MESH"]
