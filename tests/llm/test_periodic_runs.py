"""Periodic runs against a plain search of every start and period."""

import random
import re

import pytest

from grantloom.llm.periodic_runs import lag_bands, periodic_runs

WORD = re.compile("[^\x20\x09-\x0D]+")


def brute_runs(words, min_length=6, min_repeats=4):
    runs, n = [], len(words)
    for period in range(1, n // min_repeats + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(min_length, min_repeats * period):
                stretch = words[start:start + length]
                if not any(stretch[p:] == stretch[:-p] for p in range(1, period)):
                    runs.append((start, length, period))
            start = end + 1
    return sorted(runs)


def brute_rest(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def repetitive(spark):
    """Made-up texts over few words, and texts with repeated passages of many lengths."""
    rng = random.Random(2)
    texts = [" ".join(rng.choice("abc"[:rng.randrange(1, 4)]) for _ in range(rng.randrange(60))) for _ in range(150)]
    for period in (1, 2, 3, 5, 6, 7, 17, 18, 19, 40, 57, 58, 90):
        passage = [f"w{rng.randrange(max(2, period // 2))}" for _ in range(period)]
        for length in (3 * period, 4 * period - 1, 4 * period, 5 * period + 2):
            before, after = ([f"x{rng.random()}" for _ in range(rng.randrange(9))] for _ in range(2))
            texts.append(" ".join(before + (passage * 6)[:length] + after))
    return spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)


@pytest.mark.parametrize("limits", [{}, {"min_length": 2, "min_repeats": 3}, {"min_length": 20, "min_repeats": 5}])
def test_runs_equal_brute_force(repetitive, limits):
    found = {row.doc_id: row for row in periodic_runs(repetitive, **limits).collect()}
    for row in repetitive.collect():
        words = WORD.findall(row.text)
        runs = brute_runs(words, **limits)
        assert [tuple(run) for run in found[row.doc_id].runs] == runs, row.text
        assert found[row.doc_id].text == brute_rest(words, runs)


def test_sequences_reach_every_lag():
    for min_length, min_repeats in ((6, 4), (2, 3), (50, 3)):
        following = 1
        for lag, size in lag_bands(10_000, min_length, min_repeats):
            assert lag == following and size >= lag
            assert all(max(min_length, min_repeats * d) - d >= size for d in range(lag, size + 1))
            following = size + 1


def test_one_word_a_hundred_thousand_times(spark):
    docs = spark.createDataFrame([(1, "go " * 100_000), (2, "go now " * 50_000)], "doc_id int, text string")
    found = {row.doc_id: row for row in periodic_runs(docs).collect()}
    assert [tuple(run) for run in found[1].runs] == [(0, 100_000, 1)] and found[1].text == "go"
    assert [tuple(run) for run in found[2].runs] == [(0, 100_000, 2)] and found[2].text == "go now"


def test_odd_rows(odd_docs, no_docs):
    found = {row.doc_id: row for row in periodic_runs(odd_docs).collect()}
    assert len(found) == odd_docs.count() and periodic_runs(no_docs).count() == 0
    for row in odd_docs.where("doc_id <> 7").collect():
        words = WORD.findall(row.text or "")
        assert found[row.doc_id].runs == [] and found[row.doc_id].text == " ".join(words)
