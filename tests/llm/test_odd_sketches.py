"""Near-duplicate removal against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from grantloom.llm import odd_sketches
from grantloom.llm.odd_sketches import SLACK, most_differing_bits, near_duplicates, sketch_sets

WORD = re.compile("[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i:i + 2]) for i in range(max(len(words) - 1, 1))} if words else set()


def brute(rows):
    sets = {i: shingles(text) for i, text in rows}
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.fixture(scope="module")
def near_copies():
    """Made-up texts: copies with a few words changed, some of them copied on from copies."""
    rng = random.Random(17)
    texts = []
    for n in (1, 2, 4, 9, 15, 40, 90, 200):
        family = [[f"w{rng.randrange(2000)}" for _ in range(n)]]
        for _ in range(12):
            copy = list(rng.choice(family))
            for _ in range(rng.choice((0, 1, n // 30, n // 20, n // 12))):
                copy[rng.randrange(n)] = f"new{rng.random()}"
            family.append(copy)
        texts += family
    return [(i, " ".join(words)) for i, words in enumerate(texts)]


@pytest.mark.parametrize("limits", [{}, {"BLOCK_SHINGLES": 300, "SHARED_SETS": 2}, {"BUCKET_SETS": 2}])
def test_components_equal_brute_force(spark, monkeypatch, near_copies, limits):
    for name, value in limits.items():
        monkeypatch.setattr(odd_sketches, name, value)
    docs = spark.createDataFrame(near_copies, "doc_id int, text string").repartition(5)
    assert {row[0]: tuple(row[1:]) for row in near_duplicates(docs).collect()} == brute(near_copies)


def test_similar_sets_meet_and_have_close_sketches():
    rng = np.random.default_rng(3)
    limit, close_apart = most_differing_bits(0.8 - SLACK), 0
    for size in (9, 45, 180, 900):
        common = size * 8 // 9  # 8 of 10 elements of the union
        for _ in range(200):
            pool = rng.integers(0, 2**63, 2 * size - common).astype(np.uint64)
            far = rng.integers(0, 2**63, size).astype(np.uint64)
            far[:size // 3] = pool[:size // 3]
            sets = [np.sort(pool[:size]), np.sort(pool[size - common:]), np.sort(far)]
            buckets, sketches = sketch_sets(np.concatenate(sets), np.arange(4) * size)
            assert (buckets[0] == buckets[1]).any()
            assert np.bitwise_count(sketches[0] ^ sketches[1]).sum() <= limit
            close_apart += int(np.bitwise_count(sketches[0] ^ sketches[2]).sum() <= limit)
    assert close_apart < 8


def test_odd_rows(odd_docs, no_docs):
    rows = [(row.doc_id, row.text) for row in odd_docs.collect()]
    found = {row.doc_id: tuple(row)[1:] for row in near_duplicates(odd_docs).collect()}
    assert found == brute(rows)
    assert found[2] == (0, 2, True) and found[6] == (1, 5, False) and found[8][1] == 1
    assert near_duplicates(no_docs).count() == 0
