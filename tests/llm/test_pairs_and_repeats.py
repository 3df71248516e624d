"""Similarity join, repeated passages and benchmark leaks against brute force."""

import random
import re

import numpy as np
import pytest

from grantloom.llm import similarity_join
from grantloom.llm.decontamination import FingerprintIndex, benchmark_leaks
from grantloom.llm.partition_signatures import signatures
from grantloom.llm.repeats import repeated_windows, without_repeats
from grantloom.llm.similarity_join import similar_documents

WORD = re.compile("[^\x20\x09-\x0D]+")


def random_text(rng, n, vocabulary=3000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def near_copies():
    """Made-up texts: groups of copies with few or many words changed, and a shared passage."""
    rng = random.Random(11)
    passage, texts = random_text(rng, 60), []
    for n in (3, 5, 9, 14, 30, 80, 200, 400):
        original = random_text(rng, n)
        for changes in (0, 0, 1, 1, 2, n // 40, n // 25, n // 10):
            copy = list(original)
            for _ in range(changes):
                copy[rng.randrange(n)] = f"new{rng.random()}"
            texts.append(copy)
    texts += [random_text(rng, 150) + passage + random_text(rng, 20) for _ in range(20)]
    return [(i, " ".join(words)) for i, words in enumerate(texts)]


def brute_components(rows):
    def shingles(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = {i: shingles(text) for i, text in rows}
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_signatures_meet_for_every_similar_pair():
    rng, linked = np.random.default_rng(5), 0
    for _ in range(60):
        sets = []
        for _ in range(10):
            n = int(rng.choice([1, 4, 5, 8, 9, 12, 20, 33, 60, 146, 300]))
            pool = rng.integers(0, 2**63, 2 * n + 4).astype(np.uint64)
            sets.append(np.unique(pool[:n]))
            for _ in range(3):
                kept = rng.permutation(sets[-1])[min(int(rng.integers(0, n // 5 + 2)), len(sets[-1]) - 1):]
                sets.append(np.unique(np.concatenate([kept, pool[n:n + int(rng.integers(0, n // 5 + 2))]])))
        owner, value = signatures(np.concatenate(sets), np.concatenate(([0], np.cumsum([len(s) for s in sets]))))
        sent = [set(value[owner == i].tolist()) for i in range(len(sets))]
        for i, a in enumerate(sets):
            for j in range(max(i - 3, 0), i):
                common = len(np.intersect1d(a, sets[j]))
                union = len(a) + len(sets[j]) - common
                if 100 * common >= 80 * union and common < union:
                    linked += 1
                    assert sent[i] & sent[j]
    assert linked > 300


def test_groups_equal_brute_force(spark, near_copies):
    found = similar_documents(spark.createDataFrame(near_copies, "doc_id bigint, text string")).collect()
    expected = brute_components(near_copies)
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == expected
    assert len({group for _, group in expected.values()}) < len(expected) - 20


def test_groups_too_large_for_one_task(spark, near_copies, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK_SHINGLES", 300)
    found = similar_documents(spark.createDataFrame(near_copies, "doc_id bigint, text string")).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == brute_components(near_copies)


def test_similarity_of_odd_rows(odd_docs, no_docs):
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in similar_documents(odd_docs).collect()}
    assert found == brute_components([(row.doc_id, row.text) for row in odd_docs.collect()])
    assert found[8][1] == 1 and found[6][1] == 5 and found[2] == (0, 2) and found[3] == (0, 3)
    assert similar_documents(no_docs).count() == 0


def brute_kept(texts, window):
    lists = [WORD.findall(text or "") for text in texts]
    seen = {}
    for words in lists:
        for i in range(len(words) - window + 1):
            seen[tuple(words[i:i + window])] = seen.get(tuple(words[i:i + window]), 0) + 1
    result = []
    for words in lists:
        gone = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i:i + window])] > 1:
                gone.update(range(i, i + window))
        result.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return result


@pytest.mark.parametrize("window", [6, 7, 35])
def test_repeats_equal_brute_force(spark, near_copies, window):
    rng = random.Random(4)
    passage = random_text(rng, 50)
    texts = [text for _, text in near_copies]
    texts += [" ".join([*random_text(rng, rng.randrange(40)), *passage[rng.randrange(15):], *random_text(rng, 9)])
              for _ in range(30)]
    texts += [" ".join(passage * 2), "again and " * 60]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(5)
    found = {row.doc_id: tuple(row.repeats) for row in without_repeats(docs, window).collect()}
    assert [found[i] for i in range(len(texts))] == brute_kept(texts, window)


def test_copies_of_a_text_store_no_place_twice(spark):
    rng = random.Random(6)
    copied, short = random_text(rng, 120), random_text(rng, 20)
    texts = [" ".join(copied)] * 300 + [" ".join(short)] * 50
    texts += [" ".join([*random_text(rng, 30), *copied[40:90], *random_text(rng, 30)]), " ".join(random_text(rng, 90))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(6)
    found = {row.doc_id: tuple(row.repeats) for row in without_repeats(docs).collect()}
    assert [found[i] for i in range(len(texts))] == brute_kept(texts, 35)
    for row in repeated_windows(docs).collect():
        assert sum(map(len, row.places or [])) <= 4 * len(copied)


def test_repeats_of_odd_rows(odd_docs, no_docs):
    rows = without_repeats(odd_docs, 5).orderBy("doc_id").collect()
    assert [tuple(row.repeats) for row in rows] == brute_kept([row.text for row in rows], 5)
    assert rows[0].text_key == "k" and without_repeats(no_docs).count() == 0


def test_shortened_and_edited_items_are_found(spark):
    rng = random.Random(3)

    def weight(words):
        return sum(len(" ".join(words[i:i + 5])) for i in range(len(words) - 4))

    items = [[f"{'x' * rng.randrange(12)}{rng.random()}"[:rng.randrange(5, 20)] + f"n{i}" for i in range(rng.randrange(30, 70))]
             for _ in range(200)]
    texts = []
    for number, item in enumerate(items):
        if number % 4:  # cut short as far as the similarity allows
            kept = next(n for n in range(len(item)) if weight(item[:n]) >= 0.8 * weight(item))
            part = item[:kept]
        else:
            part = [*item[:15], "edited", *item[16:]]
        texts.append(" ".join([*random_text(rng, 50), *part, *random_text(rng, 80)]))
    shared = [weight(item[:15]) + weight(item[16:]) >= 0.8 * weight(item) for item in items]
    expected = {i for i in range(len(items)) if i % 4 or shared[i]}
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id int, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    everything = {(row.doc_id, row.item_id) for row in benchmark_leaks(docs, benchmark, exhaustive=True).collect()}
    assert everything == {(i, i) for i in expected}
    by_fingerprint = {(row.doc_id, row.item_id) for row in benchmark_leaks(docs, benchmark).collect()}
    assert by_fingerprint <= everything and len(by_fingerprint) >= 0.95 * len(everything)


def test_fingerprint_index_finds_everything_within_the_radius():
    rng = np.random.default_rng(6)
    known = rng.integers(0, 2**64, 300, dtype=np.uint64)
    wanted = known[rng.integers(0, 300, 500)]
    for bits in rng.integers(0, 64, (24, 500)).astype(np.uint64):
        wanted = np.where(rng.random(500) < 0.9, wanted ^ (np.uint64(1) << bits), wanted)
    for radius in (0, 1, 12, 19):
        close = np.bitwise_count(wanted[:, None] ^ known) <= radius
        assert set(zip(*FingerprintIndex(known, radius).near(wanted))) == set(zip(*np.nonzero(close)))


def test_leaks_are_found_and_others_left_alone(spark, odd_docs, no_docs):
    rng = random.Random(8)
    items = [" ".join(random_text(rng, n)) for n in (5, 12, 25, 40, 60)]
    changed = items[3].split()
    changed[2] = "other"
    texts = [" ".join([*random_text(rng, 30), item, *random_text(rng, 50)]) for item in [*items, " ".join(changed)]]
    texts += [items[4].upper(), " ".join(items[2].split()[:12]), " ".join(random_text(rng, 300))]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, "one two")], "item_id int, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    leaks = {(row.doc_id, row.item_id): row for row in benchmark_leaks(docs, benchmark).collect()}
    assert set(leaks) == {(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 3), (6, 4)}
    assert (leaks[2, 2].first_word, leaks[2, 2].n_words, leaks[2, 2].similarity) == (30, 25, 1.0)
    odd = {(row.doc_id, row.item_id) for row in benchmark_leaks(odd_docs, benchmark).collect()}
    assert odd == {(5, 92), (6, 92)}
    assert benchmark_leaks(no_docs, benchmark).count() == benchmark_leaks(docs, benchmark.where("false")).count() == 0
