"""Words, windows and shingles against plain Python lists."""

import random
import re

import numpy as np
import pyarrow as pa

from grantloom.llm.words import split_words, text_shingles, window_hashes, window_starts


def same_where_equal(hashes, values):
    """Equal values have equal hashes, different values different ones."""
    by_hash = {}
    for h, value in zip(hashes.tolist(), values, strict=True):
        assert by_hash.setdefault(h, value) == value
    assert len(by_hash) == len(set(values))


def test_words_windows_and_shingles():
    random.seed(3)
    for _ in range(100):
        texts = ["".join(random.choice(["ab", "c", "É", " ", "\n", "\v ", "A"]) for _ in range(random.choice([0, 1, 5, 40])))
                 for _ in range(random.randint(1, 6))]
        lists = [re.findall("[^\x20\x09-\x0D]+", text) for text in texts]
        words = split_words(pa.array([*texts, None], pa.string()))
        assert words.counts.tolist() == [*map(len, lists), 0]
        same_where_equal(words.hashes, sum(lists, []))
        for length in (1, 2, 5, 7):
            windows = [tuple(w[i:i + length]) for w in lists for i in range(len(w) - length + 1)]
            same_where_equal(window_hashes(words.hashes, length)[window_starts(words.first, length)], windows)
            shingles, first = text_shingles(words, length)
            sets = [[tuple(w[i:i + length]) for i in range(max(len(w) - length + 1, 1))] if w else [] for w in lists]
            assert np.diff(first).tolist() == [*map(len, sets), 0]
            same_where_equal(shingles, sum(sets, []))


def test_lower_folds_ascii_only():
    lowered = split_words(pa.array(["AbÉ abÉ abé"]), lower=True).hashes
    assert lowered[0] == lowered[1] != lowered[2]
