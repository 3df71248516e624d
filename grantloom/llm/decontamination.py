"""Benchmark passages in documents: SimHash windows, then exact similarity.

A document is compared with every benchmark item through windows as long as the
item.  Items and windows have 64-bit SimHashes of their words, weighted by length.
Multi-index blocks find every item whose fingerprint lies within a radius of a
window's; the radius follows from the similarity asked for.  An item found that way
counts if a window holds at least 0.8 of its five-word shingles, weighted by their
length in bytes.  Windows without any shingle of an item of their length cannot reach
that and have no fingerprint.

Fingerprints are estimates, so an altered item can be missed: about one in a hundred
of those close to the threshold, and no unaltered one.  ``exhaustive`` looks items up
by the shingles they share with the whole document instead, which leaves out no match
but compares more texts when many share phrases with the benchmark.

A-Z count as lower case.  Odd rows: null and empty texts and items match nothing;
an item of fewer than five words matches only a document of just these words;
repeated rows give repeated results; ties between windows go to the first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.llm.words import Words, split_words, text_shingles, text_slices

SHINGLE_WORDS = 5
# Items sent to the tasks at a time; a larger benchmark takes several passes.
BLOCK_ITEMS = 20_000
# Pairs of windows and items looked at together.
BLOCK_PAIRS = 2_000_000


def simhash(words: Words, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """SimHash of each run of words ``begin[i]:end[i]``."""
    result = np.zeros(len(begin), np.uint64)
    if not len(begin):
        return result
    low, high = int(begin.min()), int(end.max())
    weight = (words.ends[low:high] - words.starts[low:high]).astype(np.int64)
    total = np.zeros(high - low + 1, np.int64)
    for bit in np.arange(64, dtype=np.uint64):
        sign = ((words.hashes[low:high] >> bit) & np.uint64(1)).astype(np.int64) * 2 - 1
        np.cumsum(sign * weight, out=total[1:])
        result |= (total[end - low] > total[begin - low]).astype(np.uint64) << bit
    return result


def simhash_radius(similarity: float) -> int:
    """Bits in which the fingerprints of two texts this similar differ at most.

    Each bit differs with the probability angle / pi; two standard deviations are added.
    """
    share = math.acos(min(max(similarity, 0.0), 1.0)) / math.pi
    return math.floor(64 * share + 2 * math.sqrt(64 * share * (1 - share)))


class FingerprintIndex:
    """Finds all fingerprints within a Hamming radius.

    Of ``n`` blocks, two fingerprints that differ in fewer than ``2 n`` bits have one in
    which they differ in one bit at most.  Each fingerprint is therefore listed under
    its blocks and under those with one bit changed.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints, self.radius = fingerprints, radius
        self.blocks = []
        for bits in np.array_split(np.arange(64, dtype=np.uint64), radius // 2 + 1):
            mask = np.bitwise_or.reduce(np.uint64(1) << bits)
            changes = np.concatenate([np.zeros(1, np.uint64), np.uint64(1) << bits])
            values = ((fingerprints & mask)[:, None] ^ changes).ravel()
            order = np.argsort(values, kind="stable")
            self.blocks.append((mask, values[order], order // len(changes)))

    def near(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every pair (place in ``wanted``, fingerprint) within the radius; pairs may repeat."""
        pairs = [np.empty((2, 0), np.int64)]
        step = max(1, BLOCK_PAIRS // max(len(self.fingerprints), 1))
        for begin in range(0, len(wanted), step):
            some = wanted[begin:begin + step]
            for mask, values, owner in self.blocks:
                low, high = np.searchsorted(values, some & mask), np.searchsorted(values, some & mask, side="right")
                at = np.repeat(np.arange(len(some)), high - low)
                found = owner[np.arange(len(at)) + np.repeat(high - np.cumsum(high - low), high - low)]
                close = np.bitwise_count(some[at] ^ self.fingerprints[found]) <= self.radius
                pairs.append(np.stack([at[close] + begin, found[close]]))
        return tuple(np.concatenate(pairs, axis=1))


def _shingle_weights(words: Words, first: np.ndarray) -> np.ndarray:
    """Length in bytes of each shingle, in the order of ``text_shingles``."""
    start = np.repeat(words.first[:-1] - first[:-1], np.diff(first)) + np.arange(first[-1])
    last = np.minimum(start + SHINGLE_WORDS, np.repeat(words.first[1:], np.diff(first))) - 1
    return words.ends[last] - words.starts[start]


class ItemIndex:
    """Fingerprints and shingles of one part of the benchmark."""

    def __init__(self, ids: list, texts: pa.Array, similarity: float):
        words = split_words(texts, lower=True)
        shingles, first = text_shingles(words, SHINGLE_WORDS)
        weights = _shingle_weights(words, first)
        self.ids, self.similarity = ids, similarity
        self.size = words.counts
        self.fingerprints = FingerprintIndex(simhash(words, words.first[:-1], words.first[1:]),
                                             simhash_radius(similarity))
        self.shingles, self.weights = [], []
        for begin, end in zip(first[:-1], first[1:]):
            distinct, at = np.unique(shingles[begin:end], return_index=True)
            self.shingles.append(distinct)
            self.weights.append(weights[begin:end][at])
        self.total = np.array([w.sum() for w in self.weights], np.int64)
        # The items that hold each known shingle are entries begin:end of holder.
        held = np.concatenate([np.empty(0, np.uint64), *self.shingles])
        order = np.argsort(held, kind="stable")
        self.known, self.begin, count = np.unique(held[order], return_index=True, return_counts=True)
        self.end = self.begin + count
        self.holder = np.repeat(np.arange(len(ids)), [len(s) for s in self.shingles])[order]
        self.held_weight = np.concatenate([np.empty(0, np.int64), *self.weights])[order]

    def windows(self, place: np.ndarray, known: np.ndarray, n_words: int) -> np.ndarray:
        """Begin and end, in words, of every item-sized window of a text around its known shingles."""
        count = self.end[known] - self.begin[known]
        entry = np.arange(count.sum()) + np.repeat(self.begin[known] - np.cumsum(count) + count, count)
        place, size = np.unique(np.stack([np.repeat(place, count), self.size[self.holder[entry]]]), axis=1)
        starts = np.maximum(size - SHINGLE_WORDS, 0) + 1
        start = np.repeat(place, starts) - np.arange(starts.sum()) + np.repeat(np.cumsum(starts) - starts, starts)
        size = np.repeat(size, starts)
        start = np.clip(start, 0, np.maximum(n_words - size, 0))
        return np.unique(np.stack([start, np.minimum(start + size, n_words)]), axis=1)

    def near_items(self, words: Words, text: int, place: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Items whose fingerprints are near those of a text's windows."""
        begin, end = self.windows(place, known, int(words.counts[text])) + words.first[text]
        return np.unique(self.fingerprints.near(simhash(words, begin, end))[1])

    def sharing_items(self, known: np.ndarray) -> np.ndarray:
        """Items of which a text with these known shingles holds enough, wherever they stand."""
        known = np.unique(known)
        count = self.end[known] - self.begin[known]
        entry = np.arange(count.sum()) + np.repeat(self.begin[known] - np.cumsum(count) + count, count)
        shared = np.bincount(self.holder[entry], self.held_weight[entry], minlength=len(self.ids))
        return np.flatnonzero((shared > 0) & (shared / np.maximum(self.total, 1) >= self.similarity))

    def best_window(self, shingles: np.ndarray, item: int) -> tuple[int, float]:
        """First shingle and similarity of the text's best window as long as the item."""
        length = max(int(self.size[item]) - SHINGLE_WORDS + 1, 1)
        at = np.minimum(np.searchsorted(self.shingles[item], shingles), len(self.shingles[item]) - 1)
        place = np.flatnonzero(self.shingles[item][at] == shingles)
        at = at[place]
        # A shingle counts once a window: where it stands first in it.
        before = np.full(len(place), -1)
        order = np.argsort(at, kind="stable")
        again = at[order][1:] == at[order][:-1]
        before[order[1:][again]] = place[order[:-1][again]]
        change = np.zeros(len(shingles) + 1, np.int64)
        np.add.at(change, np.maximum(before, place - length) + 1, self.weights[item][at])
        np.add.at(change, place + 1, -self.weights[item][at])
        shared = np.cumsum(change)[:max(len(shingles) - length, 0) + 1]
        start = int(np.argmax(shared))
        return start, float(shared[start] / self.total[item])

    def leaks(self, texts: pa.Array, exhaustive: bool) -> list[tuple[int, int, int, int, float]]:
        """``(row, item, first word, words, similarity)``, the best window per text and item."""
        words = split_words(texts, lower=True)
        shingles, first = text_shingles(words, SHINGLE_WORDS)
        if not len(self.known) or not len(shingles):
            return []
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        spots = np.flatnonzero(self.known[at] == shingles)
        cuts = np.searchsorted(spots, first)
        found = []
        for text in np.flatnonzero(np.diff(cuts)).tolist():
            spot = spots[cuts[text]:cuts[text + 1]]
            items = self.sharing_items(at[spot]) if exhaustive else self.near_items(words, text, spot - first[text], at[spot])
            for item in items.tolist():
                if not self.total[item]:
                    continue
                start, score = self.best_window(shingles[first[text]:first[text + 1]], item)
                if score >= self.similarity:
                    length = min(int(self.size[item]), int(words.counts[text]) - start)
                    found.append((text, item, start, length, score))
        return found


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
                    text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
                    exhaustive: bool = False) -> DataFrame:
    """``(id, item_id, first_word, n_words, similarity)``: every item found in every document."""
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id_col).alias("item"), F.col(item_text_col).alias("text"))
    id_type, item_type = docs.schema[id_col].dataType, items.schema["item"].dataType
    schema = (f"id {id_type.simpleString()}, item {item_type.simpleString()}, "
              "first_word bigint, n_words bigint, similarity double")
    parts = max(1, -(-items.count() // BLOCK_ITEMS))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = spark.createDataFrame([], schema)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow()
        index = spark.sparkContext.broadcast(ItemIndex(rows["item"].to_pylist(), rows["text"], similarity))
        item_arrow = rows.schema.field("item").type

        def search(batches: Iterator[pa.RecordBatch], index=index, item_arrow=item_arrow) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                leaks = index.value.leaks(batch.column("text"), exhaustive)
                row, item, first, length, score = zip(*leaks) if leaks else ((),) * 5
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(pa.array(row, pa.int64())),
                    pa.array([index.value.ids[i] for i in item], item_arrow),
                    pa.array(first, pa.int64()), pa.array(length, pa.int64()), pa.array(score, pa.float64()),
                ], ["id", "item", "first_word", "n_words", "similarity"])

        found = found.unionAll(texts.mapInArrow(search, schema))
    return found.withColumnsRenamed({"id": id_col, "item": item_id_col})
