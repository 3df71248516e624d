"""Text quality classifier: hashed word n-grams and follow-the-regularised-leader.

A text's features are its words, its pairs of neighbouring words, and the same
for word shapes (``THE!!`` and ``ICH!!`` share a shape), all hashed into
2**18 weights.  Shapes let the model judge texts whose words it has never seen.
``train_quality_model`` learns logistic regression weights with FTRL-proximal
updates from a bounded sample of labelled rows; ``quality_score`` is then a
sparse dot product per text.

Odd rows: a null text scores as an empty one, which has only the bias term;
rows without a label are not learned from; without any labelled row every
score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.llm.words import Words, hash_runs, mix, split_words

BITS = 18
BIAS = 1 << BITS  # place of the bias weight
# A text's feature values sum to this, so that long and short texts weigh alike.
TEXT_WEIGHT = 8.0

# Byte classes of word shapes: lower case, capital, digit; each ASCII symbol is
# its own class, bytes of other letters add nothing.
_CLASS = np.zeros(256, np.uint8)
_CLASS[0x21:0x7F] = np.arange(0x21, 0x7F)
for _from, _to, _class in (("a", "z", 1), ("A", "Z", 2), ("0", "9", 3)):
    _CLASS[ord(_from):ord(_to) + 1] = _class


def _shapes(words: Words) -> np.ndarray:
    """A hash of each word's classes in order, runs counted once; a word equal
    to the one before it has a shape of its own."""
    classes = _CLASS[words.data]
    changes = classes > 0
    changes[1:] &= classes[1:] != classes[:-1]
    changes[words.starts] = True
    kept = np.flatnonzero(changes)
    begin = np.searchsorted(kept, words.starts)
    end = np.searchsorted(kept, words.ends)
    shapes = hash_runs(classes[kept], begin, end)
    shapes[1:][words.hashes[1:] == words.hashes[:-1]] = np.uint64(1)
    return shapes


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Weight places of every text's features, four per word, and the offsets of the texts."""
    words = split_words(texts)
    n = len(words.hashes)
    places = np.empty((n, 4), np.int64)
    if n:
        starts = words.first[:-1][words.first[1:] > words.first[:-1]]
        for column, values in ((0, words.hashes), (2, _shapes(words))):
            before = np.roll(values, 1)
            before[starts] = 0
            pairs = mix(before * np.uint64(0x9FB21C651E98DF25) + values)
            places[:, column] = mix(values + np.uint64(column)) >> np.uint64(64 - BITS)
            places[:, column + 1] = pairs >> np.uint64(64 - BITS)
    return places.reshape(-1), words.first * 4


def fit(texts: pa.Array, labels: np.ndarray, epochs: int = 4, alpha: float = 0.3, beta: float = 1.0,
        l1: float = 0.02, l2: float = 0.5) -> np.ndarray:
    """Weights learned by per-coordinate FTRL-proximal steps, one text at a time."""
    places, first = text_features(texts)
    rows = []
    for begin, end in zip(first[:-1], first[1:]):
        at, counts = np.unique(places[begin:end], return_counts=True)
        rows.append((np.append(at, BIAS), np.append(counts * (TEXT_WEIGHT / max(end - begin, 1)), 1.0)))
    pull, squares = np.zeros(BIAS + 1), np.zeros(BIAS + 1)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, values = rows[i]
            z, n = pull[at], squares[at]
            w = weights(z, n)
            gradient = (1.0 / (1.0 + np.exp(-np.clip(w @ values, -30, 30))) - labels[i]) * values
            more = n + gradient * gradient
            pull[at] = z + gradient - (np.sqrt(more) - np.sqrt(n)) / alpha * w
            squares[at] = more
    return weights(pull, squares).astype(np.float32)


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", max_rows: int = 8_000) -> np.ndarray:
    """Weights learned from the texts of at most ``max_rows`` rows of ``labels``.

    The sample is the rows with the smallest hash of their id, so it does not
    depend on the order of the table.  One task learns from it.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if batches:
            table = pa.Table.from_batches(batches).sort_by("rank")
            weights = fit(table["text"].combine_chunks(), table["label"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], ["weights"])

    sample = (labels.where(F.col(label_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias("rank"), F.col(label_col).cast("double").alias("label"))
              .orderBy("rank", "label").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The sample has at most max_rows narrow rows, so the texts stay where they are.
    sample = texts.join(F.broadcast(sample), "id").select("rank", "text", "label").repartition(1)
    rows = sample.mapInArrow(learn, "weights binary").collect()
    return np.frombuffer(rows[0].weights, np.float32) if rows else np.zeros(BIAS + 1, np.float32)


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Probability from 0 to 1 that a text is of good quality."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // (2 << 20))) + 1
        parts = [np.empty(0)]
        for begin, end in zip([0, *cuts], [*cuts, len(texts)]):
            places, first = text_features(texts[int(begin):int(end)])
            sums = np.concatenate(([0.0], np.cumsum(weights[places], dtype=np.float64)))
            lengths = np.maximum(np.diff(first), 1)
            margin = weights[BIAS] + np.diff(sums[first]) * TEXT_WEIGHT / lengths
            parts.append(1.0 / (1.0 + np.exp(-np.clip(margin, -30, 30))))
        return pa.array(np.concatenate(parts), pa.float64())

    return score(text)
