"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint holds the ``k`` smallest 48-bit hashes of a text's distinct
five-word shingles (a shorter text is one shingle), as base64.  Two
fingerprints estimate how alike their texts are, how much of one is in the
other and how many distinct shingles a text has; with fewer than ``k`` shingles
the answers are exact.  Fingerprints of parts merge into that of the whole.

A-Z count as lower case.  Odd rows: a null text, and one without words, has the
empty fingerprint; two empty fingerprints are wholly alike, an empty and a
non-empty one not at all.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from grantloom.llm.words import mix, split_words, text_shingles

SHINGLE_WORDS = 5
SIZE = 128
_LARGEST = float(1 << 48)


def _pack(hashes: np.ndarray) -> str:
    return b64encode(hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def unpack(fingerprint: str | None) -> np.ndarray:
    """The hashes of a fingerprint, ascending."""
    packed = np.frombuffer(b64decode(fingerprint or ""), np.uint8).reshape(-1, 6)
    wide = np.zeros((len(packed), 8), np.uint8)
    wide[:, 2:] = packed
    return wide.view(">u8").reshape(-1).astype(np.uint64)


def sketch_texts(texts: pa.Array) -> list[str]:
    shingles, first = text_shingles(split_words(texts, lower=True), SHINGLE_WORDS)
    hashes = mix(shingles) >> np.uint64(16)
    return [_pack(np.unique(hashes[begin:end])[:SIZE]) for begin, end in zip(first[:-1], first[1:])]


def fingerprint(text: Column) -> Column:
    """The fingerprint of each whole text."""

    @F.arrow_udf("string")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // (2 << 20))) + 1
        parts = [sketch_texts(texts[int(a):int(b)]) for a, b in zip([0, *cuts], [*cuts, len(texts)])]
        return pa.array(sum(parts, []), pa.string())

    return sketch(text)


def _resemblance(a: np.ndarray, b: np.ndarray) -> float:
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    lowest = np.union1d(a, b)
    if max(len(a), len(b)) >= SIZE:  # below that both are whole sets
        lowest = lowest[:SIZE]
    return float(np.isin(lowest, np.intersect1d(a, b, assume_unique=True)).sum() / len(lowest))


def _containment(a: np.ndarray, b: np.ndarray) -> float:
    if not len(a):
        return 1.0
    shared, distinct_a, distinct_b = _resemblance(a, b), _distinct(a), _distinct(b)
    return float(min(1.0, shared * (distinct_a + distinct_b) / (1 + shared) / distinct_a))


def _distinct(a: np.ndarray) -> float:
    return float(len(a)) if len(a) < SIZE else (len(a) - 1) * _LARGEST / float(a[-1])


def _compare(measure: Callable[[np.ndarray, np.ndarray], float]) -> Callable[[Column, Column], Column]:
    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([measure(unpack(a), unpack(b)) for a, b in zip(left.to_pylist(), right.to_pylist())],
                        pa.float64())
    return compare


def resemblance(left: Column, right: Column) -> Column:
    """Estimated Jaccard likeness of two texts' shingle sets, 0 to 1."""
    return _compare(_resemblance)(left, right)


def containment(left: Column, right: Column) -> Column:
    """Estimated share of the left text's shingles that the right text has."""
    return _compare(_containment)(left, right)


def distinct_shingles(sketch: Column) -> Column:
    """Estimated number of distinct shingles."""

    @F.arrow_udf("double")
    def estimate(sketches: pa.Array) -> pa.Array:
        return pa.array([_distinct(unpack(s)) for s in sketches.to_pylist()], pa.float64())

    return estimate(sketch)


def merge_fingerprints(parts: DataFrame, key_col: str, fingerprint_col: str = "fingerprint") -> DataFrame:
    """``(key, fingerprint)``: one fingerprint for all parts of a key.

    Each task first merges what it holds, so a key costs the shuffle one row per
    task however many parts it has.
    """
    key_type = parts.schema[key_col].dataType.simpleString()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict = {}
        for batch in batches:
            for key, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                hashes = unpack(packed)
                merged[key] = np.union1d(merged[key], hashes)[:SIZE] if key in merged else hashes
        yield pa.RecordBatch.from_arrays([
            pa.array(list(merged), key_arrow), pa.array([_pack(h) for h in merged.values()], pa.string()),
        ], ["key", "fingerprint"])

    key_arrow = to_arrow_type(parts.schema[key_col].dataType)
    schema = f"key {key_type}, fingerprint string"
    once = parts.select(F.col(key_col).alias("key"), F.col(fingerprint_col).alias("fingerprint"))
    return (once.mapInArrow(merge, schema).repartition("key").mapInArrow(merge, schema)
            .withColumnRenamed("key", key_col))
