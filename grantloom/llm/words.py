"""Words of whole text columns as arrays.

A word is a run of bytes other than space and 0x09-0x0D.  ``split_words``
works on the UTF-8 buffer of an Arrow column, so a batch of documents costs a
few array passes and no Python object per word.  Equal words have equal 64-bit
hashes; different words collide with probability 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = np.asarray(x, dtype=np.uint64).copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed)) | np.uint64(1)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending; for large arrays far faster than ``np.unique``."""
    values = np.sort(values)
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


_BYTE_VALUES = random_words(256, seed=1)


@dataclass
class Words:
    """The words of a batch of texts, in order.

    ``hashes``, ``starts``, ``ends`` have one entry per word (positions in
    ``data``); the words of text ``i`` are ``first[i]:first[i + 1]``.
    """

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def utf8_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its ``n + 1`` offsets; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    payload = texts.buffers()[2]
    data = np.frombuffer(payload, np.uint8) if payload is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Multilinear hash of each byte run ``data[starts[i]:ends[i]]`` (none empty)."""
    if len(starts) == 0:
        return np.empty(0, np.uint64)
    lengths = ends - starts
    begin = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(begin[-1] + lengths[-1]) - np.repeat(begin, lengths)
    multipliers = random_words(int(lengths.max()), seed=2)
    values = _BYTE_VALUES[data[place + np.repeat(starts, lengths)]] * multipliers[place]
    return mix(np.add.reduceat(values, begin) + lengths.astype(np.uint64))


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Find and hash every word; ``lower`` folds A-Z first."""
    data, offsets = utf8_buffer(texts)
    if lower:
        data = _LOWER[data]
    inside = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(stops) + 1
    return Words(data, hash_runs(data, starts, ends), starts, ends, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive entries, one per start.

    Runs are joined from halves, so the cost grows with log2(length).
    """
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    done, size, result, covered = hashes, 1, None, 0
    rest = length
    while True:
        if rest & 1:
            if result is None:
                result, covered = done, size
            else:
                n = len(done) - covered
                result = mix(result[:n] * np.uint64(0xD6E8FEB86659FD93) + done[covered:covered + n])
                covered += size
        rest >>= 1
        if not rest:
            return result[:len(hashes) - length + 1]
        done = mix(done[:-size] * np.uint64(0xA0761D6478BD642F) + done[size:])
        size *= 2


def window_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Starts of the windows that lie within one text, in order."""
    total = int(first[-1])
    if total < length:
        return np.empty(0, np.int64)
    inside = np.ones(total, dtype=bool)
    for back in range(1, length):
        inside[np.maximum(first[1:] - back, first[:-1])[first[1:] > first[:-1]]] = False
    return np.flatnonzero(inside[:total - length + 1])


def text_shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``length`` words, and the offsets of the texts.

    A text with fewer words, but at least one, is a single shingle of all its words.
    """
    counts = words.counts
    short = np.flatnonzero((counts > 0) & (counts < length))
    sizes = np.maximum(counts - length + 1, 0)
    sizes[short] = 1
    first = np.concatenate(([0], np.cumsum(sizes)))
    shingles = np.empty(first[-1], np.uint64)
    whole = np.ones(first[-1], dtype=bool)
    whole[first[short]] = False
    shingles[whole] = window_hashes(words.hashes, length)[window_starts(words.first, length)]
    for n in range(1, length):
        texts = short[counts[short] == n]
        if len(texts):
            shingles[first[texts]] = mix(window_hashes(words.hashes, n)[words.first[texts]] + np.uint64(n))
    return shingles, first


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = (np.cumsum(sizes.astype(np.int64)) - sizes) // max_bytes
        cuts = np.flatnonzero(np.diff(group)) + 1
        for begin, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(int(begin), int(end - begin))
