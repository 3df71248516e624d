"""Exact repeated passages across a corpus, found by fixed-block anchors.

A window of ``window`` consecutive words is repeated if the same words also start
anywhere else, in the same text or another.  Every word in a repeated window is
marked, wherever it stands.

A text with exact copies is repeated as a whole.  Its copies look nothing up; they only
answer for the passages they share with other texts.

1. Each text is cut into anchor blocks of half a window, side by side.  Any window
   holds one whole block.  All rolling windows of block length probe the blocks;
   blocks that more than one place has are hits.
2. Around each hit, all full windows that hold the block are looked up in the same
   way.  Those found twice, joined where they overlap, are the maximal repeats.

Lookups go by ranges of word hashes.  A task answers what it sees twice itself and
sends one row a passage onward, so a passage that very many texts share is never
gathered in one place.  Words are compared by 64-bit hashes.

Odd rows: a null or empty text has no words; texts shorter than a window have no
repeats; a repeated row is a repeat like any other; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.llm.stages import broadcast_if_small, written
from grantloom.llm.words import Words, split_words, text_slices, window_hashes, window_starts

# Words about which one range of hashes is built.
RANGE_WORDS = 3_000_000
_SCHEMA = "part int, probes binary, asked binary, texts binary, places binary, known_texts binary, known_places binary"

# What a batch looks up: keys, the text row and word place of each, and which want an answer.
Lookups = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _word_places(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text row and place in the text of every window of ``length`` words."""
    starts = window_starts(words.first, length)
    row = np.searchsorted(words.first, starts, side="right") - 1
    return window_hashes(words.hashes, length)[starts], row, starts - words.first[row]


def _pack_sorted(keys: np.ndarray) -> bytes:
    """Ascending keys as differences, byte plane by byte plane: the high planes are nearly empty
    and cost the compressed shuffle little."""
    steps = np.diff(keys, prepend=keys[:1] * 0)
    return steps.view(np.uint8).reshape(-1, keys.dtype.itemsize).T.tobytes()


def _unpack_sorted(packed: bytes, key_type: str) -> np.ndarray:
    width = np.dtype(key_type).itemsize
    planes = np.frombuffer(packed, np.uint8).reshape(width, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(key_type).reshape(-1), dtype=key_type)


def _send(lookups: Callable[[pa.RecordBatch], Lookups], parts: int, key_type: str):
    """Rows per range of keys: keys to count, keys to answer, and answers known here."""

    def part_of(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(32)) % np.uint64(parts)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in _SCHEMA.split(", ")]
        for batch in text_slices(batches, max_bytes=4 << 20):
            key, row, place, asks = lookups(batch)
            text = batch.column("text_key").to_numpy()[row]
            order = np.argsort(key, kind="stable")
            begins = np.ones(len(key), dtype=bool)
            begins[1:] = key[order][1:] != key[order][:-1]
            first = np.flatnonzero(begins)
            count = np.diff(np.append(first, len(key)))
            twice = np.zeros(len(key), dtype=bool)
            twice[order] = np.repeat(count > 1, count)
            # A key seen once goes onward once, as a question or a probe; one seen
            # more often goes onward as two probes.
            probe = np.repeat(key[order][first[count > 1]], 2)
            probe = np.concatenate([probe, key[~twice & ~asks]])
            probe_part = part_of(probe)
            probe = probe.astype(key_type)
            open_, known = np.flatnonzero(asks & ~twice), np.flatnonzero(asks & twice)

            groups = []
            for values, part in (((probe,), probe_part),
                                 ((key[open_].astype(key_type), text[open_], place[open_].astype(np.uint32)),
                                  part_of(key[open_])),
                                 ((text[known], place[known].astype(np.uint32)), text[known].view(np.uint64) % np.uint64(parts))):
                by_part = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[by_part], np.arange(parts + 1, dtype=np.uint64))
                for v in values:
                    dealt = [v[by_part][a:b] for a, b in zip(cuts[:-1], cuts[1:])]
                    groups.append([_pack_sorted(np.sort(d)) if v is probe else d.tobytes() for d in dealt])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(parts, dtype=np.int32)),
                                              *(pa.array(group, pa.binary()) for group in groups)], names)
    return rows


def _answer(key_type: str):
    """Texts and places of the keys that occur more than once in a range."""

    def answer(table: pa.Table) -> pa.Table:
        def column(name: str, kind) -> np.ndarray:
            return np.frombuffer(b"".join(table[name].to_pylist()), kind)

        probes = np.concatenate([_unpack_sorted(packed, key_type) for packed in table["probes"].to_pylist()])
        asked = column("asked", key_type)
        distinct, count = np.unique(np.concatenate([probes, asked]), return_counts=True)
        found = np.isin(asked, distinct[count > 1])
        text = np.concatenate([column("texts", np.int64)[found], column("known_texts", np.int64)])
        place = np.concatenate([column("places", np.uint32)[found], column("known_places", np.uint32)])
        order = np.argsort(text, kind="stable")
        keys, begin = np.unique(text[order], return_index=True)
        cuts = zip(begin, [*begin[1:], len(text)])
        return pa.table({"text_key": pa.array(keys, pa.int64()),
                         "places": pa.array([place[order[a:b]].tobytes() for a, b in cuts], pa.binary())})
    return answer


def _for_join(found: DataFrame) -> DataFrame:
    """``found``, marked for a broadcast join if its places are few."""
    sizes = F.aggregate(F.transform("places", F.octet_length), F.lit(0), lambda a, b: a + b + 16)
    return broadcast_if_small(found, F.coalesce(sizes, F.lit(0)) + 32)


def _repeated(texts: DataFrame, lookups: Callable[[pa.RecordBatch], Lookups], parts: int, key_type: str,
              name: str) -> DataFrame:
    """``(text_key, places)``: the places of each text whose keys occur more than once."""
    rows = texts.mapInArrow(_send(lookups, parts, key_type), _SCHEMA)
    found = rows.groupBy("part").applyInArrow(_answer(key_type), "text_key bigint, places binary")
    return written(found.groupBy("text_key").agg(F.collect_list("places").alias("places")), name)


def repeated_windows(docs: DataFrame, window: int = 35, text_col: str = "text") -> DataFrame:
    """``(text_key, copied, places)``: first words of the repeated windows of each text that has any.

    ``text_key`` is the text's ``xxhash64``; ``places`` is a list of packed unsigned
    32-bit integers in no order.  Equal texts share a row: it is ``copied``, which
    stands for all windows, and has no places.
    """
    block = (window + 1) // 2
    texts = docs.where(F.col(text_col).isNotNull()).select(F.xxhash64(text_col).alias("text_key"),
                                                           F.col(text_col).alias("text"))
    copies = written(texts.groupBy("text_key").count().where("count > 1").select("text_key", F.lit(True).alias("copied")),
                     "repeat-copies")
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_bytes // (6 * RANGE_WORDS))

    texts = (texts.join(broadcast_if_small(copies, F.lit(16)), "text_key", "left")
             .select("text_key", "text", F.col("copied").isNotNull().alias("copied")))

    def anchors(batch: pa.RecordBatch) -> Lookups:
        key, row, place = _word_places(split_words(batch.column("text")), block)
        copied = batch.column("copied").to_numpy(zero_copy_only=False)
        return key, row, place, (place % block == 0) & ~copied[row]

    hits = _repeated(texts, anchors, parts, "<u4", "repeat-anchors")

    def around_hits(batch: pa.RecordBatch) -> Lookups:
        words = split_words(batch.column("text"))
        key, row, place = _word_places(words, window)
        copied = batch.column("copied").to_numpy(zero_copy_only=False)
        # Copies have not asked for their hits, so all their windows answer.
        hit = np.append(np.repeat(copied, words.counts), False)
        for text, places in enumerate(batch.column("places").to_pylist()):
            hit[words.first[text] + np.frombuffer(b"".join(places or []), np.uint32).astype(np.int64)] = True
        # The one anchor block that the window holds whole.
        near = hit[words.first[row] + -(-place // block) * block]
        return key[near], row[near], place[near], ~copied[row[near]]

    near_hits = texts.join(_for_join(hits), "text_key", "left").where("copied or places is not null")
    windows = _repeated(near_hits, around_hits, parts, "<u8", "repeat-windows")
    return _for_join(windows.select("text_key", F.lit(False).alias("copied"), "places")
                     .unionAll(copies.select("text_key", "copied", F.lit(None).cast("array<binary>"))))


def without_repeats(docs: DataFrame, window: int = 35, text_col: str = "text", result_col: str = "repeats") -> DataFrame:
    """All rows and columns, and a struct ``(n_words, n_removed, text)`` as ``result_col``.

    Its text has the words outside all repeated windows, joined by single spaces.
    """

    @F.arrow_udf("n_words long, n_removed long, text string")
    def remove(texts: pa.Array, copied: pa.Array, places: pa.Array) -> pa.Array:
        n_words, n_removed, kept = [], [], []
        batch = pa.RecordBatch.from_arrays([texts, copied, places], ["text", "copied", "places"])
        for part in text_slices(iter([batch])):
            words = split_words(part.column("text"))
            change = np.zeros(len(words.hashes) + 1, np.int64)
            for row, found in enumerate(part.column("places").to_pylist()):
                if found:
                    start = words.first[row] + np.unique(np.frombuffer(b"".join(found), np.uint32)).astype(np.int64)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + window, -1)
            whole = part.column("copied").to_numpy(zero_copy_only=False) & (words.counts >= window)
            np.add.at(change, words.first[:-1][whole], 1)
            np.add.at(change, words.first[1:][whole], -1)
            stays = np.cumsum(change)[:-1] == 0
            data = words.data.tobytes()
            for begin, end in zip(words.first[:-1], words.first[1:]):
                left = np.flatnonzero(stays[begin:end]) + begin
                n_words.append(int(end - begin))
                n_removed.append(int(end - begin - len(left)))
                kept.append(b" ".join([data[a:b] for a, b in zip(words.starts[left].tolist(), words.ends[left].tolist())]))
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                           pa.array(kept, pa.binary()).cast(pa.string())],
                                          ["n_words", "n_removed", "text"])

    found = repeated_windows(docs, window, text_col).withColumnsRenamed(
        {"text_key": "_text_key", "copied": "_copied", "places": "_places"})
    return (docs.withColumn("_text_key", F.xxhash64(text_col)).join(found, "_text_key", "left")
            .withColumn(result_col, remove(F.col(text_col), F.coalesce("_copied", F.lit(False)), F.col("_places")))
            .drop("_text_key", "_copied", "_places"))
