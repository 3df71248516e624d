"""Stretches of a text that repeat the same few words over and over.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are
equal) that holds at least ``min_repeats`` periods and ``min_length`` words, and that no
neighbouring word extends.  ``periodic_runs`` lists the runs of every text and gives the
text with only the first period of each.

A run of lag ``d`` equals itself ``d`` words on over a guaranteed overlap.  Lags are taken
in bands, each searched with word sequences as long as the least overlap in it and at least
as long as its greatest lag.  Such a sequence inside a run occurs again exactly one period
on, so only neighbouring occurrences within a text are compared, and their number grows with
the words, however often a sequence occurs.  Each pair found is a seed on the diagonal of its
lag and extended both ways; a table of the furthest word covered per lag passes over seeds
within known runs.  The number of bands grows with the logarithm of the longest text.

Words are compared by 64-bit hashes.  Odd rows: a null text, and one without words, has no
runs and the empty text; repeated rows give repeated rows; an empty table gives an empty
result; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.llm.words import Words, mix, split_words, text_slices, window_hashes

MIN_LENGTH = 6
MIN_REPEATS = 4
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lag_bands(longest: int, min_length: int, min_repeats: int) -> Iterator[tuple[int, int]]:
    """``(first lag, sequence length)`` of each band; its last lag equals the length."""
    lag = 1
    while max(min_length, min_repeats * lag) <= longest:
        # Beyond min_length words, the overlap grows with the lag.
        overlap = min(max(min_length, min_repeats * d) - d for d in range(lag, max(lag, min_length) + 1))
        yield lag, overlap
        lag = overlap + 1


def _seeds(words: Words, lag: int, size: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Words at which a sequence of ``size`` words starts that starts again ``lag`` to ``size`` words on."""
    counts = words.counts
    place = np.flatnonzero(np.repeat(counts >= shortest, counts))
    text = np.searchsorted(words.first, place, side="right") - 1
    fits = place + size <= words.first[text + 1]
    place, text = place[fits], text[fits]
    key = mix(window_hashes(words.hashes, size)[place] + text.astype(np.uint64))
    order = np.argsort(key, kind="stable")
    again = np.flatnonzero(key[order][1:] == key[order][:-1])
    start, apart = place[order[again]], place[order[again + 1]] - place[order[again]]
    fits = (apart >= lag) & (apart <= size) & (text[order[again]] == text[order[again + 1]])
    by_place = np.argsort(start[fits])
    return start[fits][by_place], apart[fits][by_place]


def _equal_ahead(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading entries are equal."""
    most, done, step = min(len(left), len(right)), 0, 32
    while done < most:
        end = min(done + step, most)
        differing = np.flatnonzero(left[done:end] != right[done:end])
        if len(differing):
            return done + int(differing[0])
        done, step = end, 4 * step
    return most


def find_runs(words: Words, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows of text number, start in the text, length and period, in that order."""
    if min_repeats < 3:
        raise ValueError("min_repeats must be at least 3")
    hashes, runs = words.hashes, []
    longest = int(words.counts.max(initial=0))
    for lag, size in lag_bands(longest, min_length, min_repeats):
        covered: dict[int, int] = {}
        starts, lags = _seeds(words, lag, size, max(min_length, min_repeats * lag))
        texts = np.searchsorted(words.first, starts, side="right") - 1
        for start, apart, text in zip(starts.tolist(), lags.tolist(), texts.tolist()):
            if start < covered.get(apart, 0):
                continue
            begin, end = int(words.first[text]), int(words.first[text + 1])
            left = start - _equal_ahead(hashes[begin:start][::-1], hashes[begin:start + apart][::-1])
            covered[apart] = right = start + _equal_ahead(hashes[start:end - apart], hashes[start + apart:end])
            length = right + apart - left
            if length >= max(min_length, min_repeats * apart):
                runs.append((text, left - begin, length, apart))
    found = np.array(runs, np.int64).reshape(-1, 4)
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def _runs_and_rest(min_length: int, min_repeats: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=1 << 20):
            words = split_words(batch.column("text"))
            runs = find_runs(words, min_length, min_repeats)
            text, start, length, period = runs.T
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, words.first[text] + start + period, 1)
            np.add.at(change, words.first[text] + start + length, -1)
            stays = np.flatnonzero(np.cumsum(change)[:-1] == 0)
            cuts = np.searchsorted(stays, words.first)
            data = words.data.tobytes()
            kept = [data[a:b] for a, b in zip(words.starts[stays].tolist(), words.ends[stays].tolist())]
            rest = [b" ".join(kept[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
            offsets = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            listed = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
                [pa.array(start), pa.array(length), pa.array(period)], fields=list(_RUN)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(words.counts), listed, pa.array(rest, pa.binary()).cast(pa.string())],
                ["id", "n_words", "runs", "text"])
    return rows


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, runs, text)``: each text's runs by start and period, and what is left of it.

    A run is ``(start, length, period)`` in words.  The text returned lacks every word that
    some run holds after its first period; the others are joined by single spaces.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        _runs_and_rest(min_length, min_repeats),
        f"id {id_type}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string",
    ).withColumnRenamed("id", id_col)


def run_summary(runs: DataFrame) -> DataFrame:
    """Per text of ``periodic_runs``: how many runs, the longest one, and digests of all runs and of the rest."""
    # The greatest length first, then the least start and period.
    best = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return runs.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))
