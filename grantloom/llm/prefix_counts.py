"""Exact token counts of every prefix of a text, stored once.

``prefix_token_counts`` keeps, beside a document's token count, one signed byte
per character: by how much the count changes when the prefix grows by that
character.  ``tokens_in_prefix`` and ``longest_prefix`` then answer truncation
and budget questions without the tokenizer.

The table comes from dynamic programming over prefixes.  In byte-pair encoding
two tokens may stand side by side exactly if encoding their joined text gives
them back, so the encoding of a prefix is the encoding of a shorter prefix plus
one fitting last token.  Every prefix thus takes one step from an earlier one.
Tokenizers of other kinds get their counts by encoding each prefix.

White space and changes between letters and signs bound what has to be looked at
together, so the time grows with the length of a text.  Only an unbroken run of letters
with separate accents takes time by the square of its own length.

Odd rows: a null text counts as empty and has no tokens and an empty table;
rows are independent, so repeated rows give repeated results; input columns
other than the id and the text are not read.
"""

from __future__ import annotations

import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import sub

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.llm.tokens import MEMORY_ENTRIES, TextEncoder, chunks, encoder
from grantloom.llm.words import text_slices

# White space other than blanks and line feeds, one character at a time.
_OTHER_BLANKS = regex.compile(r"[^\S \n]")
# Places between letters or digits and signs.  A mark may still join the letter before
# it, and an apostrophe the letters after it, so neither bounds anything.  The dotted
# capital I ends in a mark once it is lower-cased.
_BOUNDS = regex.compile(r"(?<=[\p{L}\p{N}])(?<!\u0130)(?=[^\p{L}\p{N}\p{M}'])|(?<=[^\p{L}\p{N}\p{M}'])(?=[\p{L}\p{N}])")


class PieceCounts:
    """Token counts of every prefix of a word piece, by dynamic programming."""

    def __init__(self, text_encoder: TextEncoder):
        from tokenizers import models

        spec = text_encoder.spec["model"]
        self._suffix = spec["end_of_word_suffix"] or ""
        # What a run of symbols is: 1 a token inside a word, 2 a token at its end,
        # 0 only the beginning of longer tokens.
        self._roles: dict[str, int] = {}
        for token in spec["vocab"]:
            closed = bool(self._suffix) and token.endswith(self._suffix)
            text = token.removesuffix(self._suffix) if closed else token
            self._roles[text] = self._roles.get(text, 0) | (2 if closed else 1 if self._suffix else 3)
            for end in range(1, len(text)):
                self._roles.setdefault(text[:end], 0)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["merges"]]
        self._open = models.BPE(vocab=spec["vocab"], merges=merges)
        self._closed = text_encoder.pieces.tokenize
        self._symbols = text_encoder.pieces.symbols
        self._fits: dict[tuple[str, str], bool] = {}

    def _fit(self, left: str, right: str) -> bool:
        """Whether ``right`` follows ``left`` in an encoding (``left`` may be empty)."""
        pair = (left, right)
        fits = self._fits.get(pair)
        if fits is None:
            if len(self._fits) > 2 * MEMORY_ENTRIES:
                self._fits.clear()
            closed = self._suffix and right.endswith(self._suffix)
            tokenize = self._closed if closed else self._open.tokenize
            found = [t.value for t in tokenize(left + (right.removesuffix(self._suffix) if closed else right))]
            fits = self._fits[pair] = found == ([left, right] if left else [right])
        return fits

    def counts(self, piece: str) -> list[int]:
        """Tokens of ``piece[:1]``, ``piece[:2]`` ... each taken as a whole text."""
        text = self._symbols(piece)
        size, roles, suffix, fits = len(text), self._roles, self._suffix, self._fits
        last, inner, whole = [""] * (size + 1), [0] * (size + 1), [0] * (size + 1)
        for begin in range(size):
            left, count = last[begin], inner[begin] + 1
            for end in range(begin + 1, size + 1):
                token = text[begin:end]
                role = roles.get(token)
                if role is None:
                    break
                if role & 1 and not inner[end]:
                    fit = fits.get((left, token))
                    if self._fit(left, token) if fit is None else fit:
                        last[end], inner[end] = token, count
                if role & 2 and not whole[end]:
                    closed = token + suffix
                    fit = fits.get((left, closed))
                    if self._fit(left, closed) if fit is None else fit:
                        whole[end] = count
        if piece.isascii():
            return whole[1:]
        return [whole[i] for i in np.cumsum([len(c.encode()) for c in piece])]


class PrefixTable:
    """Builds the per-character count changes of whole texts."""

    def __init__(self, text_encoder: TextEncoder):
        self._encoder = text_encoder
        self._pieces = PieceCounts(text_encoder) if text_encoder.pieces else None
        self._known_pieces: dict[str, list[int]] = {}
        self._known: dict[str, bytes] = {"": b""}

    def _by_encoding(self, text: str) -> list[int]:
        prefixes = [text[:end] for end in range(1, len(text) + 1)]
        return [len(ids) // 4 for ids in self._encoder.encode_whole(prefixes)]

    def _piece(self, piece: str) -> list[int]:
        counts = self._known_pieces.get(piece)
        if counts is None:
            if len(self._known_pieces) > MEMORY_ENTRIES:
                self._known_pieces.clear()
            # A contraction such as 're is one piece only once it is complete.
            short = piece[0] == "'" and len(piece) > 1 and piece[1].isalpha()
            counts = self._known_pieces[piece] = self._by_encoding(piece) if short else self._pieces.counts(piece)
        return counts

    def _part(self, part: str) -> list[int]:
        pieces = self._encoder.pieces.cut(part)
        if pieces is None and unicodedata.is_normalized("NFC", part):
            pieces = self._encoder.pieces.cut_any(part)
        if pieces is None or sum(map(len, pieces)) != len(part):
            return self._by_encoding(part)
        counts, before = [], 0
        for piece in pieces:
            counts += [before + n for n in self._piece(piece)]
            before = counts[-1]
        return counts

    def _chunk(self, chunk: str) -> bytes:
        if not self._pieces:
            counts = self._by_encoding(chunk)
        elif self._encoder.pieces.cut(chunk) is not None:
            counts = self._part(chunk)
        else:
            counts, before = [], 0
            for part in self._parts(chunk):
                counts += [before + n for n in self._part(part)]
                before = counts[-1]
        return array("b", map(sub, counts, [0, *counts[:-1]])).tobytes()

    def _parts(self, chunk: str) -> Iterator[str]:
        """Parts of a chunk whose prefixes have the same tokens alone as in the chunk.

        A special string stays with the part before it, which its first characters may join.
        """
        for text, special in self._encoder.pieces.split_special(chunk):
            *parts, last = _BOUNDS.split(text)
            yield from parts
            if last or special:
                yield last + special

    def changes(self, text: str) -> bytes:
        if not self._encoder.by_chunk:
            return self._chunk(text) if text else b""
        known = self._known
        parts = chunks(_OTHER_BLANKS.sub(" ", text) if self._pieces else text)
        for chunk in set(parts).difference(known):
            known[chunk] = self._chunk(chunk)
        packed = b"\0".join(map(known.__getitem__, parts))
        if len(known) > MEMORY_ENTRIES:
            known.clear()
            known[""] = b""
        return packed


@lru_cache(maxsize=2)
def _table(path: str) -> PrefixTable:
    return PrefixTable(encoder(path))


def prefix_token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens, prefix_changes)`` of every whole text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(tokenizer)
        for batch in text_slices(batches):
            texts = pc.fill_null(batch.column("text"), "")
            changes = [table.changes(text) for text in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"),
                pc.binary_length(texts).cast(pa.int64()),
                pa.array([int(np.frombuffer(c, np.int8).sum(dtype=np.int64)) for c in changes], pa.int64()),
                pa.array(changes, pa.binary()),
            ], ["id", "n_bytes", "n_tokens", "prefix_changes"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(count, f"id {id_type}, n_bytes bigint, n_tokens bigint, prefix_changes binary")
            .withColumnRenamed("id", id_col))


def tokens_in_prefix(changes: Column, n_chars: Column) -> Column:
    """Tokens of the text's first ``n_chars`` characters."""

    @F.pandas_udf("long")
    def tokens(table: pd.Series, length: pd.Series) -> pd.Series:
        return pd.Series([int(np.frombuffer(t, np.int8)[:max(n, 0)].sum(dtype=np.int64))
                          for t, n in zip(table, length)], dtype="int64")

    return tokens(changes, n_chars)


def longest_prefix(changes: Column, budget: Column) -> Column:
    """Characters of the longest prefix that has at most ``budget`` tokens."""

    @F.pandas_udf("long")
    def characters(table: pd.Series, limit: pd.Series) -> pd.Series:
        def longest(t: bytes, n: int) -> int:
            fits = np.flatnonzero(np.cumsum(np.frombuffer(t, np.int8), dtype=np.int64) <= n)
            return int(fits[-1]) + 1 if len(fits) else 0
        return pd.Series([longest(t, n) for t, n in zip(table, limit)], dtype="int64")

    return characters(changes, budget)
