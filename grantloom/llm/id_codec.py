"""Compressed blocks of token ids: adaptive context mixing and range coding.

A block is self-contained: its model starts afresh, and a CRC-32 guards its ids.
Three models predict the next id: order 2 and order 1 each name the id that last
followed the same two ids or the same id; order 0 spreads over all ids by their
counts so far.  How far each is trusted is learned from how often it was right
at the same confidence, and the mixed distribution drives a range coder.

The ids of a block are laid out in lanes of equal length that are coded side by
side with one shared model, so each step is a few array operations.  All
arithmetic is on integers, so any machine reads what another has written.

Layout, little-endian: ``IDM1``, number of ids, number of lanes, CRC-32 of the
ids, then the number of 32-bit words of each lane, then all words.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"IDM1"
HEADER, HEADER_BYTES = "<4sIII", 16
LANES = 2048
# Widths of the three-way choice and of the ids add up to these powers of two.
CHOICE_BITS, ID_BITS = 12, 20
# Steps between two renewals of the learned widths.
RENEW = 16
_FULL = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOW = np.uint64(0xFFFFFFFF)
_S32 = np.uint64(32)
_ID = (1 << 20) - 1
# A prediction is kept as its id and, above that, a confidence from 0 to 15, which
# grows by one when it was right and halves when it was wrong.
_NEXT = np.array([[t // 2, min(t + 1, 15)] for t in range(16)], np.int64).T.reshape(-1) << 20


class _Model:
    """Predictions for all lanes of a block, shared by coder and decoder."""

    def __init__(self, vocabulary: int, lanes: int):
        self.size = vocabulary
        self.counts = np.ones(vocabulary, np.int64)
        self.after_one = np.zeros(vocabulary, np.int64)
        self.after_two = np.zeros(1 << 18, np.int64)
        self.choices = np.tile(np.array([8, 2, 2], np.int64), 512)
        self.previous = np.zeros(lanes, np.int64)
        self.pair = np.zeros(lanes, np.int64)
        self.steps, self.seen_ids, self.seen_choices = 0, [], []
        self._renew()

    def _renew(self) -> None:
        if self.seen_ids:
            self.counts += 32 * np.bincount(np.concatenate(self.seen_ids), minlength=self.size)
            self.choices += np.bincount(np.concatenate(self.seen_choices), minlength=len(self.choices))
            self.seen_ids, self.seen_choices = [], []
        # Every id, and every choice, keeps a width of at least 1.
        spare = (1 << ID_BITS) - self.size
        below = np.concatenate(([0], np.cumsum(self.counts)))
        self.below = (below * spare // below[-1] + np.arange(self.size + 1)).astype(np.uint64)
        seen = self.choices.reshape(-1, 3)
        widths = seen * ((1 << CHOICE_BITS) - 3) // seen.sum(axis=1, keepdims=True) + 1
        self.literal_widths = widths[:, 0].astype(np.uint64)
        self.known_ends = widths[:, :2].sum(axis=1).astype(np.uint64)

    def predict(self) -> None:
        self.two, self.one = self.after_two[self.pair], self.after_one[self.previous]
        self.second, self.first = self.two & _ID, self.one & _ID
        self.two >>= 20
        self.one >>= 20
        self.context = self.two * 32 + self.one * 2 + (self.second == self.first)
        self.literal = self.literal_widths[self.context]

    def update(self, ids: np.ndarray, choice: np.ndarray) -> None:
        self.after_two[self.pair] = ids | _NEXT[self.two + 16 * (ids == self.second)]
        self.after_one[self.previous] = ids | _NEXT[self.one + 16 * (ids == self.first)]
        self.seen_ids.append(ids)
        self.seen_choices.append(self.context * 3 + choice)
        self.pair = (self.previous * 0x2F0B4C47 + ids * 0x1B873593 >> 7) & 0x3FFFF
        self.previous = ids
        self.steps += 1
        if self.steps % RENEW == 0 or self.steps < RENEW:
            self._renew()


def _leave(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Widths of lanes about to shed their upper word, cut where that word is not yet settled."""
    crossing = (low ^ (low + width - np.uint64(1))) > _LOW
    return np.where(crossing, (~low & _LOW) + np.uint64(1), width) << _S32


def _lanes(n: int) -> int:
    return min(LANES, max(1, n // 64))


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """One block of ids below ``vocabulary``, which is at most 2**19."""
    n = len(ids)
    checksum = zlib.crc32(ids.astype("<u4").tobytes())
    if n == 0:
        return struct.pack(HEADER, MAGIC, 0, 0, checksum)
    lanes = _lanes(n)
    steps = -(-n // lanes)
    table = np.zeros(lanes * steps, np.int64)
    table[:n] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    model = _Model(vocabulary, lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, _FULL)
    words, filled = np.zeros((lanes, steps + 2), np.uint32), np.zeros(lanes, np.int64)
    shift = np.uint64(ID_BITS)
    for row in table:
        model.predict()
        below = model.below[row]
        start, span = model.literal * below, model.literal * (model.below[row + 1] - below)
        choice = np.where(row == model.second, 2, row == model.first)
        hit = np.flatnonzero(choice)
        known = model.known_ends[model.context[hit]]
        second = choice[hit] == 2
        begin = np.where(second, known, model.literal[hit])
        start[hit] = begin << shift
        span[hit] = (np.where(second, np.uint64(1 << CHOICE_BITS), known) - begin) << shift
        width >>= _S32
        low += width * start
        width *= span
        out = np.flatnonzero(width <= _LOW)
        some = low[out]
        words[out, filled[out]] = some >> _S32
        filled[out] += 1
        width[out] = _leave(some, width[out])
        low[out] = some << _S32
        model.update(row, choice)
    lane = np.arange(lanes)
    words[lane, filled], words[lane, filled + 1] = low >> _S32, low & _LOW
    filled += 2
    used = np.arange(words.shape[1]) < filled[:, None]
    return (struct.pack(HEADER, MAGIC, n, lanes, checksum) + filled.astype("<u4").tobytes()
            + words[used].astype("<u4").tobytes())


def decode_block(block: bytes, vocabulary: int) -> np.ndarray:
    """The ids of a block; raises ``ValueError`` if it is damaged."""
    magic, n, lanes, checksum = struct.unpack_from(HEADER, block)
    if magic != MAGIC or (n > 0 and lanes != _lanes(n)):
        raise ValueError("not a block of token ids")
    if n == 0:
        return np.empty(0, np.int64)
    steps = -(-n // lanes)
    filled = np.frombuffer(block[HEADER_BYTES:HEADER_BYTES + 4 * lanes], "<u4").astype(np.int64)
    if len(block) != HEADER_BYTES + 4 * lanes + 4 * int(filled.sum()):
        raise ValueError("a block of token ids is cut short")
    # Damaged words can lead a lane past its end; zeros stand there.
    words = np.zeros(int(filled.sum()) + steps + 2, np.uint64)
    words[:int(filled.sum())] = np.frombuffer(block, "<u4", offset=HEADER_BYTES + 4 * lanes)
    place = np.cumsum(filled) - filled
    # How far the coded number lies above the low end of each lane's interval.
    above = (words[place] << _S32) | words[place + 1]
    place += 2
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, _FULL)
    model = _Model(vocabulary, lanes)
    table = np.empty((steps, lanes), np.int64)
    shift, top = np.uint64(ID_BITS), np.uint64((1 << (CHOICE_BITS + ID_BITS)) - 1)
    for step in range(steps):
        model.predict()
        width >>= _S32
        target = np.minimum(above // np.maximum(width, np.uint64(1)), top)
        ids = np.searchsorted(model.below, target // model.literal, side="right") - 1
        hit = np.flatnonzero(target >= model.literal << shift)
        ids[hit] = 0
        below = model.below[ids]
        start, span = model.literal * below, model.literal * (model.below[ids + 1] - below)
        choice = np.zeros(lanes, np.int64)
        known = model.known_ends[model.context[hit]]
        second = target[hit] >= known << shift
        choice[hit] = 1 + second
        ids[hit] = np.where(second, model.second[hit], model.first[hit])
        begin = np.where(second, known, model.literal[hit])
        start[hit] = begin << shift
        span[hit] = (np.where(second, np.uint64(1 << CHOICE_BITS), known) - begin) << shift
        start *= width
        above -= start
        low += start
        width *= span
        out = np.flatnonzero(width <= _LOW)
        some = low[out]
        width[out] = _leave(some, width[out])
        low[out] = some << _S32
        above[out] = (above[out] << _S32) | words[np.minimum(place[out], len(words) - 1)]
        place[out] += 1
        table[step] = ids
        model.update(table[step], choice)
    result = table.T.reshape(-1)[:n]
    if zlib.crc32(result.astype("<u4").tobytes()) != checksum:
        raise ValueError("a block of token ids is damaged")
    return result
