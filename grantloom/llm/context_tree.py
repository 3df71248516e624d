"""Context-tree weighting over bytes.

The next byte is predicted bit by bit.  At every bit, each context of 0 to ``DEPTH``
preceding bytes has its own Krichevsky-Trofimov estimate, and the tree of contexts
weighs them by how well they predicted the training texts: the weight of a context
against its longer continuations is exact, from the closed-form probability of all
bits it has seen.

A *gram* is a byte with the ``DEPTH`` bytes before it, packed into one number with
the nearest context byte highest, so that sorting brings shared contexts together.
The tree below each pair of nearest bytes is computed on its own (``Branches``); the
two levels above it are a small table (``Crown``).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from grantloom.llm.words import Words

DEPTH = 5
SPLIT = 2  # context bytes that decide which branch a gram belongs to
END = 10  # a line feed ends a text and stands before its beginning
_NODES = 256  # places of the bits of one byte: 1, then 2-3, 4-7 ... by the bits before


def text_grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Grams of each text's words, each followed by a space, and its end; with the texts' offsets."""
    texts = len(words.first) - 1
    lengths = words.ends - words.starts
    ends = np.concatenate(([0], np.cumsum(lengths + 1)))
    text = np.repeat(np.arange(texts), words.counts)
    place = ends[:-1] + (text + 1) * DEPTH + text
    stream = np.full(int(ends[-1]) + texts * (DEPTH + 1) + DEPTH, END, np.uint8)
    before = np.cumsum(lengths) - lengths
    letter = np.arange(int(lengths.sum()))
    stream[letter + np.repeat(place - before, lengths)] = words.data[letter + np.repeat(words.starts - before, lengths)]
    stream[place + lengths] = 32
    sizes = np.diff(ends[words.first]) + 1
    first = np.concatenate(([0], np.cumsum(sizes)))
    at = np.arange(first[-1]) + np.repeat((np.arange(texts) + 1) * DEPTH, sizes)
    grams = stream[at].astype(np.uint64)
    for back in range(1, DEPTH + 1):
        grams |= stream[at - back].astype(np.uint64) << np.uint64(8 * (DEPTH + 1 - back))
    return grams, first


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln gamma for x > 0: Stirling's series, shifted up by eight."""
    shift = sum(np.log(x + i) for i in range(8))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y ** 3) - shift


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """ln of the Krichevsky-Trofimov probability of all bits seen."""
    return (_log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0)
            - 1.1447298858494002)


@dataclass
class Level:
    """The bit nodes of all contexts of one length."""

    keys: np.ndarray  # distinct (context, node) as context << 8 | node
    zeros: np.ndarray
    ones: np.ndarray
    place: np.ndarray  # node of each gram at each of its eight bits
    weight: np.ndarray | None = None  # of the context against its continuations


def _bits(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Node and value of the eight bits of each gram's byte, highest first."""
    byte = (grams & np.uint64(255)).astype(np.int64)[:, None]
    shift = np.arange(8)
    return (1 << shift) | (byte >> (8 - shift)), (byte >> (7 - shift)) & 1


def _level(contexts: np.ndarray, nodes: np.ndarray, bits: np.ndarray, counts: np.ndarray) -> Level:
    keys, place = np.unique((contexts[:, None] << np.uint64(8)) | nodes.astype(np.uint64), return_inverse=True)
    place = place.reshape(nodes.shape)
    ones = np.bincount(place.ravel(), (bits * counts[:, None]).ravel(), len(keys))
    total = np.bincount(place.ravel(), np.repeat(counts, 8), len(keys))
    return Level(keys, total - ones, ones, place)


class Branches:
    """The trees below ``SPLIT`` context bytes for a sorted set of distinct grams."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.grams = grams
        self.nodes, self.bits = _bits(grams)
        self.levels = [_level(grams >> np.uint64(8 * (DEPTH + 1 - depth)), self.nodes, self.bits, counts.astype(float))
                       for depth in range(SPLIT, DEPTH + 1)]
        below = None
        for level, longer in zip(self.levels[::-1], [None, *self.levels[:0:-1]]):
            own = log_kt(level.zeros, level.ones)
            if longer is None:
                level.weight, below = np.ones(len(own)), own
                continue
            parent = np.searchsorted(level.keys, ((longer.keys >> np.uint64(16)) << np.uint64(8)) | (longer.keys & np.uint64(255)))
            further = np.bincount(parent, below, len(own))
            level.weight = 1 / (1 + np.exp(np.clip(further - own, -700, 700)))
            below = np.logaddexp(own, further) - np.log(2)
        self.log_weighted = below

    def crown_rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What the levels above need: (nearest byte, node), ln probability and bit counts, summed."""
        top = self.levels[0]
        keys, place = np.unique(((top.keys >> np.uint64(16)) << np.uint64(8)) | (top.keys & np.uint64(255)), return_inverse=True)
        return (keys.astype(np.int64), *(np.bincount(place, values, len(keys))
                                         for values in (self.log_weighted, top.zeros, top.ones)))

    def log10_probabilities(self, crown: np.ndarray) -> np.ndarray:
        """log10 of the probability of each gram's byte after its context."""
        chance = None
        for level in self.levels[::-1]:
            one = (level.ones + 0.5) / (level.zeros + level.ones + 1)
            estimate = np.where(self.bits == 1, one[level.place], 1 - one[level.place])
            weight = level.weight[level.place]
            chance = estimate if chance is None else weight * estimate + (1 - weight) * chance
        nearest = (self.grams >> np.uint64(8 * DEPTH)).astype(np.int64)[:, None]
        share, one, rest = np.moveaxis(crown[nearest, self.nodes], -1, 0)
        return np.log10(np.where(self.bits == 1, one, share - one) + rest * chance).sum(axis=1)


def crown_table(keys: np.ndarray, log_weighted: np.ndarray, zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """How contexts of no and of one byte mix with longer ones, by nearest byte and node.

    Three numbers each: the weight of the two short contexts, the part of it that
    goes to bit 1, and the weight left to the longer contexts.
    """
    further, seen = np.zeros((256, _NODES)), np.zeros((2, 256, _NODES))
    further[keys >> 8, keys & 255] = log_weighted
    seen[0, keys >> 8, keys & 255], seen[1, keys >> 8, keys & 255] = zeros, ones
    own = log_kt(seen[0], seen[1])
    first = 1 / (1 + np.exp(np.clip(further - own, -700, 700)))
    one = (seen[1] + 0.5) / (seen.sum(axis=0) + 1)
    all_seen = seen.sum(axis=1)
    root_own, root_further = log_kt(all_seen[0], all_seen[1]), (np.logaddexp(own, further) - np.log(2)).sum(axis=0)
    root = 1 / (1 + np.exp(np.clip(root_further - root_own, -700, 700)))
    root_one = (all_seen[1] + 0.5) / (all_seen.sum(axis=0) + 1)
    return np.stack([root + (1 - root) * first, root * root_one + (1 - root) * first * one, (1 - root) * (1 - first)], axis=-1)
