"""Signatures of sets that any two similar sets must share.

Two sets of Jaccard similarity 0.8 or more differ in at most a ninth of their
summed sizes.  Hashing the universe into more segments than that leaves some
segment in which both sets are equal (the pigeonhole principle).  The number of
segments depends on the size, so sets are grouped into size bands; a pair lies in
one band or in two neighbouring ones, and each set takes part in the partition of
its own band and of the band below.

Segments are of two kinds.  An exact segment gives one signature: its content.  A
tolerant segment has twice the share of the universe and also gives the content
without each single element; it may then differ by one and counts twice.
``allocation`` picks their numbers per band by estimated cost.  There are more exact
segments than needed, and a set gives up those with the fewest elements, which
many sets have in common.  Which ones go depends on content alone, so two sets
never give up all that they share.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from math import exp

import numpy as np

from grantloom.llm.words import mix

# Estimated cost of a signature of fewer than two elements, in signatures.
WEAK_COST = 8.0


def band_starts(largest: int) -> np.ndarray:
    """First size of each band, up to beyond ``largest``; sizes a band apart differ by over a quarter."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(starts[-1] * 5 // 4 + 1)
    return np.array([*starts, starts[-1] * 5 // 4 + 1])


@dataclass(frozen=True)
class Allocation:
    exact: int
    tolerant: int


@cache
def allocation(start: int, differing: int) -> Allocation:
    """Segments for sets of about ``start`` elements that differ in up to ``differing``."""
    spare = 1 + differing // 6
    weight = differing + 1 + spare
    share = start / weight
    best = (float("inf"), 0)
    for tolerant in range(min(weight // 2, 3) + 1):
        exact, sent = weight - 2 * tolerant, max(differing + 1 - 2 * tolerant, 0)
        weak = max(exact * exp(-share) * (1 + share) - (exact - sent), 0.0)
        best = min(best, (sent + tolerant * (1 + 2 * share) + WEAK_COST * weak, tolerant))
    return Allocation(weight - 2 * best[1], best[1])


def signatures(elements: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(set number, signature)`` of the sets ``elements[first[i]:first[i + 1]]``, each without repeats."""
    sizes = np.diff(first)
    if not len(elements):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    starts = band_starts(int(sizes.max()))
    own = np.searchsorted(starts, sizes, side="right") - 1
    owners, values = [], []
    for lower in (0, 1):  # the partition of the own band, then of the band below
        band = own - lower
        taking = (sizes > 0) & (band >= 0)
        # The largest partner that this partition has to find for a set.
        partner = np.where(lower, starts[band + 1] - 1, sizes * 5 // 4)
        differing = (sizes + partner) // 9
        taking &= differing > 0
        sets = np.flatnonzero(taking)
        if not len(sets):
            continue
        exact, tolerant = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        for number in np.unique(band[sets]):
            # The most that any pair of this partition differs in.
            reach = int((starts[number + 1] - 1 + min((starts[number + 1] - 1) * 5 // 4, starts[number + 2] - 1)) // 9)
            chosen = allocation(int(starts[number]), reach)
            exact[band == number], tolerant[band == number] = chosen.exact, chosen.tolerant
        repeats = np.where(taking, sizes, 0)
        owner = np.repeat(np.arange(len(sizes)), repeats)
        own_elements = elements[np.repeat(taking, sizes)]
        salted = mix(own_elements + band[owner].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        part = ((salted >> np.uint64(20)) % (exact + 2 * tolerant)[owner].astype(np.uint64)).astype(np.int64)
        part = np.where(part < exact[owner], part, exact[owner] + (part - exact[owner]) // 2)
        segments = np.where(taking, exact + tolerant, 0)
        begin = np.cumsum(segments) - segments
        slot = begin[owner] + part
        total = int(segments.sum())
        content, count = np.zeros(total, np.uint64), np.bincount(slot, minlength=total)
        np.add.at(content, slot, salted)
        slot_owner = np.repeat(np.arange(len(sizes)), segments)
        slot_part = np.arange(total) - begin[slot_owner]
        place = mix((slot_part + 1).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F) + band[slot_owner].astype(np.uint64))
        whole = mix(content + place)

        tolerates = slot_part >= exact[slot_owner]
        at = np.flatnonzero(~tolerates)
        order = at[np.lexsort((whole[at], -count[at], slot_owner[at]))]
        rank = np.arange(len(order)) - np.searchsorted(slot_owner[order], slot_owner[order])
        sent = order[rank < (differing + 1 - 2 * tolerant)[slot_owner[order]]]
        without = np.flatnonzero(tolerates[slot])
        owners += [slot_owner[sent], slot_owner[tolerates], owner[without]]
        values += [whole[sent], whole[tolerates], mix(content[slot[without]] - salted[without] + place[slot[without]])]
    return (np.concatenate(owners), np.concatenate(values)) if owners else (np.empty(0, np.int64), np.empty(0, np.uint64))
