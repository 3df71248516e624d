"""How often to cut which pattern: the cutting-stock problem on a length histogram.

``plan_patterns`` covers ``demand[w]`` items of each width ``w`` with as few
rolls of ``capacity`` as it can.  It solves the linear program over patterns by
column generation (Gilmore and Gomory): the simplex method keeps one pattern
per width, and a knapsack dynamic program finds the pattern that the current
prices favour most.  Pattern counts are rounded down; the few items left over
are packed best-fit by falling width.  The input is a histogram, so the work
does not depend on the number of items.
"""

from __future__ import annotations

import numpy as np

# Stop once no packing can be better than the current one by more than this share.
TOLERANCE = 2e-3


def best_pattern(widths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The pattern of the highest total price that fits, by dynamic programming."""
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        fitting = np.searchsorted(widths, room, side="right")
        if fitting:
            with_item = prices[:fitting] + value[room - widths[:fitting]]
            best = int(with_item.argmax())
            if with_item[best] > value[room]:
                value[room], choice[room] = with_item[best], best
    pattern = np.zeros(len(widths))
    room = capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= widths[choice[room]]
    return pattern, float(value[capacity])


def relaxed_plan(widths: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often to use each, as fractions."""
    patterns = np.diag((capacity // widths).astype(float))
    inverse = np.diag(1.0 / np.diag(patterns))
    # A tiny different surplus per width keeps the simplex method from cycling.
    target = demand + 1e-6 * np.arange(1, len(widths) + 1)
    used = inverse @ target
    cost = np.ones(len(widths))
    while True:
        prices = cost @ inverse
        if prices.min() < -1e-9:  # covering more than the demand of a width is free
            entering, entering_cost = np.zeros(len(widths)), 0.0
            entering[prices.argmin()] = -1.0
        else:
            entering, value = best_pattern(widths, prices, capacity)
            entering_cost = 1.0
            if value <= 1.0 + TOLERANCE:
                return patterns[:, cost > 0], used[cost > 0]
        step = inverse @ entering
        usable = step > 1e-9
        ratios = np.where(usable, used / np.where(usable, step, 1.0), np.inf)
        leaving = int(ratios.argmin())
        amount = ratios[leaving]
        used -= amount * step
        used[leaving] = amount
        patterns[:, leaving], cost[leaving] = entering, entering_cost
        pivot = inverse[leaving] / step[leaving]
        inverse -= np.outer(step, pivot)
        inverse[leaving] = pivot


def plan_patterns(demand: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """``[(items of each width in one roll, number of rolls), ...]`` covering the demand."""
    widths = np.array(sorted(w for w, n in demand.items() if n), dtype=np.int64)
    if not len(widths):
        return []
    left = np.array([demand[w] for w in widths], dtype=np.int64)
    plan = []
    patterns, used = relaxed_plan(widths, left.astype(float), capacity)
    for pattern, times in zip(patterns.T.astype(np.int64), np.floor(used + 1e-9).astype(np.int64)):
        held = pattern > 0
        rolls = min(int(times), int((left[held] // pattern[held]).min())) if held.any() else 0
        if rolls > 0:
            left -= pattern * rolls
            plan.append(({int(w): int(n) for w, n in zip(widths[held], pattern[held])}, rolls))
    rooms: list[int] = []
    rolls_left: list[dict[int, int]] = []
    for width, count in zip(widths[::-1].tolist(), left[::-1].tolist()):
        for _ in range(count):
            fitting = [(room, i) for i, room in enumerate(rooms) if room >= width]
            room, at = min(fitting, default=(capacity, len(rooms)))
            if at == len(rooms):
                rooms.append(capacity)
                rolls_left.append({})
            rooms[at] = room - width
            rolls_left[at][width] = rolls_left[at].get(width, 0) + 1
    return plan + [(roll, 1) for roll in rolls_left]
