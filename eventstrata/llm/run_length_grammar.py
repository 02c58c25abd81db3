"""Longest common extensions from a run-length grammar that recompression builds.

The sequence is shortened in rounds. Block compression gives each stretch of one repeated symbol a new symbol.
Pair compression sorts the symbols into left and right ones and gives each left one with a right one after it a
new symbol. Equal parts of the sequence are cut alike but for a few symbols at their ends, so two places are
compared by climbing to where their symbols cover much, and by going down again where these first differ.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from eventstrata.llm.packed_text import mixed


@dataclass(frozen=True)
class Level:
    """The symbols of a round, and how the next round groups them."""

    symbols: np.ndarray
    group: np.ndarray  # the group of each symbol
    starts: np.ndarray  # the first symbol of each group, and the number of symbols
    blocks: bool  # whether a group is a stretch of one symbol

    def backwards(self) -> Level:
        n, n_groups = len(self.symbols), len(self.starts) - 1
        return Level(self.symbols[::-1], n_groups - 1 - self.group[::-1], n - self.starts[::-1], self.blocks)


def _named(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The same small number for equal pairs of numbers."""
    return np.unique(first * (int(second.max()) + 1) + second, return_inverse=True)[1]


def _grouped(symbols: np.ndarray, begins: np.ndarray, blocks: bool) -> tuple[Level, np.ndarray]:
    """The level with these group beginnings, and the next level's symbols."""
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(symbols))
    level = Level(symbols, np.cumsum(begins) - 1, np.append(starts, len(symbols)), blocks)
    second = ends - starts if blocks else np.where(ends - starts == 2, symbols[ends - 1] + 1, 0)
    return level, _named(symbols[starts], second)


def recompressed(symbols: np.ndarray) -> list[Level]:
    """All levels above a sequence of small whole numbers, up to a single symbol."""
    levels, seed = [], 0
    while len(symbols) > 1:
        begins = np.ones(len(symbols), dtype=bool)
        begins[1:] = symbols[1:] != symbols[:-1]
        if not begins.all():
            level, symbols = _grouped(symbols, begins, True)
            levels.append(level)
        seed += 1
        left = (mixed(symbols.astype(np.uint64) + np.uint64(seed << 40)) & np.uint64(1)).astype(bool)
        rising, falling = left[:-1] & ~left[1:], ~left[:-1] & left[1:]
        pairs = rising if np.count_nonzero(rising) >= np.count_nonzero(falling) else falling
        if pairs.any():
            level, symbols = _grouped(symbols, np.append(True, ~pairs), False)
            levels.append(level)
    return levels


def _advanced(level: Level, a: np.ndarray, b: np.ndarray, climb: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both places moved over equal symbols, until these differ or, when climbing, until both places begin a group."""
    a, b = a.copy(), b.copy()
    differ = np.zeros(len(a), dtype=bool)
    busy = np.arange(len(a))
    while len(busy):
        at, other = a[busy], b[busy]
        if climb:
            begin = (level.starts[level.group[at]] == at) & (level.starts[level.group[other]] == other)
            busy, at, other = busy[~begin], at[~begin], other[~begin]
        same = level.symbols[at] == level.symbols[other]
        differ[busy[~same]] = True
        busy, at, other = busy[same], at[same], other[same]
        step = 1
        if level.blocks:  # the rest of the shorter block is equal
            step = np.minimum(level.starts[level.group[at] + 1] - at, level.starts[level.group[other] + 1] - other)
        a[busy], b[busy] = at + step, other + step
    return a, b, differ


def common_extensions(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols agree from each place of ``a`` and of ``b`` on.

    The places of a pair must differ, and the sequence must end with a symbol that occurs nowhere else.
    """
    begin = a
    waiting, rows = [], np.arange(len(a))
    for level in levels:
        a, b, differ = _advanced(level, a, b, True)
        waiting.append((rows[differ], a[differ], b[differ]))
        rows, a, b = rows[~differ], level.group[a[~differ]], level.group[b[~differ]]
    for level, (stopped, stopped_a, stopped_b) in zip(reversed(levels), reversed(waiting)):
        if len(rows):
            a, b, _ = _advanced(level, level.starts[a], level.starts[b], False)
        rows, a, b = np.append(rows, stopped), np.append(a, stopped_a), np.append(b, stopped_b)
    lengths = np.empty(len(begin), dtype=np.int64)
    lengths[rows] = a - begin[rows]
    return lengths
