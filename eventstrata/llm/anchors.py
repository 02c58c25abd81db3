"""Anchors: places in a text picked by its content, so that copies of a passage are picked alike."""

from __future__ import annotations

import numpy as np

from eventstrata.llm.packed_text import mixed, powers, prefix_hashes

#: Bits of a packed anchor that hold its place in a slice of text.
PLACE_BITS = 26


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` bytes, from ``prefix_hashes`` of the bytes."""
    _, down = powers(len(hashes))
    return mixed((hashes[length:] - hashes[:-length]) * down[: len(hashes) - length])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values.

    Each window is the end of one block of ``width`` values and the start of the next, so running minima
    from both ends of the blocks are enough.
    """
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """(first start, last start, anchor place, anchor hash) of runs of ``length``-byte strings.

    The anchor of a string is the leftmost of its ``gram``-byte parts with the least hash. Neighbouring starts
    with the same anchor form a run; equal strings have equal anchors at equal distances. Strings lie within
    one row.
    """
    if len(data) < length:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    grams = window_hashes(prefix_hashes(data), gram) >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)
    least = sliding_minimum(grams | np.arange(len(grams), dtype=np.uint64), length - gram + 1)
    new = np.ones(len(least), dtype=bool)
    new[1:] = least[1:] != least[:-1]
    within = np.zeros(len(data) + 1, dtype=np.int32)  # whether a string that starts here ends in its row
    long_rows = np.flatnonzero(np.diff(offsets) >= length)
    np.add.at(within, offsets[long_rows], 1)
    np.add.at(within, offsets[long_rows + 1] - length + 1, -1)
    inside = np.cumsum(within)[: len(least)] > 0
    new |= np.concatenate([[True], inside[1:] != inside[:-1]])
    new[offsets[:-1][offsets[:-1] < len(least)]] = True
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(least)) - 1
    first, last = first[inside[first]], last[inside[first]]
    place = (least[first] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    return first, last, place, least[first] >> np.uint64(PLACE_BITS)
