"""Words of many texts at once, read from Arrow's buffers with numpy.

A batch of texts lies in memory as one run of UTF-8 bytes with row offsets. The functions here find and
hash the words of all rows together, a bounded slice at a time, without a Python loop over rows or words.
Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage return;
A to Z count as a to z.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at a time; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20
_BYTES = np.arange(256, dtype=np.uint8)
LOWERED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
IS_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_BASE = 0x9E3779B97F4A7C15 | 1


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


#: A random-looking 64-bit value for each byte.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    ones = np.ones(length, dtype=np.uint64)
    up, down = ones.copy(), ones.copy()
    up[1:] = np.uint64(_BASE)
    down[1:] = np.uint64(pow(_BASE, -1, 1 << 64))
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    size = SLICE_BYTES + 1
    while size < length:
        size *= 2
    return _powers(size)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """``p`` such that ``(p[j] - p[i]) * inverse_power[i]`` is a hash of ``data[i:j]``."""
    up, _ = powers(len(data) + 1)
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=out[1:])
    return out


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for bounded slices of a text column; null reads as empty."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if len(texts) == 0:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts), first + 60_000)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, word offsets of the rows)."""
    if len(data) == 0:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = IS_SPACE[data]
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[offsets] = True
    solid = ~space
    before = np.ones(len(data), dtype=bool)
    before[1:] = space[:-1]
    after = np.ones(len(data), dtype=bool)
    after[:-1] = space[1:]
    starts = np.flatnonzero(solid & (before | begins[:-1]))
    ends = np.flatnonzero(solid & (after | begins[1:])) + 1
    hashes = prefix_hashes(LOWERED[data])
    _, down = powers(len(data) + 1)
    return mixed((hashes[ends] - hashes[starts]) * down[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``size`` words within a row.

    A row with fewer words has one shingle, all its words; a row without words has none.
    """
    counts = np.diff(offsets)
    rows = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0))
    full = np.flatnonzero(counts >= size)
    long_runs = counts[full] - size + 1
    starts = np.arange(long_runs.sum()) + np.repeat(offsets[full] - (np.cumsum(long_runs) - long_runs), long_runs)
    value = np.full(len(starts), size, dtype=np.uint64)
    for step in range(size):
        value = value * np.uint64(_BASE) + words[starts + step]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short) == 0:
        return rows, mixed(value)
    short_value = counts[short].astype(np.uint64)
    for step in range(size - 1):
        has = counts[short] > step
        word = words[np.where(has, offsets[short] + step, 0)]
        short_value = np.where(has, short_value * np.uint64(_BASE) + word, short_value)
    return np.concatenate([rows, short]), mixed(np.concatenate([value, short_value]))


def distinct_in_rows(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) without repeats, ordered by row and hash; for fewer than 65,536 rows."""
    order = np.argsort(hashes)
    order = order[np.argsort(rows[order].astype(np.uint16), kind="stable")]
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]
