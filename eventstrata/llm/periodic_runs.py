"""Periodic runs of words: passages that repeat themselves at least three times in a row.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are equal) that no neighbouring word
extends. Runs of at least ``max(24, 3 * q)`` words are found. For each period, places on a grid are tried that is
so narrow that every such run has one of them followed by eight words which recur ``q`` words later. These grids
thin out as the period grows, so the places add up to a harmonic series. A run-length grammar of the text
(``run_length_grammar``) then tells exactly how far each match extends to both sides.

Words are numbered by their text and a batch of texts is searched at once, so there is no Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstrata.llm.packed_text import IS_SPACE, mixed, text_slices
from eventstrata.llm.rows import text_of
from eventstrata.llm.run_length_grammar import common_extensions, recompressed

MIN_WORDS, MIN_PERIODS = 24, 3
#: Equal words that make a place worth extending.
SEED_WORDS = 8
RUNS_TYPE = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RESULT = pa.struct([("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


def spaced_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words with one space after each: (bytes, byte offsets of the words, word offsets of the rows).

    Every row must end with white space.
    """
    space = IS_SPACE[data]
    keep = ~space
    keep[1:] |= space[1:] & ~space[:-1]
    if len(keep):
        keep[0] = not space[0]
        starts = offsets[:-1]
        keep[starts] = ~space[starts]  # white space at the beginning of a row follows no word of it
    joined = np.where(space, np.uint8(32), data)[keep]
    ends = np.flatnonzero(joined == 32) + 1
    row_bytes = np.append(0, np.cumsum(keep))[offsets]
    return joined, np.append(0, ends), np.searchsorted(ends, row_bytes, side="right")


def word_numbers(joined: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The same small number for equal words."""
    buffers = [None, pa.py_buffer(words.astype(np.int64)), pa.py_buffer(joined)]
    column = pa.Array.from_buffers(pa.large_binary(), len(words) - 1, buffers)
    return column.dictionary_encode().indices.to_numpy().astype(np.int64)


def recurring_places(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word offsets from the first row, periods) of grid places whose next words recur one period later."""
    counts = np.diff(rows)
    seeds, reach = mixed(words.astype(np.uint64)), 1
    while reach < SEED_WORDS and len(seeds) > reach:
        seeds = mixed(seeds[:-reach]) + seeds[reach:]
        reach *= 2
    if reach < SEED_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    row_of = np.repeat(np.arange(len(counts)), counts)
    places, periods = [], []
    for period in range(1, int(counts.max(initial=0)) // MIN_PERIODS + 1):
        grid = max(MIN_WORDS, MIN_PERIODS * period) - period - SEED_WORDS + 1
        later = seeds[period::grid]
        found = np.flatnonzero(seeds[: len(seeds) - period : grid] == later) * grid
        found = found[row_of[found] == row_of[found + period]]
        if len(found):
            places.append(found)
            periods.append(np.full(len(found), period))
    empty = [np.empty(0, np.int64)]
    return np.concatenate(places or empty), np.concatenate(periods or empty)


def find_runs(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Columns (row, start in the row, length, period) of all runs, ordered by row, start and period."""
    places, periods = recurring_places(words, rows)
    if len(places) == 0:
        return np.empty((0, 4), np.int64)
    row_of = np.searchsorted(rows, places, side="right") - 1
    hit = np.unique(row_of)
    # The rows with a match, each between two symbols that occur nowhere else.
    counts = np.diff(rows)[hit]
    begins = np.cumsum(counts + 1) - counts
    n_symbols = int(counts.sum()) + len(hit) + 1
    symbols = np.empty(n_symbols, np.int64)
    borders = np.append(begins - 1, n_symbols - 1)
    symbols[borders] = int(words.max()) + 1 + np.arange(len(borders))
    inside = np.ones(n_symbols, dtype=bool)
    inside[borders] = False
    shift = np.repeat(rows[hit] - (np.cumsum(counts) - counts), counts)
    symbols[inside] = words[np.arange(counts.sum()) + shift]

    levels = recompressed(symbols)
    which = np.searchsorted(hit, row_of)
    left = places - rows[row_of] + begins[which]
    after = common_extensions(levels, left, left + periods)
    last = n_symbols - 1
    before = common_extensions([level.backwards() for level in levels], last - (left + periods - 1), last - (left - 1))
    starts, lengths = left - before - begins[which], before + after + periods
    enough = lengths >= np.maximum(MIN_WORDS, MIN_PERIODS * periods)
    found = np.column_stack([row_of, starts, lengths, periods])[enough]
    # Multiples of a run's period give the same stretch again; the smallest period of a stretch is its own.
    found = found[np.lexsort((found[:, 3], found[:, 2], found[:, 1], found[:, 0]))]
    new = np.append(True, (found[1:, :3] != found[:-1, :3]).any(axis=1))[: len(found)]
    found = found[new]
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def first_periods(runs: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether each word stays when every run is cut down to its first period."""
    begins = rows[runs[:, 0]] + runs[:, 1]
    change = np.zeros(int(rows[-1]) + 1, np.int64)
    np.add.at(change, begins + runs[:, 3], 1)
    np.add.at(change, begins + runs[:, 2], -1)
    return np.cumsum(change)[:-1] == 0


def runs_of(texts: pa.Array) -> Iterator[pa.StructArray]:
    """The runs of each text and the text without their repeats, a bounded slice at a time."""
    large = lambda text: pa.scalar(text, pa.large_string())
    closed = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), ""), large(""), large("\n"))
    for _, data, offsets in text_slices(closed):
        joined, word_offsets, rows = spaced_words(data, offsets)
        words = word_numbers(joined, word_offsets)
        runs = find_runs(words, rows)
        stays = first_periods(runs, rows)
        lengths = np.diff(word_offsets)
        kept = joined[np.repeat(stays, lengths)].tobytes()
        ends = np.append(0, np.cumsum(np.where(stays, lengths, 0)))[rows]
        collapsed = [kept[a : max(a, b - 1)].decode() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        run_offsets = np.searchsorted(runs[:, 0], np.arange(len(rows)))
        values = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], fields=list(_RUN))
        lists = pa.ListArray.from_arrays(pa.array(run_offsets, pa.int32()), values)
        yield pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.string())], fields=list(_RESULT))


def periodic_runs(text: Column) -> Column:
    """A struct of a text's ``runs`` (start, length, period in words, by start and period) and the ``collapsed`` text.

    The collapsed text has its words joined by single spaces, without those that a run repeats.
    """

    @F.arrow_udf(RUNS_TYPE)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = list(runs_of(batch))
            yield pa.concat_arrays(parts) if parts else pa.array([], _RESULT)

    return search(text)


def strongest_run(runs: Column) -> Column:
    """The run with the most repeats (length by period, compared exactly); the first of equal ones, null if none."""
    more = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    return F.reduce(runs, F.try_element_at(runs, F.lit(1)), lambda best, run: F.when(more(run, best), run).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, its strongest run, and digests of all runs and of the collapsed text.

    Null, empty and blank texts have no run; repeated rows and null ids stay as they are, other columns are dropped.
    """
    # The one-element inline keeps the search below from being repeated for each column that uses it.
    found = docs.select("doc_id", F.inline(F.array(periodic_runs(text_of()))))
    best = found.withColumn("best", strongest_run(F.col("runs")))
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    listing = F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), "")
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"best.{name}").alias(name) for name in ("start", "length", "period")],
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(listing, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
