"""Order MinHash fingerprints: text sketches that follow edit distance.

A text is a sequence of short pieces, and every run of ``K`` pieces is a k-mer. Equal k-mers are told apart by
numbering their occurrences. The numbered k-mers are dealt into ``BINS`` by hash; each bin keeps its ``PICKED``
smallest, puts them back in text order and hashes the tuple. Two texts agree in a bin when they share both the
k-mers and their order, so moved passages count as differences, unlike in a plain set sketch.

Everything is an expression over one row: no shuffle, and equal texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Pieces: runs of characters that are no white space, long runs cut.
PIECE_PATTERN = r"\S{1,16}"
K = 3
BINS = 64
PICKED = 2
#: Hexadecimal digits for each bin; a bin without k-mers is all zeros.
DIGITS = 6
_PLACE_BITS = 24
_BIN_BITS = BINS.bit_length() - 1
_HASH_BITS = 63 - _PLACE_BITS - _BIN_BITS


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, also where it is used for every array element."""
    return F.transform(F.array(value), use)[0]


def run_starts(values: Column, key: Callable[[Column], Column]) -> Column:
    """Places in a sorted array where a new key begins, and its length at the end."""
    places = F.sequence(F.lit(0), F.size(values) - 1)
    new = F.filter(places, lambda i: (i == 0) | (key(F.get(values, i)) != key(F.get(values, i - 1))))
    return F.concat(new, F.array(F.size(values)))


def by_run(values: Column, starts: Column, use: Callable[[Column, Column], Column]) -> Column:
    """An array with ``use(first place, end place)`` for each run."""
    runs = F.slice(starts, F.lit(1), F.size(starts) - 1)
    return F.transform(runs, lambda start, i: use(start, F.get(starts, i + 1)))


def fingerprint(text: Column) -> Column:
    """The fingerprint as ``BINS * DIGITS`` hexadecimal digits; null and empty texts give zeros.

    Places are kept to 24 bits, so in texts of over 16 million pieces the order of far-apart k-mers may be
    taken wrongly, but always in the same way.
    """
    place_of = lambda packed: packed.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    hash_of = lambda packed: F.shiftright(packed, _PLACE_BITS)

    def packed_kmers(pieces: Column) -> Column:
        def packed(piece: Column, i: Column) -> Column:
            kmer = F.xxhash64(piece, *[F.get(pieces, i + step) for step in range(1, K)])
            place = i.cast("long").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
            return F.shiftleft(F.shiftright(kmer, _PLACE_BITS), _PLACE_BITS).bitwiseOR(place)

        return F.sort_array(F.transform(pieces, packed))

    def numbered(kmers: Column, starts: Column) -> Column:
        """bin | hash of k-mer and occurrence | place, sorted."""

        def occurrence(i: Column, start: Column) -> Column:
            kmer = F.get(kmers, i)
            value = F.xxhash64(hash_of(kmer), i - start)
            return F.shiftleft(F.shiftrightunsigned(value, 64 - _BIN_BITS - _HASH_BITS), _PLACE_BITS).bitwiseOR(place_of(kmer))

        of_run = lambda start, end: F.transform(F.sequence(start, end - 1), lambda i: occurrence(i, start))
        return F.sort_array(F.flatten(by_run(kmers, starts, of_run)))

    def tuples(chosen: Column, starts: Column) -> Column:
        """bin -> hash of its smallest k-mers in text order, as (bin, digits)."""

        def of_bin(start: Column, end: Column) -> Column:
            smallest = F.slice(chosen, start + 1, F.least(end - start, F.lit(PICKED)))
            ordered = F.array_sort(F.transform(smallest, lambda x: F.struct(place_of(x), hash_of(x).alias("kmer"))))
            digits = F.lpad(F.lower(F.hex(F.xxhash64(F.transform(ordered, lambda x: x["kmer"])))), 16, "0")
            return F.struct(bin_of(F.get(chosen, start)).cast("int").alias("bin"), F.substring(digits, 1, DIGITS).alias("digits"))

        return by_run(chosen, starts, of_bin)

    bin_of = lambda packed: F.shiftright(packed, _PLACE_BITS + _HASH_BITS)
    empty = "0" * DIGITS

    def laid_out(found: Column) -> Column:
        digits = F.map_from_entries(found)
        return bound(digits, lambda d: F.array_join(F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.coalesce(F.element_at(d, b), F.lit(empty))), ""))

    sketch = bound(
        F.regexp_extract_all(text, F.lit(PIECE_PATTERN), F.lit(0)),
        lambda pieces: bound(
            packed_kmers(pieces),
            lambda kmers: bound(
                run_starts(kmers, hash_of),
                lambda starts: bound(
                    numbered(kmers, starts),
                    lambda chosen: bound(run_starts(chosen, bin_of), lambda bins: laid_out(tuples(chosen, bins))),
                ),
            ),
        ),
    )
    return F.when(F.coalesce(text, F.lit("")).rlike(r"\S"), sketch).otherwise(F.lit(empty * BINS))


def likeness(one: Column, other: Column) -> Column:
    """The share of bins, of those filled in either fingerprint, in which both agree; 1 for equal ones."""
    bins = F.sequence(F.lit(0), F.lit(BINS - 1))
    part = lambda value, b: F.substring(value, b * DIGITS + 1, F.lit(DIGITS))
    empty = F.lit("0" * DIGITS)
    filled = F.size(F.filter(bins, lambda b: (part(one, b) != empty) | (part(other, b) != empty)))
    equal = F.size(F.filter(bins, lambda b: (part(one, b) == part(other, b)) & (part(one, b) != empty)))
    return F.when(one == other, F.lit(1.0)).otherwise(equal / filled)
