"""Documents whose word shingles overlap, found by a grouped prefix join.

Shingles have one global order, rare ones first. Two sets with Jaccard similarity t share at least one
shingle among their first ``n - ceil(t * n) + 1``, their prefixes. Documents with equal sets form one class,
and classes with the same prefix and size form one group. Groups that share a prefix shingle are candidates
if enough shingles follow it in both; these are expanded to their members. As rare shingles come first, near
copies with many edits of their own fail this early. A sketch of 128 bytes then rules out most pairs that only
share a phrase, and each pair left is checked on the whole sets.

Groups of near copies would give all pairs of their members. As components are wanted, each shingle first
offers only the pairs of one group with all others, the one with the fewest rare shingles of its own: it is
likely to be closest to the rest. What these pairs link needs no further pairs among itself.
Then every pair that still lies in different components is checked, so no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstrata.llm.bucket_counts import bucket_counts
from eventstrata.llm.components import connected_components
from eventstrata.llm.packed_text import distinct_in_rows, mixed, shingle_hashes, text_slices, word_hashes
from eventstrata.llm.rows import BROADCAST_IDS, read_documents, rows_with
from eventstrata.session import checkpointed

#: Buckets in which shingle frequencies are counted to order shingles; 8 MB for any corpus.
FREQUENCY_BUCKETS = 1 << 20
#: 64-bit words in the sketch of a set; a power of two.
SKETCH_WORDS = 16
#: Different groups that the shingles of one cluster offer as the one to compare with, at equal places.
PIVOTS = 4


def row_shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the distinct shingles of each row."""
    return distinct_in_rows(*shingle_hashes(*word_hashes(data, offsets), size))


def shingle_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def sketches(rows: np.ndarray, hashes: np.ndarray, n_rows: int) -> np.ndarray:
    """For each row, one bit per hash value range that tells whether an odd number of its shingles fall there.

    ``hashes`` are in order within each row. Each shingle that only one of two sets has changes one bit, so
    sketches differ in at most as many bits as the sets differ in shingles.
    """
    out = np.zeros(n_rows * SKETCH_WORDS, np.uint64)
    if len(rows):
        word = rows * SKETCH_WORDS + (hashes >> np.uint64(65 - SKETCH_WORDS.bit_length())).astype(np.int64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[first]] = np.bitwise_xor.reduceat(np.uint64(1) << (hashes & np.uint64(63)), first)
    return out


def prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, n, set_digest, prefix_digest, prefix, sketch) from docs (doc_id, text).

    ``n`` is the number of distinct shingles; the digests stand for the whole set and for the prefix.
    """
    frequency = bucket_counts(
        docs.select("text"), lambda data, offsets: shingle_bucket(row_shingles(data, offsets, size)[1]), FREQUENCY_BUCKETS
    )
    frequency = np.minimum(frequency, (1 << 31) - 1).astype(np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                n_rows = len(offsets) - 1
                rows, hashes = row_shingles(data, offsets, size)
                n = np.bincount(rows, minlength=n_rows)
                starts = np.cumsum(n) - n
                order = np.lexsort((hashes, frequency[shingle_bucket(hashes)], rows))
                taken = np.where(n > 0, n - (n * percent + 99) // 100 + 1, 0)
                in_prefix = np.arange(len(rows)) - np.repeat(starts, n) < np.repeat(taken, n)
                prefix_rows, prefix = rows[order][in_prefix], hashes[order][in_prefix]

                def digest(of_rows, values):  # an order-free 128-bit sum for each row
                    sums = []
                    for salt in (0x51, 0xA7):
                        running = np.concatenate([[np.uint64(0)], np.cumsum(mixed(values ^ np.uint64(salt)))])
                        ends = np.searchsorted(of_rows, np.arange(n_rows + 1))
                        sums.append(running[ends[1:]] - running[ends[:-1]])
                    return np.stack(sums, axis=1).astype(">u8").tobytes()

                fixed = lambda raw: pa.Array.from_buffers(pa.binary(16), n_rows, [None, pa.py_buffer(raw)]).cast(pa.binary())
                ends = pa.array(np.concatenate([[0], np.cumsum(taken)]).astype(np.int32))
                words = pa.array(np.arange(n_rows + 1, dtype=np.int32) * SKETCH_WORDS)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, n_rows),
                        pa.array(n, pa.int64()),
                        fixed(digest(rows, hashes)),
                        fixed(digest(prefix_rows, prefix)),
                        pa.ListArray.from_arrays(ends, pa.array((prefix & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32))),
                        pa.ListArray.from_arrays(words, pa.array(sketches(rows, hashes, n_rows).view(np.int64))),
                    ],
                    names=["doc_id", "n", "set_digest", "prefix_digest", "prefix", "sketch"],
                )

    schema = "doc_id long, n long, set_digest binary, prefix_digest binary, prefix array<int>, sketch array<long>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """(id, shingles) with the distinct shingle hashes of docs (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                rows, hashes = row_shingles(data, offsets, size)
                ends = pa.array(np.searchsorted(rows, np.arange(len(offsets))).astype(np.int32))
                sets = pa.ListArray.from_arrays(ends, pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sets)), sets], names=["id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "id long, shingles array<long>")


def plausible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches do not differ in more bits than similar sets may in shingles."""
    side = lambda name: classes.select(F.col("member").alias(name), F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"of_{name}"))
    bits = F.zip_with("of_a", "of_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    close = (100 + percent) * differ <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(close).select("a", "b").distinct()


def verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of document ids whose shingle sets are similar enough."""
    pairs = checkpointed(plausible(pairs, classes, percent))
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b"))
    sets = shingle_sets(rows_with(docs, wanted), size).dropDuplicates(["id"])  # one shuffle serves both sides
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"of_{name}"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    few = pairs.count() <= BROADCAST_IDS  # then the sets need to be shuffled for one side of the pairs only
    return side("b").join(F.broadcast(pairs) if few else pairs, "b").join(side("a"), "a").filter(100 * shared >= percent * union).select("a", "b")


def similar_components(
    docs: DataFrame, size: int = 5, percent: int = 75, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row.

    A document's set holds its distinct runs of ``size`` words; one with fewer words has all of them as one
    run. Documents link when ``100 * intersection >= percent * union``; the component is the smallest id
    reachable by links. Texts without words, null ones too, are linked with nothing. Rows with a null id are
    components of their own (null). Rows that repeat an id share a component if their sets are linked.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    table = checkpointed(prefixes(docs, size, percent))
    filled = table.filter("n > 0 AND doc_id IS NOT NULL")
    classes = checkpointed(
        filled.groupBy("set_digest", "n", "prefix_digest").agg(F.min("doc_id").alias("member"), F.first("sketch").alias("sketch"))
    )
    members = checkpointed(
        classes.join(
            classes.groupBy("prefix_digest", "n").agg(F.min("member").alias("grp")), ["prefix_digest", "n"]
        ).select("grp", "member", "n")
    )
    heads = members.filter("grp = member").select(F.col("grp").alias("doc_id"), "n").distinct()
    posted = filled.join(heads, ["doc_id", "n"], "left_semi").select(
        F.posexplode("prefix").alias("place", "shingle"), F.col("doc_id").alias("grp"), "n"
    ).repartition("shingle")
    shared = posted.groupBy("shingle").agg(
        F.min(F.struct("place", F.xxhash64("grp", F.pmod("shingle", F.lit(PIVOTS))).alias("lot"), "grp", "n")).alias("pivot"),
        F.count("*").alias("many"),
    ).filter("many > 1")

    def may_match(x: str, y: str):
        """At their first common shingle, whether enough shingles follow in both sets."""
        most = F.least(F.col(f"{x}n") - F.col(f"{x}place"), F.col(f"{y}n") - F.col(f"{y}place"))
        return 100 * most >= percent * (F.col(f"{x}n") + F.col(f"{y}n") - most)

    lists = checkpointed(posted.join(shared, "shingle").select("shingle", "grp", "n", "place", "pivot"))
    stars = lists.filter((F.col("grp") != F.col("pivot.grp")) & may_match("", "pivot.")).select(
        F.col("pivot.grp").alias("a"), F.col("grp")
    ).distinct()
    within = members.filter("grp <> member").select(F.col("grp").alias("a"), F.col("member").alias("b"))
    pairs = checkpointed(stars.join(members, "grp").select("a", F.col("member").alias("b")).union(within))
    links = checkpointed(verified(pairs, classes, docs, size, percent))

    known = connected_components(links)
    placed = checkpointed(
        members.join(known.withColumnRenamed("id", "member"), "member", "left").withColumn("component", F.coalesce("component", "member"))
    )
    spans = placed.groupBy("grp").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_lists = lists.join(spans, "grp")
    unsettled = open_lists.groupBy("shingle").agg(F.min("low").alias("x"), F.max("high").alias("y")).filter("x <> y")
    rest = open_lists.join(unsettled, "shingle", "left_semi").select("shingle", "grp", "n", "place", "low", "high")
    left, right = rest.alias("l"), rest.alias("r")
    apart = (F.col("l.low") != F.col("r.low")) | (F.col("l.low") != F.col("r.high")) | (F.col("l.low") != F.col("l.high"))
    group_pairs = (
        left.join(right, (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l.grp") < F.col("r.grp")) & apart & may_match("l.", "r."))
        .select(F.col("l.grp").alias("g"), F.col("r.grp").alias("h"))
        .distinct()
        .union(spans.filter("low <> high").select(F.col("grp").alias("g"), F.col("grp").alias("h")))
    )
    of = lambda group, name: placed.select(F.col("grp").alias(group), F.col("member").alias(name), F.col("component").alias(f"c_{name}"))
    more = group_pairs.join(of("g", "a"), "g").join(of("h", "b"), "h").filter("c_a <> c_b AND (g <> h OR a < b)").select("a", "b")
    more = checkpointed(more.join(pairs, ["a", "b"], "left_anti"))
    found = connected_components(links.union(verified(more, classes, docs, size, percent)))

    of_class = classes.select("set_digest", "n", F.col("member").alias("id")).join(found, "id", "left")
    of_class = of_class.select("set_digest", "n", F.coalesce("component", "id").alias("component"))
    return (
        table.select("doc_id", "n", F.when(F.col("doc_id").isNotNull() & (F.col("n") > 0), F.col("set_digest")).alias("set_digest"))
        .join(of_class, ["set_digest", "n"], "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
    )


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """The documents with one left of each component, the one with the smallest id; all columns kept.

    Rows with a null id stay.
    """
    dropped = similar_components(docs, size, percent).filter("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def run_similar_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's component of near copies: five-word shingles, similarity 0.75 or more."""
    return similar_components(read_documents(spark, tables_dir))
