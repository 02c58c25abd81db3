"""Removal of long passages that occur more than once, found with longest-previous-factor arrays.

A string of ``LENGTH`` bytes is repeated when it also starts somewhere else, in any document. Ordering all
suffixes of a corpus in one place is not possible, so they are dealt out first: every string has an anchor, the
part half as long with the least hash, and equal strings have equal anchors. Neighbouring starts with one
anchor are a run. Runs whose anchor occurs once hold nothing repeated; equal runs are repeated as a whole. Only
where different runs share an anchor are suffixes compared: their starts are put in suffix order, and for each
start the previous and next smaller positions in that order tell whether an earlier text has the same string
(the longest previous factor reaches ``LENGTH``). As no longer match is of interest, suffixes are ordered by
their first ``LENGTH`` bytes. A licence or footer in very many documents gives one anchor too many different runs to
order in one place; their starts are dealt out once more, by a 128-bit hash of the string, and matched where they meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstrata.llm.anchors import anchored_runs, window_hashes
from eventstrata.llm.packed_text import mixed, powers, prefix_hashes, text_slices
from eventstrata.llm.rows import read_documents, rows_with, text_of
from eventstrata.session import checkpointed, fresh_dir

LENGTH = 400
#: Different runs with one anchor whose suffixes one task orders, at up to 80 KB each; more are dealt out by string.
RUNS_TOGETHER = 1_000
#: Starts of strings taken at a time from a text that is longer than a slice; an anchor's place has 26 bits.
STARTS_TOGETHER = 1 << 25


def previous_factors(strings: list[bytes]) -> tuple[list[bool], list[bool]]:
    """For strings by position: whether an earlier one is equal, and whether any other one is.

    Takes positions out of the suffix order from last to first, so a position's neighbours are then its
    previous and next smaller positions. The array of common prefixes holds only whether they are whole.
    """
    n = len(strings)
    order = sorted(range(n), key=strings.__getitem__)
    before, after, agrees = [-1] * (n + 1), [n] * (n + 1), [False] * (n + 1)
    for left, right in zip(order, order[1:]):
        before[right], after[left] = left, right
        agrees[right] = strings[left] == strings[right]
    anywhere = [agrees[i] or agrees[after[i]] for i in range(n)]
    earlier = [False] * n
    for i in range(n - 1, -1, -1):
        follower = after[i]
        earlier[i] = agrees[i] or agrees[follower]
        if follower < n:
            before[follower] = before[i]
            agrees[follower] = agrees[follower] and agrees[i]
        if before[i] >= 0:
            after[before[i]] = follower
    return earlier, anywhere


def stretches(flags: list[bool]) -> list[dict[str, int]]:
    """First and last places of runs of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2])]


def text_runs(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """(anchor, digest, row, document, first, starts): runs of docs (row, document, text); the digest stands for a run's bytes."""

    def parts(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(first row, place of the data in it, data, row offsets); a very long text comes in overlapping parts."""
        for row, data, offsets in text_slices(texts):
            if len(offsets) > 2 or len(data) <= STARTS_TOGETHER:
                yield row, 0, data, offsets
                continue
            for begin in range(0, len(data), STARTS_TOGETHER):
                part = data[begin : begin + STARTS_TOGETHER + length - 1]
                yield row, begin, part, np.array([0, len(part)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy(zero_copy_only=False)
            for row, begin, data, offsets in parts(batch.column(1)):
                first, last, place, anchor = anchored_runs(data, offsets, length, gram)
                if len(first) == 0:
                    continue
                hashes = prefix_hashes(data)
                _, down = powers(len(hashes))
                digest = mixed((hashes[last + length] - hashes[first]) * down[first]) ^ mixed((place - first).astype(np.uint64))
                line = np.searchsorted(offsets, first, side="right") - 1
                yield pa.RecordBatch.from_pydict(
                    {
                        "anchor": anchor.astype(np.int64), "digest": digest.view(np.int64), "row": rows[row + line],
                        "document": batch.column(2).take(pa.array(row + line)),
                        "first": (first - offsets[line] + begin).astype(np.int32), "starts": (last - first + 1).astype(np.int32),
                    }
                )

    return docs.select("row", "text", "document").mapInArrow(run, "anchor long, digest long, row long, document long, first int, starts int")


def compared_runs(pieces: DataFrame, length: int) -> DataFrame:
    """(anchor, digest, earlier, anywhere): stretches of repeated starts in runs that share an anchor.

    Takes distinct runs (anchor, digest, order, piece) and reads them anchor by anchor.
    """

    def compare(anchor: int, group: list[tuple]) -> list[dict]:
        group.sort(key=lambda run: (run[0]["document"] is not None, *(value or 0 for value in run[0].values())))
        strings = [piece[i : i + length] for _, _, piece in group for i in range(len(piece) - length + 1)]
        earlier, anywhere = previous_factors(strings)
        out, at = [], 0
        for _, digest, piece in group:
            end = at + len(piece) - length + 1
            out.append({"anchor": anchor, "digest": digest, "earlier": stretches(earlier[at:end]), "anywhere": stretches(anywhere[at:end])})
            at = end
        return out

    stretch = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
    schema = pa.schema([("anchor", pa.int64()), ("digest", pa.int64()), ("earlier", stretch), ("anywhere", stretch)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, group, found = None, [], []
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("anchor", "order", "digest", "piece")]
            for key, *member in zip(*columns):
                if key != anchor and group:
                    found += compare(anchor, group)
                    group = []
                anchor = key
                group.append(tuple(member))
                if len(found) >= 5_000:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found = []
        if group:
            found += compare(anchor, group)
        if found:
            yield pa.RecordBatch.from_pylist(found, schema)

    together = pieces.repartition("anchor").sortWithinPartitions("anchor")
    ranges = "array<struct<first: int, last: int>>"
    return together.mapInArrow(run, f"anchor long, digest long, earlier {ranges}, anywhere {ranges}")


def matched_runs(pieces: DataFrame, length: int) -> DataFrame:
    """The same as ``compared_runs`` for any number of runs with one anchor; runs without repeated starts are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, piece in enumerate(batch.column("piece")):
                content = np.frombuffer(piece.as_buffer(), np.uint8)
                # Two hashes with unrelated values for the bytes; strings are equal where both are.
                string, check = (window_hashes(prefix_hashes(data), length).view(np.int64) for data in (content, ~content))
                member = batch.select(["anchor", "digest", "order"]).take(pa.array(np.full(len(string), i)))
                for name, column in (("start", np.arange(len(string), dtype=np.int32)), ("string", string), ("check", check)):
                    member = member.append_column(name, pa.array(column))
                yield member

    def joined(starts: pa.Array) -> pa.Array:
        out = []
        for places in starts:
            flags = np.zeros(length, dtype=bool)
            flags[places.values.to_numpy()] = True
            out.append(stretches(flags))
        return pa.array(out, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))

    order = pieces.schema["order"].dataType.simpleString()
    starts = pieces.mapInArrow(run, f"anchor long, digest long, order {order}, start int, string long, check long")
    path = fresh_dir(pieces.sparkSession, "run-starts")
    starts.write.parquet(path)
    starts = pieces.sparkSession.read.parquet(path).withColumn("at", F.struct("order", "start"))
    repeated = starts.groupBy("anchor", "string", "check").agg(F.min("at").alias("least"), F.max("at").alias("most")).filter("least != most")
    found = starts.join(repeated, ["anchor", "string", "check"]).groupBy("anchor", "digest").agg(
        F.collect_list(F.when(F.col("at") != F.col("least"), F.col("start"))).alias("earlier"), F.collect_list("start").alias("anywhere")
    )
    ranges = F.arrow_udf(joined, "array<struct<first: int, last: int>>")
    return found.select("anchor", "digest", ranges("earlier").alias("earlier"), ranges("anywhere").alias("anywhere"))


def run_pieces(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """(anchor, digest, order, piece): the bytes of runs (anchor, digest, place, starts), cut from docs (row, document, text)."""
    wanted = runs.groupBy(F.col("place.row").alias("row")).agg(F.collect_list(F.struct("anchor", "digest", "place", "starts")).alias("wanted"))
    content = F.encode("text", "utf-8")
    pieces = rows_with(docs, runs.select("place.row")).join(wanted, "row").select(
        F.explode(
            F.transform(
                "wanted",
                lambda run: F.struct(
                    run["anchor"].alias("anchor"),
                    run["digest"].alias("digest"),
                    run["place"].alias("order"),
                    F.substring(content, run["place"]["first"] + 1, run["starts"] + (length - 1)).alias("piece"),
                ),
            )
        ).alias("run")
    )
    return pieces.select("run.*")


def repeated_ranges(docs: DataFrame, length: int, gram: int, keep_first: bool) -> DataFrame:
    """(row, ranges): byte ranges (start, end) to remove from docs (row, document, text); they may overlap."""
    path = fresh_dir(docs.sparkSession, "text-runs")
    text_runs(docs, length, gram).write.parquet(path)
    runs = docs.sparkSession.read.parquet(path)
    distinct = runs.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), F.min(F.struct("document", "row", "first")).alias("place"), F.max("starts").alias("starts")
    )
    anchors = distinct.groupBy("anchor").agg(F.sum("copies").alias("places"), F.count("*").alias("kinds"))
    shared = checkpointed(distinct.join(anchors.filter("places > 1"), "anchor"))

    few, many = shared.filter(F.col("kinds").between(2, RUNS_TOGETHER)), shared.filter(F.col("kinds") > RUNS_TOGETHER)
    compared = compared_runs(run_pieces(docs, few, length), length).dropDuplicates(["anchor", "digest"])
    if not many.isEmpty():
        compared = compared.unionByName(matched_runs(run_pieces(docs, many, length), length))
    judged = shared.join(compared, ["anchor", "digest"], "left").select("anchor", "digest", "copies", "place", "earlier", "anywhere")

    whole = F.array(F.struct(F.lit(0).alias("first"), (F.col("starts") - 1).alias("last")))
    is_first = (F.col("place.row") == F.col("row")) & (F.col("place.first") == F.col("first"))
    removed = F.when(is_first, F.col("earlier")).otherwise(whole) if keep_first else F.when(F.col("copies") > 1, whole).otherwise(F.col("anywhere"))
    placed = F.transform(
        removed, lambda x: F.struct((F.col("first") + x["first"]).alias("start"), (F.col("first") + x["last"] + length).alias("end"))
    )
    found = runs.join(judged, ["anchor", "digest"]).select("row", placed.alias("ranges")).filter(F.size("ranges") > 0)
    return found.groupBy("row").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))


def without_ranges(contents: pa.Array, ranges: pa.Array) -> pa.Array:
    """The bytes outside the ranges, with the number of bytes and of unbroken spans left out."""
    out = []
    for content, spans in zip(contents, ranges):
        content, spans = content.as_py(), spans.as_py()
        if content is None:
            out.append(None)
            continue
        kept, at, n_spans = [], 0, 0
        end = -1
        for start, stop in sorted((span["start"], span["end"]) for span in spans):
            if start > end:
                kept.append(content[at:start])
                n_spans += 1
            end = max(end, stop)
            at = end
        kept = b"".join([*kept, content[at:]])
        out.append({"n_removed": len(content) - len(kept), "n_spans": n_spans, "kept": kept})
    return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row.

    Removes every byte covered by a string of ``length`` bytes that occurs before (``keep_first``), or that
    occurs anywhere else. The first occurrence is the one in the document with the smallest id, and the first
    one in it. Matches never cross documents, and ``kept`` holds bytes, as a cut can split a character. Null texts
    count as empty. Rows equal in id and text are copies of each other and are cut alike. Extra columns are
    dropped.
    """
    text = text_of()
    docs = docs.select(F.col("doc_id").cast("long").alias("document"), text.alias("text"), F.xxhash64("doc_id", text).alias("row"))
    ranges = checkpointed(repeated_ranges(docs, length, length // 2, keep_first))
    content = F.encode("text", "utf-8")
    cut_out = F.arrow_udf(without_ranges, "struct<n_removed: long, n_spans: long, kept: binary>")
    cut = docs.join(ranges, "row", "left").select(
        F.col("document").alias("doc_id"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        content.alias("content"),
        cut_out(F.when(F.col("ranges").isNotNull(), content), F.col("ranges")).alias("cut"),
    )
    return cut.select(
        "doc_id", "n_bytes",
        F.coalesce("cut.n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("cut.n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("cut.kept", "content").alias("kept"),
    )


def run_remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur more than once."""
    cut = remove_repeats(read_documents(spark, tables_dir), keep_first=False)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
