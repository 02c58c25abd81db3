"""Exact top-k search by inner product, through histograms of all scores.

Each pass scores every candidate for every query and counts the scores in bins. The bin that holds a query's
k-th highest score becomes its range for the next pass, until a bin is a single score. The last pass keeps what
reaches this score; of equal scores the smaller ids win. No pair of a query and a candidate leaves a task except
these few, however many candidates tie.

Candidates are dealt out in slices of bounded size, and the queries pass by each slice in batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventstrata.llm.vector_rows import finite_vectors, read_embeddings, whole_matrix
from eventstrata.session import checkpointed

#: Bins of a histogram, a power of two.
BINS = 512
#: Vector components in a slice of candidates, and scores held at a time.
SLICE_COMPONENTS, SCORES_AT_A_TIME = 1 << 22, 1 << 22


class Slice:
    """Candidates of one slice, by ascending id, in a number type that holds every score exactly."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, largest: float):
        order = np.argsort(ids, kind="stable")
        self.kind = np.float32 if largest < 2**23 else np.float64 if largest < 2**52 else np.int64
        self.ids, self.matrix = ids[order], matrix[order].astype(self.kind)

    def tiles(self, ids: np.ndarray, matrix: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """(queries, scores, whether a score counts) for a few queries at a time, a row for each query.

        Rows with the query's own id don't count.
        """
        step = max(1, SCORES_AT_A_TIME // max(1, len(self.ids)))
        width = min(matrix.shape[1], self.matrix.shape[1])
        for first in range(0, len(ids), step):
            some = slice(first, first + step)
            scores = matrix[some, :width].astype(self.kind) @ self.matrix[:, :width].T
            counts = np.ones(scores.shape, dtype=bool)
            begins, ends = (np.searchsorted(self.ids, ids[some], side) for side in ("left", "right"))
            for query in np.flatnonzero(ends > begins):
                counts[query, begins[query] : ends[query]] = False
            yield some, scores, counts


def histograms(width: int) -> Callable:
    """Counts the scores of each query in bins of ``width`` from its ``low`` on.

    Only the highest bins are reported, down to the one in which the slice alone reaches the wanted rank: the
    score sought cannot lie lower.
    """

    def count(candidates: Slice, ids, matrix, low, rank) -> Iterator[pa.RecordBatch]:
        for some, scores, counts in candidates.tiles(ids, matrix):
            bins = scores - low[some, None].astype(candidates.kind)
            bins = bins // width if candidates.kind is np.int64 else bins * candidates.kind(1 / width)
            counts &= (bins >= 0) & (bins < BINS)
            query, at = np.nonzero(counts)
            places = query * BINS + bins[query, at].astype(np.int64)
            found = np.bincount(places, minlength=len(scores) * BINS).reshape(-1, BINS)
            higher = np.cumsum(found[:, ::-1], axis=1)[:, ::-1] - found
            query, at = np.nonzero((found > 0) & (higher < rank[some, None]))
            yield pa.record_batch({"query_id": ids[some][query], "bin": at, "n": found[query, at]})

    return count


def winners(k: int) -> Callable:
    """The candidates that score above a query's ``low``, and the first ``k`` of those that equal it."""

    def select(candidates: Slice, ids, matrix, low, rank) -> Iterator[pa.RecordBatch]:
        for some, scores, counts in candidates.tiles(ids, matrix):
            query, at = np.nonzero(counts & (scores >= low[some, None]))
            score = scores[query, at].astype(np.int64)
            ties = score == low[some][query]
            before = np.cumsum(ties) - ties
            rank_in_ties = before - before[np.searchsorted(query, query)]
            keep = ~ties | (rank_in_ties < k)
            yield pa.record_batch({"query_id": ids[some][query[keep]], "vec_id": candidates.ids[at[keep]], "score": score[keep]})

    return select


def against_all(candidates: DataFrame, queries: DataFrame, n_slices: int, scale: float, largest: float, visit: Callable, schema: str) -> DataFrame:
    """What ``visit`` yields for every slice of candidates and every batch of queries.

    The queries, few against the candidates, are sent to each slice; within a task they follow its candidates.
    """
    nothing = F.lit(None).cast("long")
    held = candidates.select(
        F.pmod(F.monotonically_increasing_id(), F.lit(n_slices)).cast("int").alias("slice"),
        F.lit(False).alias("asks"), "id", "vector", nothing.alias("low"), nothing.alias("rank"),
    )
    asking = queries.select(F.explode(F.sequence(F.lit(0), F.lit(n_slices - 1))).alias("slice"), F.lit(True), "id", "vector", "low", "rank")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, candidates = None, [], None
        for batch in batches:
            key = batch["slice"].to_numpy() * 2 + batch["asks"].to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
            for first, last in zip(cuts[:-1], cuts[1:]):
                part = batch.slice(first, last - first)
                if part.num_rows == 0:
                    continue
                ids, matrix = part["id"].to_numpy(), whole_matrix(part["vector"], scale)
                if number != key[first] // 2:
                    number, waiting, candidates = key[first] // 2, [], None
                if key[first] % 2 == 0:
                    waiting.append((ids, matrix))
                elif waiting or candidates:
                    if candidates is None:
                        width = max(m.shape[1] for _, m in waiting)
                        padded = [np.pad(m, ((0, 0), (0, width - m.shape[1]))) for _, m in waiting]
                        candidates = Slice(np.concatenate([i for i, _ in waiting]), np.concatenate(padded), largest)
                        waiting = []
                    yield from visit(candidates, ids, matrix, part["low"].to_numpy(), part["rank"].to_numpy())

    return held.unionAll(asking).repartition(n_slices, "slice").sortWithinPartitions("slice", "asks").mapInArrow(scan, schema)


def extent(vectors: DataFrame, scale: float) -> tuple[int, float]:
    """(components of all vectors, largest inner product possible between two of them)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = whole_matrix(batch["vector"], scale)
            yield pa.record_batch({"size": [matrix.size], "reach": [float((matrix**2).sum(axis=1).max(initial=0))]})

    size, reach = vectors.mapInArrow(measure, "size long, reach double").agg(F.sum("size"), F.max("reach")).first()
    return size or 0, reach or 0.0


def top_scores(
    table: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest scores of each query among all other rows.

    Components become ``floor(scale * x)``, and the score is the inner product of these whole numbers; shorter
    vectors count as ending with zeros. ``is_query`` is a condition on the id. Rows without an id or with a
    vector that is null or holds null or non-finite components take no part. Rows that share an id are one
    query, the one with the smallest vector, and are not compared with each other; as candidates for other
    queries all of them count. Without other rows a query has no result. Scores of 2**62 or more are an error.
    """
    rows = finite_vectors(table, id_column, vector_column).filter("id IS NOT NULL")
    size, reach = extent(rows, scale)
    if reach >= 2**62:
        raise ValueError("the vectors are too long for exact scores")
    n_slices = max(rows.sparkSession.sparkContext.defaultParallelism, -(-size // SLICE_COMPONENTS))
    width = BINS
    while width < 2 * reach + 1:
        width *= BINS
    queries = rows.withColumnRenamed("id", id_column).filter(is_query).groupBy(F.col(id_column).alias("id")).agg(F.min("vector").alias("vector"))
    queries = checkpointed(queries.select("*", F.lit(-int(reach)).cast("long").alias("low"), F.lit(k).cast("long").alias("rank")))
    while width > 1:
        width //= BINS
        partial = against_all(rows, queries, n_slices, scale, reach, histograms(width), "query_id long, bin long, n long")
        queries = checkpointed(narrowed(queries, partial, width))
    found = against_all(rows, queries, n_slices, scale, reach, winners(k), "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def narrowed(queries: DataFrame, partial: DataFrame, width: int) -> DataFrame:
    """The queries with the bin that holds the wanted rank as their range, and the rank within it.

    With fewer scores than the rank it is the lowest bin that has any.
    """
    bins = partial.groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
    down = Window.partitionBy("query_id").orderBy(F.desc("bin"))
    ranked = bins.withColumn("higher", F.sum("n").over(down) - F.col("n")).join(queries.select(F.col("id").alias("query_id"), "rank"), "query_id")
    chosen = ranked.filter(F.col("higher") < F.col("rank")).groupBy(F.col("query_id").alias("id")).agg(F.min_by(F.struct("bin", "higher"), "bin").alias("chosen"))
    return queries.join(chosen, "id").select(
        "id", "vector", (F.col("low") + F.col("chosen.bin") * width).alias("low"), (F.col("rank") - F.col("chosen.higher")).alias("rank")
    )


def run_top_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most similar vectors of every fiftieth vector."""
    return top_scores(read_embeddings(spark, tables_dir), F.col("vec_id") % 50 == 0)
