"""A text quality classifier: a factorisation machine over hashed words and text statistics.

Every feature has a weight and a short vector; each pair of features adds the product of their values and
of their vectors. With the sum-of-squares identity all pairs together cost one pass over the features:
``sum_{i<j} <v_i, v_j> x_i x_j = (|sum_i v_i x_i|^2 - sum_i |v_i|^2 x_i^2) / 2``.

The model is fitted on a bounded sample of labelled documents (``MAX_TRAINING_ROWS``); every document is
scored over its whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstrata.llm.packed_text import text_slices, word_hashes
from eventstrata.llm.rows import read_documents, text_of

#: Labelled documents used for fitting; they are chosen by a hash of their ids.
MAX_TRAINING_ROWS = 8_000
WORD_BUCKETS = 1 << 13
FACTORS = 8
#: Bytes grouped by kind: upper case, lower case, digits, white space, marks, and parts of other letters.
_CODES = np.arange(256)
BYTE_KIND = np.select(
    [(_CODES >= 65) & (_CODES <= 90), (_CODES >= 97) & (_CODES <= 122), (_CODES >= 48) & (_CODES <= 57),
     (_CODES == 32) | ((_CODES >= 9) & (_CODES <= 13)), _CODES < 128],
    [0, 1, 2, 3, 4], 5,
)
STATISTICS = 10


@dataclass(frozen=True)
class Features:
    """Features of some rows: dense statistics, and word buckets with their values in row order."""

    statistics: np.ndarray
    ends: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


def features(data: np.ndarray, offsets: np.ndarray) -> Features:
    """Shares of byte kinds, sizes, word repetition; and the hashed words, scaled to length 1 for each row."""
    n_rows = len(offsets) - 1
    row_of_byte = np.repeat(np.arange(n_rows), np.diff(offsets))
    kinds = np.bincount(row_of_byte * 6 + BYTE_KIND[data], minlength=n_rows * 6).reshape(n_rows, 6)
    words, word_offsets = word_hashes(data, offsets)
    n_words = np.diff(word_offsets)
    rows = np.repeat(np.arange(n_rows), n_words)
    found, counts = np.unique(rows * WORD_BUCKETS + (words >> np.uint64(51)).astype(np.int64), return_counts=True)
    rows, buckets = found // WORD_BUCKETS, (found % WORD_BUCKETS).astype(np.int32)
    values = np.sqrt(counts)
    ends = np.searchsorted(rows, np.arange(n_rows + 1))
    size = np.maximum(np.diff(offsets), 1)
    statistics = np.column_stack(
        [
            kinds / size[:, None],
            np.log1p(np.diff(offsets)) / 10,
            np.log1p(n_words) / 10,
            np.minimum(np.diff(offsets) / np.maximum(n_words, 1), 50) / 10,
            np.diff(ends) / np.maximum(n_words, 1),
        ]
    )
    return Features(statistics, ends, buckets, values / np.sqrt(np.maximum(n_words, 1))[rows])


def row_sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of runs of rows of ``values``; an empty run gives 0."""
    running = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0)])
    return running[ends[1:]] - running[ends[:-1]]


@dataclass
class FactorisationMachine:
    """Weights and vectors: statistics first, then word buckets."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def parts(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(logit, scaled statistics, sum of v_i x_i) for each row."""
        dense = np.clip((x.statistics - self.centre) / self.spread, -8, 8)
        words = x.buckets + STATISTICS
        logit = self.bias + dense @ self.weights[:STATISTICS] + row_sums(self.weights[words] * x.values, x.ends)
        scaled = self.vectors[words] * x.values[:, None]
        total = dense @ self.vectors[:STATISTICS] + row_sums(scaled, x.ends)
        squares = dense**2 @ (self.vectors[:STATISTICS] ** 2).sum(1) + row_sums((scaled**2).sum(1), x.ends)
        return logit + ((total**2).sum(1) - squares) / 2, dense, total

    def score(self, x: Features) -> np.ndarray:
        """The probability of label 1."""
        return 1 / (1 + np.exp(-np.clip(self.parts(x)[0], -30, 30)))


def fit(x: Features, labels: np.ndarray, epochs: int = 12, rate: float = 0.02, decay: float = 1e-4) -> FactorisationMachine:
    """Fits the machine by Adam on the log loss, in batches of 64 rows and a fixed random order.

    Without rows of both labels there is nothing to tell apart, and every text scores the same: near 1 if no
    row has label 0.
    """
    random = np.random.default_rng(7)
    size = STATISTICS + WORD_BUCKETS
    flat = np.zeros(STATISTICS)
    if len(labels) == 0 or labels.min() == labels.max():
        bias = 5.0 if len(labels) == 0 or labels.min() == 1 else -5.0
        return FactorisationMachine(bias, np.zeros(size), np.zeros((size, FACTORS)), flat, flat + 1)
    model = FactorisationMachine(
        float(np.log(labels.mean() / (1 - labels.mean()))), np.zeros(size), random.normal(0, 0.01, (size, FACTORS)),
        x.statistics.mean(0), x.statistics.std(0) + 1e-3,
    )
    table = np.column_stack([model.weights, model.vectors])
    first, second, step = np.zeros_like(table), np.zeros_like(table), 0
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for start in range(0, len(order), 64):
            rows = order[start : start + 64]
            lengths = x.ends[rows + 1] - x.ends[rows]
            ends = np.concatenate([[0], np.cumsum(lengths)])
            taken = np.arange(ends[-1]) + np.repeat(x.ends[rows] - ends[:-1], lengths)
            some = Features(x.statistics[rows], ends, x.buckets[taken], x.values[taken])
            model.weights, model.vectors = table[:, 0], table[:, 1:]
            logit, dense, total = model.parts(some)
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[rows]) / len(rows)
            gradient = decay * table
            gradient[:STATISTICS, 0] += error @ dense
            gradient[:STATISTICS, 1:] += dense.T @ (error[:, None] * total) - (error @ dense**2)[:, None] * model.vectors[:STATISTICS]
            of_word = np.repeat(error, lengths) * some.values
            words = some.buckets + STATISTICS
            pull = np.repeat(total, lengths, axis=0) - model.vectors[words] * some.values[:, None]
            np.add.at(gradient, words, of_word[:, None] * np.column_stack([np.ones(len(words)), pull]))
            step += 1
            first = 0.9 * first + 0.1 * gradient
            second = 0.999 * second + 0.001 * gradient**2
            table = table - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            model.bias -= rate * float(error.sum())
    model.weights, model.vectors = table[:, 0].copy(), table[:, 1:].copy()
    return model


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> FactorisationMachine:
    """The machine for docs (doc_id, text) and labels (doc_id, quality).

    Takes at most ``max_rows`` labels that are not held out. Their features, not their texts, come to the driver.
    """
    usable = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    chosen = usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)
    sample = docs.select("doc_id", text_of().alias("text")).join(F.broadcast(chosen), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(0)):
                x = features(data, offsets)
                packed = [
                    (x.statistics[i].tobytes(), x.buckets[a:b].astype(np.uint16).tobytes(), x.values[a:b].astype(np.float16).tobytes())
                    for i, (a, b) in enumerate(zip(x.ends, x.ends[1:]))
                ]
                columns = [pa.array(column, pa.binary()) for column in zip(*packed)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(first, len(packed)), batch.column(2).slice(first, len(packed)), *columns],
                    names=["doc_id", "quality", "statistics", "buckets", "values"],
                )

    schema = "doc_id long, quality int, statistics binary, buckets binary, values binary"
    table = sample.select("text", F.col("doc_id").cast("long"), F.col("quality").cast("int")).mapInArrow(run, schema)
    rows = sorted(table.collect(), key=lambda r: (r["doc_id"], r["quality"], bytes(r["buckets"])))
    join = lambda name, kind: np.frombuffer(b"".join(r[name] for r in rows), kind)
    ends = np.cumsum([0, *(len(r["buckets"]) // 2 for r in rows)])
    x = Features(join("statistics", np.float64).reshape(-1, STATISTICS), ends, join("buckets", np.uint16).astype(np.int32), join("values", np.float16).astype(np.float64))
    return fit(x, np.array([r["quality"] for r in rows], dtype=np.float64))


def scored(text: Column, model: FactorisationMachine) -> Column:
    """The quality score of a text column, 0 to 1; null reads as the empty text."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [model.score(features(data, offsets)) for _, data, offsets in text_slices(batch)]
            yield pa.array(np.concatenate(parts) if parts else np.empty(0), pa.float64())

    return score(text)


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row; only the text is scored."""
    score = scored(F.col("text"), train(docs, labels))
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score at least the threshold, all columns kept."""
    return docs.filter(scored(F.col("text"), train(docs, labels)) >= threshold)


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, "labels.parquet"))


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learnt from the labels that are not held out."""
    return quality_scores(read_documents(spark, tables_dir), read_labels(spark, tables_dir))
