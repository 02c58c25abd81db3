"""Whitening of embeddings: uncorrelated components of variance one, strongest first.

Entries become whole numbers, so sums over all vectors are exact and don't depend on how Spark deals them out.
The covariance is added up from entries less the nearest whole number to their mean, and only this small matrix
reaches the driver, where ``spectrum`` finds its leading eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstrata.llm.spectrum import leading_eigenpairs
from eventstrata.llm.vector_rows import finite_vectors, read_embeddings, whole_matrix

#: Entries at or beyond this have no exact sums.
LARGEST_ENTRY = 2.0**40


def entries(vectors: pa.Array, scale: float, width: int) -> np.ndarray:
    matrix = whole_matrix(vectors, scale, width)
    if np.abs(matrix).max(initial=0) >= LARGEST_ENTRY:
        raise ValueError("the vectors have entries that are too large for exact sums")
    return matrix


@dataclass(frozen=True)
class Whitening:
    """The mean and the leading components of ``floor(scale * x)`` over ``n`` vectors."""

    scale: float
    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def apply(self, vectors: pa.Array) -> np.ndarray:
        centred = entries(vectors, self.scale, len(self.sums)) - self.sums / self.n
        return centred @ self.vectors / np.sqrt(self.values)

    def deviations(self, vectors: pa.Array) -> pa.Array:
        """Sum over the entries of ``(n * entry - sum)`` squared; null where it exceeds 64 bits."""
        matrix = entries(vectors, self.scale, len(self.sums))
        rough = ((self.n * matrix - self.sums) ** 2).sum(axis=1)
        fits = rough < 2.0**63 * (1 - 1e-9)
        exact = self.n * matrix[fits].astype(np.int64) - self.sums
        out = np.zeros(len(matrix), np.int64)
        out[fits] = (exact**2).sum(axis=1)
        return pa.array(out, mask=~fits)


def summed_products(vectors: DataFrame, matrix_of: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """``M' M`` over the rows of all batches, where ``M`` is their matrix with a column of ones before it."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            matrix = matrix_of(batch["vector"])
            matrix = np.column_stack([np.ones(len(matrix)), matrix])
            total = total + matrix.T @ matrix
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pa.record_batch({"i": i, "j": j, "total": total[i, j]})

    cells = vectors.mapInArrow(multiply, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    i, j, total = (np.array(x) for x in zip(*cells.collect()))
    out = np.zeros((int(i.max()) + 1,) * 2)
    out[i, j] = out[j, i] = total
    return out


def summed_entries(vectors: DataFrame, scale: float, width: int) -> np.ndarray:
    """The exact sum of every entry's whole numbers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += entries(batch["vector"], scale, width).astype(np.int64).sum(axis=0)
        yield pa.record_batch({"i": np.arange(width), "total": total})

    sums = np.zeros(width, np.int64)
    for i, total in vectors.mapInArrow(add, "i long, total long").groupBy("i").agg(F.sum("total")).collect():
        sums[i] = total
    return sums


def fit_whitening(vectors: DataFrame, n_components: int = 32, scale: float = 64.0) -> Whitening | None:
    """The whitening of a column ``vector``; None without any vector.

    Components without variance can't be brought to variance one and are left out.
    """
    n, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if n == 0:
        return None
    sums = summed_entries(vectors, scale, width)
    centre = np.rint(sums / n)
    products = summed_products(vectors, lambda batch: entries(batch, scale, width) - centre)
    rest = products[0, 1:] / n  # what the mean differs from the whole number
    covariance = products[1:, 1:] / n - np.outer(rest, rest)
    values, found = leading_eigenpairs(covariance, n_components)
    return Whitening(scale, n, sums, values, found, float(np.trace(covariance)))


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """The largest entry of the whitened vectors' covariance less the identity."""
    if len(whitening.values) == 0:
        return 0.0
    products = summed_products(vectors, whitening.apply) / whitening.n
    covariance = products[1:, 1:] - np.outer(products[0, 1:], products[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whitened(vector: Column, whitening: Whitening) -> Column:
    """A struct of the ``whitened`` vector and its exact ``deviation`` from the mean, times n, squared."""

    @F.arrow_udf("deviation long, whitened array<double>")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            matrix = whitening.apply(batch)
            ends = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
            rows = pa.ListArray.from_arrays(ends, pa.array(matrix.ravel()))
            yield pa.StructArray.from_arrays([whitening.deviations(batch), rows], ["deviation", "whitened"])

    return apply(vector)


def whitened_components(table: DataFrame, n_components: int = 32, scale: float = 64.0) -> DataFrame:
    """One row per vector and component: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    Rows whose vector is null or holds null or non-finite entries are left out; shorter vectors count as ending
    with zeros. Repeated rows and null ids stay as they are. An empty table and equal vectors give no rows.
    """
    rows = finite_vectors(table)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    whitening = fit_whitening(rows, n_components, scale)
    if whitening is None or len(whitening.values) == 0:
        return table.sparkSession.createDataFrame([], schema)
    shares = F.lit((whitening.values / whitening.trace).tolist())
    error = identity_error(rows, whitening)
    found = rows.select("id", F.inline(F.array(whitened(F.col("vector"), whitening))))
    return found.select("id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        F.col("id").alias("vec_id"),
        (F.col("place") + 1).alias("component"),
        F.lit(whitening.n).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        shares[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def run_whitened_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding."""
    return whitened_components(read_embeddings(spark, tables_dir))
