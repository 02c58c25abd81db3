"""Vectors stored as array columns: rows that can take part in arithmetic, and batches of them as matrices."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, "embeddings.parquet"))


def finite_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id, vector`` of the rows whose vector is there and holds only finite numbers."""
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return table.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).filter(finite)


def whole_matrix(vectors: pa.Array, scale: float, width: int | None = None) -> np.ndarray:
    """``floor(scale * x)`` of every component, a row for each vector; shorter vectors end with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    width = int(lengths.max(initial=0)) if width is None else width
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
