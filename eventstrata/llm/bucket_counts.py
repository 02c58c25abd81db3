"""Counts of hashed items over all documents in a fixed number of buckets.

The table has the same size for any corpus, so it can go to the driver and to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventstrata.llm.packed_text import text_slices

#: Buckets sent together as one row.
SLICE = 1 << 16


def bucket_counts(docs: DataFrame, buckets_of: Callable[[np.ndarray, np.ndarray], np.ndarray], n_buckets: int) -> np.ndarray:
    """How many items fall into each bucket; ``buckets_of`` maps text bytes and row offsets to buckets.

    ``docs`` has the single column ``text``. Each task adds up its own items; the tables of all tasks are
    added slice by slice.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                counts += np.bincount(buckets_of(data, offsets), minlength=n_buckets)
        for first in range(0, n_buckets, SLICE):
            yield pa.RecordBatch.from_pydict({"first": [first], "counts": [counts[first : first + SLICE].tobytes()]})

    def add(key: tuple[pa.Scalar], tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for table in tables:
            for counts in table.column("counts"):
                total = total + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_pydict({"first": [key[0].as_py()], "counts": [total.tobytes()]})

    schema = "first long, counts binary"
    rows = docs.mapInArrow(count, schema).groupBy("first").applyInArrow(add, schema).collect()
    out = np.zeros(n_buckets, np.int64)
    for row in rows:
        part = np.frombuffer(row["counts"], np.int64)
        out[row["first"] : row["first"] + len(part)] = part
    return out
