"""A table made of one Parquet folder per micro-batch, for exactly-once results from
``foreachBatch``.

``foreachBatch`` may run a batch again after a failure. Each batch writes only its own
``batch_id=N`` folder, replacing whatever a failed attempt left there, so a replay changes nothing
and a committed batch is never lost: together with the query checkpoint this is exactly-once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


class BatchLog:
    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def _read_schema(self) -> StructType:
        return StructType([*self.schema.fields, StructField("batch_id", LongType())])

    def ensure(self) -> None:
        """Create the table's folder with an empty batch so that reads work before any batch."""
        empty = self.spark.createDataFrame([], self.schema)
        empty.write.mode("overwrite").parquet(os.path.join(self.root, "batch_id=-1"))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode(
            "overwrite"
        ).parquet(os.path.join(self.root, f"batch_id={batch_id}"))

    def read(self, before: int | None = None) -> DataFrame:
        """All committed rows, or those of batches before ``before``, with their ``batch_id``."""
        df = self.spark.read.schema(self._read_schema).parquet(self.root)
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df


