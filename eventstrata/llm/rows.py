"""Reading documents and giving rows identities that survive a recomputation."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstrata.session import checkpointed


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))


#: Up to so many ids (8 bytes each) are sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def rows_with(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of docs whose id is in the one column of ids, without moving the texts if the ids are few."""
    ids = checkpointed(ids.distinct())
    few = ids.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if few else ids, ids.columns[0], "left_semi")


def text_of(column: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def numbered(df: DataFrame, *columns: Column) -> DataFrame:
    """The given columns with a unique ``row`` number, stored once in the shared checkpoint folder.

    The numbers depend on how Spark split the input, so they are stored with the columns: later
    steps, and tasks rerun after an executor is lost, all read the same numbers.
    """
    return checkpointed(df.select(F.monotonically_increasing_id().alias("row"), *columns))
