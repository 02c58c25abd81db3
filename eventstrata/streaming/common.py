"""Shared pieces of the streaming jobs: the posts source and trigger handling."""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventstrata.sources.tables import INTAKE_POSTS

DEFAULT_INTERVAL = "5 seconds"


def intake_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Posted bodies from the Parquet files of a folder as a stream (declared schema)."""
    reader = spark.readStream.schema(INTAKE_POSTS).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def stream_name(spark: SparkSession, state_root: str) -> str:
    """A name that a stream keeps as long as its state folder, and shares with no other stream.

    With the batch number it identifies what a batch wrote, so a batch that runs again after a stop can replace it.
    """
    folder = os.path.join(state_root, "stream_name")
    try:
        known = spark.read.schema("value string").text(folder).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = None
    if known is None:
        spark.createDataFrame([(uuid.uuid4().hex[:12],)], "value string").coalesce(1).write.mode("overwrite").text(folder)
        known = spark.read.schema("value string").text(folder).first()
    return known[0]


def with_trigger(writer, available_now: bool, interval: str):
    """Run once over what is there (``available_now``) or every ``interval``."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def wait_when_once(queries: list[StreamingQuery], available_now: bool) -> list[StreamingQuery]:
    """Block until run-once queries finish; continuous queries keep running."""
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries
