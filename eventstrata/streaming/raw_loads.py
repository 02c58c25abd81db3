"""Carrying new raw files through bronze to silver, each file once."""

from __future__ import annotations

import os
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventstrata.plans import jobs
from eventstrata.sources import raw_layer
from eventstrata.sources.catalog import Lake
from eventstrata.sources.tables import BRONZE_PAGE_LOAD
from eventstrata.streaming.common import DEFAULT_INTERVAL, stream_name, wait_when_once, with_trigger


def start_raw_loads(
    spark: SparkSession,
    lake: Lake,
    raw_root: str,
    state_root: str,
    name: str = "page_load",
    version: str = "v1",
    schema: StructType = BRONZE_PAGE_LOAD,
    to_silver: bool = False,
    interval: str = DEFAULT_INTERVAL,
    available_now: bool = True,
    max_files: int | None = None,
) -> list[StreamingQuery]:
    """Append the lines of raw files not loaded before to the event type's bronze table and, with ``to_silver``
    (for page loads), add the rows that silver lacks.

    Spark's file source remembers in ``state_root`` which files it has read, so a run without new files does
    nothing, and files may arrive in any order and of any age. Both writes can be repeated: a batch's bronze rows
    lie in partitions of their own, which a batch that runs again replaces, and silver takes only rows it lacks. So
    a stop at any point loses and repeats nothing. The schema is declared; no inference pass runs.

    The state belongs to the tables: with a new state folder all files are appended to bronze once more.
    """
    table = jobs.bronze_table_name(name, version)
    if not lake.attach(jobs.BRONZE, table):
        lake.create_table(jobs.BRONZE, table, StructType([*schema.fields, *jobs.BRONZE_KEYS]), jobs.BRONZE_PARTITION)
    queries, one_at_a_time = [], Lock()  # the loads of both folders write to the same tables
    for folder, lines in raw_layer.stream_raw_lines(spark, raw_root, max_files).items():
        state = os.path.join(state_root, folder)
        load_name = stream_name(spark, state)

        def load(batch: DataFrame, batch_id: int, load_name=load_name) -> None:
            here = lake.within(batch.sparkSession)
            rows = jobs.parsed_lines(batch, schema).persist()
            loaded = jobs.with_written_day(rows, f"{load_name}-{batch_id:09d}")
            try:
                with one_at_a_time:
                    here.replace_partitions(loaded, jobs.BRONZE, table, reads_target=False)
                    if to_silver:
                        jobs.upsert_silver(batch.sparkSession, here, rows)
            finally:
                rows.unpersist()

        # Chosen before the batch is made, so that only the event type's own files are opened.
        chosen = lines.where((F.col("name") == name) & (F.col("version") == version))
        writer = chosen.writeStream.foreachBatch(load).option("checkpointLocation", os.path.join(state, "checkpoint"))
        queries.append(with_trigger(writer, available_now, interval).start())
    return wait_when_once(queries, available_now)


def skip_new_files(spark: SparkSession, raw_root: str, state_root: str) -> None:
    """Count all raw files that are there now as loaded, say because a job rewrote files that were."""
    for folder, lines in raw_layer.stream_raw_lines(spark, raw_root).items():
        writer = lines.writeStream.foreachBatch(lambda batch, batch_id: None)
        writer = writer.option("checkpointLocation", os.path.join(state_root, folder, "checkpoint"))
        wait_when_once([with_trigger(writer, True, DEFAULT_INTERVAL).start()], True)


def load_new_files(spark: SparkSession, lake: Lake, raw_root: str, state_root: str) -> DataFrame:
    """Carry page loads from new raw files through bronze into silver; returns silver."""
    lake.create_table(jobs.SILVER, jobs.SILVER_TABLE, jobs.SILVER_STORED, jobs.SILVER_PARTITION)
    start_raw_loads(spark, lake, raw_root, state_root, to_silver=True)
    return jobs.read_silver(lake)
