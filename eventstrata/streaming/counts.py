"""Live counts over the posted stream: page loads per day and page, rejects per hour and reason."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from eventstrata.operators import intake
from eventstrata.streaming.common import DEFAULT_INTERVAL, wait_when_once, with_trigger
from eventstrata.streaming.batch_log import BatchLog


# Live counts.
PAGE_COUNTS = StructType(
    [StructField("date", TimestampType()), StructField("page", StringType()), StructField("posts", LongType())]
)
REJECT_COUNTS = StructType(
    [StructField("hour", TimestampType()), StructField("reason", StringType()), StructField("posts", LongType())]
)


def start_log(posts, log: BatchLog, reduce_batch, checkpoint, interval, available_now) -> StreamingQuery:
    """Write what ``reduce_batch`` makes of each batch's classified posts to the log."""
    log.ensure()

    def record(batch: DataFrame, batch_id: int) -> None:
        log.write(reduce_batch(intake.classify(batch)), batch_id)

    writer = posts.writeStream.foreachBatch(record).option("checkpointLocation", checkpoint)
    return wait_when_once([with_trigger(writer, available_now, interval).start()], available_now)[0]


def start_page_counts(posts, state_root, interval=DEFAULT_INTERVAL, available_now=False) -> StreamingQuery:
    """Running count of accepted ``page_load`` posts per UTC event day and page.

    Each batch adds its own partial counts; the live result sums them (:func:`page_counts`). No
    state store is needed, so no post is ever dropped for lateness.
    """
    log = BatchLog(posts.sparkSession, os.path.join(state_root, "page_counts"), PAGE_COUNTS)
    return start_log(
        posts, log, intake.page_load_counts, os.path.join(state_root, "page_counts_checkpoint"),
        interval, available_now,
    )


def page_counts(spark: SparkSession, state_root: str) -> DataFrame:
    log = BatchLog(spark, os.path.join(state_root, "page_counts"), PAGE_COUNTS)
    return log.read().groupBy("date", "page").agg(F.sum("posts").alias("posts"))


def start_reject_counts(posts, state_root, interval=DEFAULT_INTERVAL, available_now=False) -> StreamingQuery:
    """Running count of rejected posts per UTC arrival hour and reason."""
    log = BatchLog(posts.sparkSession, os.path.join(state_root, "reject_counts"), REJECT_COUNTS)
    return start_log(
        posts, log, intake.reject_counts_per_hour, os.path.join(state_root, "reject_counts_checkpoint"),
        interval, available_now,
    )


def reject_counts(spark: SparkSession, state_root: str) -> DataFrame:
    log = BatchLog(spark, os.path.join(state_root, "reject_counts"), REJECT_COUNTS)
    return log.read().groupBy("hour", "reason").agg(F.sum("posts").alias("posts"))
