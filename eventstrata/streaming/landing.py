"""Landing posted bodies in the raw layer as they arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from eventstrata.plans.jobs import landed_view, landing_rows, routed_lines
from eventstrata.sources import raw_layer
from eventstrata.streaming.common import DEFAULT_INTERVAL, stream_name, wait_when_once, with_trigger
from eventstrata.streaming.batch_log import BatchLog

ROUTING = [
    StructField("event_name", StringType()),
    StructField("event_version", StringType()),
    StructField("year", LongType()),
    StructField("month", LongType()),
    StructField("day", LongType()),
]
LEDGER = StructType(
    [StructField("post_seq", LongType()), *ROUTING, StructField("event_time", StringType()), StructField("payload", StringType())]
)
QUARANTINE = StructType(
    [
        StructField("post_seq", LongType()),
        StructField("received_at", TimestampType()),
        StructField("body", StringType()),
        StructField("reason", StringType()),
    ]
)


def start_landing(
    posts: DataFrame,
    raw_root: str,
    state_root: str,
    interval: str = DEFAULT_INTERVAL,
    available_now: bool = False,
    report_by: tuple[str, ...] = (),
    keep_ledger: bool = True,
    lines_per_file: int = 500_000,
) -> list[StreamingQuery]:
    """Land accepted posts as JSON Lines under ``raw_root`` (one folder per name, version, year, month, day) on
    every trigger, quarantine rejected posts with their reason, and count what went to each folder.

    One writer does all of it from one classification of the batch. Each of its writes can be repeated without
    effect: the lines of a batch appear as a whole or not at all (:func:`raw_layer.write_landing`), and the other
    results are folders of that batch (:class:`BatchLog`). So a stop between any two writes loses and repeats
    nothing. An idle trigger runs no batch and writes nothing.

    ``report_by`` names further columns of the posts to count by. The ledger lists every landed event with its
    ``post_seq``; it can be left out, as it holds all payloads once more.
    """
    spark = posts.sparkSession
    name = stream_name(spark, state_root)
    counted = StructType([*(posts.schema[c] for c in report_by), *ROUTING, StructField("n_events", LongType())])
    logs = [BatchLog(spark, os.path.join(state_root, folder), schema)
            for folder, schema in (("quarantine", QUARANTINE), ("ledger", LEDGER), ("counts", counted))]
    for log in logs:
        log.ensure()
    quarantine, ledger, counts = logs

    def land(batch: DataFrame, batch_id: int) -> None:
        rows = landing_rows(batch, report_by).persist()
        try:
            raw_layer.write_landing(routed_lines(rows), raw_root, f"{name}-{batch_id:09d}", lines_per_file)
            quarantine.write(rows.where(~F.col("accepted")), batch_id)
            if keep_ledger:
                ledger.write(landed_view(rows), batch_id)
            keys = [*report_by, *(f.name for f in ROUTING)]
            counts.write(rows.where(F.col("accepted")).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_events")), batch_id)
        finally:
            rows.unpersist()

    writer = posts.writeStream.foreachBatch(land).option("checkpointLocation", os.path.join(state_root, "landing_checkpoint"))
    return wait_when_once([with_trigger(writer, available_now, interval).start()], available_now)


def landed_events(spark: SparkSession, state_root: str) -> DataFrame:
    """Accepted posts as landed so far, from the landing ledger."""
    ledger = BatchLog(spark, os.path.join(state_root, "ledger"), LEDGER).read()
    return ledger.select(
        "post_seq", "event_name", "event_version",
        *[F.col(c).cast("int").alias(c) for c in ("year", "month", "day")],
        "event_time", "payload",
    )


def quarantined_posts(spark: SparkSession, state_root: str) -> DataFrame:
    """Rejected posts with their reason."""
    return BatchLog(spark, os.path.join(state_root, "quarantine"), QUARANTINE).read()


def landing_report(spark: SparkSession, state_root: str) -> DataFrame:
    """Events written per batch and routing key, and by the columns that the stream reports by."""
    return spark.read.parquet(os.path.join(state_root, "counts"))
