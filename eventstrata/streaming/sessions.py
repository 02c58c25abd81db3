"""Continuous user sessions over the posted stream, late loads included."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from eventstrata.functions import envelope as env
from eventstrata.operators import intake, timeline
from eventstrata.session import checkpointed
from eventstrata.streaming.retries import first_post_stream
from eventstrata.streaming.common import DEFAULT_INTERVAL, wait_when_once, with_trigger
from eventstrata.streaming.batch_log import BatchLog


# Sessions.
SESSIONS = StructType(
    [
        StructField("user_name", StringType()),
        StructField("session_start", TimestampType()),
        StructField("session_end", TimestampType()),
        StructField("loads", LongType()),
        StructField("born", LongType()),
    ]
)
REPLACED = StructType(
    [
        StructField("user_name", StringType()),
        StructField("session_start", TimestampType()),
        StructField("born", LongType()),
    ]
)


def merge_sessions(items: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge time intervals (``start``, ``end``, ``loads``) per user into sessions.

    Items are ordered by start; a new session begins where an item starts more than
    ``gap_seconds`` after the latest end seen so far. Stored sessions and single new loads (an
    interval of one instant) merge alike, so a late load bridging two sessions joins them.
    """
    order = Window.partitionBy("user_name").orderBy("start", "end")
    latest_end = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    breaks = F.when(
        latest_end.isNull()
        | ((F.unix_micros("start") - F.unix_micros(latest_end)) > F.lit(gap_seconds * 1_000_000)),
        1,
    ).otherwise(0)
    numbered = items.withColumn("_break", breaks).withColumn(
        "_session", F.sum("_break").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("user_name", "_session").agg(
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.sum("loads").alias("loads"),
    )


def start_user_sessions(posts, state_root, gap_seconds=timeline.SESSION_GAP_SECONDS,
                        interval=DEFAULT_INTERVAL, available_now=False) -> StreamingQuery:
    """Sessionize users' page loads continuously, late loads included.

    A session is an interval with a load count, and adding loads can only extend sessions or join
    neighbours, never split one. So each batch takes its new loads (first posts only, from
    :func:`first_post_stream`, so a retried body counts once), reads
    only the stored sessions of the same users that lie within the gap of the span of their new
    loads, merges the two (:func:`merge_sessions`), writes the merged sessions and marks the stored
    ones they replace. Work per batch follows the new loads, not the users' history, and a user
    with one endless session contributes one stored row.
    """
    spark = posts.sparkSession
    sessions_log = BatchLog(spark, os.path.join(state_root, "sessions"), SESSIONS)
    replaced_log = BatchLog(spark, os.path.join(state_root, "replaced_sessions"), REPLACED)
    for log in (sessions_log, replaced_log):
        log.ensure()
    gap = F.expr(f"INTERVAL {gap_seconds} SECONDS")

    def record(batch: DataFrame, batch_id: int) -> None:
        doc = F.col("doc")
        new = checkpointed(
            intake.classify(batch)
            .where(F.col("accepted") & (F.col("event_name") == "page_load"))
            .select("event_ts", env.string_field(doc, "$.payload.user_name").alias("user_name"))
            .where(F.col("user_name").isNotNull())
        )
        spans = new.groupBy("user_name").agg(F.min("event_ts").alias("_lo"), F.max("event_ts").alias("_hi"))
        micros = F.unix_micros("event_ts")
        lo, hi = new.agg(F.min(micros), F.max(micros)).first()
        if lo is None:
            return
        margin = gap_seconds * 1_000_000
        live = current_sessions(spark, state_root, before=batch_id, window=(lo - margin, hi + margin))
        near = checkpointed(
            live.join(spans, "user_name")
            .where((F.col("session_end") >= F.col("_lo") - gap) & (F.col("session_start") <= F.col("_hi") + gap))
            .select("user_name", "session_start", "session_end", "loads", "born")
        )
        items = near.select(
            "user_name", F.col("session_start").alias("start"), F.col("session_end").alias("end"), "loads"
        ).unionByName(
            new.select("user_name", F.col("event_ts").alias("start"), F.col("event_ts").alias("end"),
                       F.lit(1).cast("long").alias("loads"))
        )
        merged = merge_sessions(items, gap_seconds).withColumn("born", F.lit(batch_id).cast("long"))
        sessions_log.write(merged, batch_id)
        replaced_log.write(near, batch_id)

    writer = first_post_stream(posts).writeStream.foreachBatch(record).option(
        "checkpointLocation", os.path.join(state_root, "sessions_checkpoint")
    )
    return wait_when_once([with_trigger(writer, available_now, interval).start()], available_now)[0]


def current_sessions(
    spark: SparkSession,
    state_root: str,
    before: int | None = None,
    window: tuple[int, int] | None = None,
) -> DataFrame:
    """Sessions written and not replaced since (up to batch ``before``, exclusive).

    ``window`` (epoch microseconds) keeps only sessions overlapping it; the bounds reach the
    Parquet scans, so files of sessions far from it are skipped by their statistics.
    """
    sessions = BatchLog(spark, os.path.join(state_root, "sessions"), SESSIONS).read(before)
    replaced = BatchLog(spark, os.path.join(state_root, "replaced_sessions"), REPLACED).read(before)
    if window is not None:
        lo, hi = (F.timestamp_micros(F.lit(v)) for v in window)
        sessions = sessions.where((F.col("session_end") >= lo) & (F.col("session_start") <= hi))
        replaced = replaced.where(F.col("session_start") <= hi)
    return sessions.join(
        replaced.select("user_name", "session_start", "born"),
        ["user_name", "session_start", "born"],
        "left_anti",
    )


def user_sessions(spark: SparkSession, state_root: str) -> DataFrame:
    return current_sessions(spark, state_root).select("user_name", "session_start", "session_end", "loads")
