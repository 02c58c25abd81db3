"""Mending rejected posts and landing them after all."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventstrata.functions.codec import envelope_line_from_text
from eventstrata.functions.envelope import payload_text
from eventstrata.functions.timestamps import event_instant, written_date
from eventstrata.operators import intake
from eventstrata.session import checkpointed
from eventstrata.sources import raw_layer
from eventstrata.streaming.batch_log import BatchLog
from eventstrata.streaming.common import stream_name

BYTE_ORDER_MARK = "\ufeff"
COMPACT_TIME = r"^([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2})\z"
RECOVERED = StructType(
    [
        StructField("post_seq", LongType()),
        *(StructField(c, StringType()) for c in ("event_name", "event_version", "event_time", "payload", "line")),
        *(StructField(c, LongType()) for c in ("year", "month", "day")),
    ]
)


def mended_posts(posts: DataFrame) -> DataFrame:
    """Rejected posts that pass once a byte-order mark is taken off or a compact timestamp is spelt out.

    Any other fault keeps a post out, and so does being accepted as it is.
    """
    rejected = intake.classify(posts.select("post_seq", "body")).where(~F.col("accepted")).select("post_seq", "body")
    bare = F.when(F.startswith("body", F.lit(BYTE_ORDER_MARK)), F.expr("substring(body, 2)")).otherwise(F.col("body"))
    again = intake.classify(rejected.select("post_seq", bare.alias("body")))
    spelt = F.regexp_replace("event_time", COMPACT_TIME, "$1-$2-$3T$4:$5:$6")
    # The timestamp is checked last, so nothing else is wrong with a post that fails for it.
    sound = again.where(F.col("accepted") | (F.col("reason") == "bad_timestamp")).withColumn("event_time", spelt)
    year, month, day = written_date(F.col("event_time"))
    payload = payload_text(F.col("body"))
    line = envelope_line_from_text(F.col("event_name"), F.col("event_version"), F.col("event_time"), payload)
    return sound.where(event_instant(F.col("event_time")).isNotNull()).select(
        "post_seq", "event_name", "event_version", "event_time", payload.alias("payload"), line.alias("line"),
        year.alias("year"), month.alias("month"), day.alias("day"),
    )


def recover_posts(posts: DataFrame, raw_root: str, state_root: str) -> DataFrame:
    """Land the posts that can be mended in the raw layer, each once; returns all recovered so far.

    What a run will land is written down in ``state_root`` first, and lands as a whole. A run that finds an
    unfinished one before it finishes that first, so no stop loses or repeats a post.
    """
    spark = posts.sparkSession
    log = BatchLog(spark, os.path.join(state_root, "recovered"), RECOVERED)
    name = stream_name(spark, state_root)

    def land(run: int) -> None:
        lines = log.read().where(F.col("batch_id") == run)
        routed = lines.select("line", F.col("event_name").alias("name"), F.col("event_version").alias("version"), "year", "month", "day")
        raw_layer.write_landing(routed, raw_root, f"{name}-{run:09d}")

    log.ensure()
    last = log.read().agg(F.max("batch_id")).first()[0]
    if last is not None:
        land(last)
    known = log.read().select("post_seq")
    fresh = checkpointed(mended_posts(posts).join(known, "post_seq", "left_anti"))
    if not fresh.isEmpty():
        run = 0 if last is None else last + 1
        log.write(fresh, run)
        land(run)
    return log.read().drop("batch_id")
