"""Retry removal on the posted stream: each distinct body's first post, once."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventstrata.sources.tables import INTAKE_POSTS
from eventstrata.streaming.common import DEFAULT_INTERVAL, wait_when_once, with_trigger


def body_digest(body: F.Column) -> F.Column:
    """SHA-256 of a body's exact text: equal digests mean equal texts for any practical stream."""
    return F.sha2(body, 256)


def _first_post_of_body():
    """State function for :func:`first_post_stream`: emit a body's first post once, ever."""

    def first_post(key, batches, state):
        if state.exists:
            return
        best = None
        for rows in batches:
            candidate = rows.loc[[rows["post_seq"].idxmin()]]
            if best is None or candidate["post_seq"].iloc[0] < best["post_seq"].iloc[0]:
                best = candidate
        state.update((True,))
        yield best[["post_seq", "received_at", "body"]]

    return first_post


def first_post_stream(posts: DataFrame) -> DataFrame:
    """The stream of first posts: per distinct body, its post with the smallest ``post_seq``,
    emitted in the first batch that holds the body; later retries are dropped.

    Bodies are keyed by their SHA-256 digest in Spark's state store, so each batch touches only
    the keys it holds, whatever the stream's history. No watermark is set: a retry may come at
    any time, so every seen body keeps a one-flag state.
    """
    return (
        posts.withColumn("body_digest", body_digest(F.col("body")))
        .groupBy("body_digest")
        .applyInPandasWithState(
            _first_post_of_body(),
            outputStructType=INTAKE_POSTS,
            stateStructType="seen boolean",
            outputMode="append",
            timeoutConf="NoTimeout",
        )
    )


def start_dedup_posts(posts, state_root, interval=DEFAULT_INTERVAL, available_now=False) -> StreamingQuery:
    """Emit the first post of each distinct body once, into a Parquet file sink (exactly-once)."""
    writer = (
        first_post_stream(posts)
        .writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(state_root, "first_posts_checkpoint"))
    )
    return wait_when_once([with_trigger(writer, available_now, interval).start(os.path.join(state_root, "first_posts"))], available_now)[0]


def deduped_posts(spark: SparkSession, state_root: str) -> DataFrame:
    return spark.read.schema(INTAKE_POSTS).parquet(os.path.join(state_root, "first_posts"))
