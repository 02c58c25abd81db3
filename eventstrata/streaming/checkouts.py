"""Users who open the checkout but don't buy, kept up to date as posts stream in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampType

from eventstrata.functions import envelope as env
from eventstrata.operators.timeline import followed_within
from eventstrata.streaming.batch_log import BatchLog
from eventstrata.streaming.common import DEFAULT_INTERVAL
from eventstrata.streaming.counts import start_log

CHECKOUT_PAGE = "/checkout"
#: Time that a user has for buying after opening the checkout.
PATIENCE_SECONDS = 24 * 60 * 60
STEPS = StructType(
    [StructField("user_name", StringType()), StructField("event_ts", TimestampType()), StructField("bought", BooleanType())]
)


def checkout_steps(classified: DataFrame) -> DataFrame:
    """Distinct (user_name, event_ts, bought) of accepted posts: checkouts opened, and purchases."""
    doc = F.col("doc")
    bought = F.col("event_name") == "purchase"
    opened = (F.col("event_name") == "page_load") & (env.string_field(doc, "$.payload.page") == CHECKOUT_PAGE)
    steps = classified.where(F.col("accepted") & (bought | opened))
    return steps.select(env.string_field(doc, "$.payload.user_name").alias("user_name"), "event_ts", bought.alias("bought")).dropna().distinct()


def start_checkouts(posts, state_root, interval=DEFAULT_INTERVAL, available_now=False) -> StreamingQuery:
    """Record checkouts and purchases of the posted stream, each batch in a folder of its own.

    A batch that runs again replaces its folder. Posts count however late they arrive.
    """
    log = BatchLog(posts.sparkSession, os.path.join(state_root, "checkouts"), STEPS)
    return start_log(posts, log, checkout_steps, os.path.join(state_root, "checkouts_checkpoint"), interval, available_now)


def abandoned_checkouts(spark: SparkSession, state_root: str, patience_seconds: int = PATIENCE_SECONDS) -> DataFrame:
    """(user_name, checkout_ts) of checkouts without a purchase from their instant to the end of the user's time.

    The answer follows from all posts so far, so a late purchase withdraws a checkout.
    """
    steps = BatchLog(spark, os.path.join(state_root, "checkouts"), STEPS).read().drop("batch_id").distinct()
    judged = followed_within(steps, patience_seconds, by="bought", same_instant=True)
    return judged.where("NOT bought AND NOT followed").select("user_name", F.col("event_ts").alias("checkout_ts"))
