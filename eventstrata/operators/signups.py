"""Users' plans over time, from their signup events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from eventstrata.functions.envelope import string_field
from eventstrata.functions.timestamps import event_instant
from eventstrata.operators.common import computed_once
from eventstrata.operators.timeline import BUCKET_SECONDS, with_bucket
from eventstrata.sources.raw_layer import lines_under

SIGNUPS = StructType(
    [StructField("user_name", StringType()), StructField("event_ts", TimestampType()), StructField("plan", StringType())]
)
USER_PLANS = StructType(
    [
        StructField("user_name", StringType()),
        StructField("plan", StringType()),
        StructField("valid_from", TimestampType()),
        StructField("valid_to", TimestampType()),
    ]
)


def signups(lines: DataFrame) -> DataFrame:
    """Distinct (user_name, event_ts, plan) of the signup lines that have all three."""
    doc = F.col("doc")
    fields = lines_under(lines, "signup/").select(F.try_parse_json("line").alias("doc")).select(
        string_field(doc, "$.payload.user_name").alias("user_name"),
        string_field(doc, "$.metadata.timestamp").alias("stamp"),
        string_field(doc, "$.payload.plan").alias("plan"),
    )
    rows = computed_once(fields).select("user_name", event_instant(F.col("stamp")).alias("event_ts"), "plan")
    return computed_once(rows).dropna().distinct()


def beside(rows: DataFrame, value: str, name: str, ahead: bool = False, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``name``: ``value`` of the same user's previous row in time, or of the next one (``ahead``).

    A user has one row per ``event_ts``, and values aren't null. Rows are put in order within buckets of time
    only; what lies beyond a bucket's edge comes from one summary row per user and bucket.
    """
    towards = F.desc if ahead else F.asc
    bucketed = with_bucket(rows, "event_ts", bucket_seconds)
    near = F.lag(value).over(Window.partitionBy("user_name", "_b").orderBy(towards("event_ts")))
    last_seen = (F.min_by if ahead else F.max_by)(value, "event_ts")
    edges = bucketed.groupBy("user_name", "_b").agg(last_seen.alias("_edge"))
    carried = F.lag("_edge").over(Window.partitionBy("user_name").orderBy(towards("_b")))
    found = bucketed.withColumn("_near", near).join(edges.select("user_name", "_b", carried.alias("_carried")), ["user_name", "_b"])
    return found.select(*rows.columns, F.coalesce("_near", "_carried").alias(name))


def plan_periods(signed_up: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Each user's plans as periods without gaps; the last one is open (null ``valid_to``).

    A period starts at the first signup and at each one that changes the plan. Of several signups of a user at
    one instant, the one with the smallest plan in binary order counts.
    """
    settled = signed_up.groupBy("user_name", "event_ts").agg(F.min("plan").alias("plan"))
    before = beside(settled, "plan", "plan_before", bucket_seconds=bucket_seconds)
    starts = before.where("plan_before IS NULL OR plan_before <> plan").select("user_name", "event_ts", "plan")
    return beside(starts, "event_ts", "valid_to", ahead=True, bucket_seconds=bucket_seconds).select(
        "user_name", "plan", F.col("event_ts").alias("valid_from"), "valid_to"
    )
