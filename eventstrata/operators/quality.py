"""Data-quality checks on users: flag automated traffic such as monitoring probes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstrata.functions import envelope as env
from eventstrata.operators import intake
from eventstrata.operators.common import with_single_row
from eventstrata.operators.timeline import sessionize


def user_behaviour(silver: DataFrame) -> DataFrame:
    """Per user: loads, active days, distinct pages and the regularity of the gaps between loads."""
    rows = silver.where(F.col("user_name").isNotNull() & F.col("event_ts").isNotNull()).select(
        "user_name", "event_ts", "page"
    )
    gaps = sessionize(rows, gap_seconds=10**12).select(
        "user_name", "event_ts", "page",
        ((F.unix_micros("event_ts") - F.unix_micros("prev_ts")) / F.lit(1e6)).alias("gap"),
    )
    return gaps.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("loads"),
        F.countDistinct(F.to_date("event_ts")).alias("active_days"),
        F.countDistinct("page").alias("distinct_pages"),
        F.avg("gap").alias("mean_gap_seconds"),
        F.stddev_pop("gap").alias("_gap_std"),
    ).withColumn(
        "gap_cv", F.when(F.col("mean_gap_seconds") > 0, F.col("_gap_std") / F.col("mean_gap_seconds"))
    ).drop("_gap_std")


def detect_bot_users(
    silver: DataFrame,
    posts: DataFrame,
    min_loads: int = 50,
    max_gap_cv: float = 0.5,
    max_loads_per_day: float = 500.0,
    max_post_share: float = 0.02,
) -> DataFrame:
    """Users whose page loads look automated, with the evidence.

    A user with at least ``min_loads`` loads is flagged when the gaps between loads are very
    regular (coefficient of variation below ``max_gap_cv``), when they load more than
    ``max_loads_per_day`` pages per active day, or when they send at least ``max_post_share`` of
    all accepted posts of any event type.
    """
    behaviour = user_behaviour(silver)
    senders = intake.accepted(posts.select("body")).select(
        env.string_field(F.col("doc"), "$.payload.user_name").alias("user_name")
    ).where(F.col("user_name").isNotNull())
    per_user = senders.groupBy("user_name").agg(F.count(F.lit(1)).alias("posts"))
    total = per_user.agg(F.sum("posts").alias("_all_posts"))
    shares = with_single_row(per_user, total).select(
        "user_name", "posts", (F.col("posts") / F.col("_all_posts")).alias("post_share")
    )
    joined = behaviour.join(shares, "user_name", "left").withColumn(
        "loads_per_day", F.col("loads") / F.col("active_days")
    )
    busy = F.col("loads") >= min_loads
    regular = busy & (F.col("gap_cv") < max_gap_cv)
    heavy = busy & (F.col("loads_per_day") > max_loads_per_day)
    dominant = busy & (F.coalesce("post_share", F.lit(0.0)) >= max_post_share)
    reasons = F.concat_ws(
        ",",
        F.when(regular, F.lit("regular_gaps")),
        F.when(heavy, F.lit("high_daily_volume")),
        F.when(dominant, F.lit("dominant_sender")),
    )
    return joined.select(
        "user_name", "loads", "active_days", "distinct_pages", "mean_gap_seconds", "gap_cv",
        F.coalesce("posts", F.lit(0)).alias("posts"), "post_share",
        (regular | heavy | dominant).alias("is_bot"),
        F.when(reasons != "", reasons).alias("reason"),
    )
