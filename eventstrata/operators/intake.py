"""Operators over posted request bodies: validation, routing and reports on accepted events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstrata.functions import envelope as env
from eventstrata.operators.common import with_single_row
from eventstrata.functions.timestamps import day_start, hour_start, utc_date


def classify(posts: DataFrame) -> DataFrame:
    """Posts with the envelope columns of :func:`eventstrata.functions.envelope.with_envelope`."""
    return env.with_envelope(posts, "body")


def accepted(posts: DataFrame) -> DataFrame:
    return classify(posts).where(F.col("accepted"))


def routing_prefix() -> F.Column:
    """``name/version/year/month/day`` with unpadded numbers; name and version exactly as sent."""
    return F.concat_ws(
        "/", "event_name", "event_version",
        F.col("year").cast("string"), F.col("month").cast("string"), F.col("day").cast("string"),
    )


def validate_envelope(posts: DataFrame) -> DataFrame:
    """One row per post: accepted, and the first failing reason (null when accepted)."""
    return classify(posts.select("post_seq", "body")).select("post_seq", "accepted", "reason")


def reject_reason_counts(posts: DataFrame) -> DataFrame:
    """Rejected posts per reason and header name (null unless the name is a JSON string)."""
    return (
        classify(posts.select("body"))
        .where(~F.col("accepted"))
        .groupBy("reason", "event_name")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def normalize_envelope(posts: DataFrame) -> DataFrame:
    """Declared header and whole payload of each accepted post; unknown envelope keys dropped."""
    return accepted(posts.select("post_seq", "body")).select(
        "post_seq",
        F.col("event_name").alias("name"),
        F.col("event_version").alias("version"),
        F.col("event_time").alias("timestamp"),
        env.payload_text(F.col("body")).alias("payload"),
    )


def routing_key(posts: DataFrame) -> DataFrame:
    """Raw-layer routing key of each accepted post, from the date as written."""
    return accepted(posts.select("post_seq", "body")).select(
        "post_seq", "event_name", "event_version", "year", "month", "day",
        routing_prefix().alias("prefix"),
    )


def landing_counts(posts: DataFrame) -> DataFrame:
    """Accepted posts per raw routing key."""
    keys = ["event_name", "event_version", "year", "month", "day"]
    return (
        accepted(posts.select("body"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_events"))
        .select(routing_prefix().alias("prefix"), *keys, "n_events")
    )


def decode_page_load_payload(posts: DataFrame) -> DataFrame:
    """Typed page-load payload fields of every version; fields a version lacks are null."""
    doc = F.col("doc")
    return (
        accepted(posts.select("post_seq", "body"))
        .where(F.col("event_name") == "page_load")
        .select(
            "post_seq",
            "event_version",
            env.string_field(doc, "$.payload.page").alias("page"),
            env.string_field(doc, "$.payload.user_name").alias("user_name"),
            env.string_field(doc, "$.payload.browser").alias("browser"),
            env.integer_field(doc, F.col("body"), "$.payload.load_ms").alias("load_ms"),
            env.string_field(doc, "$.payload.referrer").alias("referrer"),
        )
    )


def event_type_mix_per_day(posts: DataFrame) -> DataFrame:
    """Accepted events per UTC event date, name and version."""
    return (
        accepted(posts.select("body"))
        .groupBy(utc_date(F.col("event_ts")).alias("event_date"), "event_name", "event_version")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def late_arrival_profile(posts: DataFrame) -> DataFrame:
    """How late accepted events arrive, per UTC arrival date and lag bucket."""
    lag = F.unix_micros("received_at") - F.unix_micros("event_ts")
    second = 1_000_000
    bucket = (
        F.when(F.col("lag") < 0, "future")
        .when(F.col("lag") < 60 * second, "under_1m")
        .when(F.col("lag") < 3600 * second, "under_1h")
        .when(F.col("lag") < 86400 * second, "under_1d")
        .when(F.col("lag") < 7 * 86400 * second, "under_7d")
        .otherwise("over_7d")
    )
    return (
        accepted(posts.select("received_at", "body"))
        .select(utc_date(F.col("received_at")).alias("arrival_date"), lag.alias("lag"))
        .groupBy("arrival_date", bucket.alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.floor(F.max("lag") / F.lit(second)).cast("long").alias("max_lag_seconds"),
        )
    )


def repeated_posts(posts: DataFrame) -> DataFrame:
    """Bodies posted more than once (exact text), with copies, sequence range and time span."""
    return (
        posts.groupBy("body")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("post_seq").alias("first_seq"),
            F.max("post_seq").alias("last_seq"),
            ((F.max(F.unix_micros("received_at")) - F.min(F.unix_micros("received_at")))
             / F.lit(1e6)).alias("span_seconds"),
        )
        .where(F.col("copies") >= 2)
    )


def purchase_revenue_per_day(posts: DataFrame) -> DataFrame:
    """Orders and revenue per UTC event date and currency; each order counted once.

    A retried order repeats its ``order_ref``; the post with the smallest ``post_seq`` stands for
    it. The per-order reduction is a partial aggregate, so a retry storm on one order stays cheap.
    """
    doc = F.col("doc")
    orders = (
        accepted(posts.select("post_seq", "body"))
        .where(F.col("event_name") == "purchase")
        .select(
            "post_seq",
            "event_ts",
            env.string_field(doc, "$.payload.order_ref").alias("order_ref"),
            env.string_field(doc, "$.payload.currency").alias("currency"),
            env.number_field(doc, "$.payload.amount").alias("amount"),
        )
        .where(F.col("order_ref").isNotNull() & F.col("currency").isNotNull()
               & F.col("amount").isNotNull())
    )
    first = orders.groupBy("order_ref").agg(
        F.min_by(F.struct("event_ts", "currency", "amount"), F.col("post_seq")).alias("o")
    )
    return (
        first.groupBy(utc_date(F.col("o.event_ts")).alias("date"), F.col("o.currency").alias("currency"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("o.amount").alias("revenue"))
    )


def error_events_by_page(posts: DataFrame) -> DataFrame:
    """Client error events per page and integer code, with first and last event instants."""
    doc = F.col("doc")
    return (
        accepted(posts.select("body"))
        .where(F.col("event_name") == "error")
        .select(
            env.string_field(doc, "$.payload.page").alias("page"),
            env.integer_field(doc, F.col("body"), "$.payload.code").alias("code"),
            "event_ts",
        )
        .groupBy("page", "code")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("event_ts").alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
        )
    )


def approx_load_time_percentiles(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile ``load_ms`` per page of version-2 page loads.

    ``percentile_approx`` keeps a bounded sketch per page and merges sketches across partitions,
    so one very busy page never gathers its values in one task; rank error is at most 1/accuracy.
    """
    doc = F.col("doc")
    loads = (
        accepted(posts.select("body"))
        .where((F.col("event_name") == "page_load") & (F.col("event_version") == "v2"))
        .select(
            env.string_field(doc, "$.payload.page").alias("page"),
            env.integer_field(doc, F.col("body"), "$.payload.load_ms").alias("load_ms"),
        )
        .where(F.col("load_ms").isNotNull())
    )
    pct = F.percentile_approx("load_ms", [0.5, 0.95], accuracy)
    return (
        loads.groupBy("page")
        .agg(F.count(F.lit(1)).alias("samples"), pct.alias("p"))
        .select(
            "page", "samples",
            F.col("p")[0].cast("long").alias("p50_ms"),
            F.col("p")[1].cast("long").alias("p95_ms"),
        )
    )


def heavy_hitter_users(posts: DataFrame, share: float = 0.01) -> DataFrame:
    """Users sending at least ``share`` of accepted posts that carry a string ``user_name``.

    Counts are exact: a hash aggregation with map-side combining is one pass over the posts, and
    the total, added up from the shuffled counts, joins back as a single broadcast row.
    """
    users = accepted(posts.select("body")).select(
        env.string_field(F.col("doc"), "$.payload.user_name").alias("user_name")
    ).where(F.col("user_name").isNotNull())
    per_user = users.groupBy("user_name").agg(F.count(F.lit(1)).alias("est_posts"))
    total = per_user.agg(F.sum("est_posts").alias("n"))
    return (
        with_single_row(per_user, total)
        .where(F.col("est_posts") >= F.lit(share) * F.col("n"))
        .select("user_name", "est_posts")
    )


def reject_counts_per_hour(classified: DataFrame) -> DataFrame:
    """Rejected posts per UTC arrival hour and reason, from classified posts."""
    return (
        classified.where(~F.col("accepted"))
        .groupBy(hour_start(F.col("received_at")).alias("hour"), "reason")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def page_load_counts(classified: DataFrame) -> DataFrame:
    """Accepted ``page_load`` posts (any version) per UTC event day and page string."""
    return (
        classified.where(F.col("accepted") & (F.col("event_name") == "page_load"))
        .groupBy(
            day_start(F.col("event_ts")).alias("date"),
            env.string_field(F.col("doc"), "$.payload.page").alias("page"),
        )
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def day_completeness(posts: DataFrame) -> DataFrame:
    """How complete each UTC event day's page loads are as late posts keep arriving.

    Per event date of accepted ``page_load`` posts (retries included, as gold counts them): all
    loads, and the loads that had arrived by the end of the event day, one day later and seven
    days later. A day's gold count is settled once ``share_by_7d`` is near 1; the late share shows
    how far early gold rows understate it.
    """
    loads = accepted(posts.select("received_at", "body")).where(F.col("event_name") == "page_load").select(
        utc_date(F.col("event_ts")).alias("date"),
        F.datediff(utc_date(F.col("received_at")), utc_date(F.col("event_ts"))).alias("_days_late"),
    )
    return loads.groupBy("date").agg(
        F.count(F.lit(1)).alias("loads"),
        F.count_if(F.col("_days_late") <= 0).alias("by_day_end"),
        F.count_if(F.col("_days_late") <= 1).alias("by_1d"),
        F.count_if(F.col("_days_late") <= 7).alias("by_7d"),
    ).withColumn("share_by_7d", F.col("by_7d") / F.col("loads"))
