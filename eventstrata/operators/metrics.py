"""Daily page-load metrics over silver and gold.

Every metric is a hash aggregation with map-side partial aggregation, so a hot page, day or user
adds rows to a partial aggregate, not to one task. Calendar windows (rolling totals, previous day,
anomaly baselines) run over the small daily (page, date) table, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventstrata.operators.common import with_single_row
from eventstrata.functions.timestamps import day_start, utc_date, utc_day_number, week_start


def _count(alias: str) -> F.Column:
    return F.count(F.lit(1)).alias(alias)


def page_loads_per_day(silver: DataFrame, *dimensions: str) -> DataFrame:
    """Rows per (midnight UTC of ``event_ts``, page, *dimensions) as ``page_load_count INT``.

    Null times form the null-date group and null pages their own group; no gap filling. The count
    is a 64-bit aggregate cast to the declared 32-bit column, raising on overflow.
    """
    return (
        silver.groupBy(day_start(F.col("event_ts")).alias("date"), "page", *dimensions)
        .agg(F.count(F.lit(1)).alias("n"))
        .select("date", "page", *dimensions, F.col("n").cast("int").alias("page_load_count"))
    )


def chart_series(df: DataFrame, x: str, metric: str, *dimensions: str) -> DataFrame:
    """Line-chart series: sum of ``metric`` by ``x`` and dimensions, as ``value``."""
    return df.groupBy(x, *dimensions).agg(F.sum(metric).cast("long").alias("value"))


def weekly_page_loads(silver: DataFrame) -> DataFrame:
    """Loads per ISO week (Monday 00:00 UTC) and page, with the number of loaded days."""
    return (
        silver.select(
            week_start(F.col("event_ts")).alias("week_start"),
            "page",
            utc_day_number(F.col("event_ts")).alias("_day"),
        )
        .groupBy("week_start", "page")
        .agg(
            F.count(F.lit(1)).alias("page_load_count"),
            F.countDistinct("_day").cast("int").alias("days_with_loads"),
        )
    )


def daily_page_counts(silver: DataFrame, drop_null_page: bool = True) -> DataFrame:
    """Loads per (UTC date, page) over rows with an event time (and a page, by default)."""
    rows = silver.where(F.col("event_ts").isNotNull())
    if drop_null_page:
        rows = rows.where(F.col("page").isNotNull())
    return rows.groupBy(utc_date(F.col("event_ts")).alias("date"), "page").agg(_count("loads"))


def page_share_per_day(silver: DataFrame) -> DataFrame:
    """Each page's share of its date's loads (null page included as a page)."""
    daily = daily_page_counts(silver, drop_null_page=False)
    totals = daily.groupBy("date").agg(F.sum("loads").alias("day_loads"))
    return daily.join(totals, "date").select(
        "date", "page", "loads", "day_loads", (F.col("loads") / F.col("day_loads")).alias("share")
    )


def _calendar_window(days_before: int, days_after: int) -> Window:
    return (
        Window.partitionBy("page")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-days_before, days_after)
    )


def rolling_7day_page_loads(silver: DataFrame) -> DataFrame:
    """For each (date, page) with loads, the page's loads over date-6 .. date."""
    daily = daily_page_counts(silver)
    return daily.select(
        "date", "page", "loads", F.sum("loads").over(_calendar_window(6, 0)).alias("loads_7d")
    )


def day_over_day_change(silver: DataFrame) -> DataFrame:
    """Each page's loads against the previous calendar day (0 when it had none)."""
    daily = daily_page_counts(silver)
    prev = F.coalesce(F.sum("loads").over(_calendar_window(1, -1)), F.lit(0)).cast("long")
    return daily.select("date", "page", "loads", prev.alias("prev_loads")).withColumn(
        "change", F.col("loads") - F.col("prev_loads")
    )


def anomaly_days(silver: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Days where a page's loads deviate by more than ``threshold`` population standard
    deviations from its previous seven calendar days (days without loads count 0)."""
    daily = daily_page_counts(silver)
    prior = _calendar_window(7, -1)
    first = Window.partitionBy("page")
    exact = F.col("loads").cast("decimal(15,0)")  # sums of squares outgrow 64 bits
    stats = daily.select(
        "date",
        "page",
        "loads",
        F.coalesce(F.sum(exact).over(prior), F.lit(0)).cast("decimal(16,0)").alias("_s"),
        F.coalesce(F.sum(exact * exact).over(prior), F.lit(0)).cast("decimal(34,0)").alias("_ss"),
        F.min("date").over(first).alias("_first"),
    )
    mean = F.col("_s").cast("double") / 7.0
    std = F.sqrt((F.col("_ss") * 7 - F.col("_s") * F.col("_s")).cast("double")) / 7.0
    return (
        stats.where(F.datediff("date", "_first") >= 7)
        .select("date", "page", "loads", mean.alias("mean_7d"), std.alias("std_7d"))
        .where(
            (F.col("std_7d") > 0)
            & (F.abs(F.col("loads") - F.col("mean_7d")) > threshold * F.col("std_7d"))
        )
        .withColumn("z", (F.col("loads") - F.col("mean_7d")) / F.col("std_7d"))
    )


def daily_active_users(silver: DataFrame) -> DataFrame:
    """Distinct users and loads per UTC date."""
    return (
        silver.where(F.col("event_ts").isNotNull())
        .groupBy(utc_date(F.col("event_ts")).alias("date"))
        .agg(F.countDistinct("user_name").alias("active_users"), _count("loads"))
    )


def approx_daily_active_users(silver: DataFrame) -> DataFrame:
    """Estimated distinct users per UTC date, from one scan and one Theta sketch per date.

    A sketch is exact for up to some thousand users and within about 2% beyond; its size is fixed
    whatever the volume, and sketches of different tasks merge.
    """
    users = silver.where(F.col("event_ts").isNotNull() & F.col("user_name").isNotNull())
    return users.groupBy(utc_date(F.col("event_ts")).alias("date")).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("user_name", 14)).alias("approx_users")
    )


def top_pages_per_day(silver: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most loaded pages of each UTC date; ties by page ascending."""
    daily = daily_page_counts(silver)
    rank = F.row_number().over(
        Window.partitionBy("date").orderBy(F.col("loads").desc(), F.col("page").asc())
    )
    return (
        daily.select("date", rank.alias("rank"), "page", "loads")
        .where(F.col("rank") <= k)
        .withColumn("rank", F.col("rank").cast("int"))
    )


def browser_share(silver: DataFrame) -> DataFrame:
    """Share of all loads per exact browser value, null browser as one row."""
    per = silver.groupBy("browser").agg(_count("loads"))
    total = silver.agg(F.count(F.lit(1)).alias("_total"))
    return with_single_row(per, total).select(
        "browser", "loads", (F.col("loads") / F.col("_total")).alias("share")
    )


def user_first_seen(silver: DataFrame) -> DataFrame:
    """User dimension: first and last seen, loads, active days and entry page.

    The entry page is the smallest non-null page among rows at the first instant, found as the
    minimum of (time, page is null, page) in the same partial aggregation as the other columns.
    """
    rows = silver.where(F.col("user_name").isNotNull() & F.col("event_ts").isNotNull())
    return rows.groupBy("user_name").agg(
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
        _count("loads"),
        F.countDistinct(utc_day_number(F.col("event_ts"))).alias("active_days"),
        F.min(F.struct("event_ts", F.col("page").isNull().alias("n"), "page"))["page"].alias(
            "first_page"
        ),
    )


def new_vs_returning_users(silver: DataFrame) -> DataFrame:
    """Per UTC date, active users first seen that date versus users seen before."""
    rows = silver.where(F.col("user_name").isNotNull() & F.col("event_ts").isNotNull()).select(
        "user_name", utc_date(F.col("event_ts")).alias("date")
    )
    active = rows.distinct()
    first = rows.groupBy("user_name").agg(F.min("date").alias("first_date"))
    return (
        active.join(first, "user_name")
        .groupBy("date")
        .agg(
            F.count_if(F.col("date") == F.col("first_date")).alias("new_users"),
            F.count_if(F.col("date") != F.col("first_date")).alias("returning_users"),
        )
    )


def weekly_retention(silver: DataFrame) -> DataFrame:
    """Per week of users' first loads, how many of them have loads in that and in each later week.

    Loads shrink to one row per user and week before anything is joined, so a busy user weighs no
    more than others.
    """
    rows = silver.where(F.col("user_name").isNotNull() & F.col("event_ts").isNotNull())
    active = rows.select("user_name", F.trunc(utc_date(F.col("event_ts")), "week").alias("week")).distinct()
    cohorts = active.groupBy("user_name").agg(F.min("week").alias("cohort_week"))
    later = F.floor(F.datediff("week", "cohort_week") / 7).cast("int")
    counts = active.join(cohorts, "user_name").groupBy("cohort_week", later.alias("weeks_later")).agg(_count("active_users"))
    sizes = counts.where("weeks_later = 0").select("cohort_week", F.col("active_users").alias("cohort_users"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week", "weeks_later", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("share"),
    )
