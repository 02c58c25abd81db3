"""Short-horizon forecast of daily page loads from the gold history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventstrata.operators.common import with_single_row


def gold_daily_history(gold: DataFrame) -> DataFrame:
    """One count per (UTC date, page) from gold as stored.

    Appended reruns can store a (date, page) several times, later runs covering more data, so the
    largest stored count is the best one.
    """
    return (
        gold.where(F.col("date").isNotNull() & F.col("page").isNotNull())
        .groupBy(F.to_date("date").alias("date"), "page")
        .agg(F.max("page_load_count").cast("long").alias("loads"))
    )


def forecast_page_loads(gold: DataFrame, horizon: int = 7, level_days: int = 7, season_days: int = 28) -> DataFrame:
    """Forecast each page's daily loads for ``horizon`` days after the last gold date.

    Seasonal level model: the level is the page's mean daily loads over its last ``level_days``
    days (days without rows count 0), scaled by a weekday factor, the page's mean on that weekday
    over the last ``season_days`` days divided by its overall mean over those days. Everything
    runs on the small (page, date) table.
    """
    history = gold_daily_history(gold)
    last = history.agg(F.max("date").alias("_last"))
    first = history.groupBy("page").agg(F.min("date").alias("_first"))
    calendar = with_single_row(first, last).select(
        "page", "_last",
        F.explode(F.sequence(F.greatest("_first", F.date_sub("_last", season_days - 1)), "_last")).alias("date"),
    )
    filled = calendar.join(history, ["page", "date"], "left").select(
        "page", "date", "_last", F.coalesce("loads", F.lit(0)).cast("double").alias("loads")
    )
    level = filled.where(F.col("date") > F.date_sub("_last", level_days)).groupBy("page").agg(
        F.avg("loads").alias("level"), F.count(F.lit(1)).alias("level_days")
    )
    overall = filled.groupBy("page").agg(F.avg("loads").alias("_mean"), F.count(F.lit(1)).alias("basis_days"))
    weekday = filled.groupBy("page", F.dayofweek("date").alias("_dow")).agg(F.avg("loads").alias("_dow_mean"))
    factor = weekday.join(overall, "page").select(
        "page", "_dow", "basis_days",
        F.when(F.col("_mean") > 0, F.col("_dow_mean") / F.col("_mean")).otherwise(F.lit(1.0)).alias("factor"),
    )
    days = with_single_row(level.select("page", "level"), last).select(
        "page", "level", F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))).alias("forecast_date")
    )
    out = days.join(factor, (days["page"] == factor["page"]) & (F.dayofweek(days["forecast_date"]) == factor["_dow"]), "left")
    return out.select(
        days["page"],
        "forecast_date",
        (F.col("level") * F.coalesce("factor", F.lit(1.0))).alias("forecast_loads"),
        F.coalesce("basis_days", F.lit(0)).cast("int").alias("basis_days"),
        F.row_number().over(Window.partitionBy(days["page"]).orderBy("forecast_date")).cast("int").alias("horizon_day"),
    )
