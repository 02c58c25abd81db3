"""Read-only reports over the lake's tables.

Each ``run_<report>(spark, tables_dir)`` reads the tables it needs from ``tables_dir`` (one
``<name>.parquet`` per table), pins the session to UTC and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstrata.functions.timestamps import day_start, event_instant

from eventstrata.operators import explore, intake, load_speed, metrics, orders, raw_stats, refine, timeline
from eventstrata.session import use_utc
from eventstrata.sources import tables

HOME_PAGE = "/home"
CLICK_FIELDS = ["page", "element", "user_name"]


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.silver_page_load(spark, tables_dir)


def _gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.gold_page_loads(spark, tables_dir)


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.bronze_page_load(spark, tables_dir)


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.intake_posts(spark, tables_dir)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.landed_lines(spark, tables_dir)


# Silver and gold reports.
def run_page_loads_per_day(spark, tables_dir):
    """Silver page loads per midnight UTC of the event day and page: the gold aggregate."""
    return metrics.page_loads_per_day(_silver(spark, tables_dir))


def run_page_loads_per_day_browser(spark, tables_dir):
    """Silver page loads per UTC day, page and browser."""
    return metrics.page_loads_per_day(_silver(spark, tables_dir), "browser")


def run_chart_series(spark, tables_dir):
    return metrics.chart_series(_gold(spark, tables_dir), "date", "page_load_count", "page")


def run_page_timeseries(spark, tables_dir):
    return explore.page_timeseries(_gold(spark, tables_dir), HOME_PAGE)


def run_gold_repeated_keys(spark, tables_dir):
    return explore.gold_repeated_keys(_gold(spark, tables_dir))


def run_weekly_page_loads(spark, tables_dir):
    return metrics.weekly_page_loads(_silver(spark, tables_dir))


def run_page_share_per_day(spark, tables_dir):
    return metrics.page_share_per_day(_silver(spark, tables_dir))


def run_rolling_7day_page_loads(spark, tables_dir):
    return metrics.rolling_7day_page_loads(_silver(spark, tables_dir))


def run_day_over_day_change(spark, tables_dir):
    return metrics.day_over_day_change(_silver(spark, tables_dir))


def run_anomaly_days(spark, tables_dir):
    return metrics.anomaly_days(_silver(spark, tables_dir))


def run_daily_active_users(spark, tables_dir):
    return metrics.daily_active_users(_silver(spark, tables_dir))


def run_approx_daily_active_users(spark, tables_dir):
    return metrics.approx_daily_active_users(_silver(spark, tables_dir))


def run_top_pages_per_day(spark, tables_dir):
    return metrics.top_pages_per_day(_silver(spark, tables_dir))


def run_browser_share(spark, tables_dir):
    return metrics.browser_share(_silver(spark, tables_dir))


def run_user_first_seen(spark, tables_dir):
    return metrics.user_first_seen(_silver(spark, tables_dir))


def run_new_vs_returning_users(spark, tables_dir):
    return metrics.new_vs_returning_users(_silver(spark, tables_dir))


def run_weekly_retention(spark, tables_dir):
    return metrics.weekly_retention(_silver(spark, tables_dir))


def run_silver_page_load_from_bronze(spark, tables_dir):
    """Differences between a stored silver table and a rebuild from its own bronze table."""
    use_utc(spark)
    return refine.silver_differences(
        tables.read_table(spark, tables_dir, "lineage_bronze"), tables.read_table(spark, tables_dir, "lineage_silver")
    )


def run_null_profile(spark, tables_dir):
    return explore.null_profile(_silver(spark, tables_dir))


def run_filter_page(spark, tables_dir):
    return explore.filter_equals(_silver(spark, tables_dir), "page", HOME_PAGE)


def run_preview_limit(spark, tables_dir):
    return explore.preview_limit(_silver(spark, tables_dir), 10)


def run_sort_by_event_time(spark, tables_dir):
    return explore.sort_by_event_time(_silver(spark, tables_dir))


def run_page_spelling_variants(spark, tables_dir):
    return explore.page_spelling_variants(_silver(spark, tables_dir))


def run_trunc_day(spark, tables_dir):
    """Each distinct silver event instant with midnight UTC of its day."""
    silver = _silver(spark, tables_dir)
    return (
        silver.where(F.col("event_ts").isNotNull())
        .select("event_ts")
        .distinct()
        .select("event_ts", day_start(F.col("event_ts")).alias("day_start"))
    )


def run_user_sessions(spark, tables_dir):
    return timeline.user_sessions(_silver(spark, tables_dir))


def run_daily_session_summary(spark, tables_dir):
    return timeline.daily_session_summary(_silver(spark, tables_dir))


def run_page_transitions(spark, tables_dir):
    return timeline.page_transitions(_silver(spark, tables_dir))


def run_page_transition_rank(spark, tables_dir):
    return timeline.page_transition_rank(_silver(spark, tables_dir))


def run_checkout_funnel(spark, tables_dir):
    return timeline.checkout_funnel(_silver(spark, tables_dir))


# Bronze reports.
def run_project_nested(spark, tables_dir):
    return explore.project_nested(_bronze(spark, tables_dir))


def run_flatten_page_loads(spark, tables_dir):
    return refine.flatten_page_loads(_bronze(spark, tables_dir))


def run_dedup_rows(spark, tables_dir):
    return refine.dedup_rows(_bronze(spark, tables_dir))


def run_row_count_audit(spark, tables_dir):
    return refine.row_count_audit(_bronze(spark, tables_dir))


def run_duplicate_groups(spark, tables_dir):
    return explore.duplicate_groups(_bronze(spark, tables_dir))


def run_cast_event_time(spark, tables_dir):
    """Each distinct bronze event-time text with the UTC instant it names (null when unreadable)."""
    texts = _bronze(spark, tables_dir).select(F.col("metadata.timestamp").alias("timestamp_text"))
    return texts.distinct().select(
        "timestamp_text", event_instant(F.col("timestamp_text")).alias("event_ts")
    )


# Intake reports.
def run_validate_envelope(spark, tables_dir):
    return intake.validate_envelope(_posts(spark, tables_dir))


def run_reject_reason_counts(spark, tables_dir):
    return intake.reject_reason_counts(_posts(spark, tables_dir))


def run_normalize_envelope(spark, tables_dir):
    return intake.normalize_envelope(_posts(spark, tables_dir))


def run_routing_key(spark, tables_dir):
    return intake.routing_key(_posts(spark, tables_dir))


def run_landing_counts(spark, tables_dir):
    return intake.landing_counts(_posts(spark, tables_dir))


def run_decode_page_load_payload(spark, tables_dir):
    return intake.decode_page_load_payload(_posts(spark, tables_dir))


def run_event_type_mix_per_day(spark, tables_dir):
    return intake.event_type_mix_per_day(_posts(spark, tables_dir))


def run_late_arrival_profile(spark, tables_dir):
    return intake.late_arrival_profile(_posts(spark, tables_dir))


def run_repeated_posts(spark, tables_dir):
    return intake.repeated_posts(_posts(spark, tables_dir))


def run_purchase_revenue_per_day(spark, tables_dir):
    return intake.purchase_revenue_per_day(_posts(spark, tables_dir))


def run_error_events_by_page(spark, tables_dir):
    return intake.error_events_by_page(_posts(spark, tables_dir))


def run_approx_load_time_percentiles(spark, tables_dir):
    return intake.approx_load_time_percentiles(_posts(spark, tables_dir))


def run_day_completeness(spark, tables_dir):
    return intake.day_completeness(_posts(spark, tables_dir))


def run_heavy_hitter_users(spark, tables_dir):
    return intake.heavy_hitter_users(_posts(spark, tables_dir))


# Raw-layer reports.
def run_scan_jsonl_recursive(spark, tables_dir):
    return raw_stats.scan_jsonl_recursive(_lines(spark, tables_dir), "page_load/")


def run_scan_event_type(spark, tables_dir):
    return raw_stats.scan_event_type(_lines(spark, tables_dir), "click", "v1", CLICK_FIELDS)


def run_infer_event_schema(spark, tables_dir):
    return raw_stats.infer_event_schema(_lines(spark, tables_dir))


def run_schema_drift_by_version(spark, tables_dir):
    return raw_stats.schema_drift_by_version(_lines(spark, tables_dir))


def run_raw_file_stats(spark, tables_dir):
    return raw_stats.raw_file_stats(_lines(spark, tables_dir))


def run_raw_duplicate_lines(spark, tables_dir):
    return raw_stats.raw_duplicate_lines(_lines(spark, tables_dir))


def run_hot_routing_keys(spark, tables_dir):
    return raw_stats.hot_routing_keys(_lines(spark, tables_dir))


def run_raw_day_vs_utc_day(spark, tables_dir):
    return raw_stats.raw_day_vs_utc_day(_lines(spark, tables_dir))


def run_bronze_schema_check(spark, tables_dir):
    lines = raw_stats.lines_under(_lines(spark, tables_dir), "page_load/v2/")
    return raw_stats.bronze_schema_check(spark, lines, _bronze(spark, tables_dir))


def run_campaign_revenue(spark, tables_dir):
    """Orders, buyers and revenue per campaign that the buyers followed last, and currency."""
    return orders.campaign_revenue(_silver(spark, tables_dir), _lines(spark, tables_dir))


def run_slow_load_exits(spark, tables_dir):
    """Per whole second of load time: page loads, those after which the user left, and their share."""
    return load_speed.slow_load_exits(_lines(spark, tables_dir))
