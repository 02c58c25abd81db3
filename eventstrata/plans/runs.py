"""Runs of the pipeline and streaming jobs over the lake's tables.

Each ``run_<job>(spark, tables_dir)`` reads its inputs from ``tables_dir``, works in a fresh folder
below the shared checkpoint folder (``spark.checkpoint.dir``) with its own catalog namespaces, and
returns what the job produced, read back from storage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from eventstrata.functions.codec import envelope_line, event_time_text
from eventstrata.operators import forecast, quality, synth
from eventstrata.plans import jobs, recovery
from eventstrata.session import fresh_dir, use_utc
from eventstrata.sources import tables
from eventstrata.sources.catalog import Lake
from eventstrata.streaming import common, counts, landing, layers, retries, sessions

from pyspark.sql import functions as F

INTAKE_FILE = "intake_posts.parquet"


def new_lake(spark: SparkSession, label: str) -> tuple[Lake, str]:
    """A lake in a fresh folder, with namespaces unique to this run."""
    use_utc(spark)
    root = fresh_dir(spark, label)
    return Lake(spark, os.path.join(root, "lake"), prefix=f"{label}_{uuid.uuid4().hex[:8]}_"), root


def run_build_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild silver from the bronze table in a fresh lake; returns silver."""
    lake, _ = new_lake(spark, "build_silver")
    silver, _audit = jobs.build_silver(spark, lake, tables.bronze_page_load(spark, tables_dir))
    return silver


def run_build_silver_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver table of ordered items, built twice over: the second run leaves it as it is."""
    lake, _ = new_lake(spark, "build_silver_order_items")
    for _ in range(2):
        items = jobs.build_order_items(lake, tables.landed_lines(spark, tables_dir))
    return items


def run_build_user_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's plans over time, from all signup lines."""
    lake, _ = new_lake(spark, "build_user_plans")
    return jobs.update_user_plans(lake, tables.landed_lines(spark, tables_dir))


def run_quarantine_silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of page loads that fail a quality check; the rest become silver."""
    lake, _ = new_lake(spark, "quarantine_silver_rows")
    return jobs.build_checked_silver(lake, tables.bronze_page_load(spark, tables_dir))[0]


def run_recover_rejected_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected posts that could be mended and landed, after two runs: the second lands nothing."""
    _, root = new_lake(spark, "recover_rejected_posts")
    for _ in range(2):
        recovered = recovery.recover_posts(tables.intake_posts(spark, tables_dir), os.path.join(root, "raw"), os.path.join(root, "state"))
    return recovered.select("post_seq", "event_name", "event_version", "event_time", "payload")


def run_build_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild gold from the silver table in a fresh lake; returns gold."""
    lake, _ = new_lake(spark, "build_gold")
    return jobs.build_gold(spark, lake, tables.silver_page_load(spark, tables_dir))


def run_build_gold_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two appending gold runs on an empty table: every aggregate row twice."""
    lake, _ = new_lake(spark, "build_gold_append")
    silver = tables.silver_page_load(spark, tables_dir)
    jobs.build_gold(spark, lake, silver, mode="append")
    return jobs.build_gold(spark, lake, silver, mode="append")


def run_land_intake_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every post once as a batch (raw files and quarantine); returns the accepted posts as landed."""
    _, root = new_lake(spark, "land_intake_batch")
    landed = jobs.land_posts(
        tables.intake_posts(spark, tables_dir),
        os.path.join(root, "raw"),
        os.path.join(root, "quarantine"),
    )
    return landed


def _intake_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common.intake_stream(spark, tables_dir, INTAKE_FILE)


def run_land_intake_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the posts as a stream run to completion; returns the accepted posts from the landing ledger."""
    _, root = new_lake(spark, "land_intake_stream")
    state = os.path.join(root, "state")
    landing.start_landing(_intake_stream(spark, tables_dir), os.path.join(root, "raw"), state, available_now=True)
    return landing.landed_events(spark, state)


def run_streaming_page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live page-load counts per UTC day and page, after the stream has consumed every post."""
    _, root = new_lake(spark, "streaming_page_counts")
    counts.start_page_counts(_intake_stream(spark, tables_dir), root, available_now=True)
    return counts.page_counts(spark, root)


def run_streaming_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live reject counts per arrival hour and reason, after the stream has consumed every post."""
    _, root = new_lake(spark, "streaming_reject_counts")
    counts.start_reject_counts(_intake_stream(spark, tables_dir), root, available_now=True)
    return counts.reject_counts(spark, root)


def run_streaming_dedup_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first post of each distinct body, emitted by the retry-removal stream."""
    _, root = new_lake(spark, "streaming_dedup_posts")
    retries.start_dedup_posts(_intake_stream(spark, tables_dir), root, available_now=True)
    return retries.deduped_posts(spark, root)


def run_streaming_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User sessions maintained by the sessions stream over every post."""
    _, root = new_lake(spark, "streaming_user_sessions")
    sessions.start_user_sessions(_intake_stream(spark, tables_dir), root, available_now=True)
    return sessions.user_sessions(spark, root)


def run_intake_to_gold_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold counts from the continuous intake-to-gold stream over every post."""
    _, root = new_lake(spark, "intake_to_gold_stream")
    state = os.path.join(root, "state")
    layers.start_intake_to_gold(_intake_stream(spark, tables_dir), os.path.join(root, "raw"), state, available_now=True)
    return layers.gold_from_increments(spark, state)


def run_encode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows encoded as envelope JSON lines (UTC times, explicit nulls)."""
    use_utc(spark)
    silver = tables.silver_page_load(spark, tables_dir)
    line = envelope_line(
        F.col("event_name"), F.col("event_version"), event_time_text(F.col("event_ts")),
        F.struct("page", "user_name", "browser"),
    )
    return silver.select(line.alias("line"))


def run_inject_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver with the browser nulled in about a tenth of the rows, seeded."""
    use_utc(spark)
    return synth.inject_nulls(tables.silver_page_load(spark, tables_dir), "browser", 0.1, seed=7)


def run_forecast_page_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day forecast of each page's daily loads from the gold history."""
    use_utc(spark)
    return forecast.forecast_page_loads(tables.gold_page_loads(spark, tables_dir))


def run_detect_bot_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose page loads look automated, with the evidence."""
    use_utc(spark)
    return quality.detect_bot_users(
        tables.silver_page_load(spark, tables_dir), tables.intake_posts(spark, tables_dir)
    )
