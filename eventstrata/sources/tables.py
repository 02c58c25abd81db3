"""Parquet tables of the lake, one ``<name>.parquet`` per table below a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Shapes of the lake's tables, used to read with a declared schema (no inference pass).
INTAKE_POSTS = StructType(
    [
        StructField("post_seq", LongType()),
        StructField("received_at", TimestampType()),
        StructField("body", StringType()),
    ]
)
LANDED_LINES = StructType(
    [
        StructField("path", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)
METADATA = StructType(
    [
        StructField("name", StringType()),
        StructField("timestamp", StringType()),
        StructField("version", StringType()),
    ]
)
PAGE_LOAD_PAYLOAD = StructType(
    [
        StructField("browser", StringType()),
        StructField("page", StringType()),
        StructField("user_name", StringType()),
    ]
)
BRONZE_PAGE_LOAD = StructType(
    [StructField("metadata", METADATA), StructField("payload", PAGE_LOAD_PAYLOAD)]
)
SILVER_PAGE_LOAD = StructType(
    [
        StructField("event_name", StringType()),
        StructField("event_version", StringType()),
        StructField("event_ts", TimestampType()),
        StructField("page", StringType()),
        StructField("user_name", StringType()),
        StructField("browser", StringType()),
    ]
)
GOLD_PAGE_LOADS = StructType(
    [
        StructField("date", TimestampType()),
        StructField("page", StringType()),
        StructField("page_load_count", IntegerType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one lake table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def intake_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "intake_posts")


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_lines")


def bronze_page_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bronze_page_load")


def silver_page_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "silver_page_load")


def gold_page_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gold_page_loads")
