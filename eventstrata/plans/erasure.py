"""Erasing one person's events from every layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstrata.functions.envelope import string_field
from eventstrata.plans import jobs
from eventstrata.sources import raw_layer
from eventstrata.sources.catalog import Lake
from eventstrata.streaming import raw_loads


def is_person(user_name: Column, person: str) -> Column:
    """Whether a stored name is the person's, apart from case and spaces around it."""
    return F.lower(F.trim(user_name)) == F.lower(F.trim(F.lit(person)))


def line_user(line: Column) -> Column:
    """The user name in a raw line; null unless it is text."""
    return string_field(F.try_parse_json(line), "$.payload.user_name")


def erase_from_whole(lake: Lake, table: str, person: str) -> None:
    """Delete a person's rows from a silver table without partitions, if it exists and holds any."""
    if not lake.attach(jobs.SILVER, table):
        return
    rows = lake.read(jobs.SILVER, table)
    theirs = F.coalesce(is_person(F.col("user_name"), person), F.lit(False))
    if not rows.where(theirs).isEmpty():
        lake.overwrite(rows.where(~theirs), jobs.SILVER, table, rows.schema)


def erase_user(
    spark: SparkSession, lake: Lake, raw_root: str, person: str, name: str = "page_load", version: str = "v1", load_state: str | None = None
) -> dict[str, int]:
    """Delete a person's rows from the raw layer, the event type's bronze table and silver, and recount gold.

    In silver these are page loads, ordered items and signups; the person also leaves the tables of plans and of
    quarantined rows, which aren't counted.

    Returns the deleted rows per layer. Only partitions with the person's rows are rewritten; running again
    changes nothing. Where new raw files are loaded incrementally, ``load_state`` is the folder of those loads:
    files that arrived since are loaded first, and the rewritten ones then count as loaded. No other job may write
    to the lake meanwhile.
    """
    if load_state:
        raw_loads.start_raw_loads(spark, lake, raw_root, load_state, name, version, to_silver=True)
    deleted = {
        "raw": sum(
            files.delete_rows(layer, folder, is_person(line_user(F.col("value")), person))
            for files, layer, folder in raw_layer.as_tables(spark, raw_root, lake.prefix)
        ),
        "bronze": lake.delete_rows(jobs.BRONZE, jobs.bronze_table_name(name, version), is_person(F.col("payload.user_name"), person)),
        "silver": sum(
            lake.delete_rows(jobs.SILVER, table, is_person(F.col("user_name"), person))
            for table in (jobs.SILVER_TABLE, jobs.ORDER_ITEMS_TABLE, jobs.SIGNUPS_TABLE)
            if table == jobs.SILVER_TABLE or lake.attach(jobs.SILVER, table)
        ),
    }
    for table in (jobs.USER_PLANS_TABLE, jobs.QUARANTINE_TABLE):
        erase_from_whole(lake, table, person)
    if load_state and deleted["raw"]:
        raw_loads.skip_new_files(spark, raw_root, load_state)
    if deleted["silver"] or not lake.attach(jobs.GOLD, jobs.GOLD_TABLE):
        jobs.build_gold(spark, lake, jobs.read_silver(lake))
    return deleted


def rows_per_user(spark: SparkSession, lake: Lake, raw_root: str, name: str = "page_load", version: str = "v1") -> DataFrame:
    """``layer, user_name, remaining_rows`` of the raw, bronze and silver layers; names exactly as stored."""
    layers = {
        "raw": raw_layer.read_raw_layer(spark, raw_root).select(line_user(F.col("line")).alias("user_name")),
        "bronze": jobs.read_bronze(lake, jobs.bronze_table_name(name, version)).select("payload.user_name"),
        "silver": jobs.read_silver(lake).select("user_name"),
    }
    counts = [
        rows.groupBy("user_name").agg(F.count("*").alias("remaining_rows")).select(F.lit(layer).alias("layer"), "user_name", "remaining_rows")
        for layer, rows in layers.items()
    ]
    return reduce(DataFrame.unionByName, counts)
