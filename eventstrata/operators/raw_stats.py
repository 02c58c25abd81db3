"""Operators over the raw layer as a lines table (path, line_no, line)."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventstrata.functions.envelope import string_field
from eventstrata.functions.timestamps import calendar_date, event_instant, utc_date
from eventstrata.operators.common import computed_once, with_single_row
from eventstrata.sources.raw_layer import folder_of, header_columns, lines_under, path_routing


def scan_jsonl_recursive(lines: DataFrame, prefix: str) -> DataFrame:
    """Every line below ``prefix`` with header strings and payload JSON text."""
    return lines_under(lines, prefix).select("path", "line_no", *header_columns(F.col("line")))


def scan_event_type(lines: DataFrame, name: str, version: str, fields: list[str]) -> DataFrame:
    """One event name and version out of the mixed raw layer, payload fields as string columns."""
    doc = F.try_parse_json("line")
    route = path_routing(F.col("path"))
    return lines_under(lines, f"{name}/{version}/").select(
        "path",
        "line_no",
        route["year"].alias("year"),
        route["month"].alias("month"),
        route["day"].alias("day"),
        F.try_variant_get(doc, "$.metadata.timestamp", "string").alias("event_time"),
        *[string_field(doc, f"$.payload.{f}").alias(f) for f in fields],
    )


def raw_day_vs_utc_day(lines: DataFrame) -> DataFrame:
    """Lines whose folder date differs from the UTC date of their event instant."""
    route = path_routing(F.col("path"))
    parts = computed_once(
        lines.select(
            "path",
            "line_no",
            *[route[k].alias(k) for k in ("year", "month", "day")],
            F.get_json_object("line", "$.metadata.timestamp").alias("stamp"),
        )
    )
    folder_date = calendar_date(F.col("year"), F.col("month"), F.col("day"))
    dated = computed_once(
        parts.select("path", "line_no", folder_date.alias("folder_date"), event_instant(F.col("stamp")).alias("event_ts"))
    )
    return dated.select("path", "line_no", "folder_date", utc_date(F.col("event_ts")).alias("utc_date")).where(
        F.col("utc_date").isNotNull() & (F.col("folder_date") != F.col("utc_date"))
    )


def raw_file_stats(lines: DataFrame) -> DataFrame:
    """Files, lines and bytes per folder (UTF-8 lengths plus newlines between lines)."""
    per_file = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.sum(F.octet_length("line")) + F.count(F.lit(1)) - 1).alias("bytes"),
    )
    return per_file.groupBy(folder_of(F.col("path")).alias("folder")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("lines").alias("lines"),
        F.sum("bytes").alias("bytes"),
        F.max("lines").cast("int").alias("max_lines_per_file"),
    )


def raw_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Line texts stored more than once, with copies, files and folders holding them."""
    return (
        lines.select("line", "path", folder_of(F.col("path")).alias("folder"))
        .groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("path").alias("files"),
            F.countDistinct("folder").alias("folders"),
        )
        .where(F.col("copies") >= 2)
    )


def hot_routing_keys(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` folders with the most lines, and their share of all lines."""
    per_folder = lines.groupBy(folder_of(F.col("path")).alias("folder")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    top = per_folder.orderBy(F.col("lines").desc(), F.col("folder").asc()).limit(k)
    total = lines.agg(F.count(F.lit(1)).alias("_total"))
    rank = F.row_number().over(Window.orderBy(F.col("lines").desc(), F.col("folder").asc()))
    return with_single_row(top, total).select(
        rank.cast("int").alias("rank"),
        "folder",
        "lines",
        (F.col("lines") / F.col("_total")).alias("share"),
    )


def _payload_leaf_reducer():
    """Build the per-partition reducer: distinct (name, version, leaf path, JSON kind) of payloads.

    The walker is defined inside this factory so that it travels to Python workers by value and
    needs nothing but the standard library and pandas there.
    """

    def leaf_kinds(payload, out):
        # Walk with an explicit stack, so deeply nested payloads cannot exhaust the call stack.
        stack = [(payload, "")]
        while stack:
            value, path = stack.pop()
            if isinstance(value, dict):
                stack.extend((inner, f"{path}.{key}" if path else key) for key, inner in value.items())
            elif isinstance(value, list):
                stack.extend((inner, f"{path}[]") for inner in value)
            elif isinstance(value, bool):
                out.add((path, "boolean"))
            elif isinstance(value, int):
                out.add((path, "integer"))
            elif isinstance(value, float):
                out.add((path, "fraction"))
            elif isinstance(value, str):
                out.add((path, "string"))
            elif value is None:
                out.add((path, "null"))

    def reduce_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set = set()
        for batch in batches:
            for name, version, payload in zip(
                batch["event_name"], batch["event_version"], batch["payload"]
            ):
                if payload is None:
                    continue
                leaves: set = set()
                leaf_kinds(json.loads(payload), leaves)
                for path, kind in leaves:
                    if path:
                        seen.add((name, version, path, kind))
        yield pd.DataFrame(list(seen), columns=["event_name", "event_version", "field_path", "kind"])

    return reduce_partition


def infer_event_schema(lines: DataFrame) -> DataFrame:
    """Payload leaf paths and merged types per event name and version, from all lines.

    Each partition reduces its payloads to the distinct (path, JSON kind) pairs it saw; Spark
    merges those small sets per event type. Integers alone give bigint, integers with fractions
    double, booleans boolean, strings string, any other mix or only nulls string.
    """
    parsed = lines.select(
        F.get_json_object("line", "$.metadata.name").alias("event_name"),
        F.get_json_object("line", "$.metadata.version").alias("event_version"),
        F.get_json_object("line", "$.payload").alias("payload"),
    )
    leaves = parsed.mapInPandas(
        _payload_leaf_reducer(),
        "event_name string, event_version string, field_path string, kind string",
    )
    kinds = leaves.groupBy("event_name", "event_version", "field_path").agg(
        F.array_sort(F.collect_set(F.when(F.col("kind") != "null", F.col("kind")))).alias("k")
    )
    k = F.col("k")
    field_type = (
        F.when(F.size(k) == 0, "string")
        .when((F.size(k) == 1) & (k[0] == "integer"), "bigint")
        .when((F.size(k) == 1) & (k[0] == "fraction"), "double")
        .when((F.size(k) == 2) & (k[0] == "fraction") & (k[1] == "integer"), "double")
        .when((F.size(k) == 1) & (k[0] == "boolean"), "boolean")
        .otherwise("string")
    )
    return kinds.select("event_name", "event_version", "field_path", field_type.alias("field_type"))


def top_level_keys(lines: DataFrame, section: str) -> DataFrame:
    """(event_name, event_version, key) for every top-level key of a section object of each line."""
    return lines.select(
        F.get_json_object("line", "$.metadata.name").alias("event_name"),
        F.get_json_object("line", "$.metadata.version").alias("event_version"),
        F.explode(F.json_object_keys(F.get_json_object("line", f"$.{section}"))).alias("key"),
    )


def schema_drift_by_version(lines: DataFrame) -> DataFrame:
    """Payload fields present in some but not all versions of an event name."""
    versions = (
        lines.select(
            F.get_json_object("line", "$.metadata.name").alias("event_name"),
            F.get_json_object("line", "$.metadata.version").alias("event_version"),
        )
        .distinct()
        .groupBy("event_name")
        .agg(F.array_sort(F.collect_list("event_version")).alias("all_versions"))
        .where(F.size("all_versions") >= 2)
    )
    fields = (
        top_level_keys(lines, "payload")
        .distinct()
        .groupBy("event_name", F.col("key").alias("field"))
        .agg(F.array_sort(F.collect_list("event_version")).alias("versions"))
    )
    return (
        fields.join(versions, "event_name")
        .where(F.size("versions") < F.size("all_versions"))
        .select("event_name", "field", "versions", "all_versions")
    )


def table_leaf_fields(spark: SparkSession, table: DataFrame, sections=("metadata", "payload")) -> DataFrame:
    """Leaf names of a table's struct sections, written ``section.field``, from its schema."""
    names = []
    for section in sections:
        struct = table.schema[section].dataType
        names.extend(f"{section}.{f.name}" for f in struct.fields)
    return spark.createDataFrame([(n,) for n in names], "field string")


def bronze_schema_check(spark: SparkSession, lines: DataFrame, table: DataFrame) -> DataFrame:
    """Fields the lines have and the table lacks (``new``), and the reverse (``missing``)."""
    line_fields = (
        top_level_keys(lines, "metadata").select(F.concat(F.lit("metadata."), "key").alias("field"))
        .union(top_level_keys(lines, "payload").select(F.concat(F.lit("payload."), "key").alias("field")))
        .distinct()
        .withColumn("_in_lines", F.lit(True))
    )
    table_fields = table_leaf_fields(spark, table).withColumn("_in_table", F.lit(True))
    return (
        line_fields.join(table_fields, "field", "full_outer")
        .where(F.col("_in_lines").isNull() | F.col("_in_table").isNull())
        .select("field", F.when(F.col("_in_table").isNull(), "new").otherwise("missing").alias("status"))
    )
