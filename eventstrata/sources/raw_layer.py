"""The raw layer: JSON Lines files routed by event name, version and written day.

Two shapes are read. A *lines table* has one row per stored line with its object path
``<name>/<version>/<year>/<month>/<day>/<file>.jsonl``; names may contain ``/``. A *raw folder*
written by :func:`write_raw_layer` uses ``name=…/version=…/year=…/month=…/day=…`` folders, which
Spark escapes on write and prunes on read.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventstrata.sources.catalog import Lake

# Folders below the raw root. Batch jobs append to the first; the second holds one folder per stream batch
# (``landing=…``), which appears there complete or not at all.
BATCH_FOLDER, STREAM_FOLDER = "batch", "stream"
ROUTING_KEYS = ["name", "version", "year", "month", "day"]


def folder_of(path: Column) -> Column:
    """The path without its final file name."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def path_routing(path: Column) -> dict[str, Column]:
    """Routing-key parts of an object path: name (may hold ``/``), version, year, month, day.

    Paths with fewer parts, or with an empty one after the name, have an empty name and version and no date. The path is
    split once for all parts, as a pattern or a search for each of them costs more than reading the line.
    """
    parts = F.split(path, "/")
    n_parts = F.array_size(parts)
    routed = (n_parts > 5) & ~F.array_contains(F.slice(parts, -5, 5), "")
    part = lambda k: F.when(~routed, "").otherwise(F.get(parts, n_parts - k))
    return {
        "name": F.when(~routed, "").otherwise(F.array_join(F.slice(parts, F.lit(1), n_parts - 5), "/")),
        "version": part(5),
        "year": part(4).try_cast("int"),
        "month": part(3).try_cast("int"),
        "day": part(2).try_cast("int"),
    }


def lines_under(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines whose path starts with ``prefix`` exactly (case-sensitive), at any depth."""
    return lines.where(F.col("path").startswith(F.lit(prefix)))


def header_columns(line: Column) -> list[Column]:
    """``event_name``, ``event_version``, ``event_time`` and ``payload`` (JSON text) of a line."""
    doc = F.try_parse_json(line)
    return [
        F.try_variant_get(doc, "$.metadata.name", "string").alias("event_name"),
        F.try_variant_get(doc, "$.metadata.version", "string").alias("event_version"),
        F.try_variant_get(doc, "$.metadata.timestamp", "string").alias("event_time"),
        F.get_json_object(line, "$.payload").alias("payload"),
    ]


def write_raw_layer(events: DataFrame, root: str, lines_per_file: int = 500_000) -> None:
    """Append JSON Lines under ``root``, one folder per routing key.

    ``events`` has a ``line`` column and the routing columns. The rows of a key are written
    together, at most ``lines_per_file`` to a file, so a quiet key makes one file; adaptive execution
    splits a hot day over several writer tasks. The events are read once. Each write adds new
    uniquely named files; existing files are never touched.
    """
    _write_lines(events, os.path.join(root, BATCH_FOLDER), lines_per_file)


def write_landing(events: DataFrame, root: str, landing: str, lines_per_file: int = 500_000) -> None:
    """Land one stream batch under a name of its own; landing it again changes nothing."""
    target = os.path.join(root, STREAM_FOLDER, f"landing={landing}")
    publish_once(events.sparkSession, target, lambda folder: _write_lines(events, folder, lines_per_file))


def publish_once(spark: SparkSession, target: str, write: Callable[[str], None]) -> None:
    """Write a folder aside and move it to ``target`` in one step, unless ``target`` is there already.

    Readers never see half of it, and a writer that is stopped leaves only a hidden folder behind. The move is
    one step on file systems that rename folders, such as HDFS; an object store without that copies file by file.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path
    place = jvm_path(target)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(place):
        return
    staged = os.path.join(os.path.dirname(target), "_staged", uuid.uuid4().hex)
    write(staged)
    if not files.rename(jvm_path(staged), place):
        raise OSError(f"could not move {staged} to {target}")


def _write_lines(events: DataFrame, folder: str, lines_per_file: int) -> None:
    (
        events.select("line", *ROUTING_KEYS)
        .hint("rebalance", *ROUTING_KEYS)
        .write.mode("append")
        .option("maxRecordsPerFile", lines_per_file)
        .partitionBy(*ROUTING_KEYS)
        .text(folder)
    )


_PARTITION_TYPES = "spark.sql.sources.partitionColumnTypeInference.enabled"


def read_raw_layer(spark: SparkSession, root: str) -> DataFrame:
    """All lines of a raw folder with their routing columns and file path.

    Combines what batch jobs and streams landed. Partition values are read as text, so a version such as
    ``2026.1`` or a name of digits is never retyped, and only year, month and day become numbers; filters on
    the routing columns prune folders before their files are read.
    """
    previous = spark.conf.get(_PARTITION_TYPES)
    spark.conf.set(_PARTITION_TYPES, "false")
    try:
        folders = [os.path.join(root, folder) for folder in (BATCH_FOLDER, STREAM_FOLDER)]
        found = [lines for lines in map(lambda folder: _lines_below(spark, folder), folders) if lines is not None]
    finally:
        spark.conf.set(_PARTITION_TYPES, previous)
    if not found:
        raise FileNotFoundError(f"no raw lines below {root}")
    return reduce(DataFrame.unionByName, found)


def _lines_below(spark: SparkSession, folder: str) -> DataFrame | None:
    """The lines and routing columns of one folder; None if nothing was written there."""
    try:
        lines = spark.read.option("basePath", folder).text(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if "name" not in lines.columns:
        return None
    return lines.select(
        F.col("value").alias("line"),
        "name",
        "version",
        *[F.col(k).try_cast("int").alias(k) for k in ("year", "month", "day")],
        F.col("_metadata.file_path").alias("file_path"),
    )


def _has_lines(spark: SparkSession, folder: str) -> bool:
    """Whether anything was routed below a folder, told by its first folders and not by listing all files."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path
    top = jvm_path(folder)
    files = top.getFileSystem(spark._jsc.hadoopConfiguration())
    within = lambda path, key: (s.getPath() for s in files.listStatus(path) if s.getPath().getName().startswith(f"{key}="))
    if not files.exists(top):
        return False
    places = within(top, "landing") if os.path.basename(folder) == STREAM_FOLDER else [top]
    return any(True for place in places for _ in within(place, "name"))


LINES = "value string, name string, version string, year string, month string, day string"


def stream_raw_lines(spark: SparkSession, root: str, max_files: int | None = None) -> dict[str, DataFrame]:
    """The raw layer as streams of new files (``line``, ``name``, ``version``), one for each folder that has lines.

    A batch takes at most ``max_files`` files, if given.
    """
    streams = {}
    for folder in (BATCH_FOLDER, STREAM_FOLDER):
        path = os.path.join(root, folder)
        if _has_lines(spark, path):
            schema = LINES if folder == BATCH_FOLDER else f"{LINES}, landing string"
            reader = spark.readStream.schema(schema)
            files = (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).text(path)
            streams[folder] = files.select(F.col("value").alias("line"), "name", "version")
    return streams


def as_tables(spark: SparkSession, root: str, prefix: str = "") -> list[tuple[Lake, str, str]]:
    """The folders of the raw layer as catalog tables of text files, to delete lines by partition.

    Each is a lake, layer and table name for :class:`Lake`'s methods; the lines are in the column ``value``.
    """
    home, layer = os.path.split(root.rstrip("/"))
    lake = Lake(spark, home, prefix, "text")
    found = []
    for folder in (BATCH_FOLDER, STREAM_FOLDER):
        if _lines_below(spark, os.path.join(root, folder)) is not None:
            keys = [*(["landing"] if folder == STREAM_FOLDER else []), *ROUTING_KEYS]
            schema = StructType([StructField(c, StringType()) for c in ("value", *keys)])
            lake.create_table(layer, folder, schema, keys)
            found.append((lake, layer, folder))
    return found


def _without_scheme(path: str) -> str:
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/+", "/", path)


def read_plain_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every line of a tree ``<name>/<version>/<year>/<month>/<day>/<file>`` of bare folder names.

    Columns: ``line``, the routing columns, and ``path`` below the root. The last five parts of a path are the
    version, year, month, day and file, so a name may span several folders.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(root)
    # File paths come percent-encoded; a plus sign stands for itself there.
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    full = F.regexp_replace(full, r"^[A-Za-z][A-Za-z0-9+.-]*:/+", "/")
    top = _without_scheme(root).rstrip("/") + "/"
    path = F.expr("substring(_full, instr(_full, _top) + length(_top))")
    found = lines.select(F.col("value").alias("line"), full.alias("_full"), F.lit(top).alias("_top")).select("line", path.alias("path"))
    return found.select("line", "path", *[part.alias(key) for key, part in path_routing(F.col("path")).items()])


def scan_jsonl_recursive(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Every JSON line in every file below ``path``, at any depth, as parsed rows."""
    reader = spark.read.option("recursiveFileLookup", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
