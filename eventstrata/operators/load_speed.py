"""Whether slow pages drive users away."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstrata.functions.envelope import integer_field, string_field
from eventstrata.functions.timestamps import event_instant
from eventstrata.operators.common import computed_once
from eventstrata.operators.timeline import SESSION_GAP_SECONDS, followed_within
from eventstrata.sources.raw_layer import lines_under


def timed_loads(lines: DataFrame) -> DataFrame:
    """(user_name, event_ts, load_ms) of page-load lines with a user and a time; equal lines count once.

    ``load_ms`` is null unless it is a whole number of at least 0.
    """
    doc = F.col("doc")
    load_ms = integer_field(doc, F.col("line"), "$.payload.load_ms")
    fields = lines_under(lines, "page_load/").select("line", F.try_parse_json("line").alias("doc")).select(
        string_field(doc, "$.payload.user_name").alias("user_name"),
        string_field(doc, "$.metadata.timestamp").alias("stamp"),
        load_ms.alias("load_ms"),
        F.sha2("line", 256).alias("digest"),  # shuffled in place of the line
    )
    loads = computed_once(fields).select(
        "user_name",
        event_instant(F.col("stamp")).alias("event_ts"),
        F.when(F.col("load_ms") >= 0, F.col("load_ms")).alias("load_ms"),
        "digest",
    )
    return computed_once(loads).dropna(subset=["user_name", "event_ts"]).distinct().drop("digest")


def slow_load_exits(lines: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per whole second of load time: page loads, those after which the user left, and their share.

    A user leaves when no later load follows within the gap; loads without a ``load_ms`` count as later ones too.
    """
    exits = F.count_if(~F.col("followed"))
    measured = followed_within(timed_loads(lines), gap_seconds).where("load_ms IS NOT NULL")
    return measured.groupBy(F.expr("load_ms div 1000").alias("load_seconds")).agg(
        F.count("*").alias("loads"), exits.alias("exits"), (exits / F.count("*")).alias("exit_share")
    )
