"""The continuous path from posted bodies to daily page-load counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from eventstrata.functions import envelope as env
from eventstrata.functions.timestamps import day_start
from eventstrata.operators import intake, refine
from eventstrata.session import checkpointed
from eventstrata.sources.tables import BRONZE_PAGE_LOAD, SILVER_PAGE_LOAD
from eventstrata.streaming.landing import start_landing
from eventstrata.streaming.common import DEFAULT_INTERVAL, wait_when_once, with_trigger
from eventstrata.streaming.batch_log import BatchLog


# Continuous path to gold.
GOLD_INCREMENTS = StructType(
    [StructField("date", TimestampType()), StructField("page", StringType()), StructField("loads", LongType())]
)


def start_intake_to_gold(posts, raw_root, state_root, interval=DEFAULT_INTERVAL, available_now=False) -> list[StreamingQuery]:
    """Validate, land, load bronze, refine silver and aggregate gold as the stream advances.

    Raw files are landed by :func:`start_landing`. Per batch, accepted ``page_load`` v1 events are
    appended to bronze as nested rows, mapped to silver and reduced to rows silver does not hold
    yet (retries and repeats collapse), and the counts of those new silver rows are appended as
    gold increments. Gold is the sum of increments (:func:`gold_from_increments`), so late events
    add to their own day whenever they arrive.
    """
    spark = posts.sparkSession
    queries = start_landing(posts, raw_root, os.path.join(state_root, "landing"), interval, available_now)
    bronze = BatchLog(spark, os.path.join(state_root, "bronze"), BRONZE_PAGE_LOAD)
    silver = BatchLog(spark, os.path.join(state_root, "silver"), SILVER_PAGE_LOAD)
    gold = BatchLog(spark, os.path.join(state_root, "gold_increments"), GOLD_INCREMENTS)
    for log in (bronze, silver, gold):
        log.ensure()

    def record(batch: DataFrame, batch_id: int) -> None:
        doc = F.col("doc")
        rows = (
            intake.classify(batch)
            .where(F.col("accepted") & (F.col("event_name") == "page_load") & (F.col("event_version") == "v1"))
            .select(
                F.struct(
                    F.col("event_name").alias("name"),
                    F.col("event_time").alias("timestamp"),
                    F.col("event_version").alias("version"),
                ).alias("metadata"),
                F.struct(
                    env.string_field(doc, "$.payload.browser").alias("browser"),
                    env.string_field(doc, "$.payload.page").alias("page"),
                    env.string_field(doc, "$.payload.user_name").alias("user_name"),
                ).alias("payload"),
            )
        )
        rows = checkpointed(rows)
        bronze.write(rows, batch_id)
        mapped = refine.refine_page_loads(rows)
        known = silver.read(before=batch_id).drop("batch_id")
        micros = F.unix_micros("event_ts")
        lo, hi = mapped.agg(F.min(micros), F.max(micros)).first()
        in_range = F.col("event_ts").isNull()
        if lo is not None:
            in_range = in_range | F.col("event_ts").between(
                F.timestamp_micros(F.lit(lo)), F.timestamp_micros(F.lit(hi))
            )
        # Only rows in the batch's event-time range can repeat it; the range filter reaches the
        # Parquet scan, so row groups of other times are skipped by their statistics.
        known = known.where(in_range)
        new = mapped.join(known, [mapped[c].eqNullSafe(known[c]) for c in refine.SILVER_COLUMNS], "left_anti")
        new = checkpointed(new)
        silver.write(new, batch_id)
        gold.write(
            new.groupBy(day_start(F.col("event_ts")).alias("date"), "page").agg(
                F.count(F.lit(1)).alias("loads")
            ),
            batch_id,
        )

    writer = posts.writeStream.foreachBatch(record).option(
        "checkpointLocation", os.path.join(state_root, "layers_checkpoint")
    )
    queries.append(with_trigger(writer, available_now, interval).start())
    return wait_when_once(queries, available_now)


def gold_from_increments(spark: SparkSession, state_root: str) -> DataFrame:
    log = BatchLog(spark, os.path.join(state_root, "gold_increments"), GOLD_INCREMENTS).read()
    return log.groupBy("date", "page").agg(F.sum("loads").cast("int").alias("page_load_count"))
