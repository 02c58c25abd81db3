"""Pipeline jobs: raw to bronze to silver to gold, with merges, reloads, landing and compaction.

Each job is a few DataFrame steps and one write per layer. Jobs take a :class:`Lake` (catalog
namespaces below a root folder) and return what they wrote, read back lazily.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventstrata.functions.codec import envelope_line_from_text
from eventstrata.functions.envelope import payload_text
from eventstrata.functions.timestamps import utc_date
from eventstrata.operators import intake, metrics, orders, refine, signups
from eventstrata.operators.common import computed_once
from eventstrata.sources import raw_layer
from eventstrata.sources.catalog import Lake, SchemaMismatch, conform, with_fields
from eventstrata.session import checkpointed, setting, use_utc
from eventstrata.sources.tables import BRONZE_PAGE_LOAD, GOLD_PAGE_LOADS, SILVER_PAGE_LOAD
from pyspark.sql.types import DataType, DateType, LongType, MapType, StringType, StructField, StructType

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
EVENTS_LAYER = "bronze_events"
SILVER_TABLE = "page_load"
ORDER_ITEMS_TABLE = "order_items"
SIGNUPS_TABLE = "signups"
USER_PLANS_TABLE = "user_plans"
QUARANTINE_TABLE = "page_load_quarantine"
GOLD_TABLE = "page_loads_per_day"
# Partition columns: bronze by the day written in the event time and by the load that brought the rows (a stream
# batch can so replace what a stopped attempt left), silver and gold by the UTC event day.
BRONZE_PARTITION = ["written_day", "load"]
# Bronze tables with fields that exist even where no line has them.
DECLARED_BRONZE = {("page_load", "v1"): BRONZE_PAGE_LOAD}
BRONZE_KEYS = [StructField("written_day", DateType()), StructField("load", StringType())]
SILVER_PARTITION = "event_day"
GOLD_PARTITION = "load_day"
GOLD_STORED = StructType([*GOLD_PAGE_LOADS.fields, StructField(GOLD_PARTITION, DateType())])
SILVER_STORED = StructType([*SILVER_PAGE_LOAD.fields, StructField(SILVER_PARTITION, DateType())])

# Event names and versions whose table is called by them alone.
PLAIN_NAME, PLAIN_VERSION = "^[a-z][a-z0-9_]*$", "^v[0-9]+$"


def bronze_table_name(name: str, version: str) -> str:
    """A table name that no other event type has.

    Plain names keep their text (``page_load_v1``). Others end with a digest, as table names ignore case and
    have no place for special characters.
    """
    if re.fullmatch(PLAIN_NAME, name) and re.fullmatch(PLAIN_VERSION, version):
        return f"{name}_{version}"
    digest = hashlib.sha256(f"{name}/{version}".encode()).hexdigest()[:12]
    return f"{re.sub('[^A-Za-z0-9]+', '_', f'{name}_{version}').lower()[:60]}_{digest}"


def bronze_table_column(name: F.Column, version: F.Column) -> F.Column:
    """:func:`bronze_table_name` of two columns."""
    both = F.concat_ws("_", name, version)
    digest = F.substring(F.sha2(F.concat_ws("/", name, version), 256), 1, 12)
    readable = F.substring(F.lower(F.regexp_replace(both, "[^A-Za-z0-9]+", "_")), 1, 60)
    return F.when(name.rlike(PLAIN_NAME) & version.rlike(PLAIN_VERSION), both).otherwise(F.concat_ws("_", readable, digest))


def load_event_types(spark: SparkSession, lake: Lake, tree_root: str) -> dict[str, DataFrame]:
    """Load a plain folder tree of raw files into one table per event name and version, in one pass.

    The tree is ``<name>/<version>/<year>/<month>/<day>/<file>`` with bare folder names. The tables are in the
    layer ``bronze_events``, with the header as text; the payload stays JSON text, so a field may be a
    number in one line and text in another. Each run appends every line again. Returns the tables that got rows.
    """
    lines = raw_layer.read_plain_tree(spark, tree_root)
    rows = lines.select(
        F.col("name").alias("event_name"),
        F.col("version").alias("event_version"),
        F.get_json_object("line", "$.metadata.timestamp").alias("event_time"),
        payload_text(F.col("line")).alias("payload"),
        bronze_table_column(F.col("name"), F.col("version")).alias("event_table"),
    )
    return {table: lake.read(EVENTS_LAYER, table) for table in lake.fan_out(rows, EVENTS_LAYER, "event_table")}


def event_lines(spark: SparkSession, raw_root: str, name: str, version: str) -> DataFrame:
    """The lines of one event name and version; only its folders are read."""
    return raw_layer.read_raw_layer(spark, raw_root).where((F.col("name") == name) & (F.col("version") == version)).select("line")


def unknown_fields(line: F.Column, schema: StructType, path: str = "$", prefix: str = "") -> F.Column:
    """Dotted names of the fields in a JSON line that ``schema`` lacks, at any depth of objects."""
    found = []
    for f in schema.fields:
        if isinstance(f.dataType, StructType):
            inner = f"{path}['{f.name}']"
            keys = F.coalesce(F.json_object_keys(F.get_json_object(line, inner)), F.array().cast("array<string>"))
            new = F.array_except(keys, F.array(*[F.lit(n) for n in f.dataType.names]).cast("array<string>"))
            dotted = f"{prefix}{f.name}."
            found.append(F.transform(new, lambda key: F.concat(F.lit(dotted), key)))
            found.append(unknown_fields(line, f.dataType, inner, dotted))
    return F.concat(F.array().cast("array<string>"), *found)


def parsed_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Lines as typed rows; fields they lack are null, fields that ``schema`` lacks are left out."""
    return lines.select(F.from_json("line", schema).alias("row")).select("row.*")


def holds_texts(kind: DataType) -> bool:
    """Whether a type is an object whose fields are all texts."""
    return isinstance(kind, StructType) and all(f.dataType == StringType() for f in kind.fields)


def checked_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """:func:`parsed_lines`, but a line with fields that ``schema`` lacks stops the job with their names.

    Objects of texts are read as maps, which give their values and their field names in one reading of the line.
    """
    texts = [f for f in schema.fields if holds_texts(f.dataType)]
    others = StructType([f for f in schema.fields if f not in texts])
    by_key = StructType([StructField(f.name, MapType(StringType(), StringType()) if f in texts else f.dataType) for f in schema.fields])
    read = lines.select("line", F.from_json("line", by_key).alias("row"))
    columns = ["row.*", unknown_fields(F.col("line"), others).alias(OTHER_UNKNOWN)] if others.fields else ["row.*"]
    parsed = computed_once(read.select(*columns))
    new = [_new_keys(F.map_keys(f.name), f) for f in texts] + ([F.col(OTHER_UNKNOWN)] if others.fields else [])
    unknown = F.concat(F.array().cast("array<string>"), *new)
    stop = F.raise_error(F.concat(F.lit(UNKNOWN_FIELDS), F.array_join(unknown, ", "))).cast("boolean")
    known = parsed.where(F.when(F.size(unknown) > 0, stop).otherwise(True))
    return known.select(*[(_as_object(f) if f in texts else F.col(f.name)).alias(f.name) for f in schema.fields])


def _new_keys(keys: F.Column, field: StructField) -> F.Column:
    new = F.array_except(F.coalesce(keys, F.array().cast("array<string>")), F.array(*map(F.lit, field.dataType.names)).cast("array<string>"))
    return F.transform(new, lambda key: F.concat(F.lit(f"{field.name}."), key))


def _as_object(field: StructField) -> F.Column:
    """A map column as the object it was read from; of a repeated key the last value holds, as everywhere else."""
    keys, values = F.reverse(F.map_keys(field.name)), F.map_values(field.name)
    value = lambda name: F.element_at(values, -F.nullif(F.array_position(keys, name), F.lit(0)).cast("int"))
    return F.when(F.col(field.name).isNotNull(), F.struct(*[value(name).alias(name) for name in field.dataType.names]))


OTHER_UNKNOWN = "_other_unknown_fields"
UNKNOWN_FIELDS = "the lines have fields that the table lacks: "


def load_bronze(spark: SparkSession, lake: Lake, raw_root: str, name: str, version: str) -> DataFrame:
    """Append every raw line of one event type to its bronze table, creating it on first use.

    The first load takes the table's schema from its lines. Later, a payload field the table does not
    declare stops the load with the field's name; fields the lines lack load as null. Each run appends
    all lines again (k runs give k copies). Returns the bronze table after the append.

    Each line is parsed with the table's schema and looked through for other fields in the same pass, and a
    stopped write leaves no rows. Where an event type has declared fields, its first load tries these alone and
    infers a schema only if its lines have others.
    """
    lake.create_layer(BRONZE)
    lines = event_lines(spark, raw_root, name, version)
    table = bronze_table_name(name, version)
    declared = DECLARED_BRONZE.get((name, version))
    is_new = not lake.attach(BRONZE, table)
    if is_new:
        _create_bronze(lake, table, declared or inferred_schema(lines))
    try:
        _append_lines(lake, lines, table)
    except SchemaMismatch:
        if not (is_new and declared):
            raise
        lake.forget(BRONZE, table)
        _create_bronze(lake, table, with_fields(inferred_schema(lines), declared))
        _append_lines(lake, lines, table)
    return read_bronze(lake, table)


def _create_bronze(lake: Lake, table: str, schema: StructType) -> None:
    lake.create_table(BRONZE, table, StructType([*schema.fields, *BRONZE_KEYS]), BRONZE_PARTITION)


def _append_lines(lake: Lake, lines: DataFrame, table: str) -> None:
    rows = checked_lines(lines, bronze_fields(lake, table))
    try:
        lake.create_or_append(with_written_day(rows), BRONZE, table)
    except PySparkException as error:
        found = re.search(re.escape(UNKNOWN_FIELDS) + r"(.*?)(?: SQLSTATE|\n|$)", str(error))
        if found is None:
            raise
        raise SchemaMismatch(f"fields not in {BRONZE}.{table}: {found[1]}") from error


def inferred_schema(lines: DataFrame) -> StructType:
    """Metadata and payload as Spark's JSON reader types them over all lines."""
    rows = lines.sparkSession.read.json(lines.rdd.map(lambda row: row[0]))
    return rows.select(*[c for c in ("metadata", "payload") if c in rows.columns]).schema


def with_written_day(bronze: DataFrame, load: str = "batch") -> DataFrame:
    """Bronze rows with their partition columns: the day written in ``metadata.timestamp``, and the load."""
    return bronze.withColumns({"written_day": written_day(F.col("metadata.timestamp")), "load": F.lit(load)})


def bronze_fields(lake: Lake, table: str) -> StructType:
    """A bronze table's schema without the partition columns; the declared one while there is no table."""
    if not lake.attach(BRONZE, table):
        return next(schema for event, schema in DECLARED_BRONZE.items() if bronze_table_name(*event) == table)
    return StructType([f for f in lake.schema(BRONZE, table).fields if f.name not in BRONZE_PARTITION])


def read_bronze(lake: Lake, table: str) -> DataFrame:
    """A bronze table's rows without the partition columns."""
    return lake.read(BRONZE, table).drop(*BRONZE_PARTITION)


def read_silver(lake: Lake) -> DataFrame:
    """The silver table's rows without the partition column."""
    return lake.read(SILVER, SILVER_TABLE).drop(SILVER_PARTITION)


def read_gold(lake: Lake) -> DataFrame:
    """The gold table's rows without the partition column."""
    return lake.read(GOLD, GOLD_TABLE).drop(GOLD_PARTITION)


def with_gold_day(gold: DataFrame) -> DataFrame:
    return gold.withColumn(GOLD_PARTITION, utc_date(F.col("date")))


def with_event_day(silver: DataFrame) -> DataFrame:
    return silver.withColumn(SILVER_PARTITION, utc_date(F.col("event_ts")))


def build_silver(spark: SparkSession, lake: Lake, bronze: DataFrame) -> tuple[DataFrame, dict]:
    """Flatten, type and de-duplicate bronze page loads and replace the silver table.

    Returns the silver table and the row counts before and after de-duplication, observed on the
    one write rather than by extra actions.
    """
    before, after = Observation("bronze_rows"), Observation("silver_rows")
    flat = refine.flatten_page_loads(bronze).observe(before, F.count(F.lit(1)).alias("rows"))
    silver = refine.dedup_rows(flat).observe(after, F.count(F.lit(1)).alias("rows"))
    # Bronze has a file or more for each day. Opening one counts as 4 MB by default, which hides how much the days
    # differ and deals the busy ones, which come first, to a few tasks.
    with setting(spark, "spark.sql.files.openCostInBytes", "64KB"):
        lake.overwrite(
            with_event_day(silver), SILVER, SILVER_TABLE, SILVER_STORED, SILVER_PARTITION, reads_target=False
        )
    audit = {"rows_in": before.get.get("rows", 0), "rows_out": after.get.get("rows", 0)}
    return read_silver(lake), audit


def build_order_items(lake: Lake, lines: DataFrame) -> DataFrame:
    """Replace the silver table of ordered items with those of all purchase lines; returns the table."""
    stored = StructType([*orders.ORDER_ITEMS.fields, StructField(SILVER_PARTITION, DateType())])
    lake.overwrite(with_event_day(orders.order_items(lines)), SILVER, ORDER_ITEMS_TABLE, stored, SILVER_PARTITION, reads_target=False)
    return lake.read(SILVER, ORDER_ITEMS_TABLE).drop(SILVER_PARTITION)


def update_user_plans(lake: Lake, lines: DataFrame) -> DataFrame:
    """Add the signups of raw lines to those stored in silver and renew the table of users' plans; returns it.

    Lines may come in any order and more than once: periods always follow from all stored signups, so late ones
    correct what was stored before, and lines seen before change nothing.
    """
    stored = StructType([*signups.SIGNUPS.fields, StructField(SILVER_PARTITION, DateType())])
    lake.create_table(SILVER, SIGNUPS_TABLE, stored, SILVER_PARTITION)
    add_lacking(lake, checkpointed(with_event_day(signups.signups(lines))), SIGNUPS_TABLE)
    renew_user_plans(lake)
    return lake.read(SILVER, USER_PLANS_TABLE)


def add_lacking(lake: Lake, fresh: DataFrame, table: str) -> None:
    """Append those of the distinct rows that a silver table lacks; only the event days they fall on are read."""
    days = [r[0] for r in fresh.select(SILVER_PARTITION).distinct().collect()]
    if days:
        current = lake.read(SILVER, table).where(on_days(days))
        lacking = fresh.join(current, [fresh[c].eqNullSafe(current[c]) for c in fresh.columns], "left_anti")
        lake.insert(lacking.select(*current.columns), SILVER, table)


def renew_user_plans(lake: Lake) -> None:
    """Work out the table of users' plans anew from the stored signups."""
    periods = signups.plan_periods(lake.read(SILVER, SIGNUPS_TABLE))
    lake.overwrite(periods, SILVER, USER_PLANS_TABLE, signups.USER_PLANS, reads_target=False)


def on_days(days: list[dt.date | None]) -> F.Column:
    """Whether a silver row lies on one of the event days, of which null is one."""
    day = F.col(SILVER_PARTITION)
    listed = F.coalesce(day.isin([d for d in days if d is not None]), F.lit(False))
    return listed | day.isNull() if None in days else listed


def upsert_silver(spark: SparkSession, lake: Lake, bronze: DataFrame) -> DataFrame:
    """Merge bronze page loads into the silver table; rerunning changes nothing."""
    return merge_silver(lake, refine.refine_page_loads(bronze))


def merge_silver(lake: Lake, rows: DataFrame) -> DataFrame:
    """Add the distinct silver rows that the silver table lacks; returns the table.

    Only lacking rows are appended. They are found by comparing with the event days they fall on: the
    day list (one value per calendar day) becomes a partition filter on the silver scan. Stored files
    stay as they are, except for those days that already held repeated rows.
    """
    lake.create_table(SILVER, SILVER_TABLE, SILVER_STORED, SILVER_PARTITION)
    fresh = checkpointed(conform(with_event_day(rows), lake.schema(SILVER, SILVER_TABLE)))
    days = [r[0] for r in fresh.select(SILVER_PARTITION).distinct().collect()]
    if days:
        drop_repeated_silver(lake, days)
        add_lacking(lake, fresh, SILVER_TABLE)
    return read_silver(lake)


def drop_repeated_silver(lake: Lake, days: list[dt.date | None] | None = None) -> None:
    """Leave one of equal silver rows, on some event days or on all; only days with repeats are rewritten."""
    current = lake.read(SILVER, SILVER_TABLE)
    if days is not None:
        current = current.where(on_days(days))
    repeated = current.groupBy(*current.columns).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    spoilt = [r[0] for r in repeated.select(SILVER_PARTITION).distinct().collect()]
    if spoilt:
        lake.replace_partitions(current.where(on_days(spoilt)).dropDuplicates(), SILVER, SILVER_TABLE)


def add_page_load_v2(lake: Lake, lines: DataFrame) -> DataFrame:
    """Bring version 2 page loads into the existing silver table; returns the table.

    Their new fields, ``load_ms`` and ``referrer``, become columns of the table. Older rows keep all their values
    and have nulls there, and their files stay as they are.
    """
    lake.add_columns(SILVER, SILVER_TABLE, [StructField("load_ms", LongType()), StructField("referrer", StringType())])
    drop_repeated_silver(lake)
    return merge_silver(lake, refine.page_loads_v2(lines))


def build_checked_silver(lake: Lake, bronze: DataFrame) -> tuple[DataFrame, dict]:
    """Replace silver with the page loads that pass all quality checks, and the quarantine with the others.

    Returns the quarantine table and the numbers of bronze rows read, passed and failed.
    """
    checked = refine.with_failed_checks(bronze)
    failed = F.size("failed_checks") > 0
    seen = Observation("checked_rows")
    counted = checked.observe(seen, F.count(F.lit(1)).alias("rows_read"), F.count_if(failed).alias("rows_failed"))
    passing = refine.refine_page_loads(counted.where(~failed))
    lake.overwrite(with_event_day(passing), SILVER, SILVER_TABLE, SILVER_STORED, SILVER_PARTITION, reads_target=False)
    quarantine = refine.quarantined_rows(checked)
    lake.overwrite(quarantine, SILVER, QUARANTINE_TABLE, quarantine.schema, reads_target=False)
    read, wrong = seen.get.get("rows_read", 0), seen.get.get("rows_failed", 0)
    return lake.read(SILVER, QUARANTINE_TABLE), {"rows_read": read, "rows_passed": read - wrong, "rows_failed": wrong}


def build_gold(spark: SparkSession, lake: Lake, silver: DataFrame, mode: str = "overwrite") -> DataFrame:
    """Count silver page loads per UTC day and page into the gold table.

    ``overwrite`` (default) replaces the table, so reruns are stable; ``append`` adds a complete
    aggregate per run, matching columns by position, so reruns duplicate every (date, page).
    """
    fresh = with_gold_day(metrics.page_loads_per_day(silver))
    if mode == "overwrite":
        lake.overwrite(fresh, GOLD, GOLD_TABLE, GOLD_STORED, GOLD_PARTITION, reads_target=False)
    elif mode == "append":
        lake.create_table(GOLD, GOLD_TABLE, GOLD_STORED, GOLD_PARTITION)
        lake.insert(fresh, GOLD, GOLD_TABLE)
    else:
        raise ValueError(f"mode must be overwrite or append, not {mode!r}")
    return read_gold(lake)


def upsert_gold_days(spark: SparkSession, lake: Lake, silver: DataFrame) -> DataFrame:
    """Replace the gold rows of every day the silver aggregate covers.

    Gold is partitioned by day, so other days are neither read nor rewritten. Unreadable times (a
    null date) count as a day of their own.
    """
    lake.create_table(GOLD, GOLD_TABLE, GOLD_STORED, GOLD_PARTITION)
    lake.replace_partitions(with_gold_day(metrics.page_loads_per_day(silver)), GOLD, GOLD_TABLE)
    return read_gold(lake)


def written_day(stamp: F.Column) -> F.Column:
    """Calendar date written at the start of an event-time text (``yyyy-MM-dd`` or compact
    ``yyyyMMdd``), offset ignored; null when neither form starts the text."""
    return F.coalesce(
        F.when(stamp.rlike(r"^\d{4}-\d{2}-\d{2}"), F.left(stamp, F.lit(10))).try_cast("date"),
        F.try_to_date(F.when(stamp.rlike(r"^\d{8}T"), F.left(stamp, F.lit(8))), "yyyyMMdd"),
    )


def reload_bronze_days(
    spark: SparkSession,
    lake: Lake,
    raw_root: str,
    name: str,
    version: str,
    first_day: dt.date,
    last_day: dt.date,
) -> DataFrame:
    """Replace the bronze rows of the written days ``first_day..last_day`` with a fresh load of
    those day folders; rows of other days keep every copy.

    Bronze is partitioned by written day, so each day of the range replaces just its own
    partition (emptied when its folder has no lines), and only that day's raw folder is read.
    Other days are neither read nor rewritten.
    """
    table = bronze_table_name(name, version)
    data = bronze_fields(lake, table)
    raw = raw_layer.read_raw_layer(spark, raw_root).where(
        (F.col("name") == name) & (F.col("version") == version)
    )
    day = first_day
    while day <= last_day:
        lines = raw.where(
            (F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day)
        )
        fresh = parsed_lines(lines, data).withColumn("load", F.lit("batch"))
        lake.replace_partition(fresh, BRONZE, table, "written_day", day)
        day += dt.timedelta(days=1)
    return read_bronze(lake, table)


def refresh_all_layers(spark: SparkSession, lake: Lake, raw_root: str) -> DataFrame:
    """Raw to bronze (appended), silver (replaced) and gold (replaced) for ``page_load`` v1."""
    use_utc(spark)
    load_bronze(spark, lake, raw_root, "page_load", "v1")
    silver, _ = build_silver(spark, lake, read_bronze(lake, bronze_table_name("page_load", "v1")))
    return build_gold(spark, lake, silver)


def landing_rows(posts: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Classified posts: accepted ones with their landed line and routing columns, others with their body.

    ``carried`` names further columns to keep.
    """
    classified = intake.classify(posts)
    line = envelope_line_from_text(
        F.col("event_name"), F.col("event_version"), F.col("event_time"), payload_text(F.col("body"))
    )
    return classified.select(
        *carried, "post_seq", "received_at", F.when(~F.col("accepted"), F.col("body")).alias("body"), "accepted", "reason",
        F.col("event_name"), F.col("event_version"), "year", "month", "day", "event_time",
        F.when(F.col("accepted"), line).alias("line"),
    )


def routed_lines(rows: DataFrame) -> DataFrame:
    """The accepted rows as lines with the raw layer's routing columns."""
    return rows.where(F.col("accepted")).select(
        "line", F.col("event_name").alias("name"), F.col("event_version").alias("version"), "year", "month", "day"
    )


def landed_view(rows: DataFrame) -> DataFrame:
    """Accepted posts as landed: routing key, event time text and payload JSON text."""
    return rows.where(F.col("accepted")).select(
        "post_seq", "event_name", "event_version", "year", "month", "day", "event_time",
        F.get_json_object("line", "$.payload").alias("payload"),
    )


def land_posts(posts: DataFrame, raw_root: str, quarantine_root: str, lines_per_file: int = 500_000) -> DataFrame:
    """Validate posts, append accepted events as JSON Lines under ``raw_root`` (one folder per
    name, version, year, month, day) and rejected posts with their reason under
    ``quarantine_root``. Returns the accepted events as landed.

    The classification is checkpointed once, so both writes read the same rows and accepted plus
    rejected equals the posts read.
    """
    rows = checkpointed(landing_rows(posts))
    raw_layer.write_raw_layer(routed_lines(rows), raw_root, lines_per_file)
    rows.where(~F.col("accepted")).select("post_seq", "received_at", "body", "reason").write.mode(
        "append"
    ).parquet(quarantine_root)
    return landed_view(rows)


def compact_raw_layer(spark: SparkSession, raw_root: str, out_root: str, lines_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite a raw layer into few large files per folder under a new root.

    Every line keeps its folder; repeated lines stay repeated; each folder gets
    ``ceil(lines / lines_per_file)`` files. The new root is complete before anything points at it,
    so readers switch from the old files to the new ones in one step, and the old small files stay
    untouched for the owner's retention policy to remove.
    """
    raw = raw_layer.read_raw_layer(spark, raw_root).select("line", *raw_layer.ROUTING_KEYS)
    raw_layer.write_raw_layer(raw, out_root, lines_per_file)
    return raw_layer.read_raw_layer(spark, out_root)
