"""Bronze to silver: flatten nested page loads, type them and drop repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstrata.functions.envelope import integer_field, string_field
from eventstrata.functions.timestamps import event_instant
from eventstrata.operators.common import computed_once, with_single_row
from eventstrata.sources.raw_layer import lines_under

SILVER_COLUMNS = ["event_name", "event_version", "event_ts", "page", "user_name", "browser"]

# Silver column -> (nested bronze field it is read from, its silver type).
PAGE_LOAD_MAPPING = {
    "event_name": ("metadata.name", "string"),
    "event_version": ("metadata.version", "string"),
    "event_ts": ("metadata.timestamp", "timestamp"),
    "page": ("payload.page", "string"),
    "user_name": ("payload.user_name", "string"),
    "browser": ("payload.browser", "string"),
}


def flatten(rows: DataFrame, mapping: dict[str, tuple[str, str]]) -> DataFrame:
    """Select nested fields by dotted path under new names and types.

    A ``timestamp`` column reads event-time text (:func:`event_instant`, null when unreadable);
    other types are cast with ``try_cast`` (null when the value does not fit). Only the mapped
    leaves are selected, so Parquet reads just those nested fields.
    """
    cols = []
    for name, (path, kind) in mapping.items():
        value = F.col(path)
        typed = event_instant(value) if kind == "timestamp" else value.try_cast(kind)
        cols.append(typed.alias(name))
    return rows.select(*cols)


def flatten_page_loads(bronze: DataFrame) -> DataFrame:
    """Each bronze page load under the silver names and types, before de-duplication."""
    return flatten(bronze, PAGE_LOAD_MAPPING)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Distinct rows over every column; nulls equal nulls. Partial aggregation runs map-side."""
    return df.dropDuplicates()


def refine_page_loads(bronze: DataFrame) -> DataFrame:
    """Silver rows: flattened, typed, distinct. Two spellings of one instant collapse."""
    return dedup_rows(flatten_page_loads(bronze))


def page_loads_v2(lines: DataFrame) -> DataFrame:
    """Distinct silver rows of the raw lines of ``page_load`` v2, with ``load_ms`` and ``referrer``."""
    parsed = lines_under(lines, "page_load/v2/").select("line", F.try_parse_json("line").alias("doc"))
    header = {"event_name": "name", "event_version": "version", "event_ts": "timestamp"}
    fields = {column: string_field(F.col("doc"), f"$.metadata.{name}") for column, name in header.items()}
    fields |= {name: string_field(F.col("doc"), f"$.payload.{name}") for name in ("page", "user_name", "browser", "referrer")}
    fields["load_ms"] = integer_field(F.col("doc"), F.col("line"), "$.payload.load_ms")
    texts = computed_once(parsed.select(*[value.alias(name) for name, value in fields.items()]))
    return texts.withColumn("event_ts", event_instant(F.col("event_ts"))).distinct()


def with_failed_checks(bronze: DataFrame) -> DataFrame:
    """Bronze page loads with the quality checks that each fails, by name.

    ``bad_time``: the time can't be read; ``no_page`` and ``no_user``: null or empty.
    """
    missing = lambda path: F.col(path).isNull() | (F.col(path) == "")
    checks = {
        "bad_time": event_instant(F.col("metadata.timestamp")).isNull(),
        "no_page": missing("payload.page"),
        "no_user": missing("payload.user_name"),
    }
    return bronze.withColumn("failed_checks", F.array_compact(F.array(*[F.when(wrong, name) for name, wrong in checks.items()])))


def quarantined_rows(checked: DataFrame) -> DataFrame:
    """Each distinct row that fails a check, as flat text, with its failed checks and number of copies."""
    leaves = ["metadata.name", "metadata.version", "metadata.timestamp", "payload.page", "payload.user_name", "payload.browser"]
    wrong = checked.where(F.size("failed_checks") > 0).select(*leaves, "failed_checks")
    return wrong.groupBy(*wrong.columns).agg(F.count(F.lit(1)).alias("copies"))


def silver_differences(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Rows in which stored silver differs from a rebuild of it from bronze.

    ``status`` is ``missing`` (expected, not stored), ``extra`` (stored, not expected) or
    ``repeated`` (expected, stored more than once). Both tables are counted in one aggregation, so
    copies shrink before the shuffle and nulls equal nulls.
    """
    side = lambda rows, expected: rows.select(
        *SILVER_COLUMNS, F.lit(expected).alias("expected"), F.lit(0 if expected else 1).alias("stored")
    )
    both = side(flatten_page_loads(bronze), True).unionAll(side(silver, False))
    counts = both.groupBy(*SILVER_COLUMNS).agg(F.max("expected").alias("expected"), F.sum("stored").alias("stored_copies"))
    status = (
        F.when(F.col("stored_copies") == 0, "missing")
        .when(~F.col("expected"), "extra")
        .when(F.col("stored_copies") > 1, "repeated")
    )
    return counts.select(*SILVER_COLUMNS, status.alias("status"), "stored_copies").where("status IS NOT NULL")


def row_count_audit(bronze: DataFrame) -> DataFrame:
    """One row: bronze rows read, silver rows kept and rows removed by de-duplication."""
    rows_in = bronze.agg(F.count(F.lit(1)).alias("rows_in"))
    rows_out = refine_page_loads(bronze).agg(F.count(F.lit(1)).alias("rows_out"))
    return with_single_row(rows_in, rows_out).select(
        "rows_in", "rows_out", (F.col("rows_in") - F.col("rows_out")).alias("rows_removed")
    )
