"""Purchase events: ordered items, and the campaigns that brought the orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from eventstrata.functions.envelope import field, json_kind, number_field, string_field
from eventstrata.functions.timestamps import event_instant
from eventstrata.operators.common import computed_once
from eventstrata.sources.raw_layer import lines_under

ORDER_ITEMS = StructType(
    [
        StructField("order_ref", StringType()),
        StructField("item_no", IntegerType()),
        StructField("sku", StringType()),
        StructField("qty", LongType()),
        StructField("user_name", StringType()),
        StructField("currency", StringType()),
        StructField("amount", DoubleType()),
        StructField("coupon", StringType()),
        StructField("event_version", StringType()),
        StructField("event_ts", TimestampType()),
    ]
)
_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
#: Width of the stretches of time in which loads and orders of one user are put in order.
CREDIT_STRETCH_SECONDS = 600


def whole_number(value: Column) -> Column:
    """The whole number in a variant; null for anything else."""
    number = F.try_variant_get(value, "$", "double")
    is_number = json_kind(value).rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$")
    return F.when(is_number & (number == F.floor(number)), F.try_variant_get(value, "$", "bigint"))


def exploded_elements(rows: DataFrame, doc: str, path: str, number: str, element: str) -> DataFrame:
    """One row for each element of the array at a JSON path, numbered from 1.

    A row whose value there is missing, null, empty or no array stays as one row with a null number and element.
    """
    elements = F.try_variant_get(doc, path, "array<variant>")
    found = rows.select("*", F.posexplode_outer(elements).alias(number, element))
    return found.withColumn(number, F.col(number) + 1)


def order_items(lines: DataFrame) -> DataFrame:
    """Distinct ordered items of all purchase lines, with their order's fields on each.

    An order without items gives one row with null item fields. The amount may be a number or text that holds
    one. Values that are missing or of another kind are null; retries collapse.
    """
    parsed = lines_under(lines, "purchase/").select(F.try_parse_json("line").alias("doc"))
    items = exploded_elements(parsed, "doc", "$.payload.items", "item_no", "item")
    doc = F.col("doc")
    text = lambda name: string_field(doc, f"$.payload.{name}").alias(name)
    written = string_field(doc, "$.payload.amount")
    amount = F.coalesce(number_field(doc, "$.payload.amount"), F.when(written.rlike(_JSON_NUMBER), written.try_cast("double")))
    fields = items.select(
        text("order_ref"),
        "item_no",
        string_field(F.col("item"), "$.sku").alias("sku"),
        whole_number(field(F.col("item"), "$.qty")).alias("qty"),
        text("user_name"),
        text("currency"),
        amount.alias("amount"),
        text("coupon"),
        string_field(doc, "$.metadata.version").alias("event_version"),
        string_field(doc, "$.metadata.timestamp").alias("event_ts"),
    )
    return computed_once(fields).withColumn("event_ts", event_instant(F.col("event_ts"))).distinct()


def first_orders(lines: DataFrame) -> DataFrame:
    """One row per order reference: the earliest of its lines, with user, time, currency and amount.

    Lines count if they have a text reference and user, a number as amount and a readable time.
    """
    doc = F.col("doc")
    fields = lines_under(lines, "purchase/").select("path", "line_no", F.try_parse_json("line").alias("doc")).select(
        "path", "line_no",
        string_field(doc, "$.payload.order_ref").alias("order_ref"),
        string_field(doc, "$.payload.user_name").alias("user_name"),
        number_field(doc, "$.payload.amount").alias("amount"),
        string_field(doc, "$.payload.currency").alias("currency"),
        string_field(doc, "$.metadata.timestamp").alias("event_ts"),
    )
    timed = computed_once(computed_once(fields).withColumn("event_ts", event_instant(F.col("event_ts"))))
    complete = timed.dropna(subset=["order_ref", "user_name", "amount", "event_ts"])
    earliest = F.min(F.struct("event_ts", "path", "line_no", "user_name", "currency", "amount"))
    return complete.groupBy("order_ref").agg(earliest.alias("o")).select("order_ref", "o.event_ts", "o.user_name", "o.currency", "o.amount")


def campaign_of(page: Column) -> Column:
    """The first non-empty ``utm_campaign`` among the parameters of a page's query string, as written; else null."""
    query = F.regexp_extract(page, r"(?s)\?(.*)", 1)
    parts = F.filter(F.split(query, "&"), lambda part: part.rlike(r"(?s)^utm_campaign=."))
    return F.substring(F.try_element_at(parts, F.lit(1)), F.lit(len("utm_campaign=") + 1), F.lit(2**31 - 1))


def credited_orders(loads: DataFrame, orders: DataFrame, stretch_seconds: int = CREDIT_STRETCH_SECONDS) -> DataFrame:
    """Each order with the ``campaign`` its user followed last, at or before the order; null if there is none.

    ``loads`` has user_name, event_ts and campaign; of equal times the smallest campaign counts. Users are cut into
    stretches of time, so not even a third of all rows from one user meet in one task: within a stretch rows are put
    in order, and what was last before it comes from one summary row per user and stretch.
    """
    stretch = F.floor(F.unix_micros("event_ts") / F.lit(stretch_seconds * 1_000_000)).alias("stretch")
    loads = loads.select("user_name", "event_ts", stretch, "campaign")
    orders = orders.select("user_name", "event_ts", stretch, F.struct(*orders.columns).alias("o"))
    rows = loads.withColumn("o", F.lit(None).cast(orders.schema["o"].dataType)).unionByName(
        orders.withColumn("campaign", F.lit(None).cast("string"))
    )
    # At equal times loads come before orders, the smallest campaign last of them.
    in_stretch = Window.partitionBy("user_name", "stretch").orderBy(
        "event_ts", F.col("o").isNotNull(), F.desc("campaign")
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = rows.withColumn("near", F.last("campaign", ignorenulls=True).over(in_stretch)).where("o IS NOT NULL")

    last_load = F.struct((-F.unix_micros("event_ts")).alias("before"), "campaign")  # the least is the latest
    summary = rows.groupBy("user_name", "stretch").agg(F.min(F.when(F.col("campaign").isNotNull(), last_load)).alias("latest"))
    earlier = Window.partitionBy("user_name").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select("user_name", "stretch", F.last("latest.campaign", ignorenulls=True).over(earlier).alias("carried"))
    found = near.join(carried, ["user_name", "stretch"])
    return found.select("o.*", F.coalesce("near", "carried").alias("campaign"))


def campaign_revenue(silver: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders, buyers and revenue per campaign and currency; orders without a campaign are left out."""
    loads = silver.where("event_ts IS NOT NULL AND user_name IS NOT NULL").select(
        "user_name", "event_ts", campaign_of(F.col("page")).alias("campaign")
    ).where("campaign IS NOT NULL")
    credited = credited_orders(loads, first_orders(lines)).where("campaign IS NOT NULL")
    per_buyer = credited.groupBy("campaign", "currency", "user_name").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    return per_buyer.groupBy("campaign", "currency").agg(
        F.sum("n").alias("orders"), F.count("*").alias("buyers"), F.sum("amount").alias("revenue")
    )
