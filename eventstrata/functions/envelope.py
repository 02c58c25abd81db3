"""Envelope validation and field access on posted JSON bodies.

An envelope is ``{"metadata": {"name", "version", "timestamp"}, "payload": {...}}``. A body is
accepted when it is exactly one JSON object without repeated keys at any depth, its three header
fields are JSON strings (name and version non-empty), its payload is an object and its timestamp is
readable (see :mod:`eventstrata.functions.timestamps`). Otherwise the first failing reason is
reported, checked in the order of ``REJECT_REASONS``.

All checks are built-in expressions over Spark's variant type, so validation stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstrata.functions.timestamps import event_instant, written_date

# Reject reasons, in the order they are checked.
REJECT_REASONS = ("bad_json", "bad_metadata", "bad_payload", "bad_timestamp")

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_JSON_INTEGER_TEXT = r"^-?(0|[1-9][0-9]*)$"


def parse_document(body: Column) -> Column:
    """The body as a variant when it is exactly one JSON value, else null.

    Spark's JSON reader stops after the first complete value and ignores the rest, so the body is
    parsed as the first element of ``[<body>,<hash of the body>]``. Only a body with nothing after
    its value gives an array of exactly these two elements: text after the value breaks the parse,
    adds elements, or closes the array early, and a body cannot hold its own hash to stand in for
    the second element. One parse per body; repeated keys fail it.
    """
    mark = F.xxhash64(body)
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), mark.cast("string"), F.lit("]")))
    single = (F.try_variant_get(wrapped, "$[1]", "long") == mark) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(single, F.variant_get(wrapped, "$[0]", "variant"))


def json_kind(value: Column) -> Column:
    """Type name of a variant value: OBJECT<...>, ARRAY<...>, STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, or VOID for JSON null; null for an absent value."""
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    """True for a JSON object. Reading it as a struct succeeds only for objects, without walking
    the object's contents."""
    return F.try_variant_get(value, "$", "struct<_probe:int>").isNotNull()


def is_string(value: Column) -> Column:
    return F.coalesce(json_kind(value) == "STRING", F.lit(False))


def is_number(value: Column) -> Column:
    kind = json_kind(value)
    return F.coalesce(
        kind.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL"), F.lit(False)
    )


def field(doc: Column, path: str) -> Column:
    """The variant at a JSON path ("$.payload.page"); null when absent."""
    return F.try_variant_get(doc, path, "variant")


def string_field(doc: Column, path: str) -> Column:
    """The string at a JSON path; null when absent, JSON null or not a string."""
    value = field(doc, path)
    return F.when(is_string(value), F.try_variant_get(value, "$", "string"))


def integer_field(doc: Column, body: Column, path: str) -> Column:
    """The integer at a JSON path; null when absent, JSON null, fractional or not a number.

    The variant form cannot tell ``2`` from ``2.0``, so the number's text as written decides.
    """
    value = field(doc, path)
    written = F.get_json_object(body, path)
    return F.when(
        is_number(value) & written.rlike(_JSON_INTEGER_TEXT),
        F.try_variant_get(value, "$", "bigint"),
    )


def number_field(doc: Column, path: str) -> Column:
    """The JSON number at a path as a double; null for anything else."""
    value = field(doc, path)
    return F.when(is_number(value), F.try_variant_get(value, "$", "double"))


def with_envelope(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``doc`` (the parsed body), header fields, ``reason``, ``accepted`` and event-time columns.

    Added columns: ``doc`` variant; ``event_name``, ``event_version``, ``event_time`` (header
    strings, null unless JSON strings); ``reason`` (null when accepted); ``accepted``; ``event_ts``
    (UTC instant); ``year``, ``month``, ``day`` (date as written, offset ignored).
    """
    body_col = F.col(body)
    parsed = df.withColumn("doc", parse_document(body_col)).withColumn(
        "_is_object", F.regexp_like(body_col, F.lit(r"^[ \t\r\n]*\{"))
    )
    doc = F.col("doc")
    meta = field(doc, "$.metadata")
    name = string_field(doc, "$.metadata.name")
    version = string_field(doc, "$.metadata.version")
    stamp = string_field(doc, "$.metadata.timestamp")
    staged = parsed.select(
        "*",
        name.alias("event_name"),
        version.alias("event_version"),
        stamp.alias("event_time"),
        is_object(meta).alias("_meta_ok"),
        is_object(field(doc, "$.payload")).alias("_payload_ok"),
    )
    staged = staged.withColumn("_instant", event_instant(F.col("event_time")))
    instant = F.col("_instant")
    year, month, day = written_date(F.col("event_time"))
    reason = (
        F.when(doc.isNull() | ~F.col("_is_object"), F.lit("bad_json"))
        .when(
            ~F.col("_meta_ok")
            | F.col("event_name").isNull()
            | F.col("event_version").isNull()
            | F.col("event_time").isNull()
            | (F.col("event_name") == "")
            | (F.col("event_version") == ""),
            F.lit("bad_metadata"),
        )
        .when(~F.col("_payload_ok"), F.lit("bad_payload"))
        .when(instant.isNull(), F.lit("bad_timestamp"))
    )
    out = staged.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    keep = [c for c in out.columns if not c.startswith("_") and c not in ("reason", "accepted")]
    classified = F.struct(
        *[F.col(c).alias(c) for c in keep],
        F.col("reason").alias("reason"),
        F.col("accepted").alias("accepted"),
        F.when(F.col("accepted"), instant).alias("event_ts"),
        F.when(F.col("accepted"), year).alias("year"),
        F.when(F.col("accepted"), month).alias("month"),
        F.when(F.col("accepted"), day).alias("day"),
    )
    # The one-element inline is a plan boundary: filters on the classification (such as
    # ``accepted``) stay above it instead of being rewritten into the parse below, so each body
    # is parsed and validated once per row.
    return out.select(F.inline(F.array(classified)))


def payload_text(body: Column) -> Column:
    """The payload of an accepted body as JSON text, numbers kept as written (``1.0`` stays ``1.0``)."""
    return F.get_json_object(body, "$.payload")
