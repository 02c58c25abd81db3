"""Envelope lines: encoding rows back into JSON envelopes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event instants are written as UTC text with six fraction digits and no offset.
EVENT_TIME_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_KEEP_NULLS = {"ignoreNullFields": "false"}


def event_time_text(ts: Column) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ss.SSSSSS`` in the session time zone (UTC in every job)."""
    return F.date_format(ts, EVENT_TIME_TEXT_FORMAT)


def envelope_line(name: Column, version: Column, timestamp: Column, payload: Column) -> Column:
    """One JSON envelope line from header strings and a payload struct; nulls kept as ``null``."""
    return F.to_json(
        F.struct(
            F.struct(name.alias("name"), version.alias("version"), timestamp.alias("timestamp"))
            .alias("metadata"),
            payload.alias("payload"),
        ),
        _KEEP_NULLS,
    )


def envelope_line_from_text(name: Column, version: Column, timestamp: Column, payload_json: Column) -> Column:
    """One JSON envelope line whose payload is already JSON text, spliced in unchanged."""
    header = F.to_json(
        F.struct(name.alias("name"), version.alias("version"), timestamp.alias("timestamp")),
        _KEEP_NULLS,
    )
    return F.concat(F.lit('{"metadata":'), header, F.lit(',"payload":'), payload_json, F.lit("}"))
