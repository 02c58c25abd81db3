"""Event-time text to instants, and UTC calendar arithmetic on instants.

Everything here is a built-in column expression, so it runs inside whole-stage code generation and
does not depend on the session time zone: texts without an offset are read as UTC, and day and week
boundaries are computed on epoch microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: yyyy-MM-dd, optionally followed by T or a space and hh:mm, optional :ss,
# optional 1-6 digit fraction, and an optional Z or +hh:mm / -hh:mm offset. Field ranges are part of
# the pattern; only the day of the month is checked against the month's length afterwards.
EVENT_TIME_PATTERN = (
    r"^\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])"
    r"(?:[T ]([01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?(Z|[+-]\d{2}:[0-5]\d)?)?\z"
)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _int(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date of year, month and day numbers, or null when they name no real date (never raises,
    unlike ``make_date`` under ANSI mode)."""
    first = F.make_date(year, F.when((month >= 1) & (month <= 12), month), F.lit(1))
    real = (day >= 1) & (day <= F.dayofmonth(F.last_day(first)))
    return F.when(real, F.date_add(first, day - 1))


def event_instant(text: Column) -> Column:
    """The instant an event-time text names, or null when it is not a readable, real date and time.

    An offset converts to UTC, no offset means UTC and a bare date means midnight. One pattern
    checks the form and field ranges; every part then sits at a fixed position, so the instant is
    plain integer arithmetic on substrings, independent of the session time zone.
    """
    n = F.length(text)
    has_time = n > 10
    date = F.left(text, F.lit(10)).try_cast("date")
    has_seconds = has_time & (F.substring(text, 17, 1) == ":")
    zulu = has_time & text.endswith("Z")
    sign_char = F.substring(text, -6, 1)
    signed = has_time & sign_char.isin("+", "-")
    offset_len = F.when(zulu, 1).when(signed, 6).otherwise(0)
    fraction_text = F.when(
        has_seconds & (F.substring(text, 20, 1) == "."),
        F.substring(text, F.lit(21), n - offset_len - 20),
    )
    fraction = F.coalesce(F.rpad(fraction_text, 6, "0").try_cast("long"), F.lit(0))
    seconds = (
        F.when(has_time, _int(text, 12, 2) * 3600 + _int(text, 15, 2) * 60).otherwise(0)
        + F.when(has_seconds, _int(text, 18, 2)).otherwise(0)
    )
    offset = F.when(
        signed,
        F.when(sign_char == "-", -1).otherwise(1)
        * (_int(F.substring(text, -5, 5), 1, 2) * 3600 + _int(F.substring(text, -5, 5), 4, 2) * 60),
    ).otherwise(0)
    micros = (
        F.unix_date(date).cast("long") * F.lit(MICROS_PER_DAY)
        + (seconds - offset).cast("long") * F.lit(MICROS_PER_SECOND)
        + fraction
    )
    return F.when(text.rlike(EVENT_TIME_PATTERN) & date.isNotNull(), F.timestamp_micros(micros))


def written_date(text: Column) -> tuple[Column, Column, Column]:
    """Year, month and day as written at the start of a readable event-time text, offset ignored."""
    return _int(text, 1, 4), _int(text, 6, 2), _int(text, 9, 2)


def day_start(ts: Column) -> Column:
    """Midnight UTC of the instant's UTC day, as a timestamp."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_DAY)))


def hour_start(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the instant's UTC calendar date."""
    micros = F.unix_micros(ts)
    # Taking the time of day off first leaves a whole number of days, which division keeps exact.
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column) -> Column:
    """The instant's UTC calendar date."""
    return F.date_from_unix_date(utc_day_number(ts))


def week_start(ts: Column) -> Column:
    """Monday 00:00 UTC of the ISO week holding the instant (1970-01-01 was a Thursday)."""
    day = utc_day_number(ts)
    monday = day - F.pmod(day + F.lit(3), F.lit(7))
    return F.timestamp_micros(monday.cast("long") * F.lit(MICROS_PER_DAY))
