"""Time-zone independent time helpers.

Buckets are derived from epoch seconds, so a day is always a UTC date and an hour
always a UTC hour, whatever the session time zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instants with a zone designator: "Z" or a +hh:mm / -hh:mm offset.
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS]XXX"


def iso_instant(text: Column) -> Column:
    """Parse ISO-8601 text carrying ``Z`` or an offset; anything else gives null."""
    return F.try_to_timestamp(text, F.lit(ISO_INSTANT_PATTERN))


def utc_instant(value) -> Column:
    """An instant parameter as a column: text without a zone is read as UTC, whatever the session zone.

    Accepts a Column (returned as is), a datetime (naive values are taken as UTC) or text such as
    ``2026-04-06 00:00:00`` or ``2026-04-06T00:00:00+02:00``.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.timestamp_micros(F.lit(int(value.timestamp() * 1_000_000)))
    text = str(value).strip()
    has_zone = text.endswith("Z") or (len(text) > 19 and text[-6] in "+-" and text[-3] == ":")
    return F.lit(text if has_zone else text + "Z").cast("timestamp")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 UTC."""
    return F.unix_seconds(ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The UTC hour of day (0-23) of an instant."""
    return F.pmod(F.floor(F.unix_seconds(ts) / F.lit(3600)), F.lit(24)).cast("int")


def week_monday(ts: Column) -> Column:
    """The UTC date of the Monday on or before the instant's UTC date."""
    days = F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int")
    # 1970-01-01 was a Thursday, so (days + 3) mod 7 is 0 on Mondays.
    return F.date_from_unix_date((days - F.pmod(days + F.lit(3), F.lit(7))).cast("int"))


def date_start(day: Column) -> Column:
    """Midnight UTC at the start of a date, as an instant."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * F.lit(86400))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
