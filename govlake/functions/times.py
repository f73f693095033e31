"""Timestamp and UTC date helpers, independent of the session and system time zones."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400

_RFC_3339_PATTERN = r"\A(\d{4}-\d\d-\d\d)[Tt](\d\d:\d\d:\d\d(?:\.\d+)?)(?:[Zz]|([+-](?:[01]\d|2[0-3]):[0-5]\d))\z"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive datetimes as already in UTC."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    return lit(as_utc(dt).isoformat()).cast("timestamp")


def to_epoch_day(timestamp: Column | str) -> Column:
    """Return the number of whole UTC days since 1970-01-01."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(to_epoch_day(timestamp))


def epoch_day_to_timestamp(epoch_day: Column) -> Column:
    """Return the timestamp of UTC midnight at the start of an epoch day."""
    return timestamp_seconds(epoch_day.cast("long") * SECONDS_PER_DAY)


def next_midnight_number(timestamp: Column | str) -> Column:
    """Return the epoch day of the first UTC midnight at or after the timestamp."""
    return to_epoch_day(timestamp_micros(unix_micros(timestamp) - 1)) + 1


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 timestamp; return null for other formats and invalid dates."""
    local_ts = regexp_replace(text, _RFC_3339_PATTERN, "$1T$2Z").try_cast("timestamp")
    offset = regexp_extract(text, _RFC_3339_PATTERN, 3)
    offset_interval = (
        when(offset == "", "00:00")
        .otherwise(offset)
        .try_cast("interval hour to minute")
    )
    return when(text.rlike(_RFC_3339_PATTERN), local_ts - offset_interval)
