"""Time helpers: strict text-to-instant parsing and epoch arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted bid time text: date, space, time, and an optional fraction of 1-3 digits.
BIDTIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,3})?\z"


def parse_second_text_ms(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.f{1,3}]`` read as UTC to epoch milliseconds; null if malformed."""
    seconds = F.unix_seconds(F.try_to_timestamp(F.concat(F.substring(text, 1, 19), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))
    frac = F.rpad(F.regexp_extract(text, r"\.(\d{1,3})$", 1), 3, "0").cast("long")
    return F.when(text.rlike(BIDTIME_PATTERN), seconds * 1000 + frac)


def ms_ts(ms: Column) -> Column:
    """Epoch milliseconds to a UTC instant."""
    return F.timestamp_millis(ms)


def floor_to(ms: Column, step_ms: int) -> Column:
    """Start of the ``step_ms`` bucket holding ``ms`` (aligned to the epoch)."""
    return (F.floor(ms / F.lit(step_ms)) * F.lit(step_ms)).cast("long")


def utc_day(ts: Column) -> Column:
    """Text ``yyyy-MM-dd`` of an instant in UTC, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int")).cast("string")


def utc_hour(ts: Column) -> Column:
    """Text ``HH`` of an instant in UTC, whatever the session's time zone is."""
    return F.lpad(F.floor(F.pmod(F.unix_seconds(ts), F.lit(86400)) / 3600).cast("string"), 2, "0")


def hour_bucket(ts: Column) -> Column:
    """Folder name ``yyyy-MM-dd--HH`` of an instant, in UTC."""
    return F.concat(utc_day(ts), F.lit("--"), utc_hour(ts))
