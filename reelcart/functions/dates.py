"""Date and time functions that are independent of the system and session time zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, expr, floor, when

SECONDS_PER_DAY = 86_400

# The first second of year 1 and the last second of year 9999, in UTC epoch seconds.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def is_valid_epoch_seconds(epoch_seconds: Column) -> Column:
    """Check that a timestamp falls in the years 1 to 9999, which rejects epoch milliseconds."""
    return epoch_seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date; null outside the years 1 to 9999."""
    days = floor(epoch_seconds / SECONDS_PER_DAY).try_cast("int")
    return when(is_valid_epoch_seconds(epoch_seconds), date_from_unix_date(days))


def utc_year(epoch_seconds: Column) -> Column:
    """Extract the UTC year from epoch seconds; null outside the years 1 to 9999."""
    return F.year(utc_date(epoch_seconds))


def to_epoch_seconds(utc_time: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to fractional epoch seconds."""
    since_epoch = utc_time - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return since_epoch.cast("decimal(20,6)")


def in_year(timestamp: Column, year: int) -> Column:
    """Check whether ``timestamp`` falls in ``year``, using a range to allow predicate pushdown."""
    return (timestamp >= f"{year:04d}-01-01") & (timestamp < f"{year + 1:04d}-01-01")
