"""Snapshot date parsing and age calculations, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _is_eight_digits(text: Column) -> Column:
    return text.rlike(r"\A(?!0000)[0-9]{8}\z")


def _parse_date(digits: Column) -> Column:
    return F.concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    ).try_cast("date")


def is_valid_date(text: Column) -> Column:
    """Return whether the text is a valid eight-digit ``yyyyMMdd`` date."""
    return _is_eight_digits(text) & _parse_date(text).isNotNull()


def parse_partition_date(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` string as a date; return null if it is invalid."""
    return F.when(_is_eight_digits(text), _parse_date(text))


def to_partition_value(date: Column) -> Column:
    """Format a date as a ``yyyyMMdd`` partition value."""
    return F.replace(date.cast("string"), F.lit("-"), F.lit(""))


def partition_month(partition: Column) -> Column:
    """Extract ``yyyyMM`` from a ``yyyyMMdd`` partition value."""
    return partition.substr(1, 6)


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def days_since_session(partition: Column, as_of: dt.date | None = None) -> Column:
    """Count days from a ``yyyyMMdd`` snapshot date to ``as_of`` (default today); negative for later snapshots."""
    return F.datediff(F.lit(as_of or utc_now().date()), parse_partition_date(partition))


def days_since_timestamp(timestamp: Column, as_of: dt.date | None = None) -> Column:
    """Count calendar days from a timestamp's UTC date to ``as_of`` (default today)."""
    return F.datediff(F.lit(as_of or utc_now().date()), utc_date(timestamp))
