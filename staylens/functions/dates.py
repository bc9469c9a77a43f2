"""Strict date and timestamp parsing. Results are independent of the session time zone."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}"


def real_date(col_name: str) -> Column:
    """Parse a strict yyyy-MM-dd string as a date, or return null if invalid."""
    text = F.col(col_name)
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def in_year(col_name: str, *years: int) -> Column:
    """Return whether a string is a valid date in one of `years`.

    The prefix check allows predicate pushdown to the scan.
    """
    prefix_checks = (F.col(col_name).startswith(f"{year:04}") for year in years)
    return reduce(operator.or_, prefix_checks) & real_date(col_name).isNotNull()


def parse_timestamp(col_name: str) -> Column:
    """Parse a strict yyyy-MM-dd HH:mm:ss string as a UTC timestamp, or return null if invalid."""
    text = F.col(col_name)
    utc_text = F.concat(text, F.lit("Z"))
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        utc_text.try_cast("timestamp"),
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_midnight(date: Column) -> Column:
    """Return the timestamp at the start of a date in UTC."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket containing a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def day_bucket(date: Column, bucket_days: int) -> Column:
    """Return the index of the epoch-aligned bucket containing a date."""
    return F.floor(F.unix_date(date) / bucket_days).cast("int")
