"""Calendar days and months in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(time: Column | str) -> Column:
    """The UTC date of a timestamp."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(time) / 86400).cast("int"))


def utc_month(time: Column | str) -> Column:
    """First day of a timestamp's calendar month in UTC."""
    return F.trunc(utc_day(time), "month")
