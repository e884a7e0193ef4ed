"""Truncate ``TIMESTAMP_NTZ`` values to calendar periods, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_sub,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    weekday,
    year,
)


def truncate_to_day(timestamp: Column) -> Column:
    return timestamp.cast("date")


def truncate_to_week(timestamp: Column) -> Column:
    """Return the Monday on or before ``timestamp``."""
    day = truncate_to_day(timestamp)
    return date_sub(day, weekday(day))


def truncate_to_hour(timestamp: Column) -> Column:
    """Return the start of the hour. Avoids ``date_trunc``, which shifts times that fall in a DST gap."""
    return make_timestamp_ntz(
        year(timestamp),
        month(timestamp),
        F.day(timestamp),
        hour(timestamp),
        lit(0),
        lit(0),
    )
