"""Date and time helpers for timestamps without a time zone.

Unlike ``date_trunc`` and ``date_format``, these never convert to a zoned timestamp, so the session
time zone and its daylight-saving gaps cannot shift trip times.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    get,
    lit,
    make_dt_interval,
    to_date,
    trunc,
    weekday,
    year,
)

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def pickup_date() -> Column:
    """Return the trip's pickup date, aliased to the column name used in daily reports."""
    return to_date("pickup_datetime").alias("pickup_date")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(timestamp), "month")


def month_number(timestamp: Column | str) -> Column:
    """Return the month as a YYYYMM integer, such as 202511, used to partition stored tables."""
    return year(timestamp) * 100 + F.month(timestamp)


def month_of_day(day: date) -> int:
    """Return a date's month as a YYYYMM integer, matching ``month_number``."""
    return day.year * 100 + day.month


def parse_month(month: str) -> int:
    """Parse a month such as ``2025-11`` into a YYYYMM integer, matching ``month_number``."""
    return month_of_day(date.fromisoformat(f"{month}-01"))


def is_in_month(timestamp_col: str, month: int) -> Column:
    """Check that a timestamp is in the YYYYMM month, using a range to allow predicate pushdown."""
    start = f"TIMESTAMP_NTZ '{month // 100:04d}-{month % 100:02d}-01'"
    return expr(
        f"{timestamp_col} >= {start} AND {timestamp_col} < {start} + INTERVAL 1 MONTH"
    )


def timestamp_from_parts(day: Column, hour: Column, minute: Column) -> Column:
    """Build a ``timestamp_ntz`` from a date, an hour and a minute."""
    return day.cast("timestamp_ntz") + make_dt_interval(lit(0), hour, minute)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_from_parts(to_date(timestamp), F.hour(timestamp), lit(0))


def day_name(timestamp: Column | str) -> Column:
    """Return the English name of the timestamp's weekday."""
    return get(lit(list(DAY_NAMES)), weekday(timestamp))


def time_features(timestamp: Column | str) -> dict[str, Column]:
    """Return the hour (0-23) and weekday (Monday is 0) shared by training, scoring and reports."""
    return {"pickup_hour": F.hour(timestamp), "pickup_day_of_week": weekday(timestamp)}
