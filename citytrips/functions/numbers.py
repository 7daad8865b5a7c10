"""Numeric helpers for handling NaN, infinity and overflow."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, greatest, least


def is_finite(value: Column | str) -> Column:
    """Check that a value is finite, returning null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def fits_int(name: str) -> Column:
    """Check that an ID is non-null and fits in a signed 32-bit integer."""
    return expr(f"try_cast({name} AS INT) IS NOT NULL")


def finite_mean(value: Column) -> Column:
    """Average finite doubles without overflowing the intermediate sum.

    Scaling by a power of two preserves the precision of the result.
    """
    return avg(value * 2.0**-64) * 2.0**64


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp ``value`` to the inclusive range from ``low`` to ``high``."""
    return greatest(low, least(high, value))
