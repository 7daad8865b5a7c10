"""Exact arithmetic on two-decimal values: dollar amounts, and miles as stored in the warehouse.

Values are summed and compared as hundredths ("cents") in 64-bit integers. This is as exact as
decimal arithmetic and aggregates more than twice as fast.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, format_string, isnotnull, lit, when
from pyspark.sql.types import DecimalType

from citytrips.schemas import MONEY, MONEY_SUM

# The smallest magnitude that overflows decimal(10,2) after rounding.
MONEY_LIMIT = 99_999_999.995


def fits_money(*col_names: str) -> Column:
    """Whether all the doubles can be stored as decimal(10,2). Null can, NaN cannot."""
    abs_exprs = ", ".join(f"abs({name})" for name in col_names)
    return expr(f"greatest(0D, {abs_exprs}) < {MONEY_LIMIT}D")


def to_money(name: str) -> Column:
    """A double as decimal(10,2), or null unless it ``fits_money``.

    Halves go away from zero as the value is written: 1.005 gives 1.01.
    """
    return expr(f"try_cast({name} AS {MONEY.simpleString()})")


def rounded_cents(name: str) -> Column:
    """Round like ``to_money``, but return whole cents as a double for sums that need no decimal.

    The decimal cast formats and parses each value. Comparing against the nearest half-cent is far
    cheaper and gives the same result: 1.005 is stored as 1.00499..., but so is 100.5 / 100.
    """
    lower = f"rint(abs({name}) * 100 - 0.5D)"
    return expr(
        f"signum({name}) * ({lower} + double(abs({name}) >= ({lower} + 0.5D) / 100))"
    )


def cents(name: str) -> Column:
    """Cents of a decimal(10,2) column."""
    return expr(f"bigint(rint(double({name}) * 100))")


def cents_to_decimal(
    amount_cents: Column, decimal_type: DecimalType = MONEY_SUM
) -> Column:
    """Convert cents to an exact decimal amount."""
    unscaled = amount_cents.cast(f"decimal({decimal_type.precision},0)")
    return (unscaled * lit(Decimal("0.01"))).cast(decimal_type.simpleString())


def total(amount_cents: Column | str) -> Column:
    """Sum cents into an exact decimal(20,2) amount, returning 0 for empty or all-null input."""
    return cents_to_decimal(coalesce(F.sum(amount_cents), lit(0)))


def mean_cents(sum_expr: str, count_expr: str) -> Column:
    """Compute the exact mean in whole cents, rounding ties away from zero."""
    rounding_offset = f"if({sum_expr} < 0, -{count_expr}, {count_expr})"
    return expr(f"(2 * {sum_expr} + {rounding_offset}) div (2 * {count_expr})")


def format_dollars(amount: Column | str) -> Column:
    """Format a double for display, such as ``12.50 $``. Nulls are preserved."""
    return when(isnotnull(amount), format_string("%.2f $", amount))
