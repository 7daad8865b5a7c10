"""Reconciliation reports for raw amounts that pass validation but are still incorrect."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, when

from citytrips.functions import money
from citytrips.functions.numbers import is_finite
from citytrips.functions.times import month_start
from citytrips.operators.cleaning import (
    passes_silver_filters,
    cast_to_silver,
    add_missing_fee_columns,
)
from citytrips.schemas import (
    AMOUNT_COLUMNS,
    EXTRA_FEE_COLUMNS,
    RAW_NAMES,
    TRIP_NATURAL_KEY,
)

CHARGE_COLUMNS = tuple(
    name for name in AMOUNT_COLUMNS + EXTRA_FEE_COLUMNS if name != "total_amount"
)


def summarize_total_mismatches(raw: DataFrame) -> DataFrame:
    """Count and sum mismatches between totals and itemized charges per vendor and month."""
    difference = reduce(
        operator.sub, map(money.rounded_cents, ("total_amount", *CHARGE_COLUMNS))
    )
    in_range = money.fits_money("total_amount", *CHARGE_COLUMNS)
    filled_df = add_missing_fee_columns(raw).withColumns(
        {name: F.expr(f"nvl({name}, 0D)") for name in CHARGE_COLUMNS}
    )
    gaps = filled_df.select(
        col("vendorid").cast("long").alias("vendorid"),
        month_start("tpep_pickup_datetime").alias("pickup_month"),
        when(in_range, difference).cast("long").alias("gap"),
    )
    gap = col("gap")
    return gaps.groupBy("vendorid", "pickup_month").agg(
        count("*").alias("trips"),
        count_if(gap.isNull()).alias("unchecked"),
        count_if(gap == 0).alias("matching"),
        count_if(gap > 0).alias("total_higher"),
        count_if(gap < 0).alias("total_lower"),
        money.total(gap).alias("net_gap"),
    )


def match_reversals(raw: DataFrame) -> DataFrame:
    """Match reversals (negative totals) to charges with the same natural key and amount.

    Charges within a group are interchangeable, so rows are counted by sign rather than paired.
    """
    total = col("total_amount")
    key_cols = [
        col(RAW_NAMES[name]).alias(RAW_NAMES[name]) for name in TRIP_NATURAL_KEY
    ]
    counts = (
        raw.filter(is_finite(total) & (total != 0))
        .groupBy(*key_cols, F.abs(total).alias("amount"))
        .agg(
            count_if(total > 0).alias("charges"), count_if(total < 0).alias("reversals")
        )
    )
    cancelled = least("charges", "reversals")
    return counts.filter("reversals > 0").withColumns(
        {"cancelled": cancelled, "unmatched": col("reversals") - cancelled}
    )


def compute_revenue_corrections(raw: DataFrame) -> DataFrame:
    """Compute ``gross`` and ``net`` revenue of cleaned trips per vendor and month.

    Each combination of trip and amount counts once; duplicates are reported as ``repeated``. If a
    matching negative row exists, the amount is ``reversed`` and excluded from net revenue. Totals
    that do not fit the warehouse's money type are ignored.
    """
    amount = F.abs(money.rounded_cents("total_amount")).try_cast("long").alias("cents")
    charges = (
        cast_to_silver(raw)
        .filter(money.fits_money("total_amount"))
        .groupBy(*TRIP_NATURAL_KEY, amount)
        .agg(
            count_if(passes_silver_filters()).alias("charges"),
            F.expr("any(total_amount < 0) AS is_reversed"),
        )
        .filter("charges > 0")
    )
    revenue_exprs = {
        "gross": "charges * cents",
        "repeated": "(charges - 1) * cents",
        "reversed": "if(is_reversed, cents, 0)",
        "net": "if(is_reversed, 0, cents)",
    }
    by_vendor_month = charges.groupBy(
        "vendor_id", month_start("pickup_datetime").alias("pickup_month")
    )
    return by_vendor_month.agg(
        *(money.total(F.expr(expr)).alias(name) for name, expr in revenue_exprs.items())
    )
