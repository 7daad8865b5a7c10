"""Database-style constraint checks, applied to trips before they are written."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from citytrips.functions import money
from citytrips.functions.rules import all_failed_rules, any_of
from citytrips.runtime import broadcast_if_small, materialize
from citytrips.schemas import (
    MEASURE_COLUMNS,
    OVERFLOW_FLAG,
    TRIP_COLUMNS,
    TRIP_FOREIGN_KEYS,
    Dimensions,
)

UNKNOWN_KEY_REASONS = {
    "vendor_id": "unknown_vendor",
    "rate_code_id": "unknown_rate_code",
    "pu_location_id": "unknown_pu_zone",
    "do_location_id": "unknown_do_zone",
    "payment_type_id": "unknown_payment_type",
}


def look_up_key(
    df: DataFrame, column: str, dimension_df: DataFrame, key: str
) -> DataFrame:
    """Left-join ``column`` to the unique ``key`` of ``dimension_df``, for use by ``is_unlisted``."""
    dimension_keys = broadcast_if_small(dimension_df).selectExpr(
        f"{key} AS _listed_{column}"
    )
    return df.join(dimension_keys, expr(f"{column} = _listed_{column}"), "left")


def is_unlisted(column: str) -> Column:
    """Check for a non-null foreign key with no dimension match. Call ``look_up_key`` first."""
    return expr(f"{column} IS NOT NULL AND _listed_{column} IS NULL")


def look_up_trip_keys(trips: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Apply ``look_up_key`` to all five trip foreign keys."""
    for column, dimension in TRIP_FOREIGN_KEYS.items():
        trips = look_up_key(trips, column, dimensions[dimension], dimension.key)
    return trips


def _any_measure(condition: str) -> Column:
    """Check whether any measure satisfies a SQL condition on its absolute value, ``size``."""
    abs_values = ", ".join(f"abs({name})" for name in MEASURE_COLUMNS)
    return expr(f"exists(array({abs_values}), size -> {condition})")


def as_flagged_silver(quarantined: DataFrame) -> DataFrame:
    """Restore the overflow flag from ``reasons`` so quarantined trips can be revalidated."""
    return quarantined.withColumn(
        OVERFLOW_FLAG, col("reasons").contains("integer_overflow")
    )


class ValidatedTrips:
    """Silver rows with an overflow flag, split into valid and rejected trips.

    Set ``once`` to materialize the read and key lookups when making multiple passes over the rows.
    """

    def __init__(self, silver: DataFrame, dimensions: Dimensions, once: bool = False):
        joined = look_up_trip_keys(silver, dimensions)
        self._rows = materialize(joined) if once else joined
        self.silver = self._rows.select(silver.columns)
        self._missing_time = expr("pickup_datetime IS NULL OR dropoff_datetime IS NULL")
        self._unknown = {
            reason: is_unlisted(key) for key, reason in UNKNOWN_KEY_REASONS.items()
        }
        # One predicate covers both amount rules. Evaluating them separately for every row makes the
        # generated method too large for the JVM to compile, and the load several times slower.
        has_invalid_amount = ~money.fits_money(*MEASURE_COLUMNS)
        self._is_refused = any_of(
            [
                self._missing_time,
                col(OVERFLOW_FLAG),
                has_invalid_amount,
                *self._unknown.values(),
            ]
        )

    def valid(self, also: Sequence[str] = ()) -> DataFrame:
        """Return trips that pass every rule, cast to the fact table's types, without trip ids."""
        casts = {name: money.to_money(name) for name in MEASURE_COLUMNS}
        casts |= {name: expr(f"bigint({name})") for name in TRIP_FOREIGN_KEYS}
        accepted = self._rows.filter(~self._is_refused).withColumns(casts)
        return accepted.selectExpr(*TRIP_COLUMNS, *also)

    def refused(self) -> DataFrame:
        """Return rejected trips, unrounded, with every failed rule listed in ``reasons``."""
        is_finite = "size < double('Infinity')"
        rules = {
            "missing_time": self._missing_time,
            "integer_overflow": col(OVERFLOW_FLAG),
            "not_finite": _any_measure(f"NOT {is_finite}"),
            "amount_overflow": _any_measure(
                f"{is_finite} AND size >= {money.MONEY_LIMIT}D"
            ),
            **self._unknown,
        }
        rejected = self._rows.filter(self._is_refused).withColumn(
            "reasons", all_failed_rules(rules)
        )
        return rejected.selectExpr(*TRIP_COLUMNS, "reasons")
