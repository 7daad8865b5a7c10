"""Build the training dataset for the price model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from citytrips.functions.times import time_features
from citytrips.schemas import FEATURES, ROUTE_KEY, TARGET

# Valid ranges: price in dollars (inclusive bounds), distance in miles (exclusive bounds).
PRICE_RANGE = (2.5, 200.0)
DISTANCE_RANGE = (0.1, 200.0)


def training_conditions() -> dict[str, Column]:
    """Return the named filters that training trips must pass, in the order they are applied."""
    distance = col("trip_distance")
    required_cols = (
        "pickup_datetime",
        "passenger_count",
        *ROUTE_KEY,
        "trip_distance",
        TARGET,
    )
    not_null_expr = " AND ".join(f"{name} IS NOT NULL" for name in required_cols)
    return {
        "complete": expr(
            f"{not_null_expr} AND NOT isnan(trip_distance) AND NOT isnan({TARGET})"
        ),
        "price_range": col(TARGET).between(*PRICE_RANGE),
        "distance_range": (distance > DISTANCE_RANGE[0])
        & (distance < DISTANCE_RANGE[1]),
    }


def training_rows(trips_df: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Select the six features, the target and ``also`` columns from valid silver or fact rows."""
    df = trips_df.withColumns(
        {c: col(c).cast("double") for c in ("trip_distance", TARGET)}
    )
    for condition in training_conditions().values():
        df = df.filter(condition)
    return df.withColumns(time_features("pickup_datetime")).select(
        *FEATURES, TARGET, *also
    )
