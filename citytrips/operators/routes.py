"""Route statistics. A route is an ordered pair of pickup and dropoff zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnan,
    lit,
    percentile_approx,
    to_date,
    when,
    xxhash64,
)

from citytrips.functions import money
from citytrips.functions.numbers import clamp, finite_mean, is_finite
from citytrips.functions.times import month_start
from citytrips.runtime import lookup_table
from citytrips.schemas import ROUTE_KEY

# Default distances, in miles, that the quote form uses for routes with no history.
FALLBACK_DISTANCES = {"min_distance": 0.1, "max_distance": 50.0, "avg_distance": 2.5}
# Tolerance, in miles, that the form allows above a route's maximum distance.
DISTANCE_ALLOWANCE = 15.0

# Aggregate functions for merging two ``distance_totals`` results.
DISTANCE_MERGE_AGGS = {
    "trips": F.sum,
    "min_cents": F.min,
    "max_cents": F.max,
    "sum_cents": F.sum,
}

DISTANCE_QUANTILES = {
    "low_distance": 0.02,
    "median_distance": 0.5,
    "high_distance": 0.98,
}
# Quantile rank error is at most 1/2,000; the distinct count's relative error is about 0.6%.
QUANTILE_ACCURACY = 2_000
HLL_LG_CONFIG_K = 15


def filter_known_routes(trips: DataFrame) -> DataFrame:
    """Keep trips with both zone ids set, whether or not they exist in the zone dimension."""
    return trips.filter("pu_location_id IS NOT NULL AND do_location_id IS NOT NULL")


def distance_totals(trips: DataFrame) -> DataFrame:
    """Compute the count, min, max and sum of stored distances per route, in hundredths of a mile.

    Nothing is rounded at this stage, so partial aggregates can be merged exactly.
    """
    distance = money.cents("trip_distance")
    trips_with_distance = filter_known_routes(trips).filter("trip_distance IS NOT NULL")
    return trips_with_distance.groupBy(*ROUTE_KEY).agg(
        count("*").alias("trips"),
        F.min(distance).alias("min_cents"),
        F.max(distance).alias("max_cents"),
        F.sum(distance).alias("sum_cents"),
    )


def mean_distance_cents() -> Column:
    """Return the rounded mean distance for a row of ``distance_totals``."""
    return money.mean_cents("sum_cents", "trips")


def totals_to_distance_stats(totals: DataFrame) -> DataFrame:
    """Convert ``distance_totals`` to min, max and rounded mean distances in miles."""
    distances = {
        "min_distance": col("min_cents") / 100,
        "max_distance": col("max_cents") / 100,
        "avg_distance": mean_distance_cents() / 100,
    }
    return totals.withColumns(distances).drop("min_cents", "max_cents", "sum_cents")


def distance_stats(trips: DataFrame) -> DataFrame:
    """Compute the trip count and min, max and mean distance for each route in the fact table."""
    return totals_to_distance_stats(distance_totals(trips))


class RouteHistory:
    """Historical distance statistics per route, computed once and reused across lookups."""

    def __init__(self, history: DataFrame):
        stats = distance_stats(history).toDF(
            "_pickup", "_dropoff", "_trips", *FALLBACK_DISTANCES
        )
        self._stats = lookup_table(stats)

    def attach(
        self,
        df: DataFrame,
        pickup_col: str = ROUTE_KEY[0],
        dropoff_col: str = ROUTE_KEY[1],
        with_count: bool = False,
    ) -> DataFrame:
        """Add distance statistics or fallbacks, plus ``trips`` if ``with_count``, else ``has_history``."""
        join_condition = expr(f"{pickup_col} = _pickup AND {dropoff_col} = _dropoff")
        return df.join(self._stats, join_condition, "left").selectExpr(
            *df.columns,
            (
                "nvl(_trips, 0) AS trips"
                if with_count
                else "_pickup IS NOT NULL AS has_history"
            ),
            *(
                f"nvl({name}, {miles}D) AS {name}"
                for name, miles in FALLBACK_DISTANCES.items()
            ),
        )


def get_route_distances(
    trips: DataFrame, pickup_zone: int, dropoff_zone: int
) -> dict[str, float]:
    """Return a route's min, max and mean distance, or the fallbacks. Both id filters are pushed down."""
    route_filter = (col(ROUTE_KEY[0]) == pickup_zone) & (
        col(ROUTE_KEY[1]) == dropoff_zone
    )
    stats_row = (
        distance_stats(trips.filter(route_filter)).select(*FALLBACK_DISTANCES).first()
    )
    return stats_row.asDict() if stats_row else dict(FALLBACK_DISTANCES)


def distance_limit() -> Column:
    """Return the maximum distance the form accepts for a route. Use after ``RouteHistory.attach``."""
    return col("max_distance") + DISTANCE_ALLOWANCE


def is_atypical(distance_col: str) -> Column:
    """Return whether the distance is outside the route's range. Use after ``RouteHistory.attach``.

    The result is null if the distance is null or NaN.
    """
    in_range = col(distance_col).between(col("min_distance"), col("max_distance"))
    return when(~isnan(distance_col), ~in_range)


def _group_finite_distances_by_route(silver: DataFrame):
    return (
        filter_known_routes(silver)
        .filter(is_finite("trip_distance"))
        .groupBy(*ROUTE_KEY)
    )


def silver_distance_stats(silver: DataFrame) -> DataFrame:
    """Compute unrounded distance statistics and the latest pickup per route (batch or streaming)."""
    distance = col("trip_distance")
    min_distance = F.min(distance)
    max_distance = F.max(distance)
    return _group_finite_distances_by_route(silver).agg(
        count("*").alias("trips"),
        min_distance.alias("min_distance"),
        max_distance.alias("max_distance"),
        clamp(finite_mean(distance), min_distance, max_distance).alias("avg_distance"),
        F.max("pickup_datetime").alias("last_pickup"),
    )


def approx_distance_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate each route's low, median and high distance quantiles using mergeable sketches."""
    estimates = percentile_approx(
        "trip_distance", list(DISTANCE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles = [
        estimates[position].alias(name)
        for position, name in enumerate(DISTANCE_QUANTILES)
    ]
    return _group_finite_distances_by_route(silver).agg(
        count("*").alias("trips"), *quantiles
    )


def route_coverage(trips: DataFrame) -> DataFrame:
    """Compute trip counts and approximate distinct route counts per day, per month and overall.

    Trips are scanned once to build daily HyperLogLog sketches, which are merged for coarser grains.
    """
    by_day = filter_known_routes(trips).groupBy(to_date("pickup_datetime").alias("day"))
    sketches = by_day.agg(
        count("*").alias("trips"),
        hll_sketch_agg(xxhash64(*ROUTE_KEY), HLL_LG_CONFIG_K).alias("sketch"),
    )
    periods = create_map(
        *(lit("day"), col("day")),
        *(lit("month"), month_start("day")),
        *(lit("all"), lit(None)),
    )
    return (
        sketches.select("*", explode(periods).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            coalesce("period", F.min("day")).alias("period_start"),
            F.sum("trips").alias("trips"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("routes"),
        )
        .drop("period")
    )
