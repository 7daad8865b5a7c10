"""Iterative three-sigma outlier trimming of trip distances per route.

The retained distances always form a contiguous range, so trimming only needs the trip count per
distance, which Spark aggregates first. Routes with few distinct distances are then trimmed within a
single task. All others take one distributed aggregation per iteration and are never collected.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, bisect_right
from itertools import accumulate
from math import isqrt
from operator import mul

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    least,
    lit,
    pandas_udf,
    sort_array,
    struct,
)

from citytrips.functions import money
from citytrips.operators.routes import filter_known_routes
from citytrips.operators.tallies import union_by_name
from citytrips.runtime import lookup_table, materialize
from citytrips.schemas import ROUTE_KEY

SIGMAS = 3
DISTANCES_PER_TASK = 20_000
TRIM_RESULT_COLUMNS = (
    "trips",
    "kept_trips",
    "passes",
    "min_cents",
    "max_cents",
    "sum_cents",
)

# Pickle the helpers below by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _sigma_bounds(count: int, total: int, squares: int) -> tuple[int, int]:
    """Return the exact inclusive integer bounds within ``SIGMAS`` standard deviations of the mean.

    Uses Python integers because the products overflow Spark's 38-digit decimal precision.
    """
    scaled_margin = isqrt(SIGMAS**2 * (count * squares - total**2))
    return -((scaled_margin - total) // count), (total + scaled_margin) // count


def _trim_outliers(values: list[int], weights: list[int]) -> tuple[int, ...]:
    """Compute ``TRIM_RESULT_COLUMNS`` from one route's ascending distances and their trip counts."""
    weighted = list(map(mul, values, weights))
    prefix_sums = [
        [0, *accumulate(terms)]
        for terms in (weights, weighted, map(mul, values, weighted))
    ]
    start, stop, passes = 0, len(values), 0
    while True:
        count, total, squares = (sums[stop] - sums[start] for sums in prefix_sums)
        low, high = _sigma_bounds(count, total, squares)
        if low <= values[start] and values[stop - 1] <= high:
            return (
                prefix_sums[0][-1],
                count,
                passes,
                values[start],
                values[stop - 1],
                total,
            )
        start, stop = bisect_left(values, low, start, stop), bisect_right(
            values, high, start, stop
        )
        passes += 1


def _trim_outliers_batch(values: pd.Series, weights: pd.Series) -> pd.DataFrame:
    routes = zip(values, weights, strict=True)
    return pd.DataFrame(
        [_trim_outliers(v.tolist(), w.tolist()) for v, w in routes],
        columns=TRIM_RESULT_COLUMNS,
    )


def _sigma_bounds_batch(
    counts: pd.Series, totals: pd.Series, squares: pd.Series
) -> pd.DataFrame:
    routes = zip(counts, totals, squares, strict=True)
    return pd.DataFrame(
        [_sigma_bounds(*map(int, sums)) for sums in routes], columns=["low", "high"]
    )


def _trim_within_tasks(counts: DataFrame) -> DataFrame:
    trim_udf = pandas_udf(
        _trim_outliers_batch, ", ".join(f"{name} long" for name in TRIM_RESULT_COLUMNS)
    )
    sorted_counts = sort_array(collect_list(struct("cents", "count"))).alias("rising")
    routes = counts.groupBy(*ROUTE_KEY).agg(sorted_counts)
    trim_result = trim_udf("rising.cents", "rising.count").alias("outcome")
    return routes.select(*ROUTE_KEY, trim_result).select(*ROUTE_KEY, "outcome.*")


def _trim_across_tasks(counts: DataFrame, active_routes: DataFrame) -> DataFrame:
    bounds_udf = pandas_udf(_sigma_bounds_batch, "low long, high long")
    bounds = bounds_udf("kept_trips", "sum_cents", "squares")
    cents = col("cents")
    low = col("limits.low")
    high = col("limits.high")
    has_converged = (low <= col("min_cents")) & (col("max_cents") <= high)
    pass_results = []
    while not active_routes.isEmpty():
        active_counts = counts.join(
            active_routes.select(*ROUTE_KEY, "trips", "limits"), list(ROUTE_KEY)
        )
        route_stats = (
            active_counts.where(cents.between(low, high))
            .groupBy(*ROUTE_KEY, "trips")
            .agg(
                F.sum("count").alias("kept_trips"),
                lit(len(pass_results)).cast("long").alias("passes"),
                F.min(cents).alias("min_cents"),
                F.max(cents).alias("max_cents"),
                F.sum(cents * col("count")).alias("sum_cents"),
                F.sum(cents.cast("decimal(11,0)") * cents * col("count")).alias(
                    "squares"
                ),
            )
        )
        state = lookup_table(route_stats.withColumn("limits", bounds))
        pass_results.append(
            state.where(has_converged).select(*ROUTE_KEY, *TRIM_RESULT_COLUMNS)
        )
        # Clamp to the retained range so trimmed distances stay excluded even if the bounds widen.
        clamped_bounds = struct(
            greatest(low, "min_cents").alias("low"),
            least(high, "max_cents").alias("high"),
        )
        active_routes = state.where(~has_converged).withColumn("limits", clamped_bounds)
    return union_by_name(pass_results)


def trim_route_distances(
    trips: DataFrame, distances_per_task: int = DISTANCES_PER_TASK
) -> DataFrame:
    """Return distance statistics per route after trimming until no three-sigma outliers remain.

    ``distances_per_task`` only selects the execution strategy; it does not affect the result.
    """
    trips_with_distance = filter_known_routes(trips).where("trip_distance IS NOT NULL")
    distance = money.cents("trip_distance").alias("cents")
    counts = materialize(trips_with_distance.groupBy(*ROUTE_KEY, distance).count())
    route_sizes = counts.groupBy(*ROUTE_KEY).agg(
        F.count("*").alias("distances"),
        F.sum("count").alias("trips"),
        struct(F.min("cents").alias("low"), F.max("cents").alias("high")).alias(
            "limits"
        ),
    )
    large_routes = route_sizes.where(col("distances") > distances_per_task)
    if large_routes.isEmpty():
        trimmed_stats = _trim_within_tasks(counts)
    else:
        large_routes = lookup_table(large_routes)
        small_route_counts = counts.join(large_routes, list(ROUTE_KEY), "left_anti")
        trimmed_stats = union_by_name(
            [
                _trim_within_tasks(small_route_counts),
                _trim_across_tasks(counts, large_routes),
            ]
        )
    return trimmed_stats.select(
        *ROUTE_KEY,
        "trips",
        "kept_trips",
        col("passes").cast("int").alias("rounds"),
        (col("min_cents") / 100).alias("min_distance"),
        (col("max_cents") / 100).alias("max_distance"),
        (col("sum_cents") / (col("kept_trips") * 100)).alias("avg_distance"),
    )
