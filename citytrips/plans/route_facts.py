"""Jobs that compute route statistics for the quote form and for validating deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from citytrips.operators import routes
from citytrips.operators.chains import compute_shortest_distances
from citytrips.operators.cleaning import clean
from citytrips.operators.quantiles import price_percentiles
from citytrips.operators.trimming import trim_route_distances
from citytrips.operators.zones import zone_pairs
from citytrips.schemas import ROUTE_KEY, ZONES
from citytrips.sources.inputs import Inputs
from citytrips.sources.lake import Lake


def route_distance_stats(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute the minimum, maximum and mean distance per route."""
    return routes.distance_stats(Inputs(spark, data_dir, lake_dir).history())


def route_distance_defaults(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the form's default distance and limits for every pair of zones."""
    inputs = Inputs(spark, data_dir, lake_dir)
    pairs_df = routes.RouteHistory(inputs.history()).attach(
        zone_pairs(inputs.dimension(ZONES))
    )
    lookup_df = pairs_df.withColumn("distance_limit", routes.distance_limit())
    return Lake(spark, lake_dir).publish("marts/route_distance_defaults", lookup_df)


def route_price_percentiles(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute exact p10, p50 and p90 prices per route, to display next to a predicted price."""
    trips_df = routes.filter_known_routes(Inputs(spark, data_dir, lake_dir).history())
    return price_percentiles(trips_df, ROUTE_KEY, (10, 50, 90))


def atypical_trips(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """List incoming trips whose distance is outside the historical range for their route."""
    inputs = Inputs(spark, data_dir, lake_dir)
    trips_df = routes.RouteHistory(inputs.history()).attach(clean(inputs.raw_trips()))
    side = when(col("trip_distance") < col("min_distance"), "short").otherwise("long")
    return trips_df.filter(routes.is_atypical("trip_distance")).select(
        *("vendor_id", "pickup_datetime", *ROUTE_KEY, "trip_distance"),
        *("has_history", "min_distance", "max_distance"),
        side.alias("side"),
    )


def approx_route_distance_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-route distance quantiles in the delivery, robust to odometer errors."""
    return routes.approx_distance_quantiles(clean(Inputs(spark, data_dir).raw_trips()))


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct route count in the trip history per day, per month and overall."""
    return routes.route_coverage(Inputs(spark, data_dir, lake_dir).history())


def trimmed_route_ranges(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Trim each route's distance outliers until convergence, so distance warnings stay useful."""
    return trim_route_distances(Inputs(spark, data_dir, lake_dir).history())


def chained_route_distances(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate the distance between any two zones as the shortest path over known routes."""
    inputs = Inputs(spark, data_dir, lake_dir)
    return compute_shortest_distances(inputs.history(), inputs.dimension(ZONES))
