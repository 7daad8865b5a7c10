"""Business reporting jobs built on the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citytrips.ml.clusters import cluster_zones
from citytrips.operators import reports
from citytrips.operators.reports import CODE_LABELS
from citytrips.sources.inputs import Inputs
from citytrips.sources.lake import Lake


def trip_details(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish a denormalized trip table with labels, for reporting tools that cannot join."""
    inputs = Inputs(spark, data_dir, lake_dir)
    denormalized_df = reports.denormalize_trips(inputs.history(), inputs.dimensions())
    return Lake(spark, lake_dir).publish("marts/trip_details", denormalized_df)


def borough_flows(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Aggregate trip count, revenue and mean distance by pickup and dropoff borough."""
    inputs = Inputs(spark, data_dir, lake_dir)
    return reports.flows_between_boroughs(inputs.history(), inputs.geography())


def revenue_summary(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Sum fares, tips, tolls and revenue per month, vendor, payment type and rate code."""
    inputs = Inputs(spark, data_dir, lake_dir)
    return reports.monthly_revenue(
        inputs.history(), inputs.dimensions(*CODE_LABELS.values())
    )


def weekly_demand_profile(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Aggregate demand by pickup zone, weekday and hour, and flag each zone's peak."""
    return reports.weekly_demand(Inputs(spark, data_dir, lake_dir).history())


def top_routes_by_borough(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    per_borough: int = 10,
) -> DataFrame:
    """List each pickup borough's top routes by trip count, with zone names and revenue."""
    inputs = Inputs(spark, data_dir, lake_dir)
    return reports.busiest_routes(inputs.history(), inputs.geography(), per_borough)


def zone_demand_clusters(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, clusters: int = 4
) -> DataFrame:
    """Cluster pickup zones by the shape of their hourly demand curve."""
    return cluster_zones(Inputs(spark, data_dir, lake_dir).history(), clusters)
