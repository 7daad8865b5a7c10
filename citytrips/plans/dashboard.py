"""Jobs that build the dashboard datasets. Any charting tool can render them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, hour, inline, lit, struct

from citytrips.operators import charts
from citytrips.operators.quantiles import price_percentiles
from citytrips.operators.zones import with_borough
from citytrips.plans import stages
from citytrips.sources.inputs import Inputs
from citytrips.sources.lake import Lake

BOX_PLOT_PERCENTS = (5, 25, 50, 75, 95)


def trips_by_borough(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count trips by pickup borough, ranked by descending count."""
    inputs = Inputs(spark, data_dir, lake_dir)
    return charts.trips_per_borough(inputs.history(), inputs.geography())


def trips_by_hour(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count trips by hour of day to show peak demand."""
    return charts.trips_per_hour(Inputs(spark, data_dir, lake_dir).history())


def charted_prices(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return every ``total_amount`` in the charted range, for tools that do their own binning."""
    trips = Inputs(spark, data_dir, lake_dir).history()
    return charts.with_usual_price(trips).select("total_amount")


def price_histogram(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute a histogram of prices below 200 dollars with 50 equal-width bins."""
    return charts.histogram(
        charts.price_counts(Inputs(spark, data_dir, lake_dir).history())
    )


def price_density(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute the kernel density estimate that overlays the price histogram."""
    return charts.density_curve(
        charts.price_counts(Inputs(spark, data_dir, lake_dir).history())
    )


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute five price quantiles per pickup borough and hour, for box plots.

    An approximation would suffice, but counting trips per cent is exact and as cheap as a sketch.
    """
    inputs = Inputs(spark, data_dir, lake_dir)
    group_cols = ("borough", "pickup_hour")
    trips = with_borough(inputs.history(), inputs.geography())
    trips_with_hour = trips.withColumn("pickup_hour", hour("pickup_datetime"))
    quantile_structs = [
        struct(
            lit(pct).alias("pct"), "trips", col(f"p{pct}").cast("double").alias("price")
        )
        for pct in BOX_PLOT_PERCENTS
    ]
    percentiles = price_percentiles(trips_with_hour, group_cols, BOX_PLOT_PERCENTS)
    return percentiles.select(*group_cols, inline(array(*quantile_structs)))


def build_dashboard(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the four chart datasets and return their union."""
    inputs = Inputs(spark, data_dir, lake_dir)
    chart_datasets = stages.write_charts(
        Lake(spark, lake_dir), inputs.history(), inputs.geography()
    )
    return charts.as_points(chart_datasets)
