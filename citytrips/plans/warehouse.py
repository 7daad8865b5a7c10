"""Jobs that initialize the warehouse and run a full load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from citytrips.functions.times import pickup_date
from citytrips.operators.cleaning import (
    clean_and_flag,
    passes_silver_filters,
    cast_to_silver,
)
from citytrips.operators.tallies import count_by
from citytrips.operators.validation import ValidatedTrips
from citytrips.plans import stages
from citytrips.sources.inputs import Inputs
from citytrips.sources.lake import Lake


def load_dimensions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Reset the warehouse, load its five dimensions, and return each row's load status."""
    return stages.write_dimensions(
        Lake(spark, lake_dir), Inputs(spark, data_dir).dimensions()
    )


def load_fact_trips(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean the delivery, quarantine invalid trips, and overwrite the fact table with the rest."""
    inputs = Inputs(spark, data_dir, lake_dir)
    lake = Lake(spark, lake_dir)
    lake.silver().replace(clean_and_flag(inputs.raw_trips()))
    return stages.write_fact(lake, inputs.trip_dimensions(), inputs.delivered_files())


def quarantine_trips(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine the cleaned trips that fail validation, with all of their rejection reasons."""
    inputs = Inputs(spark, data_dir, lake_dir)
    quarantine = Lake(spark, lake_dir).quarantine()
    trips = ValidatedTrips(clean_and_flag(inputs.raw_trips()), inputs.trip_dimensions())
    return quarantine.replace(trips.refused())


def reconcile_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the fact table, then reconcile each layer's daily row counts with the raw data."""
    lake = Lake(spark, lake_dir)
    fact_df = load_fact_trips(spark, data_dir, lake.root)
    raw_df = cast_to_silver(Inputs(spark, data_dir).raw_trips())
    layers = {
        "raw_rows": raw_df,
        "filtered_rows": raw_df.filter(~passes_silver_filters()),
        "silver_rows": lake.silver().read(),
        "quarantined_rows": lake.quarantine().read(),
        "fact_rows": fact_df,
    }
    daily_df = count_by(pickup_date(), layers, revenue_of=["fact_rows"])
    is_balanced = expr("raw_rows = filtered_rows + quarantined_rows + fact_rows")
    return daily_df.withColumnRenamed("revenue", "fact_revenue").withColumn(
        "balanced", is_balanced
    )
