"""Jobs that ingest deliveries into the lake's raw and silver layers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from citytrips.functions.times import month_start
from citytrips.operators.cleaning import clean, clean_and_flag
from citytrips.operators.copies import with_stable_key
from citytrips.runtime import run_concurrently
from citytrips.schemas import OVERFLOW_FLAG
from citytrips.sources.inputs import Inputs
from citytrips.sources.lake import Lake
from citytrips.sources.layers import copy_dataset


def land_raw_trips(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Copy the delivery into the raw layer unchanged so downstream stages can be rerun."""
    source_path = Inputs(spark, data_dir).path("raw_trips")
    return copy_dataset(spark, source_path, Lake(spark, lake_dir).path("raw"))


def clean_trips(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the silver layer with typed trips that have a positive distance and total."""
    cleaned = clean_and_flag(Inputs(spark, data_dir).raw_trips())
    return Lake(spark, lake_dir).silver().replace(cleaned).drop(OVERFLOW_FLAG)


def clean_text_trips(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the silver layer from the text delivery; unparseable values become null."""
    cleaned = clean_and_flag(Inputs(spark, data_dir).text_trips())
    return Lake(spark, lake_dir).silver().replace(cleaned).drop(OVERFLOW_FLAG)


def backfill_silver_archive(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Archive the current delivery and the older text delivery by month and return monthly counts.

    Each delivery has its own partitions, so rewriting one never affects the other's rows.
    """
    inputs = Inputs(spark, data_dir)
    archive = Lake(spark, lake_dir).silver_archive()
    deliveries = {"current": inputs.raw_trips(), "archive": inputs.text_trips()}

    def write_delivery(name: str) -> None:
        cleaned = clean(deliveries[name])
        archive.put(
            name, cleaned.withColumn("pickup_month", month_start("pickup_datetime"))
        )

    run_concurrently(spark, [partial(write_delivery, name) for name in deliveries])
    by_month = archive.read().groupBy("pickup_month")
    return by_month.agg(
        *(
            count_if(col("delivery") == name).alias(f"{name}_rows")
            for name in deliveries
        ),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )


def stable_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned trip a unique, deterministic surrogate key."""
    return with_stable_key(clean(Inputs(spark, data_dir).raw_trips()), "trip_key")
