"""Structured Streaming jobs that incrementally process raw trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from citytrips.functions.times import pickup_date
from citytrips.operators.cleaning import clean, clean_and_flag
from citytrips.operators.reports import hourly_demand
from citytrips.operators.routes import silver_distance_stats
from citytrips.operators.tallies import daily_totals, union_by_name
from citytrips.operators.validation import ValidatedTrips
from citytrips.plans import stages
from citytrips.runtime import broadcast_if_small
from citytrips.schemas import MONEY_SUM, ROUTE_KEY, SILVER
from citytrips.sources.deliveries import FILE_KEY
from citytrips.sources.inputs import Inputs
from citytrips.sources.lake import Lake
from citytrips.streaming import sinks


def stream_clean_trips(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean new trip files and append them to the silver layer exactly once."""
    lake = Lake(spark, lake_dir)
    silver_df = clean(Inputs(spark, data_dir).stream("raw_trips"))
    path = lake.path("live/silver")
    sinks.drain(
        silver_df.writeStream.format("parquet").option("path", path), lake, "silver"
    )
    return spark.read.schema(SILVER).parquet(path)


def stream_load_fact(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load new trips into the fact or quarantine table and return daily counts for both.

    Each micro-batch commits its trips and source file names atomically, so no file is loaded twice
    or missed after a replay or checkpoint reset. Files already loaded by another job are skipped.
    Clearing the warehouse causes all files to be reloaded.
    """
    inputs = Inputs(spark, data_dir, lake_dir)
    lake = Lake(spark, lake_dir)
    dimensions = inputs.trip_dimensions()
    store = lake.trips()
    loaded_files = store.deliveries.arrivals

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.join(
            broadcast_if_small(loaded_files.read()), "file", "left_anti"
        )
        trips = ValidatedTrips(new_df, dimensions, once=True)
        with store.transaction():
            stages.append_validated_trips(store, trips, files=trips.silver)
        sinks.compact_and_vacuum(store.fact.table, store.quarantine, loaded_files)

    stream_df = clean_and_flag(inputs.stream("raw_trips"), also=[f"{FILE_KEY} AS file"])
    sinks.drain(
        stream_df.writeStream.foreachBatch(load_batch), lake, f"fact-{store.generation}"
    )

    fact_totals_df = daily_totals(store.fact.read()).withColumnRenamed(
        "trips", "fact_rows"
    )
    rejected_df = store.quarantine.read().select(
        pickup_date(), lit(1).alias("quarantined_rows")
    )
    by_date = (
        union_by_name([fact_totals_df, rejected_df]).fillna(0).groupBy("pickup_date")
    )
    counts = [
        F.sum(name).alias(name)
        for name in ("fact_rows", "quarantined_rows", "distinct_ids")
    ]
    return by_date.agg(*counts, F.sum("revenue").cast(MONEY_SUM).alias("revenue"))


def stream_hourly_demand(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert trip counts by hour and borough; late trips count toward their event-time hour."""
    inputs = Inputs(spark, data_dir, lake_dir)
    counts = hourly_demand(clean(inputs.stream("raw_trips")), inputs.geography())
    keys = ("hour_start", "borough")
    return sinks.upsert_streaming_aggregate(
        counts, keys, Lake(spark, lake_dir), "hourly_demand"
    )


def stream_route_stats(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert distance statistics and the latest pickup time for each route."""
    stats = silver_distance_stats(clean(Inputs(spark, data_dir).stream("raw_trips")))
    return sinks.upsert_streaming_aggregate(
        stats, ROUTE_KEY, Lake(spark, lake_dir), "route_stats"
    )
