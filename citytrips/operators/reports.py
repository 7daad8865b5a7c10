"""Business reports on the fact table. Trips are aggregated by id before joining dimension labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hour,
    row_number,
    to_date,
    try_divide,
)

from citytrips.functions import money
from citytrips.functions.times import hour_start, month_start, time_features
from citytrips.operators.zones import with_borough
from citytrips.runtime import broadcast_if_small
from citytrips.schemas import (
    PAYMENT_TYPES,
    RATE_CODES,
    ROUTE_KEY,
    VENDORS,
    ZONES,
    Dimensions,
)

CODE_LABELS = {"vendor": VENDORS, "payment": PAYMENT_TYPES, "rate": RATE_CODES}

DEMAND_GROUP_KEYS = ("pickup_date", "pickup_hour", "borough")
# Aggregate functions for merging two ``demand_totals`` results.
DEMAND_MERGE_AGGS = {"trips": F.sum, "cents": F.sum}


def _trips_and_cents() -> tuple[Column, Column]:
    return count("*").alias("trips"), F.sum(money.cents("total_amount")).alias("cents")


def _with_code_labels(df: DataFrame, dimensions: Dimensions) -> DataFrame:
    for name, dimension in CODE_LABELS.items():
        codes = broadcast_if_small(dimensions[dimension])
        labels = codes.select(dimension.key, col(dimension.label).alias(name))
        df = df.join(labels, dimension.key, "left")
    return df


def denormalize_trips(trips: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Replace foreign keys with dimension labels. Null or unmatched keys produce null labels."""
    df = _with_code_labels(trips, dimensions)
    df = with_borough(
        df, dimensions, "pu_location_id", "pu_borough", "pu_zone", how="left"
    )
    df = with_borough(
        df, dimensions, "do_location_id", "do_borough", "do_zone", how="left"
    )
    return df.select(
        *("trip_id", "pickup_datetime", "dropoff_datetime"),
        *("passenger_count", "trip_distance", "total_amount"),
        *CODE_LABELS,
        *("pu_zone", "pu_borough", "do_zone", "do_borough"),
    )


def flows_between_boroughs(trips: DataFrame, geography: Dimensions) -> DataFrame:
    """Compute trip count, revenue, mean distance and share of origin pickups per borough pair."""
    routes = trips.groupBy(*ROUTE_KEY).agg(
        *_trips_and_cents(),
        count("trip_distance").alias("measured"),
        F.sum(money.cents("trip_distance")).alias("distance"),
    )
    routes = with_borough(routes, geography, "pu_location_id", "pu_borough")
    routes = with_borough(routes, geography, "do_location_id", "do_borough")
    flows = routes.groupBy("pu_borough", "do_borough").agg(
        F.sum("trips").alias("trips"),
        money.total("cents").alias("revenue"),
        try_divide(F.sum("distance"), F.sum("measured") * 100).alias("avg_distance"),
    )
    borough_pickups = F.sum("trips").over(Window.partitionBy("pu_borough"))
    return flows.withColumn("share", col("trips") / borough_pickups)


def monthly_revenue(trips: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Compute exact totals and monthly revenue share by month, vendor, payment type and rate code."""
    measures = {
        "fares": "fare_amount",
        "tips": "tip_amount",
        "tolls": "tolls_amount",
        "revenue": "total_amount",
    }
    code_keys = [dimension.key for dimension in CODE_LABELS.values()]
    totals = trips.groupBy(
        month_start("pickup_datetime").alias("pickup_month"), *code_keys
    ).agg(
        count("*").alias("trips"),
        *(
            money.total(money.cents(amount)).alias(name)
            for name, amount in measures.items()
        ),
    )
    month_total = F.sum("revenue").over(Window.partitionBy("pickup_month"))
    share = try_divide(col("revenue").cast("double"), month_total.cast("double"))
    return _with_code_labels(totals, dimensions).select(
        "pickup_month",
        *code_keys,
        *CODE_LABELS,
        "trips",
        *measures,
        share.alias("revenue_share"),
    )


def weekly_demand(trips: DataFrame) -> DataFrame:
    """Count trips per pickup zone, weekday and hour, flagging each zone's earliest peak hour."""
    hourly_totals = (
        trips.filter("pu_location_id IS NOT NULL")
        .withColumns(time_features("pickup_datetime"))
        .groupBy("pu_location_id", "pickup_day_of_week", "pickup_hour")
        .agg(*_trips_and_cents())
    )
    # After aggregation, each zone's window partition has at most 168 rows.
    zone_window = Window.partitionBy("pu_location_id")
    rank_window = zone_window.orderBy(
        desc("trips"), "pickup_day_of_week", "pickup_hour"
    )
    measures = {
        "avg_total": col("cents") / (col("trips") * 100),
        "share": col("trips") / F.sum("trips").over(zone_window),
        "is_peak": row_number().over(rank_window) == 1,
    }
    return hourly_totals.withColumns(measures).drop("cents")


def busiest_routes(trips: DataFrame, geography: Dimensions, top_n: int) -> DataFrame:
    """Return the ``top_n`` routes by trip count per pickup borough, breaking ties by lowest ids."""
    routes = trips.groupBy(*ROUTE_KEY).agg(*_trips_and_cents())
    destinations = broadcast_if_small(geography[ZONES]).select(
        col("zone_id").alias("do_location_id"), col("name").alias("do_zone")
    )
    rank = row_number().over(
        Window.partitionBy("borough").orderBy(desc("trips"), *ROUTE_KEY)
    )
    return (
        with_borough(routes, geography, zone_name="pu_zone")
        .join(destinations, "do_location_id")
        .withColumns({"place": rank, "revenue": money.cents_to_decimal(col("cents"))})
        .filter(col("place") <= top_n)
        .select(
            "borough", "place", *ROUTE_KEY, "pu_zone", "do_zone", "trips", "revenue"
        )
    )


def demand_totals(trips: DataFrame, geography: Dimensions) -> DataFrame:
    """Compute trip count and revenue in ``cents`` per day, hour and borough (null if unknown)."""
    enriched_df = with_borough(trips, geography, how="left").withColumns(
        {
            "pickup_date": to_date("pickup_datetime"),
            "pickup_hour": hour("pickup_datetime"),
        }
    )
    return enriched_df.groupBy(*DEMAND_GROUP_KEYS).agg(*_trips_and_cents())


def hourly_demand(trips: DataFrame, geography: Dimensions) -> DataFrame:
    """Count trips per clock hour and known borough. Supports batch and streaming input."""
    enriched_df = with_borough(trips.filter("pickup_datetime IS NOT NULL"), geography)
    by_hour_borough = enriched_df.groupBy(
        hour_start("pickup_datetime").alias("hour_start"), "borough"
    )
    return by_hour_borough.agg(count("*").alias("trips"))
