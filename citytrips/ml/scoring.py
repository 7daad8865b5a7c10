"""Predict prices for requests, forms, routes and stored trips."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lit,
    rint,
    sequence,
    when,
)

from citytrips.functions.money import format_dollars
from citytrips.functions.rules import any_of
from citytrips.functions.times import time_features
from citytrips.ml.model import PriceModel
from citytrips.operators.requests import DEFAULT_PASSENGERS, with_model_inputs
from citytrips.operators.routes import is_atypical
from citytrips.runtime import create_literal_df, task_slots
from citytrips.schemas import FEATURES, PRICE_REQUESTS, ROUTE_KEY

RESPONSE_COLUMNS = (
    "request_id",
    "distance",
    "pickup_hour",
    "pickup_day_of_week",
    "error",
    "price",
)


def with_price(model: PriceModel, df: DataFrame, is_scorable: Column) -> DataFrame:
    """Add ``price``: the prediction rounded half-even to cents, or null unless ``is_scorable``."""
    return df.withColumn(
        "price", when(is_scorable, rint(model.prediction() * 100) / 100)
    )


def price_requests(
    model: PriceModel, requests_df: DataFrame, price_on_error: float | None = 0.0
) -> DataFrame:
    """Add the model inputs, ``error`` and ``price``. Invalid requests do not fail the batch."""
    priced_df = with_price(model, with_model_inputs(requests_df), isnull("error"))
    return priced_df.withColumn("price", coalesce("price", lit(price_on_error)))


def predict_trip_price(
    spark: SparkSession,
    model: PriceModel,
    distance: float,
    pickup_zone: int,
    dropoff_zone: int,
    passengers: int | None = None,
    pickup_time: str | datetime | None = None,
) -> float:
    """Predict the price of a single trip, defaulting to one passenger and the current time."""
    if isinstance(pickup_time, datetime):
        pickup_time = pickup_time.strftime("%Y-%m-%d %H:%M:%S")
    request = (
        0,
        datetime.now(),
        distance,
        pickup_zone,
        dropoff_zone,
        passengers,
        pickup_time,
    )
    response = price_requests(
        model, create_literal_df(spark, [request], PRICE_REQUESTS)
    ).first()
    if response.error:
        raise ValueError(f"The trip cannot be priced: {response.error}")
    return response.price


def quote_forms(model: PriceModel, resolved_df: DataFrame) -> DataFrame:
    """Return a quote per resolved form, with a price and atypical-distance flag if it is ``ok``."""
    feature_cols = {
        "trip_distance": col("distance"),
        "pu_location_id": col("pu_id"),
        "do_location_id": col("do_id"),
        "passenger_count": col("passengers"),
        **time_features("pickup_at"),
    }
    is_valid = col("status") == "ok"
    return with_price(model, resolved_df.withColumns(feature_cols), is_valid).select(
        *(
            "form_id",
            "pu_id",
            "do_id",
            "distance",
            "day_name",
            "pickup_hour",
            "status",
            "price",
        ),
        format_dollars("price").alias("price_text"),
        when(is_valid, is_atypical("distance")).alias("atypical"),
    )


def price_routes(
    model: PriceModel, route_stats_df: DataFrame, weekday: int
) -> DataFrame:
    """Price each route at its mean distance for one passenger, for every hour of ``weekday``."""
    if weekday not in range(7):
        raise ValueError(f"weekday must be 0 (Monday) to 6 (Sunday), not {weekday!r}")
    feature_cols = {
        "trip_distance": col("avg_distance"),
        "passenger_count": lit(DEFAULT_PASSENGERS),
        "pickup_day_of_week": lit(weekday),
    }
    route_hours_df = (
        route_stats_df.repartition(task_slots(route_stats_df.sparkSession))
        .withColumn("pickup_hour", explode(sequence(lit(0), lit(23))))
        .withColumns(feature_cols)
    )
    priced_df = with_price(model, route_hours_df, lit(True))
    return priced_df.select(
        *ROUTE_KEY, "pickup_hour", col("trip_distance").alias("distance"), "price"
    )


def flag_unusual_totals(
    model: PriceModel, trips_df: DataFrame, threshold: float | None
) -> DataFrame:
    """Score stored trips and flag totals that differ from the prediction by over ``threshold``."""
    features_df = trips_df.withColumns(time_features("pickup_datetime")).withColumns(
        {
            "scorable": ~any_of(map(isnull, FEATURES)),
            "threshold": lit(threshold).cast("double"),
        }
    )
    is_unusual = F.abs(col("total_amount") - col("price")) > col("threshold")
    return with_price(model, features_df, col("scorable")).select(
        *("trip_id", "trip_distance", "total_amount", "scorable", "price", "threshold"),
        is_unusual.alias("unusual"),
    )
