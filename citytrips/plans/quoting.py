"""Pricing service jobs that validate and score price requests and quote forms.

Jobs that need the model load it from ``lake_dir``; see ``stages.get_serving_model``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citytrips.ml import scoring
from citytrips.ml.model import PriceModel
from citytrips.operators import requests
from citytrips.operators.routes import RouteHistory, distance_stats
from citytrips.operators.zones import list_zone_names
from citytrips.plans import stages
from citytrips.runtime import spread
from citytrips.schemas import FEATURES, ZONES
from citytrips.sources.inputs import Inputs
from citytrips.sources.lake import Lake

# Outlier threshold for the gap between a total and its predicted price, in multiples of the RMSE.
OUTLIER_RMSE_MULTIPLIER = 3


def zone_lookup(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build a sorted lookup that maps each zone name to one id, even for duplicate names."""
    return list_zone_names(Inputs(spark, data_dir, lake_dir).dimension(ZONES))


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the six model features from price requests, with an error code for invalid ones."""
    features_df = requests.with_model_inputs(
        Inputs(spark, data_dir).table("price_requests")
    )
    return features_df.select("request_id", *FEATURES, "pickup_at", "error")


def request_checks(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Flag requests whose distance is atypical for their route or outside the form's limits."""
    inputs = Inputs(spark, data_dir, lake_dir)
    return requests.check_requests(
        inputs.table("price_requests"), RouteHistory(inputs.history())
    )


def form_inputs(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Resolve quote forms into validated inputs: zone ids, distance and pickup timestamp."""
    inputs = Inputs(spark, data_dir, lake_dir)
    forms_df = inputs.table("quote_forms")
    zones_df = inputs.dimension(ZONES)
    return requests.resolve_forms(forms_df, zones_df, RouteHistory(inputs.history()))


def score_price_requests(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Score requests with the saved model. Invalid requests get an error code and a price of 0."""
    model = stages.load_model(spark, data_dir, lake_dir)
    requests_df = spread(Inputs(spark, data_dir).table("price_requests"))
    return scoring.price_requests(model, requests_df).select(*scoring.RESPONSE_COLUMNS)


def quote_trip_forms(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Predict a price for each quote form, with a warning if its distance is atypical."""
    if Inputs(spark, data_dir, lake_dir).dimension(ZONES).isEmpty():
        raise ValueError("The zone list is empty, so no form can be answered")
    model = stages.load_model(spark, data_dir, lake_dir)
    return scoring.quote_forms(model, form_inputs(spark, data_dir, lake_dir))


def route_price_table(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, weekday: int = 0
) -> DataFrame:
    """Publish the form's default quote for every known route at every hour of ``weekday``."""
    model = stages.load_model(spark, data_dir, lake_dir)
    routes_df = distance_stats(Inputs(spark, data_dir, lake_dir).history())
    prices_df = scoring.price_routes(model, routes_df, weekday)
    return Lake(spark, lake_dir).publish("marts/route_prices", prices_df)


def score_trip_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Score historical trips and flag totals that are outliers relative to the predicted price."""
    serving_model = stages.get_serving_model(spark, data_dir, lake_dir)
    rmse = serving_model.metrics().first().rmse
    threshold = None if rmse is None else OUTLIER_RMSE_MULTIPLIER * rmse
    trips_df = spread(Inputs(spark, data_dir, lake_dir).history())
    return scoring.flag_unusual_totals(
        PriceModel(spark, serving_model.forest_path), trips_df, threshold
    )
