"""Streaming jobs that deduplicate incoming price requests and process each one once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citytrips.ml import scoring
from citytrips.operators.routes import RouteHistory, is_atypical
from citytrips.plans import stages
from citytrips.sources.inputs import Inputs
from citytrips.sources.lake import Lake
from citytrips.streaming import sinks

ALERT_COLUMNS = (
    *("request_id", "requested_at", "pu_loc", "do_loc", "distance"),
    *("has_history", "min_distance", "max_distance"),
)


def stream_atypical_requests(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Emit one alert for each request whose distance is atypical for its route."""
    inputs = Inputs(spark, data_dir, lake_dir)
    route_history = RouteHistory(inputs.history())
    requests_df = route_history.attach(
        inputs.stream("price_requests"), "pu_loc", "do_loc"
    )
    atypical_df = requests_df.filter(is_atypical("distance"))
    return sinks.append_once_per_request(
        atypical_df,
        lambda df: df.select(*ALERT_COLUMNS),
        Lake(spark, lake_dir),
        "distance_alerts",
    )


def stream_score_requests(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Score each request once, using the model loaded when the stream starts."""
    model = stages.load_model(spark, data_dir, lake_dir)
    requests_df = Inputs(spark, data_dir).stream("price_requests")

    def score_requests(df: DataFrame) -> DataFrame:
        return scoring.price_requests(model, df).select(
            *scoring.RESPONSE_COLUMNS, "requested_at"
        )

    responses_df = sinks.append_once_per_request(
        requests_df, score_requests, Lake(spark, lake_dir), "price_answers"
    )
    return responses_df.drop("requested_at")
