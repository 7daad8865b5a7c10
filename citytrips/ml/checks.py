"""Sanity checks that a price model must pass before use."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from citytrips.ml.model import PriceModel
from citytrips.ml.scoring import price_requests
from citytrips.operators.tallies import union_by_name
from citytrips.runtime import create_literal_df
from citytrips.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    PRICE_REQUESTS,
    STRING,
    build_schema,
    get_column_types,
)

CHECK_RESULTS_SCHEMA = build_schema(
    check_name=STRING, price_a=DOUBLE, price_b=DOUBLE, passed=BOOLEAN
)


class ProbeRequest(NamedTuple):
    """A synthetic price request for one passenger."""

    distance: float
    pickup_zone: int
    dropoff_zone: int
    pickup_time: str | None


class Check(NamedTuple):
    """One or two probe requests and a predicate that their prices must satisfy."""

    probes: tuple[ProbeRequest, ...]
    holds: Callable[..., bool]


# The checks run against every model, and the fixed timestamp they use as the current time.
REFERENCE_TIME = datetime(2026, 1, 27, 12, 0)
CHECKS = {
    "positive_price": Check(
        (ProbeRequest(2.5, 161, 237, "2026-01-27 12:00"),), lambda price: price > 0
    ),
    "distance": Check(
        (
            ProbeRequest(1.0, 161, 162, "2026-01-27 10:00"),
            ProbeRequest(10.0, 161, 162, "2026-01-27 10:00"),
        ),
        lambda short_trip_price, long_trip_price: long_trip_price > short_trip_price,
    ),
    "time_of_day": Check(
        (
            ProbeRequest(5.0, 161, 237, "2026-01-26 03:00"),
            ProbeRequest(5.0, 161, 237, "2026-01-26 18:00"),
        ),
        lambda night_price, evening_price: night_price != evening_price,
    ),
    "integer_input": Check(
        (ProbeRequest(5, 100, 100, None),), lambda price: price >= 0
    ),
}


def _predict_probe_prices(
    spark: SparkSession, model: PriceModel
) -> dict[ProbeRequest, float | None]:
    """Score all probes through the production request path, batched by distance data type."""
    probes = [probe for check in CHECKS.values() for probe in check.probes]
    batches = []
    for python_type, spark_type in ((float, DOUBLE), (int, INT)):
        rows = [
            (
                request_id,
                REFERENCE_TIME,
                p.distance,
                p.pickup_zone,
                p.dropoff_zone,
                1,
                p.pickup_time,
            )
            for request_id, p in enumerate(probes)
            if isinstance(p.distance, python_type)
        ]
        schema = build_schema(
            **(get_column_types(PRICE_REQUESTS) | {"distance": spark_type})
        )
        batches.append(create_literal_df(spark, rows, schema))
    predictions = price_requests(model, union_by_name(batches), price_on_error=None)
    return {probes[row.request_id]: row.price for row in predictions.collect()}


def check_model(spark: SparkSession, model: PriceModel | None) -> DataFrame:
    """Return one result row per check. A model that failed to load (``None``) fails every check."""
    prices = _predict_probe_prices(spark, model) if model is not None else {}
    results = [("model_exists", None, None, model is not None)]
    for name, check in CHECKS.items():
        check_prices = [prices.get(probe) for probe in check.probes]
        price_a, price_b = (*check_prices, None)[:2]
        results.append(
            (
                name,
                price_a,
                price_b,
                None not in check_prices and check.holds(*check_prices),
            )
        )
    return create_literal_df(spark, results, CHECK_RESULTS_SCHEMA)
