"""Baseline price models to compare the random forest against."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, isnull, lit, sqrt

from citytrips.functions import money
from citytrips.ml.features import PRICE_RANGE
from citytrips.runtime import create_literal_df, lookup_table
from citytrips.schemas import (
    BIGINT,
    DOUBLE,
    FEATURES,
    ROUTE_KEY,
    STRING,
    TARGET,
    build_schema,
)

LINEAR_TERMS_SCHEMA = build_schema(
    term=STRING, coefficient=DOUBLE, dataset_rows=BIGINT, rmse=DOUBLE
)


def route_mean_errors(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Compute hourly errors of the route mean baseline. Unseen routes use the global mean price."""
    valid_history = history.filter(col(TARGET).between(*PRICE_RANGE))
    agg_exprs = [F.count("*").alias("known"), F.sum(money.cents(TARGET)).alias("cents")]
    route_totals = lookup_table(valid_history.groupBy(*ROUTE_KEY).agg(*agg_exprs))
    global_mean = route_totals.agg(F.sum("cents") / (F.sum("known") * 100)).first()[0]
    error = coalesce(col("cents") / (col("known") * 100), lit(global_mean)) - col(
        TARGET
    )
    return (
        trips.join(route_totals, list(ROUTE_KEY), "left")
        .groupBy("pickup_hour")
        .agg(
            F.count("*").alias("trips"),
            count_if(isnull("known")).alias("fallback_trips"),
            sqrt(avg(error * error)).alias("rmse"),
            avg(F.abs(error)).alias("mae"),
        )
    )


def _solve_least_squares(covariance: np.ndarray) -> np.ndarray:
    """Solve for least-squares weights from a covariance matrix whose last column is the target.

    Features are scaled to unit variance for the solver, and constant features get zero weight.
    """
    std = np.sqrt(np.diag(covariance)[:-1])
    scale = np.divide(1.0, std, out=np.zeros_like(std), where=std > 0)
    correlation = covariance[:-1, :-1] * np.outer(scale, scale)
    return (
        np.linalg.lstsq(correlation, covariance[:-1, -1] * scale, rcond=1e-12)[0]
        * scale
        + 0.0
    )


def _compute_moments(
    df: DataFrame, columns: list[str]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Compute the row count, means and covariance matrix of ``columns`` in one aggregation.

    Plain sums of products run several times faster than ``covar_pop``. Values are shifted by the
    first row, which keeps the sums small and makes them exactly 0 for a constant column.
    """
    origin = df.select(columns).first()
    if origin is None:
        raise ValueError("There are no trips to fit the linear model on")
    shifted = df.select(
        [(col(name) - float(origin[name])).alias(name) for name in columns]
    )
    upper = np.triu_indices(len(columns))
    sums_sql = ", ".join(f"sum({name})" for name in columns)
    products_sql = ", ".join(
        f"sum({columns[i]} * {columns[j]})" for i, j in zip(*upper, strict=True)
    )
    totals = shifted.selectExpr(
        "count(*)", f"array({sums_sql})", f"array({products_sql})"
    )
    count, sums, product_sums = totals.first()
    products = np.zeros((len(columns), len(columns)))
    products[upper] = products.T[upper] = product_sums
    offsets = np.array(sums) / count
    return (
        count,
        offsets + np.array(origin),
        products / count - np.outer(offsets, offsets),
    )


def linear_fit(trips: DataFrame) -> DataFrame:
    """Fit an ordinary least squares regression of price on the six features, with an intercept.

    Both the coefficients and the RMSE are derived from the means and covariances.
    """
    count, means, covariance = _compute_moments(trips, [*FEATURES, TARGET])
    weights = _solve_least_squares(covariance)
    intercept = means[-1] - weights @ means[:-1]
    rmse = math.sqrt(max(0.0, covariance[-1, -1] - weights @ covariance[:-1, -1]))
    terms = zip(("intercept", *FEATURES), (intercept, *weights), strict=True)
    term_rows = [(term, float(weight), count, rmse) for term, weight in terms]
    return create_literal_df(trips.sparkSession, term_rows, LINEAR_TERMS_SCHEMA)
