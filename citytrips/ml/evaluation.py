"""Evaluate the price model overall and by tree, segment, depth and date.

Functions take deduplicated rows with a ``copies`` count (see ``splits``) unless noted otherwise,
so each distinct trip is scored only once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial
from statistics import fmean

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, sqrt, try_divide

from citytrips.functions.times import pickup_date
from citytrips.ml.forest import (
    PackedTrainingData,
    ForestSettings,
    prepare_shared_bootstrap,
    fit_forest,
    fitting_rows,
    read_nodes,
)
from citytrips.ml.model import PriceModel
from citytrips.ml.splits import (
    TrainTestSplit,
    split_train_test,
    held_out_copies,
    with_split,
)
from citytrips.operators.copies import count_copies
from citytrips.operators.tallies import position_range, union_by_name
from citytrips.operators.zones import with_borough
from citytrips.runtime import (
    run_concurrently,
    create_literal_df,
    materialize,
    scratch_folder,
)
from citytrips.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    FEATURES,
    INT,
    STRING,
    TARGET,
    Dimensions,
    build_schema,
)
from citytrips.sources.model_store import Metrics

IMPORTANCES_SCHEMA = build_schema(feature=STRING, seq=INT, importance=DOUBLE, place=INT)
DEPTH_TRIALS_SCHEMA = build_schema(
    max_depth=INT,
    fold=INT,
    dataset_rows=BIGINT,
    fold_rows=BIGINT,
    rmse=DOUBLE,
    mean_rmse=DOUBLE,
    chosen=BOOLEAN,
)


def _trips() -> Column:
    return coalesce(F.sum("copies"), lit(0))


def _weighted_mean(value: Column) -> Column:
    return try_divide(F.sum(value * F.col("copies")), F.sum("copies"))


def _rmse(prediction: Column | float) -> Column:
    error = F.col(TARGET) - prediction
    return sqrt(_weighted_mean(error * error))


def errors_on(
    counted: DataFrame, *predictions: Column
) -> tuple[int, list[float | None]]:
    """Return the trip count and the RMSE of each prediction column."""
    prediction_cols = {f"_prediction_{i}": col for i, col in enumerate(predictions)}
    scored_df = counted.withColumns(prediction_cols)
    trip_count, *rmses = scored_df.agg(
        _trips(), *(_rmse(F.col(name)) for name in prediction_cols)
    ).first()
    return trip_count, rmses


def _fit_price_model(
    train_data: PackedTrainingData, settings: ForestSettings, path: str = ""
) -> PriceModel:
    spark = train_data.packed.sparkSession
    path = path or scratch_folder(spark, "forest")
    fit_forest(train_data, path, settings)
    return PriceModel(spark, path)


def fit_and_evaluate(
    rows: TrainTestSplit,
    path: str,
    settings: ForestSettings,
    prepared_data: PackedTrainingData | None = None,
) -> Metrics:
    """Fit a forest on the training split, save it to ``path`` and evaluate the reloaded model.

    The baseline is the RMSE of always predicting the mean training price. Pass ``prepared_data``
    to reuse an existing ``fitting_rows`` result for the training split.
    """
    train_data = prepared_data or fitting_rows(rows.fitted, settings)
    model = _fit_price_model(train_data, settings, path)
    test_count, rmses = errors_on(
        rows.held_out, model.prediction(), lit(train_data.mean_price)
    )
    return Metrics(
        train_data.trips + test_count, train_data.trips, test_count, model.trees, *rmses
    )


def residuals(model: PriceModel, counted: DataFrame) -> DataFrame:
    """Return every trip with its ``split``, prediction and residual (actual minus predicted)."""
    scored_df = with_split(counted.withColumn("predicted", model.prediction()))
    residual_expr = f"{TARGET} - predicted AS residual"
    return scored_df.selectExpr(*FEATURES, TARGET, "split", "predicted", residual_expr)


def errors_by_tree_count(model: PriceModel, counted: DataFrame) -> DataFrame:
    """Compute the test RMSE of each tree and of the ensemble up to it, in one scoring pass."""
    predict_per_tree = model.voter()
    tree_indices = np.arange(model.trees)

    def sum_squared_errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            test_batch = batch[batch["held_out"] > 0]
            weights = test_batch["held_out"].to_numpy()
            predictions = np.array(
                list(predict_per_tree(test_batch[list(FEATURES)].to_numpy(float)))
            )
            tree_errors = predictions - test_batch[TARGET].to_numpy()
            ensemble_errors = tree_errors.cumsum(axis=0) / (tree_indices[:, None] + 1)
            counts = {
                "position": tree_indices,
                "rows": batch["copies"].sum(),
                "tested": weights.sum(),
            }
            sse = {
                "tree": tree_errors**2 @ weights,
                "forest": ensemble_errors**2 @ weights,
            }
            yield pd.DataFrame(counts | sse)

    partial_sums_df = counted.withColumn("held_out", held_out_copies()).mapInPandas(
        sum_squared_errors,
        "position int, rows long, tested long, tree double, forest double",
    )
    return (
        union_by_name(
            [partial_sums_df, position_range(counted.sparkSession, model.trees)]
        )
        .groupBy(expr("position + 1 AS trees"))
        .agg(
            expr("coalesce(sum(rows), 0) AS dataset_rows"),
            expr("coalesce(sum(tested), 0) AS test_rows"),
            expr("sqrt(try_divide(sum(tree), sum(tested))) AS tree_rmse"),
            expr("sqrt(try_divide(sum(forest), sum(tested))) AS forest_rmse"),
        )
    )


def errors_by_segment(
    model: PriceModel, counted: DataFrame, geography: Dimensions
) -> DataFrame:
    """Compute test errors by pickup borough and hour. Training rows are counted but not scored.

    ``counted`` is read twice, so it should be checkpointed.
    """
    errors_df = split_train_test(counted).held_out.withColumn(
        "error", model.prediction() - F.col(TARGET)
    )
    combined_df = union_by_name(
        [errors_df, counted.withColumnRenamed("copies", "all_copies")]
    )
    error = F.col("error")
    return (
        with_borough(combined_df, geography, how="left")
        .groupBy("borough", "pickup_hour")
        .agg(
            F.sum("all_copies").alias("dataset_rows"),
            _trips().alias("test_rows"),
            _weighted_mean(error).alias("bias"),
            _weighted_mean(F.abs(error)).alias("mae"),
            sqrt(_weighted_mean(error * error)).alias("rmse"),
        )
    )


def feature_importances(spark: SparkSession, forest_path: str) -> DataFrame:
    """Rank features by their share of each tree's impurity reduction, averaged across trees."""
    splits_df = read_nodes(spark, forest_path).where("feature >= 0")
    gain_share = try_divide(
        "error_removed", F.sum("error_removed").over(Window.partitionBy("tree"))
    )
    per_feature_df = (
        splits_df.withColumn("share", gain_share)
        .dropna()
        .groupBy("feature")
        .sum("share")
    )
    totals = dict(per_feature_df.collect())
    importances = [
        totals.get(i, 0.0) / (sum(totals.values()) or 1.0) for i in range(len(FEATURES))
    ]
    ranking = sorted(range(len(FEATURES)), key=lambda i: -importances[i])
    rows = [
        (name, i, importances[i], ranking.index(i) + 1)
        for i, name in enumerate(FEATURES)
    ]
    return create_literal_df(spark, rows, IMPORTANCES_SCHEMA)


def compare_depths(
    counted: DataFrame, depths: Sequence[int], folds: int, settings: ForestSettings
) -> DataFrame:
    """Cross-validate each depth on the same folds and mark the lowest mean RMSE as ``chosen``.

    Ties go to the smallest depth. A shallower forest is a truncation of the deepest one, so each
    fold needs only one fit.
    """
    spark, depths = counted.sparkSession, sorted(set(depths))
    deepest_settings = replace(settings, max_depth=depths[-1])
    fold_splits = [split_train_test(counted, fold, folds) for fold in range(folds)]
    train_sets = prepare_shared_bootstrap(
        [split.fitted for split in fold_splits], settings
    )

    def evaluate_fold(fold: int) -> tuple[int, list[float | None]]:
        model = _fit_price_model(train_sets[fold], deepest_settings)
        return errors_on(fold_splits[fold].held_out, *map(model.prediction, depths))

    # Run folds concurrently: one fit idles the cluster between levels and holds no cluster memory.
    results = run_concurrently(
        spark, [partial(evaluate_fold, fold) for fold in range(folds)]
    )
    fold_sizes, rmses_by_fold = zip(*results, strict=True)
    if 0 in fold_sizes:
        raise ValueError(f"There are too few trips for {folds} folds")
    rmses_by_depth = dict(zip(depths, zip(*rmses_by_fold, strict=True), strict=True))
    best_depth = min(depths, key=lambda depth: fmean(rmses_by_depth[depth]))
    rows = [
        (
            depth,
            fold,
            sum(fold_sizes),
            fold_sizes[fold],
            rmse,
            fmean(rmses),
            depth == best_depth,
        )
        for depth, rmses in rmses_by_depth.items()
        for fold, rmse in enumerate(rmses)
    ]
    return create_literal_df(spark, rows, DEPTH_TRIALS_SCHEMA)


def backtest(rows: DataFrame, cutoff: str, settings: ForestSettings) -> DataFrame:
    """Train on trips picked up before ``cutoff`` and return the daily RMSE on the rest.

    ``rows`` must be unaggregated training rows that include ``pickup_datetime``.
    """
    is_before_cutoff = F.col("pickup_datetime") < lit(cutoff).cast("timestamp_ntz")
    train_df = materialize(
        count_copies(rows.where(is_before_cutoff).drop("pickup_datetime"))
    )
    train_data = fitting_rows(train_df, settings)
    model = _fit_price_model(train_data, settings)
    test_df = rows.where(~is_before_cutoff).withColumns(
        {"copies": lit(1), "price": model.prediction()}
    )
    return test_df.groupBy(pickup_date()).agg(
        lit(train_data.trips).cast("long").alias("train_rows"),
        _trips().alias("test_rows"),
        _rmse(train_data.mean_price).alias("baseline_rmse"),
        _rmse(F.col("price")).alias("rmse"),
    )
