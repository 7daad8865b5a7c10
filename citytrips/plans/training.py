"""Jobs that train, save and evaluate the price model."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from citytrips.functions.money import format_dollars
from citytrips.ml import baselines, evaluation
from citytrips.ml.checks import check_model
from citytrips.ml.drift import distribution_shift
from citytrips.ml.features import training_rows
from citytrips.ml.forest import (
    DEFAULT_FOREST,
    ForestSettings,
    EmptyTrainingSetError,
    prepare_shared_bootstrap,
)
from citytrips.ml.model import PriceModel
from citytrips.ml.promotion import promote_if_better
from citytrips.ml.splits import TrainTestSplit, split_train_test, with_split
from citytrips.operators.cleaning import clean, clean_and_flag
from citytrips.operators.copies import count_copies
from citytrips.plans import stages
from citytrips.runtime import run_concurrently
from citytrips.sources.inputs import Inputs
from citytrips.sources.lake import Lake
from citytrips.sources.model_store import SavedModel

logger = logging.getLogger(__name__)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's six features and target from the delivery's trips, excluding outliers."""
    return training_rows(clean(Inputs(spark, data_dir).raw_trips()))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark a reproducible random 20% of the training set as held out."""
    return with_split(count_copies(training_set(spark, data_dir)))


def train_price_model(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Train the price model on the silver layer, save it, and return its metrics."""
    inputs = Inputs(spark, data_dir)
    lake = Lake(spark, lake_dir)
    store = (
        lake.models()
        if lake_dir
        else stages.get_application_model_store(inputs, settings)
    )
    stages.train_and_publish_model(
        store, lake.silver().replace(clean_and_flag(inputs.raw_trips())), settings
    )
    return store.serving().metrics().withColumn("rmse_text", format_dollars("rmse"))


def check_price_model(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the five behavioural checks on the saved model and return one result per check.

    With ``strict``, any failed check raises so that the workflow stops. A model that cannot be
    loaded fails every check, whereas training errors propagate to the caller.
    """
    store = stages.resolve_model_store(spark, data_dir, lake_dir)
    try:
        model = PriceModel(spark, store.serving().forest_path)
    except (FileNotFoundError, ValueError, PySparkException, Py4JJavaError):
        logger.exception("The price model does not load")
        model = None
    results_df = check_model(spark, model)
    if strict and (
        failed_checks := [
            row.check_name for row in results_df.collect() if not row.passed
        ]
    ):
        raise RuntimeError(
            f"The price model fails these checks: {', '.join(failed_checks)}"
        )
    return results_df


def price_model_residuals(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the saved model's prediction and residual for every training and test trip.

    Like the two jobs below, this expects the delivery the model was trained on.
    """
    model = stages.load_model(spark, data_dir, lake_dir)
    return evaluation.residuals(model, count_copies(training_set(spark, data_dir)))


def forest_growth_curve(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute the saved forest's test error by tree count, to show where gains level off."""
    model = stages.load_model(spark, data_dir, lake_dir)
    return evaluation.errors_by_tree_count(
        model, count_copies(training_set(spark, data_dir))
    )


def price_error_by_segment(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute the saved model's test error by pickup borough and hour."""
    model = stages.load_model(spark, data_dir, lake_dir)
    inputs = Inputs(spark, data_dir, lake_dir)
    weighted_df = stages.counted_training_rows(clean(inputs.raw_trips()))
    return evaluation.errors_by_segment(model, weighted_df, inputs.geography())


def price_feature_importance(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rank the saved model's six features by importance."""
    saved_model = stages.get_serving_model(spark, data_dir, lake_dir)
    return evaluation.feature_importances(spark, saved_model.forest_path)


def tune_price_model(
    spark: SparkSession,
    data_dir: str,
    depths: Sequence[int] = (4, 8, 12),
    folds: int = 3,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Tune the forest's tree depth by cross-validation."""
    weighted_df = stages.counted_training_rows(
        clean(Inputs(spark, data_dir).raw_trips())
    )
    return evaluation.compare_depths(weighted_df, depths, folds, settings)


def backtest_price_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2025-11-01 00:00",
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Simulate production use: train on trips before ``cutoff`` and evaluate later ones by day."""
    dataset_df = training_rows(
        clean(Inputs(spark, data_dir).raw_trips()), also=["pickup_datetime"]
    )
    return evaluation.backtest(dataset_df, cutoff, settings)


def promote_price_model(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Promote the delivery's model only if it outperforms the serving model and passes its checks.

    If the lake has no serving model, an initial one is trained on ``trip_history``. Using the
    lake's fact table would risk data leakage, as it may already contain both models' test trips.
    """
    inputs = Inputs(spark, data_dir)
    store = Lake(spark, lake_dir).models()
    delivery_split = split_train_test(
        stages.counted_training_rows(clean(inputs.raw_trips()))
    )
    if store.exists:
        candidate = stages.train_draft_model(store, delivery_split, settings)
        return promote_if_better(
            store, candidate, delivery_split.held_out, [candidate.name]
        )

    history_df = stages.counted_training_rows(inputs.table("trip_history"))
    packed_delivery = packed_history = None
    # An empty training set fails only its own fit below, so the other model is still saved.
    with suppress(EmptyTrainingSetError):
        packed_delivery, packed_history = prepare_shared_bootstrap(
            [delivery_split.fitted, history_df], settings
        )

    def train_and_publish_initial_model() -> SavedModel:
        split = TrainTestSplit(history_df, delivery_split.held_out)
        initial_model = store.draft()
        metrics = evaluation.fit_and_evaluate(
            split, initial_model.forest_path, settings, packed_history
        )
        initial_model.write_metrics(metrics._replace(dataset_rows=metrics.train_rows))
        store.publish(initial_model)
        return initial_model

    actions = [
        lambda: stages.train_draft_model(
            store, delivery_split, settings, packed_delivery
        )
    ]
    candidate, initial_model = run_concurrently(
        spark, [*actions, train_and_publish_initial_model]
    )
    return promote_if_better(
        store, candidate, delivery_split.held_out, [candidate.name, initial_model.name]
    )


def linear_price_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an interpretable linear model on the same features as a baseline for the forest."""
    return baselines.linear_fit(training_set(spark, data_dir))


def route_baseline_rmse(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Evaluate the baseline the model must beat: predicting each route's historical mean price."""
    history_df = Inputs(spark, data_dir, lake_dir).history()
    return baselines.route_mean_errors(training_set(spark, data_dir), history_df)


def feature_drift(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Measure feature and target drift between the historical trips and the delivery."""
    reference_df = training_rows(Inputs(spark, data_dir, lake_dir).history())
    return distribution_shift(reference_df, training_set(spark, data_dir))
