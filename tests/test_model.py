"""Tests for training, saving, validating and promoting the price model."""

import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.errors import AnalysisException
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from citytrips.ml import bagging, evaluation, promotion
from citytrips.ml.checks import check_model
from citytrips.ml.evaluation import feature_importances, fit_and_evaluate
from citytrips.ml.forest import (
    ForestSettings,
    EmptyTrainingSetError,
    fit_forest,
    fitting_rows,
    read_nodes,
)
from citytrips.ml.model import PriceModel
from citytrips.ml.splits import TrainTestSplit, split_train_test
from citytrips.operators.copies import count_copies
from citytrips.plans import incremental, quoting, stages, training
from citytrips.schemas import FEATURES
from citytrips.sources.lake import Lake
from citytrips.streaming import requests
from tests import tables
from tests.compare import assert_same_rows, column_values, to_records
from tests.faults import Stopped, stop_at_commit


@pytest.fixture(scope="module")
def counted(spark, metered_dir):
    return count_copies(training.training_set(spark, metered_dir))


@pytest.fixture(scope="module")
def forest_path(spark, trained_lake):
    return Lake(spark, trained_lake).models().serving().forest_path


@pytest.fixture(scope="module")
def forest(spark, forest_path):
    return RandomForestRegressionModel.load(forest_path)


def test_forest_outperforms_mean_baseline_on_test_set(spark, sample_dir, trained_lake):
    saved_model = Lake(spark, trained_lake).models().serving()

    metrics = saved_model.metrics().first()
    model = PriceModel(spark, saved_model.forest_path)

    assert metrics.dataset_rows == training.training_set(spark, sample_dir).count()
    assert metrics.dataset_rows == metrics.train_rows + metrics.test_rows
    assert (metrics.trees, model.trees, model.depth) == (50, 50, 12)
    assert metrics.rmse < 0.3 * metrics.baseline_rmse
    assert saved_model.error_text() == f"{metrics.rmse:.2f} $"


def test_predictions_match_spark_ml(spark, sample_dir, forest_path, forest):
    df = quoting.request_features(spark, sample_dir).where("error IS NULL")
    df = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)
    df = forest.transform(df)

    scored_df = df.drop("features").withColumn(
        "price", PriceModel(spark, forest_path).prediction()
    )

    prices = scored_df.toArrow().to_pandas()
    assert list(prices.price) == pytest.approx(list(prices.prediction))


def test_feature_importances_match_spark_ml(spark, sample_dir, trained_lake, forest):
    expected = forest.featureImportances.toArray()

    ranking = training.price_feature_importance(
        spark, sample_dir, trained_lake
    ).toArrow()

    assert column_values(ranking, "feature") == list(FEATURES)
    assert column_values(ranking, "importance") == pytest.approx(expected)
    assert column_values(ranking, "place") == list(
        np.argsort(np.argsort(-expected)) + 1
    )
    assert expected[FEATURES.index("trip_distance")] > 0.5
    assert expected[FEATURES.index("passenger_count")] < 0.05


def test_fit_is_independent_of_partitioning_and_test_labels(
    spark, counted, small_forest, tmp_path
):
    split = split_train_test(counted)
    relabeled_df = split.held_out.withColumn("total_amount", lit(99))
    modified_split = TrainTestSplit(split.fitted.repartition(7), relabeled_df)

    original_metrics = fit_and_evaluate(split, f"{tmp_path}/usual", small_forest)
    modified_metrics = fit_and_evaluate(
        modified_split, f"{tmp_path}/changed", small_forest
    )

    assert_same_rows(
        *(read_nodes(spark, f"{tmp_path}/{name}") for name in ("usual", "changed"))
    )
    assert modified_metrics.rmse > 10 * original_metrics.rmse


def test_truncated_forest_matches_shallower_forest(
    spark, counted, small_forest, tmp_path
):
    dataset = fitting_rows(counted)
    fit_forest(dataset, f"{tmp_path}/deep", small_forest)
    fit_forest(dataset, f"{tmp_path}/shallow", replace(small_forest, max_depth=3))

    truncated = PriceModel(spark, f"{tmp_path}/deep").prediction(depth=3)
    shallow = PriceModel(spark, f"{tmp_path}/shallow").prediction()

    assert counted.select(F.max(F.abs(truncated - shallow))).first()[0] < 1e-9


def test_fitting_rows_expands_duplicates_and_preserves_labels(counted):
    df = counted.withColumn("copies", expr("if(trip_distance < 0.35, 500, 4 * copies)"))

    dataset = fitting_rows(df)

    assert dataset.rows.columns == ["features", "label"]
    assert dataset.rows.count() == dataset.trips > 10_000
    by_label = df.groupBy(col("total_amount").alias("label"))
    assert_same_rows(
        dataset.rows.groupBy("label").count(),
        by_label.agg(F.sum("copies").alias("count")),
    )


def test_fit_is_independent_of_cluster_size(
    spark, counted, small_forest, tmp_path, configure, monkeypatch
):
    df = counted.withColumn("copies", 15 * col("copies"))

    for slots in (2, 16):
        monkeypatch.setattr(SparkContext, "defaultParallelism", slots)
        configure({"spark.sql.shuffle.partitions": str(slots)})
        fit_forest(fitting_rows(df), f"{tmp_path}/{slots}", small_forest)

    assert_same_rows(*(read_nodes(spark, f"{tmp_path}/{slots}") for slots in (2, 16)))


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda nodes: nodes.filter(pc.field("treeID") > 0), "50 whole trees"),
        (lambda nodes: nodes.rename_columns({"treeID": "treeNumber"}), "has no tree"),
    ],
    ids=["lost_tree", "renamed_field"],
)
def test_rejects_malformed_forest(spark, forest_path, tmp_path, damage, complaint):
    shutil.copytree(f"{forest_path}/metadata", tmp_path / "metadata")
    pq.write_to_dataset(damage(pq.read_table(f"{forest_path}/data")), tmp_path / "data")

    with pytest.raises(Exception, match=complaint):
        PriceModel(spark, str(tmp_path))


def test_rejects_split_on_unknown_feature(spark, forest_path, tmp_path):
    # Simulate corruption by giving splits on the last feature an out-of-range index.
    bad_index = expr(
        "if(nodeData.split.featureIndex = 5, 6, nodeData.split.featureIndex)"
    )
    corrupt_node = col("nodeData").withField("split.featureIndex", bad_index)
    nodes = spark.read.parquet(f"{forest_path}/data")
    nodes.withColumn("nodeData", corrupt_node).write.parquet(f"{tmp_path}/data")
    shutil.copytree(f"{forest_path}/metadata", tmp_path / "metadata")

    with pytest.raises(ValueError, match="a feature that trips do not have"):
        PriceModel(spark, str(tmp_path))


def test_model_check_raises_on_missing_input(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        training.check_price_model(spark, str(tmp_path / "absent"))


def test_rejects_forest_too_large_to_broadcast():
    with pytest.raises(ValueError, match="room for"):
        ForestSettings(max_depth=20)


def test_full_forest_passes_all_checks(spark, sample_dir, trained_lake):
    results = to_records(training.check_price_model(spark, sample_dir, trained_lake))

    checks = {result["check_name"]: result for result in results}
    assert len(checks) == 5 and all(check["passed"] for check in checks.values())
    assert 2.5 <= checks["distance"]["price_a"] < checks["distance"]["price_b"] <= 200


def test_flat_fare_fails_two_checks_with_zero_importances(
    spark, counted, small_forest, tmp_path
):
    flat_fare_df = counted.withColumn("total_amount", lit(10.0))
    fit_forest(fitting_rows(flat_fare_df), f"{tmp_path}/flat", small_forest)

    checks = check_model(spark, PriceModel(spark, f"{tmp_path}/flat"))

    assert column_values(checks.where("NOT passed"), "check_name") == [
        "distance",
        "time_of_day",
    ]
    ranking = feature_importances(spark, f"{tmp_path}/flat")
    assert ranking.select("importance", "place").collect() == [
        (0, n) for n in range(1, 7)
    ]


def test_missing_or_corrupt_model_fails_all_checks(
    spark, metered_dir, lake_dir, forest_path
):
    assert (
        column_values(
            training.check_price_model(spark, metered_dir, lake_dir), "passed"
        )
        == [False] * 5
    )

    store = Lake(spark, lake_dir).models()
    corrupt_model = store.draft()
    shutil.copytree(f"{forest_path}/metadata", f"{corrupt_model.forest_path}/metadata")
    nodes_dir = Path(corrupt_model.forest_path, "data")
    nodes_dir.mkdir(parents=True)
    # Simulate a corrupt Parquet file.
    (nodes_dir / "part-0.parquet").write_text("not a Parquet file")
    store.publish(corrupt_model)

    assert (
        column_values(
            training.check_price_model(spark, metered_dir, lake_dir), "passed"
        )
        == [False] * 5
    )


@pytest.mark.parametrize(
    "job",
    [
        quoting.score_price_requests,
        quoting.quote_trip_forms,
        requests.stream_score_requests,
    ],
)
def test_scoring_without_saved_model_raises_clear_error(
    spark, metered_dir, lake_dir, job
):
    with pytest.raises(FileNotFoundError, match="train one first"):
        job(spark, metered_dir, lake_dir)


def test_training_replaces_model_atomically(spark, metered_dir, lake_dir, small_forest):
    training.train_price_model(spark, metered_dir, lake_dir, small_forest)
    new_settings = replace(small_forest, trees=2)

    with stop_at_commit("price_model"), pytest.raises(Stopped):
        training.train_price_model(spark, metered_dir, lake_dir, new_settings)
    assert stages.load_model(spark, metered_dir, lake_dir).trees == 4

    metrics = training.train_price_model(
        spark, metered_dir, lake_dir, new_settings
    ).first()
    assert stages.load_model(spark, metered_dir, lake_dir).trees == metrics.trees == 2
    assert metrics.rmse_text == f"{metrics.rmse:.2f} $"


def test_candidate_is_promoted_only_if_rmse_improves(
    spark, metered_dir, lake_dir, small_forest
):
    store = Lake(spark, lake_dir).models()

    old, new = training.promote_price_model(
        spark, metered_dir, lake_dir, small_forest
    ).collect()

    assert (old.dataset_rows, new.dataset_rows, old.test_rows) == (
        1500,
        3000,
        new.test_rows,
    )
    assert new.rmse < old.rmse and (old.serving, new.serving) == (False, True)
    assert store.serving().metrics().first().rmse == pytest.approx(new.rmse)

    promoted = store.serving().name
    rerun_df = training.promote_price_model(spark, metered_dir, lake_dir, small_forest)
    assert (
        column_values(rerun_df, "serving") == [True, False]
        and store.serving().name == promoted
    )


def test_candidate_with_failed_check_is_not_promoted(
    spark, tmp_path, lake_dir, small_forest
):
    trips = tables.metered_trips(300)
    data_dir = tables.write(
        tmp_path / "data",
        raw_trips=[tables.raw_trip(**trip | {"total_amount": 10.0}) for trip in trips],
        trip_history=[
            tables.stored_trip(trip_id, **trip) for trip_id, trip in enumerate(trips)
        ],
    )

    old, new = training.promote_price_model(
        spark, data_dir, lake_dir, small_forest
    ).collect()

    assert new.rmse < old.rmse and new.checks_passed == 3
    assert (old.serving, new.serving) == (True, False)


def test_promotion_result_is_unchanged_after_loading_delivery(
    spark, metered_dir, lake_dir, small_forest
):
    before = training.promote_price_model(spark, metered_dir, settings=small_forest)

    incremental.append_new_trips(spark, metered_dir, lake_dir)

    after = training.promote_price_model(spark, metered_dir, lake_dir, small_forest)
    assert_same_rows(after, before)


def test_promotion_shares_bootstrap_and_scores_each_model_once(
    spark, metered_dir, small_forest, tmp_path, monkeypatch
):
    draw_calls, draw_fn = [], bagging._draws
    monkeypatch.setattr(
        bagging, "_draws", lambda *args: draw_calls.append(args) or draw_fn(*args)
    )
    score_calls, score_fn = [], evaluation.errors_on
    for module in (evaluation, promotion):
        monkeypatch.setattr(
            module, "errors_on", lambda *args: score_calls.append(1) or score_fn(*args)
        )

    result = training.promote_price_model(spark, metered_dir, settings=small_forest)

    assert (len(draw_calls), len(score_calls)) == (1, 2)
    delivery_split = split_train_test(
        count_copies(training.training_set(spark, metered_dir))
    )
    history_df = spark.read.parquet(f"{metered_dir}/trip_history.parquet")
    history_split = TrainTestSplit(
        stages.counted_training_rows(history_df), delivery_split.held_out
    )
    for row, split in zip(
        result.collect(), (history_split, delivery_split), strict=True
    ):
        expected = fit_and_evaluate(split, f"{tmp_path}/{row.model}", small_forest)
        assert (row.test_rows, row.rmse) == (
            expected.test_rows,
            pytest.approx(expected.rmse, rel=1e-12),
        )


def test_empty_delivery_fails_promotion_and_keeps_history_model_serving(
    spark, tmp_path, lake_dir, small_forest
):
    data_dir = tables.write(tmp_path / "data", trip_history=[tables.stored_trip(1)])

    with pytest.raises(EmptyTrainingSetError):
        training.promote_price_model(spark, data_dir, lake_dir, small_forest)

    assert Lake(spark, lake_dir).models().serving().metrics().first().dataset_rows == 1
