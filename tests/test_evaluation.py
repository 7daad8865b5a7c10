"""Tests that check model evaluation reports against metrics recomputed per trip."""

from datetime import datetime
from threading import Barrier

import numpy as np
import pytest
from pyspark import SparkContext

from citytrips.ml import bagging, evaluation
from citytrips.ml.baselines import linear_fit
from citytrips.ml.splits import split_train_test
from citytrips.operators.copies import count_copies
from citytrips.plans import stages, training, training_sql
from citytrips.runtime import scratch_folder
from citytrips.schemas import FEATURES
from citytrips.sources.lake import Lake
from tests import tables
from tests.compare import assert_same_rows, column_values, run_sql


@pytest.fixture(scope="module")
def residuals(spark, sample_dir, trained_lake):
    return training.price_model_residuals(spark, sample_dir, trained_lake).toArrow()


@pytest.fixture
def trips(residuals):
    return residuals.to_pandas()


def rms(errors):
    return np.sqrt(np.mean(np.square(errors), axis=0))


def test_residuals_match_split_and_saved_metrics(
    spark, sample_dir, trained_lake, residuals, trips
):
    metrics = Lake(spark, trained_lake).models().serving().metrics().first()
    train_pdf = trips[trips.split == "train"]
    test_pdf = trips[trips.split == "test"]

    split_df = training.train_test_split(spark, sample_dir)
    assert_same_rows(residuals.drop_columns(["predicted", "residual"]), split_df)
    assert (len(train_pdf), len(test_pdf)) == (metrics.train_rows, metrics.test_rows)
    assert rms(test_pdf.residual) == pytest.approx(metrics.rmse)
    baseline_errors = test_pdf.total_amount - train_pdf.total_amount.mean()
    assert rms(baseline_errors) == pytest.approx(metrics.baseline_rmse)
    assert trips.predicted.between(
        train_pdf.total_amount.min(), train_pdf.total_amount.max()
    ).all()


def test_growth_curve_reports_per_tree_and_ensemble_rmse(
    spark, sample_dir, trained_lake, trips
):
    test_pdf = trips[trips.split == "test"]
    predict_per_tree = stages.load_model(spark, sample_dir, trained_lake).voter()
    predictions = np.column_stack(
        list(predict_per_tree(test_pdf[list(FEATURES)].to_numpy(float)))
    )
    errors = predictions - test_pdf[["total_amount"]].to_numpy()

    curve = (
        training.forest_growth_curve(spark, sample_dir, trained_lake)
        .orderBy("trees")
        .collect()
    )

    assert [row[:3] for row in curve] == [
        (n, len(trips), len(test_pdf)) for n in range(1, 51)
    ]
    for row in curve:
        assert row.tree_rmse == pytest.approx(rms(errors[:, row.trees - 1]))
        assert row.forest_rmse == pytest.approx(
            rms(errors[:, : row.trees].mean(axis=1))
        )
    assert curve[-1].forest_rmse == pytest.approx(rms(test_pdf.residual))
    assert len({row.tree_rmse for row in curve}) == 50


def test_segment_errors_match_grouped_residuals(spark, sample_dir, trained_lake, trips):
    query = "SELECT zone_id, b.name FROM taxi_zones JOIN boroughs b USING (borough_id)"
    borough_by_zone = (
        run_sql(sample_dir, query).to_pandas().set_index("zone_id")["name"]
    )
    groups = trips.groupby(
        [trips.pu_location_id.map(borough_by_zone).fillna("-"), "pickup_hour"]
    )

    segments = training.price_error_by_segment(
        spark, sample_dir, trained_lake
    ).collect()

    assert len(segments) == groups.ngroups
    for row in segments:
        group = groups.get_group((row.borough or "-", row.pickup_hour))
        errors = -group[group.split == "test"].residual
        expected = (
            (errors.mean(), errors.abs().mean(), rms(errors))
            if len(errors)
            else (None,) * 3
        )
        assert row[2:] == pytest.approx((len(group), len(errors), *expected))


def test_cross_validation_selects_depth_with_lowest_rmse(
    spark, metered_dir, small_forest
):
    result = training.tune_price_model(
        spark, metered_dir, depths=(1, 3, 6), settings=small_forest
    )

    trials = result.toArrow().to_pandas()
    assert len(trials) == 9 and set(trials.dataset_rows) == {3000}
    for depth, folds in trials.groupby("max_depth"):
        assert list(folds.fold) == [0, 1, 2] and folds.fold_rows.sum() == 3000
        assert list(folds.fold_rows) == pytest.approx([1000] * 3, abs=100)
        assert list(folds.mean_rmse) == pytest.approx([folds.rmse.mean()] * 3)
        assert set(folds.chosen) == {depth == 6}
    assert trials[trials.chosen].mean_rmse.max() == trials.mean_rmse.min() < 2


def test_folds_train_concurrently_even_if_each_saturates_cluster(
    spark, metered_dir, small_forest, monkeypatch
):
    barrier = Barrier(3, timeout=60)
    original_fit = evaluation.fit_forest

    def fit_after_barrier(*args):
        barrier.wait()
        original_fit(*args)

    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    monkeypatch.setattr(evaluation, "fit_forest", fit_after_barrier)

    trials = training.tune_price_model(
        spark, metered_dir, depths=(1,), settings=small_forest
    )

    assert column_values(trials, "fold") == [0, 1, 2]


def test_folds_share_bootstrap_without_changing_rmse(
    spark, metered_dir, small_forest, monkeypatch
):
    draw_calls, draw_fn = [], bagging._draws
    monkeypatch.setattr(
        bagging, "_draws", lambda *args: draw_calls.append(args) or draw_fn(*args)
    )

    trials = training.tune_price_model(
        spark, metered_dir, depths=(6,), settings=small_forest
    )

    assert len(draw_calls) == 1
    split = split_train_test(
        count_copies(training.training_set(spark, metered_dir)), fold=1, folds=3
    )
    expected = evaluation.fit_and_evaluate(
        split, scratch_folder(spark, "alone"), small_forest
    )
    assert column_values(trials, "rmse")[1] == pytest.approx(expected.rmse, rel=1e-12)


def test_backtest_does_not_leak_future_prices(spark, tmp_path, small_forest):
    trips = tables.metered_trips(2000)
    cutoff = datetime(2025, 11, 1)
    holdout = [trip for trip in trips if trip["tpep_pickup_datetime"] >= cutoff]
    holdout[0]["tpep_pickup_datetime"] = cutoff
    holdout[1]["tpep_pickup_datetime"] = datetime(2071, 6, 5)
    for trip in holdout:
        trip["total_amount"] += 20
    data_dir = tables.write(
        tmp_path, raw_trips=[tables.raw_trip(**trip) for trip in trips]
    )
    train_mean = np.mean(
        [trip["total_amount"] for trip in trips if trip not in holdout]
    )

    days = training.backtest_price_model(
        spark, data_dir, settings=small_forest
    ).collect()

    assert sum(day.test_rows for day in days) == len(holdout)
    for day in days:
        prices = [
            t["total_amount"]
            for t in holdout
            if t["tpep_pickup_datetime"].date() == day[0]
        ]
        assert (day.train_rows, day.test_rows) == (
            len(trips) - len(holdout),
            len(prices),
        )
        assert day.baseline_rmse == pytest.approx(rms(np.array(prices) - train_mean))
        assert day.rmse == pytest.approx(20, abs=3)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_linear_model_matches_numpy_least_squares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pdf = run_sql(data_dir, training_sql.TRAINING_ROWS).to_pandas().assign(intercept=1)
    matrix = pdf[["intercept", *FEATURES]].to_numpy(float)
    prices = pdf.total_amount
    scale = np.linalg.norm(matrix, axis=0)
    weights = np.linalg.lstsq(matrix / scale, prices)[0] / scale

    terms = training.linear_price_baseline(spark, data_dir).toArrow()

    assert column_values(terms, "term") == ["intercept", *FEATURES]
    assert column_values(terms, "coefficient") == pytest.approx(weights, rel=1e-7)
    assert column_values(terms, "rmse") == pytest.approx(
        [rms(matrix @ weights - prices)] * 7
    )
    assert set(column_values(terms, "dataset_rows")) == {len(pdf)}


def test_linear_model_handles_constant_and_collinear_features(spark):
    df = spark.range(200).selectExpr(
        "0.3D AS trip_distance",
        *(f"id % 7 AS {name}" for name in ("pu_location_id", "do_location_id")),
        *(f"3 AS {name}" for name in ("passenger_count", "pickup_day_of_week")),
        "id % 24 AS pickup_hour",
        "5 + 2D * (id % 7) + 0.5D * (id % 24) AS total_amount",
    )

    terms = linear_fit(df).toArrow()

    assert column_values(terms, "coefficient") == pytest.approx([5, 0, 1, 1, 0, 0.5, 0])
    assert max(column_values(terms, "rmse")) < 1e-6


@pytest.mark.parametrize("delivered", [0, 1])
def test_drift_is_null_when_a_dataset_is_empty(spark, tmp_path, delivered):
    data_dir = tables.write(tmp_path, raw_trips=[tables.raw_trip()] * delivered)

    rows = training.feature_drift(spark, data_dir).collect()

    assert [row[1:] for row in rows] == [(0, delivered, delivered, None)] * 7
