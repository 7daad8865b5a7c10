"""Test node parity with Spark ML for forests trained on compact bags in one pass per level."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql.functions import expr, lit

from citytrips.ml import bagging, growing
from citytrips.ml.forest import (
    ForestSettings,
    prepare_shared_bootstrap,
    fit_forest,
    fitting_rows,
    read_nodes,
)
from citytrips.operators.copies import count_copies
from citytrips.runtime import materialize
from citytrips.schemas import FEATURES
from tests.compare import assert_same_rows


def make_quantized_trips(spark, num_trips, unit=100):
    """Generate trips priced by distance and hour, rounded to the nearest 1 / ``unit`` dollar."""
    df = spark.range(num_trips).selectExpr(
        "0.2D + pmod(hash(id, 1), 2000) / 100D AS trip_distance",
        "pmod(hash(id, 2), 300) - 5 AS pu_location_id",
        "1 + pmod(hash(id, 3), 265) AS do_location_id",
        "pmod(hash(id, 4), 5) AS passenger_count",
        "pmod(hash(id, 5), 24) AS pickup_hour",
        "pmod(hash(id, 6), 7) AS pickup_day_of_week",
        "pmod(hash(id, 7), 300) / 100D AS tip",
    )
    price = expr(
        f"rint((3 + 3 * trip_distance + pickup_hour / 6D + tip) * {unit}) / {unit}"
    )
    return materialize(count_copies(df.withColumn("total_amount", price).drop("tip")))


def assert_forest_matches_spark_ml(dataset, settings, folder):
    regressor = RandomForestRegressor(
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=settings.bins,
        seed=settings.seed,
        featureSubsetStrategy="all",
    )
    regressor.fit(dataset.rows).save(f"{folder}/expected")

    fit_forest(dataset, f"{folder}/grown", settings)

    spark = dataset.rows.sparkSession
    actual, expected = (
        read_nodes(spark, f"{folder}/{name}") for name in ("grown", "expected")
    )
    assert_same_rows(actual, expected)
    assert (
        RandomForestRegressionModel.load(f"{folder}/grown").totalNumNodes
        == expected.count()
    )


@pytest.mark.parametrize(
    ("trips", "settings"),
    [
        pytest.param(30_000, ForestSettings(trees=3), id="two_partitions"),
        pytest.param(
            900, ForestSettings(2, max_depth=14, seed=-7, bins=300), id="deep_and_fine"
        ),
        pytest.param(300, ForestSettings(trees=1, max_depth=0), id="one_leaf"),
        pytest.param(3, ForestSettings(), id="three_trips"),
        pytest.param(1, ForestSettings(trees=8), id="one_trip"),
    ],
)
def test_nodes_match_spark_ml(spark, tmp_path, trips, settings):
    dataset = fitting_rows(make_quantized_trips(spark, trips), settings)

    assert_forest_matches_spark_ml(dataset, settings, tmp_path)


def test_multiple_bags_per_task_produce_same_forest(
    spark, tmp_path, small_forest, monkeypatch
):
    monkeypatch.setattr(bagging, "TASK_STEP", 2)
    # Multiples of 0.25 sum exactly in floating point, regardless of order.
    dataset = fitting_rows(make_quantized_trips(spark, 100_000, unit=4))

    assert dataset.partitions == 4
    assert_forest_matches_spark_ml(dataset, small_forest, tmp_path)


def test_large_fit_aggregates_only_smaller_siblings_and_matches_spark_ml(
    spark, tmp_path, monkeypatch
):
    aggregated_rows = spark.sparkContext.accumulator(0)
    original_bin_sums = growing._bin_sums

    def spy_bin_sums(*args):
        sums = original_bin_sums(*args)
        aggregated_rows.add(int(np.sum(sums["counts"])) // len(FEATURES))
        return sums

    monkeypatch.setattr(growing, "_bin_sums", spy_bin_sums)
    monkeypatch.setattr(growing, "LARGE_TREE", 20_000, raising=False)
    monkeypatch.setattr(growing, "LARGE_NODE", 20, raising=False)
    dataset = fitting_rows(make_quantized_trips(spark, 20_000, unit=4))
    settings = ForestSettings(trees=3, max_depth=10)

    assert_forest_matches_spark_ml(dataset, settings, tmp_path)
    assert (
        1
        < aggregated_rows.value / (dataset.trips * settings.trees)
        < 0.6 * settings.max_depth
    )


@pytest.fixture
def large_fit(monkeypatch):
    """Lower the thresholds so small datasets use the code path meant for millions of trips."""
    monkeypatch.setattr(growing, "LARGE_TREE", 1)
    monkeypatch.setattr(growing, "LARGE_NODE", 20)
    monkeypatch.setattr(growing, "TRIPS_PER_STEP", 1024)


def test_large_fit_emits_each_node_histogram_from_few_tasks(
    spark, tmp_path, large_fit, monkeypatch
):
    emitted_bins = spark.sparkContext.accumulator(0)
    original_bin_sums = growing._bin_sums

    def spy_bin_sums(*args):
        sums = original_bin_sums(*args)
        emitted_bins.add(int(np.count_nonzero(sums["counts"])))
        return sums

    monkeypatch.setattr(growing, "_bin_sums", spy_bin_sums)
    monkeypatch.setattr(bagging, "TASK_STEP", 3)
    dataset = fitting_rows(make_quantized_trips(spark, 100_000, unit=4))
    settings = ForestSettings(trees=3, max_depth=6)
    width = sum(
        map(
            len,
            bagging.compute_bin_edges(dataset.rows, dataset.trips, bins=64, seed=42),
        )
    )

    assert_forest_matches_spark_ml(dataset, settings, tmp_path)
    aggregated_nodes = settings.trees * 2 ** (settings.max_depth - 1)
    assert 0.5 < emitted_bins.value / (aggregated_nodes * width) < 1.5


@pytest.mark.parametrize(("trips", "copies"), [(1, 1), (1, 50_000), (3, 7_001)])
def test_large_fit_preserves_duplicate_trips(spark, tmp_path, large_fit, trips, copies):
    df = make_quantized_trips(spark, trips, unit=4).withColumn("copies", lit(copies))

    assert_forest_matches_spark_ml(
        fitting_rows(df), ForestSettings(3, max_depth=2), tmp_path
    )


def test_stored_bags_are_compressed_and_preserve_draw_counts(spark):
    dataset = fitting_rows(make_quantized_trips(spark, 30_000))
    bin_edges = bagging.compute_bin_edges(dataset.rows, dataset.trips, bins=64, seed=42)

    bags_df = bagging.store_bags(
        dataset.rows, dataset.partitions, bin_edges, trees=50, seed=42
    )

    assert bags_df.toArrow().nbytes < 25 * dataset.trips
    draws = np.arange(1, 256, dtype=np.uint8).reshape(3, 85)
    row = bagging._serialize_arrays(
        bins=np.zeros((6, 85), np.uint8), prices=np.ones(85), draws=draws
    )
    deserialized = bagging.read_bags(
        [pa.record_batch({"bag": [0]} | row)], width=6, trees=3
    )
    assert deserialized[0].draws.tolist() == draws.tolist()


@pytest.mark.parametrize(
    ("feature", "value"),
    [("trip_distance", "double('NaN')"), ("pickup_hour", "int(NULL)")],
)
def test_rejects_null_or_nan_features(spark, feature, value):
    with pytest.raises(PythonException, match="lacks a feature"):
        fitting_rows(make_quantized_trips(spark, 3).withColumn(feature, expr(value)))


def test_shared_bootstrap_supports_different_dataset_sizes(
    spark, tmp_path, small_forest
):
    datasets = prepare_shared_bootstrap(
        [make_quantized_trips(spark, n) for n in (9_000, 12_000)], small_forest
    )

    assert [dataset.partitions for dataset in datasets] == [1, 2]
    for dataset in datasets:
        assert_forest_matches_spark_ml(
            dataset, small_forest, tmp_path / str(dataset.trips)
        )


def test_stored_trip_fits_in_one_byte_per_tree_and_feature_plus_price(spark):
    dataset = fitting_rows(make_quantized_trips(spark, 30_000))
    bin_edges = bagging.compute_bin_edges(dataset.rows, dataset.trips, bins=64, seed=42)

    bags_df = bagging.store_bags(
        dataset.rows, dataset.partitions, bin_edges, trees=50, seed=42
    )

    table = bags_df.toArrow()
    assert table.nbytes < 65 * dataset.trips
    bags = bagging.read_bags(
        table.to_batches(), sum(map(len, bin_edges)), trees=50
    ).values()
    assert sum(len(bag.prices) for bag in bags) == dataset.trips == 30_000
    assert sum(bag.draws.any(axis=0).sum() for bag in bags) == dataset.trips


@pytest.mark.parametrize("shape", [{"bins": 1}, {"max_depth": -1}])
def test_rejects_hyperparameters_invalid_in_spark_ml(shape):
    with pytest.raises(ValueError, match="two bins or more"):
        ForestSettings(**shape)
