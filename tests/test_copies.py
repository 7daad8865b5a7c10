"""Tests for stable keys and train/test splits on data with duplicate rows."""

import math
from collections import Counter

import pyarrow as pa
import pytest

from citytrips.ml.splits import split_train_test, with_split
from citytrips.operators.cleaning import clean
from citytrips.operators.copies import (
    count_copies,
    expand_copies,
    except_all,
    with_stable_key,
)
from citytrips.plans import ingest, ingest_sql, training, training_sql
from tests.compare import assert_same_rows, column_values, run_sql
from tests.tables import NAN, make_df, raw_trip


def collect_stable_keys(spark, trips, partitions=1):
    df = clean(make_df(spark, "raw_trips", trips).repartition(partitions))
    return column_values(with_stable_key(df, "key"), "key")


def assert_holdout_fraction(splits):
    num_rows = len(splits)
    assert abs(
        (splits == "test").sum() - num_rows / 5
    ) <= num_rows / 200 + 2 * math.sqrt(num_rows)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_every_silver_row_gets_unique_key(spark, request, folder):
    data_dir = request.getfixturevalue(folder)

    keyed = ingest.stable_trip_keys(spark, data_dir).toArrow()

    assert_same_rows(
        keyed.drop_columns("trip_key"), run_sql(data_dir, ingest_sql.SILVER_ROWS)
    )
    assert len(set(column_values(keyed, "trip_key")) - {None}) == keyed.num_rows


def test_keys_are_stable_across_reordering_new_rows_and_duplicates(spark):
    trips = [raw_trip(), raw_trip(), raw_trip(extra=1.0)]

    before = collect_stable_keys(spark, trips)
    after = collect_stable_keys(
        spark, [raw_trip(extra=2.0), *reversed(trips), raw_trip()], partitions=3
    )

    assert set(before) < set(after) and len(set(after)) == 5


def test_keys_distinguish_null_zero_nan_and_null_position(spark):
    pairs = [(0.0, 0.0), (None, 0.0), (0.0, None), (NAN, 0.0), (None, None)]

    keys = collect_stable_keys(
        spark, [raw_trip(extra=extra, mta_tax=tax) for extra, tax in pairs]
    )

    assert len(set(keys)) == len(pairs)


def test_expand_copies_numbers_rows_consecutively_across_chunks(spark):
    copies = [0, 1, 5, 6, 11, 1000]
    counts_df = spark.createDataFrame(pa.table({"size": copies, "copies": copies}))

    rows = expand_copies(counts_df, per_task=5).collect()

    assert sorted(rows) == [
        (size, copy) for size in copies for copy in range(1, size + 1)
    ]


def test_except_all_returns_multiset_difference(spark):
    incoming = [1, 1, 1, 2, None, None, 4]
    existing = [1, 2, 2, None, 3]
    dfs = (
        spark.createDataFrame(pa.table({"value": values}))
        for values in (incoming, existing)
    )

    assert Counter(column_values(except_all(*dfs), "value")) == Counter(
        incoming
    ) - Counter(existing)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_split_preserves_rows_and_holds_out_20_percent_per_group(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)

    table = training.train_test_split(spark, data_dir).toArrow()

    assert_same_rows(
        table.drop_columns("split"), run_sql(data_dir, training_sql.TRAINING_ROWS)
    )
    pdf = table.to_pandas()
    assert_holdout_fraction(pdf["split"])
    for column in ("pickup_hour", "pickup_day_of_week"):
        for _, splits in pdf.groupby(column)["split"]:
            assert_holdout_fraction(splits)


def test_split_is_independent_of_row_order_and_partitioning(spark, sample_dir):
    df = training.training_set(spark, sample_dir)
    shuffled_df = df.repartition(5).sortWithinPartitions("total_amount")

    assert_same_rows(
        with_split(count_copies(shuffled_df)), with_split(count_copies(df))
    )


def test_split_train_test_matches_split_labels(spark, odd_dir):
    counts_df = count_copies(training.training_set(spark, odd_dir))

    for split_name, split_df in zip(
        ("train", "test"), split_train_test(counts_df), strict=True
    ):
        expected_df = (
            with_split(counts_df).where(f"split = '{split_name}'").drop("split")
        )
        assert_same_rows(expand_copies(split_df).drop("copy"), expected_df)
