"""Tests for cleaning raw trips into silver rows and splitting them into valid and rejected trips."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from citytrips.operators.cleaning import clean, clean_and_flag, cast_to_silver
from citytrips.operators.validation import ValidatedTrips
from citytrips.plans import ingest
from citytrips.schemas import BOROUGHS, OVERFLOW_FLAG, ZONES
from citytrips.sources.inputs import Inputs
from tests import tables
from tests.compare import assert_same_rows, column_values, to_records
from tests.tables import INF, NAN, make_df, raw_trip, text_trip


@pytest.mark.parametrize("name", ["trip_distance", "total_amount"])
def test_keeps_only_trips_with_positive_distance_and_total(spark, name):
    values = [1.5, -0.5, 0.0, -0.0, None, NAN, INF, -INF, 1.5]
    raw_df = make_df(
        spark, "raw_trips", [raw_trip(**{name: value}) for value in values]
    )

    assert [str(value) for value in column_values(clean(raw_df), name)] == [
        "1.5",
        "nan",
        "inf",
        "1.5",
    ]


def test_keeps_nan_when_parquet_statistics_show_no_positive_values(spark, tmp_path):
    trips = [raw_trip(total_amount=-5.0), raw_trip(total_amount=NAN)]

    assert (
        ingest.clean_trips(spark, tables.write(tmp_path, raw_trips=trips)).count() == 1
    )


def test_error_reports_missing_column(spark):
    with pytest.raises(ValueError, match="lacks the columns ratecodeid"):
        clean(make_df(spark, "raw_trips", [raw_trip()]).drop("ratecodeid"))


def test_accepts_different_column_casing_and_types(spark):
    standard_df = make_df(spark, "raw_trips", [raw_trip(passenger_count=2)])
    retyped_columns = {
        "passenger_count": lit(2.9),
        "trip_distance": lit(2),
        "extra": lit("0.0"),
    }
    variant_df = standard_df.withColumns(retyped_columns).withColumnRenamed(
        "vendorid", "VendorID"
    )

    assert_same_rows(clean(variant_df), clean(standard_df))


# The malformed strings below are synthetic test data.
@pytest.mark.parametrize(
    ("delivered", "cleaned", "readable", "unreadable"),
    [
        (
            "vendorid",
            "vendor_id",
            {
                " 002 ": 2,
                "2.9": 2,
                "-2.9": -2,
                "-.9": 0,
                "+3.": 3,
                "2147483647.9": 2**31 - 1,
            },
            ["", ".", "1e2", "2147483648", "\t2", "2\n", "٢", "N/A"],
        ),
        (
            "extra",
            "extra",
            {".5": 0.5, "+3.20": 3.2, "1.2500E+01": 12.5},
            ["NaN", "Infinity", "12,50", "$5", "1d", "0x10", "1e"],
        ),
        (
            "tpep_pickup_datetime",
            "pickup_datetime",
            {
                "2025-03-09T02:30:00": tables.SKIPPED_TIME,
                " 2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
            },
            [
                "2025-02-29 10:00:00",
                "2025-01-05",
                "2025-01-05 24:00:00",
                "2025-01-05 10:00:00Z",
            ],
        ),
    ],
)
def test_parses_strings_strictly(spark, delivered, cleaned, readable, unreadable):
    rows = [text_trip(**{delivered: text}) for text in [*readable, *unreadable]]

    values = column_values(cast_to_silver(make_df(spark, "text_trips", rows)), cleaned)

    assert values == [*readable.values(), *[None] * len(unreadable)]


def test_flags_overflowing_ids_but_not_unparseable_ids(spark):
    rows = [text_trip(vendorid=text) for text in ["2147483648", "N/A", None, "1"]]

    flags = column_values(
        clean_and_flag(make_df(spark, "text_trips", rows)), OVERFLOW_FLAG
    )

    assert flags == [True, False, False, False]


def test_valid_trips_are_rounded_and_rejected_trips_list_all_reasons(spark, empty_dir):
    raw_rows = [
        raw_trip(trip_distance=0.004, total_amount=1.005, ratecodeid=None),
        raw_trip(vendorid=2**31),
        raw_trip(
            tpep_dropoff_datetime=None, extra=NAN, tip_amount=-1e8, dolocationid=999
        ),
    ]
    silver_df = clean_and_flag(make_df(spark, "raw_trips", raw_rows))

    trips = ValidatedTrips(silver_df, Inputs(spark, empty_dir).trip_dimensions())

    (valid,) = to_records(trips.valid())
    assert (valid["trip_distance"], valid["total_amount"]) == (
        Decimal("0.00"),
        Decimal("1.01"),
    )
    assert sorted(column_values(trips.refused(), "reasons")) == [
        "integer_overflow",
        "missing_time,not_finite,amount_overflow,unknown_do_zone",
    ]
