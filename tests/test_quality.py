"""Tests for data quality reports on small datasets with hand-computed results."""

from datetime import date, datetime, timedelta

from citytrips.operators import audits, charges
from citytrips.plans import quality
from tests import tables
from tests.compare import column_values
from tests.tables import make_form, make_df, raw_trip, stored_trip


def test_duplicate_ids_are_counted_across_bigint_range(spark, tmp_path):
    ids = [0, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63)]
    history = [stored_trip(trip_id) for trip_id in [*ids, 63, 63, -1, 2**63 - 1]]

    report = quality.constraint_report(
        spark, tables.write(tmp_path, trip_history=history)
    )

    (row,) = report.filter("table_name = 'trip_history'").collect()
    assert (row.checked_rows, row.violations) == (12, 4)


def test_net_revenue_excludes_duplicate_and_reversed_charges(spark, tmp_path):
    reversed_trip = [
        raw_trip(pulocationid=3, total_amount=total) for total in (20.0, -20.0, -5.0)
    ]
    data_dir = tables.write(tmp_path, raw_trips=[raw_trip()] * 3 + reversed_trip)

    monthly_revenue = quality.net_revenue(spark, data_dir).collect()

    assert monthly_revenue == [(1, date(2025, 11, 1), 59, 26, 20, 13)]


def test_duration_checks_use_wall_clock_time(spark, tmp_path):
    # Daylight saving time ends during this night in the tests' time zone.
    pickup = datetime(2025, 11, 2)
    dropoffs = [
        None,
        *(pickup + timedelta(minutes=minutes) for minutes in (-1, 0, 1, 360, 361)),
    ]
    trips = [
        raw_trip(tpep_pickup_datetime=pickup, tpep_dropoff_datetime=end)
        for end in dropoffs
    ]

    report = quality.implausible_trip_times(
        spark, tables.write(tmp_path, raw_trips=trips)
    )

    assert report.collect() == [(1, date(2025, 11, 1), 6, 1, 1, 1, 1, 1)]


def test_unknown_zone_names_suggest_normalized_match(spark, tmp_path):
    zones = [(1, "Pr\u00e9", 1), (2, "Hill", 1), (3, "hill", 1), (4, None, 1)]
    # The misspelled names are synthetic test data.
    names = [("Pre\u0301", "Hill"), ("HILL ", "HILL "), ("Pre", None), ("hill", "")]
    forms = [
        make_form(n, pu_name=start, do_name=end) for n, (start, end) in enumerate(names)
    ]
    data_dir = tables.write(tmp_path, taxi_zones=zones, quote_forms=forms)

    assert sorted(quality.unknown_zone_names(spark, data_dir).collect()) == [
        ("", 1, None, None),
        ("HILL ", 2, 3, "hill"),
        ("Pre", 1, None, None),
        ("Pre\u0301", 1, 1, "Pr\u00e9"),
    ]


def test_audits_support_legacy_schema_without_congestion_fee(spark):
    raw_df = make_df(spark, "raw_trips", [raw_trip()]).drop("cbd_congestion_fee")

    assert column_values(charges.summarize_total_mismatches(raw_df), "matching") == [1]
    columns_with_nulls = audits.profile_columns(raw_df).filter("null_rows > 0")
    assert column_values(columns_with_nulls, "column_name") == ["cbd_congestion_fee"]
