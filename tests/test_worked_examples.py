"""Edge-case tests with hand-computed results: ties, nulls, boundary values and duplicate names."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from citytrips.plans import (
    dashboard,
    ingest,
    quality,
    quoting,
    reporting,
    route_facts,
    training,
    warehouse,
)
from citytrips.streaming import requests, trips
from tests import tables
from tests.tables import (
    INF,
    MONDAY_NOON,
    NAN,
    make_form,
    raw_trip,
    make_request,
    stored_trip,
    text_trip,
)

FRIDAY_NIGHT = datetime(2025, 10, 31, 23, 59, 59)
SUNDAY_NIGHT = datetime(2025, 11, 2, 23)
BEFORE_ONE = datetime(2025, 11, 3, 12, 59, 59)
TUESDAY = datetime(2025, 11, 4)
DROPOFF = MONDAY_NOON + timedelta(minutes=15)
OCTOBER = date(2025, 10, 1)
NOVEMBER = date(2025, 11, 1)
# Boroughs 2 and 3 are both named South, and 9 is missing from the borough dimension.
ZONES = [
    (1, "Harbour", 1),
    (2, "Hill", 2),
    (3, "Hill", 3),
    (4, None, 4),
    (5, "hill", 9),
]


def make_trip(pu_id, do_id, miles, total, pickup_time=MONDAY_NOON, **overrides):
    route = {
        "pulocationid": pu_id,
        "dolocationid": do_id,
        "tpep_pickup_datetime": pickup_time,
    }
    return route | {"trip_distance": miles, "total_amount": total} | overrides


HISTORY = [
    make_trip(1, 2, 1.0, 10.0),
    make_trip(1, 2, 2.01, 20.0, BEFORE_ONE),
    make_trip(1, 3, None, 200.0, SUNDAY_NIGHT),
    make_trip(2, 1, 4.0, 199.99, TUESDAY, vendorid=None, tip_amount=None),
    make_trip(3, 1, 6.0, 0.0, FRIDAY_NIGHT),
    make_trip(1, 4, 3.0, 2.5, SUNDAY_NIGHT),
    make_trip(5, 99, 5.0, 29.51, payment_type=9),
]
INCOMING_TRIPS = [
    make_trip(1, 2, 1.0, 12.0),
    make_trip(1, 2, 1.0, 12.0),
    make_trip(1, 2, 2.01, 18.0),
    make_trip(1, 2, 1.0, -12.0),
    make_trip(1, 2, 0.999, 2.5, FRIDAY_NIGHT),
    make_trip(2, 3, 50.0, 200.0, TUESDAY),
    make_trip(3, 2, 0.1, 13.0, TUESDAY + timedelta(minutes=59)),
    make_trip(3, 2, 200.0, 13.0, TUESDAY, vendorid=7),
    make_trip(8, None, 2.0, 13.0, None, vendorid=7),
    make_trip(2, 1, 4.001, 200.01, SUNDAY_NIGHT),
    make_trip(2, 1, NAN, 13.0, SUNDAY_NIGHT, vendorid=2),
    make_trip(4, 4, 0.0, -5.0),
    make_trip(4, 4, None, -INF),
]
REQUESTS = [
    make_request(1, distance=1.0, pickup_time=" 2025-11-02T23:05 ", passengers=6),
    make_request(2, distance=2.01, pickup_time="2025-11-04", passengers=7),
    *[make_request(3, distance=0.0, pickup_time="")] * 2,
    make_request(4, distance=65.0, pu_loc=None, pickup_time="24:00", passengers=0),
    make_request(5, distance=65.01, do_loc=3),
    make_request(6, distance=NAN, pu_loc=None),
]
FORMS = [
    make_form(1, pu_name="Hill", do_name="Harbour", submitted_at=BEFORE_ONE),
    make_form(
        2, distance=65.0, trip_date=date(2025, 11, 2), trip_time="23:00", passengers=6
    ),
    make_form(3, distance=65.01),
    make_form(4, distance=-1.0, passengers=0),
    make_form(5, trip_time="24:00", passengers=0),
    make_form(6, do_name="Hill ", trip_time="7pm"),
]


@pytest.fixture(scope="module")
def check(spark, tmp_path_factory):
    """Assert that a job returns the expected rows, in any order, after an optional filter."""
    data_dir = tables.write(
        tmp_path_factory.mktemp("worked"),
        taxi_zones=ZONES,
        trip_history=[
            stored_trip(trip_id, **trip)
            for trip_id, trip in enumerate(HISTORY, start=1)
        ],
        raw_trips=[raw_trip(**trip) for trip in INCOMING_TRIPS],
        text_trips=[
            text_trip(vendorid=value)
            for value in ("2.9", " ", None, "b", " b", "B", "B ")
        ],
        price_requests=REQUESTS,
        quote_forms=FORMS,
    )

    def normalize_row(row):
        numeric_types = (int, float, Decimal)
        return [
            f"{float(value):.6f}" if type(value) in numeric_types else repr(value)
            for value in row
        ]

    def assert_job_output(job, expected, condition="true"):
        actual = job(spark, data_dir).filter(condition).collect()
        assert sorted(map(normalize_row, actual)) == sorted(
            map(normalize_row, expected)
        )

    return assert_job_output


def test_archive_backfill_includes_both_sources_and_null_month(check):
    latest = TUESDAY + timedelta(minutes=59)
    months = [
        (OCTOBER, 1, 0, FRIDAY_NIGHT, FRIDAY_NIGHT),
        (NOVEMBER, 8, 7, SUNDAY_NIGHT, latest),
    ]
    check(ingest.backfill_silver_archive, [*months, (None, 1, 0, None, None)])


def test_every_raw_row_is_filtered_quarantined_or_loaded(check):
    daily_counts = [
        (FRIDAY_NIGHT.date(), 1, 0, 1, 0, 1, 2.5, True),
        (SUNDAY_NIGHT.date(), 2, 0, 2, 1, 1, 200.01, True),
        (MONDAY_NOON.date(), 6, 3, 3, 0, 3, 42, True),
        (TUESDAY.date(), 3, 0, 3, 1, 2, 213, True),
        (None, 1, 0, 1, 1, 0, 0, True),
    ]
    check(warehouse.reconcile_load, daily_counts)


def test_foreign_key_violations_are_counted_per_column_ignoring_nulls(check):
    orphan_keys = [
        ("pu_location_id", 8, 1, None, None),
        ("borough_id", 9, 1, None, None),
    ]
    check(
        quality.foreign_key_violations,
        [("vendor_id", 7, 2, TUESDAY, TUESDAY), *orphan_keys],
    )


def test_price_bounds_are_inclusive_and_distance_bounds_exclusive(check):
    stages = [
        (0, "raw", 13, 0),
        (1, "positive_distance", 11, 2),
        (2, "positive_total", 10, 1),
        (3, "complete", 8, 2),
        (4, "price_range", 7, 1),
        (5, "distance_range", 5, 2),
    ]
    check(quality.stage_counts, stages)
    monday = [
        (1.0, 1, 2, 1, 12, 0, 12),
        (1.0, 1, 2, 1, 12, 0, 12),
        (2.01, 1, 2, 1, 12, 0, 18),
    ]
    check(
        training.training_set,
        [*monday, (0.999, 1, 2, 1, 23, 4, 2.5), (50, 2, 3, 1, 0, 1, 200)],
    )


def test_cast_failure_ties_break_by_lowest_code_point(check):
    expected = [("vendorid", 2, 1, 4, "B", 2), ("extra", 0, 7, 0, None, 0)]
    check(quality.text_cast_failures, expected, "column_name IN ('vendorid', 'extra')")


def test_exact_duplicates_are_distinguished_from_conflicting_versions(check):
    check(quality.duplicate_trips, [(1, MONDAY_NOON, DROPOFF, 1, 2, 3, 2, 12, 18)])


def test_reversal_cancels_one_charge_with_matching_amount(check):
    trip = (1, MONDAY_NOON, DROPOFF)
    check(
        quality.reversed_charges,
        [(*trip, 1, 2, 12, 2, 1, 1, 0), (*trip, 4, 4, 5, 0, 1, 0, 1)],
    )


def test_hourly_bucket_includes_last_second(check):
    check(dashboard.trips_by_hour, [(0, 1), (12, 3), (23, 3)])


def test_price_quantiles_exclude_zero_and_upper_bound(check):
    rows = [("North", 12, pct, 2, 10) for pct in (5, 25, 50)]
    rows += [("North", 12, pct, 2, 20) for pct in (75, 95)]
    for pct in (5, 25, 50, 75, 95):
        rows += [("North", 23, pct, 1, 2.5), ("South", 0, pct, 1, 199.99)]
    check(dashboard.approx_price_quantiles, rows)


def test_dashboard_groups_by_borough_name_and_includes_max_in_last_bin(check):
    bin_width = (199.99 - 2.5) / 50
    points = [("borough", 0, "North", None, 4), ("borough", 1, "South", None, 2)]
    points += [
        ("hour", 0, None, 0, 1),
        ("hour", 12, None, 12, 3),
        ("hour", 23, None, 23, 3),
    ]
    points += [
        ("price_bins", i, None, 2.5 + i * bin_width, 1) for i in (0, 1, 4, 6, 49)
    ]
    check(dashboard.build_dashboard, points, "chart != 'price_curve' AND y > 0")


def test_null_and_unmatched_ids_have_null_names(check):
    rows = [
        (4, TUESDAY, DROPOFF, 1, 4, 199.99, None, "Card", "Metered")
        + ("Hill", "South", "Harbour", "North"),
        (7, MONDAY_NOON, DROPOFF, 1, 5, 29.51, "Acme Meters", None, "Metered")
        + ("hill", None, None, None),
    ]
    check(reporting.trip_details, rows, "trip_id IN (4, 7)")


def test_borough_flows_average_only_non_null_distances(check):
    north = [("North", "South", 3, 230, 1.505, 0.75), ("North", "Île", 1, 2.5, 3, 0.25)]
    check(reporting.borough_flows, [*north, ("South", "North", 2, 199.99, 5, 1)])


def test_revenue_share_is_null_for_zero_revenue_month(check):
    rows = [
        (OCTOBER, 1, 1, 1, "Acme Meters", "Card", "Metered", 1, 10, 1.5, 0, 0, None),
        (
            NOVEMBER,
            1,
            1,
            1,
            "Acme Meters",
            "Card",
            "Metered",
            4,
            40,
            6,
            0,
            232.5,
            232.5 / 462,
        ),
        (
            NOVEMBER,
            None,
            1,
            1,
            None,
            "Card",
            "Metered",
            1,
            10,
            0,
            0,
            199.99,
            199.99 / 462,
        ),
        (
            NOVEMBER,
            1,
            9,
            1,
            "Acme Meters",
            None,
            "Metered",
            1,
            10,
            1.5,
            0,
            29.51,
            29.51 / 462,
        ),
    ]
    check(reporting.revenue_summary, rows)


def test_peak_demand_ties_break_by_earliest_weekday(check):
    slots = [(1, 0, 12, 2, 15, 0.5, True), (1, 6, 23, 2, 101.25, 0.5, False)]
    check(reporting.weekly_demand_profile, slots, "pu_location_id = 1")


def test_route_rank_ties_break_by_location_ids(check):
    routes = [
        ("North", 1, 1, 2, "Harbour", "Hill", 2, 30),
        ("North", 2, 1, 3, "Harbour", "Hill", 1, 200),
        ("North", 3, 1, 4, "Harbour", None, 1, 2.5),
        ("South", 1, 2, 1, "Hill", "Harbour", 1, 199.99),
        ("South", 2, 3, 1, "Hill", "Harbour", 1, 0),
    ]
    check(reporting.top_routes_by_borough, routes)


def test_distance_defaults_round_half_up_and_ignore_reverse_route(check):
    known = [(1, 2, True, 1, 2.01, 1.51, 17.01), (1, 4, True, 3, 3, 3, 18)]
    unknown = [(1, do_id, False, 0.1, 50, 2.5, 65) for do_id in (1, 3, 5)]
    check(route_facts.route_distance_defaults, known + unknown, "pu_location_id = 1")


def test_price_percentiles_are_not_interpolated(check):
    single_trip_routes = [
        (2, 1, 1, *[199.99] * 3),
        (1, 4, 1, *[2.5] * 3),
        (5, 99, 1, *[29.51] * 3),
    ]
    check(
        route_facts.route_price_percentiles,
        [(1, 2, 2, 10, 10, 20), *single_trip_routes],
    )


def test_typical_distance_bounds_are_inclusive(check):
    rows = [
        (1, FRIDAY_NIGHT, 1, 2, 0.999, True, 1, 2.01, "short"),
        (7, TUESDAY, 3, 2, 200, False, 0.1, 50, "long"),
        (1, SUNDAY_NIGHT, 2, 1, 4.001, True, 4, 4, "long"),
    ]
    check(route_facts.atypical_trips, rows)


def test_baseline_falls_back_to_global_mean_for_unseen_route(check):
    # The mean price of route 1 to 2 is 15; the global mean of the six known trips is 462 / 6 = 77.
    hourly_errors = [(12, 3, 0, 3, 3), (23, 1, 0, 12.5, 12.5), (0, 1, 1, 123, 123)]
    check(training.route_baseline_rmse, hourly_errors)


def test_feature_drift_is_total_variation_distance(check):
    # Whole-mile bins: 1, 2, 3, 4, 5 in the history and 0, 1, 1, 2, 50 in the incoming trips.
    rows = [("trip_distance", 5, 5, 2, 0.6), ("pu_location_id", 5, 5, 0, 0.2)]
    rows += [("do_location_id", 5, 5, 1, 0.6), ("passenger_count", 5, 5, 0, 0)]
    rows += [("pickup_hour", 5, 5, 0, 0), ("pickup_day_of_week", 5, 5, 1, 0.2)]
    check(training.feature_drift, [*rows, ("total_amount", 5, 5, 2, 0.6)])


def test_duplicate_zone_name_resolves_to_highest_id(check):
    check(
        quoting.zone_lookup,
        [("Harbour", 1, "1", 1), ("Hill", 3, "2,3", 2), ("hill", 5, "5", 3)],
    )


def test_request_validation_reports_first_matching_error(check):
    rows = [
        (1, 1.0, 1, 2, 6, 23, 6, datetime(2025, 11, 2, 23, 5), None),
        (2, 2.01, 1, 2, 7, 0, 1, TUESDAY, None),
        *[(3, 0.0, 1, 2, 1, None, None, None, "bad_time")] * 2,
        (4, 65.0, None, 2, 0, None, None, None, "missing_zone"),
        (5, 65.01, 1, 3, 1, 12, 0, MONDAY_NOON, None),
        (6, math.nan, None, 2, 1, 12, 0, MONDAY_NOON, "bad_distance"),
    ]
    check(quoting.request_features, rows)


def test_request_limits_are_inclusive_and_alerts_are_deduplicated(check):
    known, unknown = (True, 1, 2.01), (False, 0.1, 50)
    checks = [(1, *known, False, True, True), (2, *known, False, True, False)]
    checks += [(3, *known, True, True, True), (4, *unknown, True, True, False)]
    checks += [(5, *unknown, True, False, True), (6, *unknown, None, False, True)]
    check(quoting.request_checks, checks)
    alerts = [
        (3, MONDAY_NOON, 1, 2, 0, *known),
        (4, MONDAY_NOON, None, 2, 65, *unknown),
    ]
    check(
        requests.stream_atypical_requests,
        [*alerts, (5, MONDAY_NOON, 1, 3, 65.01, *unknown)],
    )


def test_form_inputs_apply_defaults_and_report_first_matching_status(check):
    rows = [
        (1, 3, 1, 6, 6, 6, 1, datetime(2025, 11, 3, 12, 59), "Monday", "ok"),
        (2, 1, 3, 0.1, 50, 65, 6, SUNDAY_NIGHT, "Sunday", "ok"),
        (3, 1, 3, 0.1, 50, 65.01, 1, MONDAY_NOON, "Monday", "bad_distance"),
        (4, 1, 3, 0.1, 50, -1, 0, MONDAY_NOON, "Monday", "bad_passengers"),
        (5, 1, 3, 0.1, 50, 2.5, 0, None, None, "bad_time"),
        (6, 1, None, 0.1, 50, 2.5, 1, None, None, "unknown_zone"),
    ]
    check(quoting.form_inputs, rows)


def test_streaming_demand_groups_by_borough_name_and_counts_late_trips(check):
    hours = [(datetime(2025, 10, 31, 23), "North", 1), (SUNDAY_NIGHT, "South", 2)]
    check(
        trips.stream_hourly_demand,
        [*hours, (MONDAY_NOON, "North", 3), (TUESDAY, "South", 3)],
    )


def test_streaming_route_stats_include_only_finite_distances(check):
    routes = [
        (1, 2, 4, 0.999, 2.01, 5.009 / 4, MONDAY_NOON),
        (2, 1, 1, 4.001, 4.001, 4.001, SUNDAY_NIGHT),
        (2, 3, 1, 50, 50, 50, TUESDAY),
        (3, 2, 2, 0.1, 200, 100.05, TUESDAY + timedelta(minutes=59)),
    ]
    check(trips.stream_route_stats, routes)
