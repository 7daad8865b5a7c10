"""Tests for iterative and approximate route jobs against pure Python reference implementations."""

import heapq
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from statistics import mean, pvariance

import pytest

from citytrips.operators.chains import compute_shortest_distances
from citytrips.operators.routes import get_route_distances, approx_distance_quantiles
from citytrips.operators.trimming import trim_route_distances
from citytrips.plans import ingest_sql, route_facts, route_facts_sql
from citytrips.schemas import ROUTE_KEY
from tests.compare import column_values, to_records, run_sql
from tests.tables import make_df, stored_trip


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def route_of(row):
    return tuple(row[name] for name in ROUTE_KEY)


def distances_by_route(trips):
    routes = defaultdict(list)
    for trip in to_records(trips):
        if None not in (*route_of(trip), trip["trip_distance"]):
            routes[route_of(trip)].append(trip["trip_distance"])
    return routes


def make_trip_history_df(spark, routes):
    trips = [
        stored_trip(0, pulocationid=pickup, dolocationid=dropoff, trip_distance=miles)
        for (pickup, dropoff), distances in routes.items()
        for miles in distances
    ]
    return make_df(spark, "trip_history", trips)


def trim_outliers(distances):
    values, iterations = [Fraction(miles) for miles in distances], 0
    while True:
        avg, variance = mean(values), pvariance(values)
        inliers = [miles for miles in values if (miles - avg) ** 2 <= 9 * variance]
        if len(inliers) == len(values):
            return (
                len(distances),
                len(values),
                iterations,
                *map(float, (min(values), max(values), avg)),
            )
        values, iterations = inliers, iterations + 1


def assert_outliers_trimmed(result, trips):
    expected = {
        route: trim_outliers(miles)
        for route, miles in distances_by_route(trips).items()
    }
    assert {row[:2]: row[2:] for row in result.collect()} == expected


def test_outlier_trimming_matches_exact_arithmetic(spark, data_dir):
    result = route_facts.trimmed_route_ranges(spark, data_dir)

    assert_outliers_trimmed(result, run_sql(data_dir, "FROM trip_history"))


@pytest.mark.parametrize("per_task", [0, 5, 1000])
def test_single_task_and_distributed_trimming_match(spark, per_task):
    rng = random.Random(5)
    routes = {
        # The last distance is exactly at the 3-sigma limit in the first route, above in the second.
        (1, 1): [0.1] * 9 + [0.7],
        (1, 2): [0.1] * 10 + [0.7],
        (2, 1): [rng.uniform(1, 3) for _ in range(40)]
        + [30.0, 900.0, 99_999_999.99, -9e7],
        (2, 2): [4.2],
    }
    trips = make_trip_history_df(spark, routes)

    assert_outliers_trimmed(trim_route_distances(trips, per_task), trips)


def shortest_paths(graph, origin):
    """Return the shortest (distance, hop count) to each reachable zone, by Dijkstra's algorithm."""
    shortest, queue = {}, [(Decimal(0), 0, origin)]
    while queue:
        distance, hops, zone = heapq.heappop(queue)
        if zone not in shortest:
            shortest[zone] = (distance, hops)
            for neighbour, miles in graph[zone].items():
                if neighbour not in shortest:
                    heapq.heappush(queue, (distance + miles, hops + 1, neighbour))
    return shortest


def test_shortest_paths_match_dijkstra(spark, data_dir):
    graph = {
        zone: {}
        for zone in column_values(run_sql(data_dir, "FROM taxi_zones"), "zone_id")
    }
    for route in to_records(run_sql(data_dir, route_facts_sql.ROUTE_DISTANCES)):
        src, dst = route_of(route)
        if src in graph and dst in graph and route["avg_distance"] > 0:
            graph[src][dst] = Decimal(f"{route['avg_distance']:.2f}")
    expected = set()
    for src in graph:
        shortest = shortest_paths(graph, src)
        for dst in graph.keys() - {src}:
            expected.add(
                (src, dst, graph[src].get(dst), *shortest.get(dst, (None, None)))
            )

    paths = route_facts.chained_route_distances(spark, data_dir).collect()

    assert len(paths) == len(expected) and set(paths) == expected


def test_shortest_paths_have_no_hop_limit_and_break_ties_by_fewest_hops(spark):
    zones = make_df(spark, "taxi_zones", [(zone, None, None) for zone in range(20)])
    routes = {(zone, zone + 1): [0.1] for zone in range(19)} | {
        (0, 19): [5.0],
        (0, 3): [0.3],
    }

    rows = compute_shortest_distances(
        make_trip_history_df(spark, routes), zones
    ).collect()

    paths = {row[:2]: row[2:] for row in rows}
    assert paths[0, 19] == (Decimal("5.00"), Decimal("1.90"), 17)
    assert paths[19, 0] == (None, None, None)


def assert_approx_quantiles(row, distances):
    assert row["trips"] == len(distances)
    for name, prob in [
        ("low_distance", 0.02),
        ("median_distance", 0.5),
        ("high_distance", 0.98),
    ]:
        assert row[name] in distances
        assert (
            sum(miles < row[name] for miles in distances) / len(distances)
            <= prob + 0.005
        )
        assert (
            sum(miles <= row[name] for miles in distances) / len(distances)
            >= prob - 0.005
        )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    finite_query = f"FROM ({ingest_sql.SILVER_ROWS}) WHERE isfinite(trip_distance)"
    routes = distances_by_route(run_sql(data_dir, finite_query))

    ranges = to_records(route_facts.approx_route_distance_range(spark, data_dir))

    assert sorted(map(route_of, ranges)) == sorted(routes)
    for row in ranges:
        assert_approx_quantiles(row, routes[route_of(row)])


def test_approx_quantiles_stay_accurate_when_merged_across_partitions(spark):
    trips = spark.range(300_000, numPartitions=40).selectExpr(
        "1 AS pu_location_id",
        "2 AS do_location_id",
        "exp(randn(1)) + id / 1e5D AS trip_distance",
    )

    assert_approx_quantiles(
        approx_distance_quantiles(trips).first(), column_values(trips, "trip_distance")
    )


def test_approx_distinct_route_counts_are_within_five_percent(spark, data_dir):
    trips = to_records(
        run_sql(data_dir, f"FROM trip_history WHERE {route_facts_sql.HAS_ROUTE}")
    )
    min_date = min((trip["pickup_datetime"].date() for trip in trips), default=None)
    routes_by_period = defaultdict(list)
    for trip in trips:
        day = trip["pickup_datetime"].date()
        for period in (("day", day), ("month", day.replace(day=1)), ("all", min_date)):
            routes_by_period[period].append(route_of(trip))

    estimates = route_facts.approx_distinct_routes(spark, data_dir).collect()

    assert sorted(row[:2] for row in estimates) == sorted(routes_by_period)
    for row in estimates:
        assert row.trips == len(routes_by_period[row[:2]])
        assert row.routes == pytest.approx(
            len(set(routes_by_period[row[:2]])), rel=0.05
        )


def test_get_route_distances_returns_route_stats_or_defaults(spark):
    trips = make_trip_history_df(spark, {(1, 2): [1.0, 2.01, None]})

    assert list(get_route_distances(trips, 1, 2).values()) == [1.0, 2.01, 1.51]
    assert list(get_route_distances(trips, 2, 1).values()) == [0.1, 50.0, 2.5]
