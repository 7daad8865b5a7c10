"""Tests for price charts and zone clustering against NumPy reference implementations."""

import numpy as np
import pyarrow as pa
import pytest

from citytrips.ml.clusters import cluster_zones, refine_clusters
from citytrips.plans import dashboard, reporting
from tests.compare import column_values, run_sql
from tests.tables import MONDAY_NOON, make_df, stored_trip


def test_price_density_matches_gaussian_kde(spark, sample_dir):
    prices = np.array(
        column_values(dashboard.charted_prices(spark, sample_dir), "total_amount"),
        float,
    )
    bandwidth = prices.std(ddof=1) * len(prices) ** -0.2
    offsets = (
        np.linspace(prices.min(), prices.max(), 200)[:, None] - prices
    ) / bandwidth
    expected = np.exp(-(offsets**2) / 2).mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))

    density_df = dashboard.price_density(spark, sample_dir).orderBy("point")

    assert column_values(density_df, "density") == pytest.approx(expected, rel=1e-9)


def distances_to_centroids(profiles, weights, labels):
    cluster_masks = [labels == label for label in np.unique(labels)]
    centroids = np.array(
        [
            np.average(profiles[mask], axis=0, weights=weights[mask])
            for mask in cluster_masks
        ]
    )
    return np.linalg.norm(profiles[:, None] - centroids, axis=2)


def min_clustering_cost(profiles, weights, n_init=30):
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        initial_centroids = profiles[
            rng.choice(len(weights), 4, replace=False, p=weights / weights.sum())
        ]
        distances = np.linalg.norm(profiles[:, None] - initial_centroids, axis=2)
        for _ in range(30):
            distances = distances_to_centroids(
                profiles, weights, distances.argmin(axis=1)
            )
        costs.append(weights @ distances.min(axis=1) ** 2)
    return min(costs)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_zone_clusters_converge_to_near_optimal_cost(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = "SELECT pu_location_id, hour(pickup_datetime) AS hour FROM trip_history"
    hourly_counts = (
        run_sql(data_dir, query).to_pandas().value_counts().unstack(fill_value=0)
    )
    trip_counts = hourly_counts.sum(axis=1).to_numpy()
    profiles = hourly_counts.to_numpy() / trip_counts[:, None]

    zones_pdf = (
        reporting.zone_demand_clusters(spark, data_dir)
        .orderBy("pu_location_id")
        .toPandas()
    )

    assert list(zones_pdf.trips) == list(trip_counts)
    assert list(zones_pdf.peak_hour) == list(hourly_counts.idxmax(axis=1))
    cluster_ids, labels = np.unique(zones_pdf.cluster_id, return_inverse=True)
    assert (
        list(cluster_ids) == list(zones_pdf.groupby("cluster_id").pu_location_id.min())
        and len(cluster_ids) == 4
    )
    distances = distances_to_centroids(profiles, trip_counts, labels)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert list(zones_pdf.centre_distance) == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert assigned_distances == pytest.approx(distances.min(axis=1), abs=1e-8)
    assert trip_counts @ assigned_distances**2 <= 1.15 * min_clustering_cost(
        profiles, trip_counts
    )


@pytest.mark.parametrize(
    ("hours", "names"), [([], []), ([8], [0]), ([8, 20, 8], [0, 1, 0])]
)
def test_cluster_count_is_capped_by_distinct_profiles(spark, hours, names):
    trips = [
        stored_trip(
            zone, pulocationid=zone, tpep_pickup_datetime=MONDAY_NOON.replace(hour=hour)
        )
        for zone, hour in enumerate(hours)
    ]

    zones_df = cluster_zones(make_df(spark, "trip_history", trips), clusters=4)

    assert column_values(zones_df.orderBy("pu_location_id"), "cluster_id") == names


def test_refinement_fills_empty_clusters_and_reassigns_zones(spark):
    shares = [0.0, 0.1, 0.9, 1.0]
    zones = {
        "pu_location_id": [1, 2, 3, 4],
        "trips": [5, 5, 5, 1],
        "profile": [[share, 1 - share, *[0.0] * 22] for share in shares],
        "cluster": [0, 0, 0, 0],
    }

    refined_df = refine_clusters(spark.createDataFrame(pa.table(zones)), clusters=2)

    assert column_values(
        refined_df.orderBy("pu_location_id").select("own.lowest"), "lowest"
    ) == [1, 1, 3, 3]
