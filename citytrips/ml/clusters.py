"""Clustering of pickup zones by hourly demand profile."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
)

from citytrips.ml.splits import SEED
from citytrips.runtime import run_concurrently, materialize

HOURS = range(24)
# Number of random k-means restarts, and approximate number of points beyond one per zone.
KMEANS_RUNS = 4
EXTRA_POINTS = 5_000
# Distance differences below this are floating-point noise and don't trigger reassignment.
DISTANCE_TOLERANCE = 1e-9


def _profiles(trips: DataFrame) -> DataFrame:
    """Compute each pickup zone's trip count, peak hour (earliest on ties) and hourly shares."""
    hourly_counts_sql = ", ".join(f"sum(if(hour = {hour}, count, 0))" for hour in HOURS)
    return (
        trips.filter("pu_location_id IS NOT NULL")
        .groupBy("pu_location_id", F.hour("pickup_datetime").alias("hour"))
        .count()
        .groupBy("pu_location_id")
        .agg(
            F.sum("count").alias("trips"), expr(f"array({hourly_counts_sql}) AS hours")
        )
        .selectExpr(
            "pu_location_id",
            "trips",
            "int(array_position(hours, array_max(hours))) - 1 AS peak_hour",
            "transform(hours, count -> count / trips) AS profile",
        )
    )


def _assign_initial_clusters(
    zones: DataFrame, total_trips: int, clusters: int
) -> DataFrame:
    """Add a ``cluster`` column from the best of several runs of trip-weighted k-means.

    Spark ML ignores weights when initializing centroids, which wastes clusters on the outlier
    profiles of zones with very few trips. Busy zones are therefore split into several points.
    """
    vectorized = zones.withColumn("features", array_to_vector("profile"))
    num_points = ceil(col("trips") * (EXTRA_POINTS / total_trips))
    weight = (col("trips") / num_points).alias("weight")
    points = vectorized.select(
        "features", weight, explode(sequence(lit(1), num_points))
    )
    kmeans = KMeans(
        k=clusters, weightCol="weight", predictionCol="cluster", maxIter=100
    )
    runs = [
        partial(kmeans.fit, points, {kmeans.seed: SEED + i}) for i in range(KMEANS_RUNS)
    ]
    models = run_concurrently(zones.sparkSession, runs)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectorized).drop("features")


def _compute_centroids(zones: DataFrame) -> list[Row]:
    """Return each cluster's lowest zone id and trip-weighted mean profile."""
    means_sql = ", ".join(
        f"sum(profile[{hour}] * trips) / sum(trips)" for hour in HOURS
    )
    min_zone_id = F.min("pu_location_id").alias("lowest")
    return (
        zones.groupBy("cluster")
        .agg(min_zone_id, expr(f"array({means_sql}) AS profile"))
        .collect()
    )


def _with_centroid_distances(zones: DataFrame, centroids: list[Row]) -> DataFrame:
    """Add each zone's assigned (``own``) and ``nearest`` centroid, with the distance to each."""

    def build_distance_struct(centroid: Row) -> str:
        squared_diffs = (
            f"pow(profile[{hour}] - {centroid.profile[hour]!r}D, 2)" for hour in HOURS
        )
        distance = f"sqrt({' + '.join(squared_diffs)}) AS distance"
        return f"struct({distance}, {centroid.cluster} AS cluster, {centroid.lowest}L AS lowest)"

    return zones.selectExpr(
        "*", f"array({', '.join(map(build_distance_struct, centroids))}) AS options"
    ).selectExpr(
        *zones.columns,
        "filter(options, option -> option.cluster = cluster)[0] AS own",
        "array_min(options) AS nearest",
    )


def refine_clusters(zones: DataFrame, clusters: int) -> DataFrame:
    """Reassign zones until each belongs to its nearest centroid and no cluster is empty.

    k-means guarantees neither: it may stop early or lose a cluster. An empty cluster is reseeded
    with the zone farthest from its centroid. Each step lowers the within-cluster sum of squares,
    so the loop terminates.
    """
    distance = col("own.distance")
    is_misassigned = distance > col("nearest.distance") + DISTANCE_TOLERANCE
    reseed_candidate = when(
        distance > DISTANCE_TOLERANCE, struct(distance, "pu_location_id")
    )
    while True:
        centroids = _compute_centroids(zones)
        with_distances = _with_centroid_distances(zones, centroids)
        num_misassigned, farthest = with_distances.agg(
            count_if(is_misassigned), F.max(reseed_candidate)
        ).first()
        empty_clusters = set(range(clusters)) - {
            centroid.cluster for centroid in centroids
        }
        if num_misassigned:
            new_cluster = when(is_misassigned, col("nearest.cluster"))
        elif empty_clusters and farthest:
            new_cluster = when(
                col("pu_location_id") == farthest.pu_location_id, min(empty_clusters)
            )
        else:
            return with_distances
        reassigned = with_distances.withColumn(
            "cluster", new_cluster.otherwise(col("cluster"))
        )
        zones = materialize(reassigned.select(zones.columns))


def cluster_zones(trips: DataFrame, clusters: int) -> DataFrame:
    """Cluster zones by hourly profile using trip-weighted k-means.

    Each cluster is identified by its lowest zone id.
    """
    zones = materialize(_profiles(trips))
    if total_trips := zones.agg(F.sum("trips")).first()[0]:
        clustered = refine_clusters(
            _assign_initial_clusters(zones, total_trips, clusters), clusters
        )
    else:
        clustered = zones.withColumn(
            "own", lit(None).cast("struct<distance:double,lowest:bigint>")
        )
    return clustered.select(
        "pu_location_id",
        "trips",
        "peak_hour",
        col("own.lowest").alias("cluster_id"),
        col("own.distance").alias("centre_distance"),
    )
