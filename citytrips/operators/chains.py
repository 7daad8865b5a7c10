"""All-pairs shortest paths between zones over known routes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftleft, shiftright

from citytrips.functions import money
from citytrips.operators.routes import distance_totals, mean_distance_cents
from citytrips.operators.zones import zone_pairs
from citytrips.runtime import (
    broadcast_if_few_rows,
    broadcast_if_small,
    materialize,
    task_slots,
)
from citytrips.schemas import ROUTE_KEY

# A path's cost packs its distance (hundredths of a mile) into the high bits and its leg count into
# the low bits. Costs are additive, and the minimum is the shortest path with the fewest legs.
LEG_BITS = 16


def _unpack_leg_count(cost_col: str) -> Column:
    return col(cost_col).bitwiseAND(2**LEG_BITS - 1).cast("int")


def _unpack_distance(cost_col: str) -> Column:
    return money.cents_to_decimal(shiftright(cost_col, LEG_BITS))


def _build_direct_legs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    legs = distance_totals(trips).filter("pu_location_id != do_location_id")
    zone_lookup = broadcast_if_small(zones)
    for join_key in ROUTE_KEY:
        legs = legs.join(
            zone_lookup.select(col("zone_id").alias(join_key)), join_key, "left_semi"
        )
    distance = mean_distance_cents()
    return legs.filter(distance > 0).select(
        *ROUTE_KEY, (shiftleft(distance, LEG_BITS) + 1).alias("cost")
    )


def _find_shortest_paths(legs: DataFrame) -> DataFrame:
    """Return the minimum cost for every connected pair, doubling ``max_legs`` on each iteration.

    A shortest path with more than ``max_legs`` legs starts with a shortest path of exactly
    ``max_legs`` legs, so only those prefixes are extended and the search stops when there are none.
    Paths are partitioned by origin, so each task keeps only the minimum cost per destination.
    """
    paths, max_legs = legs, 1
    while not (
        prefixes := paths.filter(_unpack_leg_count("cost") == max_legs)
    ).isEmpty():
        if 2 * max_legs >= 2**LEG_BITS:
            raise OverflowError(
                f"A shortest chain has {max_legs} legs, too many to extend"
            )
        suffixes = broadcast_if_few_rows(paths).toDF("via", "do_location_id", "tail")
        extended_paths = (
            prefixes.toDF("pu_location_id", "via", "head")
            .repartition(task_slots(legs.sparkSession), "pu_location_id")
            .join(suffixes, "via")
            .filter("pu_location_id != do_location_id")
            .groupBy(*ROUTE_KEY)
            .agg(F.min(col("head") + col("tail")).alias("cost"))
        )
        paths = materialize(
            paths.union(extended_paths)
            .groupBy(*ROUTE_KEY)
            .agg(F.min("cost").alias("cost"))
        )
        max_legs *= 2
    return paths


def compute_shortest_distances(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the direct and shortest-path distances for every ordered pair of distinct zones.

    A leg is a route with a positive mean distance. Trips are scanned once to build the legs; all
    later work scales only with the number of zones.
    """
    legs = materialize(_build_direct_legs(trips, zones))
    return (
        zone_pairs(zones)
        .filter("pu_location_id != do_location_id")
        .join(legs.withColumnRenamed("cost", "direct"), list(ROUTE_KEY), "left")
        .join(_find_shortest_paths(legs), list(ROUTE_KEY), "left")
        .select(
            *ROUTE_KEY,
            _unpack_distance("direct").alias("direct_distance"),
            _unpack_distance("cost").alias("best_distance"),
            _unpack_leg_count("cost").alias("legs"),
        )
    )
