"""DuckDB SQL equivalents of the ``route_facts`` jobs."""

from citytrips.plans.ingest_sql import SILVER_ROWS

HAS_ROUTE = "pu_location_id IS NOT NULL AND do_location_id IS NOT NULL"
_MEAN_CENTS = """
    sign(sum(trip_distance)) * (((abs(sum(trip_distance)) * 200)::HUGEINT + count(*))
        // (2 * count(*)))
"""
DISTANCE_AGGREGATES = f"""
    min(trip_distance)::DOUBLE AS min_distance, max(trip_distance)::DOUBLE AS max_distance,
    ({_MEAN_CENTS})::DOUBLE / 100 AS avg_distance
"""

ROUTE_DISTANCES = f"""
SELECT pu_location_id, do_location_id, count(*) AS trips, {DISTANCE_AGGREGATES}
FROM trip_history WHERE {HAS_ROUTE} AND trip_distance IS NOT NULL GROUP BY 1, 2
"""


def with_route_history(source_sql: str, pickup_col: str, dropoff_col: str) -> str:
    """Build SQL joining ``source_sql`` to route distance stats, with defaults for unseen routes."""
    return f"""
    SELECT r.*, h.trips IS NOT NULL AS has_history, coalesce(h.min_distance, 0.1) AS min_distance,
           coalesce(h.max_distance, 50.0) AS max_distance,
           coalesce(h.avg_distance, 2.5) AS avg_distance
    FROM ({source_sql}) r
    LEFT JOIN ({ROUTE_DISTANCES}) h
        ON h.pu_location_id = r.{pickup_col} AND h.do_location_id = r.{dropoff_col}
    """


_ZONE_PAIRS = """
SELECT zone_id AS pu_location_id, unnest((SELECT list(zone_id) FROM taxi_zones)) AS do_location_id
FROM taxi_zones
"""

FORM_DISTANCE_DEFAULTS = f"""
SELECT *, max_distance + 15 AS distance_limit
FROM ({with_route_history(_ZONE_PAIRS, "pu_location_id", "do_location_id")})
"""

ROUTE_PRICE_PERCENTILES = f"""
SELECT pu_location_id, do_location_id, trips, prices[(trips * 10 + 99) // 100] AS p10,
       prices[(trips * 50 + 99) // 100] AS p50, prices[(trips * 90 + 99) // 100] AS p90
FROM (
    SELECT pu_location_id, do_location_id, count(*) AS trips,
           list(total_amount ORDER BY total_amount) AS prices
    FROM trip_history WHERE {HAS_ROUTE} AND total_amount > 0 AND total_amount < 200 GROUP BY 1, 2
)
"""

ATYPICAL_TRIPS = f"""
SELECT vendor_id, pickup_datetime, pu_location_id, do_location_id, trip_distance, has_history,
       min_distance, max_distance, if(trip_distance < min_distance, 'short', 'long') AS side
FROM ({with_route_history(SILVER_ROWS, "pu_location_id", "do_location_id")})
WHERE NOT isnan(trip_distance) AND (trip_distance < min_distance OR trip_distance > max_distance)
"""
