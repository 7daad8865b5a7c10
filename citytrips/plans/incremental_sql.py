"""DuckDB reference queries for the ``incremental`` jobs, assuming a new lake."""

from citytrips.plans.route_facts_sql import DISTANCE_AGGREGATES, HAS_ROUTE
from citytrips.plans.warehouse_sql import (
    VALIDATED_TEXT_TRIPS,
    VALIDATED_TRIPS,
    STORED_COLUMNS,
    VALID_TRIPS,
)
from citytrips.schemas import TRIP_COLUMNS, TRIP_NATURAL_KEY

_EXISTING_AND_INCOMING = f"""
SELECT * EXCLUDE (trip_id), false AS is_new FROM trip_history
UNION ALL BY NAME SELECT *, true AS is_new FROM ({VALID_TRIPS})
"""

DAILY_APPENDS = f"""
SELECT pickup_datetime::DATE AS pickup_date, sum(held)::BIGINT AS held_rows,
       sum(greatest(sent - held, 0))::BIGINT AS added_rows,
       sum(least(sent, held))::BIGINT AS skipped_rows,
       sum(total_amount * greatest(sent, held))::DECIMAL(20, 2) AS revenue
FROM (
    SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS held,
           count(*) FILTER (is_new) AS sent
    FROM ({_EXISTING_AND_INCOMING}) GROUP BY ALL
)
GROUP BY 1
"""


def _null_safe_join_condition(columns: tuple[str, ...]) -> str:
    return " AND ".join(f"h.{name} IS NOT DISTINCT FROM w.{name}" for name in columns)


# The merged fact table, excluding the ids generated for inserted trips.
MERGED_TRIPS = f"""
WITH winners AS (
    SELECT *, true AS won FROM ({VALID_TRIPS})
    QUALIFY row_number() OVER (
        PARTITION BY {", ".join(TRIP_NATURAL_KEY)}
        ORDER BY total_amount DESC, {", ".join(f"{name} DESC NULLS LAST" for name in TRIP_COLUMNS)}
    ) = 1
)
SELECT h.trip_id AS old_trip_id,
       {", ".join(f"if(won, w.{name}, h.{name}) AS {name}" for name in TRIP_COLUMNS)},
       CASE WHEN h.trip_id IS NULL THEN 'inserted'
            WHEN won AND NOT ({_null_safe_join_condition(TRIP_COLUMNS)}) THEN 'updated'
            ELSE 'kept' END AS action
FROM trip_history h FULL JOIN winners w ON {_null_safe_join_condition(TRIP_NATURAL_KEY)}
"""

MONTHS_AFTER_NOVEMBER_RELOAD = f"""
SELECT pickup_month, count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (chosen AND NOT is_new) AS removed_rows,
       count(*) FILTER (is_new) AS loaded_rows, count(*) FILTER (is_new = chosen) AS rows_after,
       coalesce(sum(total_amount) FILTER (is_new = chosen), 0)::DECIMAL(20, 2) AS revenue
FROM (
    SELECT *, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
           pickup_month = DATE '2025-11-01' AS chosen
    FROM ({_EXISTING_AND_INCOMING})
)
WHERE chosen OR NOT is_new GROUP BY 1
"""

REVISED_ZONES = """
WITH winners AS (
    SELECT * FROM zone_changes
    WHERE TRY_CAST(zone_id AS INTEGER) IS NOT NULL AND coalesce(length(name), 0) <= 255
        AND (borough_id IS NULL OR borough_id IN (SELECT borough_id FROM boroughs))
    QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT zone_id, if(change_id IS NULL, z.name, w.name) AS name,
       if(change_id IS NULL, z.borough_id, w.borough_id) AS borough_id, change_id,
       CASE WHEN z.zone_id IS NULL THEN 'inserted'
            WHEN change_id IS NOT NULL
                AND (z.name IS DISTINCT FROM w.name OR z.borough_id IS DISTINCT FROM w.borough_id)
                THEN 'updated'
            ELSE 'kept' END AS action
FROM taxi_zones z FULL JOIN winners w USING (zone_id)
"""

REFRESHED_ROUTE_DISTANCES = f"""
SELECT pu_location_id, do_location_id, count(*) AS trips, count(*) FILTER (is_new) AS new_trips,
       {DISTANCE_AGGREGATES},
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'kept' END AS action
FROM ({_EXISTING_AND_INCOMING}) WHERE {HAS_ROUTE} AND trip_distance IS NOT NULL GROUP BY 1, 2
"""

REFRESHED_DEMAND_COUNTS = f"""
SELECT pickup_datetime::DATE AS pickup_date, hour(pickup_datetime)::INTEGER AS pickup_hour,
       b.name AS borough, count(*) AS trips, count(*) FILTER (is_new) AS new_trips,
       sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM ({_EXISTING_AND_INCOMING}) t
LEFT JOIN taxi_zones z ON z.zone_id = t.pu_location_id LEFT JOIN boroughs b USING (borough_id)
GROUP BY 1, 2, 3
"""

RELEASE_OUTCOMES = f"""
WITH listed AS (SELECT list(zone_id) AS ids FROM ({REVISED_ZONES})),
rechecked AS (
    SELECT {STORED_COLUMNS}, reasons AS former, coalesce(array_to_string([
        reason FOR reason IN string_split(reasons, ',')
        IF NOT (reason = 'unknown_pu_zone' AND list_contains(ids, pu_location_id))
        AND NOT (reason = 'unknown_do_zone' AND list_contains(ids, do_location_id))
    ], ','), '') AS remaining
    FROM ({VALIDATED_TRIPS}), listed
)
SELECT pickup_datetime::DATE AS pickup_date,
       CASE WHEN former = '' THEN 'kept' WHEN remaining = '' THEN 'released'
            ELSE 'quarantined' END AS status,
       nullif(if(remaining = '', former, remaining), '') AS reasons, count(*) AS trips,
       nullif(count(*) FILTER (remaining = ''), 0) AS distinct_ids,
       (sum(total_amount) FILTER (remaining = ''))::DECIMAL(20, 2) AS revenue
FROM rechecked GROUP BY 1, 2, 3
"""

_LAKE_SUMMARY = f"""
SELECT ?seq AS seq, * FROM
    (SELECT count(*) AS fact_rows, count(*) AS distinct_ids FROM ?fact),
    (SELECT count(*) AS quarantined_rows FROM judged WHERE reasons <> '' AND delivery <= ?seq),
    (
        SELECT count(*) AS routes, coalesce(sum(trips), 0)::BIGINT AS route_trips,
               coalesce(sum(avg_distance::DECIMAL(20, 2)), 0)::DECIMAL(20, 2) AS avg_distance_sum
        FROM (
            SELECT count(*) AS trips, {DISTANCE_AGGREGATES} FROM ?fact
            WHERE {HAS_ROUTE} AND trip_distance IS NOT NULL GROUP BY pu_location_id, do_location_id
        )
    ),
    (
        SELECT count(DISTINCT (date_trunc('hour', pickup_datetime), b.name)) AS dashboard_rows,
               count(*) AS dashboard_trips,
               coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
        FROM ?fact t LEFT JOIN taxi_zones z ON z.zone_id = t.pu_location_id
        LEFT JOIN boroughs b USING (borough_id)
    )
"""

LAKE_AFTER_EACH_DELIVERY = f"""
WITH judged AS MATERIALIZED (
    SELECT *, 1 AS delivery FROM ({VALIDATED_TRIPS}) UNION ALL SELECT *, 2 FROM ({VALIDATED_TEXT_TRIPS})
), valid AS MATERIALIZED (
    SELECT {STORED_COLUMNS} FROM judged WHERE reasons = ''
), fact_0 AS (
    SELECT * EXCLUDE (trip_id) FROM trip_history
), fact_1 AS MATERIALIZED (
    FROM fact_0 UNION ALL
    (SELECT * EXCLUDE (delivery) FROM valid WHERE delivery = 1 EXCEPT ALL FROM fact_0)
), fact_2 AS MATERIALIZED (
    FROM fact_1 UNION ALL
    (SELECT * EXCLUDE (delivery) FROM valid WHERE delivery = 2 EXCEPT ALL FROM fact_1)
)
""" + " UNION ALL ".join(
    _LAKE_SUMMARY.replace("?seq", str(seq)).replace("?fact", f"fact_{min(seq, 2)}")
    for seq in range(4)
)
