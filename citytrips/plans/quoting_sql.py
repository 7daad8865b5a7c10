"""DuckDB SQL equivalents of the ``quoting`` jobs that do not need a model."""

from citytrips.plans.route_facts_sql import with_route_history

ZONE_NAMES = """
SELECT name, max(zone_id) AS zone_id, string_agg(zone_id, ',' ORDER BY zone_id) AS all_ids,
       row_number() OVER (ORDER BY name)::INTEGER AS place
FROM taxi_zones WHERE name IS NOT NULL GROUP BY name
"""

REQUEST_FEATURES = r"""
WITH timed AS (
    SELECT *, trim(pickup_time, ' ') AS text,
           CASE WHEN pickup_time IS NULL THEN requested_at
                WHEN text >= '0001' AND regexp_full_match(
                    text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?'
                ) THEN TRY_CAST(text AS TIMESTAMP) END AS pickup_at
    FROM price_requests
)
SELECT request_id, distance AS trip_distance, pu_loc AS pu_location_id, do_loc AS do_location_id,
       coalesce(passengers, 1) AS passenger_count, hour(pickup_at)::INTEGER AS pickup_hour,
       (isodow(pickup_at) - 1)::INTEGER AS pickup_day_of_week, pickup_at,
       CASE WHEN distance IS NULL OR NOT isfinite(distance) THEN 'bad_distance'
            WHEN pu_loc IS NULL OR do_loc IS NULL THEN 'missing_zone'
            WHEN pickup_at IS NULL THEN 'bad_time' END AS error
FROM timed
"""

REQUESTS_WITH_HISTORY = with_route_history(
    "SELECT DISTINCT * FROM price_requests", "pu_loc", "do_loc"
)

REQUEST_CHECKS = f"""
SELECT request_id, has_history, min_distance, max_distance,
       if(isnan(distance), NULL, distance < min_distance OR distance > max_distance) AS atypical,
       coalesce(distance >= 0 AND distance <= max_distance + 15, false) AS distance_ok,
       coalesce(passengers, 1) BETWEEN 1 AND 6 AS passengers_ok
FROM ({REQUESTS_WITH_HISTORY})
"""

_FORMS_WITH_IDS = """
SELECT *, (SELECT max(zone_id) FROM taxi_zones WHERE name = pu_name) AS pu_id,
       (SELECT max(zone_id) FROM taxi_zones WHERE name = do_name) AS do_id
FROM quote_forms
"""

RESOLVED_FORMS = rf"""
SELECT *, dayname(pickup_at) AS day_name,
       CASE WHEN pu_id IS NULL OR do_id IS NULL THEN 'unknown_zone'
            WHEN pickup_at IS NULL THEN 'bad_time'
            WHEN passengers < 1 OR passengers > 6 THEN 'bad_passengers'
            WHEN isnan(distance) OR distance < 0 OR distance > max_distance + 15 THEN 'bad_distance'
            ELSE 'ok' END AS status
FROM (
    SELECT form_id, pu_id, do_id, min_distance, max_distance,
           coalesce(distance, avg_distance) AS distance, coalesce(passengers, 1) AS passengers,
           coalesce(trip_date, submitted_at::DATE) + CASE
               WHEN trip_time IS NULL THEN date_trunc('minute', submitted_at)::TIME
               WHEN regexp_full_match(trip_time, '([01]\d|2[0-3]):[0-5]\d')
                   THEN TRY_CAST(trip_time || ':00' AS TIME) END AS pickup_at
    FROM ({with_route_history(_FORMS_WITH_IDS, "pu_id", "do_id")})
)
"""
