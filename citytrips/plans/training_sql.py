"""DuckDB SQL equivalents of the ``training`` jobs that do not require a model."""

from citytrips.plans.ingest_sql import SILVER_ROWS


def _training_rows(trips_sql: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT trip_distance::DOUBLE AS trip_distance, pu_location_id, do_location_id,
               passenger_count, hour(pickup_datetime)::INTEGER AS pickup_hour,
               (isodow(pickup_datetime) - 1)::INTEGER AS pickup_day_of_week,
               total_amount::DOUBLE AS total_amount
        FROM ({trips_sql})
        WHERE total_amount BETWEEN 2.5 AND 200 AND trip_distance > 0.1 AND trip_distance < 200
    ) WHERE COLUMNS(*) IS NOT NULL
    """


TRAINING_ROWS = _training_rows(SILVER_ROWS)

ROUTE_MEAN_ERRORS = f"""
WITH known AS (SELECT * FROM trip_history WHERE total_amount BETWEEN 2.5 AND 200),
errors AS (
    SELECT pickup_hour, mean,
           coalesce(mean, (SELECT avg(total_amount)::DOUBLE FROM known)) - total_amount AS error
    FROM ({TRAINING_ROWS}) LEFT JOIN (
        SELECT pu_location_id, do_location_id, avg(total_amount)::DOUBLE AS mean
        FROM known GROUP BY 1, 2
    ) USING (pu_location_id, do_location_id)
)
SELECT pickup_hour, count(*) AS trips, count(*) - count(mean) AS fallback_trips,
       sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
FROM errors GROUP BY 1
"""

FEATURE_DRIFT = f"""
WITH sides AS (
    SELECT *, false AS is_new FROM ({_training_rows("FROM trip_history")})
    UNION ALL SELECT *, true FROM ({TRAINING_ROWS})
), classes AS (
    SELECT feature, count(*) FILTER (NOT is_new) AS was, count(*) FILTER (is_new) AS now
    FROM (
        UNPIVOT (
            SELECT * REPLACE (floor(trip_distance)::BIGINT AS trip_distance,
                              floor(total_amount / 5)::BIGINT AS total_amount) FROM sides
        ) ON COLUMNS(* EXCLUDE (is_new)) INTO NAME feature VALUE class
    )
    GROUP BY feature, class
)
SELECT feature, old_rows, new_rows, sum(if(was = 0, now, 0))::BIGINT AS unseen_rows,
       sum(abs(was / nullif(old_rows, 0) - now / nullif(new_rows, 0))) / 2 AS drift
FROM (
    SELECT *, sum(was) OVER (PARTITION BY feature)::BIGINT AS old_rows,
           sum(now) OVER (PARTITION BY feature)::BIGINT AS new_rows
    FROM classes
)
GROUP BY 1, 2, 3
"""
