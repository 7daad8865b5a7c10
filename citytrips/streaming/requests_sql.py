"""DuckDB SQL for the expected output of the ``requests`` jobs after all input is processed."""

from citytrips.plans.quoting_sql import REQUESTS_WITH_HISTORY

DISTANCE_ALERTS = f"""
SELECT request_id, requested_at, pu_loc, do_loc, distance, has_history, min_distance, max_distance
FROM ({REQUESTS_WITH_HISTORY})
WHERE NOT isnan(distance) AND (distance < min_distance OR distance > max_distance)
"""
