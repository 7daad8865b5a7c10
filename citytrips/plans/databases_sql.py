"""DuckDB reference queries for the ``databases`` jobs, assuming a new database."""

from citytrips.plans.dashboard_sql import STACKED_CHARTS
from citytrips.plans.refresh_sql import LOADED_DIMENSIONS
from citytrips.plans.route_facts_sql import ROUTE_DISTANCES
from citytrips.plans.warehouse_sql import DIMENSION_STATUSES, VALID_TRIPS
from citytrips.schemas import DIMENSIONS


def _with_snowflake_ctes(query: str) -> str:
    """Wrap a query in CTEs that shadow the input tables with loaded dimensions and valid trips."""
    return f"""
    WITH statuses AS ({DIMENSION_STATUSES})
    FROM (WITH {LOADED_DIMENSIONS}, trip_history AS ({VALID_TRIPS}) {query})
    """


_TABLE_SIZES = " ".join(
    f"UNION ALL SELECT 'table', {position}, '{dim.table}', NULL, count(*) FROM {dim.table}"
    for position, dim in enumerate(DIMENSIONS)
)

SNOWFLAKE_SIZES_AND_CHARTS = _with_snowflake_ctes(f"""
FROM ({STACKED_CHARTS}) {_TABLE_SIZES}
UNION ALL SELECT 'table', 5, 'fact', NULL, count(*) FROM trip_history
""")

DAILY_TOTALS_AFTER_APPEND = f"""
SELECT pickup_datetime::DATE AS pickup_date, count(trip_id) AS held_rows,
       count(*) - count(trip_id) AS added_rows, count(*) AS distinct_ids,
       coalesce(sum(trip_distance), 0)::DECIMAL(20, 2) AS miles,
       sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM (FROM trip_history UNION ALL BY NAME FROM ({VALID_TRIPS})) GROUP BY 1
"""

REQUESTED_ROUTES = _with_snowflake_ctes(f"""
SELECT pu_name, do_name, forms, pu_id, do_id, coalesce(trips, 0) AS trips,
       coalesce(min_distance, 0.1) AS min_distance, coalesce(max_distance, 50) AS max_distance,
       coalesce(avg_distance, 2.5) AS avg_distance
FROM (
    SELECT *, (SELECT max(zone_id) FROM taxi_zones WHERE name = pu_name) AS pu_id,
           (SELECT max(zone_id) FROM taxi_zones WHERE name = do_name) AS do_id
    FROM (SELECT pu_name, do_name, count(*) AS forms FROM quote_forms GROUP BY ALL)
)
LEFT JOIN ({ROUTE_DISTANCES}) ON pu_location_id = pu_id AND do_location_id = do_id
""")
