"""DuckDB reference queries for the final output of the streaming jobs in ``trips``."""

from citytrips.plans.ingest_sql import SILVER_ROWS
from citytrips.plans.route_facts_sql import HAS_ROUTE
from citytrips.plans.warehouse_sql import DAILY_RECONCILIATION

DAILY_LOAD_COUNTS = f"""
SELECT pickup_date, fact_rows, quarantined_rows, fact_rows AS distinct_ids, fact_revenue AS revenue
FROM ({DAILY_RECONCILIATION}) WHERE silver_rows > 0
"""

HOURLY_DEMAND = f"""
SELECT date_trunc('hour', pickup_datetime) AS hour_start, b.name AS borough, count(*) AS trips
FROM ({SILVER_ROWS}) t JOIN taxi_zones z ON z.zone_id = t.pu_location_id
JOIN boroughs b USING (borough_id)
WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2
"""

DELIVERED_ROUTE_DISTANCES = f"""
SELECT pu_location_id, do_location_id, count(*) AS trips, min(trip_distance) AS min_distance,
       max(trip_distance) AS max_distance, avg(trip_distance) AS avg_distance,
       max(pickup_datetime) AS last_pickup
FROM ({SILVER_ROWS}) WHERE {HAS_ROUTE} AND isfinite(trip_distance) GROUP BY 1, 2
"""
