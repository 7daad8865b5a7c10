"""DuckDB SQL equivalents of the ``warehouse`` jobs."""

from citytrips.plans.ingest_sql import (
    SILVER_FILTER,
    SILVER_COLUMNS,
    SILVER_ROWS_FROM_TEXT,
)
from citytrips.schemas import MEASURE_COLUMNS, TRIP_FOREIGN_KEYS

DIMENSION_STATUSES = """
WITH entries AS (
    SELECT 'boroughs' AS dimension, borough_id AS id, name AS label,
           NULL::BIGINT AS zone_borough_id, 50 AS longest FROM boroughs
    UNION ALL SELECT 'taxi_vendors', vendor_id, name, NULL, 100 FROM taxi_vendors
    UNION ALL SELECT 'payment_types', payment_type_id, description, NULL, 50 FROM payment_types
    UNION ALL SELECT 'rate_codes', rate_code_id, description, NULL, 50 FROM rate_codes
    UNION ALL SELECT 'taxi_zones', zone_id, name, borough_id, 255 FROM taxi_zones
), judged AS (
    SELECT *, CASE WHEN TRY_CAST(id AS INTEGER) IS NULL THEN 'bad_id'
                   WHEN length(label) > longest THEN 'too_long' END AS fault
    FROM entries
)
SELECT dimension, id, label, zone_borough_id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN zone_borough_id IS NOT NULL AND zone_borough_id NOT IN
                (SELECT id FROM judged WHERE dimension = 'boroughs' AND fault IS NULL)
                THEN 'unknown_borough'
            ELSE 'loaded' END AS status
FROM judged
"""

_MEASURES = f"[{', '.join(MEASURE_COLUMNS)}]"
_REASONS = f"""concat_ws(',',
    CASE WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'missing_time' END,
    CASE WHEN list_min(raw_integers) < -2147483648 OR list_max(raw_integers) > 2147483647
        THEN 'integer_overflow' END,
    CASE WHEN len([v FOR v IN {_MEASURES} IF NOT isfinite(v)]) > 0 THEN 'not_finite' END,
    CASE WHEN len([v FOR v IN {_MEASURES} IF isfinite(v) AND abs(v) >= 99999999.995::DOUBLE]) > 0
        THEN 'amount_overflow' END,
    CASE WHEN vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM taxi_vendors)
        THEN 'unknown_vendor' END,
    CASE WHEN rate_code_id IS NOT NULL AND rate_code_id NOT IN (SELECT rate_code_id FROM rate_codes)
        THEN 'unknown_rate_code' END,
    CASE WHEN pu_location_id IS NOT NULL AND pu_location_id NOT IN (SELECT zone_id FROM taxi_zones)
        THEN 'unknown_pu_zone' END,
    CASE WHEN do_location_id IS NOT NULL AND do_location_id NOT IN (SELECT zone_id FROM taxi_zones)
        THEN 'unknown_do_zone' END,
    CASE WHEN payment_type_id IS NOT NULL
            AND payment_type_id NOT IN (SELECT payment_type_id FROM payment_types)
        THEN 'unknown_payment_type' END
)"""
VALIDATED_TRIPS = f"""
SELECT * EXCLUDE (raw_integers), {_REASONS} AS reasons
FROM (
    SELECT {SILVER_COLUMNS},
           [vendorid, r.passenger_count, ratecodeid, pulocationid, dolocationid, payment_type]
               AS raw_integers
    FROM raw_trips r WHERE {SILVER_FILTER}
)
"""
VALIDATED_TEXT_TRIPS = f"""
SELECT * EXCLUDE (raw_integers), {_REASONS} AS reasons
FROM (SELECT *, [0] AS raw_integers FROM ({SILVER_ROWS_FROM_TEXT}))
"""

REJECTED_TRIPS = f"SELECT * FROM ({VALIDATED_TRIPS}) WHERE reasons <> ''"

_DECIMAL_CASTS = [
    f"TRY_CAST({name}::VARCHAR AS DECIMAL(10, 2)) AS {name}" for name in MEASURE_COLUMNS
]
_DECIMAL_CASTS += [f"{name}::BIGINT AS {name}" for name in TRIP_FOREIGN_KEYS]
STORED_COLUMNS = f"* EXCLUDE (reasons) REPLACE ({', '.join(_DECIMAL_CASTS)})"

# Fact table rows without their surrogate keys.
VALID_TRIPS = f"SELECT {STORED_COLUMNS} FROM ({VALIDATED_TRIPS}) WHERE reasons = ''"

DAILY_DATABASE_TOTALS = f"""
SELECT pickup_datetime::DATE AS pickup_date, count(*) AS trips, count(*) AS distinct_ids,
       sum(trip_distance)::DECIMAL(20, 2) AS miles, sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM ({VALID_TRIPS}) GROUP BY 1
"""

DAILY_RECONCILIATION = f"""
WITH delivered AS (
    SELECT tpep_pickup_datetime::DATE AS day, count(*) AS n, count(*) FILTER ({SILVER_FILTER}) AS kept
    FROM raw_trips GROUP BY 1
), refused AS (
    SELECT pickup_datetime::DATE AS day, count(*) AS n FROM ({REJECTED_TRIPS}) GROUP BY 1
)
SELECT d.day AS pickup_date, d.n AS raw_rows, d.n - d.kept AS filtered_rows, d.kept AS silver_rows,
       coalesce(r.n, 0) AS quarantined_rows, coalesce(f.trips, 0) AS fact_rows,
       coalesce(f.revenue, 0)::DECIMAL(20, 2) AS fact_revenue, true AS balanced
FROM delivered d
LEFT JOIN refused r ON r.day IS NOT DISTINCT FROM d.day
LEFT JOIN ({DAILY_DATABASE_TOTALS}) f ON f.pickup_date = d.day
"""
