"""DuckDB SQL equivalents of the ``quality`` jobs."""

from citytrips.operators.audits import NUMERIC_RAW_COLUMNS
from citytrips.operators.charges import CHARGE_COLUMNS
from citytrips.plans.ingest_sql import (
    SILVER_FILTER,
    SILVER_COLUMNS,
    SILVER_ROWS,
    PARSED_TEXT_COLUMNS,
)
from citytrips.schemas import (
    DIMENSIONS,
    MEASURE_COLUMNS,
    RAW_NAMES,
    TRIP_FOREIGN_KEYS,
    TRIP_NATURAL_KEY,
)

_UNION = " UNION ALL "

_ORPHAN_TRIP_KEYS = _UNION.join(f"""
    SELECT '{column}' AS column_name, {column}::BIGINT AS missing_id, pickup_datetime FROM silver
    WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {dim.key} FROM {dim.table})
    """ for column, dim in TRIP_FOREIGN_KEYS.items())

ORPHAN_KEYS = f"""
WITH silver AS ({SILVER_ROWS})
SELECT column_name, missing_id, count(*) AS row_count, min(pickup_datetime) AS first_pickup,
       max(pickup_datetime) AS last_pickup
FROM (
    {_ORPHAN_TRIP_KEYS}
    UNION ALL SELECT 'borough_id', borough_id, NULL FROM taxi_zones
    WHERE borough_id IS NOT NULL AND borough_id NOT IN (SELECT borough_id FROM boroughs)
)
GROUP BY 1, 2
"""

_VIOLATION_TEMPLATES = {
    "unique": "count({0}) - count(DISTINCT {0})",
    "not_null": "count(*) - count({0})",
    "length": "count(*) FILTER (length({0}) > {1})",
    "numeric_range": "count(*) FILTER (NOT isfinite({0}) OR abs({0}) >= 99999999.995::DOUBLE)",
}
_RULES = [
    ("trip_history", "unique", "trip_id"),
    *(
        ("silver", "not_null", c)
        for c in ("pickup_datetime", "dropoff_datetime", "total_amount")
    ),
    *(("silver", "numeric_range", column) for column in MEASURE_COLUMNS),
    *((dim.table, "unique", dim.key) for dim in DIMENSIONS),
    *((dim.table, "not_null", dim.label) for dim in DIMENSIONS if dim.label_required),
    *((dim.table, "length", dim.label, dim.max_length) for dim in DIMENSIONS),
]

CONSTRAINT_VIOLATIONS = f"WITH silver AS ({SILVER_ROWS})" + _UNION.join(f"""
    SELECT '{table}' AS table_name, '{rule_args[0]}' AS column_name, '{rule}' AS rule,
           count(*) AS checked_rows, {_VIOLATION_TEMPLATES[rule].format(*rule_args)} AS violations
    FROM {table}
    """ for table, rule, *rule_args in _RULES)

ROWS_PER_STAGE = f"""
WITH s0 AS (SELECT {SILVER_COLUMNS} FROM raw_trips),
s1 AS (FROM s0 WHERE trip_distance > 0 OR isnan(trip_distance)),
s2 AS (FROM s1 WHERE total_amount > 0 OR isnan(total_amount)),
s3 AS (
    FROM s2 WHERE pickup_datetime IS NOT NULL AND passenger_count IS NOT NULL
        AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
        AND NOT isnan(trip_distance) AND NOT isnan(total_amount)
),
s4 AS (FROM s3 WHERE total_amount BETWEEN 2.5 AND 200),
s5 AS (FROM s4 WHERE trip_distance > 0.1 AND trip_distance < 200)
SELECT *, coalesce(lag(kept_rows) OVER (ORDER BY seq) - kept_rows, 0) AS dropped_rows
FROM (
    SELECT 0 AS seq, 'raw' AS stage, count(*) AS kept_rows FROM s0
    UNION ALL SELECT 1, 'positive_distance', count(*) FROM s1
    UNION ALL SELECT 2, 'positive_total', count(*) FROM s2
    UNION ALL SELECT 3, 'complete', count(*) FROM s3
    UNION ALL SELECT 4, 'price_range', count(*) FROM s4
    UNION ALL SELECT 5, 'distance_range', count(*) FROM s5
)
"""

PARSE_FAILURES = _UNION.join(f"""(
    WITH cells AS (
        SELECT coalesce(trim({RAW_NAMES[name]}, ' '), '') AS text, {expr} IS NOT NULL AS parsed
        FROM text_trips
    ), commonest AS (
        SELECT text, count(*) AS n FROM cells WHERE text <> '' AND NOT parsed
        GROUP BY 1 ORDER BY n DESC, text LIMIT 1
    )
    SELECT '{RAW_NAMES[name]}' AS column_name, count(*) FILTER (text = '') AS missing_rows,
           count(*) FILTER (parsed) AS parsed_rows,
           count(*) FILTER (text <> '' AND NOT parsed) AS failed_rows,
           (SELECT text FROM commonest) AS top_failure,
           coalesce((SELECT n FROM commonest), 0) AS top_failure_rows
    FROM cells
    )""" for name, expr in PARSED_TEXT_COLUMNS.items())

DUPLICATE_TRIPS = f"""
SELECT vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
       count(*) AS copies, count(DISTINCT s) AS versions, min(total_amount) AS min_total,
       max(total_amount) AS max_total
FROM ({SILVER_ROWS}) s GROUP BY 1, 2, 3, 4, 5 HAVING count(*) > 1
"""

COLUMN_PROFILE = _UNION.join(f"""
    SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
           '{name}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_rows,
           count(*) FILTER (NOT isfinite(v)) AS non_finite_rows,
           count(*) FILTER (v = 0) AS zero_rows,
           count(*) FILTER (v < 0 AND isfinite(v)) AS negative_rows,
           min(v) FILTER (isfinite(v)) AS min_value, max(v) FILTER (isfinite(v)) AS max_value,
           avg(v) FILTER (isfinite(v)) AS mean_value
    FROM (SELECT tpep_pickup_datetime, {name}::DOUBLE AS v FROM raw_trips) GROUP BY 1
    """ for name in NUMERIC_RAW_COLUMNS)

TOTAL_MISMATCHES = f"""
WITH rounded AS (
    SELECT vendorid, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
           [if(abs(v) < 99999999.995::DOUBLE, TRY_CAST(v::VARCHAR AS DECIMAL(10, 2)), NULL)
            FOR v IN [total_amount, {", ".join(f"-coalesce({name}, 0)" for name in CHARGE_COLUMNS)}]
           ] AS terms,
           if(list_count(terms) = len(terms), list_sum(terms), NULL) AS gap
    FROM raw_trips
)
SELECT vendorid, pickup_month, count(*) AS trips, count(*) - count(gap) AS unchecked,
       count(*) FILTER (gap = 0) AS matching, count(*) FILTER (gap > 0) AS total_higher,
       count(*) FILTER (gap < 0) AS total_lower, coalesce(sum(gap), 0)::DECIMAL(20, 2) AS net_gap
FROM rounded GROUP BY 1, 2
"""

REVERSED_CHARGES = """
SELECT *, least(charges, reversals) AS cancelled, greatest(reversals - charges, 0) AS unmatched
FROM (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
           abs(total_amount) AS amount, count(*) FILTER (total_amount > 0) AS charges,
           count(*) FILTER (total_amount < 0) AS reversals
    FROM raw_trips WHERE isfinite(total_amount) GROUP BY ALL
)
WHERE reversals > 0
"""

REVENUE_CORRECTIONS = f"""
WITH amounts AS (
    SELECT *, abs(TRY_CAST(total_amount::VARCHAR AS DECIMAL(10, 2))) AS amount,
           bool_or(total_amount < 0) OVER same_charge AS is_reversed,
           row_number() OVER (same_charge ORDER BY {SILVER_FILTER} DESC NULLS LAST) AS copy
    FROM (SELECT {SILVER_COLUMNS} FROM raw_trips) WHERE abs(total_amount) < 99999999.995::DOUBLE
    WINDOW same_charge AS (PARTITION BY {", ".join(TRIP_NATURAL_KEY)}, amount)
)
SELECT vendor_id, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
       sum(amount)::DECIMAL(20, 2) AS gross,
       sum(if(copy > 1, amount, 0))::DECIMAL(20, 2) AS repeated,
       sum(if(copy = 1 AND is_reversed, amount, 0))::DECIMAL(20, 2) AS reversed,
       (gross - repeated - reversed)::DECIMAL(20, 2) AS net
FROM amounts WHERE {SILVER_FILTER} GROUP BY 1, 2
"""

TIME_ANOMALIES = f"""
SELECT vendor_id, date_trunc('month', pickup_datetime)::DATE AS pickup_month, count(*) AS trips,
       count(*) - count(seconds) AS missing_time,
       count(*) FILTER (seconds < 0) AS ends_before_start,
       count(*) FILTER (seconds = 0) AS no_duration,
       count(*) FILTER (seconds > 21600) AS too_long,
       count(*) FILTER (
           seconds > 0 AND seconds <= 21600 AND isfinite(trip_distance)
           AND trip_distance * 3600 > 100 * floor(seconds)
       ) AS too_fast
FROM (
    SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 AS seconds
    FROM ({SILVER_ROWS})
)
GROUP BY 1, 2
"""
