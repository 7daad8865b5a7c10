"""DuckDB SQL equivalents of the ``ingest`` jobs."""

from citytrips.schemas import DOUBLE, INT, RAW_NAMES, SILVER, TIMESTAMP_NTZ

RAW_ROWS = "SELECT * FROM raw_trips"

SILVER_COLUMNS = """
    TRY_CAST(vendorid AS INTEGER) AS vendor_id,
    tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime,
    TRY_CAST(passenger_count AS INTEGER) AS passenger_count,
    trip_distance,
    TRY_CAST(ratecodeid AS INTEGER) AS rate_code_id,
    TRY_CAST(pulocationid AS INTEGER) AS pu_location_id,
    TRY_CAST(dolocationid AS INTEGER) AS do_location_id,
    TRY_CAST(payment_type AS INTEGER) AS payment_type_id,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
    congestion_surcharge
"""
SILVER_FILTER = """
    (trip_distance > 0 OR isnan(trip_distance)) AND (total_amount > 0 OR isnan(total_amount))
"""
SILVER_ROWS = f"SELECT {SILVER_COLUMNS} FROM raw_trips WHERE {SILVER_FILTER}"

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
_TIMESTAMP_PATTERN = r"\d\d\d\d-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_PARSE_TEMPLATES = {
    INT: rf"""CASE WHEN regexp_full_match(?text, '{_NUMBER_PATTERN}') THEN
        TRY_CAST(regexp_replace(?text, '^([+-]?)([0-9]*).*', '\10\2') AS INTEGER) END""",
    DOUBLE: f"""CASE WHEN regexp_full_match(?text, '{_NUMBER_PATTERN}([eE][+-]?[0-9]+)?') THEN
        TRY_CAST(?text AS DOUBLE) END""",
    TIMESTAMP_NTZ: f"""CASE WHEN regexp_full_match(?text, '{_TIMESTAMP_PATTERN}') AND ?text >= '0001' THEN
        TRY_CAST(?text AS TIMESTAMP) END""",
}
# SQL expressions that parse each column of a text delivery, keyed by silver column name.
PARSED_TEXT_COLUMNS = {
    field.name: _PARSE_TEMPLATES[field.dataType].replace(
        "?text", f"trim({RAW_NAMES[field.name]}, ' ')"
    )
    for field in SILVER
}

SILVER_ROWS_FROM_TEXT = f"""
SELECT * FROM (
    SELECT {", ".join(f"{expr} AS {name}" for name, expr in PARSED_TEXT_COLUMNS.items())} FROM text_trips
) WHERE {SILVER_FILTER}
"""

ARCHIVE_MONTHS = f"""
SELECT date_trunc('month', pickup_datetime)::DATE AS pickup_month,
       count(*) FILTER (is_current) AS current_rows,
       count(*) FILTER (NOT is_current) AS archive_rows,
       min(pickup_datetime) AS first_pickup,
       max(pickup_datetime) AS last_pickup
FROM (
    SELECT pickup_datetime, true AS is_current FROM ({SILVER_ROWS})
    UNION ALL SELECT pickup_datetime, false FROM ({SILVER_ROWS_FROM_TEXT})
)
GROUP BY 1
"""
