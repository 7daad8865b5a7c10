"""DuckDB SQL equivalents of the ``reporting`` jobs."""

_TRIPS_WITH_LABELS = """
SELECT t.*, v.name AS vendor, p.description AS payment, r.description AS rate,
       pz.name AS pu_zone, pb.name AS pu_borough, dz.name AS do_zone, db.name AS do_borough,
       dz.zone_id IS NOT NULL AS dropoff_listed
FROM trip_history t
LEFT JOIN taxi_vendors v ON v.vendor_id = t.vendor_id
LEFT JOIN payment_types p ON p.payment_type_id = t.payment_type_id
LEFT JOIN rate_codes r ON r.rate_code_id = t.rate_code_id
LEFT JOIN taxi_zones pz ON pz.zone_id = t.pu_location_id
LEFT JOIN boroughs pb ON pb.borough_id = pz.borough_id
LEFT JOIN taxi_zones dz ON dz.zone_id = t.do_location_id
LEFT JOIN boroughs db ON db.borough_id = dz.borough_id
"""

DENORMALIZED_TRIPS = f"""
SELECT trip_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, total_amount,
       vendor, payment, rate, pu_zone, pu_borough, do_zone, do_borough
FROM ({_TRIPS_WITH_LABELS})
"""

BOROUGH_FLOWS = f"""
SELECT pu_borough, do_borough, count(*) AS trips, sum(total_amount)::DECIMAL(20, 2) AS revenue,
       avg(trip_distance)::DOUBLE AS avg_distance,
       count(*) / sum(count(*)) OVER (PARTITION BY pu_borough) AS share
FROM ({_TRIPS_WITH_LABELS}) WHERE pu_borough IS NOT NULL AND do_borough IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_REVENUE = f"""
SELECT *,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY pickup_month), 0) AS revenue_share
FROM (
    SELECT date_trunc('month', pickup_datetime)::DATE AS pickup_month, vendor_id, payment_type_id,
           rate_code_id, vendor, payment, rate, count(*) AS trips,
           sum(coalesce(fare_amount, 0))::DECIMAL(20, 2) AS fares,
           sum(coalesce(tip_amount, 0))::DECIMAL(20, 2) AS tips,
           sum(coalesce(tolls_amount, 0))::DECIMAL(20, 2) AS tolls,
           sum(total_amount)::DECIMAL(20, 2) AS revenue
    FROM ({_TRIPS_WITH_LABELS}) GROUP BY ALL
)
"""

WEEKLY_DEMAND = """
SELECT *, trips / sum(trips) OVER (PARTITION BY pu_location_id) AS share,
       row_number() OVER (
           PARTITION BY pu_location_id ORDER BY trips DESC, pickup_day_of_week, pickup_hour
       ) = 1 AS is_peak
FROM (
    SELECT pu_location_id, (isodow(pickup_datetime) - 1)::INTEGER AS pickup_day_of_week,
           hour(pickup_datetime)::INTEGER AS pickup_hour, count(*) AS trips,
           avg(total_amount)::DOUBLE AS avg_total
    FROM trip_history WHERE pu_location_id IS NOT NULL GROUP BY ALL
)
"""

BUSIEST_ROUTES = f"""
SELECT pu_borough AS borough,
       row_number() OVER (
           PARTITION BY pu_borough ORDER BY count(*) DESC, pu_location_id, do_location_id
       )::INTEGER AS place,
       pu_location_id, do_location_id, pu_zone, do_zone, count(*) AS trips,
       sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM ({_TRIPS_WITH_LABELS}) WHERE pu_borough IS NOT NULL AND dropoff_listed
GROUP BY pu_borough, pu_location_id, do_location_id, pu_zone, do_zone
QUALIFY place <= 10
"""
