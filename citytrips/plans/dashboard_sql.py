"""DuckDB reference queries for the ``dashboard`` jobs."""

TRIPS_PER_BOROUGH = """
SELECT b.name AS borough, count(*) AS trips,
       row_number() OVER (ORDER BY count(*) DESC, b.name)::INTEGER AS place
FROM trip_history t JOIN taxi_zones z ON z.zone_id = t.pu_location_id
JOIN boroughs b USING (borough_id)
GROUP BY b.name
"""

TRIPS_PER_HOUR = """
SELECT hour(pickup_datetime)::INTEGER AS pickup_hour, count(*) AS trips FROM trip_history GROUP BY 1
"""

CHARTED_PRICES = (
    "SELECT total_amount FROM trip_history WHERE total_amount BETWEEN 0.01 AND 199.99"
)

PRICE_HISTOGRAM = f"""
WITH prices AS (
    SELECT (total_amount * 100)::BIGINT AS cents, min(cents) OVER () AS low,
           max(cents) OVER () - low AS span
    FROM ({CHARTED_PRICES})
), bins AS (
    SELECT low, span, unnest(range(if(span = 0, 1, 50)))::INTEGER AS bin
    FROM (SELECT DISTINCT low, span FROM prices)
)
SELECT bin, (b.low + bin * b.span / 50) / 100 AS bin_start,
       (b.low + (bin + 1) * b.span / 50) / 100 AS bin_end, count(cents) AS trips
FROM bins b LEFT JOIN prices p ON bin = if(p.span = 0, 0, least(49, 50 * (cents - p.low) // p.span))
GROUP BY ALL
"""

PRICE_DENSITY = f"""
WITH prices AS (
    SELECT total_amount::DOUBLE AS v, count(*) OVER () AS n, min(v) OVER () AS low,
           max(v) OVER () AS high, stddev_samp(v) OVER () * pow(n, -0.2) AS h
    FROM ({CHARTED_PRICES})
), estimates AS (
    SELECT point, low + point * (high - low) / 199 AS price, n * (high - low) / 50 AS area,
           sum(exp(-pow((low + point * (high - low) / 199 - v) / h, 2) / 2))
               / (n * h * sqrt(2 * pi())) AS estimate
    FROM (SELECT *, unnest(range(200))::INTEGER AS point FROM prices WHERE high > low)
    GROUP BY point, n, low, high, h
)
SELECT point, price, if(estimate < 1e-200, 0, estimate) AS density, density * area AS curve
FROM estimates
"""

PRICE_QUANTILES = """
SELECT borough, pickup_hour, pct, trips, prices[(trips * pct + 99) // 100]::DOUBLE AS price
FROM (
    SELECT *, unnest([5, 25, 50, 75, 95]) AS pct FROM (
        SELECT b.name AS borough, hour(pickup_datetime)::INTEGER AS pickup_hour, count(*) AS trips,
               list(total_amount ORDER BY total_amount) AS prices
        FROM trip_history t JOIN taxi_zones z ON z.zone_id = t.pu_location_id
        JOIN boroughs b USING (borough_id)
        WHERE total_amount > 0 AND total_amount < 200 GROUP BY 1, 2
    )
)
"""

STACKED_CHARTS = f"""
SELECT 'borough' AS chart, place - 1 AS seq, borough AS label, NULL::DOUBLE AS x, trips::DOUBLE AS y
FROM ({TRIPS_PER_BOROUGH})
UNION ALL SELECT 'hour', pickup_hour, NULL, pickup_hour, trips FROM ({TRIPS_PER_HOUR})
UNION ALL SELECT 'price_bins', bin, NULL, bin_start, trips FROM ({PRICE_HISTOGRAM})
UNION ALL SELECT 'price_curve', point, NULL, price, curve FROM ({PRICE_DENSITY})
"""
