"""DuckDB SQL equivalents of the ``refresh`` jobs."""

from citytrips.plans import dashboard_sql
from citytrips.plans.ingest_sql import SILVER_ROWS
from citytrips.plans.training_sql import TRAINING_ROWS
from citytrips.plans.warehouse_sql import (
    DIMENSION_STATUSES,
    REJECTED_TRIPS,
    VALID_TRIPS,
)
from citytrips.schemas import DIMENSIONS

# The CTEs for the loaded dimensions and the new fact table shadow the input tables, so the
# queries of the individual jobs read from the CTEs instead.
LOADED_DIMENSIONS = ", ".join(f"""{dim.table} AS (
        SELECT id AS {dim.key}, label AS {dim.label}
               {", zone_borough_id AS borough_id" if dim.parent else ""}
        FROM statuses WHERE dimension = '{dim.table}' AND status = 'loaded'
    )""" for dim in DIMENSIONS)
_DIMENSION_COUNTS = " ".join(
    f"UNION ALL SELECT '{dim.table}', count(*), NULL, NULL FROM {dim.table}"
    for dim in DIMENSIONS
)

DATASET_COUNTS = f"""
WITH statuses AS ({DIMENSION_STATUSES})
SELECT * FROM (
    WITH {LOADED_DIMENSIONS}, trip_history AS ({VALID_TRIPS})
    SELECT 'fact' AS dataset, count(*) AS row_count, NULL::BIGINT AS trips,
           coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue FROM trip_history
    {_DIMENSION_COUNTS}
    UNION ALL SELECT 'raw', count(*), NULL, NULL FROM raw_trips
    UNION ALL SELECT 'silver', count(*), NULL, NULL FROM ({SILVER_ROWS})
    UNION ALL SELECT 'quarantine', count(*), NULL, NULL FROM ({REJECTED_TRIPS})
    UNION ALL SELECT 'borough', count(*), coalesce(sum(trips), 0)::BIGINT, NULL
        FROM ({dashboard_sql.TRIPS_PER_BOROUGH})
    UNION ALL SELECT 'hour', count(*), coalesce(sum(trips), 0)::BIGINT, NULL
        FROM ({dashboard_sql.TRIPS_PER_HOUR})
    UNION ALL SELECT 'price_bins', count(*), coalesce(sum(trips), 0)::BIGINT, NULL
        FROM ({dashboard_sql.PRICE_HISTOGRAM})
    UNION ALL SELECT 'price_curve', count(*), NULL, NULL FROM ({dashboard_sql.PRICE_DENSITY})
    UNION ALL SELECT 'metrics', 1, NULL, NULL
    UNION ALL SELECT 'checks', 5, NULL, NULL
)
"""

STAGE_COUNTS_AFTER_RESTART = f"""
SELECT CASE WHEN dataset IN ('raw', 'silver', 'fact') THEN dataset
            WHEN dataset IN ('borough', 'hour', 'price_bins', 'price_curve') THEN 'dashboard'
            ELSE 'dimensions' END AS stage,
       if(stage IN ('fact', 'dashboard'), 2, 1) AS finished_in, sum(row_count)::BIGINT AS row_count
FROM ({DATASET_COUNTS}) WHERE dataset NOT IN ('quarantine', 'metrics', 'checks') GROUP BY ALL
"""

STAGE_OUTCOMES_AFTER_BRANCH_FAILURE = f"""
WITH sizes AS (
    SELECT stage, row_count FROM ({STAGE_COUNTS_AFTER_RESTART})
    UNION ALL SELECT 'train', count(*) FROM ({TRAINING_ROWS})
    UNION ALL SELECT 'checks', 5
), runs AS (
    SELECT broken_stage, broken_stage = 'train' OR NOT EXISTS ({TRAINING_ROWS}) AS untrained
    FROM unnest(['dashboard', 'train']) broken(broken_stage)
)
SELECT broken_stage, stage,
       CASE WHEN stage = broken_stage OR stage = 'train' AND untrained THEN 'failed'
            WHEN stage = 'checks' AND untrained THEN 'skipped' ELSE 'done' END AS status,
       if(status = 'done', row_count, NULL) AS row_count
FROM runs, sizes
"""
