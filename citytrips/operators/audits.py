"""Read-only data quality reports for raw data and warehouse tables."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    struct,
    when,
)

from citytrips.functions import money
from citytrips.functions.numbers import clamp, finite_mean, is_finite
from citytrips.functions.rules import any_of, first_failed_rule
from citytrips.functions.times import month_start
from citytrips.operators.cleaning import TEXT_PARSERS, add_missing_fee_columns
from citytrips.operators.tallies import (
    id_block,
    count_distinct_in_block,
    label_at,
    position_range,
    union_by_name,
)
from citytrips.operators.validation import is_unlisted, look_up_key, look_up_trip_keys
from citytrips.schemas import (
    BIGINT,
    BOROUGHS,
    DOUBLE,
    MEASURE_COLUMNS,
    RAW,
    RAW_NAMES,
    REQUIRED_TRIP_COLUMNS,
    SILVER,
    TRIP_COLUMNS,
    TRIP_FOREIGN_KEYS,
    TRIP_NATURAL_KEY,
    ZONES,
    Dimensions,
)

# Maximum plausible duration (hours) and average speed (mph) of a city trip.
LONGEST_TRIP_HOURS, TOP_SPEED = 6, 100

NUMERIC_RAW_COLUMNS = tuple(
    field.name for field in RAW if field.dataType in (BIGINT, DOUBLE)
)


def find_orphan_keys(silver: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return each orphan foreign key in trips or zones, with its row count and pickup time range."""
    orphan_ids = array(
        *(when(is_unlisted(name), col(name)) for name in TRIP_FOREIGN_KEYS)
    )
    trip_orphans = (
        look_up_trip_keys(silver, dimensions)
        .filter(any_of(map(is_unlisted, TRIP_FOREIGN_KEYS)))
        .select(
            posexplode(orphan_ids).alias("position", "missing_id"), "pickup_datetime"
        )
        .filter("missing_id IS NOT NULL")
        .withColumn("column_name", label_at("position", list(TRIP_FOREIGN_KEYS)))
    )
    zone_orphans = (
        look_up_key(dimensions[ZONES], BOROUGHS.key, dimensions[BOROUGHS], BOROUGHS.key)
        .filter(is_unlisted(BOROUGHS.key))
        .select(
            lit(BOROUGHS.key).alias("column_name"),
            col(BOROUGHS.key).alias("missing_id"),
        )
    )
    missing_id = col("missing_id").cast("long").alias("missing_id")
    return (
        union_by_name([trip_orphans, zone_orphans])
        .groupBy("column_name", missing_id)
        .agg(
            count("*").alias("row_count"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )


def _count_violations(
    table: str, df: DataFrame, rules: dict[str, dict[str, str]], size: str = "count(*)"
) -> DataFrame:
    """Count violations per rule and column in one pass, using the SQL aggregates in ``rules``."""
    row_exprs = [
        f"'{table}', '{column}', '{rule}', coalesce({size}, 0), coalesce({violations}, 0)"
        for rule, columns in rules.items()
        for column, violations in columns.items()
    ]
    aliases = "table_name, column_name, rule, checked_rows, violations"
    return df.selectExpr(
        f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({aliases})"
    )


def _null_count_exprs(*names: str) -> dict[str, str]:
    return {name: f"count_if({name} IS NULL)" for name in names}


def count_constraint_violations(
    silver: DataFrame, history: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Count violations of the warehouse's unique, not-null, length and numeric range constraints."""
    range_checks = {
        name: f"count_if(abs({name}) >= {money.MONEY_LIMIT}D)"
        for name in MEASURE_COLUMNS
    }
    silver_rules = {
        "not_null": _null_count_exprs(*REQUIRED_TRIP_COLUMNS),
        "numeric_range": range_checks,
    }
    block_counts = history.groupBy(id_block("trip_id")).agg(
        count("*").alias("trips"),
        (count("trip_id") - count_distinct_in_block("trip_id")).alias("repeats"),
    )
    history_rules = {"unique": {"trip_id": "sum(repeats)"}}
    reports = [
        _count_violations("silver", silver, silver_rules),
        _count_violations(
            "trip_history", block_counts, history_rules, size="sum(trips)"
        ),
    ]
    for dim, dim_df in dimensions.items():
        rules = {
            "unique": {dim.key: f"count({dim.key}) - count(DISTINCT {dim.key})"},
            "not_null": _null_count_exprs(dim.label) if dim.label_required else {},
            "length": {dim.label: f"count_if(length({dim.label}) > {dim.max_length})"},
        }
        reports.append(_count_violations(dim.table, dim_df, rules))
    return union_by_name(reports)


def build_filter_funnel(
    df: DataFrame, conditions: Mapping[str, Column], start: str
) -> DataFrame:
    """Count the rows kept and dropped by each successive filter, in a single pass."""
    cumulative_filters = accumulate(conditions.values(), operator.and_)
    counts = df.agg(
        array(count("*"), *map(count_if, cumulative_filters)).alias("counts")
    )
    return counts.select(
        "counts", posexplode("counts").alias("seq", "kept_rows")
    ).select(
        "seq",
        label_at("seq", [start, *conditions]).alias("stage"),
        "kept_rows",
        expr("counts[greatest(seq - 1, 0)] - kept_rows AS dropped_rows"),
    )


def count_parse_failures(raw_text: DataFrame) -> DataFrame:
    """Count missing, parsed and unparseable values per text column, with the most common failure."""
    parsers = {
        RAW_NAMES[column.name]: TEXT_PARSERS[column.dataType] for column in SILVER
    }
    # Null if the value parses, an empty string if it is missing, otherwise the unparseable text.
    unparsed_exprs = ", ".join(
        f"if({parse(name)} IS NULL, coalesce(trim({name}), ''), NULL)"
        for name, parse in parsers.items()
    )
    unpivoted_df = raw_text.selectExpr(
        f"posexplode(array({unparsed_exprs})) AS (position, text)"
    )
    counts = unpivoted_df.groupBy("position", "text").count()
    text, row_count = col("text"), col("count")
    top_failure = F.min(when(text != "", struct((-row_count).alias("rank"), text)))

    def count_rows_where(condition: str) -> Column:
        return expr(f"coalesce(sum(count) FILTER (WHERE {condition}), 0)")

    return (
        union_by_name([counts, position_range(raw_text.sparkSession, len(parsers))])
        .groupBy(label_at("position", list(parsers)).alias("column_name"))
        .agg(
            count_rows_where("text = ''").alias("missing_rows"),
            count_rows_where("text IS NULL").alias("parsed_rows"),
            count_rows_where("text != ''").alias("failed_rows"),
            top_failure["text"].alias("top_failure"),
            coalesce(-top_failure["rank"], lit(0)).alias("top_failure_rows"),
        )
    )


def find_duplicate_trips(silver: DataFrame) -> DataFrame:
    """Return duplicated natural keys with their row count, version count and min/max total."""
    versions = silver.groupBy(*TRIP_COLUMNS).agg(count("*").alias("copies"))
    trips = versions.groupBy(*TRIP_NATURAL_KEY).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.min("total_amount").alias("min_total"),
        F.max("total_amount").alias("max_total"),
    )
    return trips.filter("copies > 1")


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profile numeric columns by pickup month: null and suspect value counts, min, max and mean."""
    values = array(*NUMERIC_RAW_COLUMNS).cast("array<double>")
    unpivoted_df = (
        add_missing_fee_columns(raw)
        .withColumn("pickup_month", month_start("tpep_pickup_datetime"))
        .select("pickup_month", posexplode(values).alias("position", "value"))
        .withColumn("finite", when(is_finite("value"), col("value")))
    )
    finite = col("finite")
    min_value = F.min(finite)
    max_value = F.max(finite)
    profile = unpivoted_df.groupBy("pickup_month", "position").agg(
        label_at("position", NUMERIC_RAW_COLUMNS).alias("column_name"),
        count("*").alias("row_count"),
        (count("*") - count("value")).alias("null_rows"),
        (count("value") - count(finite)).alias("non_finite_rows"),
        count_if(finite == 0).alias("zero_rows"),
        count_if(finite < 0).alias("negative_rows"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
        clamp(finite_mean(finite), min_value, max_value).alias("mean_value"),
    )
    return profile.drop("position")


def count_time_anomalies(silver: DataFrame) -> DataFrame:
    """Count trips and each type of timestamp anomaly per vendor and month.

    A trip is counted only under the first anomaly it matches.
    """
    duration = "dropoff_datetime - pickup_datetime"
    exceeds_max_speed = expr(f"trip_distance * 3600 > {TOP_SPEED} * bigint({duration})")
    anomaly_rules = {
        "missing_time": expr("pickup_datetime IS NULL OR dropoff_datetime IS NULL"),
        "ends_before_start": expr("dropoff_datetime < pickup_datetime"),
        "no_duration": expr("dropoff_datetime = pickup_datetime"),
        "too_long": expr(f"{duration} > INTERVAL {LONGEST_TRIP_HOURS} HOURS"),
        "too_fast": is_finite("trip_distance") & exceeds_max_speed,
    }
    flagged_df = silver.withColumn("fault", first_failed_rule(anomaly_rules))
    by_vendor_month = flagged_df.groupBy(
        "vendor_id", month_start("pickup_datetime").alias("pickup_month")
    )
    counts = [count_if(col("fault") == name).alias(name) for name in anomaly_rules]
    return by_vendor_month.agg(count("*").alias("trips"), *counts)
