"""Read-only data quality reports for raw deliveries and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citytrips.ml.features import training_conditions
from citytrips.operators import audits, charges
from citytrips.operators.cleaning import clean, silver_conditions, cast_to_silver
from citytrips.operators.zones import find_unknown_names
from citytrips.schemas import ZONES
from citytrips.sources.inputs import Inputs


def foreign_key_violations(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """List foreign keys missing from their dimension table, with the affected row counts."""
    inputs = Inputs(spark, data_dir, lake_dir)
    return audits.find_orphan_keys(clean(inputs.raw_trips()), inputs.dimensions())


def constraint_report(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count violations of key, not-null, length and range constraints the lake does not enforce."""
    inputs = Inputs(spark, data_dir, lake_dir)
    silver_df = clean(inputs.raw_trips())
    return audits.count_constraint_violations(
        silver_df, inputs.history(), inputs.dimensions()
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips dropped by each filter between the raw data and the training set."""
    typed_df = cast_to_silver(Inputs(spark, data_dir).raw_trips())
    return audits.build_filter_funnel(
        typed_df, silver_conditions() | training_conditions(), start="raw"
    )


def text_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the text values in each column that are silently cast to null."""
    return audits.count_parse_failures(Inputs(spark, data_dir).text_trips())


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips, distinguishing exact duplicates from conflicting versions."""
    return audits.find_duplicate_trips(clean(Inputs(spark, data_dir).raw_trips()))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw columns by month: null counts, invalid values and value ranges."""
    return audits.profile_columns(Inputs(spark, data_dir).raw_trips())


def total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips whose total differs from the sum of their charges, per vendor and month."""
    return charges.summarize_total_mismatches(Inputs(spark, data_dir).raw_trips())


def reversed_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges reversed by a negative row. Cleaning keeps them, which overstates revenue."""
    return charges.match_reversals(Inputs(spark, data_dir).raw_trips())


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue net of duplicate and reversed charges, per vendor and month."""
    return charges.compute_revenue_corrections(Inputs(spark, data_dir).raw_trips())


def implausible_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned trips with an implausible duration or speed, per vendor and month."""
    return audits.count_time_anomalies(clean(Inputs(spark, data_dir).raw_trips()))


def unknown_zone_names(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """List unmatched zone names in quote forms, each with its most likely match."""
    inputs = Inputs(spark, data_dir, lake_dir)
    return find_unknown_names(inputs.table("quote_forms"), inputs.dimension(ZONES))
