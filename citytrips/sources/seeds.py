"""Seed dimensions for the public NYC yellow taxi data, for users without their own lookup tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from citytrips.runtime import create_literal_df
from citytrips.schemas import (
    BOROUGHS,
    PAYMENT_TYPES,
    RATE_CODES,
    VENDORS,
    ZONES,
    Dimensions,
)
from citytrips.sources.inputs import Inputs

# Lookup values for boroughs and for the vendor, payment and rate codes in the public trip records.
CODE_LISTS = {
    BOROUGHS: {
        1: "Manhattan",
        2: "Brooklyn",
        3: "Queens",
        4: "Bronx",
        5: "Staten Island",
        6: "Unknown",
        7: "EWR",
    },
    VENDORS: {
        1: "Creative Mobile Technologies",
        2: "VeriFone",
        6: "Myle Technologies Inc",
        7: "Helix",
        99: "Unknown",
    },
    PAYMENT_TYPES: {
        0: "Flex Fare",
        1: "Credit Card",
        2: "Cash",
        3: "No Charge",
        4: "Dispute",
        5: "Unknown",
        6: "Voided Trip",
    },
    RATE_CODES: {
        1: "Standard rate",
        2: "JFK",
        3: "Newark",
        4: "Nassau or Westchester",
        5: "Negotiated fare",
        6: "Group ride",
        99: "Unknown",
    },
}


def standard_dimensions(spark: SparkSession, zones_csv: str) -> Dimensions:
    """Build the seed dimensions from ``CODE_LISTS`` and a zone lookup CSV.

    The CSV must have ``LocationID``, ``Zone`` and ``Borough`` columns. Zones with an unrecognized
    borough get a null ``borough_id``.
    """
    dimensions = {
        dimension: create_literal_df(spark, codes.items(), dimension.schema)
        for dimension, codes in CODE_LISTS.items()
    }
    boroughs_df = dimensions[BOROUGHS].withColumnRenamed("name", "Borough")
    zones_df = spark.read.csv(zones_csv, header=True, escape='"').join(
        boroughs_df, "Borough", "left"
    )
    columns = ("bigint(LocationID) AS zone_id", "Zone AS name", "borough_id")
    return dimensions | {ZONES: zones_df.selectExpr(*columns)}


def write_standard_dimensions(inputs: Inputs, zones_csv: str) -> None:
    """Write ``standard_dimensions`` as input tables. Raise if any of them already exists."""
    for dimension, df in standard_dimensions(inputs.spark, zones_csv).items():
        df.write.parquet(inputs.path(dimension.table))
