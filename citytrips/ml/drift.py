"""Data drift in the model's inputs between two sets of trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    floor,
    lit,
    posexplode,
    try_divide,
    when,
)

from citytrips.operators.tallies import label_at, position_range, union_by_name
from citytrips.runtime import materialize
from citytrips.schemas import FEATURES, TARGET

# Bin widths for continuous columns, in miles or dollars.
BIN_WIDTHS = {"trip_distance": 1, TARGET: 5}


def distribution_shift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute the per-column total variation distance (0 to 1) between two training sets."""
    columns = [*FEATURES, TARGET]
    binned_cols = [
        floor(col(c) / BIN_WIDTHS[c]) if c in BIN_WIDTHS else c for c in columns
    ]
    is_new = col("is_new")
    counts = materialize(
        union_by_name(
            [
                old_df.withColumn("is_new", lit(False)),
                new_df.withColumn("is_new", lit(True)),
            ]
        )
        .select(is_new, posexplode(array(*binned_cols)).alias("position", "class"))
        .groupBy("position", "class")
        .agg(count_if(~is_new).alias("old"), count_if(is_new).alias("new"))
    )
    totals = counts.filter("position = 0").agg(F.sum("old"), F.sum("new")).first()
    old_total, new_total = (lit(total or 0).cast("long") for total in totals)
    frequency_diff = F.abs(try_divide("old", old_total) - try_divide("new", new_total))
    return (
        union_by_name([counts, position_range(old_df.sparkSession, len(columns))])
        .groupBy(label_at("position", columns).alias("feature"))
        .agg(
            old_total.alias("old_rows"),
            new_total.alias("new_rows"),
            F.sum(when(col("old") == 0, col("new")).otherwise(0)).alias("unseen_rows"),
            (F.sum(frequency_diff) / 2).alias("drift"),
        )
    )
