"""A mergeable quantile sketch for non-negative values, stored as (bucket, n) rows.

Buckets grow geometrically, as in DDSketch (Masson, Rim and Lee, 2019), so the relative error of
each quantile is at most ``RELATIVE_ACCURACY``, and a sketch has about 115 rows per order of
magnitude regardless of input size. Sketches merge by summing counts, so merge order does not matter.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, log, when

RELATIVE_ACCURACY = 0.01
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ACCURACY) / (1 - RELATIVE_ACCURACY)
MIN_INDEXABLE_VALUE = 1e-6
ZERO_BUCKET = math.floor(math.log(MIN_INDEXABLE_VALUE, BUCKET_GROWTH_FACTOR))


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of ``value_col`` per key. Values below ``MIN_INDEXABLE_VALUE`` count as zero."""
    bucket = when(
        col(value_col) >= MIN_INDEXABLE_VALUE,
        ceil(log(BUCKET_GROWTH_FACTOR, value_col)),
    ).otherwise(ZERO_BUCKET)
    return df.groupBy(*keys, bucket.alias("bucket")).agg(count("*").alias("n"))


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Merge sketches by ``keys`` and return the value count ``n`` and the named quantiles."""
    key_window = Window.partitionBy(*keys)
    cdf = F.sum("n").over(key_window.orderBy("bucket")) / F.sum("n").over(key_window)
    bucket_estimate = F.pow(BUCKET_GROWTH_FACTOR, col("bucket")) * (
        1 - RELATIVE_ACCURACY
    )
    value = when(col("bucket") > ZERO_BUCKET, bucket_estimate).otherwise(0.0)
    quantile_cols = [
        F.min(when(col("reached") >= probability, value)).alias(name)
        for name, probability in probabilities.items()
    ]
    cumulative_df = merge_sketches(sketches, keys).withColumn("reached", cdf)
    return cumulative_df.groupBy(*keys).agg(F.sum("n").alias("n"), *quantile_cols)
