"""Per-group quantiles that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from citytrips.functions import money
from citytrips.operators.charts import with_usual_price
from citytrips.schemas import MONEY


def price_percentiles(
    trips: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Count ``trips`` in the usual price range and compute exact ``p10``, ``p50``, ... per group.

    Uses the nearest-rank method: the lowest price whose cumulative share reaches the percentile.
    Trips are pre-aggregated by price, so each window partition has at most 19,999 rows regardless
    of group size.
    """
    price = money.cents("total_amount").alias("cents")
    counts = with_usual_price(trips).groupBy(*keys, price).count()
    price_window = Window.partitionBy(*keys).orderBy("cents")
    cumulative_window = price_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = price_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_counts = counts.withColumns(
        {
            "reached": F.sum("count").over(cumulative_window),
            "trips": F.sum("count").over(full_window),
        }
    )

    def percentile_expr(percent: int):
        meets_rank = col("reached") * 100 >= col("trips") * percent
        return money.cents_to_decimal(
            F.min(when(meets_rank, col("cents"))), MONEY
        ).alias(f"p{percent}")

    return cumulative_counts.groupBy(*keys, "trips").agg(
        *map(percentile_expr, percents)
    )
