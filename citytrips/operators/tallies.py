"""Aggregation helpers for comparing counts and sums across tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, lit, shiftright

from citytrips.functions import money
from citytrips.functions.times import pickup_date


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def position_range(spark: SparkSession, count: int) -> DataFrame:
    """Generate one row per ``position`` so a report includes every row even for empty input."""
    return spark.range(count, numPartitions=1).selectExpr("int(id) AS position")


def label_at(position_col: str, labels: Sequence[str]) -> Column:
    """Look up a label by position. Grouping by position is cheaper than grouping by string label."""
    return get(lit(list(labels)), position_col)


def id_block(id_col: str) -> Column:
    """Return an id's block index, where each block covers 64 consecutive ids."""
    return shiftright(id_col, 6)


def count_distinct_in_block(id_col: str) -> Column:
    """Return a bitmap aggregate for the exact distinct id count within one ``id_block``.

    Summing over blocks matches ``count_distinct``, but each task shuffles one 64-bit bitmap per
    block instead of every id. This is efficient because generated keys are mostly consecutive.
    """
    return F.expr(f"coalesce(bit_count(bit_or(shiftleft(1L, int({id_col} & 63)))), 0)")


def daily_totals(
    trips: DataFrame, keys: Sequence[str] = (), **conditions: Column
) -> DataFrame:
    """Compute ``trips``, ``distinct_ids``, ``miles`` and ``revenue`` per pickup date and ``keys``.

    Each entry in ``conditions`` adds a column counting the stored trips that satisfy it.
    """
    count_exprs = {
        "trips": F.count("*"),
        **{name: count_if(condition) for name, condition in conditions.items()},
        "distinct_ids": count_distinct_in_block("trip_id"),
    }
    measures = {"miles": "trip_distance", "revenue": "total_amount"}
    block_totals = trips.groupBy(pickup_date(), *keys, id_block("trip_id")).agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        *(F.sum(money.cents(column)).alias(name) for name, column in measures.items()),
    )
    return block_totals.groupBy("pickup_date", *keys).agg(
        *(F.sum(name).alias(name) for name in count_exprs),
        *(money.total(name).alias(name) for name in measures),
    )


def count_by(
    key: Column, tables: dict[str, DataFrame], revenue_of: Iterable[str]
) -> DataFrame:
    """Count rows per ``key`` across all tables, with one count column named after each table.

    ``revenue`` is the exact sum of ``total_amount`` over the tables named in ``revenue_of``.
    A union needs only one shuffle of partial counts and, unlike outer joins, no special handling
    of null keys.
    """
    revenue_tables = set(revenue_of)
    tagged_dfs = []
    for position, (name, df) in enumerate(tables.items()):
        amount = (
            money.cents("total_amount")
            if name in revenue_tables
            else lit(0).cast("long")
        )
        tagged_dfs.append(
            df.select(key, lit(position).alias("_table"), amount.alias("_cents"))
        )
    df = union_by_name(tagged_dfs)
    counts = [count_if(col("_table") == i).alias(name) for i, name in enumerate(tables)]
    return df.groupBy(df.columns[0]).agg(
        *counts, money.total("_cents").alias("revenue")
    )
