"""Upserts and incremental aggregate merges."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from citytrips.operators.tallies import union_by_name
from citytrips.runtime import num_shuffle_partitions
from citytrips.schemas import TRIP_COLUMNS, TRIP_NATURAL_KEY

# Columns a correction can update, in the priority order used to rank versions of a trip.
UPDATABLE_COLUMNS = (
    "total_amount",
    *(name for name in TRIP_COLUMNS if name not in (*TRIP_NATURAL_KEY, "total_amount")),
)


def compute_trip_upserts(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return the rows to upsert, with ``action`` set to ``updated`` or ``inserted``.

    Source rows are deduplicated by natural key, keeping the highest total. Every matching target
    row takes the new values and keeps its id; new trips have a null ``trip_id``.

    The target may hold any number of duplicates of a trip, so its rows are salted by id to avoid
    skew. Each source row is replicated only to the salts that occur, almost always just one.
    """
    # Struct equality is null-safe. The leading hash lets sorts compare a single number.
    join_keys = ["hash", "identity"]
    key_cols = [
        xxhash64(*TRIP_NATURAL_KEY).alias("hash"),
        struct(*TRIP_NATURAL_KEY).alias("identity"),
    ]
    values = struct(*UPDATABLE_COLUMNS)
    salt = pmod(
        xxhash64("trip_id"), 4 * num_shuffle_partitions(target_df.sparkSession)
    ).alias("salt")

    salted_target = target_df.select("trip_id", *key_cols, salt, values.alias("old"))
    deduped_source = (
        union_by_name(
            [
                source_df.select(*key_cols, values.alias("new")),
                salted_target.select(*join_keys, "salt"),
            ]
        )
        .groupBy(join_keys)
        .agg(F.max("new").alias("new"), collect_set("salt").alias("salts"))
        .filter("new IS NOT NULL")
    )
    salted_source = deduped_source.select(
        *join_keys, explode("salts").alias("salt"), "new"
    )
    updates = salted_target.join(salted_source, [*join_keys, "salt"]).filter(
        "new != old"
    )
    inserts = deduped_source.filter("size(salts) = 0")
    changes = union_by_name([updates, inserts]).select("trip_id", "identity.*", "new.*")
    action = "if(trip_id IS NULL, 'inserted', 'updated') AS action"
    return changes.selectExpr("trip_id", *TRIP_COLUMNS, action)


def fold(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge a batch's totals into existing totals, using each measure's aggregate function.

    Both inputs must have a ``trips`` count; ``new_trips`` is the part contributed by ``source_df``.
    """
    combined_df = target_df.withColumn("new_trips", lit(0)).unionByName(
        source_df.withColumn("new_trips", col("trips"))
    )
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    return combined_df.groupBy(*keys).agg(
        *agg_exprs, F.sum("new_trips").alias("new_trips")
    )


def upsert(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all source rows plus the unmatched target rows. Keys must be unique and non-null."""
    values = struct(*(name for name in target_df.columns if name not in keys))
    old_df = target_df.select(*keys, values.alias("old"))
    new_df = source_df.select(*keys, values.alias("new"))
    merged_df = old_df.join(new_df, list(keys), "full").withColumn(
        "row", coalesce("new", "old")
    )
    return merged_df.select(*keys, "row.*")
