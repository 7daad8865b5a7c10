"""Zone dimension operators: borough and name lookups, upserts, and zone pair generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collate,
    collect_list,
    count,
    explode,
    expr,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    trim,
)

from citytrips.functions.numbers import fits_int
from citytrips.functions.rules import first_failed_rule
from citytrips.operators.validation import is_unlisted, look_up_key
from citytrips.runtime import broadcast_if_small, task_slots
from citytrips.schemas import BOROUGHS, ZONES, Dimensions


def with_borough(
    df: DataFrame,
    geography: Dimensions,
    zone_id_col: str = "pu_location_id",
    borough_col: str = "borough",
    zone_name: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Add the borough name for ``zone_id_col`` and, optionally, the zone name.

    Rows with a null or unmatched zone or borough are dropped, or get nulls with ``how="left"``.
    """
    zones = broadcast_if_small(geography[ZONES]).selectExpr(
        "zone_id AS _zone",
        f"name AS {zone_name or '_zone_name'}",
        "borough_id AS _borough",
    )
    boroughs = broadcast_if_small(geography[BOROUGHS]).selectExpr(
        "borough_id AS _borough", f"name AS {borough_col}"
    )
    joined = df.join(zones, expr(f"{zone_id_col} = _zone"), how)
    return joined.join(boroughs, "_borough", how).drop(
        "_zone", "_zone_name", "_borough"
    )


def zone_ids_by_name(zones: DataFrame) -> DataFrame:
    """Return one row per zone name with its canonical id, the highest id with that name."""
    return (
        zones.filter("name IS NOT NULL")
        .groupBy("name")
        .agg(F.max("zone_id").alias("zone_id"))
    )


def list_zone_names(zones: DataFrame) -> DataFrame:
    """Return the ``zone_ids_by_name`` mapping with each name's sort position and all of its ids."""
    sorted_ids = sort_array(collect_list("zone_id"))
    by_name = zones.filter("name IS NOT NULL").groupBy("name")
    return by_name.agg(
        F.max("zone_id").alias("zone_id"),
        array_join(sorted_ids.cast("array<string>"), ",").alias("all_ids"),
    ).withColumn("place", row_number().over(Window.orderBy("name")))


def find_unknown_names(forms: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each unmatched zone name in ``forms`` with its ``entries`` count and a suggested zone.

    The suggestion is the zone whose name differs only in case, Unicode normalization or surrounding
    spaces. Ties are broken by the highest id.
    """
    normalized_name = collate(trim("name"), "UNICODE_CI").alias("spelling")
    suggested_zone = F.max(struct("zone_id", col("name").alias("zone_name"))).alias(
        "meant"
    )
    return (
        forms.select(explode(array("pu_name", "do_name")).alias("name"))
        .filter("name IS NOT NULL")
        .join(broadcast_if_small(zones), "name", "left_anti")
        .groupBy("name")
        .agg(count("*").alias("entries"), normalized_name)
        .join(zones.groupBy(normalized_name).agg(suggested_zone), "spelling", "left")
        .select("name", "entries", "meant.*")
    )


def zone_pairs(zones: DataFrame) -> DataFrame:
    """Return every origin-destination pair, for lookup tables that need one row per route.

    The output size is the zone count squared, regardless of the number of trips. Destinations are
    hashed into one bucket per task slot, and each bucket is exploded by a single task.
    """
    num_buckets = task_slots(zones.sparkSession)
    destinations = zones.groupBy(
        pmod(F.hash("zone_id"), num_buckets).alias("block")
    ).agg(collect_list("zone_id").alias("ids"))
    origins = zones.select(
        col("zone_id").alias("pu_location_id"),
        explode(sequence(lit(0), lit(num_buckets - 1))).alias("block"),
    ).repartition(num_buckets, "block")
    return origins.join(destinations, "block").select(
        "pu_location_id", explode("ids").alias("do_location_id")
    )


def validate_changes(changes: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first rule each zone change fails, or null if it is valid."""
    rules = {
        "bad_id": ~fits_int("zone_id"),
        "too_long": length("name") > ZONES.max_length,
        "unknown_borough": is_unlisted("borough_id"),
    }
    joined = look_up_key(changes, "borough_id", boroughs, BOROUGHS.key)
    return joined.select(*changes.columns, first_failed_rule(rules).alias("reason"))


def apply_changes(zones: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest change per zone and return all zones with ``change_id`` and ``action``.

    Each change is a full row image, so its nulls also overwrite existing values.
    """
    attributes = struct("name", "borough_id")
    latest = F.max(struct("changed_at", "change_id", attributes.alias("new"))).alias(
        "latest"
    )
    latest_changes = (
        changes.groupBy("zone_id").agg(latest).select("zone_id", "latest.*")
    )
    old, new = col("old"), col("new")
    return (
        zones.select("zone_id", attributes.alias("old"))
        .join(latest_changes, "zone_id", "full")
        .withColumn("state", coalesce(new, old))
        .select(
            "zone_id",
            "state.*",
            "change_id",
            first_failed_rule(
                {"inserted": old.isNull(), "updated": new != old}, "kept"
            ).alias("action"),
        )
    )
