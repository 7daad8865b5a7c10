"""Jobs that incrementally load a delivery into existing tables.

If the target table does not exist, each job first bootstraps it from ``trip_history``. After that
it reads only the delivery and the stored days that overlap with it. All jobs are idempotent and
can be rerun or restarted without double counting.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from citytrips.functions import money
from citytrips.functions.times import is_in_month, month_start, parse_month, pickup_date
from citytrips.operators import routes, zones
from citytrips.operators.cleaning import clean, clean_and_flag
from citytrips.operators.copies import except_all
from citytrips.operators.merging import compute_trip_upserts
from citytrips.operators.tallies import (
    count_by,
    daily_totals,
    id_block,
    count_distinct_in_block,
    union_by_name,
)
from citytrips.operators.validation import ValidatedTrips, as_flagged_silver
from citytrips.plans import stages, totals
from citytrips.runtime import run_concurrently, materialize, scratch_folder, spread
from citytrips.schemas import BOROUGHS, OVERFLOW_FLAG, TRIP_COLUMNS, ZONES
from citytrips.sources.deliveries import DeliveryLedger, content_digest
from citytrips.sources.fact_table import FactTable
from citytrips.sources.inputs import Inputs
from citytrips.sources.lake import Lake
from citytrips.sources.layers import copy_dataset
from citytrips.sources.trip_store import TripStore
from citytrips.sources.versions import Store


def _prepare_load(
    inputs: Inputs, lake: Lake, silver: DataFrame
) -> tuple[TripStore, ValidatedTrips]:
    """Return the initialized trip store and the incoming trips, materialized for validation."""
    validate = partial(ValidatedTrips, silver, inputs.trip_dimensions(), once=True)
    return run_concurrently(
        lake.spark, [partial(stages.stocked_trips, inputs, lake), validate]
    )


def _read_overlapping_days(fact: FactTable, valid: DataFrame) -> DataFrame:
    """Read existing trips on the pickup dates in ``valid``, to match duplicates and corrections."""
    return fact.read_days(
        [day for (day,) in valid.select(pickup_date()).distinct().collect()]
    )


def _append_missing(fact: FactTable, valid: DataFrame) -> DataFrame:
    return fact.append(except_all(valid, _read_overlapping_days(fact, valid)))


def _commit_load(
    inputs: Inputs, store: TripStore, trips: ValidatedTrips, write_fact: Callable
):
    """Atomically write the fact table, quarantine rejected trips and record the delivered files."""
    steps = [
        write_fact,
        partial(store.quarantine.refile, trips),
        partial(store.deliveries.note_files, inputs.delivered_files()),
    ]
    with store.transaction():
        return run_concurrently(store.spark, steps)[0]


def append_new_trips(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append incoming trips that are missing from the fact table and return daily load counts.

    Uses ``EXCEPT ALL`` semantics: only copies of a trip beyond those already stored are appended.
    """
    inputs = Inputs(spark, data_dir, lake_dir)
    store, trips = _prepare_load(
        inputs, Lake(spark, lake_dir), clean_and_flag(inputs.raw_trips())
    )
    existing, valid = store.fact.read(), trips.valid()
    appended = _commit_load(
        inputs, store, trips, partial(_append_missing, store.fact, valid)
    )
    tables = {"held_rows": existing, "added_rows": appended, "valid_rows": valid}
    daily_counts = count_by(
        pickup_date(), tables, revenue_of=["held_rows", "added_rows"]
    )
    skipped = expr("valid_rows - added_rows AS skipped_rows")
    stored_days = daily_counts.filter("held_rows + added_rows > 0")
    return stored_days.select(
        "pickup_date", "held_rows", "added_rows", skipped, "revenue"
    )


def upsert_corrected_trips(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the delivery into the fact table and return every row with its merge ``action``.

    Corrected trips are updated and new trips are inserted in a single transaction.
    """
    inputs = Inputs(spark, data_dir, lake_dir)
    store, trips = _prepare_load(
        inputs, Lake(spark, lake_dir), clean_and_flag(inputs.raw_trips())
    )

    def upsert_trips() -> tuple[DataFrame, DataFrame]:
        existing = _read_overlapping_days(store.fact, trips.valid())
        return store.fact.upsert(
            compute_trip_upserts(existing, trips.valid()), among=existing
        )

    changed, unchanged = _commit_load(inputs, store, trips, upsert_trips)
    merged = changed.unionByName(unchanged.withColumn("action", lit("kept")))
    old_id_expr = "if(action = 'inserted', NULL, trip_id) AS old_trip_id"
    return merged.selectExpr("trip_id", old_id_expr, *TRIP_COLUMNS, "action")


def reload_fact_month(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    month: str = "2025-11",
) -> DataFrame:
    """Overwrite one month of the fact table from the delivery and return row counts per month."""
    inputs = Inputs(spark, data_dir, lake_dir)
    lake = Lake(spark, lake_dir)
    month_key = parse_month(month)
    incoming = clean_and_flag(inputs.raw_trips()).filter(
        is_in_month("pickup_datetime", month_key)
    )
    store, trips = _prepare_load(inputs, lake, incoming)
    fact = store.fact
    before_reload = {"rows_before": fact.read(), "removed_rows": fact.read({month_key})}
    steps = [
        lambda: fact.replace(trips.valid(), {month_key}),
        lambda: store.quarantine.refile(trips),
    ]
    with store.transaction():
        loaded, _ = run_concurrently(spark, steps)
    return count_by(
        month_start("pickup_datetime").alias("pickup_month"),
        before_reload | {"loaded_rows": loaded, "rows_after": fact.read()},
        revenue_of=["rows_after"],
    )


def upsert_zones(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Apply the latest valid change to each zone and quarantine changes that fail validation."""
    inputs = Inputs(spark, data_dir, lake_dir)
    lake = Lake(spark, lake_dir)
    changes = zones.validate_changes(
        inputs.table("zone_changes"), inputs.dimension(BOROUGHS)
    )
    lake.publish("quarantine/zone_changes", changes.filter("reason IS NOT NULL"))
    updated_zones = zones.apply_changes(
        inputs.dimension(ZONES), changes.filter("reason IS NULL")
    )
    return lake.dimension(ZONES).replace(updated_zones)


def release_quarantined_trips(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the zones, then move quarantined trips that now pass validation to the fact table.

    Returns daily counts of trips ``kept``, ``released`` (by previous rejection reasons) or still
    ``quarantined``. If the fact table does not exist, it is first loaded from the delivery.
    """
    lake = Lake(spark, lake_dir)
    inputs = Inputs(spark, data_dir, lake.root)
    store = lake.trips()
    if not store.fact.exists:
        incoming = ValidatedTrips(
            clean_and_flag(inputs.raw_trips()), inputs.trip_dimensions()
        )
        with store.transaction():
            store.clear()
            stages.append_validated_trips(store, incoming, inputs.delivered_files())
    upsert_zones(spark, data_dir, lake.root)
    existing = store.fact.read()
    quarantined = as_flagged_silver(store.quarantine.read())
    trips = ValidatedTrips(quarantined, inputs.trip_dimensions())
    steps = [
        partial(store.fact.append, trips.valid(also=["reasons"])),
        partial(store.quarantine.replace, trips.refused()),
    ]
    with store.transaction():
        released, rejected = run_concurrently(spark, steps)
    status = expr("if(reasons IS NULL, 'kept', 'released')")
    fact_totals = daily_totals(
        union_by_name([existing, released]), ["reasons"]
    ).withColumn("status", status)
    rejected_counts = rejected.groupBy(pickup_date(), "reasons").agg(
        count("*").alias("trips")
    )
    report = union_by_name(
        [fact_totals, rejected_counts.withColumn("status", lit("quarantined"))]
    )
    return report.select(
        "pickup_date", "status", "reasons", "trips", "distinct_ids", "revenue"
    )


def compact_fact_table(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    rows_per_file: int = 500_000,
    appends: int = 10,
) -> DataFrame:
    """Compact the fact table's small files and return daily totals and file counts to reconcile.

    If the fact table does not exist, ``trip_history`` is first loaded in ``appends`` batches.
    Superseded files and records are removed only if this run wrote them.
    """
    store = Lake(spark, lake_dir).trips()
    store.fact.adopt_in_parts(Inputs(spark, data_dir).table("trip_history"), appends)
    files_before = store.fact.files_per_day().selectExpr(
        "pickup_date", "files AS files_before"
    )
    files_before = materialize(files_before)
    store.fact.compact(rows_per_file)
    store.expire()
    files_after = store.fact.files_per_day().selectExpr(
        "pickup_date", "files AS files_after"
    )
    return (
        daily_totals(store.fact.read())
        .join(files_before, "pickup_date")
        .join(files_after, "pickup_date")
    )


def _refresh_totals(
    inputs: Inputs, lake: Lake, aggregate: totals.IncrementalAggregate
) -> DataFrame:
    """Update the stored aggregate from the delivery's unprocessed files and return it."""
    store = Store(lake.spark, lake.path(f"marts/{aggregate.name}"))
    if not aggregate.table(store).exists:
        aggregate.recount(store, inputs.table("trip_history"))
    with store.transaction():
        unprocessed = DeliveryLedger(store).claim(inputs.raw_trips())
        if unprocessed is not None:
            trips = ValidatedTrips(
                clean_and_flag(unprocessed), inputs.trip_dimensions()
            )
            aggregate.add(store, trips.valid())
    return aggregate.table(store).read()


def refresh_route_stats(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored distance statistics per route from the delivery.

    Each file is counted exactly once, even with re-uploads, moves or late-arriving files.
    """
    inputs = Inputs(spark, data_dir, lake_dir)
    new_trips = col("new_trips")
    route_totals = _refresh_totals(
        inputs, Lake(spark, lake_dir), totals.ROUTE_AGGREGATE
    )
    action = (
        when(new_trips == col("trips"), "inserted")
        .when(new_trips > 0, "updated")
        .otherwise("kept")
    )
    return routes.totals_to_distance_stats(route_totals).withColumn("action", action)


def refresh_dashboard_counts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored counts per day, hour and borough from the delivery.

    Each file is counted exactly once, even with re-uploads, moves or late-arriving files.
    """
    inputs = Inputs(spark, data_dir, lake_dir)
    lake = Lake(spark, lake_dir)
    counts = _refresh_totals(
        inputs, lake, totals.hourly_demand_aggregate(inputs.geography())
    )
    return counts.withColumn("revenue", money.cents_to_decimal(col("cents"))).drop(
        "cents"
    )


class IncrementalLoader:
    """Loads deliveries into a lake, keeping its aggregates consistent with the fact table."""

    def __init__(self, inputs: Inputs, lake: Lake):
        self._store = stages.stocked_trips(inputs, lake)
        self._dimensions = inputs.dimensions()
        self._totals = (
            totals.ROUTE_AGGREGATE,
            totals.hourly_demand_aggregate(self._dimensions),
        )
        self._places = content_digest(
            union_by_name(self._dimensions[dim] for dim in (ZONES, BOROUGHS))
        )
        # Another job may have changed the trips or zones since the aggregates were computed.
        if self._store.section("notes").get("counted") != self._basis():
            with self._store.transaction():
                self._count(
                    totals.IncrementalAggregate.recount, self._store.fact.read()
                )

    def _basis(self) -> list[int]:
        return [self._store.fact.revision, self._places]

    def _count(self, method, trips: DataFrame) -> None:
        steps = [
            partial(method, aggregate, self._store, trips) for aggregate in self._totals
        ]
        run_concurrently(self._store.spark, steps)
        self._store.update(notes={"counted": self._basis()})

    def _check(self, raw: DataFrame, once: bool = False) -> ValidatedTrips:
        if {dtype for _, dtype in raw.dtypes} == {"string"}:
            # Unparseable values in a text export become plain nulls, even on numeric overflow.
            silver = clean(spread(raw)).withColumn(OVERFLOW_FLAG, lit(False))
        else:
            silver = clean_and_flag(raw)
        return ValidatedTrips(silver, self._dimensions, once)

    def take(self, delivery: DataFrame) -> None:
        """Atomically append missing trips, update aggregates and quarantine new files' rejects."""
        store = self._store

        def load_valid() -> None:
            appended = _append_missing(
                store.fact, self._check(delivery, once=True).valid()
            )
            self._count(totals.IncrementalAggregate.add, appended)

        with store.transaction():
            if (unprocessed := store.deliveries.claim(delivery)) is not None:
                quarantine_rejected = partial(
                    store.quarantine.append, self._check(unprocessed).refused()
                )
                run_concurrently(store.spark, [load_valid, quarantine_rejected])

    def summary(self) -> DataFrame:
        """Return one row with the current row counts and totals of the four tables."""
        route_totals, demand_counts = (
            aggregate.table(self._store).read() for aggregate in self._totals
        )
        id_blocks = self._store.fact.read().groupBy(id_block("trip_id").alias("block"))
        distinct_ids = count_distinct_in_block("trip_id").alias("distinct_ids")
        id_blocks = id_blocks.agg(count("*").alias("fact_rows"), distinct_ids)
        mean_distance = routes.mean_distance_cents().alias("avg_distance_sum")
        table_metrics = [
            id_blocks.drop("block"),
            self._store.quarantine.read().selectExpr("1 AS quarantined_rows"),
            route_totals.select(
                lit(1).alias("routes"), col("trips").alias("route_trips"), mean_distance
            ),
            demand_counts.selectExpr(
                "1 AS dashboard_rows", "trips AS dashboard_trips", "cents AS revenue"
            ),
        ]
        metrics = union_by_name(table_metrics)
        sums = {name: coalesce(F.sum(name), lit(0)) for name in metrics.columns}
        sums |= {name: money.total(name) for name in ("avg_distance_sum", "revenue")}
        return metrics.agg(*(total.alias(name) for name, total in sums.items()))


def take_delivery(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, delivery: str = ""
) -> DataFrame:
    """Load one delivery into the fact table, quarantine, route statistics and dashboard counts.

    ``delivery`` is the path to its Parquet files, typed or all-string; it defaults to ``raw_trips``.
    Returns the row counts and totals of the four tables.
    """
    inputs = Inputs(spark, data_dir, lake_dir)
    loader = IncrementalLoader(inputs, Lake(spark, lake_dir))
    loader.take(spark.read.parquet(delivery) if delivery else inputs.raw_trips())
    return loader.summary()


def incremental_refresh(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load both deliveries in order, then a re-upload of the first, which must be a no-op.

    Returns the ``take_delivery`` summary row for the initial state and each of the three loads.
    """
    inputs = Inputs(spark, data_dir, lake_dir)
    upload = partial(
        copy_dataset, spark, inputs.path("raw_trips"), scratch_folder(spark, "upload")
    )
    loader, reuploaded = run_concurrently(
        spark, [partial(IncrementalLoader, inputs, Lake(spark, lake_dir)), upload]
    )
    summaries = [loader.summary()]
    for delivery in (inputs.raw_trips(), inputs.table("text_trips"), reuploaded):
        loader.take(delivery)
        summaries.append(loader.summary())
    return union_by_name(
        summary.select(lit(seq).alias("seq"), "*")
        for seq, summary in enumerate(summaries)
    )
