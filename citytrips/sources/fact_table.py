"""Warehouse fact table of trips, partitioned by pickup month with surrogate primary keys."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_name,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    substring_index,
    to_date,
)

from citytrips.functions.times import month_of_day, pickup_date
from citytrips.runtime import run_concurrently, create_literal_df, lookup_table
from citytrips.schemas import DATE, FACT, INT, build_schema
from citytrips.sources.versions import Batch, Store, VersionedTable, month_of

FULL_ID_RANGE = (1, 2**63 - 1)
FILE_ALLOCATION_SCHEMA = build_schema(pickup_date=DATE, first_file=INT, n_files=INT)


def _file_path_column() -> Column:
    """Return a column with each row's data file path, relative to the table root."""
    return substring_index(input_file_name(), "/", -3).alias("file")


def _collect_file_paths(df: DataFrame) -> list[str]:
    return sorted(file for (file,) in df.select("file").distinct().collect())


def _allocate_files(
    trips_per_day: dict[date, int], rows_per_file: int
) -> list[tuple[date, int, int]]:
    """Return ``(day, first file index, file count)`` for each day.

    Consecutive small days in the same month are packed into one file while they fit.
    """
    allocations = []
    total_files = 0
    capacity = 0
    month = None
    for day, trip_count in sorted(trips_per_day.items()):
        file_count = math.ceil(trip_count / rows_per_file)
        if trip_count > capacity or month_of_day(day) != month:
            total_files = total_files + file_count
            capacity = rows_per_file
            month = month_of_day(day)
        allocations.append((day, total_files - file_count, file_count))
        capacity -= trip_count
    return allocations


def widest_unused_ids(trips: DataFrame) -> tuple[int, int]:
    """Return the inclusive bounds of a large range of unused positive trip IDs.

    This is normally everything above the maximum ID, but one huge outlier must not exhaust the key
    space. Positive IDs are grouped into 1,024 buckets, and only each one's min and max is collected.
    """
    buckets = trips.filter("trip_id > 0").groupBy(shiftright("trip_id", 53))
    used_ranges = sorted(
        row[1:] for row in buckets.agg(F.min("trip_id"), F.max("trip_id")).collect()
    )
    gap_starts = [FULL_ID_RANGE[0], *(max_id + 1 for _, max_id in used_ranges)]
    gap_ends = [*(min_id - 1 for min_id, _ in used_ranges), FULL_ID_RANGE[1]]
    return max(zip(gap_starts, gap_ends, strict=True), key=lambda gap: gap[1] - gap[0])


class _StagedWrite(NamedTuple):
    """Written but uncommitted trips, and the remaining range of unused IDs."""

    folders: list[str]
    rows: DataFrame
    unused_ids: tuple[int, int]


class FactTable:
    """A table of trips in the ``FACT`` schema with atomic writes.

    Each commit records the unused ID range, which acts as a database sequence. Every task assigns
    IDs from its own subrange, so key generation needs neither a shuffle nor a count, and a task
    retried after executor loss stays within its subrange.
    """

    def __init__(self, store: Store):
        self.table = VersionedTable(store, "trips", FACT, by_month_of="pickup_datetime")

    @property
    def exists(self) -> bool:
        """Whether the table has been created."""
        return self.table.exists

    @property
    def revision(self) -> int:
        """A counter that is incremented whenever the trip data may have changed."""
        return self.table.store.section("notes").get("revision", 0)

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read trips for the given pickup months (default: all), pruning other partitions."""
        return self.table.read(months)

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read trips for the given pickup dates.

        Scans pickup times in the relevant months first, then reads only files with matching rows.
        """
        date_filter = to_date("pickup_datetime").isin(list(days))
        matching_df = self.read(set(map(month_of_day, days))).filter(date_filter)
        return self.table.read_folders(
            _collect_file_paths(matching_df.select(_file_path_column())), FACT
        ).filter(date_filter)

    def files_per_day(self) -> DataFrame:
        """Return the number of ``trips`` and data ``files`` for each ``pickup_date``."""
        counts_df = (
            self.read()
            .select(pickup_date(), _file_path_column())
            .groupBy("pickup_date", "file")
            .count()
        )
        by_date = counts_df.groupBy("pickup_date")
        return by_date.agg(F.sum("count").alias("trips"), F.count("*").alias("files"))

    def reset(self) -> None:
        """Recreate the table without rows."""
        self._commit([], self.table.folders(), FULL_ID_RANGE)

    def adopt(self, trips: DataFrame) -> None:
        """Overwrite the table with trips that already have IDs."""
        actions = [lambda: self.table.stage(trips), lambda: widest_unused_ids(trips)]
        folders, unused_ids = run_concurrently(self.table.spark, actions)
        self._commit(folders, self.table.folders(), unused_ids)

    def adopt_in_parts(self, trips: DataFrame, num_parts: int) -> None:
        """Run or resume the initial load, with one append per ``trip_id % num_parts`` bucket."""
        batches = [Batch(f"{num_parts}-parts", number) for number in range(num_parts)]
        pending = [batch for batch in batches if not self.table.has_applied(batch)]
        if not pending or (self.exists and pending == batches):
            return
        bucket = pmod("trip_id", lit(num_parts))
        writes = [
            partial(self.table.stage, trips.filter(bucket == b.number)) for b in pending
        ]
        actions = [partial(widest_unused_ids, trips), *writes]
        unused_ids, *staged_folders = run_concurrently(self.table.spark, actions)
        for batch, folders in zip(pending, staged_folders, strict=True):
            self._commit(folders, (), unused_ids, batch)

    def append(self, trips: DataFrame) -> DataFrame:
        """Append trips and return the written rows."""
        return self.replace(trips, months=())

    def replace(
        self, trips: DataFrame, months: Collection[int] | None = None
    ) -> DataFrame:
        """Overwrite the given months (default: all) with ``trips`` and return the written rows."""
        staged = self._stage(trips)
        self._commit(staged.folders, self.table.folders(months), staged.unused_ids)
        return staged.rows

    def upsert(self, trips: DataFrame, among: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Insert trips without an ID and upsert the rest on ``trip_id``.

        Matches are looked up in ``among``, which must come from ``read`` or ``read_days``. Only
        files containing a match are rewritten. Returns the upserted trips as written, and all
        other trips in the table.
        """
        staged = self._stage(trips)
        updates_df = staged.rows.filter(~col("trip_id").between(*self._unused_ids()))
        update_ids_df = lookup_table(updates_df.select("trip_id"))
        other_entries = self.table.folders()
        if matched_files := _collect_file_paths(
            among.select("trip_id", _file_path_column()).join(
                update_ids_df, "trip_id", "left_semi"
            )
        ):
            affected_entries = {
                *matched_files,
                *(file.rpartition("/")[0] for file in matched_files),
            } & set(other_entries)
            paths = self.table.read_folders(sorted(affected_entries), FACT).inputFiles()
            unchanged_files = {"/".join(path.split("/")[-3:]) for path in paths} - set(
                matched_files
            )
            unmatched_df = self.table.read_folders(matched_files, FACT).join(
                update_ids_df, "trip_id", "left_anti"
            )
            other_entries = sorted(
                set(other_entries) - affected_entries | unchanged_files
            ) + self.table.stage(unmatched_df)
        self._commit(
            other_entries + staged.folders, self.table.folders(), staged.unused_ids
        )
        return staged.rows, self.table.read_folders(other_entries, FACT)

    def compact(self, rows_per_file: int) -> None:
        """Compact fragmented months into date-clustered files of about ``rows_per_file`` rows."""
        daily_stats = self.files_per_day().collect()
        folders_per_month = Counter(map(month_of, self.table.folders()))
        months = {month for month, count in folders_per_month.items() if count > 1} | {
            month_of_day(day)
            for day, trip_count, file_count in daily_stats
            if (file_count - 1) * rows_per_file >= trip_count
        }
        trips_per_day = {
            day: trip_count
            for day, trip_count, _ in daily_stats
            if month_of_day(day) in months
        }
        if not (allocations := _allocate_files(trips_per_day, rows_per_file)):
            return
        allocations_df = lookup_table(
            create_literal_df(self.table.spark, allocations, FILE_ALLOCATION_SCHEMA)
        )
        joined_df = (
            self.read(months)
            .select("*", pickup_date())
            .join(allocations_df, "pickup_date")
        )
        partition_id = col("first_file") + pmod(F.hash("trip_id"), col("n_files"))
        repartitioned_df = joined_df.repartitionById(
            sum(allocations[-1][1:]), partition_id
        ).select(FACT.names)
        self.table.replace(repartitioned_df, months)

    def _unused_ids(self) -> tuple[int, int]:
        return self.table.store.section("notes").get("unused_ids", FULL_ID_RANGE)

    def _commit(
        self,
        add: list[str],
        drop: Collection[str],
        unused_ids: tuple,
        batch: Batch | None = None,
    ) -> None:
        self.table.commit(
            add, drop, batch, unused_ids=unused_ids, revision=self.revision + 1
        )

    def _stage(self, trips: DataFrame) -> _StagedWrite:
        """Stage trips in new folders, generating a surrogate key for each trip without an ID."""
        first_id, last_id = self._unused_ids()
        exhausted_error_expr = (
            "raise_error('The fact table has run out of unused trip ids')"
        )
        new_id_expr = f"if(_serial <= {last_id - first_id}, _serial + {first_id}, {exhausted_error_expr})"
        existing_id_expr = "trip_id" if "trip_id" in trips.columns else "NULL"
        keyed_df = trips.withColumn(
            "_serial", monotonically_increasing_id()
        ).selectExpr(
            f"coalesce({existing_id_expr}, {new_id_expr}) AS trip_id",
            *(name for name in trips.columns if name != "trip_id"),
        )
        folders = self.table.stage(keyed_df)
        written_df = self.table.read_folders(folders, keyed_df.schema)
        new_trips_df = written_df.filter(col("trip_id").between(first_id, last_id))
        max_id = new_trips_df.agg(F.max("trip_id")).first()[0] or first_id - 1
        return _StagedWrite(folders, written_df, (max_id + 1, last_id))
