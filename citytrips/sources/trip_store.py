"""The fact table and its related tables, kept consistent by a shared commit log."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, isnull, lit, xxhash64

from citytrips.functions.times import month_number
from citytrips.operators.validation import ValidatedTrips, as_flagged_silver
from citytrips.schemas import FLAGGED_SILVER, QUARANTINE
from citytrips.sources.deliveries import DeliveryLedger
from citytrips.sources.fact_table import FactTable
from citytrips.sources.versions import Store, VersionedTable


class QuarantineTable(VersionedTable):
    """Rejected trips and their rejection reasons, partitioned by pickup month."""

    def __init__(self, store: Store):
        super().__init__(store, "quarantine", QUARANTINE, by_month_of="pickup_datetime")

    def refile(self, trips: ValidatedTrips) -> None:
        """Quarantine rejected trips, replacing earlier validation results for identical rows.

        A rejected trip appears as many times as it did in its latest delivery, regardless of which
        jobs loaded that delivery, and is removed once it passes validation.
        """
        quarantine_df, months = trips.refused(), set()
        if self.folders():
            month_rows = (
                trips.silver.select(month_number("pickup_datetime"))
                .distinct()
                .collect()
            )
            months = {month or 0 for (month,) in month_rows}
            existing_df = as_flagged_silver(self.read(months)).select("*", _row_hash())
            unmatched_df = existing_df.join(
                trips.silver.select(_row_hash()), "values", "left_anti"
            )
            quarantine_df = quarantine_df.union(unmatched_df.select(QUARANTINE.names))
        self.replace(quarantine_df, months)


def _row_hash() -> Column:
    """Return a 128-bit hash of a silver row, used as a join key to reduce shuffle size."""
    hash_inputs = [*FLAGGED_SILVER.names, *map(isnull, FLAGGED_SILVER.names)]
    return array(*(xxhash64(lit(seed), *hash_inputs) for seed in (1, 2))).alias(
        "values"
    )


class TripStore(Store):
    """A store for the fact table, the quarantine table and the ledger of their source files."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.fact, self.quarantine = FactTable(self), QuarantineTable(self)
        self.deliveries = DeliveryLedger(self)

    @property
    def generation(self) -> int:
        """The number of times the store was cleared. Each generation has its own stream checkpoint."""
        return self.section("notes").get("generation", 0)

    def clear(self) -> None:
        """Truncate all tables so every source file is treated as new. Call within a transaction."""
        self.fact.reset()
        empty_folder_lists = {name: [] for name in self.section("folders")}
        self.update(
            folders=empty_folder_lists, notes={"generation": self.generation + 1}
        )
