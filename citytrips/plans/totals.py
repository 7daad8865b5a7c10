"""Trip aggregates that are updated incrementally as new trips are loaded."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from citytrips.operators import reports, routes
from citytrips.operators.merging import fold
from citytrips.runtime import create_literal_df
from citytrips.schemas import FACT, ROUTE_KEY, Dimensions
from citytrips.sources.versions import Store, VersionedTable


class IncrementalAggregate(NamedTuple):
    """An aggregate table definition: how to aggregate trips by ``keys`` and merge the results."""

    name: str
    of_trips: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    measures: Mapping[str, Callable[[str], Column]]

    def _opening(self, trips_df: DataFrame) -> DataFrame:
        return self.of_trips(trips_df).withColumn("new_trips", lit(0).cast("long"))

    def table(self, store: Store) -> VersionedTable:
        """Return the aggregate table, where ``new_trips`` counts the latest increment's trips."""
        schema = self._opening(create_literal_df(store.spark, [], FACT)).schema
        return VersionedTable(store, self.name, schema)

    def recount(self, store: Store, trips_df: DataFrame) -> None:
        """Recompute the aggregate from ``trips_df`` and overwrite the table."""
        self.table(store).replace(self._opening(trips_df))

    def add(self, store: Store, trips_df: DataFrame) -> None:
        """Aggregate new trips and merge the result into the table."""
        table = self.table(store)
        table.replace(
            fold(table.read(), self.of_trips(trips_df), self.keys, self.measures)
        )


ROUTE_AGGREGATE = IncrementalAggregate(
    "route_totals", routes.distance_totals, ROUTE_KEY, routes.DISTANCE_MERGE_AGGS
)


def hourly_demand_aggregate(geography: Dimensions) -> IncrementalAggregate:
    """Return the dashboard's aggregate of hourly trip counts and revenue."""
    aggregate_demand = partial(reports.demand_totals, geography=geography)
    return IncrementalAggregate(
        "demand_totals",
        aggregate_demand,
        reports.DEMAND_GROUP_KEYS,
        reports.DEMAND_MERGE_AGGS,
    )
