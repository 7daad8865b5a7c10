"""Dataset paths and accessors for the data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citytrips import schemas
from citytrips.runtime import scratch_folder
from citytrips.sources.fact_table import FactTable
from citytrips.sources.layers import DeliveryLayer, Layer
from citytrips.sources.model_store import ModelStore
from citytrips.sources.trip_store import QuarantineTable, TripStore
from citytrips.sources.versions import Store, VersionedTable

ARCHIVE = schemas.build_schema(
    **schemas.get_column_types(schemas.SILVER), pickup_month=schemas.DATE
)


class Lake:
    """Output datasets under ``root``, which defaults to a new scratch folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or scratch_folder(spark, "lake")).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named dataset."""
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a Parquet dataset, inferring the schema from its files."""
        return self.spark.read.parquet(self.path(name))

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet dataset with ``df`` and return the written rows."""
        return Layer(self.spark, self.path(name), df.schema).replace(df)

    def table(
        self, name: str, schema: StructType, by_month_of: str | None = None
    ) -> VersionedTable:
        """Open a versioned table at its latest version."""
        return VersionedTable(
            Store(self.spark, self.path(name)), "rows", schema, by_month_of
        )

    def silver(self) -> Layer:
        """Return the silver layer, which holds cleaned trips from the latest delivery."""
        return Layer(self.spark, self.path("silver"), schemas.FLAGGED_SILVER)

    def silver_archive(self) -> DeliveryLayer:
        """Return the archive of cleaned trips, partitioned by delivery and pickup month."""
        return DeliveryLayer(
            self.spark, self.path("silver_archive"), ARCHIVE, ["pickup_month"]
        )

    def dimension(self, dimension: schemas.Dimension) -> VersionedTable:
        """Open one of the warehouse's five dimension tables at its latest version."""
        return self.table(f"warehouse/{dimension.table}", dimension.schema)

    def dimensions(self) -> schemas.Dimensions:
        """Read all five dimension tables."""
        return {dim: self.dimension(dim).read() for dim in schemas.DIMENSIONS}

    def trips(self) -> TripStore:
        """Open the transactional store for the fact and quarantine tables at its latest version."""
        return TripStore(self.spark, self.path("warehouse/fact_trips"))

    def fact(self) -> FactTable:
        """Open the warehouse fact table at its latest version."""
        return self.trips().fact

    def quarantine(self) -> QuarantineTable:
        """Open the quarantine table of rejected trips and their rejection reasons."""
        return self.trips().quarantine

    def models(self) -> ModelStore:
        """Return the store that holds the serving price model."""
        return ModelStore(self.spark, self.path("price_model"))
