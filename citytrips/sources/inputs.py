"""Readers for the jobs' input tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from citytrips import schemas
from citytrips.runtime import spread
from citytrips.sources import files
from citytrips.sources.deliveries import FILE_KEY
from citytrips.sources.lake import Lake

FILES_PER_BATCH_SETTING = "spark.citytrips.stream.maxFilesPerTrigger"
DEFAULT_FILES_PER_BATCH = 10_000

SCHEMAS = {
    "raw_trips": schemas.RAW,
    "text_trips": schemas.RAW_TEXT,
    "trip_history": schemas.FACT,
    "price_requests": schemas.PRICE_REQUESTS,
    "quote_forms": schemas.QUOTE_FORMS,
    "zone_changes": schemas.ZONE_CHANGES,
    **{dimension.table: dimension.schema for dimension in schemas.DIMENSIONS},
}


class Inputs:
    """A folder with one Parquet file or dataset, ``<name>.parquet``, per table in ``SCHEMAS``.

    The ``trip_history`` and dimension inputs only seed the warehouse. Once the fact table or a
    dimension table exists in the lake at ``lake_dir``, ``history`` and ``dimension`` read it
    instead, so reports and quotes reflect the latest loads.
    """

    def __init__(self, spark: SparkSession, folder: str, lake_dir: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._lake = Lake(spark, lake_dir) if lake_dir else None

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def raw_trips(self) -> DataFrame:
        """Read the raw delivery, inferring the schema because vendors change types over time."""
        return self.spark.read.parquet(self.path("raw_trips"))

    def text_trips(self) -> DataFrame:
        """Read the legacy text delivery, which is much more expensive to parse than to scan."""
        return spread(self.table("text_trips"))

    def history(self) -> DataFrame:
        """Read the warehouse fact table, falling back to the ``trip_history`` input."""
        if self._lake and (fact_table := self._lake.fact()).exists:
            return fact_table.read()
        return self.table("trip_history")

    def dimension(self, dimension: schemas.Dimension) -> DataFrame:
        """Read a dimension from the warehouse, falling back to its input table."""
        if self._lake and (dim_table := self._lake.dimension(dimension)).exists:
            return dim_table.read()
        return self.table(dimension.table)

    def dimensions(self, *dims: schemas.Dimension) -> schemas.Dimensions:
        """Read the given dimensions (default: all five)."""
        return {dim: self.dimension(dim) for dim in dims or schemas.DIMENSIONS}

    def trip_dimensions(self) -> schemas.Dimensions:
        """Read the four dimensions referenced by a trip's foreign keys."""
        return self.dimensions(*dict.fromkeys(schemas.TRIP_FOREIGN_KEYS.values()))

    def geography(self) -> schemas.Dimensions:
        """Read the zone and borough dimensions."""
        return self.dimensions(schemas.ZONES, schemas.BOROUGHS)

    def delivery_name(self) -> str:
        """Return a fingerprint-based delivery name that changes when its files are modified."""
        return f"files-{files.fingerprint(self.spark, self.path('raw_trips'))}"

    def delivered_files(self) -> DataFrame:
        """Return the key of each delivered file in a ``file`` column."""
        return files.list_data_files(self.spark, self.path("raw_trips")).selectExpr(
            f"{FILE_KEY} AS file"
        )

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a file stream with its declared schema."""
        max_files = self.spark.conf.get(
            FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH)
        )
        if f"{name}.parquet" not in files.list_names(self.spark, self.folder):
            raise FileNotFoundError(f"There is no table at {self.path(name)}")
        # The file stream source rejects a single-file path, but a glob can match a file or a folder.
        escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.folder)
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", max_files
        )
        return reader.parquet(f"{escaped_folder}/{{{name}.parquet}}")
