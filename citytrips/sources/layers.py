"""Unversioned Parquet datasets for data that jobs can always rebuild from their inputs."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citytrips.runtime import create_literal_df
from citytrips.schemas import STRING, require_schema, build_schema, get_column_types
from citytrips.sources import files


def _overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)


class Layer:
    """A Parquet dataset with a declared schema, fully overwritten on each write."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self) -> DataFrame:
        """Read the dataset with its declared schema."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def replace(self, df: DataFrame) -> DataFrame:
        """Validate the schema, overwrite the dataset and return the written rows."""
        require_schema(df.schema, self.schema, self.path)
        _overwrite(df, self.path)
        return self.read()


class DeliveryLayer:
    """A Parquet dataset partitioned by delivery. Rerunning a delivery overwrites its partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by

    def read(self) -> DataFrame:
        """Read all deliveries, including the ``delivery`` partition column."""
        schema = build_schema(**get_column_types(self.schema), delivery=STRING)
        if not files.list_names(self.spark, self.path):
            return create_literal_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema).parquet(self.path).selectExpr(*schema.names)
        )

    def put(self, delivery: str, df: DataFrame) -> DataFrame:
        """Overwrite only the given delivery's partition and return the written rows."""
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", delivery):
            raise ValueError(
                f"{delivery!r} cannot name a delivery: use letters, digits and _ . -"
            )
        require_schema(df.schema, self.schema, self.path)
        partition_path = f"{self.path}/delivery={delivery}"
        _overwrite(df, partition_path, self.partition_by)
        return self.spark.read.schema(self.schema).parquet(partition_path)


def copy_dataset(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Overwrite ``target`` with the Parquet dataset at ``source``, using the source schema."""
    source_uri, target_uri = (
        files.qualify_path(spark, path) + "/" for path in (source, target)
    )
    if source_uri.startswith(target_uri) or target_uri.startswith(source_uri):
        raise ValueError(f"Cannot copy {source} to {target}: one lies inside the other")
    df = spark.read.parquet(source)
    return Layer(spark, target, df.schema).replace(df)
