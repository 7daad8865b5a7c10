"""Shared Spark utilities: checkpointing, size-checked broadcasts and concurrent actions."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citytrips.sources import files

BROADCAST_LIMIT_SETTING = "spark.citytrips.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
MIN_FILE_SPLIT_BYTES = 4 * 1024 * 1024


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _temporary_folder(spark: SparkSession) -> str:
    temp_dir = Path(tempfile.mkdtemp(prefix="citytrips-")).as_uri()
    files.remove_at_exit(spark, temp_dir)
    return temp_dir


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it gets a folder that ends with it.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _temporary_folder(spark))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def application_folder(spark: SparkSession) -> str:
    """Return this Spark application's subdirectory of the shared directory."""
    return f"{shared_folder(spark)}/citytrips/{spark.sparkContext.applicationId}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the application directory."""
    return f"{application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _broadcast_within_limit(rows: DataFrame, size_bytes: int) -> DataFrame:
    threshold = rows.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return broadcast(rows) if size_bytes <= int(threshold) else rows


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Broadcast a file-backed table if it is small; otherwise fall back to a shuffle join."""
    return _broadcast_within_limit(rows, _estimated_bytes(rows))


def broadcast_if_few_rows(df: DataFrame) -> DataFrame:
    """Broadcast a materialized numeric table if its size, estimated by row count, is small."""
    return _broadcast_within_limit(df, df.count() * 8 * (len(df.columns) + 1))


def lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize a numeric table, count its rows, and broadcast it if it is small enough.

    Spark estimates an aggregate to be about as large as its input, so it would shuffle the other
    side of a join even when the aggregate (e.g. per-route statistics) is only a few megabytes.
    Above the threshold the join shuffles, and adaptive query execution handles skewed keys.
    """
    return broadcast_if_few_rows(materialize(rows))


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the bucket count needed to spread a skewed key across all shuffle partitions."""
    return max(task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all task slots before expensive per-row work.

    An input that is already large enough to use every slot is returned unchanged.
    """
    slots = task_slots(rows.sparkSession)
    return (
        rows.repartition(slots)
        if _estimated_bytes(rows) < slots * MIN_FILE_SPLIT_BYTES
        else rows
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable], max_workers: int = 8
) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    If any fail, wait for all to finish and then raise the first error in input order.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
