"""Idempotent streaming sinks: replaying a micro-batch leaves the target table unchanged."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import DataStreamWriter

from citytrips.functions.times import month_number
from citytrips.operators.merging import upsert
from citytrips.sources.lake import Lake
from citytrips.sources.versions import VersionedTable

INTERVAL_SETTING = "spark.citytrips.stream.interval"
# Retain superseded folders for this many versions so that in-flight reads can finish.
VERSIONS_TO_RETAIN = 10


def drain(writer: DataStreamWriter, lake: Lake, name: str) -> None:
    """Process all available files, resuming from the checkpoint of the stream ``name``.

    If ``INTERVAL_SETTING`` is set, poll for new files at that interval until the query is stopped.
    """
    interval = lake.spark.conf.get(INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpointed_writer = writer.option(
        "checkpointLocation", lake.path(f"_streams/{name}")
    )
    query = checkpointed_writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def compact_and_vacuum(*tables: VersionedTable) -> None:
    """Compact tables and expire old versions after a micro-batch. The tables must share a store."""
    for table in tables:
        table.merge_small_folders()
    tables[0].store.expire(keep=VERSIONS_TO_RETAIN)


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, keys: Sequence[str], lake: Lake, name: str
) -> DataFrame:
    """Upsert a streaming aggregate into a table with one row per key, and return that table.

    Spark's state store holds one row per key rather than per trip, and update mode emits only
    changed rows. A new checkpoint has no state, so its first micro-batch overwrites the table.
    """
    table = lake.table(f"live/{name}", aggregate_df.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(upsert(table.read(), batch_df, keys) if batch_id else batch_df)
        compact_and_vacuum(table)

    drain(
        aggregate_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        lake,
        name,
    )
    return table.read()


def append_once_per_request(
    requests_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    lake: Lake,
    name: str,
) -> DataFrame:
    """Deduplicate a stream by ``request_id``, append the ``transform`` output and return the table.

    Duplicates can arrive arbitrarily late, so streaming state would grow without bound. An anti
    join against the target table avoids this, and also makes replays and checkpoint loss safe.
    Duplicates share the same ``requested_at``, so each micro-batch checks only the stored IDs
    within its own month partitions and ID range.
    """
    table = lake.table(
        f"live/{name}", transform(requests_df).schema, by_month_of="requested_at"
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_requests_df = batch_df.dropDuplicates(["request_id"])
        if table.folders():
            months_expr = collect_set(month_number("requested_at"))
            bounds_df = batch_df.agg(
                months_expr, F.min("request_id"), F.max("request_id")
            )
            months, min_id, max_id = bounds_df.first()
            existing_df = table.read(set(months)).filter(
                col("request_id").between(min_id, max_id)
            )
            new_requests_df = new_requests_df.join(
                existing_df, "request_id", "left_anti"
            )
        table.append(transform(new_requests_df))
        compact_and_vacuum(table)

    drain(requests_df.writeStream.foreachBatch(append_batch), lake, name)
    return table.read()
