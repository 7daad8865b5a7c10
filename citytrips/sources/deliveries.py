"""Content-based deduplication of delivered files, regardless of path or arrival time."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, row_number, xxhash64

from citytrips.runtime import run_concurrently, lookup_table, materialize
from citytrips.schemas import BIGINT, INT, build_schema
from citytrips.sources.versions import Store, VersionedTable

INGESTED_DIGEST_SCHEMA = build_schema(digest=BIGINT, copy=INT)
# Identifies a file upload by its metadata, without reading its content.
FILE_KEY = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
CHECKSUM_COLUMNS = ("rows", "high", "low")


def _checksum_terms(rows: DataFrame, *also: Column) -> DataFrame:
    """Compute each row's contribution to ``CHECKSUM_COLUMNS``.

    Spark's hash skips nulls, so a null indicator for each column is hashed too.
    """
    columns = [col(f"`{name}`") for name in rows.columns]
    row_hash = xxhash64(*columns, *map(isnull, columns)).alias("content")
    return rows.select(row_hash, *also).selectExpr(
        "*",
        "1L AS rows",
        "shiftright(content, 32) AS high",
        "shiftright(content << 32, 32) AS low",
    )


def _totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in CHECKSUM_COLUMNS]


def content_digest(rows: DataFrame) -> int:
    """Return a digest of all rows, including duplicates, independent of order and file layout."""
    return (
        _checksum_terms(rows)
        .agg(*_totals())
        .select(xxhash64(*CHECKSUM_COLUMNS))
        .first()[0]
    )


class DeliveryLedger:
    """A store's ingestion log of file digests, delivery digests and ``FILE_KEY`` values.

    Identical files within one delivery are all ingested, so each gets its own ``copy`` number.
    """

    def __init__(self, store: Store):
        self.table = VersionedTable(store, "deliveries", INGESTED_DIGEST_SCHEMA)
        self.arrivals = VersionedTable(store, "arrivals", build_schema(file=BIGINT))

    def note_files(self, files: DataFrame) -> None:
        """Mark each ``file`` as fully ingested so that its trips are not loaded again."""
        self.arrivals.append(files.select("file").subtract(self.arrivals.read()))

    def claim(self, delivery: DataFrame) -> DataFrame | None:
        """Record a delivery read directly from files and return the rows of its new files.

        Return None if nothing is new. Must be called in the transaction that writes the rows.
        """
        file_key = expr(FILE_KEY).alias("_file")
        digest = xxhash64(*CHECKSUM_COLUMNS)
        checksums_df = materialize(
            _checksum_terms(delivery, file_key).groupBy("_file").agg(*_totals())
        )
        delivery_digest_df = checksums_df.agg(*_totals()).select(
            digest.alias("digest"), lit(1).alias("copy")
        )
        ledger_df = self.table.read()
        if (
            self.table.folders()
            and not delivery_digest_df.join(
                ledger_df, INGESTED_DIGEST_SCHEMA.names, "left_semi"
            ).isEmpty()
        ):
            return None
        # Rank already ingested files first so that a new identical file gets an unused copy number.
        ingested_files_df = self.arrivals.read().selectExpr(
            "file AS _file", "true AS noted"
        )
        flagged_df = checksums_df.join(ingested_files_df, "_file", "left")
        copy_number = row_number().over(
            Window.partitionBy(*CHECKSUM_COLUMNS).orderBy(isnull("noted"), "_file")
        )
        file_digests_df = flagged_df.select(
            "_file", digest.alias("digest"), copy_number.alias("copy")
        )
        unmatched_df = file_digests_df.join(
            ledger_df, INGESTED_DIGEST_SCHEMA.names, "left_anti"
        ).select("_file")
        actions = [
            partial(lookup_table, unmatched_df.subtract(self.arrivals.read())),
            partial(
                self.table.append,
                file_digests_df.drop("_file")
                .union(delivery_digest_df)
                .subtract(ledger_df),
            ),
            partial(self.note_files, checksums_df.withColumnRenamed("_file", "file")),
        ]
        new_files_df, *_ = run_concurrently(delivery.sparkSession, actions)
        if new_files_df.isEmpty():
            return None
        return (
            delivery.select("*", file_key)
            .join(new_files_df, "_file", "left_semi")
            .drop("_file")
        )
