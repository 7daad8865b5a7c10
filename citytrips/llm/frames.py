"""DataFrame helpers shared by the operators: staging tables, join keys and salted joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, xxhash64

from citytrips.runtime import broadcast_if_small, scratch_folder, num_shuffle_partitions
from citytrips.sources.files import remove_at_exit

SHUFFLE_RELEASE_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A row can be several megabytes, so use small row groups and check their size from the first row.
STAGE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table in the shared scratch folder and read it back.

    The table survives executor loss, so Spark is asked to clean up the upstream shuffle files
    immediately. The table is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, purpose)
    previous_setting = spark.conf.get(SHUFFLE_RELEASE_SETTING)
    spark.conf.set(SHUFFLE_RELEASE_SETTING, "true")
    try:
        rows.write.options(**STAGE_OPTIONS).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_RELEASE_SETTING, previous_setting)
    remove_at_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls as empty strings, and any extra columns."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def doc_join_key() -> Column:
    """Build the ``doc`` join key from the ID and a text hash, to handle null or duplicate IDs."""
    digest = xxhash64(coalesce(col("text").cast("string"), lit("")))
    key = struct(col("doc_id").cast("long").alias("doc_id"), digest.alias("digest"))
    return key.alias("doc")


def wrap_with_join_key(docs: DataFrame) -> DataFrame:
    """Select the ``doc`` join key and nest all columns in ``row`` to avoid name collisions."""
    return docs.select(doc_join_key(), struct("*").alias("row"))


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting ``rows`` with a hash of ``spread_by`` to reduce key skew.

    Lookup rows are replicated only for the salts their key occurs with, so rare keys add no
    replication overhead.
    """
    salt = pmod(xxhash64(spread_by), lit(num_shuffle_partitions(rows.sparkSession)))
    salted_rows = rows.withColumn("salt", salt)
    salted_lookup = salted_rows.select(key, "salt").distinct().join(lookup, key)
    return salted_rows.join(salted_lookup, [key, "salt"], how).drop("salt")


def look_up(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left join to a stored table, broadcasting it if its files are small and salting otherwise."""
    hinted = broadcast_if_small(lookup)
    if hinted is lookup:
        return salted_join(rows, lookup, key, spread_by, "left")
    return rows.join(hinted, key, "left")
