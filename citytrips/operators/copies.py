"""Skew-resistant counting and numbering of exact duplicate rows.

Numbering duplicates with a window would send all copies of a row to one task. Instead, they are
counted, which allows partial aggregation before the shuffle, and then expanded from the count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
)

from citytrips.runtime import num_shuffle_partitions

COPIES_PER_TASK = 20_000


def count_copies(df: DataFrame) -> DataFrame:
    """Return each distinct row with its count as ``copies``. Null equals null and NaN equals NaN."""
    return df.groupBy(df.columns).agg(count("*").alias("copies"))


def expand_copies(counts_df: DataFrame, per_task: int = COPIES_PER_TASK) -> DataFrame:
    """Repeat each row ``copies`` times, replacing that column with a 1-based ``copy`` index.

    Rows with more than ``per_task`` copies are first split into chunks and repartitioned across
    tasks. Chunk size grows with the square root of the count to keep both exploded arrays small.
    """
    copies = col("copies")
    chunk_start = col("_first")
    one = lit(1).cast("long")
    columns = [name for name in counts_df.columns if name != "copies"]
    unskewed_df = counts_df.filter(copies.between(1, per_task)).select(
        *columns, explode(sequence(one, copies)).alias("copy")
    )
    chunk_size = greatest(lit(per_task), ceil(sqrt(copies)))
    copy_numbers = sequence(chunk_start, least(chunk_start + chunk_size - 1, copies))
    skewed_df = (
        counts_df.filter(copies > per_task)
        .withColumn("_first", explode(sequence(one, copies, chunk_size)))
        .repartition(num_shuffle_partitions(counts_df.sparkSession))
        .select(*columns, explode(copy_numbers).alias("copy"))
    )
    # Renaming lets Catalyst optimize both branches identically, so they share one scan and shuffle.
    return unskewed_df.toDF(*unskewed_df.columns).union(skewed_df)


def except_all(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the multiset difference ``left_df`` minus ``right_df``.

    Equivalent to ``EXCEPT ALL``, but heavily duplicated rows are expanded across multiple tasks.
    """
    signed_df = left_df.withColumn("_sign", lit(1)).unionByName(
        right_df.select(*left_df.columns, lit(-1).alias("_sign"))
    )
    net_counts = signed_df.groupBy(left_df.columns).agg(F.sum("_sign").alias("copies"))
    return expand_copies(net_counts).drop("copy")


def with_stable_key(df: DataFrame, key_col: str) -> DataFrame:
    """Prepend a unique string key made of a 128-bit hash of the row's values and its copy number.

    Keys depend on nothing else, so they are stable across reruns, reordering, and inserts or
    deletes of other rows. Spark's hash skips nulls, so each column's null flag is hashed as well.
    """
    hash_inputs = ", ".join(f"{column}, isnull({column})" for column in df.columns)
    hash_parts = [
        f"lpad(hex(xxhash64({seed}, {hash_inputs})), 16, '0')" for seed in (1, 2)
    ]
    key_expr = f"concat({', '.join(hash_parts)}, '-', copy) AS {key_col}"
    return expand_copies(count_copies(df)).selectExpr(key_expr, *df.columns)
