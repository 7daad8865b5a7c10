"""Joins and aggregations on hashed keys, for data with far more keys than rows.

A corpus has a key for every word or every few bytes, so one Spark row per key would be many times
larger than the text. Instead, rows are grouped into blocks of bounded size, and each block sends
one message row to each shard of the key space, with its distinct keys in compressed columns.
Responses preserve request order, so they can omit the keys. This also limits skew: a shard
receives even a hot key only once per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from citytrips.llm.arrays import HashGroups
from citytrips.llm.frames import select_id_and_text
from citytrips.llm.parcels import MESSAGE_SCHEMA, MessageRouter
from citytrips.operators.copies import count_copies, expand_copies
from citytrips.runtime import num_shuffle_partitions, task_slots

BLOCK_BYTES = 8 * 1024 * 1024
BLOCKS_PER_TASK = 2


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition the hash space evenly, so sorted keys map to sorted shard IDs."""
    return ((keys >> 32) * np.uint64(num_shards) >> 32).view(np.int64)


def block_count(spark: SparkSession, total_size: int | None, block_size: int) -> int:
    """Return the number of blocks needed for ``total_size``, with at least one per task slot."""
    return max(task_slots(spark), math.ceil((total_size or 0) / block_size))


class Blocks:
    """Rows grouped by the ``block`` column. Operations within one query reuse the same shuffle."""

    def __init__(self, rows: DataFrame, count: int):
        self.count = count
        self._tasks = max(
            num_shuffle_partitions(rows.sparkSession),
            math.ceil(count / BLOCKS_PER_TASK),
        )
        self._groups = self._grouped(rows)

    def _grouped(self, rows: DataFrame) -> GroupedData:
        """Assign blocks to tasks round-robin, since hash partitioning would skew the load."""
        assigned_df = rows.withColumn("task", (col("block") % self._tasks).cast("int"))
        return assigned_df.repartitionById(self._tasks, "task").groupBy("task", "block")

    @classmethod
    def deal(
        cls, rows: DataFrame, hash_col: Column, row_size: Column, block_size: int
    ) -> Blocks:
        """Hash-partition rows into blocks, deriving the block count from their total size."""
        count = block_count(
            rows.sparkSession, rows.agg(F.sum(row_size)).first()[0], block_size
        )
        return cls(rows.withColumn("block", pmod(hash_col, lit(count))), count)

    @classmethod
    def of_documents(cls, docs_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> Blocks:
        """Partition IDs and texts into blocks of about ``block_bytes``, spreading duplicate texts.

        Rows with the same ID and text have the same hash. If one row's duplicates would overflow
        a block, rows are salted with a copy number at the cost of an extra shuffle.
        """
        rows = select_id_and_text(docs_df)
        row_size = octet_length("text") + 64
        hash_sizes_df = rows.groupBy(xxhash64(*rows.columns)).agg(
            F.sum(row_size).alias("weight"),
            (F.sum(row_size) - F.max(row_size)).alias("repeated"),
        )
        total_size, max_dup_size = hash_sizes_df.agg(
            F.sum("weight"), F.max("repeated")
        ).first()
        if (max_dup_size or 0) > block_bytes:
            rows = expand_copies(count_copies(rows))
        count = block_count(docs_df.sparkSession, total_size, block_bytes)
        block_id = pmod(xxhash64(*rows.columns), lit(count))
        return cls(rows.select("doc_id", "text", block_id.alias("block")), count)

    def map(self, func: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func(block_id, rows)`` to each non-empty block."""
        return self._groups.applyInArrow(
            lambda key, rows: func(key[1].as_py(), rows), schema
        )

    def meet(
        self, messages_df: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Cogroup by block and apply ``func(block_id, rows, messages)``, in sender order."""

        def apply_func(key, rows, messages):
            return func(key[1].as_py(), rows, messages.sort_by("sender"))

        return self._groups.cogroup(self._grouped(messages_df)).applyInArrow(
            apply_func, schema
        )

    def pool(
        self, key_value_func: Callable[[pa.Table], tuple], reducer: np.ufunc
    ) -> DataFrame:
        """Reduce integers by key across all blocks and send each block the results for its keys.

        ``key_value_func(rows)`` returns a block's sorted distinct keys and one value per key. Pass
        the response messages to ``meet`` and decode them with ``lookup_pooled_values``.
        """
        num_shards = self.count
        request_router = MessageRouter("Qq", self.count)
        response_router = MessageRouter("q", self.count)

        def build_requests(block_id, rows):
            keys, values = key_value_func(rows)
            return request_router.pack(
                block_id, assign_shards(keys, num_shards), [keys, values]
            )

        def build_responses(shard_id, requests):
            keys, values, senders = request_router.unpack(requests.sort_by("sender"))
            groups = HashGroups(keys)
            return response_router.pack(
                shard_id, senders, [groups.spread(groups.reduce(reducer, values))]
            )

        requests_df = request_router.carry(self.map(build_requests, MESSAGE_SCHEMA))
        return response_router.carry(
            Blocks(requests_df, num_shards).map(build_responses, MESSAGE_SCHEMA)
        )


def lookup_pooled_values(
    groups: HashGroups, responses: pa.Table, num_blocks: int
) -> np.ndarray:
    """Decode ``Blocks.pool`` responses into one aggregated value per input hash of ``groups``."""
    return groups.spread(MessageRouter("q", num_blocks).unpack(responses)[0])


class ApproxHashCounter:
    """Approximate corpus-wide hash counts, used to select candidates for exact checks.

    Hashes are truncated before the shuffle, so collisions inflate about 1% of the counts. Counts
    are never underestimated, and a hash has the same count in every block.
    """

    def __init__(self, blocks: Blocks):
        self._blocks = blocks.count
        self._dropped_bits = max(0, 64 - 26 - blocks.count.bit_length())

    def _groups(self, hashes: np.ndarray) -> HashGroups:
        return HashGroups(hashes >> self._dropped_bits << self._dropped_bits)

    def take(
        self, blocks: Blocks, hash_func: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Count ``hash_func(rows)`` across all blocks and return messages for ``Blocks.meet``."""

        def count_hashes(rows):
            groups = self._groups(hash_func(rows))
            return groups.keys, groups.sizes

        return blocks.pool(count_hashes, np.add)

    def counts(self, hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return the corpus-wide count of each hash that a block submitted."""
        return lookup_pooled_values(self._groups(hashes), responses, self._blocks)
