"""Batch small records with the same destination into a message: one compressed Spark row."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from citytrips.llm.arrays import lengths_to_offsets, run_starts
from citytrips.llm.texts import build_binary_array, flatten_to_bytes

MESSAGE_SCHEMA = "block long, sender long, size long, payload binary"
MOST_DIRECT_ADDRESSES = 2048


def compress(buffers) -> pa.BinaryArray:
    """Compress each byte string independently with Zstandard."""
    compressor = zstandard.ZstdCompressor(level=1)
    return pa.array([compressor.compress(buffer) for buffer in buffers], pa.binary())


def decompress(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Decompress each value of a column produced by ``compress``."""
    return list(map(zstandard.ZstdDecompressor().decompress, column.to_pylist()))


def pack(
    sender: int, destinations: np.ndarray, layout: str, columns: Sequence
) -> pa.Table:
    """Serialize each run of records with the same destination into one message.

    ``layout`` has a NumPy type code per column, or ``S`` for at most one Arrow binary column.
    Columns of type ``Q`` are intended for sorted keys and are delta-encoded. Values are split into
    byte planes, which group bytes of equal significance, to improve compression.
    """
    bounds = np.append(run_starts(destinations), len(destinations))
    planes = []
    texts = [b""] * (len(bounds) - 1)
    for type_code, column in zip(layout, columns, strict=True):
        if type_code == "S":
            data, offsets = flatten_to_bytes(column)
            texts = [data[start:end] for start, end in pairwise(offsets[bounds])]
            type_code, column = "I", np.diff(offsets)
        column = np.ascontiguousarray(column, type_code)
        if type_code == "Q":
            keys = column
            column = np.diff(column, prepend=np.uint64(0))
            column[bounds[:-1]] = keys[bounds[:-1]]
        planes.append(column.view(np.uint8).reshape(-1, column.itemsize).T)
    payloads = (
        b"".join(
            [*(column_planes[:, start:end].tobytes() for column_planes in planes), text]
        )
        for (start, end), text in zip(pairwise(bounds), texts, strict=True)
    )
    return pa.table(
        {
            "block": destinations[bounds[:-1]].astype(np.int64),
            "sender": np.full(len(bounds) - 1, sender, np.int64),
            "size": np.diff(bounds),
            "payload": compress(payloads),
        }
    )


def unpack(messages: pa.Table, layout: str) -> list:
    """Deserialize messages into columns, concatenating their records in message order."""
    sizes = messages["size"].to_pylist()
    start = 0
    texts = []
    columns = [
        np.empty(sum(sizes), type_code) for type_code in layout.replace("S", "I")
    ]
    row_bytes = sum(column.itemsize for column in columns)
    for size, payload in zip(sizes, decompress(messages["payload"]), strict=True):
        planes = iter(
            np.frombuffer(payload, np.uint8, row_bytes * size).reshape(row_bytes, size)
        )
        texts.append(memoryview(payload)[row_bytes * size :] if "S" in layout else b"")
        for type_code, column in zip(layout, columns, strict=True):
            chunk = column[start : start + size]
            for plane in chunk.view(np.uint8).reshape(size, -1).T:
                plane[:] = next(planes)
            if type_code == "Q":
                np.cumsum(chunk, out=chunk)
        start += size
    return [
        (
            build_binary_array(b"".join(texts), lengths_to_offsets(column))
            if type_code == "S"
            else column
        )
        for type_code, column in zip(layout, columns, strict=True)
    ]


def _sender_per_record(messages: pa.Table) -> np.ndarray:
    return np.repeat(messages["sender"].to_numpy(), messages["size"].to_numpy())


class MessageRouter:
    """Route records of a given ``layout`` from senders to destinations with ids below ``count``.

    With many destinations, each message would hold very few records. Routing then uses two
    shuffles, as in a tree aggregation: first to a relay serving about ``sqrt(count)`` senders and
    as many destinations, then to the final destination. This keeps messages large at any scale.
    """

    def __init__(self, layout: str, count: int):
        self._relayed = count > MOST_DIRECT_ADDRESSES
        self._stride = math.isqrt(count) + 1
        self._layout = layout + "Q" * self._relayed

    def pack(
        self, sender: int, destinations: np.ndarray, columns: Sequence
    ) -> pa.Table:
        """Serialize records into messages. The records must be sorted by destination."""
        if self._relayed:
            return pack(
                sender,
                destinations // self._stride,
                self._layout,
                [*columns, destinations],
            )
        return pack(sender, destinations, self._layout, columns)

    def carry(self, messages: DataFrame) -> DataFrame:
        """Route messages to their final destinations, preserving each sender's record order."""
        if not self._relayed:
            return messages

        def forward(table):
            table = table.sort_by("sender")
            (*columns, destinations), senders = unpack(
                table, self._layout
            ), _sender_per_record(table)
            order = np.argsort(destinations, kind="stable")
            sorted_columns = [column.take(order) for column in (*columns, senders)]
            return pack(senders[0], destinations[order], self._layout, sorted_columns)

        relays = messages.withColumn("relay", expr(f"sender div {self._stride}"))
        return relays.groupBy("block", "relay").applyInArrow(forward, MESSAGE_SCHEMA)

    def unpack(self, messages: pa.Table) -> list:
        """Deserialize routed messages into columns, with each record's sender as the last one."""
        columns = unpack(messages, self._layout)
        return columns if self._relayed else [*columns, _sender_per_record(messages)]
