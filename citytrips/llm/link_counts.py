"""Count the sets similar to each set without materializing the pairs.

Two similar sets share a pivot, and their symmetric difference can be computed from their deltas
to that pivot. A pair that shares several pivots is counted only under the smallest.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from citytrips.llm.arrays import flatten_list_array, segment_ids, concat_ranges
from citytrips.llm.frames import salted_join, stage
from citytrips.runtime import num_shuffle_partitions

BYTES_PER_VALUE = 32


def _build_overlap_counter(
    lists: pa.ChunkedArray,
) -> Callable[[pa.ListScalar], np.ndarray]:
    """Build an inverted index and return a function counting each list's overlap with a probe."""
    values, offsets = flatten_list_array(lists)
    order = np.argsort(values)
    values, list_ids = values[order], segment_ids(np.diff(offsets))[order]

    def count_overlaps(probe):
        probe_values = probe.values.to_numpy()
        starts, ends = (
            np.searchsorted(values, probe_values, side) for side in ("left", "right")
        )
        return np.bincount(
            list_ids[concat_ranges(starts, ends - starts)], minlength=len(lists)
        )

    return count_overlaps


def _count_tile(rows: pa.Table, is_similar: Callable) -> pa.Table:
    probes = rows.filter(rows["probes"])
    candidates = rows.filter(pc.invert(rows["probes"]))
    ids, sizes, copies = (
        candidates[name].to_numpy() for name in ("set_id", "size", "copies")
    )
    delta_sizes = pc.list_value_length(candidates["delta"]).to_numpy()
    count_delta_overlap = _build_overlap_counter(candidates["delta"])
    count_pivot_overlap = _build_overlap_counter(candidates["earlier"])

    def count_matches(set_id, size, delta, earlier_pivots):
        is_match = is_similar(
            size.as_py() + sizes,
            len(delta) + delta_sizes - 2 * count_delta_overlap(delta),
        )
        return copies[
            is_match
            & (count_pivot_overlap(earlier_pivots) == 0)
            & (ids != set_id.as_py())
        ].sum()

    counts = map(
        count_matches, *probes.select(["set_id", "size", "delta", "earlier"]).columns
    )
    return pa.table(
        {"set_id": probes["set_id"], "partners": pa.array(list(counts), pa.int64())}
    )


def count_similar_sets(
    sets: DataFrame, deltas: DataFrame, is_similar: Callable, tile_bytes: int
) -> DataFrame:
    """Sum the copies of all other similar sets for each ``set_id`` that has or is a pivot.

    ``sets`` has ``set_id``, ``size`` and ``copies``; ``deltas`` has ``pivot``, ``set_id`` and
    ``delta``. Each pivot's sets are hashed into slices of about ``tile_bytes``. A task holds two
    slices at a time, so memory is bounded, but runtime is quadratic in the number of slices.
    """
    pivots = deltas.select("pivot", col("pivot").alias("set_id")).distinct()
    members = deltas.unionByName(
        pivots.withColumn("delta", array().cast("array<long>"))
    )
    window = Window.partitionBy("set_id").orderBy("pivot")
    earlier_pivots = collect_list("pivot").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    members = stage(
        members.join(sets, "set_id").withColumn("earlier", earlier_pivots), "neighbours"
    )

    row_bytes = (F.size("delta").cast("long") + F.size("earlier") + 8) * BYTES_PER_VALUE
    slice_counts = members.groupBy("pivot").agg(
        ceil(F.sum(row_bytes) / tile_bytes).alias("slices")
    )
    replicated = (
        salted_join(members, slice_counts, "pivot", "set_id")
        .withColumn("own", pmod(xxhash64("set_id"), col("slices")))
        .withColumn("other", explode(sequence(lit(0), col("slices") - 1)))
        .withColumn("probes", explode(lit([True, False])))
        .withColumn(
            "tile", expr("if(probes, own * slices + other, other * slices + own)")
        )
    )
    tiles = replicated.repartition(
        num_shuffle_partitions(sets.sparkSession), "pivot", "tile"
    )
    partial_counts = tiles.groupBy("pivot", "tile").applyInArrow(
        lambda rows: _count_tile(rows, is_similar), "set_id long, partners long"
    )
    return partial_counts.groupBy("set_id").agg(F.sum("partners").alias("partners"))
