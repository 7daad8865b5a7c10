"""Grow regression trees with one Spark job per level.

Tasks aggregate trip prices into histograms by tree, node and bin. These are shuffled by tree, and
only each node's best split is collected to the driver. The root is node 1, and the children of
node n are 2n and 2n + 1. *Moments* are the bootstrap-weighted count, sum and sum of squares of the
prices.

On large datasets, tasks skip the larger of two siblings, and therefore most trips. Its moments are
*derived* by histogram subtraction: parent minus sibling. Bags also group similar trips, so adjacent
trips share nodes and are aggregated for all trees at once by matrix multiplication. Both
optimizations round differently from per-trip accumulation, which can affect tie-breaking between
equally good splits.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from citytrips.ml.bagging import SORT_FEATURE_INDICES, Bag, read_bags
from citytrips.runtime import materialize, task_slots

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sized to fit in the CPU cache. Must be a multiple of 64 to align with bitset words.
TRIPS_PER_STEP = 2**13
# A matmul over a whole step costs about as much as accumulating this fraction of it per trip.
DENSITY_THRESHOLD = 1 / 12
# Tasks process trees in batches of up to this many histogram cells, at 20 bytes per cell.
MAX_CELLS_PER_BATCH = 2**22
# Below these sample counts, direct aggregation is cheaper than storing the parent's histogram.
LARGE_TREE = 4_000_000
LARGE_NODE = 2_000

BIN_SUMS_SCHEMA = "tree long, bag long, occupied binary, counts binary, sums binary"
SPLITS_SCHEMA = (
    "tree long, node long, cut long, gain double, moments array<double>, by_bin binary"
)


class Trees(NamedTuple):
    """Arrays indexed by tree and node. Nodes with positive gain split; bins above the cut go right."""

    cut: np.ndarray
    gain: np.ndarray
    moments: np.ndarray


class _TripBitsets(NamedTuple):
    """A bag with bitsets over its trips, so one operation routes 64 trips through a node.

    ``drawn`` marks the sampled trips for each tree. ``above`` marks the trips that go right for
    each cut.
    """

    bag: Bag
    drawn: np.ndarray
    above: np.ndarray


def _build_trip_bitsets(
    bag: Bag, cuts: np.ndarray, features: np.ndarray
) -> _TripBitsets:
    """Build the bitsets for every tree and for each distinct cut in ``cuts``."""
    num_bytes = math.ceil(len(bag.prices) / 8)
    drawn, above = (
        np.zeros((len(arr), num_bytes + -num_bytes % 8), np.uint8)
        for arr in (bag.draws, features)
    )
    for tree, draws in enumerate(bag.draws):
        drawn[tree, :num_bytes] = np.packbits(draws)
    for cut in np.unique(cuts):
        above[cut, :num_bytes] = np.packbits(bag.bins[features[cut]] > int(cut))
    return _TripBitsets(bag, drawn.view(np.uint64), above.view(np.uint64))


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[..., indices]`` for in-range indices. Bounds checks would double the time."""
    return values.take(indices, axis=-1, mode="wrap")


def variance(moments: np.ndarray) -> np.ndarray:
    """Compute the variance from moments along the first axis, or NaN where the count is zero."""
    count, total, sum_squares = moments
    with np.errstate(divide="ignore", invalid="ignore"):
        return (sum_squares - total * total / count) / count


def _route_trips_to_nodes(
    sets: np.ndarray, above: np.ndarray, cuts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Route each tree's trips through its ``cuts``; return the nodes reached and their bitsets.

    Nodes at the final level are numbered consecutively across trees. Bags are sorted by distance,
    so adjacent trips reach only a few nodes.
    """
    nodes = np.arange(len(cuts))
    for level in range(cuts.shape[1].bit_length() - 1):
        tree, offset = np.divmod(nodes, 2**level)
        child_sets = np.empty((2, *sets.shape), sets.dtype)
        np.bitwise_and(sets, above[cuts[tree, 2**level + offset]], out=child_sets[1])
        np.bitwise_xor(sets, child_sets[1], out=child_sets[0])
        parent, side = np.bitwise_or.reduce(child_sets, axis=2).T.nonzero()
        nodes = 2 * nodes[parent] + side
        sets = child_sets[side, parent]
    return nodes, sets


def _sizes(sets: np.ndarray) -> np.ndarray:
    return np.bitwise_count(sets).sum(axis=1, dtype=np.intp)


def _bitset_members(sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitset index and trip index of every set bit, sorted by bitset and then trip."""
    packed_bytes = sets.view(np.uint8).ravel()
    (byte_indices,) = (packed_bytes > 0).nonzero()
    (bit_indices,) = (
        np.unpackbits(take_unchecked(packed_bytes, byte_indices)).view(bool).nonzero()
    )
    bit_indices += take_unchecked(
        (byte_indices - np.arange(len(byte_indices))) << 3, bit_indices >> 3
    )
    set_indices = np.repeat(np.arange(len(sets)), _sizes(sets))
    return set_indices, bit_indices - set_indices * (64 * sets.shape[1])


def _accumulate_per_trip(
    counts: np.ndarray, sums: np.ndarray, step: Bag, nodes: np.ndarray, sets: np.ndarray
) -> None:
    """Accumulate each node's trips into its histogram one at a time, in stored order."""
    _, nodes_per_tree, width = counts.shape
    set_indices, trip_indices = _bitset_members(sets)
    draw_indices = (
        take_unchecked(nodes // nodes_per_tree * len(step.prices), set_indices)
        + trip_indices
    )
    weights = take_unchecked(step.draws.ravel(), draw_indices).astype(np.uint32)
    prices = take_unchecked(step.prices, trip_indices)
    increments = np.empty(len(trip_indices), complex)
    np.multiply(weights, prices, out=increments.real)
    np.multiply(increments.real, prices, out=increments.imag)
    node_offsets = take_unchecked(nodes * width, set_indices)
    for bins in take_unchecked(step.bins, trip_indices):
        cells = node_offsets + bins
        np.add.at(counts.ravel(), cells, weights)
        np.add.at(sums.ravel(), cells, increments)


def _moments_by_bin_group(
    bins: np.ndarray, powers: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bins and per-node moments of each run of trips with identical ``bins``."""
    run_starts = [0, *(np.flatnonzero(np.diff(bins).any(axis=0)) + 1).tolist()]
    run_moments = [
        powers[start:end].T.dot(weights[start:end])
        for start, end in pairwise([*run_starts, None])
    ]
    return bins[:, run_starts], np.array(run_moments)


def _accumulate_by_matmul(
    counts: np.ndarray, sums: np.ndarray, step: Bag, nodes: np.ndarray, sets: np.ndarray
) -> None:
    """Accumulate each bin for all nodes at once, as a matrix product of weights and prices."""
    _, nodes_per_tree, width = counts.shape
    node_mask = np.unpackbits(sets.view(np.uint8), axis=1, count=len(step.prices))
    weights = (node_mask * step.draws[nodes // nodes_per_tree]).T.copy()
    powers = np.stack([np.ones_like(step.prices), step.prices, step.prices**2], axis=1)
    moments = np.zeros((width, 3, len(nodes)))
    run_bins, run_moments = _moments_by_bin_group(
        step.bins[SORT_FEATURE_INDICES], powers, weights
    )
    for bin_id in np.unique(run_bins):
        moments[bin_id] = run_moments[(run_bins == bin_id).any(axis=0)].sum(axis=0)
    for bins in np.delete(step.bins, SORT_FEATURE_INDICES, axis=0):
        order = bins.argsort(kind="stable")
        (run_bins,), run_moments = _moments_by_bin_group(
            bins[None, order], powers.take(order, axis=0), weights.take(order, axis=0)
        )
        moments[run_bins] = run_moments
    draws, total, sum_squares = moments.transpose(1, 2, 0)
    counts.reshape(-1, width)[nodes] += draws.astype(np.uint32)
    sums.reshape(-1, width)[nodes] += total + 1j * sum_squares


def _bin_sums(
    bags: list[_TripBitsets],
    trees: slice,
    cuts: np.ndarray,
    derived: np.ndarray,
    width: int,
    dense_share: float,
) -> dict[str, np.ndarray]:
    """Compute the moments of each histogram *cell* (tree, node, bin) for one level of ``trees``.

    Prices and their squares are packed into complex numbers, so one addition updates both.
    Nodes with more than ``dense_share`` of a step's trips use matrix multiplication.
    """
    counts, sums = (
        np.zeros((*derived.shape, width), dtype) for dtype in (np.uint32, complex)
    )
    for bag, drawn, above in bags:
        for start in range(0, len(bag.prices), TRIPS_PER_STEP):
            end = start + TRIPS_PER_STEP
            step = Bag(
                bag.bins[:, start:end],
                bag.prices[start:end],
                bag.draws[trees, start:end],
            )
            words = slice(start // 64, end // 64)
            nodes, sets = _route_trips_to_nodes(
                drawn[trees, words], above[:, words], cuts
            )
            needs_sum = ~derived.take(nodes)
            is_dense = _sizes(sets) > dense_share * len(step.prices)
            for accumulate, density_mask in (
                (_accumulate_by_matmul, is_dense),
                (_accumulate_per_trip, ~is_dense),
            ):
                if (selected := needs_sum & density_mask).any():
                    accumulate(counts, sums, step, nodes[selected], sets[selected])
    return {
        "counts": counts.reshape(len(cuts), -1),
        "sums": sums.reshape(len(cuts), -1),
    }


def _sparse_bin_sums(
    first_tree: int, bag: int, counts: np.ndarray, sums: np.ndarray
) -> Iterator[dict]:
    """Yield one ``BIN_SUMS_SCHEMA`` row per tree, containing only the non-empty cells."""
    for i, occupied in enumerate(counts > 0):
        (cells,) = occupied.nonzero()
        yield {
            "tree": [first_tree + i],
            "bag": [bag],
            "occupied": [np.packbits(occupied).tobytes()],
            "counts": [take_unchecked(counts[i], cells).tobytes()],
            "sums": [take_unchecked(sums[i], cells).tobytes()],
        }


def _merge_histograms(
    rows: Iterable[dict], derived: np.ndarray, width: int
) -> np.ndarray:
    """Merge a tree's partial histograms, computing ``derived`` nodes as parent minus sibling."""
    counts = np.zeros(len(derived) * width)
    sums = np.zeros(len(derived) * width, complex)
    parent_histograms = []
    for row in rows:
        if parent_bytes := row.get("by_bin"):
            parent_histograms.append(np.frombuffer(parent_bytes).reshape(3, width))
            continue
        cells = np.flatnonzero(
            np.unpackbits(np.frombuffer(row["occupied"], np.uint8)).view(bool)
        )
        np.add.at(counts, cells, np.frombuffer(row["counts"], np.uint32).astype(float))
        np.add.at(sums, cells, np.frombuffer(row["sums"], complex))
    moments = np.stack([counts, sums.real, sums.imag]).reshape(3, -1, width)
    if (nodes := np.flatnonzero(derived)).size:
        derived_moments = np.stack(parent_histograms, axis=1) - moments[:, nodes ^ 1]
        # Zero out empty bins so rounding error cannot break ties between adjacent cuts.
        moments[:, nodes] = derived_moments * (derived_moments[0] > 0)
    return moments


def _best_splits(
    moments: np.ndarray,
    impurity: np.ndarray,
    features: np.ndarray,
    min_derived_draws: float,
) -> dict:
    """Find the cut with the highest variance reduction for each node of a level; first wins ties.

    Each result includes the moments of the node and both children, plus the node's histogram if a
    child has at least ``min_derived_draws`` draws.
    """
    is_root = len(impurity) == 1
    nodes = np.flatnonzero(is_root | (np.abs(impurity) >= np.finfo(float).eps))
    feature_starts = np.flatnonzero(np.diff(features)) + 1
    cumulative = [
        hist.cumsum(axis=2)
        for hist in np.split(moments[:, nodes], feature_starts, axis=2)
    ]
    left = np.dstack(cumulative)
    right = np.dstack([hist[..., -1:] - hist for hist in cumulative])
    first_cut = np.argmax(np.diff(features) == 0)
    node_moments = left[..., first_cut] + right[..., first_cut]
    gains = (variance(node_moments) if is_root else impurity[nodes])[:, None]
    with np.errstate(invalid="ignore"):
        for side in (left, right):
            gains = gains - side[0] / node_moments[0, :, None] * variance(side)
    gains = np.where(gains > 0, gains, 0)
    row = np.arange(len(nodes))
    cut = gains.argmax(axis=1)
    split_moments = np.vstack([node_moments, left[:, row, cut], right[:, row, cut]]).T
    arrow_moments = pa.array(split_moments.tolist(), pa.list_(pa.float64()))
    gain = gains[row, cut]
    keep_histogram = (gain > 0) & (
        np.maximum(left[0, row, cut], right[0, row, cut]) >= min_derived_draws
    )
    histograms = [
        moments[:, node].tobytes() if keep_histogram[i] else None
        for i, node in enumerate(nodes)
    ]
    splits = {
        "node": len(impurity) + nodes,
        "cut": cut,
        "gain": gain,
        "moments": arrow_moments,
    }
    return splits | {"by_bin": pa.array(histograms, pa.binary())}


def _subtraction_mask(draws: np.ndarray, min_derived_draws: float) -> np.ndarray:
    """Mark the larger of two siblings if it has at least ``min_derived_draws``. Ties go right."""
    node = np.arange(draws.shape[1])
    return (draws >= min_derived_draws) & (
        draws + node % 2 > draws.take(node ^ 1, axis=1, mode="clip")
    )


def _split_level(
    bags: DataFrame,
    parents: DataFrame | None,
    forest: Trees,
    features: np.ndarray,
    level: int,
    keep_parents: bool,
    dense_share: float,
) -> tuple[pa.Table, DataFrame | None]:
    """Return a level's splits and, if ``keep_parents``, the next level's parent histograms."""
    spark = bags.sparkSession
    num_trees = len(forest.cut)
    width = len(features)
    level_moments = forest.moments[..., 2**level : 2 ** (level + 1)]
    derived_mask = _subtraction_mask(
        level_moments[0], np.inf if parents is None else LARGE_NODE
    )
    min_derived_draws = LARGE_NODE if keep_parents else np.inf
    broadcast_state = spark.sparkContext.broadcast(
        (forest.cut[:, : 2**level], variance(level_moments), derived_mask)
    )
    trees_per_batch = max(1, MAX_CELLS_PER_BATCH // (width << level))

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if local_bags := read_bags(batches, width, num_trees):
            cuts, _, derived = broadcast_state.value
            bitsets = [
                _build_trip_bitsets(bag, cuts, features) for bag in local_bags.values()
            ]
            for first_tree in range(0, num_trees, trees_per_batch):
                tree_slice = slice(first_tree, first_tree + trees_per_batch)
                histograms = _bin_sums(
                    bitsets,
                    tree_slice,
                    cuts[tree_slice],
                    derived[tree_slice],
                    width,
                    dense_share,
                )
                yield from map(
                    pa.record_batch,
                    _sparse_bin_sums(first_tree, min(local_bags), **histograms),
                )

    def select_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for tree, tree_rows in groupby(rows, itemgetter("tree")):
            _, impurity, derived = (arr[tree] for arr in broadcast_state.value)
            splits = _best_splits(
                _merge_histograms(tree_rows, derived, width),
                impurity,
                features,
                min_derived_draws,
            )
            yield pa.record_batch({"tree": np.full_like(splits["node"], tree)} | splits)

    # Sum in a fixed order to keep rounding, and so tie-breaking between cuts, deterministic.
    histograms_df = bags.mapInArrow(build_histograms, BIN_SUMS_SCHEMA)
    sort_cols = ["tree", "bag"]
    if parents is not None:
        histograms_df = histograms_df.unionByName(parents, allowMissingColumns=True)
        sort_cols = [*sort_cols, "node"]
    by_tree_df = histograms_df.repartitionById(
        min(num_trees, task_slots(spark)), histograms_df.tree.cast("int")
    )
    splits_df = by_tree_df.sortWithinPartitions(*sort_cols).mapInArrow(
        select_splits, SPLITS_SCHEMA
    )
    if keep_parents:
        splits_df = materialize(splits_df)
    splits_table = splits_df.drop("by_bin").toArrow()
    broadcast_state.unpersist()
    return splits_table, (
        splits_df.select("tree", "node", "by_bin").dropna() if keep_parents else None
    )


def is_large_dataset(trips: int) -> bool:
    """Return whether there are enough trips to justify bag regrouping and histogram subtraction."""
    return trips >= LARGE_TREE


def grow_trees(
    bags: DataFrame, features: np.ndarray, trips: int, trees: int, max_depth: int
) -> Trees:
    """Grow all trees from the stored ``bags``. ``features`` maps each bin to its feature index."""
    shape = (trees, 2 ** (max(max_depth, 1) + 1))
    forest = Trees(np.zeros(shape, np.int32), np.zeros(shape), np.zeros((3, *shape)))
    parents_df = None
    dense_share = DENSITY_THRESHOLD if is_large_dataset(trips) else np.inf
    for level in range(max(max_depth, 1)):
        keep_parents = is_large_dataset(trips) and level + 1 < max_depth
        splits, parents_df = _split_level(
            bags, parents_df, forest, features, level, keep_parents, dense_share
        )
        tree, node, cut, gain = (col.to_numpy() for col in splits.columns[:4])
        moments = splits["moments"].combine_chunks().flatten().to_numpy()
        node_moments, left, right = moments.reshape(-1, 3, 3).transpose(1, 2, 0)
        if level == 0:
            forest.moments[:, tree, node] = node_moments
        if level == max_depth or not gain.any():
            break
        forest.cut[tree, node], forest.gain[tree, node] = cut, gain
        for child, child_moments in ((2 * node, left), (2 * node + 1, right)):
            forest.moments[:, tree, child] = child_moments * (gain > 0)
    return forest
