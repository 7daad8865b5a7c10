"""Train the random forest, save it as a Spark ML model and read its trees back."""

from __future__ import annotations

import json
import math
import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, expm1, inline, log1p, rint

from citytrips.ml.bagging import (
    compute_bin_edges,
    bin_feature_indices,
    pack_trips,
    store_bags,
    store_draws,
    unpack_trips,
)
from citytrips.ml.features import DISTANCE_RANGE
from citytrips.ml.growing import Trees, grow_trees, is_large_dataset, variance
from citytrips.ml.splits import SEED
from citytrips.operators.copies import expand_copies
from citytrips.runtime import run_concurrently, materialize
from citytrips.schemas import FEATURES, TARGET
from citytrips.sources import files

# Limit the forest size because it is broadcast for scoring, at 40 bytes per node.
MAX_NODES = 2**22
# Smaller partitions do not justify their statistics overhead; larger ones strain task memory.
ROWS_PER_PARTITION = (10_000, 500_000)
# Saving holds several copies of a forest in driver memory, so only one fit saves at a time.
_SAVE_LOCK = Lock()

FOREST_MODEL_CLASS = "org.apache.spark.ml.regression.RandomForestRegressionModel"
TREE_MODEL_CLASS = "org.apache.spark.ml.regression.DecisionTreeRegressionModel"
# The subset of Spark ML's saved node schema needed for scoring and feature importances.
SAVED_NODE_SCHEMA = """
    treeID INT,
    nodeData STRUCT<
        id INT, prediction DOUBLE, impurityStats ARRAY<DOUBLE>, gain DOUBLE,
        leftChild INT, rightChild INT,
        split STRUCT<featureIndex INT, leftCategoriesOrThreshold ARRAY<DOUBLE>>
    >
"""
NODE_DATA_EXPR = """
    struct(
        int(id) AS id, prediction, impurity, array(draws, total, squares) AS impurityStats,
        bigint(draws) AS rawCount, gain, int(below) AS leftChild, int(above) AS rightChild,
        struct(
            int(feature) AS featureIndex,
            if(feature < 0, array(), array(threshold)) AS leftCategoriesOrThreshold,
            -1 AS numCategories
        ) AS split
    ) AS nodeData
"""


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. ``bins`` is the number of bins per feature."""

    trees: int = 50
    max_depth: int = 12
    seed: int = SEED
    bins: int = 64

    def __post_init__(self):
        if not 0 < self.trees * 2 ** (self.max_depth + 1) <= MAX_NODES:
            raise ValueError(
                f"A forest needs a tree and has room for {MAX_NODES} nodes: {self}"
            )
        if self.max_depth < 0 or self.bins < 2:
            raise ValueError(
                f"A forest needs two bins or more, and no negative depth: {self}"
            )


DEFAULT_FOREST = ForestSettings()


class EmptyTrainingSetError(ValueError):
    """Raised when there are no valid trips to train on."""


class PackedTrainingData(NamedTuple):
    """Trips packed by ``pack_trips``, with their count, mean price and any bootstrap draws."""

    packed: DataFrame
    partitions: int
    trips: int
    mean_price: float
    draws: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        """One row per trip, from which ``RandomForestRegressor`` would fit the same forest."""
        return unpack_trips(self.packed)


def _partitions_for(trip_count: int) -> int:
    """Choose a partition count. It grows slowly at first, as each shuffles stats for every node."""
    min_rows, max_rows = ROWS_PER_PARTITION
    return math.ceil(max(math.sqrt(trip_count / min_rows), trip_count / max_rows))


def _bucketize_distance(num_bins: int) -> Column:
    """Round the trip distance to the nearest of ``num_bins`` log-spaced values.

    Spark ML's quantile binning would put all long trips, whose prices vary most, in the last few
    bins.
    """
    log_step = math.log1p(DISTANCE_RANGE[1]) / (num_bins - 1)
    return expm1(rint(log1p("trip_distance") / log_step) * log_step)


def fitting_rows(
    counted: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> PackedTrainingData:
    """Expand deduplicated rows into individual trips and pack them for training.

    Bootstrap sampling depends on partitioning and row order, so both are derived from the data
    alone: the same trips and seed give the same forest on any cluster. ``counted`` is read twice,
    so it should be checkpointed.
    """
    revenue = F.sum(col("copies") * col(TARGET))
    trip_count, revenue = counted.agg(F.sum("copies"), revenue).first()
    if not trip_count:
        raise EmptyTrainingSetError("There are no trips to fit the price model on")
    num_partitions = _partitions_for(trip_count)
    partitioned_df = expand_copies(counted).repartition(
        num_partitions, *FEATURES, TARGET, "copy"
    )
    bucketized_df = partitioned_df.select(
        *FEATURES, TARGET, _bucketize_distance(settings.bins).alias("classed")
    )
    value_cols = [
        "classed" if name == "trip_distance" else name for name in (*FEATURES, TARGET)
    ]
    packed_df = materialize(
        pack_trips(bucketized_df, value_cols, order=(*FEATURES, TARGET))
    )
    return PackedTrainingData(
        packed_df, num_partitions, trip_count, revenue / trip_count
    )


def prepare_shared_bootstrap(
    counted: Sequence[DataFrame], settings: ForestSettings
) -> list[PackedTrainingData]:
    """Run ``fitting_rows`` for several fits that share the tree count and seed in ``settings``.

    The bootstrap is sampled only once, but each dataset gives the same forest as it would alone.
    """
    actions = [partial(fitting_rows, df, settings) for df in counted]
    datasets = run_concurrently(counted[0].sparkSession, actions)
    num_partitions = max(data.partitions for data in datasets)
    draws_df = store_draws(
        [data.packed for data in datasets],
        num_partitions,
        settings.trees,
        settings.seed,
    )
    return [data._replace(draws=draws_df) for data in datasets]


def _flatten_tree(
    forest: Trees, tree_id: int, bin_edges: list[np.ndarray]
) -> dict[str, np.ndarray]:
    """Return a tree's nodes with depth-first IDs, merging sibling leaves with equal predictions."""
    cut = forest.cut[tree_id]
    gain = forest.gain[tree_id]
    moments = forest.moments[:, tree_id]
    draws, total, sum_squares = moments
    prediction = total / draws.clip(1)
    is_split = gain > 0
    levels = [np.arange(2**n, 2 ** (n + 1)) for n in range(len(cut).bit_length() - 2)]
    subtree_size = np.ones(len(cut), int)
    for level in reversed(levels):
        node = level[is_split[level]]
        left, right = 2 * node, 2 * node + 1
        prunable = node[
            ~is_split[left] & ~is_split[right] & (prediction[left] == prediction[right])
        ]
        is_split[prunable], prediction[prunable] = False, prediction[2 * prunable]
        subtree_size[node] += is_split[node] * (
            subtree_size[left] + subtree_size[right]
        )
    node_id, left_id, right_id = np.full((3, len(cut)), -1)
    node_id[1] = 0
    for level in levels:
        node = level[is_split[level]]
        left_id[node] = node_id[2 * node] = node_id[node] + 1
        right_id[node] = node_id[2 * node + 1] = left_id[node] + subtree_size[2 * node]
    columns = {
        "id": node_id,
        "prediction": prediction,
        "impurity": np.nan_to_num(variance(moments)),
        "draws": draws,
        "total": total,
        "squares": sum_squares,
        "gain": np.where(is_split, gain, -1),
        "below": left_id,
        "above": right_id,
        "feature": np.where(is_split, bin_feature_indices(bin_edges)[cut], -1),
        "threshold": np.concatenate(bin_edges)[cut],
    }
    return {name: values[node_id >= 0] for name, values in columns.items()}


def _save_forest(
    spark: SparkSession,
    trees: list[dict[str, np.ndarray]],
    path: str,
    settings: ForestSettings,
) -> None:
    tree_params = {
        "impurity": "variance",
        "maxDepth": settings.max_depth,
        "maxBins": settings.bins,
        "seed": settings.seed,
    }
    common_metadata = {
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
    }

    def build_metadata(
        class_name: str, uid: str, params: dict, **extra_metadata: int
    ) -> str:
        metadata = {
            "class": class_name,
            "uid": uid,
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps(metadata | common_metadata | extra_metadata)

    rows = [
        nodes
        | {
            "tree": i,
            "metadata": build_metadata(TREE_MODEL_CLASS, f"tree_{i}", tree_params),
        }
        for i, nodes in enumerate(trees)
    ]
    trees_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    nodes_df = trees_df.select("tree", inline(arrays_zip(*trees[0])))
    nodes_df.selectExpr("int(tree) AS treeID", NODE_DATA_EXPR).write.parquet(
        f"{path}/data"
    )
    tree_metadata_df = trees_df.selectExpr(
        "int(tree) AS treeID", "metadata", "1D AS weights"
    )
    tree_metadata_df.coalesce(1).write.parquet(f"{path}/treesMetadata")
    forest_params = tree_params | {
        "numTrees": settings.trees,
        "featureSubsetStrategy": "all",
    }
    sizes = {"numFeatures": len(FEATURES), "numTrees": settings.trees}
    forest_metadata = build_metadata(
        FOREST_MODEL_CLASS, "price_forest", forest_params, **sizes
    )
    files.create_text(spark, f"{path}/metadata/part-00000", forest_metadata)


def fit_forest(
    fitted: PackedTrainingData, path: str, settings: ForestSettings = DEFAULT_FOREST
) -> None:
    """Train the forest, treating all six features as continuous, and save it to a new directory.

    The result matches ``RandomForestRegressor``, which traverses each tree row by row and is
    several times slower. It can be loaded with ``RandomForestRegressionModel.load``.
    """
    packed_df, num_partitions, trip_count, _, draws_df = fitted
    bin_edges = compute_bin_edges(packed_df, trip_count, settings.bins, settings.seed)
    bags_df = store_bags(
        packed_df,
        num_partitions,
        bin_edges,
        settings.trees,
        settings.seed,
        draws_df,
        regroup=is_large_dataset(trip_count),
    )
    forest = grow_trees(
        bags_df,
        bin_feature_indices(bin_edges),
        trip_count,
        settings.trees,
        settings.max_depth,
    )
    with _SAVE_LOCK:
        trees = [
            _flatten_tree(forest, tree_id, bin_edges)
            for tree_id in range(settings.trees)
        ]
        _save_forest(packed_df.sparkSession, trees, path, settings)


def saved_tree_count(spark: SparkSession, path: str) -> int:
    """Read the tree count from saved metadata. Raise if the model is missing or incompatible."""
    metadata_dir = f"{path}/metadata"
    part_files = [
        name
        for name in files.list_names(spark, metadata_dir)
        if name.startswith("part-")
    ]
    if not part_files:
        raise FileNotFoundError(f"No forest is saved at {path}")
    metadata = json.loads(
        "".join(files.read_text(spark, f"{metadata_dir}/{name}") for name in part_files)
    )
    if (metadata.get("class"), metadata.get("numFeatures")) != (
        FOREST_MODEL_CLASS,
        len(FEATURES),
    ):
        raise ValueError(
            f"{path} holds no regression forest on {len(FEATURES)} features"
        )
    return metadata["numTrees"]


def read_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved forest as one row per node.

    Roots are node 0; leaves have -1 for their feature and children. The storage format is internal
    to Spark ML, so a field renamed upstream fails the read instead of silently becoming null.
    """
    field_exprs = {
        "tree": "treeID",
        "node": "nodeData.id",
        "price": "nodeData.prediction",
        "feature": "nodeData.split.featureIndex",
        "threshold": "if(nodeData.leftChild < 0, 0, nodeData.split.leftCategoriesOrThreshold[0])",
        "below": "nodeData.leftChild",
        "above": "nodeData.rightChild",
        "error_removed": "nodeData.gain * nodeData.impurityStats[0]",
    }
    not_null_exprs = [
        f"coalesce({expr}, raise_error('A node of the saved forest has no {name}')) AS {name}"
        for name, expr in field_exprs.items()
    ]
    return (
        spark.read.schema(SAVED_NODE_SCHEMA)
        .parquet(f"{path}/data")
        .selectExpr(*not_null_exprs)
    )
