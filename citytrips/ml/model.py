"""Vectorized inference for a saved forest.

Nodes are broadcast as flat arrays, and each Arrow batch traverses a tree one level at a time. For
deep trees this is several times faster than Spark ML's ``transform``, which traverses an object
graph row by row. It gives the same predictions, and also supports per-tree and depth-limited
predictions.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr, pandas_udf

from citytrips.ml.forest import read_nodes, saved_tree_count
from citytrips.ml.growing import take_unchecked
from citytrips.schemas import FEATURES

# Pickle ``_predict_per_tree`` by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _predict_per_tree(
    forest: Broadcast, depth: int, features: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each tree's predictions for a feature matrix with one row per trip."""
    roots, feature, threshold, children, price = forest.value
    flat_features = features.ravel()
    row_offsets = np.arange(0, flat_features.size, features.shape[1])
    for root in roots:
        node = np.full(len(features), root)
        for _ in range(depth):
            goes_right = take_unchecked(
                flat_features, row_offsets + take_unchecked(feature, node)
            ) > take_unchecked(threshold, node)
            node = take_unchecked(children, 2 * node + goes_right)
        yield take_unchecked(price, node)


class PriceModel:
    """A forest loaded from ``path`` for scoring. ``ForestSettings`` limits its size."""

    def __init__(self, spark: SparkSession, path: str):
        self.trees = saved_tree_count(spark, path)
        table = read_nodes(spark, path).drop("error_removed").toArrow()
        table = table.sort_by([("tree", "ascending"), ("node", "ascending")])
        _, node_id, price, feature, threshold, left_id, right_id = (
            c.to_numpy() for c in table.columns
        )

        index = np.arange(len(node_id))
        is_leaf = feature < 0
        # Leaves point to themselves, so every row can take the same number of traversal steps.
        children = np.where(
            is_leaf, index, [index - node_id + left_id, index - node_id + right_id]
        ).T
        roots = index[node_id == 0]
        if len(roots) != self.trees or 2 * is_leaf.sum() - len(node_id) != self.trees:
            raise ValueError(
                f"{path} does not hold the {self.trees} whole trees that it names"
            )
        if (feature >= len(FEATURES)).any():
            raise ValueError(
                f"{path} holds a split on a feature that trips do not have"
            )
        self.depth, frontier = 0, roots
        while (frontier := children[frontier[~is_leaf[frontier]]].ravel()).size:
            self.depth += 1
        arrays = (
            roots,
            feature.clip(0).astype(np.intp),
            threshold,
            children.ravel(),
            price,
        )
        self._forest = spark.sparkContext.broadcast(arrays)

    def voter(
        self, depth: int | None = None
    ) -> Callable[[np.ndarray], Iterator[np.ndarray]]:
        """Return a picklable function from a feature matrix to per-tree predictions, in order."""
        return partial(
            _predict_per_tree, self._forest, self.depth if depth is None else depth
        )

    def prediction(self, depth: int | None = None) -> Column:
        """Return the unrounded predicted price. The result is undefined if any feature is null.

        Trees are grown top-down, so truncating at ``depth`` matches a forest trained on the same
        rows and seed with that maximum depth.
        """
        predict_per_tree = self.voter(depth)
        num_trees = self.trees

        def forest_price(features: pd.DataFrame) -> pd.Series:
            return pd.Series(sum(predict_per_tree(features.to_numpy())) / num_trees)

        feature_exprs = ", ".join(f"double({name}) AS {name}" for name in FEATURES)
        return pandas_udf(forest_price, "double")(expr(f"struct({feature_exprs})"))
