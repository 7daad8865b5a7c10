"""Connected components of a graph represented as a DataFrame of edges."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from citytrips.llm.frames import salted_join, stage

EDGE_SCHEMA = "node long, root long"


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Reduce each component to a star, with one edge from every other node to its minimum node."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    has_parent = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[has_parent], "root": nodes[roots[has_parent]]})


def _contract_edges(
    edges_df: DataFrame, hash_col: Column, num_buckets: int
) -> DataFrame:
    def contract_bucket(rows):
        return build_star_edges(rows["node"].to_numpy(), rows["root"].to_numpy())

    bucketed_df = edges_df.withColumn("bucket", pmod(hash_col, lit(num_buckets)))
    return stage(
        bucketed_df.groupBy("bucket").applyInArrow(contract_bucket, EDGE_SCHEMA),
        "components",
    )


def connected_components(
    edges_df: DataFrame, edges_per_bucket: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node in its component. Roots get no row.

    Alternates between contracting buckets of about ``edges_per_bucket`` edges into stars and
    pointer jumping (moving each node to its root's root) until convergence. Contraction leaves each
    node at most one edge per bucket, so even a high-degree node never collects all its neighbours
    in one task.
    """
    edges_df = stage(edges_df.toDF("node", "root").dropna(), "links")
    num_buckets = max(1, math.ceil(edges_df.count() / edges_per_bucket))
    edges_df = _contract_edges(edges_df, xxhash64("node", "root"), num_buckets)
    while num_buckets > 1:
        parents_df = edges_df.groupBy("node").agg(
            F.min("root").alias("low"), F.max("root").alias("high")
        )
        joined_df = salted_join(
            edges_df,
            parents_df.withColumnRenamed("node", "root"),
            "root",
            "node",
            "left",
        )
        joined_df = stage(joined_df, "components")
        if (
            joined_df.filter("low IS NOT NULL").isEmpty()
            and parents_df.filter("low < high").isEmpty()
        ):
            return edges_df.distinct()
        shortcut_df = joined_df.select("node", coalesce("low", "root").alias("root"))
        edges_df = _contract_edges(shortcut_df, xxhash64("node"), num_buckets)
    return edges_df
