"""Random forest training inputs: each trip's binned features and per-tree bootstrap counts.

Both the bin edge sample and the bootstrap use Spark's samplers, seeded so that the forest matches
the one ``RandomForestRegressor`` fits with the same seed. PySpark's RDD samplers use different
random number generators, so the JVM samplers are called directly.

Training ``rows`` either come from ``pack_trips`` or have Spark ML's ``features`` and ``label``.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, spark_partition_id

from citytrips.operators.tallies import union_by_name
from citytrips.runtime import materialize
from citytrips.schemas import FEATURES

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate sample size for the quantile bin edges. The bin count squared is used if larger.
BORDER_SAMPLE = 10_000
# Every task emits aggregates for every node, so add tasks only once the existing ones are full.
TASK_STEP = 24
BAGS_PER_TASK = 10
# Sort keys for repartitioned trips. The two zone features have too many bins to give long runs.
SORT_FEATURE_INDICES = [
    FEATURES.index(name)
    for name in (
        "trip_distance",
        "pickup_hour",
        "pickup_day_of_week",
        "passenger_count",
    )
]

BAG_SCHEMA = "bag long, bins binary, prices binary, draws binary"


class Bag(NamedTuple):
    """One partition of training trips.

    ``bins`` has one row per feature, and ``draws`` has one row of bootstrap counts per tree.
    """

    bins: np.ndarray
    prices: np.ndarray
    draws: np.ndarray


def _compress_array(values: np.ndarray) -> bytes:
    return values.nbytes.to_bytes(8) + pa.compress(values.ravel(), "zstd", asbytes=True)


def _decompress_array(payload: bytes, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(payload[8:], int.from_bytes(payload[:8]), "zstd"), kind
    )


def _swap_nibbles(draws: np.ndarray) -> np.ndarray:
    """Swap the high nibbles of the first half with the low nibbles of the second, in place.

    Bootstrap counts rarely reach 16, so the second half becomes zeros and decompresses quickly.
    """
    first, second = draws[: len(draws) // 2 * 2].reshape(2, -1)
    xor_mask = ((first >> 4) ^ second) & 15
    second ^= xor_mask
    xor_mask <<= 4
    first ^= xor_mask
    return draws


def _serialize_arrays(**arrays: np.ndarray) -> dict[str, list[bytes]]:
    """Serialize a bag's arrays into one row, compressed because every tree level reads them."""
    if "draws" in arrays:
        arrays["draws"] = _swap_nibbles(arrays["draws"].flatten())
    return {name: [_compress_array(values)] for name, values in arrays.items()}


def _deserialize_bag(row: dict, width: int, trees: int) -> Bag:
    bins = _decompress_array(row["bins"], np.min_scalar_type(width)).reshape(
        len(FEATURES), -1
    )
    prices = _decompress_array(row["prices"], np.float64)
    draws = _swap_nibbles(_decompress_array(row["draws"], np.uint8)).reshape(trees, -1)
    return Bag(bins, prices, draws[:, : len(prices)])


def pack_trips(
    rows: DataFrame, value_cols: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Pack each partition's ``value_cols`` (six features and the price) into a single row.

    Trips are sorted within each partition by the ``order`` columns, if given.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            trips = pa.concat_batches(batches)
            if order:
                trips = trips.sort_by([(name, "ascending") for name in order])
            matrix = np.array([np.asarray(trips[name], float) for name in value_cols])
            if np.isnan(matrix).any():
                raise ValueError("A trip to fit lacks a feature or its price")
            yield pa.record_batch(
                {"trips": [len(trips)], "matrix": [_compress_array(matrix)]}
            )

    bags = rows.mapInArrow(pack_partition, "trips long, matrix binary")
    return bags.withColumn("bag", spark_partition_id())


def _iter_bag_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the id and value matrix of each packed bag, with one matrix column per trip."""
    for batch in batches:
        for row in batch.to_pylist():
            yield row["bag"], _decompress_array(row["matrix"], float).reshape(
                -1, row["trips"]
            )


def unpack_trips(packed: DataFrame) -> DataFrame:
    """Unpack to one row per trip in Spark ML format, with a ``features`` vector and a ``label``."""

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, matrix in _iter_bag_matrices(batches):
            yield pa.record_batch(list(matrix), columns)

    columns = [*FEATURES, "label"]
    rows = packed.mapInArrow(
        unpack_partition, ", ".join(f"{name} double" for name in columns)
    )
    return rows.select(array_to_vector(array(*FEATURES)).alias("features"), "label")


def _ensure_packed(rows: DataFrame) -> DataFrame:
    if "features" not in rows.columns:
        return rows
    features = [
        vector_to_array("features")[i].alias(name) for i, name in enumerate(FEATURES)
    ]
    return pack_trips(rows.select(*features, "label"), [*FEATURES, "label"])


def _quantile_bin_edges(
    sample: np.ndarray, expected_size: float, bins: int
) -> np.ndarray:
    """Return the midpoints that split a sample of ``expected_size`` into equal-frequency bins."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (num_zeros := expected_size - counts.sum()) > np.finfo(
        float
    ).eps * counts.sum() * 100:
        index = values.searchsorted(0)
        values = np.insert(values, index, 0)
        counts = np.insert(counts.astype(float), index, num_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return midpoints
    edges = []
    target = expected_size / bins
    cumulative = counts.cumsum()
    for midpoint, before, after in zip(
        midpoints, cumulative[:-1], cumulative[1:], strict=True
    ):
        if abs(before - target) < abs(after - target):
            edges.append(midpoint)
            target += expected_size / bins
    return np.array(edges)


def _sample_trip_positions(
    packed: DataFrame, share: float, seed: int
) -> list[np.ndarray]:
    """Sample a fraction ``share`` of the trips and return their bag ids and in-bag positions."""
    spark = packed.sparkSession
    positions = packed.selectExpr("bag", "explode(sequence(0, trips - 1))")
    if share < 1:
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sampled = positions._jdf.javaRDD().sample(False, share, sample_seed)
        schema = positions._jdf.schema()
        positions = DataFrame(
            spark._jsparkSession.createDataFrame(sampled, schema), spark
        )
    return [column.to_numpy() for column in positions.toArrow().columns]


def compute_bin_edges(
    rows: DataFrame, trips: int, bins: int, seed: int
) -> list[np.ndarray]:
    """Compute the inclusive upper bin edges for each feature. The last edge is infinity."""
    packed = _ensure_packed(rows)
    fraction = min(1.0, max(BORDER_SAMPLE, bins**2) / trips)
    bag_ids, positions = _sample_trip_positions(packed, fraction, seed)

    def extract_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bag_id, matrix in _iter_bag_matrices(batches):
            yield pa.record_batch(
                list(matrix[:-1, positions[bag_ids == bag_id]]), list(FEATURES)
            )

    sample = packed.mapInArrow(
        extract_sample, ", ".join(f"{name} double" for name in FEATURES)
    ).toArrow()
    return [
        np.append(
            _quantile_bin_edges(column.to_numpy(), fraction * trips, min(bins, trips)),
            np.inf,
        )
        for column in sample.columns
    ]


def bin_feature_indices(bin_edges: list[np.ndarray]) -> np.ndarray:
    """Return the feature index of each bin. Bins are numbered consecutively across features."""
    return np.repeat(np.arange(len(bin_edges)), list(map(len, bin_edges)))


def _bin_trips(packed: DataFrame, bin_edges: list[np.ndarray]) -> DataFrame:
    *offsets, total_bins = np.cumsum([0, *map(len, bin_edges)])

    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, (*matrix, prices) in _iter_bag_matrices(batches):
            features = zip(offsets, bin_edges, matrix, strict=True)
            bins = [
                offset + edges.searchsorted(values)
                for offset, edges, values in features
            ]
            bins = np.array(bins, np.min_scalar_type(total_bins))
            yield pa.record_batch(_serialize_arrays(bins=bins, prices=prices))

    return packed.mapInArrow(bin_partition, "bins binary, prices binary")


def _explode_trip_chunks(packed: DataFrame) -> DataFrame:
    """Return one row per chunk of 256 trips in each partition, with the partition id as ``bag``."""
    return packed.selectExpr("bag", "explode(sequence(0, trips - 1, 256)) AS place")


def _counts_encoder(spark: SparkSession, bagged: JavaObject) -> JavaObject:
    """Build an encoder from Spark ML's bagged points to rows with a ``subsampleCounts`` array."""
    sql = spark._jvm.org.apache.spark.sql
    scala_none = spark._jvm.scala.Option.empty()
    array_encoder, encoder_field, product_encoder = (
        getattr(sql.catalyst.encoders, f"AgnosticEncoders${name}")
        for name in ("ArrayEncoder", "EncoderField", "ProductEncoder")
    )
    int_array = array_encoder(sql.Encoders.scalaInt(), False)
    empty_metadata = sql.types.Metadata.empty()
    counts_field = encoder_field(
        "subsampleCounts", int_array, False, empty_metadata, scala_none, scala_none
    )
    return product_encoder(
        bagged.elementClassTag(),
        spark._jvm.PythonUtils.toSeq([counts_field]),
        scala_none,
    )


def _draws(runs: DataFrame, trees: int, seed: int) -> DataFrame:
    """Generate each partition's bootstrap counts per tree and trip with Spark ML's sampler.

    The sampler draws a row's trees in sequence, so one row with 256 times as many trees is
    equivalent to 256 trips.
    """
    spark = runs.sparkSession
    sampler = spark._jvm.org.apache.spark.ml.tree.impl.BaggedPoint
    equal_weights = getattr(sampler, "convertToBaggedRDD$default$5")()
    bagged = sampler.convertToBaggedRDD(
        runs._jdf.rdd(), 1.0, 256 * trees, True, equal_weights, seed
    )

    def pack_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if counts := [batch[0].flatten().to_numpy() for batch in batches]:
            draws = np.concatenate(counts).view(np.uint8).reshape(-1, trees).T
            yield pa.record_batch(_serialize_arrays(draws=draws))

    jdf = spark._jsparkSession.createDataset(
        bagged, _counts_encoder(spark, bagged)
    ).toDF()
    counts = DataFrame(jdf, spark).select(col("subsampleCounts").cast("array<tinyint>"))
    return counts.mapInArrow(pack_counts, "draws binary").withColumn(
        "bag", spark_partition_id()
    )


def store_draws(
    packed_dfs: Iterable[DataFrame], partitions: int, trees: int, seed: int
) -> DataFrame:
    """Materialize bootstrap counts once for several packed training sets.

    ``partitions`` is the partition count of the largest set. Counts depend only on partition and
    position, so those for the longest bag with each id can be reused by every set.
    """
    chunks = (
        union_by_name(map(_explode_trip_chunks, packed_dfs))
        .distinct()
        .repartitionById(partitions, "bag")
    )
    return materialize(_draws(chunks, trees, seed))


def _repartition_bags(
    bags: DataFrame, count: int, num_tasks: int, width: int, trees: int
) -> DataFrame:
    """Repartition into ``count`` sorted bags of similar trips, preserving bootstrap counts.

    Input bags are random subsets of the trips, so slices of the same rank cover about the same
    range. Splitting by rank avoids skew even if most trips are identical.
    """

    def sort_and_split(bag: Bag, num_slices: int) -> Iterator[dict]:
        order = np.lexsort(bag.bins[SORT_FEATURE_INDICES[::-1]])
        for indices in np.array_split(order, min(num_slices, len(order))):
            yield _serialize_arrays(
                **{
                    name: values.take(indices, axis=-1)
                    for name, values in bag._asdict().items()
                }
            )

    def split_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source_id, row in _join_trips_with_draws(batches).items():
            for bag_id, arrays in enumerate(
                sort_and_split(_deserialize_bag(row, width, trees), count)
            ):
                yield pa.record_batch({"source": [source_id], "bag": [bag_id]} | arrays)

    def merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for bag_id, slices in groupby(rows, itemgetter("bag")):
            field_slices = zip(
                *(_deserialize_bag(row, width, trees) for row in slices), strict=True
            )
            (arrays,) = sort_and_split(Bag(*map(np.hstack, field_slices)), 1)
            yield pa.record_batch({"bag": [bag_id]} | arrays)

    slices = bags.mapInArrow(split_bags, f"source long, {BAG_SCHEMA}")
    shuffled = slices.repartitionById(num_tasks, col("bag").cast("int"))
    return shuffled.sortWithinPartitions("bag", "source").mapInArrow(
        merge_slices, BAG_SCHEMA
    )


def store_bags(
    rows: DataFrame,
    partitions: int,
    bin_edges: list[np.ndarray],
    trees: int,
    seed: int,
    stored_draws: DataFrame | None = None,
    regroup: bool = False,
) -> DataFrame:
    """Bin, bootstrap and materialize all trips for later passes to load with ``read_bags``.

    With ``regroup``, similar trips are co-located so that each bag reaches few tree nodes.
    """
    packed = _ensure_packed(rows)
    trips = _bin_trips(packed, bin_edges).withColumn("bag", spark_partition_id())
    if stored_draws is None:
        draws = _draws(_explode_trip_chunks(packed), trees, seed)
    else:
        draws = stored_draws.filter(col("bag") < partitions)
    num_tasks = min(
        partitions, TASK_STEP * math.ceil(partitions / (TASK_STEP * BAGS_PER_TASK))
    )
    bags = draws.unionByName(trips, allowMissingColumns=True).repartitionById(
        num_tasks, "bag"
    )
    if regroup:
        num_bags = num_tasks * math.ceil(partitions / num_tasks)
        bags = _repartition_bags(
            bags, num_bags, num_tasks, sum(map(len, bin_edges)), trees
        )
    return materialize(bags)


def _join_trips_with_draws(batches: Iterator[pa.RecordBatch]) -> dict[int, dict]:
    """Join each bag's trips with its bootstrap counts, which may arrive in a separate row."""
    rows_by_bag = defaultdict(dict)
    for batch in batches:
        for row in batch.to_pylist():
            rows_by_bag[row["bag"]] |= {
                name: row[name] for name in Bag._fields if row[name]
            }
    return {
        bag_id: row for bag_id, row in sorted(rows_by_bag.items()) if "prices" in row
    }


def read_bags(
    batches: Iterator[pa.RecordBatch], width: int, trees: int
) -> dict[int, Bag]:
    """Deserialize a task's bags in id order. ``width`` is the total bin count across features."""
    return {
        bag_id: _deserialize_bag(row, width, trees)
        for bag_id, row in _join_trips_with_draws(batches).items()
    }
