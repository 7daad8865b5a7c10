"""Exact Jaccard similarity join on word shingles using PartEnum (Arasu, Ganti and Kaushik, 2006).

Similar sets fall in the same or adjacent size bands and have a Hamming distance of at most k. For
each pair of adjacent bands, the shingle domain is hashed into more than k/2 parts of
``SIGNATURES_PER_PART`` buckets. At least one part then contains at most one difference, so the two
sets agree on that part once one of its buckets is excluded. A set's signatures enumerate all these
leave-one-out subsets of buckets.

Two optimizations keep the work close to linear without affecting the result:

* Prefix filtering: signatures are ranked by corpus frequency, and a set joins on just enough of its
  rarest signatures that k differences cannot invalidate them all. Most sets thus join on none.
* Sets that share a signature are compared with one of them, the pivot, rather than pairwise. Only a
  set that does not match its pivot is then compared with the pivot's other sets.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    coalesce,
    col,
    concat,
    count,
    first,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    struct,
    transform,
    when,
    xxhash64,
)

from citytrips.llm.arrays import (
    GOLDEN_RATIO_64,
    HashGroups,
    build_list_array,
    flatten_list_array,
    mix64,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
    concat_ranges,
    run_starts,
)
from citytrips.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    ApproxHashCounter,
    lookup_pooled_values,
)
from citytrips.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from citytrips.llm.frames import salted_join, stage, wrap_with_join_key
from citytrips.llm.link_counts import count_similar_sets
from citytrips.llm.texts import Words, text_slices, window_hashes
from citytrips.runtime import broadcast_if_small, num_shuffle_partitions

SIGNATURES_PER_PART = 3
PARTS_PER_DIFFERENCE = 0.65
SET_ID_BITS = 55


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes as a flat array with per-text offsets."""
    words = Words(pc.ascii_lower(texts))
    # Zero-pad each text so that one shorter than the shingle width still yields one shingle.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0)
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    starts = concat_ranges(
        words.offsets[:-1] + (width - 1) * np.arange(len(counts)), counts
    )
    shingles = window_hashes(padded, width)[starts]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct = run_starts(shingles, segment_ids(counts))
    return shingles[distinct], np.searchsorted(distinct, offsets)


def is_similar(sizes, differences, threshold: Fraction):
    """Check the Jaccard threshold given two sets' summed sizes and symmetric difference size."""
    twice_intersection = sizes - differences
    twice_union = sizes + differences
    return (
        twice_intersection * threshold.denominator >= twice_union * threshold.numerator
    )


class SetSignatures(NamedTuple):
    """Signatures in rows of ``SIGNATURES_PER_PART``. A set has two entries, one per band pair."""

    signatures: np.ndarray
    parts: np.ndarray
    allowance: np.ndarray


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> SetSignatures:
    """Compute each entry's signatures, part count and maximum distance to a similar set."""
    num = threshold.numerator
    den = threshold.denominator
    sizes = np.diff(offsets)
    band_ends = [0, den // num]
    while band_ends[-2] < sizes.max(initial=1):
        band_ends.append((band_ends[-1] + 1) * den // num)
    band_ends = np.array(band_ends)
    band = np.maximum(np.searchsorted(band_ends, sizes), 1)

    def max_distance(total_size):
        return total_size * (den - num) // (den + num)

    # One entry matches sets in the band below; the other matches all larger sets.
    pair = np.column_stack([band - 1, band])
    allowance = max_distance(
        sizes[:, None] + np.column_stack([band_ends[band - 1], sizes * den // num])
    )
    parts = (
        max_distance(band_ends[pair] + band_ends[pair + 1]) * PARTS_PER_DIFFERENCE
    ).astype(np.int64) + 2
    parts[sizes == 0] = 0

    bucket_offsets = SIGNATURES_PER_PART * lengths_to_offsets(parts.ravel())
    buckets = np.zeros(bucket_offsets[-1], np.uint64)
    high_bits = (shingles >> 33).view(np.int64)
    for side in range(2):
        bucket = (
            high_bits * np.repeat(SIGNATURES_PER_PART * parts[:, side], sizes) >> 31
        )
        np.add.at(
            buckets, np.repeat(bucket_offsets[side:-1:2], sizes) + bucket, shingles
        )
    subsets = (
        np.repeat(sum(buckets.reshape(-1, SIGNATURES_PER_PART).T), SIGNATURES_PER_PART)
        - buckets
    )
    salts = concat_ranges(pair.ravel() << 32, SIGNATURES_PER_PART * parts.ravel()).view(
        np.uint64
    )
    signatures = mix64(subsets + salts * GOLDEN_RATIO_64).reshape(
        -1, SIGNATURES_PER_PART
    )
    return SetSignatures(signatures, parts.ravel(), allowance.ravel())


def select_rarest_signatures(
    set_sigs: SetSignatures, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the join signatures, their per-set offsets, and a distance lower bound per set.

    One difference invalidates all but one of a part's signatures; invalidating the last takes a
    second. In the global order, the first signature shared by two similar sets therefore appears
    before the unshared ones exceed either set's distance allowance.
    """
    n_unique = sum((counts == 1).T)
    min_distance = segment_sums(
        np.sign(n_unique) + (n_unique == SIGNATURES_PER_PART),
        lengths_to_offsets(set_sigs.parts),
    )
    candidates = np.flatnonzero(min_distance <= set_sigs.allowance)
    rows = concat_ranges(
        lengths_to_offsets(set_sigs.parts)[candidates], set_sigs.parts[candidates]
    )
    signatures = set_sigs.signatures[rows]
    counts = counts[rows]
    entry = np.repeat(candidates, SIGNATURES_PER_PART * set_sigs.parts[candidates])

    order = HashGroups(signatures.ravel()).order
    frequency = np.minimum(counts.ravel(), (1 << 40) - 1)
    order = order[np.argsort((entry << 40 | frequency)[order], kind="stable")]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    cost = np.zeros(len(order), np.int64)
    for ufunc in (np.minimum, np.maximum):
        cost[ufunc.reduce(rank.reshape(-1, SIGNATURES_PER_PART).T)] = 1
    cum_cost = lengths_to_offsets(cost)
    prefix_cost = (
        cum_cost[rank]
        - cum_cost[np.searchsorted(entry, np.arange(len(min_distance)))][entry]
    )
    selected = (prefix_cost <= set_sigs.allowance[entry]) & (counts.ravel() > 1)
    offsets = np.searchsorted(entry[selected], np.arange(0, len(min_distance) + 1, 2))
    return (
        signatures.ravel()[selected],
        offsets,
        min_distance.reshape(-1, 2).min(axis=1),
    )


def _profiles(
    docs: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Compute each row's set size, plus the digest, signatures and shingles of candidate sets."""
    blocks = Blocks.of_documents(docs, block_bytes)
    counter = ApproxHashCounter(blocks)

    def compute_slice_signatures(table):
        sets = [shingle_sets(chunk["text"], width) for chunk in text_slices(table)]
        slice_sigs = [compute_signatures(*slice_sets, threshold) for slice_sets in sets]
        return (
            sets,
            slice_sigs,
            np.concatenate([sigs.signatures.ravel() for sigs in slice_sigs]),
        )

    def profile_slice(slice_sets, set_sigs, counts):
        (shingles, offsets), sizes = slice_sets, np.diff(slice_sets[1])
        signatures, bounds, min_distance = select_rarest_signatures(
            set_sigs, counts.reshape(-1, SIGNATURES_PER_PART)
        )
        is_candidate = np.diff(bounds) > 0
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end]) if needs_digest else None
            for needs_digest, (start, end) in zip(
                is_candidate, pairwise(offsets), strict=True
            )
        ]
        candidate_shingles = shingles[np.repeat(is_candidate, sizes)].view(np.int64)
        return pa.table(
            {
                "size": sizes,
                "spent": min_distance,
                "digest": pa.array(digests, pa.binary()),
                "signatures": build_list_array(signatures.view(np.int64), bounds),
                "shingles": build_list_array(
                    candidate_shingles, lengths_to_offsets(sizes * is_candidate)
                ),
            }
        )

    def profile_block(_, table, responses):
        sets, slice_sigs, signatures = compute_slice_signatures(table)
        bounds = lengths_to_offsets([sigs.signatures.size for sigs in slice_sigs])[1:-1]
        counts = np.split(counter.counts(signatures, responses), bounds)
        profiles = pa.concat_tables(map(profile_slice, sets, slice_sigs, counts))
        return profiles.append_column("doc_id", table["doc_id"])

    schema = (
        "size long, spent long, digest binary, signatures array<long>, shingles array<long>, "
        "doc_id long"
    )
    signature_counts = counter.take(
        blocks, lambda table: compute_slice_signatures(table)[2]
    )
    return stage(
        blocks.meet(signature_counts, profile_block, schema), "shingle-profiles"
    )


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct set. The most central sets get the smallest ``set_id``."""
    set_columns = [
        first(name).alias(name) for name in ("size", "spent", "signatures", "shingles")
    ]
    candidates = profiles.filter("digest IS NOT NULL AND doc_id IS NOT NULL")
    copies = count("*").alias("copies")
    sets = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), copies, *set_columns
    )
    rank = shiftleft(least("spent", lit(255)), SET_ID_BITS)
    return stage(
        sets.withColumn("set_id", rank + monotonically_increasing_id()), "shingle-sets"
    )


def _assign_pivots(sets: DataFrame, block_bytes: int) -> DataFrame:
    """Return (``set_id``, ``pivot``) pairs. A pivot is the smallest id sharing a signature."""
    row_bytes = 8 * F.size("signatures").cast("long") + 64
    set_signatures = sets.select("set_id", "signatures")
    blocks = Blocks.deal(set_signatures, xxhash64("set_id"), row_bytes, block_bytes)
    n_blocks = blocks.count

    def group_by_signature(table):
        signatures, offsets = flatten_list_array(table["signatures"])
        ids = np.repeat(table["set_id"].to_numpy(), np.diff(offsets))
        return HashGroups(signatures.view(np.uint64)), ids

    def get_min_set_ids(table):
        groups, ids = group_by_signature(table)
        return groups.keys, groups.reduce(np.minimum, ids)

    def build_pairs(_, table, responses):
        groups, ids = group_by_signature(table)
        pivots = lookup_pooled_values(groups, responses, n_blocks)
        pairs = pa.table({"set_id": ids, "pivot": pivots}).filter(ids != pivots)
        return pairs.group_by(["set_id", "pivot"], use_threads=False).aggregate([])

    pairs = blocks.meet(
        blocks.pool(get_min_set_ids, np.minimum), build_pairs, "set_id long, pivot long"
    )
    return stage(pairs, "pivots")


def _verify_candidate_pairs(
    sets: DataFrame, pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute each pair's symmetric difference (``delta``) and flag similar pairs as ``linked``."""
    pivots = sets.select("set_id", "doc_id", "size", "shingles")
    pivots = pivots.toDF("pivot", "pivot_doc_id", "pivot_size", "pivot_shingles")
    joined = salted_join(pairs, pivots, "pivot", "set_id").join(sets, "set_id")
    delta = concat(
        array_except("shingles", "pivot_shingles"),
        array_except("pivot_shingles", "shingles"),
    )
    is_linked = is_similar(col("size") + col("pivot_size"), F.size("delta"), threshold)
    comparisons = joined.withColumn("delta", delta).select(
        "pivot",
        "pivot_doc_id",
        "set_id",
        "doc_id",
        "size",
        "delta",
        is_linked.alias("linked"),
    )
    return stage(comparisons, "comparisons")


def _probe_delta_index(table: pa.Table, threshold: Fraction) -> pa.Table:
    """Match probe sets against the other sets using an inverted index of deltas to one pivot."""
    probes = table.filter(table["probes"])
    indexed = table.filter(pc.invert(table["probes"]))
    shingles, offsets = flatten_list_array(indexed["delta"])
    distances = np.diff(offsets)
    order = np.argsort(shingles)
    shingles, postings = shingles[order], segment_ids(distances)[order]
    sizes = indexed["size"].to_numpy()
    labels = indexed["doc_id"].to_numpy().copy()
    edges = [np.zeros((2, 0), np.int64)]
    probe_rows = zip(
        probes["doc_id"].to_numpy(), probes["size"].to_numpy(), probes["delta"]
    )
    for doc_id, size, delta in probe_rows:
        delta = delta.values.to_numpy()
        start, end = (
            np.searchsorted(shingles, delta, side) for side in ("left", "right")
        )
        # A set whose delta does not overlap the probe's is even further away than the pivot.
        candidates, overlap = np.unique(
            postings[concat_ranges(start, end - start)], return_counts=True
        )
        differences = len(delta) + distances[candidates] - 2 * overlap
        matches = candidates[
            is_similar(size + sizes[candidates], differences, threshold)
        ]
        matched_labels = np.unique(labels[matches])
        labels[matches] = matched_labels.min(initial=doc_id)
        edges.append(np.stack([matched_labels, np.full(len(matched_labels), doc_id)]))
    return build_star_edges(*np.concatenate(edges, axis=1))


def _link_unmatched_sets(
    comparisons: DataFrame, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Find edges for sets that did not match a pivot, working in tiles of bounded size."""
    block_fraction = (F.size("delta").cast("long") + 8) * 32 / block_bytes
    grids = comparisons.groupBy("pivot").agg(
        ceil(F.sum(when(~col("linked"), block_fraction))).alias("rows"),
        ceil(F.sum(block_fraction)).alias("columns"),
        count("*").alias("members"),
    )
    members = salted_join(
        comparisons, grids.filter("rows > 0 AND members > 1"), "pivot", "doc_id"
    )

    def hash_bucket(count_col):
        return pmod(xxhash64("doc_id"), col(count_col))

    def replicate(count_col, tile_fn):
        return transform(sequence(lit(0), col(count_col) - 1), tile_fn)

    def make_tile(row, column, is_probe):
        return struct(
            row.alias("row"), column.alias("column"), lit(is_probe).alias("probes")
        )

    index_tiles = replicate(
        "rows", lambda row: make_tile(row, hash_bucket("columns"), False)
    )
    probe_tiles = replicate(
        "columns", lambda column: make_tile(hash_bucket("rows"), column, True)
    )
    assignments = when(col("linked"), index_tiles).otherwise(
        concat(index_tiles, probe_tiles)
    )
    tile_key = ["pivot", "row", "column"]
    tiles = members.select("pivot", "doc_id", "size", "delta", inline(assignments))
    tiles = tiles.repartition(
        num_shuffle_partitions(comparisons.sparkSession), *tile_key
    ).groupBy(*tile_key)
    return tiles.applyInArrow(
        lambda table: _probe_delta_index(table, threshold), EDGE_SCHEMA
    )


class _SelfJoin:
    """Materialized stages of the self-join: row profiles, distinct sets and pivot comparisons."""

    def __init__(
        self, docs: DataFrame, shingle_words: int, threshold: float, block_bytes: int
    ):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1, not {threshold}"
            )
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._block_bytes = block_bytes
        self._profiles = _profiles(docs, shingle_words, self._threshold, block_bytes)
        self._sets = _deduplicate_sets(self._profiles)
        self._compared = _verify_candidate_pairs(
            self._sets, _assign_pivots(self._sets, block_bytes), self._threshold
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and set ``digest``."""
        doc_digests = self._profiles.select("digest", "doc_id")
        originals = self._sets.select("digest", col("doc_id").alias("original"))
        edges = (
            salted_join(doc_digests, originals, "digest", "doc_id")
            .filter("doc_id != original")
            .select("doc_id", "original")
            .union(self._compared.filter("linked").select("doc_id", "pivot_doc_id"))
            .union(
                _link_unmatched_sets(self._compared, self._threshold, self._block_bytes)
            )
        )
        roots = connected_components(edges).toDF("doc_id", "root")
        return self._profiles.join(roots, "doc_id", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("root", "doc_id").alias("component_id"),
            when(col("doc_id").isNotNull(), col("digest")).alias("digest"),
        )

    def link_counts(self) -> DataFrame:
        """Return ``n_links`` per ``digest``: the number of matches for each row with that set."""
        match_counts = count_similar_sets(
            self._sets.select("set_id", "size", "copies"),
            self._compared.select("pivot", "set_id", "delta"),
            partial(is_similar, threshold=self._threshold),
            self._block_bytes,
        )
        n_links = coalesce("partners", lit(0)) + col("copies") - 1
        sets = self._sets.join(match_counts, "set_id", "left")
        return sets.select("digest", n_links.alias("n_links"))


def similarity_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component. Two documents are linked
    if the Jaccard similarity of their shingle sets is at least ``threshold``. ASCII letters are
    lowercased, and texts are never truncated. A text with fewer words than a shingle yields one
    shingle; a text with no words has no links. Rows with the same id form a single node. A row
    with a null id has no links and a null component.
    """
    return (
        _SelfJoin(docs, shingle_words, threshold, block_bytes)
        .components()
        .drop("digest")
    )


def similarity_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``similarity_components`` plus ``n_links``, the number of other similar rows.

    Exact duplicates and repeated rows are counted. Rows with no words or a null id have no links
    and are excluded from all counts. Exact duplicates add no cost, but counting is quadratic in
    the number of distinct texts in a group, so prefer ``similarity_components`` where it suffices.
    """
    self_join = _SelfJoin(docs, shingle_words, threshold, block_bytes)
    joined = salted_join(
        self_join.components(), self_join.link_counts(), "digest", "doc_id", "left"
    )
    return joined.drop("digest").fillna({"n_links": 0})


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each of the ``similarity_components``, unchanged.

    Ties between rows with that id are broken deterministically. Rows with a null id are only
    deduplicated against each other, by exact match.
    """
    components = similarity_components(docs, shingle_words, threshold)
    duplicate_ids = stage(
        components.filter("component_id < doc_id").select("doc_id"), "near-duplicates"
    )
    keyed_docs = wrap_with_join_key(docs).withColumn("doc_id", col("doc.doc_id"))
    retained = keyed_docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
    null_id_digest = when(col("doc_id").isNull(), col("doc.digest"))
    deduped = retained.groupBy("doc_id", null_id_digest).agg(
        min_by("row", "doc.digest").alias("row")
    )
    return deduped.select("row.*")
