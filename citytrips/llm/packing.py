"""Best-fit packing of documents into training sequences using a grouping genetic algorithm.

Pieces are hash-partitioned into pools of bounded size, each a representative sample of the lengths.
Several islands, one Spark group each, evolve packings of a pool using Falkenauer's (1996) bin-wise
crossover. After every epoch, a shuffle migrates each island's best packing to the next island. The
search only uses piece lengths; token ids are fetched when the sequences are built.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    lit,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)

from citytrips.llm.arrays import build_list_array, segment_ids, concat_ranges
from citytrips.llm.frames import select_id_and_text, stage
from citytrips.llm.tokens import map_token_ids
from citytrips.operators.copies import count_copies, expand_copies
from citytrips.runtime import num_shuffle_partitions, spread

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
PACKING_SCHEMA = "pool long, island int, lengths array<int>, bins array<int>, n_bins long, unevenness long"
UNPLACED = -1


@dataclass(frozen=True)
class EvolutionSettings:
    """Genetic algorithm parameters. Each island generates ``children`` packings per epoch."""

    pool_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 24
    injected_bins: int = 6
    seed: int = 0


DEFAULT_EVOLUTION = EvolutionSettings()


def best_fit(
    lengths: np.ndarray, bins: np.ndarray, order: np.ndarray, capacity: int
) -> np.ndarray:
    """Assign each piece in ``order`` to the fullest bin it fits, opening a new bin if needed.

    A packing is an array of one bin id per piece. The returned bin ids are consecutive.
    """
    is_placed = bins != UNPLACED
    free = capacity - np.bincount(bins[is_placed], lengths[is_placed]).astype(np.int64)
    usable = np.flatnonzero(
        (free < capacity) & (free >= lengths[order].min(initial=capacity))
    )
    slots = np.sort(free[usable] << 32 | usable).tolist()
    next_bin = len(free)
    assigned = []
    for required in (lengths[order].astype(np.int64) << 32).tolist():
        idx = bisect_left(slots, required)
        if idx < len(slots):
            slot = slots.pop(idx) - required
        else:
            slot = (capacity << 32 | next_bin) - required
            next_bin = next_bin + 1
        assigned.append(slot & 0xFFFFFFFF)
        if slot >> 32:
            insort(slots, slot)
    bins = bins.copy()
    bins[order] = assigned
    return (np.cumsum(np.bincount(bins) > 0) - 1)[bins]


def packing_cost(lengths: np.ndarray, bins: np.ndarray) -> tuple[int, int]:
    """Return a cost favouring fewer bins, then uneven loads, as light bins are easier to empty."""
    loads = np.bincount(bins, lengths).astype(np.int64)
    return len(loads), -int(loads @ loads)


def crossover(
    lengths: np.ndarray,
    recipient: np.ndarray,
    donor: np.ndarray,
    capacity: int,
    max_injected_bins: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Create a child packing by injecting well-filled bins of ``donor`` into ``recipient``.

    Recipient bins that contain an injected piece are removed. As a mutation, so are its emptiest
    bin and a random one. The displaced pieces are reinserted using best fit decreasing.
    """
    loads = np.bincount(donor, lengths)
    well_filled = np.flatnonzero(loads >= np.median(loads))
    selected = np.zeros(len(loads), bool)
    selected[rng.choice(well_filled, rng.integers(1, max_injected_bins + 1))] = True
    injected = selected[donor]

    loads = np.bincount(recipient, lengths)
    removed = np.zeros(len(loads), bool)
    removed[[*recipient[injected], loads.argmin(), rng.integers(len(loads))]] = True
    child = np.where(
        injected, len(loads) + donor, np.where(removed[recipient], UNPLACED, recipient)
    )
    displaced = np.flatnonzero(child == UNPLACED)
    order = displaced[np.argsort(-lengths[displaced], kind="stable")]
    return best_fit(lengths, child, order, capacity)


def evolve(
    lengths: np.ndarray,
    population: list[np.ndarray],
    capacity: int,
    settings: EvolutionSettings,
    rng: np.random.Generator,
) -> list[np.ndarray]:
    """Run one epoch on an island and return its packings, best first. The best is always kept.

    An empty population is initialized with one best-fit-decreasing packing, plus variants that
    sort the pieces by randomly perturbed lengths.
    """
    if not population:
        unplaced = np.full(len(lengths), UNPLACED)
        sigmas = np.linspace(0, 0.3, settings.population)
        noisy_lengths = [
            lengths * rng.lognormal(0, sigma, len(lengths)) for sigma in sigmas
        ]
        orders = [np.argsort(-noisy, kind="stable") for noisy in noisy_lengths]
        population = [best_fit(lengths, unplaced, order, capacity) for order in orders]
    by_cost = {
        packing_cost(lengths, bins): bins
        for bins in sorted(population, key=np.ndarray.tobytes)
    }
    for _ in range(settings.children):
        ranked = sorted(by_cost)[: settings.population]
        tournament_winners = rng.integers(len(ranked), size=(2, 2)).min(axis=1)
        recipient, donor = (by_cost[ranked[winner]] for winner in tournament_winners)
        child = crossover(
            lengths, recipient, donor, capacity, settings.injected_bins, rng
        )
        by_cost[packing_cost(lengths, child)] = child
    return [by_cost[cost] for cost in sorted(by_cost)[: settings.population]]


def _run_epoch(
    packings: DataFrame, epoch: int, capacity: int, settings: EvolutionSettings
) -> DataFrame:
    """Evolve every island and migrate a copy of its best packing to the next one in the ring."""

    def evolve_island(key, table):
        pool, island = (part.as_py() for part in key)
        lengths = table["lengths"][0].values.to_numpy()
        population = [bins.values.to_numpy() for bins in table["bins"].drop_null()]
        rng = np.random.default_rng([settings.seed, pool, island, epoch])
        survivors = evolve(lengths, population, capacity, settings, rng)
        target_islands = [island] * len(survivors) + [(island + 1) % settings.islands]
        survivors.append(survivors[0])
        n_bins, unevenness = zip(
            *(packing_cost(lengths, bins) for bins in survivors), strict=True
        )
        return pa.table(
            {
                "pool": [pool] * len(target_islands),
                "island": pa.array(target_islands, pa.int32()),
                "lengths": [lengths] * len(target_islands),
                "bins": [bins.astype(np.int32) for bins in survivors],
                "n_bins": n_bins,
                "unevenness": unevenness,
            }
        )

    islands = packings.repartition(
        num_shuffle_partitions(packings.sparkSession), "pool", "island"
    )
    return islands.groupBy("pool", "island").applyInArrow(evolve_island, PACKING_SCHEMA)


def assign_pools(pieces: DataFrame, pool_pieces: int) -> DataFrame:
    """Hash pieces into pools and return the sorted ``members`` of each ``pool``.

    Duplicate pieces are numbered so that they are also distributed across pools.
    """
    pieces = stage(pieces.select(*PIECE_COLUMNS), "pieces")
    n_pools = max(1, math.ceil(pieces.count() / pool_pieces))
    pool = pmod(xxhash64(*PIECE_COLUMNS, "copy"), lit(n_pools)).alias("pool")
    members = sort_array(collect_list(struct(*PIECE_COLUMNS)))
    return (
        expand_copies(count_copies(pieces)).groupBy(pool).agg(members.alias("members"))
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, settings: EvolutionSettings = DEFAULT_EVOLUTION
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns to the output of ``split_into_pieces``.

    No pool uses more sequences than best fit decreasing would. The result is deterministic and
    independent of the input partitioning.
    """
    pools = assign_pools(pieces, settings.pool_pieces)
    packings = pools.select(
        "pool",
        explode(sequence(lit(0), lit(settings.islands - 1))).alias("island"),
        col("members.length").cast("array<int>").alias("lengths"),
        lit(None).cast("array<int>").alias("bins"),
    )
    for epoch in range(settings.epochs):
        packings = _run_epoch(packings, epoch, capacity, settings)
    best_bins = F.min(struct("n_bins", "unevenness", "bins")).bins
    best_packings = packings.groupBy("pool").agg(best_bins.alias("bins"))

    placed = pools.join(best_packings, "pool").select(
        "pool", inline(arrays_zip("members", "bins"))
    )
    offset_window = Window.partitionBy("pool", "bins").orderBy("members")
    offset_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        "members.*",
        (shiftleft("pool", 32) + col("bins")).alias("sequence_id"),
        coalesce(F.sum("members.length").over(offset_window), lit(0)).alias("offset"),
    )


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split it into pieces every ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, the ``piece`` index, its ``start`` and ``length`` within
    the document, the CRC-32 of its ids as little-endian 32-bit integers, and optionally ``ids``.
    """

    def split_batch(batch, ids, offsets):
        counts = -(-np.diff(offsets) // capacity)
        row = segment_ids(counts)
        piece = concat_ranges(0, counts)
        bounds = np.append(offsets[row] + piece * capacity, len(ids))
        checksums = [
            zlib.crc32(part) for part in np.split(ids.astype("<u4"), bounds[1:-1])
        ]
        columns = [
            batch["doc_id"].take(row),
            piece.astype(np.int32),
            piece * capacity,
            np.diff(bounds),
        ]
        pieces = pa.record_batch([*columns, checksums], PIECE_COLUMNS)
        return (
            pieces.append_column("ids", build_list_array(ids, bounds))
            if with_ids
            else pieces
        )

    schema = f"{PIECE_SCHEMA}, ids array<int>" if with_ids else PIECE_SCHEMA
    return map_token_ids(
        spread(select_id_and_text(docs)), tokenizer_path, end_id, split_batch, schema
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 1,
    settings: EvolutionSettings = DEFAULT_EVOLUTION,
) -> DataFrame:
    """Plan sequences of at most ``capacity`` tokens, assigning each piece a sequence and offset.

    Only documents longer than a sequence are split. A null or empty text becomes a piece with the
    single token ``end_id``. Every row is packed, including duplicates and rows with a null id.
    """
    return pack_pieces(
        split_into_pieces(docs, tokenizer_path, capacity, end_id), capacity, settings
    )


def build_sequences(
    docs: DataFrame,
    plan: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 1,
) -> DataFrame:
    """Apply a ``pack_documents`` plan, returning ``sequence_id``, ``ids`` and piece ``offsets``."""
    key = struct(*PIECE_COLUMNS).alias("key")
    pieces = split_into_pieces(
        docs, tokenizer_path, capacity, end_id, with_ids=True
    ).select(key, "ids")
    placed = plan.select(key, "sequence_id", "offset").join(
        pieces.dropDuplicates(["key"]), "key"
    )
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(
        flatten(sorted_pieces.ids).alias("ids"), sorted_pieces.offset.alias("offsets")
    )
