"""Benchmark decontamination by greedy string tiling (Wise, 1993).

A document leaks a benchmark item if matching word spans, in any order, cover enough of the item.
Candidate pairs are found by joining on seeds (hashed word n-grams). Only a Bloom filter of bounded
size is broadcast, so the benchmark can be of any size, and the document scan emits only the seeds
that pass the filter. Each pair is tiled using only its shared seeds, so a page that quotes a whole
benchmark costs no more than one page per item.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from citytrips.llm.arrays import build_list_array
from citytrips.llm.frames import (
    doc_join_key,
    select_id_and_text,
    salted_join,
    stage,
    wrap_with_join_key,
)
from citytrips.llm.texts import (
    Words,
    space_or_punctuation,
    text_slices,
    full_window_starts,
    window_hashes,
)
from citytrips.runtime import broadcast_if_small, spread

BITS_PER_SEED = 1024
MAX_BITMAP_BITS = 1 << 28
HASH_BASE, HASH_MODULUS = 1_000_003, (1 << 61) - 1
TILE_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("item_start", "doc_start", "length")]
)


@dataclass(frozen=True)
class TilingSettings:
    """Thresholds for tile length in words (``min_match``) and item fraction covered (``coverage``).

    To rule out chance matches, a leak must also cover ``min_covered`` words, or all of a shorter
    item.
    """

    min_match: int = 4
    coverage: float = 0.5
    min_covered: int = 8


DEFAULT_TILING = TilingSettings()


def _rolling_hashes(words: list, width: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of each window with no masked (None) word."""
    outgoing_weight = pow(HASH_BASE, width, HASH_MODULUS)
    window_hash = 0
    run_length = 0
    for pos, word in enumerate(words):
        if word is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        window_hash = (
            window_hash * HASH_BASE
            + word
            - (words[pos - width] * outgoing_weight if run_length > width else 0)
        )
        window_hash %= HASH_MODULUS
        if run_length >= width:
            yield pos - width + 1, window_hash


def _find_maximal_matches(
    item: list, text: list, width: int
) -> list[tuple[int, int, int]]:
    """Return (-length, item start, text start) for unmasked matches of at least ``width`` words."""
    starts_by_hash, matches = defaultdict(list), []
    for start, window_hash in _rolling_hashes(item, width):
        starts_by_hash[window_hash].append(start)

    def words_match(i, j):
        return (
            0 <= i < len(item) and 0 <= j < len(text) and item[i] == text[j] is not None
        )

    for j, window_hash in _rolling_hashes(text, width) if starts_by_hash else ():
        for i in starts_by_hash.get(window_hash, ()):
            if not words_match(i - 1, j - 1):
                length = 0
                while words_match(i + length, j + length):
                    length += 1
                matches.append((-length, i, j))
    return matches


def greedy_tiles(item: list, text: list, min_match: int) -> list[tuple[int, int, int]]:
    """Return tiles as (item start, text start, length), ordered by longest, then earliest.

    Words are integers, and None never matches. The search length is halved on each pass.
    """
    item, text, tiles, width = list(item), list(text), [], 2 * max(len(item), min_match)
    while width > min_match:
        width = max(width // 2, min_match)
        heap = sorted(_find_maximal_matches(item, text, width))
        while heap and -heap[0][0] >= width:
            neg_length, i, j = heapq.heappop(heap)
            unmasked = [
                None not in (item[i + offset], text[j + offset])
                for offset in range(-neg_length)
            ]
            if all(unmasked):
                item[i : i + len(unmasked)] = text[j : j + len(unmasked)] = [
                    None
                ] * len(unmasked)
                tiles.append((i, j, len(unmasked)))
                continue
            for is_unmasked, run in groupby(range(len(unmasked)), unmasked.__getitem__):
                if is_unmasked:
                    offsets = list(run)
                    heapq.heappush(
                        heap, (-len(offsets), i + offsets[0], j + offsets[0])
                    )
    return tiles


def _hash_words_and_seeds(texts: pa.Array, width: int) -> tuple[np.ndarray, ...]:
    """Return word hashes, per-text word offsets, seed hashes and each seed's start index."""
    words = Words(pc.utf8_lower(texts), space_or_punctuation)
    hashes, (starts, _) = words.hashes(), full_window_starts(words.offsets, width)
    seeds = window_hashes(hashes, width)[starts]
    return hashes.view(np.int64), words.offsets, seeds.view(np.int64), starts


def _prepare_benchmark_items(
    benchmark: DataFrame, settings: TilingSettings
) -> DataFrame:
    """Stage each ``item_id`` with its content hash, words, seeds and leak threshold in words."""

    def tokenize_batches(batches):
        for chunk in (chunk for batch in batches for chunk in text_slices(batch)):
            words, offsets, seeds, starts = _hash_words_and_seeds(
                chunk["text"], settings.min_match
            )
            seed_offsets = np.searchsorted(starts, offsets)
            list_arrays = build_list_array(words, offsets), build_list_array(
                seeds, seed_offsets
            )
            yield pa.record_batch(
                [chunk["item_id"], *list_arrays], ["item_id", "item_words", "seeds"]
            )

    texts = benchmark.select(col("item_id").cast("long"), col("text").cast("string"))
    items = texts.mapInArrow(
        tokenize_batches, "item_id long, item_words array<long>, seeds array<long>"
    )
    n_words = size("item_words")
    coverage_words = ceil(n_words * lit(settings.coverage).cast("decimal(10,9)"))
    threshold = greatest(coverage_words, least(n_words, lit(settings.min_covered)))
    return stage(
        items.withColumns({"item": xxhash64("item_words"), "needed": threshold}),
        "items",
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of at most 32 MB, setting one bit per 32-bit half of each seed."""
    n_bits = min(
        1 << (BITS_PER_SEED * (seeds.count() + 1)).bit_length(), MAX_BITMAP_BITS
    )
    halves = explode(array("seed", shiftrightunsigned("seed", 32)))
    bit_indices = seeds.select(halves.alias("half")).select(
        (pmod("half", lit(n_bits))).alias("bit")
    )
    by_cell = bit_indices.groupBy(shiftright("bit", 6).alias("cell"))
    cell_masks = by_cell.agg(
        expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits")
    ).toArrow()
    bitmap = np.zeros(n_bits // 64, "<i8")
    bitmap[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _find_candidate_seeds(
    docs: DataFrame, bloom_filter: np.ndarray, width: int
) -> DataFrame:
    """Return seeds that pass the Bloom filter and their positions, for documents that have any."""
    bloom_bc = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def is_bit_set(hashes):
        bit_indices = hashes & (8 * len(bloom_bc.value) - 1)
        return (
            bloom_bc.value[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1
            == 1
        )

    def filter_seeds(batches):
        for chunk in (chunk for batch in batches for chunk in text_slices(batch)):
            _, offsets, seeds, starts = _hash_words_and_seeds(chunk["text"], width)
            hits = np.flatnonzero(is_bit_set(seeds))
            hits = hits[is_bit_set(seeds[hits] >> 32)]
            hit_offsets = np.searchsorted(starts[hits], offsets)
            positions = starts[hits] - np.repeat(offsets[:-1], np.diff(hit_offsets))
            columns = {
                "doc": chunk["doc"],
                "seeds": build_list_array(seeds[hits], hit_offsets),
                "positions": build_list_array(positions, hit_offsets),
            }
            yield pa.record_batch(columns).filter(np.diff(hit_offsets) > 0)

    schema = "doc struct<doc_id: long, digest: long>, seeds array<long>, positions array<long>"
    candidates = (
        spread(select_id_and_text(docs))
        .select(doc_join_key(), "text")
        .mapInArrow(filter_seeds, schema)
    )
    return stage(candidates.dropDuplicates(["doc"]), "excerpts")


def _select_join_seeds(seeds: DataFrame, width: int) -> DataFrame:
    """Select the seeds to use as join keys, with the number of item words they must still cover.

    A common phrase such as "which of the following" would pair every document containing it with
    every item containing it. To limit this fan-out, each item drops its most frequent seeds as long
    as their combined coverage stays below the leak threshold (prefix filtering).
    """
    seed_counts = seeds.groupBy("seed").agg(count_distinct("item").alias("n_items"))
    seeds_with_counts = salted_join(seeds, seed_counts, "seed", "item")
    item_window = Window.partitionBy("item")
    word_positions = sequence("start", col("start") + width - 1)
    words = seeds_with_counts.repartition("item").withColumn(
        "word", explode(word_positions)
    )
    is_first = (
        row_number().over(Window.partitionBy("item", "word").orderBy(desc("n_items")))
        == 1
    )
    words = words.withColumn("adds", is_first.cast("int"))
    words = words.withColumn(
        "reach", F.sum("adds").over(item_window.orderBy(desc("n_items")))
    )
    is_pruned = col("reach") < col("needed")
    n_missing = col("needed") - F.max(when(is_pruned, col("reach")).otherwise(0)).over(
        item_window
    )
    selective_seeds = words.withColumn("missing", n_missing).filter(~is_pruned)
    return selective_seeds.groupBy("seed", "item", "missing").agg(
        count("*").alias("supplies")
    )


def _with_shared_seeds(pairs: DataFrame, candidate_seeds: DataFrame) -> DataFrame:
    """Add the shared seeds' ``positions`` in the document and ``starts`` in the item to each pair."""
    item_seeds = pairs.select("doc", "item", posexplode("seeds").alias("start", "seed"))
    item_seeds = item_seeds.repartition("doc", "seed").groupBy("doc", "seed", "item")
    doc_seeds = candidate_seeds.select("doc", inline(arrays_zip("seeds", "positions")))
    matches = item_seeds.agg(F.min("start").alias("start")).join(
        doc_seeds.toDF("doc", "seed", "position"), ["doc", "seed"]
    )
    match_list = collect_list(struct("position", "start"))
    matches_by_pair = matches.groupBy("doc", "item").agg(
        match_list.position.alias("positions"), match_list.start.alias("starts")
    )
    return pairs.drop("seeds").join(matches_by_pair, ["doc", "item"])


def _tile_pairs(pairs: DataFrame, min_match: int) -> DataFrame:
    """Tile each pair using only the words covered by shared seeds; no tile can occur elsewhere."""

    def tile_pair(item, positions, starts):
        doc_words = {position + min_match: None for position in positions}
        for position, start in zip(positions, starts, strict=True):
            doc_words.update(enumerate(item[start : start + min_match], position))
        doc_positions = sorted(doc_words)
        tiles = greedy_tiles(item, [doc_words[pos] for pos in doc_positions], min_match)
        return [(i, doc_positions[j], length) for i, j, length in tiles]

    def tile_batches(batches):
        for batch in batches:
            columns = (
                batch[name].to_pylist()
                for name in ("item_words", "positions", "starts")
            )
            tiles = pa.array(list(map(tile_pair, *columns)), pa.list_(TILE_TYPE))
            yield batch.select(["doc", "item"]).append_column("tiles", tiles)

    schema = (
        "doc struct<doc_id: long, digest: long>, item long, "
        "tiles array<struct<item_start: int, doc_start: int, length: int>>"
    )
    return pairs.mapInArrow(tile_batches, schema)


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: TilingSettings
) -> DataFrame:
    items = _prepare_benchmark_items(benchmark, settings)
    unique_items = items.drop("item_id").dropDuplicates(["item"])
    item_seeds = unique_items.select(
        "item", "needed", posexplode("seeds").alias("start", "seed")
    )
    bloom_filter = _build_bloom_filter(items.select(explode("seeds").alias("seed")))
    candidate_seeds = _find_candidate_seeds(docs, bloom_filter, settings.min_match)

    doc_seeds = candidate_seeds.select(
        "doc", explode(array_distinct("seeds")).alias("seed")
    )
    matches = salted_join(
        doc_seeds, _select_join_seeds(item_seeds, settings.min_match), "seed", "doc"
    )
    overlap_bounds = matches.groupBy("doc", "item", "missing").agg(
        F.sum("supplies").alias("supplied")
    )
    pairs = overlap_bounds.filter("supplied >= missing").select("doc", "item")
    pairs = stage(
        salted_join(pairs, unique_items.drop("needed"), "item", "doc"), "candidates"
    )
    tiled_pairs = stage(
        _tile_pairs(_with_shared_seeds(pairs, candidate_seeds), settings.min_match),
        "tiles",
    )

    item_sizes = items.select(
        "item", "item_id", "needed", size("item_words").alias("n_words")
    )
    n_covered = aggregate("tiles.length", lit(0), lambda acc, length: acc + length)
    leaks = salted_join(tiled_pairs, item_sizes, "item", "doc").filter(
        n_covered >= col("needed")
    )
    return leaks.select(
        "doc", "item_id", (n_covered / col("n_words")).alias("coverage"), "tiles"
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: TilingSettings = DEFAULT_TILING
) -> DataFrame:
    """Return one row per leak: ``doc_id``, ``item_id``, item ``coverage`` and ``tiles`` (in words).

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores case and punctuation,
    and texts are never truncated. Null texts and texts shorter than ``min_match`` words never match.
    Null IDs are preserved. Documents with the same ID and text are deduplicated, while each
    benchmark row is reported separately.
    """
    return _compute_leaks(docs, benchmark, settings).select(
        "doc.doc_id", "item_id", "coverage", "tiles"
    )


def _top_leak_per_row(
    docs: DataFrame, benchmark: DataFrame, settings: TilingSettings
) -> DataFrame:
    """Left join each input ``row`` to its leaked item with the highest coverage."""
    leaks = _compute_leaks(docs, benchmark, settings)
    top_leaks = leaks.groupBy("doc").agg(
        count("*").alias("n_items"),
        min_by("item_id", struct(-col("coverage"), "item_id")).alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    return wrap_with_join_key(docs).join(
        broadcast_if_small(stage(top_leaks, "leaks")), "doc", "left"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: TilingSettings = DEFAULT_TILING
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the leak count ``n_items`` and the top leak per row.

    The top leak has the highest ``coverage``, with ties broken by the smallest ``item_id``. Clean
    rows have ``coverage`` 0.
    """
    return _top_leak_per_row(docs, benchmark, settings).select(
        "doc.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "item_id",
        coalesce("coverage", lit(0.0)).alias("coverage"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: TilingSettings = DEFAULT_TILING
) -> DataFrame:
    """Drop rows that leak a benchmark item and return the rest unchanged."""
    return (
        _top_leak_per_row(docs, benchmark, settings)
        .filter("n_items IS NULL")
        .select("row.*")
    )
