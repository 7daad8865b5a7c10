"""Co-locate all occurrences of each repeated window on one shard so they can be indexed there.

A window's anchor is its minimizer: the shorter window within it that has the smallest hash. Equal
windows have equal anchors, and adjacent windows usually share one. A text therefore splits into
overlapping fragments, one per run of windows with the same anchor, and each window belongs to
exactly one fragment.

1. Count the anchors. A fragment whose anchor occurs once has no duplicates and is not shuffled.
2. Deduplicate the other fragments within each block and send them to their anchor's shard. To avoid
   skew, a fragment with a hot anchor is sent window by window, spreading it across all shards.
3. Each shard compares the fragments' actual content and returns spans to the blocks.

Hashes only determine routing, so a collision costs time but never changes the result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from citytrips.llm.arrays import (
    GOLDEN_RATIO_64,
    HashGroups,
    batch_ranges,
    match_indices,
    mix64,
    segment_ids,
    concat_ranges,
    run_starts,
)
from citytrips.llm.blocks import BLOCK_BYTES, Blocks, ApproxHashCounter, assign_shards
from citytrips.llm.frames import stage
from citytrips.llm.parcels import MESSAGE_SCHEMA, MessageRouter
from citytrips.llm.texts import (
    BYTE_MASKS,
    Words,
    uint64_windows,
    text_slices,
    flatten_to_bytes,
    window_hashes,
)

MAX_DOC_ID = np.iinfo(np.int64).max
FRAGMENT_SLICE_BYTES = 128 * 1024


@dataclass(frozen=True)
class ShardingSettings:
    """Limits on the work per task. They do not affect which text is removed."""

    block_bytes: int = BLOCK_BYTES
    index_bytes: int = 1024 * 1024
    frequent_anchor: int = 20_000


DEFAULT_SHARDING = ShardingSettings()


class TextUnits(NamedTuple):
    """Texts split into units (bytes or words), with a window hash per unit and per-text offsets.

    ``locate`` converts span bounds from unit offsets to byte offsets.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    locate: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def byte_units(texts: pa.Array, width: int) -> TextUnits:
    """Split texts into bytes and hash each window of ``width`` bytes."""
    data, offsets = flatten_to_bytes(texts)
    limbs = (uint64_windows(data) & BYTE_MASKS[min(width, 8)]) * GOLDEN_RATIO_64
    limbs ^= limbs >> 32
    hashes = limbs * GOLDEN_RATIO_64
    for step in (min(step, width - 8) for step in range(8, width, 8)):
        hashes[:-step] += limbs[step:]
        hashes *= GOLDEN_RATIO_64
    return TextUnits(hashes, offsets, lambda start, end: (start, end))


def word_units(texts: pa.Array, width: int) -> TextUnits:
    """Split texts into words and hash each window of ``width`` words, ignoring whitespace."""
    words = Words(texts)
    hashes = window_hashes(words.hashes(), width)
    return TextUnits(
        hashes,
        words.offsets,
        lambda start, end: (words.starts[start], words.ends[end - 1]),
    )


class FragmentBounds(NamedTuple):
    """Each fragment's text index, first unit, anchor key and byte range in the concatenated texts.

    In a ``periodic`` fragment the anchor recurs, so it may contain the same window twice.
    """

    row: np.ndarray
    start: np.ndarray
    key: np.ndarray
    periodic: np.ndarray
    first_byte: np.ndarray
    last_byte: np.ndarray

    def select(self, mask: np.ndarray) -> FragmentBounds:
        """Return the fragments selected by ``mask``."""
        return FragmentBounds(*(column[mask] for column in self))

    def spell(self, texts: pa.Array) -> pa.BinaryArray:
        """Extract each fragment's bytes from ``texts``."""
        data = flatten_to_bytes(texts)[0].tobytes()
        bounds = zip(self.first_byte.tolist(), self.last_byte.tolist(), strict=True)
        return pa.array([data[start:end] for start, end in bounds], pa.binary())


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _fragment_units(units: TextUnits, window: int, anchor: int) -> FragmentBounds:
    n_candidates = window - anchor + 1
    anchors = _sliding_min(units.hashes, n_candidates)
    ends = np.maximum(units.offsets[1:] - window + 1, units.offsets[:-1])
    bounds = np.zeros(len(units.hashes) + 1, bool)
    bounds[1 : len(anchors)] = anchors[1:] != anchors[:-1]
    bounds[units.offsets] = bounds[ends] = True
    bounds = np.flatnonzero(bounds)
    rows = segment_ids(np.diff(np.searchsorted(bounds, units.offsets)))
    # In periodic text an anchor's run can be arbitrarily long, so split long runs further.
    n_fragments = -(-np.diff(bounds) // n_candidates) * (bounds[:-1] < ends[rows])
    run = segment_ids(n_fragments)
    first = bounds[run] + concat_ranges(0, n_fragments) * n_candidates
    last = np.minimum(first + n_candidates, bounds[run + 1]) - 1
    row = rows[run]
    anchor_hits = np.flatnonzero(units.hashes[n_candidates - 1 :] == anchors)
    periodic = np.searchsorted(anchor_hits, first, "right") < np.searchsorted(
        anchor_hits, last, "right"
    )
    byte_bounds = units.locate(first, last + window)
    return FragmentBounds(
        row, first - units.offsets[row], mix64(anchors[first]), periodic, *byte_bounds
    )


def split_into_fragments(
    texts: pa.Array, units_fn: Callable, window: int, anchor: int
) -> FragmentBounds:
    """Split all texts into fragments and return their bounds in order."""
    slice_bounds = [_fragment_units(units_fn(texts[:0], anchor), window, anchor)]
    row_offset = 0
    byte_offset = 0
    for chunk in text_slices(pa.table({"text": texts}), FRAGMENT_SLICE_BYTES):
        row, *other_fields, start, end = _fragment_units(
            units_fn(chunk["text"], anchor), window, anchor
        )
        slice_bounds.append(
            (row + row_offset, *other_fields, start + byte_offset, end + byte_offset)
        )
        row_offset += len(chunk)
        byte_offset += len(flatten_to_bytes(chunk["text"])[0])
    return FragmentBounds(*map(np.concatenate, zip(*slice_bounds, strict=True)))


class Fragments(NamedTuple):
    """Distinct fragments, each with its occurrence count and smallest containing document id."""

    texts: pa.BinaryArray
    copies: np.ndarray
    first_id: np.ndarray


def _deduplicate_fragments(
    fragments: Fragments, keys: np.ndarray
) -> tuple[Fragments, np.ndarray, np.ndarray]:
    """Return the distinct fragments ordered by key, their keys, and the inverse index."""
    encoded = fragments.texts.dictionary_encode()
    inverse = encoded.indices.to_numpy()
    size = len(encoded.dictionary)
    distinct_keys = np.empty(size, np.uint64)
    distinct_keys[inverse] = keys
    order = HashGroups(distinct_keys).order
    rank = np.empty(size, np.int64)
    rank[order] = np.arange(size)
    inverse = rank[inverse]
    copies = np.zeros(size, np.int64)
    first_id = np.full(size, MAX_DOC_ID)
    np.add.at(copies, inverse, fragments.copies)
    np.minimum.at(first_id, inverse, fragments.first_id)
    return (
        Fragments(encoded.dictionary.take(order), copies, first_id),
        distinct_keys[order],
        inverse,
    )


class Spans(NamedTuple):
    """Ranges of units, each with a text index and a row of integer metadata in ``facts``."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    facts: np.ndarray

    def moved(
        self, source: np.ndarray, target: np.ndarray, offsets: np.ndarray
    ) -> Spans:
        """Remap spans to the ``target`` texts, which contain ``source`` at ``offsets``."""
        order = np.argsort(self.text, kind="stable")
        source_idx, span_idx = match_indices(
            source, self.text[order], source.max(initial=0) + 1
        )
        span_idx = order[span_idx]
        start = self.start[span_idx] + offsets[source_idx]
        return Spans(
            target[source_idx], start, self.length[span_idx], self.facts[span_idx]
        )


@dataclass(frozen=True)
class PassageSearch:
    """A distributed search for repeated passages of ``window`` units.

    ``examine`` receives fragments that cover every occurrence of each of their windows, and
    returns spans within them, each with ``n_facts`` metadata values.
    """

    units: Callable[[pa.Array, int], TextUnits]
    window: int
    anchor: int
    examine: Callable[[Fragments], Spans]
    n_facts: int
    sharding: ShardingSettings = DEFAULT_SHARDING

    def _cut(self, texts: pa.Array, anchor: int) -> FragmentBounds:
        return split_into_fragments(texts, self.units, self.window, anchor)

    def _outgoing(
        self, table: pa.Table, count_fn: Callable
    ) -> tuple[Fragments, np.ndarray, Callable]:
        """Return a block's outgoing fragments, their shard keys, and a span-to-row mapper."""
        bounds = self._cut(table["text"], self.anchor)
        counts = count_fn(bounds.key)
        is_candidate = (counts > 1) | bounds.periodic
        bounds, counts = bounds.select(is_candidate), counts[is_candidate]
        ids = table["doc_id"].fill_null(MAX_DOC_ID).to_numpy()[bounds.row]
        distinct, keys, inverse = _deduplicate_fragments(
            Fragments(bounds.spell(table["text"]), 1, ids), bounds.key
        )

        frequent = np.unique(inverse[counts > self.sharding.frequent_anchor])
        rare = np.setdiff1d(np.arange(len(keys)), frequent, assume_unique=True)
        skewed_texts = distinct.texts.take(frequent)
        windows = self._cut(skewed_texts, self.window)
        parent = np.concatenate([rare, frequent[windows.row]])
        offsets = np.concatenate([np.zeros_like(rare), windows.start])
        texts = pa.concat_arrays(
            [distinct.texts.take(rare), windows.spell(skewed_texts)]
        )
        pieces = Fragments(texts, distinct.copies[parent], distinct.first_id[parent])
        outgoing, keys, piece_inverse = _deduplicate_fragments(
            pieces, np.concatenate([keys[rare], windows.key])
        )

        def map_to_rows(spans):
            return spans.moved(piece_inverse, parent, offsets).moved(
                inverse, bounds.row, bounds.start
            )

        return outgoing, keys, map_to_rows

    def _answer(self, received: Fragments, labels: np.ndarray) -> Spans:
        """Run ``examine`` on a shard's fragments in batches, keeping each label in one batch."""
        labels = labels.astype(np.uint64) << 48
        fragments, labels, inverse = _deduplicate_fragments(received, labels)
        bounds = np.append(run_starts(labels), len(labels))
        batch_spans = []
        for start, end in batch_ranges(
            flatten_to_bytes(fragments.texts)[1][bounds], self.sharding.index_bytes
        ):
            spans = self.examine(
                Fragments(
                    *(column[bounds[start] : bounds[end]] for column in fragments)
                )
            )
            batch_spans.append(spans._replace(text=spans.text + bounds[start]))
        spans = Spans(*map(np.concatenate, zip(*batch_spans, strict=True)))
        return spans.moved(inverse, np.arange(len(inverse)), np.zeros_like(inverse))

    def run(self, docs: DataFrame, finalize: Callable, schema: str) -> DataFrame:
        """Run the search and call ``finalize(table, spans)`` on each block of ids and texts."""
        blocks = Blocks.of_documents(docs, self.sharding.block_bytes)
        counter = ApproxHashCounter(blocks)
        n_shards = blocks.count
        request_router = MessageRouter("QHSqq", n_shards)
        reply_router = MessageRouter("QII" + "q" * self.n_facts, n_shards)
        sort_keys = [("doc_id", "ascending"), ("text", "ascending")]

        def send_fragments(block, table, count_messages):
            table = table.sort_by(sort_keys)
            outgoing, keys, _ = self._outgoing(
                table, lambda keys: counter.counts(keys, count_messages)
            )
            columns = [np.arange(len(keys)), keys & 0xFFFF, *outgoing]
            return request_router.pack(block, assign_shards(keys, n_shards), columns)

        def search_shard(shard, messages):
            fragment_ids, labels, *received, senders = request_router.unpack(
                messages.sort_by("sender")
            )
            spans = self._answer(Fragments(*received), labels)
            columns = [
                fragment_ids[spans.text],
                spans.start,
                spans.length,
                *spans.facts.T,
            ]
            return reply_router.pack(shard, senders[spans.text], columns)

        def receive_spans(_, table, messages):
            table = table.sort_by(sort_keys)
            is_count = messages["is_count"].to_numpy()
            count_messages = messages.filter(is_count)
            replies = messages.filter(~is_count)
            *_, map_to_rows = self._outgoing(
                table, lambda keys: counter.counts(keys, count_messages)
            )
            span_columns = np.array(reply_router.unpack(replies)[:-1], np.int64)
            return finalize(
                table, map_to_rows(Spans(*span_columns[:3], span_columns[3:].T))
            )

        counts = counter.take(
            blocks, lambda table: self._cut(table["text"], self.anchor).key
        )
        counts = stage(counts, "anchor-counts")
        fragments = request_router.carry(
            blocks.meet(counts, send_fragments, MESSAGE_SCHEMA)
        )
        replies = reply_router.carry(
            Blocks(fragments, n_shards).map(search_shard, MESSAGE_SCHEMA)
        )
        tagged_messages = counts.withColumn("is_count", lit(True))
        tagged_messages = tagged_messages.union(
            replies.withColumn("is_count", lit(False))
        )
        return blocks.meet(tagged_messages, receive_spans, schema)
