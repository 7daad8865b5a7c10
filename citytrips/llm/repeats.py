"""Byte-level deduplication using maximal repeats from an enhanced suffix array.

Each shard (see ``passages``) sorts the suffixes of its fragments. A single stack-based scan of the
longest common prefix (LCP) array traverses the LCP interval tree bottom-up (Abouelhoda, Kurtz and
Ohlebusch, 2004). Each interval represents a right-maximal repeat: a string that cannot be extended
to the right without losing an occurrence. If its suffixes are preceded by different bytes, it is
also left-maximal. The interval then lists all occurrences of a maximal repeat, whether or not they
are adjacent in the suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from citytrips.llm.arrays import (
    build_list_array,
    merge_spans,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
)
from citytrips.llm.passages import (
    DEFAULT_SHARDING,
    MAX_DOC_ID,
    Fragments,
    PassageSearch,
    ShardingSettings,
    Spans,
    byte_units,
)
from citytrips.llm.texts import hash_spans, flatten_to_bytes

PADDING = 0xFF


class SuffixArray(NamedTuple):
    """Sorted suffixes: text index, start offset, LCP with the previous suffix and preceding byte.

    A suffix at the start of a text has a unique sentinel in place of the preceding byte.
    """

    text: np.ndarray
    start: np.ndarray
    shared: np.ndarray
    before: np.ndarray


def enhanced_suffix_array(texts: pa.Array, min_length: int) -> SuffixArray:
    """Build a suffix array over many short texts, omitting suffixes under ``min_length`` bytes."""
    data, offsets = flatten_to_bytes(texts)
    lengths = np.diff(offsets)
    suffix_counts = lengths - min_length + 1
    width = lengths.max() + 1
    # The padding byte never occurs in valid UTF-8, so it acts as a terminator for every suffix.
    padded = np.full((len(lengths), 2 * width - min_length), PADDING, np.uint8)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = data
    text_ids = segment_ids(suffix_counts)
    starts = concat_ranges(0, suffix_counts)
    suffixes = sliding_window_view(padded, width, axis=1)[text_ids, starts]
    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    text_ids = text_ids[order]
    starts = starts[order]
    suffixes = suffixes.take(order, axis=0)
    mismatches = suffixes[1:] != suffixes[:-1]
    suffix_lengths = lengths[text_ids] - starts
    mismatches[:, -1] = True
    lcp = np.minimum(
        mismatches.argmax(axis=1), np.minimum(suffix_lengths[1:], suffix_lengths[:-1])
    )
    prev_bytes = np.where(
        starts > 0, padded[text_ids, starts - 1], PADDING + 1 + text_ids
    )
    return SuffixArray(text_ids, starts, np.append(0, lcp), prev_bytes)


def lcp_intervals(lcp: list[int]) -> Iterator[tuple[int, int, int]]:
    """Yield (start row, exclusive end row, prefix length) for each LCP interval in post-order."""
    stack = [(0, 0)]
    for row, length in enumerate([*lcp[1:], 0], start=1):
        start = row - 1
        while stack[-1][1] > length:
            start, depth = stack.pop()
            yield start, row, depth
        if stack[-1][1] < length:
            stack.append((start, length))


def maximal_repeats(fragments: Fragments, min_length: int) -> Spans:
    """Find all occurrences of maximal repeats.

    ``facts`` holds each repeat's smallest document id and its occurrence count.
    """
    suffix_array = enhanced_suffix_array(fragments.texts, min_length)
    lcp = np.where(suffix_array.shared >= min_length, suffix_array.shared, 0)
    prev_byte_differs = (lcp > 0) & (
        suffix_array.before != np.roll(suffix_array.before, 1)
    )
    # Skip subtrees whose suffixes all have the same preceding byte: they have no maximal repeats.
    subtree_ids = np.cumsum(lcp == 0)
    candidates = np.flatnonzero(
        np.bincount(subtree_ids, prev_byte_differs)[subtree_ids]
    )
    intervals = list(lcp_intervals(lcp[candidates].tolist()))
    starts, ends, depths = np.array(intervals, np.int64).reshape(-1, 3).T
    starts, sizes, cum_changes = (
        candidates[starts],
        ends - starts,
        np.cumsum(prev_byte_differs),
    )
    is_left_maximal = cum_changes[starts + sizes - 1] > cum_changes[starts]

    # Duplicate fragments share a single leaf, which also counts as a repeat.
    lengths = np.diff(flatten_to_bytes(fragments.texts)[1])[suffix_array.text]
    is_leaf = np.maximum(lcp, np.roll(lcp, -1)) < lengths
    leaves = np.flatnonzero(
        (suffix_array.start == 0) & (fragments.copies[suffix_array.text] > 1) & is_leaf
    )
    sizes = np.concatenate([sizes[is_left_maximal], np.ones_like(leaves)])
    depths = np.concatenate([depths[is_left_maximal], lengths[leaves]])
    rows = concat_ranges(np.concatenate([starts[is_left_maximal], leaves]), sizes)

    text_ids = suffix_array.text[rows]
    group_starts = lengths_to_offsets(sizes)[:-1]
    first_ids = np.minimum.reduceat(fragments.first_id[text_ids], group_starts)
    metadata = np.column_stack(
        [first_ids, np.add.reduceat(fragments.copies[text_ids], group_starts)]
    )
    return Spans(
        text_ids,
        suffix_array.start[rows],
        np.repeat(depths, sizes),
        np.repeat(metadata, sizes, axis=0),
    )


def _first_occurrence_spans(fragments: Fragments, min_length: int) -> Spans:
    """Flatten nested repeats into spans of consecutive windows first seen in the same document."""
    repeats = maximal_repeats(fragments, min_length)
    windows_per_text = np.diff(flatten_to_bytes(fragments.texts)[1]) - min_length + 1
    offsets = lengths_to_offsets(windows_per_text)
    windows_per_repeat = repeats.length - min_length + 1
    first_ids = np.full(offsets[-1], MAX_DOC_ID)
    text_ids = segment_ids(windows_per_text)
    window_indices = concat_ranges(
        offsets[repeats.text] + repeats.start, windows_per_repeat
    )
    np.minimum.at(
        first_ids, window_indices, np.repeat(repeats.facts[:, 0], windows_per_repeat)
    )
    starts = run_starts(text_ids, first_ids)
    is_repeated = first_ids[starts] < MAX_DOC_ID
    lengths = np.diff(starts, append=len(text_ids))[is_repeated] + min_length - 1
    starts = starts[is_repeated]
    return Spans(
        text_ids[starts],
        starts - offsets[text_ids[starts]],
        lengths,
        first_ids[starts, None],
    )


def _build_passage_search(
    find_spans, n_metadata_cols: int, min_bytes: int, sharding: ShardingSettings
) -> PassageSearch:
    anchor_length = max(min_bytes // 2 - 1, 1)
    return PassageSearch(
        byte_units, min_bytes, anchor_length, find_spans, n_metadata_cols, sharding
    )


def _remove_byte_spans(rows: pa.Table, spans: Spans) -> pa.Table:
    data, offsets = flatten_to_bytes(rows["text"])
    is_duplicate = (
        spans.facts[:, 0] < rows["doc_id"].fill_null(MAX_DOC_ID).to_numpy()[spans.text]
    )
    # Leave a one-byte gap after each text so that spans from adjacent texts are not merged.
    padded_offsets = offsets + np.arange(len(offsets))
    starts = (padded_offsets[spans.text] + spans.start)[is_duplicate]
    starts, ends = merge_spans(starts, starts + spans.length[is_duplicate])
    span_offsets = np.searchsorted(starts, padded_offsets)
    starts, ends = (
        positions - np.repeat(padded_offsets[:-1], np.diff(span_offsets))
        for positions in (starts, ends)
    )
    deduped_texts = []
    for text, (lo, hi) in zip(
        np.split(data, offsets[1:-1]), pairwise(span_offsets), strict=True
    ):
        retained_ranges = zip(
            [0, *ends[lo:hi]], [*starts[lo:hi], len(text)], strict=True
        )
        deduped_texts.append(
            b"".join(text[start:end] for start, end in retained_ranges)
        )
    removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": build_list_array(removed_spans, span_offsets),
            "kept": pa.array(deduped_texts, pa.binary()),
        }
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, sharding: ShardingSettings = DEFAULT_SHARDING
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the merged ``removed`` spans and the ``kept`` bytes per row.
    Span boundaries may split a multi-byte character. Matches are computed on the original input
    and never cross document boundaries; documents may be of any length. Rows with the same id are
    not deduplicated against each other, and null ids sort last.
    """
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    search = _build_passage_search(
        lambda fragments: _first_occurrence_spans(fragments, min_bytes),
        1,
        min_bytes,
        sharding,
    )
    return search.run(docs, _remove_byte_spans, schema)


def repeat_occurrences(
    docs: DataFrame, min_bytes: int = 50, sharding: ShardingSettings = DEFAULT_SHARDING
) -> DataFrame:
    """Return one row per occurrence of each repeat, including repeats within a single document.

    Columns: ``repeat_id`` (a hash of the bytes), ``n_bytes``, ``n_occurrences``, ``first_doc_id``,
    ``doc_id`` and ``start``. Repeats are maximal only within the context around one anchor, so a
    long repeat is reported as a chain of overlapping groups. This keeps the output size linear in
    the input size.
    """

    def find_hashed_repeats(fragments):
        repeats, (data, offsets) = maximal_repeats(
            fragments, min_bytes
        ), flatten_to_bytes(fragments.texts)
        repeat_ids = hash_spans(
            data, offsets[repeats.text] + repeats.start, repeats.length
        )
        return repeats._replace(
            facts=np.column_stack([repeats.facts, repeat_ids.view(np.int64)])
        )

    def build_occurrence_table(rows, spans):
        first_ids, counts, repeat_ids = spans.facts.T
        return pa.table(
            {
                "repeat_id": repeat_ids,
                "n_bytes": spans.length,
                "n_occurrences": counts,
                "first_doc_id": pa.array(first_ids, mask=first_ids == MAX_DOC_ID),
                "doc_id": rows["doc_id"].take(spans.text),
                "start": spans.start,
            }
        )

    schema = (
        "repeat_id long, n_bytes long, n_occurrences long, first_doc_id long, "
        "doc_id long, start long"
    )
    return _build_passage_search(find_hashed_repeats, 3, min_bytes, sharding).run(
        docs, build_occurrence_table, schema
    )
