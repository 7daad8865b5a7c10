"""Word-level substring deduplication using matching statistics over sharded FM-indexes.

Each shard (see ``passages``) indexes its fragments and then queries the index with those same
fragments. A word span is a duplicate if it has at least one match other than itself.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from citytrips.llm.arrays import (
    build_list_array,
    merge_spans,
    lengths_to_offsets,
    segment_ids,
)
from citytrips.llm.fm_index import END, FMIndex
from citytrips.llm.passages import (
    DEFAULT_SHARDING,
    Fragments,
    PassageSearch,
    ShardingSettings,
    Spans,
    word_units,
)

POSITION_BITS = 32


def _merge_spans_per_text(
    text_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Spans:
    """Merge the spans of each text into sorted, maximal contiguous spans."""
    packed_starts = (text_ids << POSITION_BITS) + starts
    merged_starts, merged_ends = merge_spans(packed_starts, packed_starts + lengths)
    text_ids, starts = np.divmod(merged_starts, 1 << POSITION_BITS)
    return Spans(
        text_ids,
        starts,
        merged_ends - merged_starts,
        np.zeros((len(text_ids), 0), np.int64),
    )


def _find_repeated_spans(fragments: Fragments, min_words: int) -> Spans:
    words = pc.ascii_split_whitespace(fragments.texts.view(pa.string()))
    word_counts = words.value_lengths().to_numpy()
    symbols = words.flatten().dictionary_encode().indices.to_numpy() + 1
    offsets = lengths_to_offsets(word_counts)
    index = FMIndex(np.insert(symbols, offsets[1:], END))
    # Duplicate fragments are indexed only once, so for them a self-match counts as a repeat.
    match_lengths = index.matching_statistics(
        symbols, offsets, np.where(fragments.copies > 1, 1, 2)
    )
    match_starts = np.flatnonzero(match_lengths >= min_words)
    text_ids = segment_ids(word_counts)[match_starts]
    return _merge_spans_per_text(
        text_ids, match_starts - offsets[text_ids], match_lengths[match_starts]
    )


def _remove_word_spans(rows: pa.Table, spans: Spans) -> pa.Table:
    text_ids, starts, lengths, _ = _merge_spans_per_text(
        spans.text, spans.start, spans.length
    )
    ends = starts + lengths
    span_offsets = np.searchsorted(text_ids, np.arange(len(rows) + 1))
    word_counts, deduped_texts = [], []
    texts = rows["text"].cast(pa.binary()).to_pylist()
    for text, (lo, hi) in zip(texts, pairwise(span_offsets), strict=True):
        words = text.split()
        word_counts.append(len(words))
        for i in reversed(range(lo, hi)):
            del words[starts[i] : ends[i]]
        deduped_texts.append(b" ".join(words))
    removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_words": word_counts,
            "removed": build_list_array(removed_spans, span_offsets),
            "kept": pa.array(deduped_texts, pa.binary()),
        }
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, sharding: ShardingSettings = DEFAULT_SHARDING
) -> DataFrame:
    """Remove every occurrence of any repeated span of at least ``min_words`` words.

    Returns ``doc_id``, ``n_words``, the merged ``removed`` word spans and the ``kept`` words joined
    by single spaces per row. Matches are computed on the original input and never cross document
    boundaries; documents may be of any length. Ids are not used for matching, so they may be null
    or non-unique, and duplicate rows count as repeated text.
    """
    anchor_length = max(min_words // 4, 1)
    search = PassageSearch(
        word_units,
        min_words,
        anchor_length,
        lambda fragments: _find_repeated_spans(fragments, min_words),
        0,
        sharding,
    )
    schema = "doc_id long, n_words long, removed array<struct<start: long, end: long>>, kept binary"
    return search.run(docs, _remove_word_spans, schema).withColumn(
        "kept", col("kept").cast("string")
    )
