"""Tests for suffix-array deduplication against a brute-force reference."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citytrips.llm.passages import DEFAULT_SHARDING, Fragments, ShardingSettings
from citytrips.llm.queries import bytes_without_repeats, read_table
from citytrips.llm.repeats import maximal_repeats, remove_repeats, repeat_occurrences
from tests.faults import fail_first_task_attempts
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    random_text,
    with_edge_case_rows,
)

TINY_SHARDING = ShardingSettings(block_bytes=8000, index_bytes=500, frequent_anchor=3)


def brute_force(rows, width):
    ranked = [
        (np.inf if i is None else i, i, (text or "").encode()) for i, text in rows
    ]
    first_rank = {}
    for rank, _, data in sorted(ranked, key=lambda row: row[0]):
        for pos in range(len(data) - width + 1):
            first_rank.setdefault(data[pos : pos + width], rank)
    for rank, doc_id, data in ranked:
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - width + 1):
            if first_rank[data[pos : pos + width]] < rank:
                removal_mask[pos : pos + width] = b"1" * width
        retained = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"1+", removal_mask)
        ], retained


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab\x00", min_size=3, max_size=12), st.integers(1, 2), min_size=1
    )
)
def test_maximal_repeats_and_occurrences_match_brute_force(copy_counts):
    texts = list(copy_counts)
    occurrences = defaultdict(list)
    for text_index, text in enumerate(texts):
        for copy_index in range(copy_counts[text]):
            padded = [(text_index, copy_index), *text, (text_index, copy_index)]
            for a in range(len(text)):
                for b in range(a + 3, len(text) + 1):
                    occurrences[text[a:b]].append(
                        (text_index, a, padded[a], padded[b + 1])
                    )
    expected = {
        (text_index, start, len(substring), matches[0][0], len(matches))
        for substring, matches in occurrences.items()
        if all(len({match[side] for match in matches}) > 1 for side in (2, 3))
        for text_index, start, *_ in matches
    }

    text_array = pa.array(texts, pa.binary())
    spans = maximal_repeats(
        Fragments(text_array, np.array([*copy_counts.values()]), np.arange(99)), 3
    )

    assert sorted(map(tuple, np.column_stack(spans).tolist())) == sorted(expected)


@pytest.mark.parametrize(
    "sharding", [DEFAULT_SHARDING, TINY_SHARDING], ids=["default", "hot_anchors"]
)
@pytest.mark.usefixtures("relays")
def test_removal_matches_brute_force_on_edge_cases(spark, sharding):
    passage = random_text(40, 0)
    boundary_text = "0123456789" * 5
    texts = [
        f"{random_text(9, n)} {passage[n:]} {random_text(9, -n)}" for n in range(1, 12)
    ]
    texts += [
        f"<{boundary_text}>",
        f"[{boundary_text}]",
        f"({boundary_text[:49]})",
        boundary_text[:25],
        boundary_text[25:],
    ]
    texts += ["ab" * 90, "ba" * 26]
    rows = with_edge_case_rows([*texts, random_text(12, "twice") * 2, "a" * 50])

    result = remove_repeats(make_documents_df(spark, rows), 50, sharding).collect()

    actual = [
        (i, n, list(map(tuple, spans)), bytes(retained))
        for i, n, spans, retained in result
    ]
    assert to_multiset(actual) == to_multiset(brute_force(rows, 50))


def test_repeat_group_lists_all_occurrences_after_task_retries(spark):
    passage = random_text(30, 1).encode("ascii", "ignore").decode()[:50]
    rows = [
        (5, f"1{passage}2"),
        (3, f"33{passage}4{passage}5"),
        (9, passage),
        (1, random_text(30, 2)),
    ]

    actual = repeat_occurrences(
        fail_first_task_attempts(make_documents_df(spark, rows))
    ).collect()

    assert {row[1:4] for row in actual} == {(50, 4, 3)} and len(
        {row[0] for row in actual}
    ) == 1
    assert sorted(row[4:] for row in actual) == [(3, 2), (3, 53), (5, 1), (9, 0)]


def test_row_duplicated_across_blocks_is_not_deduplicated_against_itself(spark):
    passage = random_text(30, 1)
    rows = [(2, passage)] * 100 + [(1, passage[:60]), (3, f"{passage} more")]

    result = remove_repeats(make_documents_df(spark, rows), 50, TINY_SHARDING).collect()

    actual = [
        (i, n, list(map(tuple, spans)), bytes(retained))
        for i, n, spans, retained in result
    ]
    assert to_multiset(actual) == to_multiset(brute_force(rows, 50))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, smallest_dir):
    rows = (
        read_table(spark, smallest_dir, "documents").select("doc_id", "text").collect()
    )

    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force(rows, 50)
    ]
    assert to_multiset(
        bytes_without_repeats(spark, smallest_dir).collect()
    ) == to_multiset(expected)
