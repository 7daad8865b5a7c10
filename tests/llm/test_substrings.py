"""Tests for the FM-index and substring deduplication against a brute-force reference."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citytrips.llm.arrays import lengths_to_offsets
from citytrips.llm.fm_index import END, FMIndex, WaveletTree
from citytrips.llm.passages import DEFAULT_SHARDING, ShardingSettings
from citytrips.llm.queries import read_table, words_without_repeats
from citytrips.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    random_text,
    sliding_windows,
    with_edge_case_rows,
    split_words,
)

TINY_SHARDING = ShardingSettings(block_bytes=8000, index_bytes=2000, frequent_anchor=3)


def texts_strategy(alphabet_size):
    return st.lists(
        st.lists(st.integers(1, alphabet_size), min_size=1, max_size=40), min_size=1
    )


def brute_force(rows, width):
    counts = Counter(
        window
        for _, text in rows
        for window in sliding_windows(split_words(text), width)
    )
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            pos
            for pos, window in enumerate(sliding_windows(words, width))
            if counts[window] > 1
        ]
        removed = {pos + offset for pos in starts for offset in range(width)}
        retained = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), sorted(removed), retained


def test_wavelet_tree_computes_exact_ranks_and_compresses_symbols():
    symbols = np.minimum(np.random.default_rng(1).zipf(1.4, 5000), 4095)
    positions = np.arange(len(symbols))

    tree = WaveletTree(symbols)

    ranks = tree.descend(symbols, positions) - tree.descend(symbols, 0 * positions)
    assert ranks.tolist() == [
        np.count_nonzero(symbols[:pos] == symbols[pos]) for pos in positions
    ]
    assert sum(level.size for level in tree.levels) < 7 * len(symbols)


@settings(deadline=None, database=None)
@given(texts_strategy(3), texts_strategy(5), st.integers(1, 3))
def test_matching_statistics_match_brute_force(
    indexed_texts, other_texts, min_occurrences
):
    ngram_counts = Counter(
        ngram
        for text in indexed_texts
        for n in range(1, 41)
        for ngram in sliding_windows(text, n)
    )
    queries = indexed_texts + other_texts
    index = FMIndex(
        np.array([symbol for text in indexed_texts for symbol in (*text, END)])
    )

    offsets = lengths_to_offsets(list(map(len, queries)))
    occurrences = np.full(len(queries), min_occurrences)
    actual = index.matching_statistics(np.concatenate(queries), offsets, occurrences)

    assert actual.tolist() == [
        sum(
            ngram_counts[tuple(text[start : end + 1])] >= min_occurrences
            for end in range(start, len(text))
        )
        for text in queries
        for start in range(len(text))
    ]


@pytest.mark.parametrize(
    "sharding", [DEFAULT_SHARDING, TINY_SHARDING], ids=["default", "hot_anchors"]
)
@pytest.mark.usefixtures("relays")
def test_removal_matches_brute_force_on_edge_cases(spark, sharding):
    passage = random_text(80, 0).split()
    boundary_text = random_text(35, "exact")
    short_text = random_text(34, "short")
    texts = [
        f"{random_text(9, n)} {' '.join(passage[n:])} {random_text(9, -n)}"
        for n in range(1, 12)
    ]
    texts += [
        f"A {boundary_text} B",
        boundary_text.replace(" ", " \n\t"),
        boundary_text.upper(),
    ]
    texts += [
        f"C {short_text}",
        f"{short_text} D",
        f"{random_text(40, 'own')} E {random_text(40, 'own')}",
    ]
    texts += ["la " * 36, "lo " * 35, "tick tock " * 900]
    rows = with_edge_case_rows([*texts, random_text(20_000, "long")])

    result = remove_repeated_passages(
        make_documents_df(spark, rows), 35, sharding
    ).collect()

    actual = [
        (i, n, [pos for span in spans for pos in range(*span)], retained)
        for i, n, spans, retained in result
    ]
    assert to_multiset(actual) == to_multiset(brute_force(rows, 35))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()

    expected = [
        (doc_id, size, len(removed), hashlib.sha256(retained.encode()).hexdigest())
        for doc_id, size, removed, retained in brute_force(rows, 35)
    ]
    assert to_multiset(
        words_without_repeats(spark, sample_dir).collect()
    ) == to_multiset(expected)
