"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from citytrips.llm.arrays import HashGroups, lengths_to_offsets
from citytrips.llm.partenum import (
    SIGNATURES_PER_PART,
    drop_near_duplicates,
    select_rarest_signatures,
    compute_signatures,
    similarity_components,
    similarity_join,
)
from citytrips.llm.queries import near_duplicate_groups, read_table
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    lowercase_words,
    random_text,
    sliding_windows,
    with_edge_case_rows,
)


def brute_force(rows, width, percent):
    tokenized = [(doc_id, lowercase_words(text)) for doc_id, text in rows]
    shingle_sets = [
        (i, set(sliding_windows(words, min(width, len(words)) or 1)))
        for i, words in tokenized
    ]
    labels = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (a, left), (b, right) in combinations(
        [s for s in shingle_sets if s[0] is not None and s[1]], 2
    ):
        if labels[a] != labels[b] and 100 * len(left & right) >= percent * len(
            left | right
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles), labels[doc_id]) for doc_id, shingles in shingle_sets
    ]


def make_near_duplicate_chains(seed, size, count):
    """Generate long, uneven near-duplicate chains by editing a few words of earlier texts."""
    rng = random.Random(seed)
    texts = [random_text(size, seed).split()]
    for i in range(count):
        words = list(rng.choice(texts[-6:]))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = [f"new{i}"] * rng.randint(0, 1)
        texts.append(words or ["none"])
    return rng.sample([" ".join(words) for words in texts], len(texts))


@pytest.mark.parametrize(
    "threshold", [Fraction(tenths, 10) for tenths in (5, 8, 9, 10)]
)
def test_sets_at_threshold_share_a_signature(threshold):
    rng = np.random.default_rng(1)
    for union_size in range(1, 400):
        shingles = rng.integers(0, 2**64, union_size, np.uint64)
        overlap = -(-union_size * threshold // 1)
        n_left_only = rng.choice([0, rng.integers(union_size - overlap + 1)])
        sets = [shingles[: n_left_only + overlap], shingles[n_left_only:]]
        all_signatures = compute_signatures(
            np.concatenate(sets), lengths_to_offsets(list(map(len, sets))), threshold
        )
        groups = HashGroups(all_signatures.signatures.ravel())
        counts = groups.spread(groups.sizes + rng.integers(0, 3, len(groups.keys)))

        signatures, offsets, _ = select_rarest_signatures(
            all_signatures, counts.reshape(-1, SIGNATURES_PER_PART)
        )

        assert set(signatures[: offsets[1]]) & set(signatures[offsets[1] :])


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
@pytest.mark.usefixtures("relays")
def test_components_match_brute_force_on_edge_cases(spark, width, percent):
    texts = [
        text
        for size in (8, 60, 110)
        for text in make_near_duplicate_chains(size, size, 70)
    ]
    boundary_words = random_text(9 + width, "edge").split()
    texts += [
        " ".join(boundary_words[: len(boundary_words) - n_dropped])
        for n_dropped in (0, 1, 2, 4)
    ]
    texts += [
        "Two words",
        "two\nWORDS",
        "words two",
        "Été",
        "été",
        *make_near_duplicate_chains(1, 9000, 1),
    ]
    rows = with_edge_case_rows(texts)

    result_df = similarity_components(
        make_documents_df(spark, rows), width, percent / 100, block_bytes=20_000
    )

    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force(rows, width, percent)
    )


@pytest.mark.parametrize(
    "block_bytes", [4000, 1_000_000], ids=["many_tiles", "one_tile"]
)
def test_link_counts_match_brute_force_on_edge_cases(spark, block_bytes):
    rows = with_edge_case_rows(
        [
            text
            for size in (8, 90)
            for text in make_near_duplicate_chains(size, size, 60)
        ]
    )
    tokenized = [
        lowercase_words(None if doc_id is None else text) for doc_id, text in rows
    ]
    shingle_sets = [
        set(sliding_windows(words, min(3, len(words)) or 1)) for words in tokenized
    ]
    link_counts = [
        sum(5 * len(a & b) >= 4 * len(a | b) for b in shingle_sets) - 1 if a else 0
        for a in shingle_sets
    ]

    actual = similarity_join(
        make_documents_df(spark, rows), 3, 0.8, block_bytes
    ).collect()

    expected = zip(brute_force(rows, 3, 80), link_counts, strict=True)
    assert to_multiset(actual) == to_multiset((*row, count) for row, count in expected)


def test_row_duplicated_across_blocks_keeps_its_links(spark):
    text = random_text(60, 1)
    rows = [(5, text)] * 100 + [
        (2, f"{text} more"),
        (1, random_text(60, 2)),
        (None, None),
    ]

    result_df = similarity_components(make_documents_df(spark, rows), block_bytes=4000)

    assert to_multiset(result_df.collect()) == to_multiset(brute_force(rows, 5, 80))


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = random_text(200, 1)
    other_text = random_text(200, 2)
    rows = [
        (4, text),
        *[(2, f"{text} more")] * 2,
        (7, other_text),
        (None, other_text),
        (8, None),
    ]

    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))

    assert to_multiset(deduplicated_df.collect()) == to_multiset(
        make_documents_df(spark, rows[2:]).collect()
    )


def test_empty_input_returns_no_rows_and_invalid_threshold_raises(spark):
    assert similarity_components(make_documents_df(spark, [])).collect() == []
    assert similarity_join(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        similarity_components(make_documents_df(spark, []), threshold=0)


def test_job_matches_brute_force(spark, smallest_dir):
    rows = (
        read_table(spark, smallest_dir, "documents").select("doc_id", "text").collect()
    )

    actual = near_duplicate_groups(spark, smallest_dir).collect()

    assert to_multiset(actual) == to_multiset(brute_force(rows, 3, 90))
