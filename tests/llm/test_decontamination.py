"""Tests for greedy string tiling (against brute force) and detection of injected leaks."""

import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citytrips.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    greedy_tiles,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    random_text,
)

ITEMS_SCHEMA = "item_id long, text string"
WORDS = st.lists(st.integers(-1, 1), max_size=25)


def reference_greedy_tiling(item, text, min_match):
    """Compute tiles by brute force, repeatedly selecting the longest unmarked match."""
    item, text, tiles = list(item), list(text), []

    def match_length(i, t):
        pairs = zip([*item[i:], None], [*text[t:], None], strict=False)
        return next(n for n, (a, b) in enumerate(pairs) if a is None or a != b)

    while True:
        starts = [
            (i, t) for i, a in enumerate(item) for t, b in enumerate(text) if a == b
        ]
        matches = [(-match_length(i, t), i, t) for i, t in starts]
        neg_length, i, t = min(matches, default=(0, 0, 0))
        if -neg_length < min_match:
            return tiles
        item[i : i - neg_length] = text[t : t - neg_length] = [None] * -neg_length
        tiles.append((i, t, -neg_length))


@settings(deadline=None, database=None)
@given(WORDS, WORDS, st.integers(1, 4))
def test_rolling_hash_tiling_matches_reference(item, text, min_match):
    assert greedy_tiles(item, text, min_match) == reference_greedy_tiling(
        item, text, min_match
    )


def test_find_leaks_matches_all_pairs_reference(spark):
    rng = random.Random(1)
    prefix = "which of the following statements is true"
    items = [(n, f"{prefix} {random_text(rng.randint(2, 25), n)}") for n in range(8)]
    items += [
        (8, items[0][1]),
        (None, random_text(5, "few")),
        (10, None),
        (11, "two words"),
    ]

    def sample_fragments(text):
        words = (text or "").split()
        starts = rng.choices(range(len(words) + 1), k=4) + [0]
        return " gap ".join(
            " ".join(words[start : start + rng.randint(3, 9)]) for start in starts
        )

    rows = [(n, sample_fragments(rng.choice(items)[1])) for n in range(120)]

    actual = find_leaks(
        make_documents_df(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    ).collect()

    expected = []
    for item_id, item in ((n, re.findall(r"\w+", text)) for n, text in items if text):
        for doc_id, text in rows:
            tiles = reference_greedy_tiling(item, text.split(), 4)
            covered = sum(length for *_, length in tiles)
            if covered >= max(math.ceil(len(item) / 2), min(len(item), 8)):
                expected.append((doc_id, item_id, covered / len(item), tiles))
    assert 30 < len(expected) < 500
    assert to_multiset(
        (*row[:3], list(map(tuple, row.tiles))) for row in actual
    ) == to_multiset(expected)


def test_detects_reordered_passage_in_long_text_and_keeps_edge_case_rows(spark):
    a, b, c = (random_text(7, seed) for seed in "abc")
    leak = f"{random_text(20_000, 1)} “{c.upper()}”, {random_text(9, 2)}\n{a}. {b}"
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (9, a), (None, b), (None, b)]
    docs = make_documents_df(
        spark, [*clean_rows, (9, leak), (9, leak), (None, f"{a} {b}")]
    )
    benchmark = spark.createDataFrame(
        [(n, f"{a} {b} {c}") for n in (5, 4)], ITEMS_SCHEMA
    )

    flagged = flag_contaminated(docs, benchmark).collect()

    leaks = [(9, True, 2, 4, 1.0), (9, True, 2, 4, 1.0), (None, True, 2, 4, 14 / 21)]
    assert to_multiset(flagged) == to_multiset(
        leaks + [(doc_id, False, 0, None, 0.0) for doc_id, _ in clean_rows]
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert to_multiset(clean_df.collect()) == to_multiset(
        make_documents_df(spark, clean_rows).collect()
    )


def test_detects_every_item_when_document_contains_entire_benchmark(spark):
    items = [(n, random_text(20, n)) for n in range(1500)] + [(1500, "la " * 20)]
    docs = make_documents_df(spark, [(1, " ".join(text for _, text in items))])

    actual = find_leaks(docs, spark.createDataFrame(items, ITEMS_SCHEMA)).collect()

    expected = [(1, n, 1.0, [(0, 20 * n, 20)]) for n, _ in items]
    assert to_multiset(
        (*row[:3], list(map(tuple, row.tiles))) for row in actual
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, random_text(20, 1))]], ids=["no_documents", "no_items"]
)
def test_drops_no_rows_when_either_input_is_empty(spark, rows):
    benchmark = spark.createDataFrame(
        [] if rows else [(1, random_text(20, 1))], ITEMS_SCHEMA
    )

    assert drop_contaminated(make_documents_df(spark, rows), benchmark).count() == len(
        rows
    )
