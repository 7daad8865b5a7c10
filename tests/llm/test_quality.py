"""Tests for quality counts against brute force, quantile sketches and per-group thresholds."""

import re
from collections import Counter

import numpy as np
import pytest

from citytrips.llm.quality import filter_by_quality, evaluate_quality
from citytrips.llm.queries import quality_verdicts, read_table
from citytrips.llm.sketches import RELATIVE_ACCURACY, estimate_quantiles, build_sketches
from citytrips.runtime import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_BYTES
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    random_text,
    sliding_windows,
    with_edge_case_rows,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def brute_force(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(sliding_windows(words, 3))
    starts = [
        pos
        for pos, window in enumerate(sliding_windows(words, 3))
        if counts[window] > 1
    ]
    n_repeated = len({pos + offset for pos in starts for offset in range(3)})
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(words) < max(
        50, 2 * n_repeated
    )
    metrics = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
    )
    return doc_id, *metrics, failed


def test_counts_match_brute_force_on_edge_cases(spark):
    half_repeated = f"{random_text(15, 1)} {random_text(30, 2)} {random_text(15, 1)}"
    texts = [
        random_text(49, 3),
        random_text(50, 3),
        half_repeated,
        half_repeated.split(" ", 1)[1] + " a b c a b c",
    ]
    rows = with_edge_case_rows(
        [*texts, "a#\n\n \na#\n \na# \na#\r\n<|>", "x x x x", random_text(30_000, 4)]
    )

    quality_df = evaluate_quality(make_documents_df(spark, rows))

    assert to_multiset(
        quality_df.select(*BASE_COLUMNS, "base_failed").collect()
    ) == to_multiset(brute_force(*r) for r in rows)


def test_merged_sketches_estimate_overall_quantiles(spark):
    values_df = spark.range(5000).selectExpr(
        "1 AS key", "if(id < 900, 0, exp(id / 300 - 9)) AS value"
    )
    sketches = [
        build_sketches(values_df.filter(f"id % 2 = {parity}"), ["key"], "value")
        for parity in range(2)
    ]

    actual = estimate_quantiles(
        sketches[0].union(sketches[1]), ["key"], low=0.1, middle=0.5, high=0.99
    ).first()

    expected = np.exp(np.array([2499, 4949]) / 300 - 9)
    assert actual[1:3] == (5000, 0) and actual[3:] == pytest.approx(
        expected, rel=RELATIVE_ACCURACY
    )


@pytest.mark.parametrize(
    "limit", [DEFAULT_BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_outlier_thresholds_are_computed_per_source(spark, configure, limit):
    configure({BROADCAST_LIMIT_SETTING: str(limit)})

    def make_symbol_heavy_text(seed):
        return random_text(80, seed).replace(" ", " $ ")

    inliers = [(n, random_text(80, n), "en", "news") for n in range(400)]
    inliers += [(400 + n, make_symbol_heavy_text(n), "en", "maths") for n in range(100)]
    inliers += [
        (500 + n, random_text(80, n, syllables=9), None, None) for n in range(100)
    ]
    inliers += [
        (600, random_text(80, 1), "en", "small"),
        inliers[0],
        (None, *inliers[1][1:]),
    ]
    outliers = [
        (700, make_symbol_heavy_text(1), "en", "news"),
        (701, random_text(80, 1, syllables=9), "en", "news"),
    ]
    outliers += [(702 + n, make_symbol_heavy_text(n), "en", "small") for n in range(3)]
    outliers += [(705, None, "en", "news")]

    filtered_df = filter_by_quality(make_documents_df(spark, inliers + outliers))

    assert to_multiset(filtered_df.collect()) == to_multiset(
        make_documents_df(spark, inliers).collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force_and_agrees_with_labels(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    labels = dict(
        read_table(spark, sample_dir, "labels").select("doc_id", "quality").collect()
    )

    actual = quality_verdicts(spark, sample_dir).collect()

    assert to_multiset(row[:7] for row in actual) == to_multiset(
        brute_force(*row) for row in rows
    )
    assert not any(row.kept for row in actual if row.base_failed)
    labelled_rows = [
        row for row in actual if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean([row.kept == labels[row.doc_id] for row in labelled_rows]) > 0.98
