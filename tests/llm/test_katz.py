"""Tests for Katz backoff scoring and normalisation, using a recursive reference model."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from citytrips.llm.katz import KatzModel, encode_corpus, fit_katz, good_turing_losses
from citytrips.llm.queries import language_model_scores, read_table
from tests.llm.corpora import (
    make_documents_df,
    lowercase_words,
    sliding_windows,
    with_edge_case_rows,
)

START = "the start"
END = "the end"
UNKNOWN = "an unknown word"


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for *context, word in (ngram for text in texts for ngram in self.ngrams(text)):
            for start in range(order):
                self.followers[tuple(context[start:])][word] += 1
        counts_of_counts = np.zeros((order, 8), int)
        for context, counts in self.followers.items():
            np.add.at(
                counts_of_counts[len(context)], np.minimum(list(counts.values()), 7), 1
            )
        self.losses = list(map(good_turing_losses, counts_of_counts))
        self.unseen = max(
            counts_of_counts[0, 1]
            * (counts_of_counts[0, 1] - 1)
            / (2 * counts_of_counts[0, 2] + 2),
            1,
        )
        self.weight = cache(self.weight)

    def ngrams(self, text):
        return sliding_windows(
            [START] * (self.order - 1) + lowercase_words(text) + [END], self.order
        )

    def weight(self, context):
        seen = self.followers.get(context, ())
        leftover_mass = 1 - sum(self.probability(context, word) for word in seen)
        return (
            leftover_mass / (1 - sum(self.probability(context[1:], w) for w in seen))
            if context
            else leftover_mass
        )

    def probability(self, context, word):
        counts = self.followers.get(context, Counter())
        if word in counts:
            return (
                counts[word] - self.losses[len(context)][min(counts[word], 6)]
            ) / counts.total()
        backoff_prob = (
            self.probability(context[1:], word) if context else 1 / self.unseen
        )
        return self.weight(context) * backoff_prob

    def score(self, text):
        return sum(
            math.log10(self.probability(n[:-1], n[-1])) for n in self.ngrams(text)
        )


def zipf_texts(count, seed):
    rng = random.Random(seed)
    vocab = [f"W{n}" for n in range(300)]
    weights = [1 / (rank + 1) for rank in range(300)]
    return [
        " ".join(rng.choices(vocab, weights, k=rng.randrange(30))) for _ in range(count)
    ]


def test_total_discount_equals_singleton_mass():
    counts_of_counts = np.array([0, 1000, 300, 140, 80, 50, 35, 200])

    discounts = good_turing_losses(counts_of_counts)

    assert discounts[1] == pytest.approx(1 - (0.6 - 0.21) / (1 - 0.21))
    assert discounts[1:6] @ counts_of_counts[1:6] == pytest.approx(1000)


@pytest.mark.parametrize("order", [2, 3])
@pytest.mark.usefixtures("relays")
def test_scores_match_normalised_reference_model(spark, order):
    rows = with_edge_case_rows(zipf_texts(120, 1))
    unseen_rows = list(enumerate(zipf_texts(20, 2)))
    reference = ReferenceKatzModel(
        [text for i, text in rows if i is not None and i % 4], order
    )
    corpus = encode_corpus(
        make_documents_df(spark, rows), col("doc_id") % 4 != 0, block_bytes=1500
    )

    model = fit_katz(corpus, order)

    for eval_corpus, eval_rows in (
        (corpus, rows),
        (encode_corpus(make_documents_df(spark, unseen_rows)), unseen_rows),
    ):
        actual = sorted(
            (repr(row.doc_id), row.score) for row in model.score(eval_corpus).collect()
        )
        expected = sorted(
            (repr(doc_id), reference.score(text)) for doc_id, text in eval_rows
        )
        assert actual == [(doc_id, pytest.approx(score)) for doc_id, score in expected]
    for context in [*list(reference.followers)[:40], (UNKNOWN,)]:
        vocab_mass = sum(
            reference.probability(context, word) for word in reference.followers[()]
        )
        assert vocab_mass + reference.unseen * reference.probability(
            context, UNKNOWN
        ) == pytest.approx(1)


def test_reloaded_model_matches_reference_on_unseen_texts(spark, tmp_path):
    texts = zipf_texts(60, 1)
    unseen_rows = list(enumerate(zipf_texts(10, 2)))
    fit_katz(encode_corpus(make_documents_df(spark, list(enumerate(texts)))), 3).save(
        str(tmp_path)
    )

    scores_df = KatzModel.load(spark, str(tmp_path)).score(
        encode_corpus(make_documents_df(spark, unseen_rows))
    )

    reference = ReferenceKatzModel(texts, 3)
    expected = {doc_id: reference.score(text) for doc_id, text in unseen_rows}
    assert dict(scores_df.select("doc_id", "score").collect()) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "nothing is learnt")]], ids=["no_rows", "no_training"]
)
def test_empty_training_set_gives_finite_scores(spark, rows):
    corpus = encode_corpus(make_documents_df(spark, rows), lit(False))

    assert (
        fit_katz(corpus).score(corpus).collect()
        == [(1, False, 4, 0, 0, 0)][: len(rows)]
    )


def test_scoring_job_returns_exact_counts_and_beats_baseline_on_held_out_texts(
    spark, sample_dir
):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    tokens = {doc_id: [*lowercase_words(text), END] for doc_id, text in rows}
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()

    actual = language_model_scores(spark, sample_dir).collect()

    assert len(actual) == len(rows)
    for row in actual:
        token_freqs = [counts[token] for token in tokens[row.doc_id]]
        baseline = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in token_freqs
        )
        num_in_vocab = len(token_freqs) - token_freqs.count(0)
        assert row[1:6] == (
            row.doc_id in held_out,
            len(token_freqs),
            num_in_vocab,
            total,
            pytest.approx(baseline),
        )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
