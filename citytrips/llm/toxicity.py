"""A toxicity classifier trained to be invariant to identity terms.

Abuse often names its target, so a plain classifier learns to treat identity terms as toxic. To
mitigate this, each labelled sentence with an identity term is paired with counterfactuals that name
other groups, and the logistic regression loss penalizes the squared difference between their logits
(counterfactual logit pairing, Garg et al., 2019). Spark selects features and builds the examples
and counterfactuals. The weights are fitted on a bounded number of these sparse rows, and then
applied to every text during the scan.
"""

from __future__ import annotations

import re
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, log, when, xxhash64

from citytrips.llm.arrays import (
    HashGroups,
    build_list_array,
    flatten_list_array,
    mix64,
    segment_ids,
    run_starts,
)
from citytrips.llm.frames import select_id_and_text, stage
from citytrips.llm.texts import (
    BYTE_MASKS,
    Words,
    uint64_windows,
    space_or_punctuation,
    text_slices,
)
from citytrips.runtime import spread

# Neutral names of groups by religion, gender, orientation, origin, age and disability.
IDENTITY_TERMS = tuple(
    """atheist buddhist catholic christian hindu jewish muslim protestant sikh
    atheists buddhists catholics christians hindus jews muslims protestants sikhs
    female male man men nonbinary trans transgender woman women
    bisexual gay heterosexual homosexual lesbian queer
    african american arab asian black chinese european hispanic immigrant immigrants indian latino
    mexican refugee refugees white elderly teenage blind deaf disabled""".split()
)
SENTENCE = re.compile(r"[^.!?\n]+")
STEM_BYTE_LENGTHS = range(4, 9)
MAX_TERM_FREQUENCY = 3
COUNTING_BYTES = 4 * 1024 * 1024
TABLE_BITS = 20
# The L1 penalty is smoothed within this distance of zero to keep it differentiable.
L1_SMOOTHING = 0.02


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity classifier.

    Training uses at most ``max_examples`` labelled rows and ``max_twins`` counterfactual pairs,
    sampled by hash. Of the features whose G statistic against the label reaches ``min_evidence``,
    the top ``max_features`` are used. ``pairing`` weights the logit pairing penalty; 0 disables it.
    """

    max_examples: int = 30_000
    max_twins: int = 100_000
    max_features: int = 4096
    min_evidence: float = 10.0
    pairing: float = 1.0
    twins_per_sentence: int = 4
    identity_terms: tuple[str, ...] = IDENTITY_TERMS
    l1: float = 0.1
    l2: float = 0.02
    steps: int = 120


DEFAULT_TOXICITY = ToxicitySettings()


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and word stem, and the row index of its text."""
    words = Words(pc.utf8_lower(texts), space_or_punctuation)
    row_ids = segment_ids(words.counts)
    prefixes = uint64_windows(words.data)[words.starts]
    hashes, hash_row_ids = [words.hashes()], [row_ids]
    for stem_length in STEM_BYTE_LENGTHS:
        word_indices = np.flatnonzero(words.ends - words.starts > stem_length)
        hashes.append(mix64(prefixes[word_indices] & BYTE_MASKS[stem_length]))
        hash_row_ids.append(row_ids[word_indices])
    return np.concatenate(hashes), np.concatenate(hash_row_ids)


def _vectorize_texts(texts: pa.Array, vocabulary: np.ndarray) -> pa.ListArray:
    """Encode each text as a list of indices into the sorted ``vocabulary``.

    An index is listed once per occurrence, up to ``MAX_TERM_FREQUENCY`` times.
    """
    prefilter = np.zeros(1 << TABLE_BITS, bool)
    prefilter[vocabulary >> 64 - TABLE_BITS] = True
    vectors = [pa.array([], pa.list_(pa.int32()))]
    for chunk in text_slices(pa.record_batch({"text": texts})):
        hashes, row_ids = _hash_features(chunk["text"])
        candidates = np.flatnonzero(
            prefilter[(hashes >> 64 - TABLE_BITS).view(np.int64)]
        )
        indices = np.minimum(
            np.searchsorted(vocabulary, hashes[candidates]), len(vocabulary) - 1
        )
        keys = (row_ids[candidates] << 32 | indices)[
            vocabulary[indices] == hashes[candidates]
        ]
        keys, frequencies = np.unique(keys, return_counts=True)
        keys = np.repeat(keys, np.minimum(frequencies, MAX_TERM_FREQUENCY))
        offsets = np.searchsorted(keys >> 32, np.arange(len(chunk) + 1))
        vectors.append(build_list_array(keys.astype(np.int32), offsets))
    return pa.concat_arrays(vectors)


def generate_counterfactuals(
    texts: list[str], terms: tuple[str, ...], count: int
) -> Iterator[tuple]:
    """Pair each sentence that has an identity term with ``count`` variants naming other groups."""
    term_indices = {term.lower(): i for i, term in enumerate(terms)}
    pattern = re.compile(rf"\b(?:{'|'.join(map(re.escape, term_indices))})\b")
    for text in map(str.lower, texts if len(terms) > 1 else ()):
        for sentence in filter(pattern.search, SENTENCE.findall(text)):
            rng = np.random.default_rng(zlib.crc32(sentence.encode()))
            for shift in rng.permutation(len(terms) - 1)[:count] + 1:
                replacements = {
                    term: terms[(i + shift) % len(terms)]
                    for term, i in term_indices.items()
                }
                yield sentence, pattern.sub(
                    lambda match, mapping=replacements: mapping[match[0]], sentence
                )


def _select_features(examples: DataFrame, settings: ToxicitySettings) -> np.ndarray:
    def count_doc_frequencies(batches):
        for chunk in (
            chunk for batch in batches for chunk in text_slices(batch, COUNTING_BYTES)
        ):
            hashes, row_ids = _hash_features(chunk["text"])
            order = HashGroups(hashes).order
            unique_idx = order[run_starts(hashes[order], row_ids[order])]
            starts = run_starts(hashes[unique_idx])
            toxic = np.add.reduceat(
                chunk["toxic"].to_numpy()[row_ids[unique_idx]], starts
            )
            columns = [
                hashes[unique_idx[starts]].view(np.int64),
                np.diff(starts, append=len(unique_idx)),
                toxic,
            ]
            yield pa.record_batch(columns, ["feature", "n", "toxic"])

    def entropy(toxic, n):
        return sum(
            when(k > 0, -k * log(k / n)).otherwise(0) for k in (toxic, n - toxic)
        )

    total, total_toxic = (
        lit(n or 0) for n in examples.agg(F.count("*"), F.sum("toxic")).first()
    )
    partial_counts = examples.mapInArrow(
        count_doc_frequencies, "feature long, n long, toxic long"
    )
    counts = partial_counts.groupBy("feature").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )
    n, toxic = col("n"), col("toxic")
    gain = (
        entropy(total_toxic, total)
        - entropy(toxic, n)
        - entropy(total_toxic - toxic, total - n)
    )
    significant = counts.withColumn("g", 2 * gain).filter(
        col("g") >= settings.min_evidence
    )
    top_features = (
        significant.orderBy(desc("g"), "feature")
        .limit(settings.max_features)
        .select("feature")
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy().view(np.uint64))


def _counterfactual_features(
    examples: DataFrame, vocabulary: np.ndarray, settings: ToxicitySettings
):
    """Return feature pairs for ``original`` and counterfactual (``twin``) sentences that differ."""
    terms = settings.identity_terms
    count = settings.twins_per_sentence
    identity_vocab = Words(
        pc.utf8_lower(pa.array(terms, pa.string())), space_or_punctuation
    )
    identity_vocab = np.unique(identity_vocab.hashes())

    def build_pairs(batches):
        for chunk in (chunk for batch in batches for chunk in text_slices(batch)):
            has_term = pc.greater(
                _vectorize_texts(chunk["text"], identity_vocab).value_lengths(), 0
            )
            pairs = list(
                generate_counterfactuals(
                    chunk["text"].filter(has_term).to_pylist(), terms, count
                )
            )
            columns = [
                pa.array([pair[i] for pair in pairs], pa.string()) for i in range(2)
            ]
            original, counterfactual = (
                _vectorize_texts(column, vocabulary) for column in columns
            )
            yield pa.record_batch({"original": original, "twin": counterfactual})

    pairs = examples.mapInArrow(build_pairs, "original array<int>, twin array<int>")
    distinct_pairs = pairs.filter("original != twin").distinct()
    return (
        distinct_pairs.orderBy(xxhash64("original", "twin"))
        .limit(settings.max_twins)
        .toArrow()
    )


class _SparseDesignMatrix:
    """A sparse count matrix built from per-row column indices, with a trailing intercept column."""

    def __init__(self, feature_indices: pa.ChunkedArray, width: int):
        columns, offsets = flatten_list_array(feature_indices)
        self._columns = np.insert(columns.astype(np.intp), offsets[1:], width)
        self._starts = offsets[:-1] + np.arange(len(feature_indices))
        self._sizes = np.diff(offsets) + 1
        self._width = width + 1

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        return np.add.reduceat(weights.take(self._columns), self._starts)

    def weighted_sum(self, values: np.ndarray) -> np.ndarray:
        """Return the vector-matrix product ``values @ X``."""
        return np.bincount(self._columns, np.repeat(values, self._sizes), self._width)


def _minimize(objective: Callable, scales: np.ndarray, max_iter: int) -> np.ndarray:
    """Minimize a strictly convex objective with L-BFGS, starting from zero.

    ``scales`` is the initial diagonal approximation of the inverse Hessian.
    """
    x = np.zeros(len(scales))
    history = deque(maxlen=20)
    loss, gradient = objective(x)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        direction *= scales
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step
        if -gradient @ direction < 1e-7:
            break
        while (trial := objective(x + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction /= 2
        grad_diff = trial[1] - gradient
        history.append((direction, grad_diff))
        scales = scales * (direction @ grad_diff) / (grad_diff @ (scales * grad_diff))
        x, (loss, gradient) = x + direction, trial
    return x


def _fit_weights(
    design: pa.Table, pairs: pa.Table, width: int, settings: ToxicitySettings
):
    """Fit weights that minimize the log loss plus the logit pairing and elastic net penalties."""
    matrix = _SparseDesignMatrix(design["features"], width)
    n = design["n"].to_numpy()
    toxic = design["toxic"].to_numpy()
    original, counterfactual = (
        _SparseDesignMatrix(pairs[name], width) for name in ("original", "twin")
    )
    pairing_weight = settings.pairing * n.sum() / max(len(pairs), 1)

    def objective(weights):
        logits = matrix.times(weights)
        diffs = original.times(weights) - counterfactual.times(weights)
        smoothed_abs = np.hypot(weights, L1_SMOOTHING)
        loss = (
            n @ np.logaddexp(0, logits)
            - toxic @ logits
            + pairing_weight * diffs @ diffs / 2
        )
        loss += settings.l1 * smoothed_abs.sum() + settings.l2 * weights @ weights / 2
        gradient = settings.l1 * weights / smoothed_abs + settings.l2 * weights
        gradient += matrix.weighted_sum(n * _sigmoid(logits) - toxic)
        gradient += pairing_weight * (
            original.weighted_sum(diffs) - counterfactual.weighted_sum(diffs)
        )
        return loss, gradient

    return _minimize(objective, 1 / (1 + matrix.weighted_sum(n) / 100), settings.steps)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: sorted feature hashes, and their weights followed by the intercept."""

    vocabulary: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        matrix = _SparseDesignMatrix(
            _vectorize_texts(texts, self.vocabulary), len(self.vocabulary)
        )
        return _sigmoid(matrix.times(self.weights))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for the full text of each row.

        Every row is scored regardless of its id. A null or empty text gets the same score as a
        text with no in-vocabulary features.
        """

        def score_batches(batches):
            for batch in batches:
                scores = self.probabilities(batch["text"])
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        return spread(select_id_and_text(docs)).mapInArrow(
            score_batches, "doc_id long, score double"
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = DEFAULT_TOXICITY
) -> ToxicityModel:
    """Fit the classifier on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Null ids and labels are ignored, conflicting labels resolve to toxic, and documents are
    deduplicated by id. With no training examples, every score is 0.5.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("long")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(settings.max_examples)
    examples = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
    examples = examples.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    examples = spread(stage(examples.drop("doc_id"), "toxicity-examples"))
    vocabulary = _select_features(examples, settings)

    def vectorize_batches(batches):
        for batch in batches:
            features = _vectorize_texts(batch["text"], vocabulary)
            yield pa.record_batch({"features": features, "toxic": batch["toxic"]})

    vectorized = examples.mapInArrow(
        vectorize_batches, "features array<int>, toxic long"
    )
    agg_exprs = F.count("*").alias("n"), F.sum("toxic").alias("toxic")
    design = vectorized.groupBy("features").agg(*agg_exprs)
    design = design.withColumn("place", xxhash64("features")).toArrow().sort_by("place")
    pairs = _counterfactual_features(examples, vocabulary, settings)
    return ToxicityModel(
        vocabulary, _fit_weights(design, pairs, len(vocabulary), settings)
    )
