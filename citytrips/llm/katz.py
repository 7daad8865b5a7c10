"""Language-model scoring with Katz's (1987) backoff, on tables sharded by n-gram hash.

An observed n-gram gets its Good-Turing discounted probability given its context. The leftover mass
goes to the unseen words in proportion to their probability in the next shorter context:

    P(w | h) = discounted(c(h w)) / c(h)   if c(h w) > 0,   else   alpha(h) * P(w | shorter h)
    alpha(h) = leftover mass of h / (1 - sum of P(w | shorter h) over the w seen after h)

The leftover unigram mass is divided among out-of-vocabulary words, whose number comes from Chao's
estimator. Treating them as a single token would make gibberish score higher than prose.

Nothing is pruned, and no table is broadcast or collected: each block of text looks up its distinct
n-grams in the shards. Contexts are pre-aggregated within each block to avoid skew, so a frequent
word's occurrences and successors are never shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
)

from citytrips.llm.arrays import (
    GOLDEN_RATIO_64,
    HashGroups,
    mix64,
    lengths_to_offsets,
    segment_sums,
    run_starts,
)
from citytrips.llm.blocks import BLOCK_BYTES, Blocks, block_count, assign_shards
from citytrips.llm.frames import STAGE_OPTIONS, select_id_and_text, stage
from citytrips.llm.model_files import load_model, save_model
from citytrips.llm.parcels import (
    MESSAGE_SCHEMA,
    MessageRouter,
    compress,
    decompress,
    pack,
    unpack,
)
from citytrips.llm.texts import Words, text_slices
from citytrips.runtime import spread

END_OF_TEXT = np.uint64(0)
SHARD_NGRAMS = 3_000_000
LOOKUP_TASK_WAVES = 2

# Counts up to this limit get Good-Turing discounts. Larger counts lose only the reserved mass, so
# no word has zero probability. The fallback applies when the counts of counts give no estimate.
MAX_DISCOUNTED_COUNT = 5
RESERVED_MASS = 0.01
FALLBACK_DISCOUNT = 0.5


def good_turing_losses(counts_of_counts: np.ndarray) -> np.ndarray:
    """Return the discount to subtract from each count; the last entry covers all larger counts."""
    n = counts_of_counts.astype(float)
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_ratio = (MAX_DISCOUNTED_COUNT + 1) * n[MAX_DISCOUNTED_COUNT + 1] / n[1]
        adjusted = (counts + 1) * n[counts + 1] / n[counts]
        discounts = (counts - adjusted) / (1 - cutoff_ratio)
    is_valid = (discounts > 0) & (discounts < counts) & (cutoff_ratio < 1)
    return np.concatenate(
        [[0], np.where(is_valid, discounts, FALLBACK_DISCOUNT), [RESERVED_MASS]]
    )


@dataclass(frozen=True)
class Corpus:
    """Tokenized texts stored as one row per ``block``, with block ids less than ``blocks``."""

    rows: DataFrame
    blocks: int

    def send(
        self, order: int, build_messages: Callable[[int, _Block], pa.Table]
    ) -> DataFrame:
        """Apply ``build_messages(block_id, block)`` to each block without shuffling the blocks."""

        def map_blocks(batches):
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                yield from build_messages(
                    row["block"][0].as_py(), _Block(row, order)
                ).to_batches()

        return self.rows.drop("doc_ids").mapInArrow(map_blocks, MESSAGE_SCHEMA)


def encode_corpus(
    docs: DataFrame, training: Column | None = None, block_bytes: int = 2 * BLOCK_BYTES
) -> Corpus:
    """Tokenize the texts once for reuse in all passes. ``training`` flags the training rows.

    Tokens are the ASCII-lowercased words followed by an end-of-text token. By default all rows are
    used for training; a null flag is treated as false.
    """

    def encode(batches):
        for rows in (
            rows for batch in batches for rows in text_slices(batch, block_bytes)
        ):
            tokens, lengths = [], []
            for words in (
                Words(pc.ascii_lower(chunk["text"])) for chunk in text_slices(rows)
            ):
                tokens.append(np.insert(words.hashes(), words.offsets[1:], END_OF_TEXT))
                lengths.append(words.counts + 1)
            groups = HashGroups(np.concatenate(tokens))
            by_frequency = np.argsort(-groups.sizes, kind="stable")
            codes = groups.spread(np.argsort(by_frequency).astype("<u4"))
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
                    "training": pa.ListArray.from_arrays(
                        [0, len(rows)], rows["training"]
                    ),
                    "lengths": [np.concatenate(lengths)],
                    "words": [groups.keys[by_frequency].tobytes()],
                    "codes": compress(
                        [codes.view(np.uint8).reshape(-1, 4).T.tobytes()]
                    ),
                }
            )

    is_training = lit(True) if training is None else coalesce(training, lit(False))
    schema = (
        "doc_ids array<long>, training array<boolean>, lengths array<long>, "
        "words binary, codes binary"
    )
    blocks = spread(select_id_and_text(docs, is_training.alias("training"))).mapInArrow(
        encode, schema
    )
    staged = stage(blocks.withColumn("block", monotonically_increasing_id()), "corpus")
    # Generated ids hold the partition id in their upper bits. Renumber to close the resulting gaps.
    partition = shiftright("block", 33)
    position = col("block") % (1 << 33)
    partitions, max_rows = (
        (n or 0) + 1 for n in staged.agg(F.max(partition), F.max(position)).first()
    )
    return Corpus(
        staged.withColumn("block", position * partitions + partition),
        partitions * max_rows,
    )


class _Block:
    """The decoded tokens of one block; ``ngrams`` has one row of hashes per order, from 1."""

    def __init__(self, row: pa.Table | pa.RecordBatch, order: int):
        self.lengths = row["lengths"][0].values.to_numpy()
        self.offsets = lengths_to_offsets(self.lengths)
        self.training = np.repeat(
            row["training"][0].values.to_numpy(False), self.lengths
        )
        codes = np.frombuffer(decompress(row["codes"])[0], np.uint8).reshape(4, -1)
        words = np.frombuffer(row["words"][0].as_py(), np.uint64)
        self.ngrams = np.empty((order, self.offsets[-1]), np.uint64)
        self.ngrams[0] = words[np.stack(codes, axis=1).view("<u4").ravel()]
        for length in range(1, order):
            self.ngrams[length] = mix64(
                self.context(length) * GOLDEN_RATIO_64 + self.ngrams[0]
            )

    def previous(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each text."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def context(self, length: int) -> np.ndarray:
        """Return a hash of the ``length`` tokens before each token, padded at each text's start."""
        return self.previous(self.ngrams[length - 1], length)

    def contexts(self) -> np.ndarray:
        """Return one row of hashes per context length."""
        return np.array([self.context(length) for length in range(1, len(self.ngrams))])


class LookupResponses(NamedTuple):
    """Lookup response messages; ``read(block, messages)`` decodes them to one value per key."""

    parcels: DataFrame
    read: Callable[[_Block, pa.Table], np.ndarray]


@dataclass(frozen=True)
class ShardedTable:
    """A stored map from hashes to values of NumPy dtype ``code``, with one sorted row per shard."""

    rows: DataFrame
    shards: int
    code: str

    def look_up(
        self, corpus: Corpus, order: int, get_keys: Callable
    ) -> LookupResponses:
        """Look up ``get_keys(block)`` for each block. Missing keys map to 0.

        Shards are queried in waves, so only part of the table is being shuffled at any time.
        """
        num_shards, dtype = self.shards, self.code
        request_router, response_router = (
            MessageRouter(layout, max(num_shards, corpus.blocks))
            for layout in ("Q", dtype)
        )

        def serve_requests(shard, shard_row, requests):
            (requested, senders), (keys, values) = request_router.unpack(
                requests
            ), unpack(shard_row, "Q" + dtype)
            results = np.zeros(len(requested), dtype)
            if len(keys):
                indices = np.minimum(np.searchsorted(keys, requested), len(keys) - 1)
                results = np.where(keys[indices] == requested, values[indices], results)
            return response_router.pack(shard, senders, [results])

        def run_wave(start, stop):
            def build_requests(block_id, block):
                keys = get_keys(block).ravel()
                shard_ids = assign_shards(keys, num_shards)
                keys = np.sort(keys.compress((start <= shard_ids) & (shard_ids < stop)))
                keys = keys[run_starts(keys)]
                return request_router.pack(
                    block_id, assign_shards(keys, num_shards), [keys]
                )

            wave_shards = Blocks(
                self.rows.filter(col("block").between(start, stop - 1)), stop - start
            )
            responses = wave_shards.meet(
                request_router.carry(corpus.send(order, build_requests)),
                serve_requests,
                MESSAGE_SCHEMA,
            )
            return stage(response_router.carry(responses), "answers")

        def read_responses(block, responses):
            keys = get_keys(block)
            return (
                HashGroups(keys.ravel())
                .spread(response_router.unpack(responses)[0])
                .reshape(keys.shape)
            )

        bounds = [
            num_shards * wave // LOOKUP_TASK_WAVES
            for wave in range(LOOKUP_TASK_WAVES + 1)
        ]
        return LookupResponses(
            reduce(DataFrame.union, map(run_wave, bounds, bounds[1:])), read_responses
        )


@dataclass(frozen=True)
class Totals:
    """The size of the training data and the Good-Turing discounts for each n-gram order."""

    texts: int
    tokens: int
    vocabulary: int
    losses: np.ndarray

    def shares(
        self, block: _Block, counts: np.ndarray, level: int
    ) -> tuple[np.ndarray, ...]:
        """Return per-token discounted probability and leftover mass at context length ``level``."""
        discounts = self.losses[level][
            np.minimum(counts[level], MAX_DISCOUNTED_COUNT + 1)
        ]
        context_counts = (
            block.previous(counts[level - 1], self.texts) if level else self.tokens
        )
        return (counts[level] - discounts) / np.maximum(
            context_counts, 1
        ), discounts / np.maximum(context_counts, 1)


@dataclass(frozen=True)
class _Header:
    """Metadata saved alongside a model's training statistics and tables."""

    order: int
    unknown: float
    shards: int


@dataclass(frozen=True)
class KatzModel:
    """N-gram counts and log10 backoff weights in sharded tables; created by ``fit_katz``."""

    order: int
    totals: Totals
    unknown: float
    counts: ShardedTable
    backoffs: ShardedTable
    own_corpus: Corpus | None = None
    own_counts: LookupResponses | None = None

    def save(self, path: str) -> None:
        """Save to a new directory. The header is written last, so a partial save cannot load."""
        spark = self.counts.rows.sparkSession
        for name, table in (("counts", self.counts), ("backoffs", self.backoffs)):
            table.rows.write.options(**STAGE_OPTIONS).parquet(f"{path}/{name}")
        save_model(spark, self.totals, f"{path}/totals")
        save_model(
            spark,
            _Header(self.order, self.unknown, self.counts.shards),
            f"{path}/header",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        """Load a saved model. Its tables are read lazily, when texts are scored."""
        metadata = load_model(spark, _Header, f"{path}/header")
        stats = load_model(spark, Totals, f"{path}/totals")
        counts = ShardedTable(
            spark.read.parquet(f"{path}/counts"), metadata.shards, "q"
        )
        backoffs = ShardedTable(
            spark.read.parquet(f"{path}/backoffs"), metadata.shards, "d"
        )
        return cls(metadata.order, stats, metadata.unknown, counts, backoffs)

    def score(self, corpus: Corpus) -> DataFrame:
        """Score every row of any encoded corpus, regardless of its length or id.

        Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known``, ``score`` (log10 probability)
        and ``base_score`` (the same under an add-one smoothed unigram model). A null or empty text
        has only the end-of-text token. Scores are finite even if the training set was empty.
        """
        order = self.order
        stats = self.totals
        oov_log_prob = self.unknown
        if corpus is self.own_corpus:
            count_responses, read_counts = self.own_counts
        else:
            count_responses, read_counts = self.counts.look_up(
                corpus, order, lambda block: block.ngrams
            )
        backoff_responses, read_backoffs = self.backoffs.look_up(
            corpus, order, _Block.contexts
        )

        def score_block(_, row, responses):
            block = _Block(row, order)
            is_count = responses["is_count"].to_numpy()
            counts = read_counts(block, responses.filter(is_count))
            backoffs = read_backoffs(block, responses.filter(~is_count))

            def log_probability(level):
                fallback = (
                    backoffs[level - 1] + log_probability(level - 1)
                    if level
                    else oov_log_prob
                )
                (probs, _), is_seen = (
                    stats.shares(block, counts, level),
                    counts[level] > 0,
                )
                return np.log10(probs, out=np.full(len(probs), fallback), where=is_seen)

            smoothed = np.log10((counts[0] + 1) / (stats.tokens + stats.vocabulary + 1))
            return pa.table(
                {
                    "doc_id": row["doc_ids"][0].values,
                    "training": row["training"][0].values,
                    "n_tokens": block.lengths,
                    "n_known": segment_sums(counts[0] > 0, block.offsets),
                    "base_score": np.add.reduceat(smoothed, block.offsets[:-1]),
                    "score": np.add.reduceat(
                        log_probability(order - 1), block.offsets[:-1]
                    ),
                }
            )

        responses = count_responses.withColumn("is_count", lit(True))
        responses = responses.union(
            backoff_responses.withColumn("is_count", lit(False))
        )
        schema = (
            "doc_id long, training boolean, n_tokens long, n_known long, "
            "base_score double, score double"
        )
        return Blocks(corpus.rows, corpus.blocks).meet(responses, score_block, schema)


def _count_ngrams(
    corpus: Corpus, order: int, num_shards: int
) -> tuple[ShardedTable, np.ndarray]:
    """Return the count table and the counts of counts per order, with large counts in one bin."""
    num_bins = MAX_DISCOUNTED_COUNT + 3
    router = MessageRouter("QIB", max(num_shards, corpus.blocks))

    def count_block(block_id, block):
        training_ngrams = block.ngrams[:, block.training]
        groups = HashGroups(training_ngrams.ravel())
        levels = groups.order[groups.starts] // max(training_ngrams.shape[1], 1)
        columns = [groups.keys, groups.sizes, levels]
        return router.pack(block_id, assign_shards(groups.keys, num_shards), columns)

    def merge_counts(shard, messages):
        keys, counts, levels, _ = router.unpack(messages)
        groups = HashGroups(keys)
        counts = groups.reduce(np.add, counts.astype(np.int64))
        levels = levels[groups.order[groups.starts]].astype(np.int64)
        counts_of_counts = np.bincount(
            levels * num_bins + np.minimum(counts, num_bins - 1)
        )
        shard_row = pack(
            shard, np.full(len(counts), shard), "Qq", [groups.keys, counts]
        )
        return shard_row.append_column("spectrum", pa.array([counts_of_counts]))

    messages = Blocks(router.carry(corpus.send(order, count_block)), num_shards)
    rows = stage(
        messages.map(merge_counts, f"{MESSAGE_SCHEMA}, spectrum array<long>"),
        "ngram-counts",
    )
    counts_of_counts = np.zeros((order, num_bins), np.int64)
    for index, n in (
        rows.select(posexplode("spectrum")).groupBy("pos").sum("col").collect()
    ):
        counts_of_counts.flat[index] = n
    return ShardedTable(rows.drop("spectrum"), num_shards, "q"), counts_of_counts


def _compute_backoff_weights(
    corpus: Corpus,
    count_lookup: LookupResponses,
    order: int,
    stats: Totals,
    num_shards: int,
) -> ShardedTable:
    """Compute the log10 backoff weight of every observed context."""
    router = MessageRouter("Qdd", max(num_shards, corpus.blocks))
    read_counts = count_lookup.read

    def sum_block_masses(block_id, row, responses):
        block = _Block(row, order)
        counts = read_counts(block, responses)
        is_training = block.training
        messages = []
        for level in range(1, order):
            groups = HashGroups(block.context(level)[is_training])
            _, leftover_mass = stats.shares(block, counts, level)
            lower_order_mass, _ = stats.shares(block, counts, level - 1)
            # Weight each of an n-gram's c occurrences by 1/c, so it counts once across all blocks.
            terms = [
                mass[is_training] / counts[level][is_training]
                for mass in (leftover_mass, lower_order_mass)
            ]
            sums = [groups.reduce(np.add, term) for term in terms]
            messages.append(
                router.pack(
                    block_id,
                    assign_shards(groups.keys, num_shards),
                    [groups.keys, *sums],
                )
            )
        return pa.concat_tables(messages)

    def compute_weights(shard, messages):
        keys, leftover_mass, lower_order_mass, _ = router.unpack(messages)
        groups = HashGroups(keys)
        weights = np.log10(
            groups.reduce(np.add, leftover_mass)
            / (1 - groups.reduce(np.add, lower_order_mass))
        )
        return pack(shard, np.full(len(weights), shard), "Qd", [groups.keys, weights])

    sums = router.carry(
        Blocks(corpus.rows, corpus.blocks).meet(
            count_lookup.parcels, sum_block_masses, MESSAGE_SCHEMA
        )
    )
    return ShardedTable(
        stage(
            Blocks(sums, num_shards).map(compute_weights, MESSAGE_SCHEMA), "backoffs"
        ),
        num_shards,
        "d",
    )


def fit_katz(corpus: Corpus, order: int = 2) -> KatzModel:
    """Fit n-grams of up to ``order`` tokens on all training rows of an encoded corpus.

    Rows are not deduplicated. Compute and storage grow roughly linearly with ``order``.
    """
    if order < 2:
        raise ValueError(f"Backing off takes an order of 2 or more, not {order}")
    training_rows = corpus.rows.select(
        inline(arrays_zip("training", "lengths"))
    ).filter("training")
    num_texts, num_tokens = training_rows.agg(
        count("*"), coalesce(F.sum("lengths"), lit(0))
    ).first()
    num_shards = block_count(corpus.rows.sparkSession, num_tokens * order, SHARD_NGRAMS)
    counts, counts_of_counts = _count_ngrams(corpus, order, num_shards)
    discounts = np.array([good_turing_losses(row) for row in counts_of_counts])
    stats = Totals(num_texts, num_tokens, int(counts_of_counts[0].sum()), discounts)
    total_discount = counts_of_counts[0] @ np.append(discounts[0], RESERVED_MASS)
    singletons, doubletons = counts_of_counts[0, 1:3].astype(float)
    num_oov_words = max(singletons * (singletons - 1) / (2 * doubletons + 2), 1)
    oov_log_prob = (
        float(np.log10(total_discount / num_tokens / num_oov_words))
        if num_tokens
        else 0.0
    )
    count_lookup = counts.look_up(corpus, order, lambda block: block.ngrams)
    backoffs = _compute_backoff_weights(corpus, count_lookup, order, stats, num_shards)
    return KatzModel(order, stats, oov_log_prob, counts, backoffs, corpus, count_lookup)
