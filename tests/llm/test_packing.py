"""Tests for tokenization (against direct tokenizer output) and sequence packing round trips."""

import random
import zlib
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from tokenizers import Tokenizer

from citytrips.llm.packing import (
    PIECE_SCHEMA,
    UNPLACED,
    EvolutionSettings,
    best_fit,
    build_sequences,
    packing_cost,
    assign_pools,
    evolve,
    pack_documents,
)
from citytrips.llm.queries import default_tokenizer_path, packed_sequences, read_table
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    random_text,
    with_edge_case_rows,
)

# Synthetic fragments that exercise edge cases in tokenizer normalisation and splitting.
TEXT_FRAGMENTS = [
    *"aBJst éßÉ.,'1\n\ť Σİ中\x00\x1c😀",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'ll",
]


def tokenizer_file(name):
    return str(Path(urlparse(default_tokenizer_path()).path).with_name(name))


def expected_pieces(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = np.array(ids[start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(piece_tokens), zlib.crc32(
                piece_tokens
            )


def sequence_token_counts(plan):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = {}
    for piece in sorted(plan, key=lambda piece: piece.offset):
        assert piece.offset == token_counts.get(piece.sequence_id, 0)
        token_counts[piece.sequence_id] = piece.offset + piece.length
    return list(token_counts.values())


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    lengths = np.array([5, 7, 9, 3, 6])
    bins = np.array([0, 2, 4, UNPLACED, UNPLACED])

    assert best_fit(lengths, bins, np.array([3, 4]), 10).tolist() == [0, 1, 2, 1, 3]


def test_evolution_beats_best_fit_decreasing_on_adversarial_input():
    lengths = np.repeat([51, 27, 26, 23], [6, 6, 6, 12])
    greedy = best_fit(lengths, np.full(30, UNPLACED), np.arange(30), 100)
    initial_population = evolve(
        lengths, [], 100, EvolutionSettings(children=0), np.random.default_rng(0)
    )

    best, *_ = evolve(
        lengths,
        initial_population,
        100,
        EvolutionSettings(children=300),
        np.random.default_rng(0),
    )

    assert np.bincount(best, lengths).max() <= 100
    assert packing_cost(lengths, best) < packing_cost(lengths, initial_population[0])
    assert packing_cost(lengths, best)[0] < packing_cost(lengths, greedy)[0] == 11


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_packing(spark, name):
    rng, path = random.Random(1), tokenizer_file(name)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(300)
    ]
    rows = with_edge_case_rows([*texts, random_text(900, 1), "a " * 127, "a " * 128])
    docs = make_documents_df(spark, rows)

    plan = pack_documents(
        docs, path, 128, settings=EvolutionSettings(pool_pieces=200, children=4)
    )

    pieces = plan.collect()
    sequences = build_sequences(docs, plan, path, 128).collect()
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(
        expected_pieces(rows, path, 128)
    )
    assert max(sequence_token_counts(pieces)) == 128
    ids = {
        sequence.sequence_id: np.array(sequence.ids, "<u4") for sequence in sequences
    }
    for piece in pieces:
        assert (
            zlib.crc32(ids[piece.sequence_id][piece.offset :][: piece.length])
            == piece.ids_crc32
        )


def test_duplicate_pieces_do_not_skew_pools(spark):
    pieces = [(n, 0, 0, 5, n) for n in range(1000)] + [(None, 0, 0, 1, 7)] * 500

    pools = assign_pools(
        spark.createDataFrame(pieces, PIECE_SCHEMA), pool_pieces=100
    ).collect()

    assert to_multiset(
        piece for pool in pools for piece in pool.members
    ) == to_multiset(pieces)
    assert max(len(pool.members) for pool in pools) < 150


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(make_documents_df(spark, []), default_tokenizer_path()).collect()
        == []
    )


def test_packing_job_packs_all_tokens_with_near_optimal_sequence_count(
    spark, smallest_dir
):
    rows = (
        read_table(spark, smallest_dir, "documents").select("doc_id", "text").collect()
    )

    pieces = packed_sequences(spark, smallest_dir).collect()

    expected = expected_pieces(rows, tokenizer_file("word_bpe_49k.json"), 4096)
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(expected)
    token_counts = sequence_token_counts(pieces)
    assert (
        max(token_counts) <= 4096 and len(token_counts) <= sum(token_counts) / 4096 + 2
    )
