"""Tests for hashing, tokenization, serialization, blocks, salted joins and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from citytrips.llm.arrays import HashGroups
from citytrips.llm.blocks import Blocks
from citytrips.llm.components import connected_components
from citytrips.llm.frames import SHUFFLE_RELEASE_SETTING, salted_join, stage
from citytrips.llm.parcels import pack, unpack
from citytrips.llm.texts import Words
from tests.compare import column_values
from tests.llm.corpora import to_multiset, make_documents_df, split_words

HASHES = st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1))


@settings(deadline=None, database=None)
@given(HASHES)
def test_hash_groups_sort_stably_even_if_only_low_bits_differ(hashes):
    groups = HashGroups(np.array(hashes, np.uint64))

    assert groups.order.tolist() == sorted(range(len(hashes)), key=hashes.__getitem__)
    assert groups.spread(groups.keys).tolist() == hashes


@settings(deadline=None, database=None)
@given(HASHES)
def test_pack_unpack_round_trip(hashes):
    keys = np.array(hashes, np.uint64)
    texts = pa.array([b"x" * (value % 7) for value in hashes], pa.binary())
    columns = [keys, -np.arange(len(keys)), texts, keys / 3]

    actual = unpack(pack(7, np.arange(len(keys)) // 3, "QqSd", columns), "QqSd")

    assert [column.tolist() for column in actual] == [
        column.tolist() for column in columns
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aaé\x00\x1c  \n\x0b", max_size=40)))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words(pa.array(texts, pa.string()))
    expected = [w for t in texts for w in split_words(t)]

    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    pairs = set(zip(expected, words.hashes(), strict=True))
    assert len(pairs) == len(set(expected)) == len(set(words.hashes()))


def test_stage_writes_to_checkpoint_dir_and_preserves_session_config(spark):
    staged_df = stage(spark.range(5), "numbers")

    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in staged_df.inputFiles()
    )
    assert spark.conf.get(SHUFFLE_RELEASE_SETTING) == "false"


def test_duplicate_rows_do_not_skew_blocks(spark):
    rows = [(n, f"text {n}") for n in range(1000)] + [(None, "text again")] * 500
    blocks = Blocks.of_documents(make_documents_df(spark, rows), block_bytes=5000)

    columns = ["doc_id", "text", "block"]
    schema = "doc_id long, text string, block long"
    actual = blocks.map(lambda _, block: block.select(columns), schema).collect()

    assert to_multiset(row[:2] for row in actual) == to_multiset(rows)
    assert (
        np.bincount([row.block for row in actual]).max() < 2 * len(rows) / blocks.count
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    configure({"spark.sql.shuffle.partitions": "16"})
    skewed_df = spark.range(3000).selectExpr("id", "if(id < 2900, 0, id) AS key")

    joined_df = salted_join(skewed_df, spark.range(2950).toDF("key"), "key", "id")

    partition_sizes = column_values(
        joined_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 2950 and max(partition_sizes) < 900


@pytest.mark.parametrize("bucket_links", [40, 1000])
def test_connected_components_of_path_and_star_graphs(spark, bucket_links):
    chain = random.Random(1).sample(range(-5, 35), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, n) for n in range(100, 170)),
        (7, None),
    ]

    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long"), bucket_links
    )

    expected = [(n, -5) for n in range(-4, 35)] + [
        (n, 100) for n in (*range(101, 170), 999)
    ]
    assert sorted(actual.collect()) == expected
