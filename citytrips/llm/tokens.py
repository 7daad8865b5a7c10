"""Encode full texts as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from citytrips.llm.arrays import (
    build_list_array,
    flatten_list_array,
    lengths_to_offsets,
)
from citytrips.llm.texts import text_slices
from citytrips.sources.files import read_text

VOCABULARY_BYTES = 48 * 1024 * 1024
TEXTS_PER_BATCH = 512
TOKEN_IDS_TYPE = pa.list_(pa.int32())

# A tokenizer with these settings lowercases, drops whitespace and splits letters from punctuation
# before applying BPE merges, so no token depends on an adjacent word.
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Sequences of these letters are unchanged by the normalizers and the Split pre-tokenizer above.
PLAIN_LETTERS = string.ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"


def is_wordwise(tokenizer_json: str) -> bool:
    """Return whether encoding word by word gives the same token ids as encoding the whole text."""
    config = json.loads(tokenizer_json)
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        (config["normalizer"] or {}).get("normalizers") == WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == WORDWISE_PRE_TOKENIZERS
        and all(
            token.startswith("<") and token.split() == [token] for token in added_tokens
        )
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    chunks = [pa.array([], TOKEN_IDS_TYPE)]
    for batch in text_slices(pa.record_batch({"text": texts})):
        encodings = tokenizer.encode_batch_fast(
            batch["text"].to_pylist(), add_special_tokens=False
        )
        chunks.append(
            pa.array(
                (encoding.ids for encoding in encodings),
                TOKEN_IDS_TYPE,
                size=len(encodings),
            )
        )
    return pa.concat_arrays(chunks)


def _encode_plain(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode ``PLAIN_LETTERS`` words directly with the BPE model, which is three times faster."""
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    tokenize = tokenizer.model.tokenize
    byte_level_map = {
        ord(letter): pre_tokenize(letter)[0][0] for letter in PLAIN_LETTERS
    }
    byte_level_words = (
        word if word.isascii() else word.translate(byte_level_map)
        for word in words.to_pylist()
    )
    ids = ([token.id for token in tokenize(word)] for word in byte_level_words)
    return pa.array(ids, TOKEN_IDS_TYPE, size=len(words))


def _concat_selected_lists(
    lists: pa.ListArray, indices, offsets: np.ndarray
) -> pa.ListArray:
    """Take the lists at ``indices`` and concatenate them in groups delimited by ``offsets``."""
    values, value_offsets = flatten_list_array(lists.take(indices))
    return build_list_array(values, value_offsets[offsets])


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode words, deduplicating variants that differ by ASCII case or a trailing period or comma.

    For example, "word", "Word" and "word," share one dictionary entry, plus one for the comma.
    """
    has_period = pc.ends_with(words, ".")
    has_comma = pc.ends_with(words, ",")
    stripped = pc.if_else(
        pc.or_(has_period, has_comma), pc.utf8_slice_codeunits(words, 0, -1), words
    )
    # The dotted capital I is the only letter whose lowercase form ends in a non-letter.
    is_alpha = pc.and_not(pc.utf8_is_alpha(stripped), pc.ends_with(stripped, "İ"))
    base_words = pc.if_else(is_alpha, pc.ascii_lower(stripped), words)
    suffixes = pc.if_else(
        is_alpha, pc.if_else(has_period, ".", pc.if_else(has_comma, ",", "")), ""
    )
    pieces = pa.concat_arrays([base_words, suffixes]).dictionary_encode()
    is_plain = pc.equal(pc.utf8_ltrim(pieces.dictionary, PLAIN_LETTERS), "").to_numpy(
        False
    )
    plain = pieces.dictionary.filter(is_plain)
    non_plain = pieces.dictionary.filter(~is_plain)
    encoded_pieces = pa.concat_arrays(
        [_encode_plain(tokenizer, plain), _encode(tokenizer, non_plain)]
    )
    index_map = (
        np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain)) - 1
    )
    piece_indices = index_map[pieces.indices.to_numpy()].reshape(2, -1).T.ravel()
    return _concat_selected_lists(
        encoded_pieces, piece_indices, np.arange(0, len(piece_indices) + 1, 2)
    )


def _encode_by_word(tokenizer: Tokenizer, rows: pa.RecordBatch) -> Iterator[tuple]:
    """Encode each distinct word once, which is about five times faster than encoding the texts."""
    words = pc.ascii_split_whitespace(rows["text"])
    offsets = lengths_to_offsets(words.value_lengths().to_numpy())
    words = words.flatten().dictionary_encode()
    encoded_words = _encode_words(tokenizer, words.dictionary)
    for start in range(0, len(rows), TEXTS_PER_BATCH):
        batch_offsets = offsets[start : start + TEXTS_PER_BATCH + 1]
        ids = _concat_selected_lists(
            encoded_words,
            words.indices[batch_offsets[0] : batch_offsets[-1]],
            batch_offsets - batch_offsets[0],
        )
        yield rows.slice(start, TEXTS_PER_BATCH), ids


def map_token_ids(
    df: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    process_batch: Callable,
    schema: str,
) -> DataFrame:
    """Tokenize the ``text`` column and call ``process_batch(rows, ids, offsets)`` on each batch.

    ``eos_token_id`` is appended to the token ids of each text.
    """
    tokenizer_json = read_text(df.sparkSession, tokenizer_path)
    driver_tokenizer = Tokenizer.from_str(tokenizer_json)
    can_encode_by_word = is_wordwise(tokenizer_json)
    driver_tokenizer.no_truncation()
    driver_tokenizer.no_padding()
    # Each tokenizer instance keeps a per-thread cache, so use one instance and thread per worker.
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(driver_tokenizer)

    def encode_partition(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = broadcast_tokenizer.value
        for batch in batches:
            if can_encode_by_word:
                slices = text_slices(batch, VOCABULARY_BYTES)
                encoded = (
                    result
                    for rows in slices
                    for result in _encode_by_word(tokenizer, rows)
                )
            else:
                encoded = (
                    (rows, _encode(tokenizer, rows["text"]))
                    for rows in text_slices(batch)
                )
            for rows, id_lists in encoded:
                ids, offsets = flatten_list_array(id_lists)
                ids = np.insert(ids, offsets[1:], eos_token_id)
                yield process_batch(rows, ids, offsets + np.arange(len(offsets)))

    return df.mapInArrow(encode_partition, schema)
