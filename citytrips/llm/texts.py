"""Vectorized byte, word and n-gram operations on Arrow text columns.

No Python object is created per word. Words and n-gram windows are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citytrips.llm.arrays import (
    GOLDEN_RATIO_64,
    batch_ranges,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

SLICE_BYTES = 512 * 1024
BYTE_MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)


def flatten_to_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary column."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and row offsets; the inverse of ``flatten_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def text_slices(
    rows: pa.Table | pa.RecordBatch, target_bytes: int = SLICE_BYTES
) -> Iterator:
    """Yield slices of whole rows with about ``target_bytes`` of ``text`` to limit memory use."""
    lengths = pc.binary_length(rows["text"]).fill_null(0).to_numpy()
    for start, end in batch_ranges(lengths_to_offsets(lengths + 64), target_bytes):
        yield rows.slice(start, end - start)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span. Spans must be non-empty."""
    blocks = uint64_windows(data)
    hashes = blocks[starts] & BYTE_MASKS[np.minimum(lengths, 8)]
    hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) >> 3
    block_offsets = concat_ranges(1, n_tail_blocks) << 3
    block_lengths = np.minimum(
        np.repeat(lengths[long_spans], n_tail_blocks) - block_offsets, 8
    )
    tail_blocks = (
        blocks[np.repeat(starts[long_spans], n_tail_blocks) + block_offsets]
        & BYTE_MASKS[block_lengths]
    )
    tail_blocks = mix64(tail_blocks + block_offsets.view(np.uint64) * GOLDEN_RATIO_64)
    hashes[long_spans] += np.add.reduceat(
        tail_blocks, lengths_to_offsets(n_tail_blocks)[:-1]
    )
    return mix64(hashes)


def white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, and tab through carriage return."""
    return (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)


def space_or_punctuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of non-alphanumeric ASCII and the Unicode punctuation U+2000 to U+203F."""
    mask = (data < 0x80) & ((data | 0x20) - ord("a") >= 26) & (data - ord("0") >= 10)
    unicode_punct_starts = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    mask[unicode_punct_starts[:, None] + np.arange(3)] = True
    return mask


class Words:
    """The words of a text column as byte spans of ``data``, with per-text totals in ``counts``."""

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, is_separator: Callable = white_space
    ):
        self.data, self.byte_offsets = flatten_to_bytes(texts)
        in_word = ~is_separator(self.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends - self.starts)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values at each position; trailing windows are partial."""
    windows = hashes.copy()
    for shift in range(1, width):
        windows *= GOLDEN_RATIO_64
        windows[:-shift] += hashes[shift:]
    return mix64(windows)


def full_window_starts(
    offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and per-text counts of windows that fit within a single text."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), counts
