"""NumPy idioms for ragged and hashed data inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one, so that all their bits look random."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where each of several consecutive pieces starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = lengths
    return np.cumsum(offsets, out=offsets)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For every element of consecutive pieces, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the integers or flags between consecutive offsets; 0 for an empty piece."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any column differs from its previous row."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def batch_ranges(offsets: np.ndarray, weight: int) -> Iterator[tuple[int, int]]:
    """Cut consecutive pieces into ranges of about ``weight``; a heavier piece stands alone."""
    first = 0
    while first < len(offsets) - 1:
        last = max(
            first + 1,
            int(np.searchsorted(offsets, offsets[first] + weight, "right")) - 1,
        )
        yield first, last
        first = last


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that half-open spans cover, in order. Spans that touch are merged."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def match_indices(
    keys: np.ndarray, ordered: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of equal values, all below ``size``, in any array and in a sorted one."""
    counts = np.bincount(ordered, minlength=size)
    return segment_ids(counts[keys]), concat_ranges(
        lengths_to_offsets(counts)[keys], counts[keys]
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated values of a list column without nulls, and the offsets of its rows."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def build_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """The inverse of ``list_values``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


class HashGroups:
    """Equal 64-bit hashes brought together; ``keys`` are the distinct ones, in order."""

    def __init__(self, hashes: np.ndarray):
        # Sorting numbers is several times faster than sorting indices, so the index rides in the
        # low bits. A second, nearly idle sort settles the hashes that differ only in those bits.
        bits = max(len(hashes) - 1, 1).bit_length()
        tagged = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
        tagged.sort()
        self.order = (tagged & np.uint64((1 << bits) - 1)).view(np.int64)
        ordered = hashes[self.order]
        if (ordered[1:] < ordered[:-1]).any():
            settled = np.argsort(ordered, kind="stable")
            self.order = self.order[settled]
            ordered = ordered[settled]
        self.starts = run_starts(ordered)
        self.keys = ordered[self.starts]
        self.sizes = np.diff(self.starts, append=len(hashes))

    def reduce(self, combine: np.ufunc, values: np.ndarray) -> np.ndarray:
        """One value per key, combined from one value per hash."""
        return combine.reduceat(values[self.order], self.starts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """One value per hash, copied from one value per key."""
        spread = np.empty(len(self.order), values.dtype)
        spread[self.order] = np.repeat(values, self.sizes)
        return spread
