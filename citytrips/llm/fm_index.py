"""An FM-index over integer symbols, with search vectorized across thousands of texts.

The index stores neither the text nor its suffix array. It holds only the Burrows-Wheeler transform,
as the bit vectors of a compressed wavelet tree, and the longest common prefix (LCP) array, which
lets a failed search fall back to a shorter match (Ohlebusch, Gog and Kuegel, 2010).
"""

from __future__ import annotations

import numpy as np

from citytrips.llm.arrays import HashGroups, lengths_to_offsets

END = 0


class BitVector:
    """A packed bit vector with a precomputed rank at the start of each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ranks = lengths_to_offsets(np.bitwise_count(self._words)).astype(np.int32)
        self.size, self._zeros = len(bits), len(bits) - int(self._ranks[-1])

    def follow(self, bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each position into the given bit's side of a stable partition with zeros first."""
        word_idx = positions >> 6
        low_mask = ((1 << (positions & 63)) - 1).view(np.uint64)
        ones = self._ranks.take(word_idx) + np.bitwise_count(
            self._words.take(word_idx) & low_mask
        )
        zeros = positions - ones
        return zeros + bits * (self._zeros + ones - zeros)


class WaveletTree:
    """A level-wise wavelet tree, compressed by giving frequent symbols shorter codes.

    The code of the r-th most frequent symbol is a short header encoding the bit length of r,
    followed by the bits of r. The headers sort the longest codes first, and all codes end on the
    last level, so each deeper level covers a longer prefix of the sequence.
    """

    def __init__(self, symbols: np.ndarray):
        rank = np.argsort(np.argsort(-np.bincount(symbols), kind="stable")) + 1
        rank_bits = np.frexp(rank)[1].astype(np.int64) - 1
        head_bits = int(rank_bits.max()).bit_length()
        skipped_levels = rank_bits.max() - rank_bits
        self._paths = skipped_levels | (rank - (1 << rank_bits)) << (
            head_bits + skipped_levels
        )
        self._head_bits = head_bits
        self._resumes = (head_bits + skipped_levels).astype(np.uint8)
        self.levels, codes = [], self._paths[symbols]
        level_sizes = np.cumsum(np.bincount(self._resumes[symbols]))
        for level in range(self._resumes.max()):
            level_codes = codes if level < head_bits else codes[: level_sizes[level]]
            bits = level_codes & (1 << level) > 0
            self.levels.append(BitVector(bits))
            level_codes[:] = np.concatenate(
                [level_codes.compress(~bits), level_codes.compress(bits)]
            )

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each symbol's leaf offset plus its rank (occurrences before the position)."""
        order = np.argsort(self._resumes[symbols], kind="stable")
        symbols = symbols[order]
        cursors = positions.take(order, axis=-1)
        codes = self._paths[symbols]
        resume_levels = self._resumes[symbols]
        for level, vector in enumerate(self.levels):
            n_active = (
                len(codes)
                if level < self._head_bits
                else np.count_nonzero(resume_levels <= level)
            )
            cursors[..., :n_active] = vector.follow(
                codes[:n_active] >> level & 1, cursors[..., :n_active]
            )
        leaf_positions = np.empty_like(cursors)
        leaf_positions[..., order] = cursors
        return leaf_positions


class MinTree:
    """A range-minimum segment tree over small integers. The first value must be zero."""

    def __init__(self, values: np.ndarray):
        self._leaves = width = 1 << len(values).bit_length()
        self._tree = np.zeros(2 * width, np.min_scalar_type(values.max()))
        self._tree[width : width + len(values)] = values
        while width := width // 2:
            children = self._tree[2 * width : 4 * width]
            self._tree[width : 2 * width] = np.minimum(children[::2], children[1::2])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._tree[self._leaves + positions]

    def nearest_below(
        self, positions: np.ndarray, bounds: np.ndarray, step: int
    ) -> np.ndarray:
        """Find the first position, going left (-1) or right (1), with a value below the bound.

        Bounds must be positive.
        """
        tree = self._tree
        nodes = positions + self._leaves
        near_side = int(step < 0)
        ascending = np.arange(len(nodes))
        while len(ascending := ascending[tree[nodes[ascending]] >= bounds[ascending]]):
            adjacent = nodes[ascending] + step
            nodes[ascending] = adjacent >> (adjacent & 1 == near_side)
        descending = np.arange(len(nodes))
        while len(descending := descending[nodes[descending] < self._leaves]):
            near_child = 2 * nodes[descending] + near_side
            nodes[descending] = near_child + step * (
                tree[near_child] >= bounds[descending]
            )
        return nodes - self._leaves


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix and LCP arrays by prefix doubling, treating each ``END`` as distinct."""
    end_counts = np.cumsum(symbols == END)
    ranks = [
        np.where(symbols == END, end_counts, end_counts[-1] + symbols).astype(np.uint32)
    ]
    rank_bits = max(len(symbols), int(ranks[0].max())).bit_length()
    while True:
        step = 1 << len(ranks) - 1
        rank = ranks[-1].astype(np.uint64)
        pairs = rank << rank_bits
        pairs[:-step] |= rank[step:]
        groups = HashGroups(pairs << 64 - 2 * rank_bits)
        if len(groups.keys) == len(symbols):
            break
        ranks.append(groups.spread(np.arange(len(groups.keys), dtype=np.uint32)))
    prev_pos = groups.order[:-1].copy()
    curr_pos = groups.order[1:].copy()
    for level in reversed(range(len(ranks))):
        advance = (ranks[level].take(prev_pos) == ranks[level].take(curr_pos)) * (
            1 << level
        )
        prev_pos += advance
        curr_pos += advance
    return groups.order, np.append(0, curr_pos - groups.order[1:])


class FMIndex:
    """An FM-index over texts of positive integer symbols, each terminated by ``END``."""

    def __init__(self, symbols: np.ndarray):
        suffix_array, lcp = _build_suffix_array(symbols)
        self._size = len(symbols)
        self._shared = MinTree(lcp)
        self._transform = WaveletTree(symbols[suffix_array - 1])
        alphabet = np.arange(symbols.max() + 1)
        leaf_offsets = self._transform.descend(alphabet, np.zeros_like(alphabet))
        self._shift = lengths_to_offsets(np.bincount(symbols))[:-1] - leaf_offsets

    def _extend(self, symbols: np.ndarray, intervals: np.ndarray) -> np.ndarray:
        """Run one backward search step on the ranges from ``intervals[0]`` to ``intervals[1]``."""
        in_alphabet = (symbols > END) & (symbols < len(self._shift))
        symbols = symbols * in_alphabet
        return (
            self._transform.descend(symbols, intervals) + self._shift[symbols]
        ) * in_alphabet

    def _shorten(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP intervals and their match lengths."""
        depth = np.maximum(self._shared[intervals[0]], self._shared[intervals[1]])
        parents = np.tile([[0], [self._size]], len(depth))
        non_root = np.flatnonzero(depth)
        for side, step in enumerate((-1, 1)):
            parents[side, non_root] = self._shared.nearest_below(
                intervals[side, non_root], depth[non_root], step
            )
        return parents, depth

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, min_occurrences: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of each text.

        A match must occur in the index at least as often as its text's ``min_occurrences`` entry.
        """
        statistics = np.zeros(len(symbols), np.int64)
        cursor = offsets[1:] - 1
        intervals = np.tile([[0], [self._size]], len(cursor))
        match_lengths = np.zeros_like(cursor)
        active = np.arange(len(cursor))
        while len(active := active[cursor[active] >= offsets[active]]):
            extended = self._extend(
                symbols[cursor[active]], intervals.take(active, axis=1)
            )
            is_match = extended[1] - extended[0] >= min_occurrences[active]
            needs_fallback = ~is_match & (match_lengths[active] > 0)
            intervals[:, active[is_match]] = extended[:, is_match]
            match_lengths[active[is_match]] += 1
            retrying = active[needs_fallback]
            advancing = active[~needs_fallback]
            intervals[:, retrying], match_lengths[retrying] = self._shorten(
                intervals[:, retrying]
            )
            statistics[cursor[advancing]] = match_lengths[advancing]
            cursor[advancing] -= 1
        return statistics
