"""An FM-index over the words of one shard (Ferragina and Manzini, 2000). All methods are vectorized over queries."""

from __future__ import annotations

import numpy as np

from reelrank.llm.buffers import lengths_to_offsets, concat_ranges

# Suffix array sampling interval, in text positions. Locating an occurrence takes fewer steps than this.
SAMPLE_STEP = 8


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the text's suffixes in sorted order. The last symbol must be the unique minimum.

    Uses prefix doubling: each pass doubles the compared prefix length and sorts only the suffixes that are still tied.
    """
    size = len(text)
    rank = text.astype(np.int64)
    order = np.arange(size)
    tied = np.arange(size)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + prefix_length, mode="clip")
        sort_indices = np.argsort(keys)
        keys = keys[sort_indices]
        suffixes = suffixes[sort_indices]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        prefix_length *= 2
    return order


class BitVector:
    """A bit vector with a cumulative popcount per 64-bit word, for constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A balanced wavelet tree stored as one bit vector per level, with the nodes of each level concatenated."""

    def __init__(self, symbols: np.ndarray):
        depth = int(symbols.max()).bit_length()
        self._smaller = lengths_to_offsets(np.bincount(symbols, minlength=1 << depth))
        self._levels = {}
        for shift in reversed(range(depth)):
            nodes = (symbols >> shift).astype(
                np.min_scalar_type((1 << depth - shift) - 1)
            )
            self._levels[shift] = BitVector(nodes & 1 != 0)
            if shift:
                symbols = symbols[np.argsort(nodes, kind="stable")]

    def __len__(self) -> int:
        return int(self._smaller[-1])

    def sorted_place(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the LF mapping: the count of smaller symbols in the sequence plus equal ones before the position.

        ``symbols`` defaults to the symbol stored at each position.
        """
        node = node_start = np.zeros_like(positions)
        for shift, bits in self._levels.items():
            is_right_child = (
                bits[positions] if symbols is None else symbols >> shift & 1
            )
            n_ones = bits.rank(positions) - bits.rank(node_start)
            child_offset = np.where(
                is_right_child, n_ones, positions - node_start - n_ones
            )
            node = 2 * node + is_right_child
            node_start = self._smaller[node << shift]
            positions = node_start + child_offset
        return positions


class FmIndex:
    """A text's Burrows-Wheeler transform stored in a wavelet tree, with a sampled suffix array."""

    def __init__(self, text: np.ndarray):
        """Index a non-empty sequence of positive symbols."""
        text = np.append(text, 0).astype(np.int32)
        suffixes = suffix_array(text)
        self._transform = WaveletTree(text[suffixes - 1])
        is_sampled = suffixes % SAMPLE_STEP == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all occurrences of the phrases ``symbols[end - length : end]`` as phrase indices and text positions.

        A negative symbol represents one that does not occur in the text.
        """
        lower, upper = self._search(symbols, ends, lengths)
        return np.repeat(np.arange(len(ends)), upper - lower), self._locate(
            concat_ranges(lower, upper - lower)
        )

    def _search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the suffix array range of the suffixes that start with each phrase, using backward search."""
        bounds = np.zeros((2, len(ends)), np.int64)
        bounds[1] = len(self._transform)
        active, n_matched = np.arange(len(ends)), 0
        while len(active):
            n_matched += 1
            symbol = symbols[ends[active] - n_matched]
            bounds[:, active[symbol < 0]] = 0
            active = active[symbol >= 0]
            symbol = symbol[symbol >= 0]
            bounds[:, active] = self._transform.sorted_place(bounds[:, active], symbol)
            active = active[
                (bounds[0, active] < bounds[1, active]) & (lengths[active] > n_matched)
            ]
        return bounds

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text positions of suffix array rows by following the LF mapping back to a sampled row."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_STEP):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_place(rows[~is_sampled])
        return positions
