"""Vectorized byte-pair merging of words that are first split at forced boundaries.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so the text on either side can be
encoded independently without changing the result. The resulting fragments are shorter than words and repeat more often.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from reelrank.llm.buffers import (
    to_byte_buffer,
    concat_list_groups,
    from_byte_buffer,
    build_list_array,
    lengths_to_offsets,
)

# Fragments up to this length are batched by length and merged as a matrix. Longer ones use a heap.
_MAX_MATRIX_FRAGMENT_BYTES = 48


def build_boundary_table(tokens: Iterable[bytes]) -> np.ndarray:
    """Return a 256x256 lookup table marking the byte pairs that do not occur in any token."""
    is_boundary = np.ones((256, 256), bool)
    for first, second in {pair for token in tokens for pair in zip(token, token[1:])}:
        is_boundary[first, second] = False
    return is_boundary


def split_at_boundaries(
    strings: pa.Array, boundaries: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split strings at the marked byte pairs. Return the non-empty segments and each string's offset into them."""
    data, offsets = to_byte_buffer(strings)
    is_split = np.ones(len(data) + 1, bool)
    is_split[1:-1] = boundaries.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_split[offsets] = True
    split_points = np.flatnonzero(is_split)
    return from_byte_buffer(data, split_points), np.searchsorted(split_points, offsets)


class MergeRules:
    """BPE merge rules. The lowest-ranked pair in a fragment is merged first, with ties going to the leftmost."""

    def __init__(
        self, rules: np.ndarray, byte_ids: np.ndarray, tokens: Iterable[bytes]
    ):
        """``rules`` has rows of (left, right, merged) ids. ``byte_ids`` has two rows: word-internal and word-final."""
        self._byte_ids = byte_ids
        self._boundaries = build_boundary_table(tokens)
        self._merged = rules[:, 2]
        self._no_rule = len(rules)
        pair_keys = rules[:, 0] << 32 | rules[:, 1]
        order = np.argsort(pair_keys)
        self._pairs, self._ranks = np.append(
            pair_keys[order], np.iinfo(np.int64).max
        ), np.append(order, self._no_rule)
        self._rank_of = dict(zip(pair_keys.tolist(), range(len(rules))))

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, merging each distinct fragment only once."""
        fragments, word_offsets = split_at_boundaries(words, self._boundaries)
        dict_encoded = fragments.dictionary_encode()
        fragment_keys = 2 * dict_encoded.indices.to_numpy().astype(np.int64)
        fragment_keys[word_offsets[1:] - 1] += 1
        fragment_keys, inverse_indices = np.unique(fragment_keys, return_inverse=True)

        data, offsets = to_byte_buffer(dict_encoded.dictionary.take(fragment_keys // 2))
        symbols = self._byte_ids[0, data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._byte_ids[fragment_keys % 2, data[last_indices]]
        token_counts = self._merge_in_place(symbols, offsets[:-1], np.diff(offsets))
        is_token = np.arange(len(symbols)) < np.repeat(
            offsets[:-1] + token_counts, np.diff(offsets)
        )
        encoded = build_list_array(
            symbols[is_token].astype(np.int32), lengths_to_offsets(token_counts)
        )
        return concat_list_groups(encoded.take(inverse_indices), word_offsets)

    def _merge_in_place(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Write each fragment's merged tokens to the start of its slice of ``symbols`` and return the token counts."""
        counts = lengths.copy()
        for fragment_id in np.flatnonzero(lengths > _MAX_MATRIX_FRAGMENT_BYTES):
            fragment = symbols[
                starts[fragment_id] : starts[fragment_id] + lengths[fragment_id]
            ]
            tokens = self._merge_long(fragment)
            fragment[: len(tokens)], counts[fragment_id] = tokens, len(tokens)

        # Each merge shortens a fragment by one symbol, so it carries over to the next narrower matrix.
        active_ids = np.empty(0, np.int64)
        matrix = np.empty((0, _MAX_MATRIX_FRAGMENT_BYTES), np.int64)
        ranks = matrix[:, 1:]
        for width in range(_MAX_MATRIX_FRAGMENT_BYTES, 1, -1):
            new_ids = np.flatnonzero(lengths == width)
            new_rows = symbols[starts[new_ids, None] + np.arange(width)]
            active_ids = np.concatenate([active_ids, new_ids])
            matrix = np.concatenate([matrix, new_rows])
            ranks = np.concatenate(
                [ranks, self._rank(new_rows[:, :-1], new_rows[:, 1:])]
            )
            done = ranks.min(axis=1) == self._no_rule
            (
                symbols[starts[active_ids[done], None] + np.arange(width)],
                counts[active_ids[done]],
            ) = (matrix[done], width)
            active_ids, (matrix, ranks) = active_ids[~done], self._merge_once(
                matrix[~done], ranks[~done]
            )
        symbols[starts[active_ids]], counts[active_ids] = matrix[:, 0], 1
        return counts

    def _merge_once(
        self, matrix: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply one merge to each row and return the updated symbols and adjacent-pair ranks."""
        rows = np.arange(len(matrix))
        merge_pos = ranks.argmin(axis=1)
        is_before_merge = np.arange(ranks.shape[1]) < merge_pos[:, None]
        matrix = np.where(is_before_merge, matrix[:, :-1], matrix[:, 1:])
        matrix[rows, merge_pos] = self._merged[ranks[rows, merge_pos]]
        ranks = np.where(is_before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
        for pair_pos in (merge_pos - 1, merge_pos):
            in_bounds = (pair_pos >= 0) & (pair_pos < ranks.shape[1])
            valid_rows = rows[in_bounds]
            pair_pos = pair_pos[in_bounds]
            ranks[valid_rows, pair_pos] = self._rank(
                matrix[valid_rows, pair_pos], matrix[valid_rows, pair_pos + 1]
            )
        return matrix, ranks

    def _merge_long(self, fragment: np.ndarray) -> list[int]:
        symbols = [
            *fragment.tolist(),
            -1,
        ]  # The trailing -1 is the sentinel for both ends of the linked list.
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        ranks = self._rank(fragment[:-1], fragment[1:]).tolist()
        heap = sorted(
            rank << 32 | pos for pos, rank in enumerate(ranks) if rank != self._no_rule
        )
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            right = next_pos[pos]
            if self._rank_of.get(symbols[pos] << 32 | symbols[right]) != rank:
                continue
            symbols[pos], symbols[right] = int(self._merged[rank]), -1
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (
                    rank := self._rank_of.get(symbols[left] << 32 | symbols[right])
                ) is not None:
                    heapq.heappush(heap, rank << 32 | left)
        return [symbol for symbol in symbols if symbol >= 0]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], self._no_rule
        )
