"""Top-k search within a single shard of candidates that fits in a task's memory."""

from __future__ import annotations

import math

import numpy as np

from reelrank.kernels.cells import (
    compute_cell_lower_bounds,
    compute_cell_margins,
    assign_cells,
    fit_centroids,
)
from reelrank.kernels.measures import FLOAT_TOLERANCE, Measure

# Scores are rounded to nine decimal places; ties are broken by the lower id.
SCORE_SCALE = 1e9
TILE_SIZE = 512
_MIN_CELL_SIZE = 64
# Maximum number of candidates or pairs whose vectors are gathered in one batch.
_ROWS_PER_BATCH = 1 << 14


def choose_cell_count(n_candidates: int, chunk_size: int, measure: Measure) -> int:
    """Choose the number of cells. For weighted measures, a cell spans several chunks in descending weight order."""
    n_chunks = n_candidates // chunk_size
    return 1 + (math.isqrt(n_chunks // 4) if measure.weighted else n_chunks)


def compute_cell_upper_bounds(
    queries: np.ndarray,
    centroids: np.ndarray,
    measure: Measure,
    margins: np.ndarray | None = None,
):
    """Return each query's cell and an upper bound on its closeness to a unit-weight candidate in each cell."""
    query_cells, min_distances = compute_cell_lower_bounds(
        measure.points(queries), centroids, measure.power, margins
    )
    return (
        query_cells,
        measure.ceiling(min_distances) * measure.weights(queries)[:, None],
    )


def compute_entry_threshold(
    floor: np.ndarray, loses_tie: np.ndarray | bool
) -> np.ndarray:
    """Return the closeness needed to displace the last entry of a top-k list, whose score is ``floor``."""
    return (
        floor + (loses_tie - 0.5) / SCORE_SCALE - FLOAT_TOLERANCE * (1 + np.abs(floor))
    )


def _batch_slices(count: int) -> list[slice]:
    return [
        slice(start, start + _ROWS_PER_BATCH)
        for start in range(0, count, _ROWS_PER_BATCH)
    ]


def _round_scores(closeness: np.ndarray) -> np.ndarray:
    return (
        np.copysign(np.floor(np.abs(closeness) * SCORE_SCALE + 0.5), closeness)
        / SCORE_SCALE
    )


class TopKBuffer:
    """Running top ``k`` candidates per query, with the score threshold (``floor``) that a new candidate must beat."""

    def __init__(self, k: int, floor: np.ndarray, floor_id: np.ndarray):
        self.k = k
        self.floor = floor.copy()
        self.floor_id = floor_id.copy()
        self._entries = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._unsettled = 0

    def offer(self, rows: np.ndarray, ids: np.ndarray, closeness: np.ndarray) -> None:
        """Add candidates for the given query rows. Sorting is deferred until enough candidates are buffered."""
        self._entries.append((rows, ids, _round_scores(closeness)))
        self._unsettled += len(rows)
        if self._unsettled > 2 * self.k * len(self.floor):
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Truncate each query's candidates to the top ``k`` and return their query rows, ids, closeness and ranks."""
        rows, ids, closeness = map(np.concatenate, zip(*self._entries))
        order = np.lexsort((ids, -closeness, rows))
        sizes = np.bincount(rows)
        ranks = np.arange(1, len(rows) + 1) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        kth_idx = order[ranks == self.k]
        top_idx = order[ranks <= self.k]
        self.floor[rows[kth_idx]], self.floor_id[rows[kth_idx]] = (
            closeness[kth_idx],
            ids[kth_idx],
        )
        self._entries, self._unsettled = [
            (rows[top_idx], ids[top_idx], closeness[top_idx])
        ], 0
        return *self._entries[0], ranks[ranks <= self.k]


class TileIndex:
    """Index that splits each cell's candidates into tiles, so a query can skip tiles that cannot affect its top k."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, cells: np.ndarray, measure: Measure
    ):
        weights = measure.weights(vectors)
        self.measure = measure
        self.pairs_scored = 0
        order = np.lexsort((ids, -weights, cells))
        self._ids = ids[order]
        self._cells = cells[order]
        self._weights = weights[order]
        self._by_id = np.argsort(self._ids)
        self._terms = np.empty(
            (len(ids), measure.candidate_terms(vectors[:1]).shape[1])
        )
        for batch in _batch_slices(len(ids)):
            self._terms[batch] = measure.candidate_terms(vectors[order[batch]])
        self._vectors = self._terms[:, : vectors.shape[1]]
        offset_in_cell = np.arange(len(ids)) - np.searchsorted(self._cells, self._cells)
        starts = np.flatnonzero(offset_in_cell % TILE_SIZE == 0)
        # Visit every cell's first tile before any second tile: high weights and low ids raise the thresholds early.
        self._tiles = sorted(
            zip(offset_in_cell[starts], starts, [*starts[1:], len(ids)])
        )

    def search_cells(
        self,
        queries: np.ndarray,
        top_k: TopKBuffer,
        excluded_rows: np.ndarray,
        excluded_ids: np.ndarray,
        query_cells: np.ndarray,
        upper_bounds: np.ndarray,
    ) -> None:
        """Add every candidate that may qualify to ``top_k``, except for the excluded (query row, id) pairs.

        ``query_cells`` and ``upper_bounds`` are as returned by `compute_cell_upper_bounds`. A query skips any cell
        whose upper bound is NaN.
        """
        measure, k = self.measure, top_k.k
        query_terms = measure.query_terms(queries)
        excluded_rows, excluded_positions = self._locate(excluded_rows, excluded_ids)

        def score_tile(rows: np.ndarray, start: int, stop: int) -> np.ndarray:
            """Return score upper bounds for the sorted query ``rows`` against one tile; -inf for excluded pairs."""
            scores = query_terms[rows] @ self._terms[start:stop].T
            self.pairs_scored += scores.size
            in_tile = slice(*np.searchsorted(excluded_positions, (start, stop)))
            row = np.searchsorted(rows, excluded_rows[in_tile]) % len(rows)
            matched = rows[row] == excluded_rows[in_tile]
            scores[row[matched], excluded_positions[in_tile][matched] - start] = -np.inf
            return scores

        # Initialize each query's threshold from the first tile of its own cell.
        for offset_in_cell, start, stop in self._tiles:
            rows = np.flatnonzero(
                (query_cells == self._cells[start]) & np.isneginf(top_k.floor)
            )
            if offset_in_cell == 0 and stop - start >= k and len(rows):
                scores = score_tile(rows, start, stop)
                top_idx = np.argpartition(scores, -k)[:, -k:]
                has_k_candidates = (
                    np.take_along_axis(scores, top_idx, axis=1).min(axis=1) > -np.inf
                )
                rows, top_idx = (
                    rows[has_k_candidates],
                    start + top_idx[has_k_candidates],
                )
                closeness = measure.closeness(
                    queries[rows.repeat(k)], self._vectors[top_idx.ravel()]
                )
                top_k.floor[rows] = _round_scores(closeness).reshape(-1, k).min(axis=1)
                top_k.floor_id[rows] = self._ids[top_idx].max(axis=1)

        for _, start, stop in self._tiles:
            threshold = compute_entry_threshold(
                top_k.floor, self._ids[start:stop].min() > top_k.floor_id
            )
            rows = np.flatnonzero(
                upper_bounds[:, self._cells[start]] * self._weights[start] > threshold
            )
            if len(rows):
                scores, cutoff = score_tile(rows, start, stop), measure.screen_level(
                    threshold[rows]
                )
                hit_rows = np.flatnonzero(scores.max(axis=1) > cutoff)
                row, column = np.divmod(
                    np.flatnonzero(scores[hit_rows] > cutoff[hit_rows, None]),
                    stop - start,
                )
                for batch in _batch_slices(len(row)):
                    query_idx = rows[hit_rows[row[batch]]]
                    pos = start + column[batch]
                    top_k.offer(
                        query_idx,
                        self._ids[pos],
                        measure.closeness(queries[query_idx], self._vectors[pos]),
                    )

    def _locate(
        self, rows: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows and index positions of the (row, id) pairs whose id is in this shard, sorted by position."""
        positions = self._by_id[
            np.searchsorted(self._ids[self._by_id], ids) % len(self._ids)
        ]
        matches = np.flatnonzero(self._ids[positions] == ids)
        matches = matches[np.argsort(positions[matches])]
        return rows[matches], positions[matches]


class ShardIndex(TileIndex):
    """Exact search index that clusters a shard's candidates into its own cells."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, measure: Measure):
        points = measure.points(vectors)
        cell_size = (
            TILE_SIZE
            if measure.weighted
            else min(TILE_SIZE, max(_MIN_CELL_SIZE, math.isqrt(len(ids))))
        )
        self._centres = fit_centroids(
            points, choose_cell_count(len(ids), cell_size, measure)
        )
        cells = assign_cells(points, self._centres)
        del points
        super().__init__(ids, vectors, cells, measure)
        self._clearance = np.zeros((len(self._centres), len(self._centres)))
        for offset_in_cell, start, stop in self._tiles:
            cell = self._cells[start]
            margins = compute_cell_margins(
                measure.points(self._vectors[start:stop]), cell, self._centres
            )
            self._clearance[:, cell] = (
                np.minimum(margins, self._clearance[:, cell])
                if offset_in_cell
                else margins
            )

    def search(
        self,
        queries: np.ndarray,
        top_k: TopKBuffer,
        excluded_rows: np.ndarray,
        excluded_ids: np.ndarray,
    ) -> None:
        """Run an exact `search_cells`, pruning only candidates that provably cannot enter the top k."""
        bounds = compute_cell_upper_bounds(
            queries, self._centres, self.measure, self._clearance
        )
        self.search_cells(queries, top_k, excluded_rows, excluded_ids, *bounds)
