"""Batched non-negative ridge regression, with one problem per id.

An id's *moments* are the sum of ``outer(z, z)`` over its ratings, where ``z`` is the fixed side's factor vector
with the rating appended. Moments are additive across tasks and batches, and suffice to solve for the id's factors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_MAX_PADDING_RATIO = 1.25
_GATHER_ROWS = 1 << 12
_GROUPS_PER_BATCH = 2_048
_BLOCK_PIVOTS, _MAX_PIVOTS = 8, 100_000


class RatingGroups(NamedTuple):
    """Rated pairs in contiguous groups by key. Each pair aggregates ``counts`` ratings, averaged in ``means``."""

    keys: np.ndarray
    sizes: np.ndarray
    squares: (
        np.ndarray
    )  # Sum of squared ratings per group; deriving it from the pair means would underestimate it.
    partners: np.ndarray
    counts: np.ndarray
    means: np.ndarray

    @classmethod
    def of(
        cls,
        keys: np.ndarray,
        partners: np.ndarray,
        counts: np.ndarray,
        totals: np.ndarray,
        squares: np.ndarray,
    ) -> RatingGroups:
        """Group pairs by key. ``partners`` are row indices into the fixed factors; the rest are per-pair aggregates."""
        order = np.argsort(keys, kind="stable")
        keys, starts, sizes = np.unique(
            keys[order], return_index=True, return_counts=True
        )
        squares = np.add.reduceat(squares[order], starts)
        partners = partners[order].astype(np.int32)
        return cls(
            keys, sizes, squares, partners, counts[order], (totals / counts)[order]
        )

    def moments(
        self, vectors: np.ndarray, ranks: Sequence[int]
    ) -> Iterator[tuple[slice, np.ndarray, list]]:
        """Yield batches of groups as (slice, rating counts, moments for each model in ``vectors``).

        ``vectors`` is not copied if it already has a trailing padding column.
        """
        if vectors.shape[1] == sum(ranks):
            vectors = np.pad(vectors, [(0, 0), (0, 1)])
        models = [
            vectors[:, stop - rank : stop + 1]
            for rank, stop in zip(ranks, np.cumsum(ranks))
        ]
        end = 0
        for start in range(0, len(self.keys), _GROUPS_PER_BATCH):
            batch = slice(start, start + _GROUPS_PER_BATCH)
            sizes = self.sizes[batch]
            rows = slice(end, end := end + sizes.sum())
            moments = compute_group_moments(
                models, self.partners[rows], self.means[rows], self.counts[rows], sizes
            )
            for model_moments in moments:
                model_moments[:, -1, -1] = self.squares[batch]
            yield batch, np.add.reduceat(
                self.counts[rows], np.cumsum(sizes) - sizes
            ), moments


def pack_moments(moments: Sequence[np.ndarray]) -> np.ndarray:
    """Pack several models' moments into one row per id, storing only the upper triangle of each symmetric matrix."""
    return np.hstack(
        [
            model_moments[:, *np.triu_indices(model_moments.shape[1])]
            for model_moments in moments
        ]
    )


def unpack_moments(packed: np.ndarray, ranks: Sequence[int]) -> list[np.ndarray]:
    """Rebuild the full moment matrices from the output of `pack_moments`."""
    moments = []
    for rank in ranks:
        row, column = np.triu_indices(rank + 1)
        moments.append(np.empty((len(packed), rank + 1, rank + 1)))
        moments[-1][:, row, column] = moments[-1][:, column, row] = packed[
            :, : len(row)
        ]
        packed = packed[:, len(row) :]
    return moments


def compute_group_moments(
    models: list[np.ndarray],
    partners: np.ndarray,
    ratings: np.ndarray,
    weights: np.ndarray,
    sizes: np.ndarray,
) -> list[np.ndarray]:
    """Compute each group's weighted moments per model, where group ``i`` is the next ``sizes[i]`` ratings.

    ``partners`` are row indices into the models, whose last column is a placeholder for the rating. Groups of
    similar size are padded to the same length and processed in one batched matrix multiplication.
    """
    moments = [
        np.empty((len(sizes), model.shape[1], model.shape[1])) for model in models
    ]
    starts = np.cumsum(sizes) - sizes
    widths = np.ceil(
        _MAX_PADDING_RATIO ** np.ceil(np.log(sizes + 0.5) / np.log(_MAX_PADDING_RATIO))
    ).astype(np.int64)
    for width in np.unique(widths):
        bucket = np.flatnonzero(widths == width)
        batch_size = max(1, _GATHER_ROWS // width)
        for groups in np.split(bucket, range(batch_size, len(bucket), batch_size)):
            valid_mask = np.arange(width) < sizes[groups, None]
            rows = starts[groups, None] + np.arange(width) * valid_mask
            partner = partners[rows]
            rating = ratings[rows]
            scale = np.sqrt(weights[rows] * valid_mask)
            scaled_idx = np.nonzero(scale != 1)
            for model, model_moments in zip(models, moments):
                terms = model[partner].astype(np.float64, copy=False)
                terms[..., -1] = rating
                terms[scaled_idx] *= scale[scaled_idx][:, None]
                model_moments[groups] = terms.transpose(0, 2, 1) @ terms
    return moments


def solve_nonnegative(matrices: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Minimize ``x'Ax - 2b'x`` subject to ``x >= 0`` for each positive definite ``A`` and its target ``b``.

    Uses block principal pivoting (Judice and Pires, 1994). Problems that do not converge within a few
    iterations fall back to single pivoting, which cannot cycle.
    """
    solutions = np.zeros_like(targets)
    unsolved = np.arange(len(targets))
    free = np.ones(targets.shape, bool)
    system = matrices
    identity = np.eye(targets.shape[1])
    for iteration in range(_MAX_PIVOTS):
        x = np.linalg.solve(system, (targets * free)[..., None])[..., 0]
        gradient = np.einsum("nij,nj->ni", matrices, x) - targets
        infeasible = np.where(
            free, x < 0, gradient < -1e-11 * np.abs(targets).max(axis=1, keepdims=True)
        )
        if iteration >= _BLOCK_PIVOTS:
            infeasible &= infeasible.cumsum(axis=1) == 1
        solutions[unsolved] = x
        retry = infeasible.any(axis=1)
        if not retry.any():
            return solutions
        unsolved = unsolved[retry]
        matrices = matrices[retry]
        targets = targets[retry]
        free = (free ^ infeasible)[retry]
        system = np.where(free[:, :, None] & free[:, None, :], matrices, identity)
    raise ArithmeticError(
        "A least-squares problem is too ill-conditioned; check the vectors' scale and reg_param."
    )


def solve_factors(moments: np.ndarray, counts: np.ndarray, reg_param: float):
    """Return each id's factor vector, with its squared error and regularization penalty summed over its ratings."""
    gram = moments[:, :-1, :-1]
    targets = moments[:, -1, :-1]
    squares = moments[:, -1, -1]
    ridge = reg_param * counts
    vectors = solve_nonnegative(
        gram + ridge[:, None, None] * np.eye(gram.shape[1]), targets
    )
    error = squares + np.einsum(
        "ni,ni->n", vectors, np.einsum("nij,nj->ni", gram, vectors) - 2 * targets
    )
    return (
        vectors,
        np.maximum(error, 0),
        ridge * np.einsum("ni,ni->n", vectors, vectors),
    )
