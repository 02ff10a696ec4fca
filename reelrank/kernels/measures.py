"""Vector similarity and distance measures, with the bounds that let a search prune most candidates.

Searches rank by *closeness*, where higher is always better: either a similarity or a negated distance.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import comb

import numpy as np

# Relative tolerance that keeps bounds valid despite floating-point error.
FLOAT_TOLERANCE = 1e-12


def _row_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = _row_norms(vectors)
    return vectors / np.where(norms > 0, norms, 1)[:, None]


@dataclass(frozen=True)
class InnerProduct:
    """Dot product over the first ``dims`` dimensions, divided by the full vectors' norms if ``normalize`` is set."""

    normalize: bool = False
    dims: int | None = None

    sign = 1
    power = 2

    @property
    def weighted(self) -> bool:
        """Whether prepared vectors can differ in norm, and therefore in the maximum closeness they can reach."""
        return not self.normalize or self.dims is not None

    def prepare(self, features: np.ndarray) -> np.ndarray:
        """Preprocess feature vectors into the form that the other methods expect."""
        return np.ascontiguousarray(
            (_normalize_rows(features) if self.normalize else features)[:, : self.dims]
        )

    def points(self, vectors: np.ndarray) -> np.ndarray:
        """Project vectors into the space that is partitioned into cells."""
        return _normalize_rows(vectors)

    def weights(self, vectors: np.ndarray) -> np.ndarray:
        """Return the factor by which each vector scales its closeness to any other vector."""
        return _row_norms(vectors) if self.weighted else np.ones(len(vectors))

    def ceiling(self, min_distances: np.ndarray) -> np.ndarray:
        """Return the maximum closeness of two unit-weight vectors whose points are at least ``min_distances`` apart."""
        return np.maximum(1 - min_distances**2 / 2, 0) + FLOAT_TOLERANCE

    def closeness(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Compute the row-wise closeness between queries and candidates."""
        return np.einsum("ij,ij->i", queries, candidates)

    def query_terms(self, queries: np.ndarray) -> np.ndarray:
        """Return terms whose dot product with `candidate_terms` is an upper bound on ``screen_level(closeness)``."""
        return np.column_stack([queries, FLOAT_TOLERANCE * _row_norms(queries)])

    def candidate_terms(self, candidates: np.ndarray) -> np.ndarray:
        """Return the counterpart of `query_terms`, so that one matrix multiplication can prefilter a whole tile.

        The leading columns are the candidate vectors themselves, so those need not be stored separately.
        """
        return np.column_stack([candidates, _row_norms(candidates)])

    def screen_level(self, closeness: np.ndarray) -> np.ndarray:
        """Convert closeness to the scale of the prefilter scores."""
        return closeness


@dataclass(frozen=True)
class Distance:
    """Sum of the first ``dims`` differences raised to an even ``power``; the Minkowski distance if ``root`` is set.

    See `InnerProduct` for documentation of the shared methods.
    """

    power: int = 2
    root: bool = True
    dims: int | None = None

    sign = -1
    normalize = False
    weighted = False

    def prepare(self, features: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(features[:, : self.dims])

    def points(self, vectors: np.ndarray) -> np.ndarray:
        return vectors

    def weights(self, vectors: np.ndarray) -> np.ndarray:
        return np.ones(len(vectors))

    def ceiling(self, min_distances: np.ndarray) -> np.ndarray:
        return -min_distances if self.root else -self._raised(min_distances)

    def closeness(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        total = self._raised(candidates - queries).sum(axis=1)
        return -(total ** (1 / self.power)) if self.root else -total

    def query_terms(self, queries: np.ndarray) -> np.ndarray:
        """Return the query-side factors in the binomial expansion of ``-sum((candidate - query) ** power)``."""
        cross_terms = [
            -comb(self.power, n) * (-queries) ** (self.power - n)
            for n in range(1, self.power)
        ]
        return np.column_stack(
            [*cross_terms, self._own_term(queries), np.ones(len(queries))]
        )

    def candidate_terms(self, candidates: np.ndarray) -> np.ndarray:
        cross_terms = [candidates**n for n in range(1, self.power)]
        return np.column_stack(
            [*cross_terms, np.ones(len(candidates)), self._own_term(candidates)]
        )

    def screen_level(self, closeness: np.ndarray) -> np.ndarray:
        return (
            np.copysign(self._raised(closeness), closeness) if self.root else closeness
        )

    def _raised(self, values: np.ndarray) -> np.ndarray:
        return np.square(values) ** (self.power // 2)

    def _own_term(self, vectors: np.ndarray) -> np.ndarray:
        return (FLOAT_TOLERANCE - 1) * self._raised(vectors).sum(axis=1)


Measure = InnerProduct | Distance

DOT = InnerProduct()
COSINE = InnerProduct(normalize=True)
EUCLIDEAN = Distance()
QUARTIC = Distance(power=4, root=False)
