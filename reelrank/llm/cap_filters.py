"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product is at least the cap threshold. Similar
vectors tend to pass the same filters. A code's directions are all concatenations of one short random codeword per
block, randomly rotated. This allows listing a vector's filters without scanning the rest, which may number billions.
"""

from __future__ import annotations

import math

import numpy as np

# Expected number of filters a vector passes per code.
FILTERS_PER_CODE = 2
_MIN_WORDS, _MAX_WORDS = 16, 256
# Low-dimensional vectors are zero-padded so that each block is wide enough for distinct codewords.
_MIN_BLOCK_WIDTH = 8
_TRIAL_PAIRS = 2_000
_SKETCH_BITS = 256


class ProductCode:
    """``n_codewords ** blocks`` unit directions, each the sum of one stored codeword per block."""

    def __init__(
        self, width: int, blocks: int, n_codewords: int, rng: np.random.Generator
    ):
        codebooks = np.zeros((blocks, n_codewords, width))
        for block, columns in enumerate(np.array_split(np.arange(width), blocks)):
            codebooks[block][:, columns] = normalize_rows(
                rng.standard_normal((n_codewords, len(columns)))
            ) / math.sqrt(blocks)
        for _ in range(
            3
        ):  # Rotate with random sign flips and a Hartley transform to avoid a dense rotation matrix.
            spectrum = np.fft.fft(codebooks * rng.choice([-1, 1], width), norm="ortho")
            codebooks = spectrum.real - spectrum.imag
        self.parts = codebooks

    def decode(
        self, vectors: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row index, direction id) pairs with an inner product of at least ``threshold``, in sorted order.

        A codeword prefix is pruned once the best codewords of the remaining blocks can no longer reach the threshold.
        """
        blocks, n_codewords, _ = self.parts.shape
        scores = vectors @ self.parts[:, :, : vectors.shape[1]].transpose(0, 2, 1)
        max_scores = scores.max(axis=2)
        rows = np.arange(len(vectors))
        directions = np.zeros(len(vectors), np.int64)
        prefix_scores = np.zeros(len(vectors))
        for block in range(blocks):
            candidate_scores = prefix_scores[:, None] + scores[block, rows]
            prefix, codeword = np.nonzero(
                candidate_scores
                >= threshold - max_scores[block + 1 :].sum(axis=0)[rows, None]
            )
            rows = rows[prefix]
            directions = directions[prefix] * n_codewords + codeword
            prefix_scores = candidate_scores[prefix, codeword]
        return rows, directions


class CapFilters:
    """Enough independent codes for a pair with similarity ``cosine`` to share a filter with probability ``recall``.

    Code size scales with the number of vectors, so each filter matches about ``bucket_rows`` of them at any scale.
    Construction is deterministic: the same arguments produce the same filters in every task.
    """

    def __init__(
        self,
        dimensions: int,
        vectors: int,
        bucket_rows: int,
        cosine: float,
        recall: float,
        seed: int,
    ):
        target_size = max(vectors * FILTERS_PER_CODE / bucket_rows, _MIN_WORDS**2)
        blocks = max(2, math.ceil(math.log(target_size, _MAX_WORDS)))
        n_codewords = math.ceil(target_size ** (1 / blocks))
        width = max(dimensions, blocks * _MIN_BLOCK_WIDTH)
        self.code_size = n_codewords**blocks
        self.height = compute_cap_threshold(width, FILTERS_PER_CODE / self.code_size)

        rng = np.random.default_rng([seed, dimensions])
        collision_rate = _estimate_collision_rate(
            ProductCode(width, blocks, n_codewords, rng), self.height, cosine, rng
        )
        n_codes = math.ceil(math.log(1 - recall) / math.log(1 - collision_rate))
        self.codes = [
            ProductCode(width, blocks, n_codewords, rng) for _ in range(n_codes)
        ]
        self._planes = rng.standard_normal((dimensions, _SKETCH_BITS))

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a (row index, filter id) pair for each filter a unit vector passes, sorted by row and then filter."""
        matches = [code.decode(vectors, self.height) for code in self.codes]
        rows = np.concatenate([rows for rows, _ in matches])
        filter_ids = np.concatenate(
            [
                i * self.code_size + directions
                for i, (_, directions) in enumerate(matches)
            ]
        )
        order = np.argsort(rows, kind="stable")
        return rows[order], filter_ids[order]

    def sketch(self, vectors: np.ndarray) -> np.ndarray:
        """Return a bit-packed SimHash sketch of each vector, with one sign bit per random hyperplane."""
        return np.packbits(vectors @ self._planes > 0, axis=1)


def max_sketch_distance(cosine: float, miss_rate: float) -> int:
    """Return the sketch Hamming distance that a pair at ``cosine`` exceeds with probability at most ``miss_rate``."""
    flip_prob = math.acos(cosine) / math.pi
    n_bits = _SKETCH_BITS
    binomial_pmf = [
        math.comb(n_bits, k) * flip_prob**k * (1 - flip_prob) ** (n_bits - k)
        for k in range(n_bits + 1)
    ]
    return int(np.searchsorted(np.cumsum(binomial_pmf), 1 - miss_rate))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling first so that squaring cannot overflow or underflow."""
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compute_cap_threshold(width: int, fraction: float) -> float:
    """Return the inner product with a fixed direction that ``fraction`` of all unit vectors meet or exceed."""
    thresholds = np.linspace(1, -1, 40_001)[1:-1]
    cumulative_mass = np.cumsum((1 - thresholds**2) ** ((width - 3) / 2))
    return float(
        thresholds[np.searchsorted(cumulative_mass, fraction * cumulative_mass[-1])]
    )


def _estimate_collision_rate(
    code: ProductCode, threshold: float, cosine: float, rng: np.random.Generator
) -> float:
    """Estimate how often random pairs at ``cosine`` share a filter. Random rotation makes this hold for any such pair."""
    anchors, orthogonal = (
        normalize_rows(rng.standard_normal((_TRIAL_PAIRS, code.parts.shape[2])))
        for _ in range(2)
    )
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
    )
    matches = [
        code.decode(vectors, threshold)
        for vectors in (
            anchors,
            cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal,
        )
    ]
    collisions = np.intersect1d(
        *(directions * _TRIAL_PAIRS + rows for rows, directions in matches)
    )
    return (len(np.unique(collisions % _TRIAL_PAIRS)) + 0.5) / (_TRIAL_PAIRS + 1)
