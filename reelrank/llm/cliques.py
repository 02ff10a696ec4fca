"""Detection of large cliques of near-duplicate vectors, whose members can skip pairwise comparison.

Two vectors within half the threshold angle of the same centroid are guaranteed to share an edge. A clique's edge counts
therefore follow from its size, in linear rather than quadratic time. Centroids are computed from a sample, which
detects cliques containing roughly 1 in 250 rows or more. All other vectors are compared as usual.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.kernels.arrays import to_matrix
from reelrank.llm.cap_filters import normalize_rows
from reelrank.llm.tiles import NO_CLIQUE

SAMPLE_ROWS = 2_048
# Also caps the number of centroids at SAMPLE_ROWS / _MIN_CLIQUE_SAMPLES.
_MIN_CLIQUE_SAMPLES = 8
_FLOAT_TOLERANCE = 1e-9


def find_clique_centroids(nodes_df: DataFrame, min_cosine: float) -> list[np.ndarray]:
    """Return the unit-length centroids of large cliques in a DataFrame with ``digest`` and ``vector`` columns."""
    sample = (
        nodes_df.orderBy("digest")
        .limit(SAMPLE_ROWS)
        .toArrow()["vector"]
        .combine_chunks()
    )
    lengths = sample.value_lengths().to_numpy()
    centroids = []
    for length in np.unique(lengths):
        vectors = normalize_rows(to_matrix(sample.filter(lengths == length)))
        adjacency = vectors @ vectors.T >= min_cosine
        while (
            len(members := np.flatnonzero(adjacency[adjacency.sum(axis=1).argmax()]))
            >= _MIN_CLIQUE_SAMPLES
        ):
            centroids.append(
                normalize_rows(vectors[members].sum(axis=0, keepdims=True))[0]
            )
            adjacency[members], adjacency[:, members] = False, False
    return centroids


def assign_cliques(
    vectors: np.ndarray, centroids: list[np.ndarray], min_cosine: float
) -> np.ndarray:
    """Map each unit vector to the index of the first centroid within half the threshold angle, or ``NO_CLIQUE``."""
    clique_ids = np.full(len(vectors), NO_CLIQUE, np.int32)
    threshold = math.sqrt((1 + min_cosine) / 2) + _FLOAT_TOLERANCE
    for clique_id, centroid in reversed(list(enumerate(centroids))):
        if len(centroid) == vectors.shape[1]:
            clique_ids[vectors @ centroid >= threshold] = clique_id
    return clique_ids


def build_clique_edges(nodes_df: DataFrame) -> DataFrame:
    """Given ``node, copies, clique`` rows, return each clique member with its ``root`` and intra-clique ``n_links``."""
    members_df = nodes_df.filter(F.col("clique") != NO_CLIQUE)
    clique_stats_df = members_df.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("size")
    )
    n_links = (F.col("size") - F.col("copies")).alias("n_links")
    return members_df.join(F.broadcast(clique_stats_df), "clique").select(
        "node", "root", n_links
    )
