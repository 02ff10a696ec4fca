"""Near-duplicate embedding detection: a cosine similarity self-join using spherical-cap filters.

Identical vectors are deduplicated into one node. Each node is assigned to the bucket of every filter it passes,
initially carrying only a compact sketch. The full vector is shuffled only to buckets where another member has a similar
sketch, and is compared exactly there. Both stages run in tiles of bounded size, and a pair is counted only in the first
bucket it shares. Tiles can therefore emit link counts and spanning forests, and pairs are never materialized or
shuffled. Within a large clique of near-duplicates, pairwise comparison is skipped entirely (`reelrank.llm.cliques`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.kernels.arrays import to_matrix
from reelrank.llm.buffers import (
    to_byte_buffer,
    from_byte_buffer,
    build_list_array,
    lengths_to_offsets,
)
from reelrank.llm.cap_filters import CapFilters, max_sketch_distance, normalize_rows
from reelrank.llm.cliques import (
    build_clique_edges,
    assign_cliques,
    find_clique_centroids,
)
from reelrank.llm.components import UnionFind, with_component_id
from reelrank.llm.tiles import group_self_join_tiles, find_pairs_in_tile
from reelrank.operators.joins import lookup_join
from reelrank.sources.scratch import materialize

_TILE_RESULT_SCHEMA = "node long, root long, n_links long"
# The high bits of a filter ID encode the vector dimension, so only vectors of the same dimension share a bucket.
_FILTER_BITS = 42
# Fraction of the false-negative budget allocated to the sketches; the rest is allocated to the filters.
_SKETCH_MISS_SHARE = 0.1


def find_near_duplicate_vectors(
    df: DataFrame,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    min_cosine: float = 0.9,
    recall: float = 0.999,
    bucket_rows: int = 128,
    tile_rows: int = 1_024,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ID with ``n_links``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest ID in the row's connected component, and ``kept`` is true if that is its own ID.

    Linked rows have a cosine similarity of at least ``min_cosine`` in double precision. A pair exactly at the threshold
    is found with probability ``recall`` at any table size, more similar pairs with higher probability, and identical
    vectors always.

    Vectors that are null, empty or zero, or that contain a null or non-finite value, are never linked, and neither are
    vectors of different dimensions. Every input row produces an output row, so duplicate rows link to each other. A
    null ID is never the smallest, unless the component has no other ID. Other columns are ignored, and empty input
    produces empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "min_cosine must be above 0 and at most 1, and recall between 0 and 1"
        )
    hashed_df = _with_digests(df, vec_id, vector)
    agg_exprs = (
        F.first("vector").alias("vector"),
        F.count("*").alias("copies"),
        F.min("id").alias("first_id"),
    )
    distinct_df = hashed_df.dropna(subset="digest").groupBy("digest").agg(*agg_exprs)
    nodes = materialize(distinct_df.withColumn("node", F.monotonically_increasing_id()))

    sketch_miss_rate = _SKETCH_MISS_SHARE * (1 - recall)
    size_kwargs = {"vectors": nodes.count(), "bucket_rows": bucket_rows}
    make_filters = partial(
        CapFilters,
        **size_kwargs,
        cosine=min_cosine,
        recall=recall + sketch_miss_rate,
        seed=seed,
    )
    sketches_df = materialize(_with_sketches(nodes, make_filters, min_cosine))
    candidates = _select_candidate_filters(
        sketches_df, max_sketch_distance(min_cosine, sketch_miss_rate), tile_rows
    )
    verified_edges = _find_verified_edges(
        materialize(nodes.join(candidates, "node")), min_cosine, tile_rows
    )
    edges = materialize(verified_edges.union(build_clique_edges(sketches_df)))

    components = with_component_id(
        nodes.drop("vector"),
        edges.filter("node != root").select("node", "root").distinct(),
    )
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("to_others"))
    n_links = F.col("copies") - 1 + F.coalesce("to_others", F.lit(0))
    components = components.join(degrees, "node", "left").select(
        "digest", n_links.alias("n_links"), "component_id"
    )
    component_id = F.coalesce("component_id", "id")
    return lookup_join(
        hashed_df.drop("vector"), components, "digest", "left", costly=True
    ).select(
        F.col("id").alias(vec_id),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _with_digests(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Return ``id``, ``vector`` and its ``digest``, which is null if the vector cannot be normalized."""
    vector_type = (
        "array<float>"
        if df.select(vector).dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    df = df.select(
        F.col(vec_id).alias("id"), F.col(vector).cast(vector_type).alias("vector")
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    is_valid = is_finite & F.exists("vector", lambda x: x != 0)
    return df.withColumn(
        "digest", F.when(is_valid, F.sha2(F.col("vector").cast("string"), 256))
    )


def _with_sketches(
    nodes: DataFrame, make_filters: Callable[[int], CapFilters], min_cosine: float
) -> DataFrame:
    """Return ``node`` and ``copies`` with the vector's ``clique``, ``sketch`` and all ``filters`` it passes."""
    centroids = find_clique_centroids(nodes, min_cosine)

    def sketch_batch(batch: pa.RecordBatch, filters: CapFilters) -> pa.RecordBatch:
        vectors = normalize_rows(to_matrix(batch["vector"]))
        (row_indices, filter_ids), sketches = filters.decode(vectors), filters.sketch(
            vectors
        )
        offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(batch)))
        new_columns = {
            "clique": assign_cliques(vectors, centroids, min_cosine),
            "sketch": from_byte_buffer(
                sketches, np.arange(len(batch) + 1) * sketches.shape[1]
            ).cast(pa.binary()),
            "filters": build_list_array(
                filter_ids | vectors.shape[1] << _FILTER_BITS, offsets
            ),
        }
        return pa.record_batch(
            {"node": batch["node"], "copies": batch["copies"], **new_columns}
        )

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters_by_dim = {}
        for batch in batches:
            dims = batch["vector"].value_lengths().to_numpy()
            filters_by_dim = {
                dim: filters_by_dim.get(dim) or make_filters(dim)
                for dim in np.unique(dims).tolist()
            }
            yield from (
                sketch_batch(batch.filter(dims == dim), filters)
                for dim, filters in filters_by_dim.items()
            )

    schema = "node long, copies long, clique int, sketch binary, filters array<long>"
    return nodes.select("node", "copies", "vector").mapInArrow(sketch_partition, schema)


def _select_candidate_filters(
    sketches_df: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return each ``node`` with the sorted ``filters`` in which another node has a similar sketch.

    Nodes with no such filter are dropped.
    """

    def prefilter_tile(tile: pa.Table) -> pa.Table:
        words = (
            to_byte_buffer(tile["sketch"].combine_chunks())[0]
            .view(np.uint64)
            .reshape(len(tile), -1)
            .T
        )

        def is_within_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return (
                np.bitwise_count(words[:, left, None] ^ words[:, None, right]).sum(
                    0, np.uint16
                )
                <= max_distance
            )

        return tile.select(["node", "clique", "bucket"]).filter(
            _build_paired_mask(len(tile), *find_pairs_in_tile(tile, is_within_distance))
        )

    exploded_df = sketches_df.select(
        "node", "clique", "sketch", F.explode("filters").alias("bucket")
    )
    candidates = group_self_join_tiles(exploded_df, tile_rows).applyInArrow(
        prefilter_tile, "node long, clique int, bucket long"
    )
    return candidates.groupBy("node", "clique").agg(
        F.sort_array(F.collect_set("bucket")).alias("filters")
    )


def _find_verified_edges(
    nodes: DataFrame, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Bucket the nodes by their ``filters`` and run `_verify_tile` on each tile."""
    exploded_df = nodes.select("*", F.posexplode("filters").alias("position", "bucket"))
    earlier_filters = F.slice("filters", 1, F.col("position")).alias("earlier")
    tiles = group_self_join_tiles(
        exploded_df.select(
            "bucket", "node", "clique", "copies", "vector", earlier_filters
        ),
        tile_rows,
    )
    return tiles.applyInArrow(
        lambda tile: _verify_tile(tile, min_cosine), _TILE_RESULT_SCHEMA
    )


def _verify_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return the linked-row count and tile-local union-find root of each node with a link counted in this tile."""
    vectors = normalize_rows(to_matrix(tile["vector"]))
    src, dst = find_pairs_in_tile(
        tile, lambda left, right: vectors[left] @ vectors[right].T >= min_cosine
    )
    if len(src):
        is_new = ~_shares_earlier_filter(tile["earlier"], src, dst)
        src, dst = src[is_new], dst[is_new]

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    union_find = UnionFind(len(tile))
    union_find.connect(src, dst)
    n_links = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    edges = pa.table(
        {
            "node": nodes,
            "root": nodes[union_find.roots],
            "n_links": n_links.astype(np.int64),
        }
    )
    return edges.filter(n_links > 0)


def _shares_earlier_filter(
    earlier_filters: pa.ChunkedArray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return whether each pair of rows has an earlier filter in common. Filter lists are compared as bitsets."""
    rows = np.repeat(
        np.arange(len(earlier_filters)),
        pc.list_value_length(earlier_filters).to_numpy(),
    )
    is_paired = _build_paired_mask(len(earlier_filters), src, dst)[rows]
    rows = rows[is_paired]
    filters = pc.list_flatten(earlier_filters).to_numpy()[is_paired]
    _, bit_indices, counts = np.unique(filters, return_inverse=True, return_counts=True)
    bit_indices = np.argsort(np.argsort(-counts))[
        bit_indices
    ]  # Most frequent filters first: they resolve most pairs.
    has_overlap = np.ones(len(src), bool)
    pending_pairs = np.arange(len(src))
    for word_index in range((np.count_nonzero(counts > 1) + 63) // 64):
        bits = np.zeros(len(earlier_filters), np.int64)
        in_word = bit_indices // 64 == word_index
        np.bitwise_or.at(bits, rows[in_word], 1 << bit_indices[in_word] % 64)
        pending_pairs = pending_pairs[
            bits[src[pending_pairs]] & bits[dst[pending_pairs]] == 0
        ]
    has_overlap[pending_pairs] = False
    return has_overlap


def _build_paired_mask(n_rows: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the tile rows that appear in at least one pair."""
    is_paired = np.zeros(n_rows, bool)
    is_paired[src] = is_paired[dst] = True
    return is_paired
