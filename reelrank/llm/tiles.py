"""Splitting the buckets of a similarity join into tiles of bounded size.

All row pairs within a bucket must be compared. A bucket that is too large for one task is split into chunks by a hash
of ``node``, and each pair of chunks forms a tile. Every row pair is compared in exactly one tile, so skewed buckets
are never truncated and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reelrank.operators.joins import lookup_join
from reelrank.sources.scratch import materialize

NO_CLIQUE = -1


def group_bipartite_tiles(df: DataFrame, tile_rows: int) -> GroupedData:
    """Group rows into tiles that pair every ``is_probe`` row with every non-probe row in the same ``bucket``."""
    is_probe, other_chunk, height, width = (
        F.col(name) for name in ("is_probe", "other", "height", "width")
    )
    side_counts = {"height": F.count_if(is_probe), "width": F.count_if(~is_probe)}
    grids = df.groupBy("bucket").agg(
        *(_pieces(size, tile_rows).alias(name) for name, size in side_counts.items())
    )
    df = lookup_join(
        df, materialize(grids.filter(height * width > 1)), "bucket", "left"
    ).fillna(1, list(side_counts))

    chunk = F.pmod(F.xxhash64("node"), F.when(is_probe, height).otherwise(width))
    df = df.withColumn(
        "other", _explode_range(F.when(is_probe, width).otherwise(height))
    )
    df = df.withColumn(
        "tile",
        F.when(is_probe, chunk * width + other_chunk).otherwise(
            other_chunk * width + chunk
        ),
    )
    return df.drop("other", *side_counts).groupBy("bucket", "tile")


def group_self_join_tiles(df: DataFrame, tile_rows: int) -> GroupedData:
    """Group rows into tiles for a self-join within each ``bucket``, to be compared with `find_pairs_in_tile`.

    Rows in the same ``clique`` need not be compared. A bucket's largest clique therefore gets dedicated chunks, which
    are paired only with the chunks of the remaining rows.
    """
    clique_size = F.when(F.col("clique") != NO_CLIQUE, F.col("count"))
    max_clique_size = F.zeroifnull(F.max(clique_size))
    layouts = (
        df.groupBy("bucket", "clique")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("clique", clique_size).alias("largest"),
            F.ceil(max_clique_size / tile_rows).alias("clique_pieces"),
            _pieces(F.sum("count") - max_clique_size, tile_rows).alias("rest_pieces"),
            (F.sum("count") > tile_rows).alias("is_crowded"),
        )
    )
    df = lookup_join(df, materialize(layouts.filter("is_crowded")), "bucket", "left")

    in_largest = F.col("clique") == F.col("largest")
    node_hash = F.xxhash64("node")
    rest_chunks = F.coalesce("rest_pieces", F.lit(1))
    clique_chunks = F.zeroifnull("clique_pieces")
    chunk = F.when(
        in_largest, rest_chunks + F.pmod(node_hash, clique_chunks)
    ).otherwise(F.pmod(node_hash, rest_chunks))
    n_replicas = F.when(in_largest, rest_chunks).otherwise(rest_chunks + clique_chunks)
    df = df.withColumn("piece", chunk).withColumn("other", _explode_range(n_replicas))
    df = df.withColumns(
        {
            "low_piece": F.least("piece", "other"),
            "high_piece": F.greatest("piece", "other"),
        }
    )
    return df.drop("other", *layouts.columns[1:]).groupBy(
        "bucket", "low_piece", "high_piece"
    )


def find_pairs_in_tile(
    tile: pa.Table, match: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Return the row indices of matching pairs in a `group_self_join_tiles` tile, excluding pairs within a clique.

    ``match`` takes two arrays of row indices and returns a Boolean matrix.
    """
    chunks = tile["piece"].to_numpy()
    cliques = tile["clique"].to_numpy()
    low_rows, high_rows = (
        np.flatnonzero(chunks == tile[name][0].as_py())
        for name in ("low_piece", "high_piece")
    )
    left, right = np.nonzero(match(low_rows, high_rows))
    left, right = low_rows[left], high_rows[right]
    dedup_mask = (left < right) | (chunks[left] != chunks[right])
    mask = dedup_mask & (
        (cliques[left] != cliques[right]) | (cliques[left] == NO_CLIQUE)
    )
    return left[mask], right[mask]


def _pieces(size: Column, tile_rows: int) -> Column:
    return F.greatest(F.ceil(size / tile_rows), F.lit(1))


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))
