"""Connected components of an edge list, computed by iterative graph contraction.

Each task runs union-find on its own partition of edges. Nodes that appear in multiple partitions connect the local
components, and those connections form the smaller graph for the next iteration. The number of edges per task is
bounded regardless of component size or node degree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.joins import lookup_join
from reelrank.sources.scratch import materialize

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 500_000
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class UnionFind:
    """Union-find over ``range(size)``. ``roots`` always maps each element to the smallest member of its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def connect(self, src: np.ndarray, dst: np.ndarray) -> None:
        while len(src):
            src, dst = self.roots[src], self.roots[dst]
            src, dst = src[src != dst], dst[src != dst]
            np.minimum.at(self.roots, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def links(self, node_ids: np.ndarray) -> pa.Table:
        """Return the edges of a spanning forest of the sets, with indices mapped to ``node_ids``."""
        is_non_root = self.roots != np.arange(len(node_ids))
        return pa.table(
            {"node": node_ids[is_non_root], "root": node_ids[self.roots[is_non_root]]}
        )


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` that has an edge, with the ``root`` that identifies its component.

    ``edges_df`` holds undirected edges in the columns ``node`` and ``root``, and must not contain self-loops.
    """
    levels = []
    while True:
        edges_df = materialize(edges_df.select("node", "root"))
        n_tasks = math.ceil(edges_df.count() / links_per_task)
        if n_tasks <= 1:
            break
        # Range partitioning co-locates a node's neighbors while splitting high-degree nodes evenly to avoid skew.
        symmetric_df = (
            edges_df.union(edges_df.select("root", "node"))
            .distinct()
            .repartitionByRange(2 * n_tasks, "node", "root")
        )
        merged_df = (
            _merge_local_components(symmetric_df, len(levels))
            .repartition("node")
            .distinct()
        )
        merged_df = materialize(
            merged_df.withColumn(
                "chosen", F.min("root").over(Window.partitionBy("node"))
            )
        )
        levels.append(
            merged_df.filter("root = chosen").select(
                "node", F.col("root").alias("parent")
            )
        )
        edges_df = (
            merged_df.filter("root != chosen")
            .select(F.col("chosen").alias("node"), "root")
            .distinct()
        )

    roots_df = materialize(_merge_local_components(edges_df.coalesce(1), len(levels)))
    for level_df in reversed(levels):
        joined_df = lookup_join(
            level_df, roots_df.withColumnRenamed("node", "parent"), "parent", "left"
        )
        roots_df = materialize(
            joined_df.select("node", F.coalesce("root", "parent").alias("root"))
        )
    return roots_df


def with_component_id(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's component. ``node`` must be unique in ``nodes_df``."""
    labeled_df = nodes_df.join(
        connected_components(edges_df), "node", "left"
    ).withColumn("root", F.coalesce("root", "node"))
    labeled_df = materialize(labeled_df)
    component_ids_df = labeled_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(labeled_df, materialize(component_ids_df), "root").drop("root")


def _merge_local_components(edges_df: DataFrame, level: int) -> DataFrame:
    """Run union-find within each partition, emitting one row per node and partition with the node's local root."""
    # All tasks pick roots by the same hash priority, reseeded at each level, so that chains shrink geometrically.
    multiplier = np.uint64(pow(_HASH_MULTIPLIER, level + 1, 1 << 64))

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = [
            np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
            for batch in batches
        ]
        if not endpoints:
            return
        endpoints = np.concatenate(endpoints, axis=1)
        priority = endpoints.view(np.uint64) * multiplier
        priority = (priority ^ priority >> 32) * multiplier
        _, first_indices, local_ids = np.unique(
            priority.ravel(), return_index=True, return_inverse=True
        )
        node_ids = endpoints.ravel()[first_indices]
        union_find = UnionFind(len(first_indices))
        union_find.connect(*local_ids.reshape(2, -1))
        yield pa.record_batch({"node": node_ids, "root": node_ids[union_find.roots]})

    return edges_df.mapInArrow(merge_partition, EDGE_SCHEMA)
