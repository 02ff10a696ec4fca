"""Approximate top-k search with an inverted file (IVF) index: each query scores only the candidates in its best cells.

The same algorithm applies at every scale. The n candidates are clustered into about 4 * sqrt(n) cells, and a query
probes the cells whose centroids score highest. The probe count is calibrated by running an exact search on a sample
of the queries and taking the smallest count that reaches the target recall. Shards only distribute cells to tasks,
so the result does not depend on the shard size.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.vectors import is_nonzero
from reelrank.kernels.arrays import to_matrix
from reelrank.kernels.cells import assign_cells, fit_centroids
from reelrank.kernels.measures import Measure
from reelrank.kernels.shard import TopKBuffer, TileIndex
from reelrank.operators.ordering import top_k_per_group
from reelrank.operators.search import (
    MATCH_SCHEMA,
    MAX_CELLS,
    SCORES_PER_BATCH,
    SHARD_SIZE,
    filter_searchable_vectors,
    build_match_batch,
    sample_for_clustering,
    convert_to_scores,
    iter_batches,
    probe_shards,
)
from reelrank.session import get_parallelism
from reelrank.sources.scratch import materialize

log = logging.getLogger(__name__)

CALIBRATION_QUERIES = 512
_CELLS_PER_SQRT_N = 4
# High-norm vectors have the largest dot products, so clustering weights the norm by this factor relative to direction.
_NORM_WEIGHT = 3


class IvfIndex:
    """IVF index for top-``k`` search over a table with complete ``features`` vectors and unique ids in ``key``."""

    def __init__(
        self,
        vectors: DataFrame,
        key: str,
        measure: Measure,
        k: int,
        shard_size: int = SHARD_SIZE,
    ):
        self._measure = measure
        self._k = k
        self._shard_size = shard_size
        items = filter_searchable_vectors(vectors, measure).select(
            F.col(key).cast("bigint").alias("item_id"), "features"
        )
        # Among identical vectors only the lowest ids can reach the top k, so cap duplicates to avoid skewed cells.
        items = materialize(
            top_k_per_group(items, ["features"], ["item_id"], k + 1).drop("rank")
        )
        self._size = items.count()
        if self._size:
            num_cells = min(MAX_CELLS, _CELLS_PER_SQRT_N * math.isqrt(self._size))
            self._centres = fit_centroids(
                _to_clustering_space(
                    sample_for_clustering(items, self._size, num_cells), measure
                ),
                num_cells,
            )
            self._items, self._cell_starts, self._cell_sizes = self._laid_out(items)

    def search(
        self, queries: DataFrame, key: str, recall: float, *, exclude_self: bool = False
    ) -> DataFrame:
        """Return full top-k lists as ``query_id, rank, item_id, score``, with exact scores and roughly the target ``recall``."""
        if not 0 < recall <= 1:
            raise ValueError("recall must be above 0 and at most 1")
        queries = filter_searchable_vectors(queries, self._measure).select(
            F.col(key).cast("bigint").alias("query_id"), "features"
        )
        if self._size and self._k > 0:
            matches = self._matches(
                queries, self._probes_for(queries, recall, exclude_self), exclude_self
            )
        else:
            matches = queries.sparkSession.createDataFrame(MATCH_SCHEMA.empty_table())
        return convert_to_scores(matches, self._measure).drop("k")

    def _laid_out(self, items: DataFrame) -> tuple[DataFrame, np.ndarray, np.ndarray]:
        """Return the items with ``cell`` and ``shard`` columns, plus each cell's offset and size in the global item order.

        Nearby cells are adjacent in that order, so a query's probes hit few shards.
        """
        measure, centroids = self._measure, self._centres

        def add_cell_column(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cell_ids = assign_cells(
                    _to_clustering_space(to_matrix(batch["features"]), measure),
                    centroids,
                )
                yield batch.append_column("cell", pa.array(cell_ids))

        assigned = materialize(
            items.mapInArrow(add_cell_column, f"{items.schema.toDDL()}, cell bigint")
        )
        sizes, offsets = np.zeros((2, len(centroids)), np.int64)
        for cell, size in assigned.groupBy("cell").count().collect():
            sizes[cell] = size
        order = np.argsort(
            assign_cells(centroids, fit_centroids(centroids, self._shard_count)),
            kind="stable",
        )
        offsets[order] = np.cumsum(sizes[order]) - sizes[order]
        layout = items.sparkSession.createDataFrame(
            pa.table({"cell": range(len(sizes)), "start": offsets, "n": sizes})
        )
        shard = F.floor(
            (F.col("start") + F.pmod(F.xxhash64("item_id"), "n")) / self._shard_size
        )
        return (
            assigned.join(F.broadcast(layout), "cell").select(
                *assigned.columns, shard.alias("shard")
            ),
            offsets,
            sizes,
        )

    def _probes_for(self, queries: DataFrame, recall: float, exclude_self: bool) -> int:
        """Return the smallest probe count that reaches ``recall`` on a query sample and always fills the top-k list."""
        num_probes = 1 + np.searchsorted(
            np.cumsum(np.sort(self._cell_sizes[self._cell_sizes > 0])), self._k + 1
        )
        # Skip zero vectors: they can tie with every candidate, which makes them useless for estimating recall.
        sample = (
            queries.filter(is_nonzero("features"))
            .orderBy(F.xxhash64("query_id"))
            .limit(CALIBRATION_QUERIES)
            .toArrow()
        )
        if len(sample):
            exact = self._matches(
                queries.sparkSession.createDataFrame(sample),
                len(self._centres),
                exclude_self,
            )
            exact = exact.join(
                self._items.select("item_id", "cell"), "item_id"
            ).toArrow()
            cell_scores = _score_cells(
                sample, self._centres, self._cell_sizes, self._measure
            )
            cell_ranks = np.argsort(np.argsort(-cell_scores, axis=1), axis=1)
            probes_needed = (
                1
                + cell_ranks[
                    pc.index_in(exact["query_id"], sample["query_id"]).to_numpy(),
                    exact["cell"].to_numpy(),
                ]
            )
            num_probes = max(
                [
                    num_probes,
                    *np.sort(probes_needed)[: math.ceil(recall * len(probes_needed))][
                        -1:
                    ],
                ]
            )
        log.info("Probing %d of %d cells", num_probes, len(self._centres))
        return int(num_probes)

    def _matches(
        self, queries: DataFrame, num_probes: int, exclude_self: bool
    ) -> DataFrame:
        measure, k = self._measure, self._k
        min_replicas = math.ceil(
            get_parallelism(queries.sparkSession) / self._shard_count
        )

        def search_shard(
            shard_queries: pa.Table, items: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            cell_ids, cell_indices = np.unique(
                items["cell"].to_numpy(), return_inverse=True
            )
            tile_index = TileIndex(
                items["item_id"].to_numpy(),
                measure.prepare(to_matrix(items["features"])),
                cell_indices,
                measure,
            )
            for batch in iter_batches(shard_queries, SCORES_PER_BATCH // len(cell_ids)):
                yield _search_cells(tile_index, cell_ids, batch, k, exclude_self)

        routed_queries = materialize(self._visits(queries, num_probes))
        shard_matches = probe_shards(
            routed_queries, self._items, self._shard_size, search_shard, min_replicas
        )
        return top_k_per_group(
            shard_matches, ["query_id"], [F.desc("closeness"), "item_id"], k
        )

    def _visits(self, queries: DataFrame, num_probes: int) -> DataFrame:
        """Route queries to shards: one row per query and shard, with the ``cells`` to probe in descending score order."""
        measure = self._measure
        centroids = self._centres
        sizes = self._cell_sizes
        first_shards = self._cell_starts // self._shard_size
        shards_per_cell = np.where(
            sizes > 0,
            (self._cell_starts + sizes - 1) // self._shard_size - first_shards + 1,
            0,
        )

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (
                chunk
                for input_batch in batches
                for chunk in iter_batches(
                    input_batch, SCORES_PER_BATCH // len(centroids)
                )
            ):
                probed = np.argsort(
                    -_score_cells(batch, centroids, sizes, measure), axis=1
                )[:, :num_probes]
                counts = shards_per_cell[probed].ravel()
                row = np.arange(len(batch)).repeat(probed.shape[1]).repeat(counts)
                cell = probed.ravel().repeat(counts)
                shard = (
                    first_shards[cell]
                    + np.arange(len(cell))
                    - (np.cumsum(counts) - counts).repeat(counts)
                )
                order = np.lexsort((shard, row))
                packed_keys, offsets = np.unique(
                    (row << 32 | shard)[order], return_index=True
                )
                cell_lists = pa.ListArray.from_arrays(
                    np.append(offsets, len(order)).astype(np.int32), cell[order]
                )
                routed = batch.take(packed_keys >> 32).append_column(
                    "shard", pa.array(packed_keys & 0xFFFFFFFF)
                )
                yield routed.append_column("cells", cell_lists)

        return queries.mapInArrow(
            route, f"{queries.schema.toDDL()}, shard bigint, cells array<bigint>"
        )

    @property
    def _shard_count(self) -> int:
        return math.ceil(self._size / self._shard_size)


def _to_clustering_space(features: np.ndarray, measure: Measure) -> np.ndarray:
    """Prepare vectors for clustering, appending each one's scaled weight as an extra dimension."""
    vectors = measure.prepare(features)
    return np.column_stack([vectors, _NORM_WEIGHT * measure.weights(vectors)])


def _score_cells(
    queries: pa.Table, centroids: np.ndarray, sizes: np.ndarray, measure: Measure
) -> np.ndarray:
    """Score each query against each cell centroid; higher is closer. Empty cells score ``-inf``."""
    query_terms = measure.query_terms(measure.prepare(to_matrix(queries["features"])))
    return np.where(
        sizes > 0,
        query_terms @ measure.candidate_terms(measure.prepare(centroids[:, :-1])).T,
        -np.inf,
    )


def _search_cells(
    tile_index: TileIndex,
    cell_ids: np.ndarray,
    queries: pa.Table,
    k: int,
    exclude_self: bool,
) -> pa.RecordBatch:
    """Return each query's top-k candidates from the probed cells present in ``tile_index``."""
    measure = tile_index.measure
    query_ids = queries["query_id"].to_numpy()
    vectors = measure.prepare(to_matrix(queries["features"]))
    rows = np.arange(len(queries))
    row = rows.repeat(pc.list_value_length(queries["cells"]))
    probed = pc.list_flatten(queries["cells"]).to_numpy()
    in_shard = np.isin(
        probed, cell_ids
    )  # A cell that spans two shards may have all its items in the other one.
    row = row[in_shard]
    cell = np.searchsorted(cell_ids, probed[in_shard])

    home_cells = np.full(len(rows), -1)
    upper_bounds = np.full((len(rows), len(cell_ids)), np.nan, order="F")
    active_rows, first_indices = np.unique(row, return_index=True)
    home_cells[active_rows], upper_bounds[row, cell] = (
        cell[first_indices],
        measure.ceiling(0.0) * measure.weights(vectors)[row],
    )
    top_k = TopKBuffer(k, np.full(len(rows), -np.inf), np.zeros_like(rows))
    excluded_rows = rows if exclude_self else rows[:0]
    tile_index.search_cells(
        vectors,
        top_k,
        excluded_rows,
        query_ids[excluded_rows],
        home_cells,
        upper_bounds,
    )
    return build_match_batch(query_ids, top_k)
