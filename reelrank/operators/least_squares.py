"""Solve one alternating least squares (ALS) half-step: fit user or movie factors while the other side is fixed.

Ratings are aggregated to one row per (user, movie) pair and partitioned into blocks of bounded size. Each block
receives one copy of every fixed vector it needs and solves for its own ids. A hot id, with too many pairs for that,
is split into chunks; each chunk produces partial moments, and the id is solved from their sum.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelrank.kernels.arrays import to_list_array, to_matrix
from reelrank.kernels.least_squares import (
    RatingGroups,
    solve_factors,
    pack_moments,
    unpack_moments,
)
from reelrank.operators.joins import anti_join, lookup_join, aggregate_by_user_movie
from reelrank.session import get_parallelism
from reelrank.sources.scratch import materialize

# Per-block limits on the number of pairs and on the number of values in the fixed vectors they may need.
BLOCK_SIZE = 1_000_000
_MAX_VALUES_PER_BLOCK = 32_000_000
# Minimum number of pairs that justifies a separate task.
_MIN_BLOCK_SIZE = 50_000
_CHUNKS_PER_BLOCK = 8

_OPPOSITE_KEY = {"user_id": "movie_id", "movie_id": "user_id"}
_MOMENTS_SCHEMA = pa.schema(
    {"id": pa.int64(), "n_ratings": pa.int64(), "moments": pa.list_(pa.float64())}
)
SOLUTION_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "n_ratings": pa.int64(),
        "features": pa.list_(pa.float64()),
        "squared_error": pa.float64(),
        "penalty": pa.float64(),
    }
)


class ModelSpec(NamedTuple):
    """A model's rank and per-rating regularization parameter.

    To fit several models in one pass, list their specs and concatenate their vectors.
    """

    rank: int
    reg_param: float


def aggregate_rating_pairs(ratings: DataFrame, by_user: bool = False) -> DataFrame:
    """Materialize one row per (user, movie) with the count, sum and sum of squares of its ratings.

    With ``by_user``, the output is clustered by user, which makes it smaller and cheaper to partition into blocks,
    but ``ratings`` is evaluated several times.
    """
    rating = F.col("rating").cast("double")
    agg_exprs = [
        F.count("*").alias("n"),
        F.sum(rating).alias("total"),
        F.sum(rating * rating).alias("squares"),
    ]
    return materialize(
        aggregate_by_user_movie(ratings, *agg_exprs)
        if by_user
        else ratings.groupBy("user_id", "movie_id").agg(*agg_exprs)
    )


def mean_loss() -> Column:
    """Return the per-rating loss of a solved vector: its mean squared error plus its regularization penalty."""
    return (F.col("squared_error") + F.col("penalty")) / F.col("n_ratings")


def compute_pair_limits(
    shapes: Sequence[ModelSpec], block_size: int
) -> tuple[int, int]:
    """Return the target pairs per block for these models, and the pair count above which an id is hot."""
    if any(spec.reg_param <= 0 for spec in shapes):
        raise ValueError("reg_param must be positive for the best vectors to be unique")
    block_size = min(
        block_size, _MAX_VALUES_PER_BLOCK // sum(spec.rank for spec in shapes)
    )
    return block_size, max(1, block_size // _CHUNKS_PER_BLOCK)


def compute_block_layout(
    spark: SparkSession, num_pairs: int, block_size: int
) -> tuple[int, int]:
    """Return the number of partitions and the number of blocks, rounded up to divide evenly among the partitions."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, num_pairs // _MIN_BLOCK_SIZE
    )
    # Use at least two blocks, because Spark would reshuffle a single partition on every solve.
    num_blocks = max(2, usable_cores, math.ceil(num_pairs / block_size))
    num_partitions = min(num_blocks, get_parallelism(spark))
    return num_partitions, num_partitions * math.ceil(num_blocks / num_partitions)


class FactorSolver:
    """Partition the output of `aggregate_rating_pairs` into blocks for a single fit of the ids in column ``key``."""

    def __init__(
        self,
        pairs: DataFrame,
        key: str,
        shapes: Sequence[ModelSpec],
        block_size: int = BLOCK_SIZE,
    ):
        self._shapes = tuple(shapes)
        block_size, hot_threshold = compute_pair_limits(shapes, block_size)
        pairs = pairs.withColumnsRenamed({key: "id", _OPPOSITE_KEY[key]: "other_id"})
        num_chunks = F.ceil(F.col("count") / hot_threshold)
        pair_counts = pairs.groupBy("id").count().withColumn("pieces", num_chunks)
        is_hot = F.col("pieces") > 1
        agg_exprs = (
            F.zeroifnull(F.sum(F.when(condition, F.col("count"))))
            for condition in (is_hot, ~is_hot)
        )
        num_hot_pairs, num_non_hot_pairs = pair_counts.agg(*agg_exprs).first()

        self._pieces = None
        if num_hot_pairs:
            hot_ids = materialize(pair_counts.where(is_hot).select("id", "pieces"))
            chunk_key = F.xxhash64("id", F.pmod(F.xxhash64("other_id"), "pieces"))
            self._pieces = _BlockPartitioning(
                lookup_join(pairs, hot_ids, "id").withColumn("unit", chunk_key),
                num_hot_pairs,
                block_size,
            )
            pairs = anti_join(pairs, hot_ids, "id")
        self._whole = _BlockPartitioning(
            pairs.withColumn("unit", F.xxhash64("id")), num_non_hot_pairs, block_size
        )

    def solve(self, fixed_factors: DataFrame) -> DataFrame:
        """Return the optimal non-negative vectors as ``id, n_ratings, features, squared_error, penalty``.

        ``fixed_factors`` holds ``id, features`` for every id of the other side; the result has the same precision.
        ``squared_error`` and ``penalty`` are summed over the id's ratings and over all models.
        """
        solutions = self._whole.reduce(
            fixed_factors, self._shapes, build_solution_batch, SOLUTION_SCHEMA
        )
        if self._pieces:
            partial_moments = self._pieces.reduce(
                fixed_factors, self._shapes, _build_moments_batch, _MOMENTS_SCHEMA
            )
            solutions = solutions.unionByName(
                solve_moments(partial_moments, self._shapes).drop("moments")
            )
        return solutions.withColumn(
            "features", F.col("features").cast(dict(fixed_factors.dtypes)["features"])
        )

    def moments(self, fixed_factors: DataFrame) -> DataFrame:
        """Return ``id, n_ratings, moments`` per id, or per chunk of a hot id, to be combined by `solve_moments`."""
        partial_moments = self._whole.reduce(
            fixed_factors, self._shapes, _build_moments_batch, _MOMENTS_SCHEMA
        )
        if self._pieces:
            partial_moments = partial_moments.unionByName(
                self._pieces.reduce(
                    fixed_factors, self._shapes, _build_moments_batch, _MOMENTS_SCHEMA
                )
            )
        return partial_moments


def solve_moments(partial_moments: DataFrame, shapes: Sequence[ModelSpec]) -> DataFrame:
    """Sum each id's partial moments and solve. Return the columns of `FactorSolver.solve` plus ``moments``.

    Each task carries only one running sum between batches, so memory use does not grow with the rows per id.
    """

    def solve_batch(ids: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        moments = unpack_moments(sums[:, 1:], [spec.rank for spec in shapes])
        solutions = build_solution_batch(
            ids, sums[:, 0].astype(np.int64), moments, shapes
        )
        return solutions.append_column("moments", to_list_array(sums[:, 1:]))

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_id, pending_sum = [], []
        for batch in batches:
            ids = np.concatenate([*pending_id, batch["id"].to_numpy()])
            rows = np.column_stack(
                [batch["n_ratings"].to_numpy(), to_matrix(batch["moments"])]
            )
            ids, group_starts = np.unique(ids, return_index=True)
            sums = np.add.reduceat(np.concatenate([*pending_sum, rows]), group_starts)
            yield solve_batch(ids[:-1], sums[:-1])
            pending_id, pending_sum = [ids[-1:]], [sums[-1:]]
        if pending_id:
            yield solve_batch(pending_id[0], pending_sum[0])

    schema = from_arrow_schema(SOLUTION_SCHEMA.append(_MOMENTS_SCHEMA.field("moments")))
    return (
        partial_moments.repartition("id")
        .sortWithinPartitions("id")
        .mapInArrow(solve_partition, schema)
    )


class _BlockPartitioning:
    """Rating pairs partitioned into numbered blocks by ``unit``; pairs with the same ``unit`` share a block."""

    def __init__(self, pairs: DataFrame, num_pairs: int, block_size: int):
        self._tasks, num_blocks = compute_block_layout(
            pairs.sparkSession, num_pairs, block_size
        )
        block_id = F.pmod("unit", F.lit(num_blocks)).cast("int").alias("block")
        pairs = pairs.select(block_id, "id", "other_id", "n", "total", "squares")
        self._pairs = pairs.repartitionById(self._tasks, "block")
        # Routing table from each fixed vector to the blocks that need it: at most one entry per block, even for hot ids.
        self._needs = pairs.groupBy(F.col("other_id").alias("id")).agg(
            F.collect_set("block").alias("blocks")
        )

    def reduce(
        self,
        fixed_factors: DataFrame,
        shapes: Sequence[ModelSpec],
        build_batch: Callable,
        schema: pa.Schema,
    ) -> DataFrame:
        """Compute the moments of the ids in each block and apply ``build_batch`` to them."""

        def reduce_block(pairs: pa.Table, vectors: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [
                    build_batch(*batch_args, shapes)
                    for batch_args in _compute_block_moments(pairs, vectors, shapes)
                ],
                schema,
            )

        replicated_factors = self._needs.join(fixed_factors, "id").select(
            F.explode("blocks").alias("to"), "id", "features"
        )
        cogrouped = self._pairs.groupBy("block").cogroup(
            replicated_factors.repartitionById(self._tasks, "to").groupBy("to")
        )
        return cogrouped.applyInArrow(reduce_block, from_arrow_schema(schema))


def _compute_block_moments(
    pairs: pa.Table, vectors: pa.Table, shapes: Sequence[ModelSpec]
) -> Iterator[tuple]:
    """Yield a block's ids, rating counts and per-model moments in small batches."""
    ids, *sums = (pairs[name].to_numpy() for name in ("id", "n", "total", "squares"))
    groups = RatingGroups.of(
        ids, pc.index_in(pairs["other_id"], vectors["id"]).to_numpy(), *sums
    )
    for batch_indices, counts, moments in groups.moments(
        to_matrix(vectors["features"]), [spec.rank for spec in shapes]
    ):
        yield groups.keys[batch_indices], counts, moments


def build_solution_batch(
    ids: np.ndarray, counts: np.ndarray, moments: list, shapes: Sequence[ModelSpec]
) -> pa.RecordBatch:
    """Solve for ``ids`` from their rating counts and per-model moments, returning a batch of `FactorSolver.solve` rows."""
    vectors, errors, penalties = zip(
        *(solve_factors(m, counts, spec.reg_param) for m, spec in zip(moments, shapes))
    )
    return pa.record_batch(
        [ids, counts, to_list_array(np.hstack(vectors)), sum(errors), sum(penalties)],
        schema=SOLUTION_SCHEMA,
    )


def _build_moments_batch(
    ids: np.ndarray, counts: np.ndarray, moments: list, shapes: Sequence[ModelSpec]
) -> pa.RecordBatch:
    return pa.record_batch(
        [ids, counts, to_list_array(pack_moments(moments))], schema=_MOMENTS_SCHEMA
    )
