"""Warm-start ALS training: full iterations, or a single fold-in step for new users and movies."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.joins import semi_join, anti_join
from reelrank.operators.least_squares import (
    BLOCK_SIZE,
    ModelSpec,
    FactorSolver,
    mean_loss,
    aggregate_rating_pairs,
)
from reelrank.operators.model import FactorModel
from reelrank.operators.rating_blocks import RatingBlocks
from reelrank.session import run_concurrently
from reelrank.sources.scratch import IterationCheckpoint, ScratchManager, materialize

# Upper bounds on the iterations run and values shuffled between checkpoints. At least one iteration always runs.
_ITERATIONS_PER_WRITE = 5
_NUMBERS_PER_WRITE = 128_000_000


class AlsSolver:
    """ALS solver shared by training, tuning and model refresh, at any data size.

    Unlike MLlib's ALS, it warm-starts from given movie factors, so training can be stopped and resumed. It also trains
    multiple models in one pass and handles arbitrarily large ids and skewed keys. Rating blocks are built lazily and
    released when the ``with`` block exits. Factor DataFrames here have the columns ``id, features``. As with
    `aggregate_rating_pairs`, set ``by_user`` if the ratings are cheap to read.
    """

    def __init__(
        self,
        ratings: DataFrame,
        specs: Sequence[ModelSpec],
        block_size: int = BLOCK_SIZE,
        *,
        by_user: bool = False,
    ):
        self._ratings = ratings
        self._shapes = specs
        self._block_size = block_size
        self._by_user = by_user
        self._scratch = ScratchManager()
        self._blocks = None

    def __enter__(self) -> AlsSolver:
        return self

    def __exit__(self, *_) -> None:
        if self._blocks:
            self._blocks.release()
        self._scratch.clear()

    def random_movies(self, seed: int) -> DataFrame:
        """Return initial movie factors with approximately unit norm, determined only by the id and seed."""

        def random_vector(rank: int) -> Column:
            scale = 2**63 * math.sqrt(rank / 3)
            return F.transform(
                F.sequence(F.lit(1), F.lit(rank)),
                lambda i: F.xxhash64("id", i, F.lit(seed)) / scale,
            )

        features = F.concat(*(random_vector(spec.rank) for spec in self._shapes)).cast(
            "array<float>"
        )
        return self._arranged().ids("movie").withColumn("features", features)

    def fit_users(self, movies: DataFrame) -> DataFrame:
        """Solve for user factors with movie factors held fixed. The output schema matches `FactorSolver.solve`."""
        return self._half_steps("movie", movies, 1)

    def fit_movies(self, users: DataFrame) -> DataFrame:
        """Solve for movie factors with user factors held fixed. The output schema matches `FactorSolver.solve`."""
        return self._half_steps("user", users, 1)

    def run(self, movies: DataFrame, iterations: int) -> FactorModel:
        """Run ALS iterations, each fitting the users and then the movies, and return the model.

        Factors are checkpointed to scratch storage every few iterations, or every iteration if they are large. This
        frees accumulated shuffle files and limits recomputation after an executor loss. Published factors are already
        in scratch storage and need no checkpoint.
        """
        blocks = self._arranged()
        checkpoint = IterationCheckpoint()
        checkpoint_interval = max(
            1,
            min(_ITERATIONS_PER_WRITE, _NUMBERS_PER_WRITE // (1 + blocks.numbers_sent)),
        )
        while iterations > checkpoint_interval and not blocks.publishing:
            movies = checkpoint.write(
                self._half_steps("movie", movies, 2 * checkpoint_interval).select(
                    "id", "features"
                )
            )
            iterations -= checkpoint_interval
        users = materialize(self._half_steps("movie", movies, 2 * iterations - 1))
        checkpoint.clear()
        return self.model(users, materialize(self.fit_movies(users)))

    def model(self, users: DataFrame, movies: DataFrame) -> FactorModel:
        """Build a `FactorModel` from fitted user and movie factors."""
        return FactorModel(
            users.select(F.col("id").alias("user_id"), "features"),
            movies.select(F.col("id").alias("movie_id"), "features"),
            sum(spec.rank for spec in self._shapes),
        )

    @cached_property
    def _pairs(self) -> DataFrame:
        with self._scratch.collecting():
            return aggregate_rating_pairs(self._ratings, self._by_user)

    def _half_steps(self, side: str, vectors: DataFrame, count: int) -> DataFrame:
        return self._arranged().half_steps(side, vectors, count)

    def _arranged(self) -> RatingBlocks:
        if not self._blocks:
            with self._scratch.collecting():
                self._blocks = RatingBlocks(self._pairs, self._shapes, self._block_size)
        return self._blocks


def summarize_convergence(
    iterations: Sequence[tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Compute ``iteration, loss, rmse`` from the user and movie factors fitted in each `AlsSolver` iteration.

    Movies are fitted last, so their aggregates already contain the errors and the ratings are not rescanned.
    """
    loss_dfs = []
    for iteration, (users, movies) in enumerate(iterations, start=1):
        loss_terms = movies.unionByName(
            users.select("penalty"), allowMissingColumns=True
        )
        loss_dfs.append(loss_terms.withColumn("iteration", F.lit(iteration)))
    mse = F.sum("squared_error") / F.sum("n_ratings")
    metrics = (
        reduce(DataFrame.union, loss_dfs)
        .groupBy("iteration")
        .agg(
            (mse + F.sum("penalty") / F.sum("n_ratings")).alias("loss"),
            F.sqrt(mse).alias("rmse"),
        )
    )
    all_iterations = metrics.sparkSession.range(1, len(loss_dfs) + 1).select(
        F.col("id").cast("int").alias("iteration")
    )
    return all_iterations.join(metrics, "iteration", "left")


def fold_in(ratings: DataFrame, model: FactorModel, reg_param: float) -> DataFrame:
    """Return ``side, id, n_ratings, loss, features`` for users and movies that are missing from the model.

    Each new user or movie gets the factors that best fit its ratings with movies or users already in the model.
    ``loss`` is the mean squared error plus the regularization penalty.
    """
    factors_by_side = {"user": model.users, "movie": model.movies}

    def fold_in_side(side: str) -> DataFrame:
        [other_side] = factors_by_side.keys() - {side}
        known_factors = factors_by_side[side]
        fixed_factors = factors_by_side[other_side]
        new_ratings = semi_join(
            anti_join(ratings, known_factors, f"{side}_id"),
            fixed_factors,
            f"{other_side}_id",
            like=ratings,
        )
        solver = FactorSolver(
            aggregate_rating_pairs(new_ratings),
            f"{side}_id",
            [ModelSpec(model.rank, reg_param)],
        )
        new_factors = solver.solve(
            fixed_factors.withColumnRenamed(f"{other_side}_id", "id")
        )
        return new_factors.select(
            F.lit(side).alias("side"),
            "id",
            "n_ratings",
            mean_loss().alias("loss"),
            "features",
        )

    return reduce(
        DataFrame.union,
        run_concurrently(ratings.sparkSession, fold_in_side, factors_by_side),
    )
