"""A matrix factorization model stored as user and movie factor DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.vectors import dot, is_valid_vector
from reelrank.operators.joins import join_user_movie_tables
from reelrank.sources.dataset import Dataset

DEFAULT_RANK = 15


@dataclass(frozen=True)
class FactorModel:
    """User factors (``user_id, features``) and movie factors (``movie_id, features``).

    A predicted rating is the dot product of a user vector and a movie vector. Newly trained and loaded models
    are interchangeable downstream.
    """

    users: DataFrame
    movies: DataFrame
    rank: int

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, rank: int = DEFAULT_RANK
    ) -> FactorModel:
        """Load a model from the ``user_factors`` and ``movie_factors`` tables under ``path``."""
        dataset = Dataset(spark, path)
        return cls(
            filter_valid_vectors(dataset["user_factors"], rank),
            filter_valid_vectors(dataset["movie_factors"], rank),
            rank,
        )

    def save(self, path: str) -> None:
        """Write both factor tables to a new directory, in the layout that `load` reads."""
        users, movies = (
            factors.withColumn("features", F.col("features").cast("array<float>"))
            for factors in (self.users, self.movies)
        )
        Dataset(users.sparkSession, path).write(
            user_factors=users, movie_factors=movies
        )

    def with_vectors(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``user_features``, ``movie_features`` and any other factor table columns to each (user, movie) pair."""
        users = self.users.withColumnRenamed("features", "user_features")
        movies = self.movies.withColumnRenamed("features", "movie_features")
        joined = join_user_movie_tables(pairs, users, movies, how, self.rank)
        return joined.select(
            *dict.fromkeys([*pairs.columns, *users.columns, *movies.columns])
        )

    def predict(self, pairs: DataFrame, keep_cold: bool = False) -> DataFrame:
        """Add an unclipped ``prediction`` column.

        Cold-start rows, whose user or movie has no vector, are dropped. Set ``keep_cold`` to keep them with a
        null prediction.
        """
        feature_cols = "user_features", "movie_features"
        joined = self.with_vectors(pairs, "left" if keep_cold else "inner")
        return joined.withColumn("prediction", dot(*feature_cols, self.rank)).drop(
            *feature_cols
        )

    def by_side(self) -> DataFrame:
        """Return the union of user and movie vectors as ``side, id, features``."""
        users = self.users.select(
            F.lit("user").alias("side"), F.col("user_id").alias("id"), "features"
        )
        return users.union(self.movies.select(F.lit("movie"), "movie_id", "features"))


def filter_valid_vectors(vectors: DataFrame, rank: int = DEFAULT_RANK) -> DataFrame:
    """Keep the rows whose ``features`` are exactly ``rank`` finite values. Any other vector is treated as missing."""
    return vectors.filter(is_valid_vector("features", rank))
