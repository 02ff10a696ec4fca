"""Jobs that validate a dataset and extract clean subsets from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import integrity, subsets
from reelrank.operators.integrity import MIN_MOVIES_PER_USER
from reelrank.operators.ratings import get_training_rows, filter_invalid_ratings
from reelrank.sources.dataset import Dataset
from reelrank.sources.output import JobOutput
from reelrank.sources.schemas import CORE_TABLES


def dataset_integrity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the violations of each data quality rule and write the failing rows or ids to ``violations``."""
    data = Dataset(spark, data_dir)
    out = JobOutput(spark, out_dir, data.stamp(*CORE_TABLES))
    violations_by_rule = integrity.find_violations_by_rule(
        data["ratings"], data["movies"], data["tags"], data["links"]
    )
    violations = out.table(
        "violations",
        integrity.union_violations(violations_by_rule),
        partition_by=["rule"],
    )
    return integrity.count_violations(violations, list(violations_by_rule))


def prepare_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid ratings to ``training_rows`` and invalid ratings to ``unusable_ratings``."""
    data = Dataset(spark, data_dir)
    out = JobOutput(spark, out_dir, data.stamp("ratings"))
    out.table("unusable_ratings", filter_invalid_ratings(data["ratings"]))
    return out.table("training_rows", get_training_rows(data["ratings"]))


def active_user_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_movies: int = MIN_MOVIES_PER_USER,
) -> DataFrame:
    """Extract a consistent subset of active users and the movies they rated or tagged, and return those movies.

    The ``extract`` directory has the same layout as an input data directory, so any job can run on it.
    """
    data = Dataset(spark, data_dir)

    def write_extract(path: str) -> None:
        extract = Dataset(spark, path)
        ratings, tags = subsets.filter_to_active_users(
            data["ratings"], data["tags"], data["movies"], min_movies
        )
        extract.write(ratings=ratings, tags=tags)
        movie_activity = subsets.count_movie_activity(
            extract["ratings"], extract["tags"]
        )
        extract.write(
            movies=data["movies"].join(movie_activity, "movie_id", "left_semi")
        )
        extract.write(
            links=data["links"].join(extract["movies"], "movie_id", "left_semi")
        )

    extract = Dataset(
        spark,
        JobOutput(spark, out_dir, data.stamp(*CORE_TABLES), min_movies).step(
            "extract", write_extract
        ),
    )
    link_flags = extract["links"].select("movie_id", F.lit(True).alias("has_link"))
    movies = (
        extract["movies"]
        .drop("genres")
        .join(
            subsets.count_movie_activity(extract["ratings"], extract["tags"]),
            "movie_id",
        )
    )
    return movies.join(link_flags, "movie_id", "left").fillna({"has_link": False})


def dense_rating_core(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_movies: int = 20,
    min_users: int = 20,
) -> DataFrame:
    """Compute the k-core of users and movies that meet both thresholds and write its ratings to ``core_ratings``."""
    data = Dataset(spark, data_dir)
    out = JobOutput(spark, out_dir, data.stamp("ratings"), min_movies, min_users)
    members = out.table(
        "core_members",
        lambda: subsets.compute_k_core(data["ratings"], min_movies, min_users),
    )
    out.table(
        "core_ratings", subsets.filter_ratings_by_members(data["ratings"], members)
    )
    return members
