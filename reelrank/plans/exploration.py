"""Exploratory jobs that preview tables and summarize rating volume and user activity."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import activity, genres
from reelrank.operators.catalog import with_titles
from reelrank.operators.ordering import get_top_rows
from reelrank.sources.dataset import Dataset


def ratings_preview(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the first ``count`` ratings, ordered by user, movie and timestamp."""
    sort_columns = [
        F.asc_nulls_last(name)
        for name in ("user_id", "movie_id", "rated_sec", "rating")
    ]
    return get_top_rows(Dataset(spark, data_dir)["ratings"], sort_columns, count)


def table_previews(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Preview movies and links ordered by id, and tags ordered by user, movie, timestamp and text."""
    data = Dataset(spark, data_dir)
    sort_keys_by_table = {
        "movies": ["movie_id"],
        "links": ["movie_id"],
        "tags": ["user_id", "movie_id", "tagged_sec", "tag"],
    }
    previews = (
        get_top_rows(data[table], [*map(F.asc_nulls_last, sort_keys)], count).select(
            F.lit(table).alias("source"), "*"
        )
        for table, sort_keys in sort_keys_by_table.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), previews)


def explore_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sparsity: the minimum ratings per user and per movie, and the number of movies rated only once."""
    return activity.summarize_sparsity(Dataset(spark, data_dir)["ratings"])


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings and distinct movies per user."""
    return activity.count_per_user(Dataset(spark, data_dir)["ratings"])


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings and distinct users per rated movie."""
    return activity.count_per_movie(Dataset(spark, data_dir)["ratings"])


def single_rater_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the movies that have exactly one rating, along with that rating."""
    data = Dataset(spark, data_dir)
    singleton_ratings = with_titles(
        activity.find_singleton_ratings(data["ratings"]), data["movies"]
    )
    return singleton_ratings.select(
        "movie_id", "title", "user_id", "rating", "rated_sec"
    )


def monthly_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rating volume, mean rating and user growth by month."""
    return activity.summarize_by_month(Dataset(spark, data_dir)["ratings"])


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the number of ratings per user and per movie."""
    return activity.estimate_count_quantiles(Dataset(spark, data_dir)["ratings"])


def approx_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users and rated movies, overall and per genre."""
    data = Dataset(spark, data_dir)
    return genres.estimate_audience_sizes(data["ratings"], data["movies"])
