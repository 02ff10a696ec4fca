"""Rating activity statistics for users and movies.

These are all plain aggregations, which Spark partially aggregates before the shuffle, so hot keys do not
cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.ratings import is_valid_rating
from reelrank.operators.ratings import get_dated_ratings

DEFAULT_PERCENTILES = (1, 25, 50, 75, 90, 99)
_QUANTILE_ACCURACY = 10_000


def explode_by_side(df: DataFrame) -> DataFrame:
    """Emit each row twice: with ``side`` 'user' and the user id as ``id``, and with 'movie' and the movie id."""
    sides = F.stack(F.lit(2), F.lit("user"), "user_id", F.lit("movie"), "movie_id")
    return df.select("*", sides.alias("side", "id"))


def count_by_side(df: DataFrame) -> DataFrame:
    """Return ``side, id, n_ratings`` for all users and movies in a single pass."""
    return (
        explode_by_side(df)
        .filter(F.col("id").isNotNull())
        .groupBy("side", "id")
        .agg(F.count("*").alias("n_ratings"))
    )


def count_per_user(ratings: DataFrame) -> DataFrame:
    """Count the ratings and distinct movies for each user."""
    return _count_by_key(ratings, "user_id", "movie_id", "n_movies")


def count_per_movie(ratings: DataFrame) -> DataFrame:
    """Count the ratings and distinct users for each rated movie."""
    return _count_by_key(ratings, "movie_id", "user_id", "n_users")


def _count_by_key(
    ratings: DataFrame, key: str, distinct_col: str, output_col: str
) -> DataFrame:
    counts = F.count("*").alias("n_ratings"), F.count_distinct(distinct_col).alias(
        output_col
    )
    return ratings.filter(F.col(key).isNotNull()).groupBy(key).agg(*counts)


def summarize_sparsity(ratings: DataFrame) -> DataFrame:
    """Return one row with the minimum ratings per user and per movie, and counts of single-rating and rated movies."""
    n_ratings = F.col("n_ratings")
    is_movie = F.col("side") == "movie"
    return count_by_side(ratings).agg(
        F.min(F.when(~is_movie, n_ratings)).alias("min_ratings_per_user"),
        F.min(F.when(is_movie, n_ratings)).alias("min_ratings_per_movie"),
        F.count_if(is_movie & (n_ratings == 1)).alias("n_single_rater_movies"),
        F.count_if(is_movie).alias("n_rated_movies"),
    )


def find_singleton_ratings(ratings: DataFrame) -> DataFrame:
    """Return the ratings of movies that were rated exactly once. Invalid rating values become null."""
    movie_stats = (
        ratings.filter(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.max("user_id").alias("user_id"),
            F.max(F.when(is_valid_rating(), F.col("rating"))).alias("rating"),
            F.max("rated_sec").alias("rated_sec"),
        )
    )
    return movie_stats.filter(F.col("n_ratings") == 1).drop("n_ratings")


def estimate_count_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = DEFAULT_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the rating counts per user and per movie, with a rank error of at most 0.01%."""
    estimates = F.percentile_approx(
        "n_ratings", [percent / 100 for percent in percentiles], _QUANTILE_ACCURACY
    )
    side_stats = (
        count_by_side(ratings)
        .groupBy("side")
        .agg(F.count("*").alias("n_ids"), estimates.alias("estimates"))
    )
    exploded = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    ).alias("percent", "n_ratings")
    return side_stats.select("side", "n_ids", exploded).select(
        "side", "percent", "n_ids", "n_ratings"
    )


def summarize_by_month(ratings: DataFrame) -> DataFrame:
    """Compute the rating count, mean rating, and active, new and cumulative users for each UTC month.

    The valid timestamp range spans 3,803 months, which bounds the partition size of both windows.
    """
    user_months = (
        get_dated_ratings(ratings)
        .groupBy("user_id", F.trunc("day", "month").alias("start"))
        .agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    )
    is_new = F.col("start") == F.min("start").over(Window.partitionBy("user_id"))
    monthly_stats = (
        user_months.withColumn("is_new", is_new)
        .groupBy("start")
        .agg(
            F.sum("n").alias("n_ratings"),
            (F.sum("total") / F.sum("n")).alias("mean_rating"),
            F.count("*").alias("n_users"),
            F.count_if("is_new").alias("n_new_users"),
        )
    )
    return monthly_stats.select(
        F.substring(F.col("start").cast("string"), 1, 7).alias("month"),
        *monthly_stats.columns[1:],
        F.sum("n_new_users").over(Window.orderBy("start")).alias("total_users"),
    )
