"""Jobs that analyze user preferences by genre, decade and tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import genres, tags
from reelrank.sources.dataset import Dataset


def genre_decade_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by genre and release decade, counting each rating only once per subtotal."""
    dataset = Dataset(spark, data_dir)
    return genres.build_genre_decade_cube(dataset["ratings"], dataset["movies"])


def top_movies_per_genre(
    spark: SparkSession, data_dir: str, *, count: int = 10, min_raters: int = 20
) -> DataFrame:
    """Return the top-rated movies per genre, among those rated by at least ``min_raters`` users."""
    dataset = Dataset(spark, data_dir)
    return genres.get_top_rated_per_genre(
        dataset["ratings"], dataset["movies"], count, min_raters
    )


def user_genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, share and mean for each user and genre."""
    dataset = Dataset(spark, data_dir)
    return genres.build_user_genre_profiles(dataset["ratings"], dataset["movies"])


def top_tags_per_movie(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the top tags per movie, ranked by the number of users who applied them."""
    return tags.get_top_tags_per_movie(Dataset(spark, data_dir)["tags"], count)


def tag_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per tag, how users rated the movies they tagged, as an indicator of the tag's sentiment."""
    dataset = Dataset(spark, data_dir)
    return tags.summarize_ratings_by_tag(dataset["tags"], dataset["ratings"])
