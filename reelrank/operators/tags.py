"""Deduplication and aggregation of users' free-text movie tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ratings import has_ids
from reelrank.functions.text import normal_tag
from reelrank.operators.ordering import top_k_per_group
from reelrank.operators.ratings import current


def deduplicate_tags(tags: DataFrame) -> DataFrame:
    """Return distinct (user, movie, tag) rows after normalizing case, trimming spaces and dropping empty tags."""
    normalized = tags.filter(has_ids() & (F.trim("tag") != "")).select(
        "user_id", "movie_id", normal_tag().alias("tag")
    )
    return normalized.distinct()


def get_top_tags_per_movie(tags: DataFrame, k: int) -> DataFrame:
    """Return each movie's top ``k`` tags by number of distinct users."""
    tag_counts = (
        deduplicate_tags(tags)
        .groupBy("movie_id", "tag")
        .agg(F.count("*").alias("n_users"))
    )
    return top_k_per_group(
        tag_counts, ["movie_id"], [F.desc("n_users"), "tag"], k
    ).select("movie_id", "rank", "tag", "n_users")


def summarize_ratings_by_tag(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """For each tag, return the number of tagged user-movie pairs and the count and mean of their latest ratings."""
    return (
        deduplicate_tags(tags)
        .join(current(ratings), ["user_id", "movie_id"], "left")
        .groupBy("tag")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count("rating").alias("n_rated"),
            F.avg("rating").alias("mean_rating"),
        )
    )
