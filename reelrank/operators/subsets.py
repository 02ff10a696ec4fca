"""Dataset subsets in which users and movies meet minimum rating counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators import activity
from reelrank.operators.joins import semi_join
from reelrank.operators.ratings import filter_valid_ratings
from reelrank.sources.scratch import IterationCheckpoint, materialize, scratch_scope

_COMPACTION_THRESHOLD = 0.75


def filter_to_active_users(
    ratings: DataFrame, tags: DataFrame, movies: DataFrame, min_movies: int
) -> tuple[DataFrame, DataFrame]:
    """Filter valid ratings and non-null tags to catalog movies and to users who rated at least ``min_movies`` of them."""
    catalog_ratings = semi_join(filter_valid_ratings(ratings), movies, "movie_id")
    catalog_tags = semi_join(tags.filter(F.isnotnull("tag")), movies, "movie_id")
    active_users = materialize(
        activity.count_per_user(catalog_ratings)
        .filter(F.col("n_movies") >= min_movies)
        .select("user_id")
    )
    return semi_join(catalog_ratings, active_users, "user_id", like=ratings), semi_join(
        catalog_tags, active_users, "user_id", like=tags
    )


def count_movie_activity(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return ``movie_id, n_ratings, n_tags`` for each movie that has a rating or a tag."""
    events = ratings.select("movie_id", F.lit(True).alias("rated")).union(
        tags.select("movie_id", F.lit(False))
    )
    return events.groupBy("movie_id").agg(
        F.count_if("rated").alias("n_ratings"),
        F.count_if(~F.col("rated")).alias("n_tags"),
    )


def compute_k_core(ratings: DataFrame, min_movies: int, min_users: int) -> DataFrame:
    """Return ``side, id, degree`` for the k-core: the largest user-movie subgraph in which all nodes meet their minimum degree.

    Each iteration prunes the nodes below their minimum and decrements their neighbors' degrees. Only the degree table
    is rewritten every time. The edges (``pairs``) are not reshuffled once few nodes are being pruned, and are compacted
    whenever a quarter of them are stale. Each iteration deletes the previous one's scratch tables.
    """
    is_weak = F.col("degree") < F.when(F.col("side") == "user", min_movies).otherwise(
        min_users
    )
    pair_checkpoint = IterationCheckpoint()
    member_checkpoint = IterationCheckpoint()
    num_stored_pairs = None
    pairs = pair_checkpoint.write(
        filter_valid_ratings(ratings).select("user_id", "movie_id").distinct()
    )
    members = member_checkpoint.write(
        activity.count_by_side(pairs).withColumnRenamed("n_ratings", "degree")
    )
    while True:
        weak_sides, num_live_pairs = members.agg(
            F.collect_set(F.when(is_weak, F.col("side"))), F.sum("degree") / 2
        ).first()
        if not weak_sides:
            break
        num_stored_pairs = num_stored_pairs or num_live_pairs
        with scratch_scope():
            if num_live_pairs < _COMPACTION_THRESHOLD * num_stored_pairs:
                pairs, num_stored_pairs = (
                    pair_checkpoint.write(_filter_by_members(pairs, members)),
                    num_live_pairs,
                )
            members = member_checkpoint.write(
                _without(members, is_weak, weak_sides, pairs)
            )
    core = materialize(members)
    pair_checkpoint.clear()
    member_checkpoint.clear()
    return core


def filter_ratings_by_members(ratings: DataFrame, members: DataFrame) -> DataFrame:
    """Return the valid ratings whose user and movie both appear in ``members``, a table of ``side, id``."""
    return _filter_by_members(filter_valid_ratings(ratings), members)


def _without(
    members: DataFrame, is_weak: Column, weak_sides: list[str], pairs: DataFrame
) -> DataFrame:
    """Prune the members matching ``is_weak`` and reduce each remaining degree by the number of pruned neighbors."""
    pruned = materialize(members.filter(is_weak))
    degree_terms = members.filter(~is_weak).withColumn("stays", F.lit(True))
    for weak_side in weak_sides:
        side = "user" if weak_side == "movie" else "movie"
        removed_pairs = semi_join(pairs, _ids(pruned, weak_side), f"{weak_side}_id")
        degree_terms = degree_terms.union(
            removed_pairs.select(F.lit(side), f"{side}_id", F.lit(-1), F.lit(False))
        )
    degrees = degree_terms.groupBy("side", "id").agg(
        F.sum("degree").alias("degree"), F.bool_or("stays").alias("stays")
    )
    return degrees.filter("stays").drop("stays")


def _filter_by_members(df: DataFrame, members: DataFrame) -> DataFrame:
    filtered_by_movie = semi_join(df, _ids(members, "movie"), "movie_id")
    return semi_join(filtered_by_movie, _ids(members, "user"), "user_id", like=df)


def _ids(members: DataFrame, side: str) -> DataFrame:
    return members.filter(F.col("side") == side).select(F.col("id").alias(f"{side}_id"))
