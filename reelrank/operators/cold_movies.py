"""Estimate vectors for cold-start movies from the vectors of movies with the same genres and tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ratings import has_ids
from reelrank.functions.text import genre_set, normal_tag
from reelrank.operators.joins import lookup_join
from reelrank.sources.scratch import materialize

_NO_GENRE = "(no genres listed)"


def estimate_vectors(
    movies: DataFrame, tags: DataFrame, vectors: DataFrame, rank: int
) -> DataFrame:
    """Return ``movie_id, features, n_labels`` for each catalog movie missing from ``vectors``.

    A label is a genre or a tag, and its centroid is the mean vector of the catalog movies with that label. Each
    estimate is the mean of the movie's label centroids. A movie without centroids falls back to the mean vector of
    all catalog movies, or to nulls if no catalog movie has a vector.
    """
    catalog_vectors = vectors.join(movies, "movie_id", "left_semi")
    cold_movies = movies.join(vectors, "movie_id", "left_anti").select("movie_id")
    labels = materialize(_get_movie_labels(movies, tags))
    centroids = materialize(
        lookup_join(labels, catalog_vectors, "movie_id")
        .groupBy("label")
        .agg(_mean_vector(rank))
    )
    cold_labels = lookup_join(labels, cold_movies, "movie_id", "left_semi")
    estimates = lookup_join(cold_labels, centroids, "label", like=labels).groupBy(
        "movie_id"
    )
    estimates = estimates.agg(_mean_vector(rank), F.count("*").alias("n_labels"))
    return cold_movies.join(estimates, "movie_id", "left").select(
        "movie_id",
        F.coalesce("features", catalog_vectors.agg(_mean_vector(rank)).scalar()).alias(
            "features"
        ),
        F.zeroifnull("n_labels").alias("n_labels"),
    )


def _get_movie_labels(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Return distinct ``movie_id, label`` pairs. Labels are prefixed so that genres and tags cannot collide."""
    genres = movies.select(
        "movie_id", F.explode(F.array_remove(genre_set(), _NO_GENRE)).alias("genre")
    )
    tag_labels = tags.filter(has_ids() & (F.trim("tag") != "")).select(
        "movie_id", F.concat(F.lit("tag "), normal_tag())
    )
    return genres.select(
        "movie_id", F.concat(F.lit("genre "), "genre").alias("label")
    ).union(tag_labels.distinct())


def _mean_vector(rank: int) -> Column:
    return F.array(*(F.avg(F.get("features", i)) for i in range(rank))).alias(
        "features"
    )
