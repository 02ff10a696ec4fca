"""Movie catalog jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import catalog
from reelrank.operators.model import DEFAULT_RANK, filter_valid_vectors
from reelrank.plans.steps import EXAMPLE_MOVIES, report_unknown_ids
from reelrank.sources.dataset import Dataset
from reelrank.sources.output import JobOutput
from reelrank.sources.schemas import CORE_TABLES


def catalog_sql_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register the four core tables and ``genres`` as SQL views, and count users, movies and genres."""
    dataset = Dataset(spark, data_dir)
    dataset.register_views(*CORE_TABLES)
    output = JobOutput(spark, out_dir, dataset.stamp("movies"))
    genres = output.view(
        "genres", catalog.explode_genres(dataset["movies"]).select("genre").distinct()
    )
    return catalog.compute_summary_stats(
        spark.table("ratings"), spark.table("movies"), genres
    )


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct titles and genres of catalog movies that have no ratings."""
    dataset = Dataset(spark, data_dir)
    return catalog.get_unrated_titles(dataset["movies"], dataset["ratings"])


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each movie's genre list into one row per entry."""
    return catalog.explode_genres(Dataset(spark, data_dir)["movies"])


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies per genre, ordered by genre name."""
    return catalog.count_genres(Dataset(spark, data_dir)["movies"])


def movie_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    movie_ids: Sequence[int] = EXAMPLE_MOVIES,
    rank: int = DEFAULT_RANK,
) -> DataFrame:
    """Look up the catalog entry and stored vector for each movie id. Ids with neither are reported in ``movies_not_found``."""
    dataset = Dataset(spark, data_dir)
    movies = catalog.filter_by_ids(dataset["movies"], "movie_id", movie_ids)
    vectors = catalog.filter_by_ids(
        filter_valid_vectors(dataset["movie_factors"], rank), "movie_id", movie_ids
    )
    movie_details = movies.join(vectors, "movie_id", "full")
    output = JobOutput(spark, out_dir, dataset.stamp("movies", "movie_factors"), rank)
    report_unknown_ids(output, "movies_not_found", movie_details, "movie_id", movie_ids)
    return movie_details


def movie_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``movie_profiles``: one row per movie with its release year, external ids, rating statistics and tag count."""
    dataset = Dataset(spark, data_dir)
    profiles = catalog.build_movie_profiles(
        dataset["movies"], dataset["links"], dataset["ratings"], dataset["tags"]
    )
    return JobOutput(spark, out_dir, dataset.stamp(*CORE_TABLES)).table(
        "movie_profiles", profiles
    )
