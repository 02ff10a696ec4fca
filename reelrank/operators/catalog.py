"""Movie catalog operators: rating coverage, genres, and enrichment of results with movie details."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.ratings import median_rating
from reelrank.functions.text import genre_pieces, genre_set, imdb_key, release_year
from reelrank.operators.joins import lookup_join
from reelrank.operators.ratings import filter_valid_ratings

_SUMMARY_STATS_SQL = """
WITH coverage AS (
    SELECT m.movie_id AS listed_id, r.movie_id AS rated_id, title, genres
    FROM {movies} m FULL JOIN (SELECT DISTINCT movie_id FROM {ratings}) r ON m.movie_id = r.movie_id
)
SELECT (SELECT count(DISTINCT user_id) FROM {ratings}) AS n_users,
       count(listed_id) AS n_movies,
       count(rated_id) AS n_rated_movies,
       count(listed_id) FILTER (WHERE rated_id IS NULL) AS n_unrated_movies,
       count(DISTINCT CASE WHEN listed_id IS NOT NULL AND rated_id IS NULL THEN struct(title, genres) END)
           AS n_unrated_titles,
       (SELECT count(*) FROM {genres}) AS n_genres
FROM coverage
"""


def compute_summary_stats(
    ratings: DataFrame, movies: DataFrame, genres: DataFrame
) -> DataFrame:
    """Return one row with counts of users, catalog movies, rated and unrated movies, and rows in ``genres``."""
    return ratings.sparkSession.sql(
        _SUMMARY_STATS_SQL, ratings=ratings, movies=movies, genres=genres
    )


def with_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the ``title`` of each row's movie, or null if the movie is not in the catalog."""
    return with_details(df, movies.select("movie_id", "title"))


def with_details(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the ``title`` and ``genres`` of each row's movie, or nulls if the movie is not in the catalog."""
    joined = lookup_join(df, movies, "movie_id", "left", costly=True)
    return joined.select(*df.columns, *movies.drop("movie_id").columns)


def filter_by_ids(df: DataFrame, key: str, ids: Sequence[int]) -> DataFrame:
    """Return the rows with the given ids. The predicate is pushed down to the scan."""
    return df.filter(F.col(key).isin(*ids) if ids else F.lit(False))


def find_unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the movies with no ratings. Unlike ``NOT IN``, the anti join is unaffected by null ids in ``ratings``."""
    return movies.join(ratings.select("movie_id").distinct(), "movie_id", "left_anti")


def get_unrated_titles(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the distinct ``title, genres`` pairs of unrated movies."""
    return find_unrated_movies(movies, ratings).select("title", "genres").distinct()


def explode_genres(movies: DataFrame) -> DataFrame:
    """Explode each genre list into one row per entry, without normalization, with its 1-based ``position``."""
    exploded = movies.select(
        "movie_id", F.posexplode(genre_pieces()).alias("position", "genre")
    )
    return exploded.withColumn("position", F.col("position") + 1)


def get_genre_sets(movies: DataFrame) -> DataFrame:
    """Return ``movie_id, genres``, where ``genres`` is an array of the distinct non-empty entries."""
    return movies.select("movie_id", genre_set().alias("genres"))


def count_genres(movies: DataFrame) -> DataFrame:
    """Count the occurrences of each genre in the genre lists and add its ``position`` when sorted by name."""
    counts = explode_genres(movies).groupBy("genre").agg(F.count("*").alias("n_movies"))
    return counts.withColumn(
        "position", F.row_number().over(Window.orderBy("genre"))
    )  # Small: one row per genre.


def build_movie_profiles(
    movies: DataFrame, links: DataFrame, ratings: DataFrame, tags: DataFrame
) -> DataFrame:
    """Build one row per movie with its release year, external ids, rating statistics and tag count."""
    rating_stats = (
        filter_valid_ratings(ratings)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.avg("rating").alias("mean_rating"),
            median_rating().alias("median_rating"),
        )
    )
    tag_counts = tags.groupBy("movie_id").agg(F.count("tag").alias("n_tags"))
    joined = (
        movies.join(links, "movie_id", "left")
        .join(rating_stats, "movie_id", "left")
        .join(tag_counts, "movie_id", "left")
    )
    return joined.select(
        "movie_id",
        "title",
        release_year().alias("release_year"),
        imdb_key().alias("imdb_key"),
        "tmdb_id",
        F.zeroifnull("n_ratings").alias("n_ratings"),
        "mean_rating",
        "median_rating",
        F.zeroifnull("n_tags").alias("n_tags"),
    )
