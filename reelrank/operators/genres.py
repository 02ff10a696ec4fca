"""Aggregate ratings by genre."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.ratings import has_ids
from reelrank.functions.text import genre_set, release_decade
from reelrank.operators.catalog import get_genre_sets
from reelrank.operators.joins import (
    lookup_join,
    repartition_with_salt,
    estimate_num_partitions,
)
from reelrank.operators.ordering import top_k_per_group
from reelrank.operators.ratings import current, filter_valid_ratings

# HyperLogLog sketches with 2**14 registers estimate a distinct count with a standard error of 0.8%.
_SKETCH_BITS = 14


def build_genre_decade_cube(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating, user and movie counts and the mean rating by genre and decade, with subtotals and a grand total.

    A ``cube`` over exploded genres would count a rating once per genre in the subtotals. Instead, each movie
    is exploded into every cube cell it belongs to, exactly once per cell.
    """
    dimensions = ["genre", "decade"]
    ratings = filter_valid_ratings(ratings)
    movies = movies.select(
        "movie_id",
        _with_subtotal_key(genre_set()).alias("genre"),
        _with_subtotal_key(F.array(release_decade())).alias("decade"),
    )

    def explode_dimensions(df: DataFrame) -> DataFrame:
        return df.withColumn("genre", F.explode("genre")).withColumn(
            "decade", F.explode("decade")
        )

    per_movie = ratings.groupBy("movie_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )
    movie_totals = explode_dimensions(per_movie.join(movies, "movie_id"))

    # Distinct user counts are not additive across movies. Count them exactly with bitmaps, 64 consecutive ids per word.
    user_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod("user_id", F.lit(64)).cast("int")
    )
    ratings, num_partitions = ratings.withColumn(
        "word", F.shiftright("user_id", 6)
    ), estimate_num_partitions(ratings)
    # Repartition by bitmap word before exploding, so each task only holds aggregation state for its own words.
    by_word = repartition_with_salt(
        lookup_join(ratings, movies, "movie_id", tasks=num_partitions),
        "word",
        num_partitions,
        like=ratings,
    )
    user_counts = (
        explode_dimensions(by_word)
        .groupBy(*dimensions, "word", "_salt")
        .agg(F.bit_or(user_bit).alias("bits"))
        .repartition(num_partitions, "word")
        .groupBy(*dimensions, "word")
        .agg(F.bit_count(F.bit_or("bits")).alias("n_users"))
    )

    cube = (
        movie_totals.unionByName(user_counts, allowMissingColumns=True)
        .groupBy(*dimensions)
        .agg(
            F.sum("n").alias("n_ratings"),
            F.sum("n_users").alias("n_users"),
            F.count("n").alias("n_movies"),
            (F.sum("total") / F.sum("n")).alias("mean_rating"),
        )
    )
    level = F.concat_ws(
        "_", *(F.when(F.col(name).isNotNull(), name) for name in dimensions)
    )
    return cube.select(
        F.when(level == "", "total").otherwise(level).alias("level"),
        *(F.coalesce(name, F.lit("all")).alias(name) for name in dimensions),
        *cube.columns[len(dimensions) :],
    )


def get_top_rated_per_genre(
    ratings: DataFrame, movies: DataFrame, k: int, min_raters: int
) -> DataFrame:
    """Return the top ``k`` movies per genre by mean rating, using only each user's latest rating of a movie."""
    movie_stats = (
        current(ratings)
        .groupBy("movie_id")
        .agg(F.count("*").alias("n_raters"), F.avg("rating").alias("mean_rating"))
    )
    eligible = movie_stats.filter(F.col("n_raters") >= min_raters).join(
        movies, "movie_id"
    )
    order_by = [F.desc("mean_rating"), F.desc("n_raters"), "movie_id"]
    top_movies = top_k_per_group(
        eligible.withColumn("genre", F.explode(genre_set())), ["genre"], order_by, k
    )
    return top_movies.select(
        "genre", "rank", "movie_id", "title", "n_raters", "mean_rating"
    )


def build_user_genre_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the rating count, mean rating and ``share`` of the user's ratings for each user and genre.

    Ratings are repartitioned by user before exploding genres, so each task only holds aggregation state for its own users.
    """
    ratings = filter_valid_ratings(ratings)
    num_partitions = estimate_num_partitions(ratings)
    with_genres = lookup_join(
        ratings, get_genre_sets(movies), "movie_id", "left", tasks=num_partitions
    )
    profiles = (
        repartition_with_salt(with_genres, "user_id", num_partitions, like=ratings)
        .withColumn("genre", F.explode(_with_subtotal_key(F.col("genres"))))
        .groupBy("user_id", "_salt", "genre")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
        .repartition(num_partitions, "user_id")
        .groupBy("user_id", "genre")
        .agg(
            F.sum("n").alias("n_ratings"),
            (F.sum("total") / F.sum("n")).alias("mean_rating"),
        )
    )
    user_total = F.max("n_ratings").over(Window.partitionBy("user_id"))
    return profiles.withColumn("share", F.col("n_ratings") / user_total).filter(
        F.col("genre").isNotNull()
    )


def estimate_audience_sizes(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate distinct user and movie counts, overall and per genre, using fixed-size HyperLogLog sketches."""
    with_genres = lookup_join(
        ratings.filter(has_ids()), get_genre_sets(movies), "movie_id", "left"
    )
    # An all-null row does not affect the counts, but ensures the overall row is returned even with no ratings.
    with_genres = with_genres.unionByName(
        ratings.sparkSession.range(1, numPartitions=1).drop("id"),
        allowMissingColumns=True,
    )
    sizes = (
        with_genres.withColumn("genre", F.explode(_with_subtotal_key(F.col("genres"))))
        .groupBy("genre")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", _SKETCH_BITS)).alias(
                "n_users"
            ),
            F.hll_sketch_estimate(F.hll_sketch_agg("movie_id", _SKETCH_BITS)).alias(
                "n_movies"
            ),
        )
    )
    scope = F.when(F.col("genre").isNull(), "all").otherwise("genre")
    return sizes.select(
        scope.alias("scope"),
        F.coalesce("genre", F.lit("all")).alias("genre"),
        "n_users",
        "n_movies",
    )


def _with_subtotal_key(values: Column) -> Column:
    """Append a null to an array of grouping values, to act as the subtotal key."""
    return F.array_append(F.coalesce(values, F.array()), F.lit(None).cast("string"))
