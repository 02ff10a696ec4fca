"""Data quality rules, table comparison and column profiling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ratings import is_valid_rating
from reelrank.functions.text import release_year
from reelrank.operators import catalog
from reelrank.operators.joins import anti_join

MIN_MOVIES_PER_USER = 20


def find_violations_by_rule(
    ratings: DataFrame, movies: DataFrame, tags: DataFrame, links: DataFrame
) -> dict[str, DataFrame]:
    """Map each rule name to the rows or ids that violate it."""

    def find_orphans(df: DataFrame) -> DataFrame:
        return anti_join(df.filter(F.isnotnull("movie_id")), movies, "movie_id")

    pair_counts = (
        ratings.dropna(subset="user_id")
        .groupBy("user_id", "movie_id")
        .agg(F.count("movie_id").alias("n_ratings"))
    )
    movies_per_user = pair_counts.groupBy("user_id").agg(
        F.count_if(F.col("n_ratings") > 0).alias("n_movies")
    )
    return {
        "rating_null": ratings.filter(F.greatest(*map(F.isnull, ratings.columns))),
        "rating_scale": ratings.filter(~is_valid_rating()),
        "rating_repeat": pair_counts.filter(F.col("n_ratings") > 1),
        "rating_orphan": find_orphans(ratings),
        "tag_orphan": find_orphans(tags),
        "link_orphan": find_orphans(links),
        "user_under_20": movies_per_user.filter(
            F.col("n_movies") < MIN_MOVIES_PER_USER
        ),
        "movie_unused": catalog.find_unrated_movies(
            movies, ratings.select("movie_id").union(tags.select("movie_id"))
        ),
        "movie_unlinked": movies.join(links, "movie_id", "left_anti"),
        "title_without_year": movies.filter(release_year().isNull()),
    }


def union_violations(violations_by_rule: dict[str, DataFrame]) -> DataFrame:
    """Union all violations into one DataFrame with a ``rule`` column. Columns that do not apply to a rule are null."""
    labeled_dfs = (
        df.select(F.lit(rule).alias("rule"), "*")
        for rule, df in violations_by_rule.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labeled_dfs,
    )


def count_violations(violations: DataFrame, rules: list[str]) -> DataFrame:
    """Count the violations of each rule, including rules with none."""
    counts = violations.agg(
        *(F.count_if(F.col("rule") == rule).alias(rule) for rule in rules)
    )
    return counts.unpivot([], rules, "rule", "n_violations")


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Check whether two DataFrames contain the same rows, including duplicates.

    Compares row counts and sums of 64-bit row hashes, which avoids shuffling the rows.
    """

    def compute_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast(
            "decimal(28)"
        )
        return df.select(F.lit(sign).alias("sign"), (row_hash * sign).alias("hash"))

    diff = (
        compute_signed_hashes(left, 1)
        .union(compute_signed_hashes(right, -1))
        .agg(F.sum("sign"), F.sum("hash"))
    )
    return not any(diff.first())


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row, null and distinct counts, plus UTF-8 bytes for string columns, in a single pass."""

    def build_column_stats(name: str, is_string: bool) -> Column:
        n_bytes = (
            F.zeroifnull(F.sum(F.octet_length(name)))
            if is_string
            else F.lit(None).cast("bigint")
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(name)).alias("n_null"),
            F.count_distinct(name).alias("n_distinct"),
            n_bytes.alias("n_bytes"),
        )

    column_stats = F.array(
        *(build_column_stats(name, dtype == "string") for name, dtype in df.dtypes)
    )
    return df.agg(column_stats.alias("columns")).select(F.inline("columns"))
