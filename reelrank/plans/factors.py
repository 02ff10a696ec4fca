"""Jobs that inspect the stored model's movie factors. ``rank`` is the number of latent dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import factors
from reelrank.operators.catalog import with_details
from reelrank.operators.model import DEFAULT_RANK, filter_valid_vectors
from reelrank.plans.steps import DEFAULT_TOP_K
from reelrank.sources.dataset import Dataset


def factors_wide(
    spark: SparkSession, data_dir: str, *, rank: int = DEFAULT_RANK
) -> DataFrame:
    """Register the movie vectors as the temp view ``movie_factors_wide``, with one column per dimension."""
    wide_factors = factors.expand_feature_columns(
        filter_valid_vectors(Dataset(spark, data_dir)["movie_factors"], rank), rank
    )
    wide_factors.createOrReplaceTempView("movie_factors_wide")
    return wide_factors


def latent_factor_themes(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = DEFAULT_RANK,
    count: int = DEFAULT_TOP_K,
) -> DataFrame:
    """List the movies with the highest loadings on each latent factor, to help interpret it."""
    data = Dataset(spark, data_dir)
    return with_details(
        factors.get_top_loadings(
            filter_valid_vectors(data["movie_factors"], rank), count
        ),
        data["movies"],
    )


def movie_clusters(
    spark: SparkSession, data_dir: str, *, rank: int = DEFAULT_RANK, clusters: int = 18
) -> DataFrame:
    """Cluster movies by their normalized vectors. The default cluster count matches the number of genres."""
    return factors.cluster_normalized_vectors(
        filter_valid_vectors(Dataset(spark, data_dir)["movie_factors"], rank),
        rank,
        clusters,
    )
