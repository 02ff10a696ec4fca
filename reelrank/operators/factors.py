"""Inspect and cluster a model's movie factor vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.vectors import is_nonzero, norm, squared_distance
from reelrank.operators.ordering import top_k_per_group
from reelrank.operators.ratings import DEFAULT_SEED
from reelrank.sources.scratch import materialize


def expand_feature_columns(vectors: DataFrame, rank: int) -> DataFrame:
    """Expand ``features`` into one column per dimension: ``feature0``, ``feature1`` and so on."""
    return vectors.select(
        "movie_id", *(F.get("features", i).alias(f"feature{i}") for i in range(rank))
    )


def get_top_loadings(vectors: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` movies with the highest loading in each dimension."""
    loadings = vectors.select(
        "movie_id", F.posexplode("features").alias("dimension", "loading")
    )
    top_loadings = top_k_per_group(
        loadings, ["dimension"], [F.desc("loading"), "movie_id"], k
    )
    return top_loadings.select("dimension", "rank", "movie_id", "loading")


def cluster_normalized_vectors(
    vectors: DataFrame, rank: int, num_clusters: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run k-means on the L2-normalized non-zero vectors and return ``movie_id, cluster_id, squared_distance``.

    Distances use centroids recomputed from the final assignments, because the k-means centers lag by one iteration.
    """
    with_norm = vectors.filter(is_nonzero("features")).withColumn(
        "length", norm("features", rank)
    )
    unit_vector = F.array(
        *(F.get("features", i) / F.col("length") for i in range(rank))
    )
    points = with_norm.select("movie_id", unit_vector.alias("direction")).withColumn(
        "features", array_to_vector("direction")
    )
    if (
        num_clusters > 1
        and points.agg(F.min("direction") != F.max("direction")).first()[0]
    ):
        assignments = (
            KMeans(k=num_clusters, seed=seed, predictionCol="cluster_id")
            .fit(points)
            .transform(points)
        )
    else:
        assignments = points.withColumn("cluster_id", F.lit(0))
    assignments = materialize(assignments.drop("features"))
    centroid = F.array(*(F.avg(F.get("direction", i)) for i in range(rank)))
    centroids = F.broadcast(
        assignments.groupBy("cluster_id").agg(centroid.alias("mean"))
    )  # One row per cluster.
    distance = squared_distance("direction", "mean", rank).alias("squared_distance")
    return assignments.join(centroids, "cluster_id").select(
        "movie_id", "cluster_id", distance
    )
