"""Jobs that find similar movies.

Jobs that take ``params`` train a model first. The others use the stored model, which has ``rank`` latent dimensions.
Jobs that serve requests write any request whose movie has no valid vector to ``requests_without_vector``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reelrank.kernels.measures import COSINE, EUCLIDEAN, QUARTIC, Measure
from reelrank.operators import requests, similarity
from reelrank.operators.catalog import filter_by_ids, with_details
from reelrank.operators.model import DEFAULT_RANK, filter_valid_vectors
from reelrank.operators.probed_search import IvfIndex
from reelrank.operators.search import build_index, filter_searchable_vectors
from reelrank.operators.similarity import LEADING_DIMS, MEASURES
from reelrank.operators.training import AlsParams
from reelrank.plans.steps import (
    EXAMPLE_MOVIES,
    DEFAULT_TOP_K,
    report_unknown_ids,
    train,
)
from reelrank.sources.dataset import Dataset
from reelrank.sources.output import JobOutput

NEIGHBOUR_RECALL = 0.97
_NEIGHBOUR_COLUMNS = "movie_id", "rank", "neighbour_id", "score"


def similar_named_movies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    movie_ids: Sequence[int] = EXAMPLE_MOVIES,
    params: AlsParams = AlsParams(),
    count: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Find the given movies' nearest neighbours by distance and cosine similarity, training only if no model is saved.

    Ids missing from the model are written to ``untrained_movies``.
    """
    data = Dataset(spark, data_dir)
    training_result = train(data, out_dir, params)
    vectors = training_result.model.movies
    report_unknown_ids(
        training_result.out, "untrained_movies", vectors, "movie_id", movie_ids
    )
    neighbours = similarity.neighbours_by_metric(
        filter_by_ids(vectors, "movie_id", movie_ids), vectors, count
    )
    return similarity.with_both_vectors(
        with_details(neighbours, data["movies"]), vectors
    )


def neighbours_by_id(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    movie_ids: Sequence[int] = EXAMPLE_MOVIES,
    metrics: Sequence[str] = tuple(MEASURES),
    rank: int = DEFAULT_RANK,
    count: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Find the given movies' nearest neighbours in the stored model, by any of the four measures.

    Ids missing from the model are written to ``movies_without_vector``.
    """
    data = Dataset(spark, data_dir)
    vectors = filter_valid_vectors(data["movie_factors"], rank)
    out = JobOutput(spark, out_dir, data.stamp("movie_factors"), rank)
    report_unknown_ids(out, "movies_without_vector", vectors, "movie_id", movie_ids)
    neighbours = similarity.neighbours_by_metric(
        filter_by_ids(vectors, "movie_id", movie_ids), vectors, count, metrics
    )
    return with_details(neighbours, data["movies"])


def vector_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    movie_ids: Sequence[int] = EXAMPLE_MOVIES,
    rank: int = DEFAULT_RANK,
) -> DataFrame:
    """Compute all similarity and distance measures between each given movie and every other movie."""
    return similarity.all_measures(
        filter_valid_vectors(Dataset(spark, data_dir)["movie_factors"], rank),
        movie_ids,
        rank,
    )


def similar_euclidean(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rank: int = DEFAULT_RANK,
) -> DataFrame:
    """Find similar movies for each request by Euclidean distance."""
    return _serve_similarity_requests(
        Dataset(spark, data_dir), out_dir, rank, EUCLIDEAN
    )


def similar_cosine(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rank: int = DEFAULT_RANK,
) -> DataFrame:
    """Find similar movies for each request by cosine similarity, which compares themes regardless of overall rating."""
    return _serve_similarity_requests(Dataset(spark, data_dir), out_dir, rank, COSINE)


def similar_quartic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rank: int = DEFAULT_RANK,
    dims: int = LEADING_DIMS,
) -> DataFrame:
    """Find similar movies for each request by the sum of fourth-power differences over the first ``dims`` dimensions."""
    return _serve_similarity_requests(
        Dataset(spark, data_dir), out_dir, rank, replace(QUARTIC, dims=dims)
    )


def similar_cosine_truncated(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rank: int = DEFAULT_RANK,
    dims: int = LEADING_DIMS,
) -> DataFrame:
    """Find similar movies for each request by the first ``dims`` dimensions' contribution to the cosine similarity."""
    return _serve_similarity_requests(
        Dataset(spark, data_dir), out_dir, rank, replace(COSINE, dims=dims)
    )


def catalog_neighbours(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rank: int = DEFAULT_RANK,
    count: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Write every movie's exact nearest neighbours by cosine similarity to ``neighbours``."""
    data = Dataset(spark, data_dir)
    out = JobOutput(spark, out_dir, data.stamp("movie_factors"), rank, count)
    vectors = filter_valid_vectors(data["movie_factors"], rank)
    return out.table(
        "neighbours",
        lambda: similarity.neighbours(vectors, vectors, COSINE, count).toDF(
            *_NEIGHBOUR_COLUMNS
        ),
    )


def approx_neighbours_cosine(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = DEFAULT_RANK,
    count: int = DEFAULT_TOP_K,
    recall: float = NEIGHBOUR_RECALL,
) -> DataFrame:
    """Find every movie's approximate nearest neighbours by cosine similarity, using an IVF index at the target ``recall``."""
    return _find_approx_neighbours(
        Dataset(spark, data_dir), rank, COSINE, count, recall
    )


def approx_neighbours_euclidean(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = DEFAULT_RANK,
    count: int = DEFAULT_TOP_K,
    recall: float = NEIGHBOUR_RECALL,
) -> DataFrame:
    """Find every movie's approximate nearest neighbours by Euclidean distance, using an IVF index at the target ``recall``."""
    return _find_approx_neighbours(
        Dataset(spark, data_dir), rank, EUCLIDEAN, count, recall
    )


def similarity_method_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = DEFAULT_RANK,
    count: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Compare each requested movie's Euclidean and cosine neighbours by overlap and by number of genre matches."""
    data = Dataset(spark, data_dir)
    vectors = filter_valid_vectors(data["movie_factors"], rank)
    return similarity.metric_agreement(
        data["requests"].select("movie_id"), vectors, data["movies"], count
    )


def neighbour_differences(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = DEFAULT_RANK,
    count: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Compute per-dimension squared differences between each requested movie and its nearest neighbours."""
    data = Dataset(spark, data_dir)
    vectors = filter_valid_vectors(data["movie_factors"], rank)
    query_vectors = vectors.join(
        data["requests"].select("movie_id").distinct(), "movie_id", "left_semi"
    )
    return similarity.explained_distances(query_vectors, vectors, rank, count)


def _serve_similarity_requests(
    data: Dataset, out_dir: str | None, rank: int, measure: Measure
) -> DataFrame:
    vectors = filter_searchable_vectors(
        filter_valid_vectors(data["movie_factors"], rank), measure
    )
    out = JobOutput(
        data.spark, out_dir, data.stamp("requests", "movie_factors"), rank, measure
    )
    out.table(
        "requests_without_vector",
        requests.without_vector(data["requests"], "movie_id", vectors),
    )
    neighbours = requests.answer(
        data["requests"], "movie_id", vectors, build_index(vectors, "movie_id", measure)
    )
    return with_details(neighbours, data["movies"])


def _find_approx_neighbours(
    data: Dataset, rank: int, measure: Measure, count: int, recall: float
) -> DataFrame:
    vectors = filter_valid_vectors(data["movie_factors"], rank)
    index = IvfIndex(vectors, "movie_id", measure, count)
    return index.search(vectors, "movie_id", recall, exclude_self=True).toDF(
        *_NEIGHBOUR_COLUMNS
    )
