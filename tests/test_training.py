"""Tests for training and downstream jobs. The jobs share one output directory, so they reuse one trained model."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelrank.kernels.measures import COSINE, EUCLIDEAN
from reelrank.operators.model import FactorModel
from reelrank.operators.ratings import filter_valid_ratings
from reelrank.operators.registry import ModelRegistry
from reelrank.operators.training import AlsParams, fit
from reelrank.plans import similarity, steps, upkeep
from reelrank.plans.validation_sql import SPLIT_BY_KEY
from reelrank.sources.dataset import Dataset
from reelrank.sources.output import JobOutput
from tests.support import (
    solve_reference_nnls,
    brute_force_search,
    group_ratings_by_id,
    compute_regularized_loss,
    compute_predictions,
    run_duckdb_query,
    compute_rmse,
    collect_sorted_rows,
    override_spark_conf,
    crash_before_commit,
    vectors_to_dict,
    write_tables,
)


@pytest.fixture(scope="module")
def shared_out(tmp_path_factory):
    return str(tmp_path_factory.mktemp("trained"))


@pytest.fixture(scope="module")
def vectors(spark, sample_dir, shared_out):
    model = steps.train(Dataset(spark, sample_dir), shared_out, AlsParams()).model
    return vectors_to_dict(model.users), vectors_to_dict(model.movies)


@pytest.fixture(scope="module")
def train_rows(sample_dir):
    return collect_sorted_rows(
        run_duckdb_query(sample_dir, f"{SPLIT_BY_KEY} WHERE is_train")
    )


@pytest.fixture(scope="module")
def held_out(sample_dir):
    return collect_sorted_rows(
        run_duckdb_query(sample_dir, f"{SPLIT_BY_KEY} WHERE NOT is_train")
    )


@pytest.fixture(scope="module")
def titles(sample_dir):
    return dict(
        collect_sorted_rows(
            run_duckdb_query(sample_dir, "SELECT movie_id, title FROM movies")
        )
    )


def compute_baseline_rmse(predictions, train_rows):
    mean_rating = np.mean([row[2] for row in train_rows])
    return compute_rmse([(*row[:3], mean_rating) for row in predictions])


def assert_optimal(vectors, groups, reg_param):
    assert vectors.keys() == groups.keys()
    for key, group in groups.items():
        assert vectors[key].min() >= 0
        assert (
            compute_regularized_loss(vectors[key], *group, reg_param)
            < solve_reference_nnls(*group, reg_param)[1] + 1e-6
        )


def test_model_is_independent_of_block_size_partitioning_and_hot_keys(
    spark, awkward_dir
):
    ratings = filter_valid_ratings(Dataset(spark, awkward_dir)["ratings"])
    params = AlsParams(rank=4, reg_param=0.1, max_iter=7)
    baseline_model = fit(ratings, params)
    users = vectors_to_dict(baseline_model.users)
    movies = vectors_to_dict(baseline_model.movies)
    assert_optimal(
        movies, group_ratings_by_id(collect_sorted_rows(ratings), 1, users), 0.1
    )
    assert users.keys() == {row[0] for row in collect_sorted_rows(ratings)}

    # With the smaller block size, some ratings have both a hot user key and a hot movie key.
    for block_size, num_partitions in ((300, 3), (100, 11)):
        with override_spark_conf(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            model = fit(
                ratings.repartition(num_partitions), params, block_size=block_size
            )
        for actual, expected in (
            (vectors_to_dict(model.users), users),
            (vectors_to_dict(model.movies), movies),
        ):
            assert list(actual) == list(expected)
            np.testing.assert_allclose(
                list(actual.values()), list(expected.values()), atol=1e-5
            )


def test_similar_named_movies_returns_neighbours_and_reports_unknown_ids(
    spark, sample_dir, shared_out, vectors
):
    movies = vectors[1]
    queries = {key: movies[key] for key in (390, 471)}

    rows = collect_sorted_rows(
        similarity.similar_named_movies(
            spark, sample_dir, shared_out, movie_ids=[390, 471, -5], count=4
        )
    )

    for metric, measure in (("cosine", COSINE), ("euclidean", EUCLIDEAN)):
        expected = brute_force_search(
            queries, movies, measure, 4, barred=set(zip(queries, queries))
        )
        np.testing.assert_allclose(
            [(row[0], *row[2:5]) for row in rows if row[1] == metric], expected, 0, 2e-9
        )
    assert all(
        row[7:] == (movies[row[0]].tolist(), movies[row[3]].tolist()) for row in rows
    )
    assert collect_sorted_rows(
        JobOutput(spark, shared_out).read("untrained_movies")
    ) == [(-5,)]


def test_model_is_promoted_only_if_better_and_committed(
    spark, sample_dir, out_dir, held_out
):
    registry = ModelRegistry(JobOutput(spark, out_dir).folder("current_model"))
    stored_model = FactorModel.load(spark, sample_dir)
    good_params = AlsParams(5, 0.1, 5)
    poor_params = AlsParams(1, 2.0, 1)

    with crash_before_commit("current_model/v00000002"):
        upkeep.retrain_and_promote(spark, sample_dir, out_dir, params=good_params)
    assert collect_sorted_rows(registry.current().model.users) == collect_sorted_rows(
        stored_model.users
    )

    [result] = collect_sorted_rows(
        upkeep.retrain_and_promote(spark, sample_dir, out_dir, params=good_params)
    )
    promoted = registry.current()
    old_vectors, new_vectors = (
        (vectors_to_dict(model.users), vectors_to_dict(model.movies))
        for model in (stored_model, promoted.model)
    )
    new_predictions = compute_predictions(
        compute_predictions(held_out, *old_vectors), *new_vectors
    )
    assert result == pytest.approx(
        (
            len(new_predictions),
            compute_rmse(compute_predictions(new_predictions, *old_vectors)),
            compute_rmse(new_predictions),
            True,
        )
    )
    assert collect_sorted_rows(
        upkeep.retrain_and_promote(spark, sample_dir, out_dir, params=good_params)
    ) == [result]

    rejected_result = upkeep.retrain_and_promote(
        spark, sample_dir, out_dir, params=poor_params, against="current"
    ).first()
    assert (rejected_result.stored_rmse, rejected_result.promoted) == (
        pytest.approx(compute_rmse(compute_predictions(held_out, *new_vectors))),
        False,
    )
    assert registry.current().number == promoted.number


def test_model_comparison_is_recomputed_when_stored_vectors_or_ratings_change(
    spark, sample_dir, tmp_path, out_dir
):
    tables = {
        name: collect_sorted_rows(run_duckdb_query(sample_dir, f"FROM {name}"))
        for name in ("ratings", "user_factors", "movie_factors")
    }
    for updated_tables in (
        tables,
        {"user_factors": tables["user_factors"][::2]},
        {"ratings": tables["ratings"][::2]},
    ):
        data_dir = write_tables(tmp_path, **updated_tables)
        [result] = collect_sorted_rows(
            upkeep.retrain_and_promote(
                spark, data_dir, out_dir, params=AlsParams(3, 0.1, 3)
            )
        )

        model_dir = JobOutput(spark, out_dir).folder("model").latest().path
        models = FactorModel.load(spark, data_dir), FactorModel.load(
            spark, model_dir, 3
        )
        old_vectors, new_vectors = (
            (vectors_to_dict(model.users), vectors_to_dict(model.movies))
            for model in models
        )
        new_predictions = compute_predictions(
            compute_predictions(
                collect_sorted_rows(
                    run_duckdb_query(data_dir, f"{SPLIT_BY_KEY} WHERE NOT is_train")
                ),
                *old_vectors,
            ),
            *new_vectors,
        )
        rmses = compute_rmse(
            compute_predictions(new_predictions, *old_vectors)
        ), compute_rmse(new_predictions)
        assert result == pytest.approx(
            (len(new_predictions), *rmses, bool(rmses[1] < rmses[0]))
        )


def test_parameters_must_be_positive():
    with pytest.raises(ValueError, match="must be positive"):
        AlsParams(reg_param=0)
