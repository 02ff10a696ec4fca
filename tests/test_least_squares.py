"""Tests for the factor solver and the jobs that use it, checked against reference coordinate descent."""

import numpy as np
import pytest

from reelrank.operators import alternation
from reelrank.operators.least_squares import (
    ModelSpec,
    FactorSolver,
    aggregate_rating_pairs,
)
from reelrank.operators.model import FactorModel
from reelrank.operators.ratings import filter_valid_ratings
from reelrank.plans import upkeep
from reelrank.sources.dataset import Dataset
from reelrank.sources.output import JobOutput
from tests.support import (
    solve_reference_nnls,
    group_ratings_by_id,
    compute_regularized_loss,
    simulate_executor_loss,
    collect_sorted_rows,
    override_spark_conf,
    get_file_mtimes,
    crash_before_commit,
    vectors_to_dict,
)


@pytest.fixture(scope="module")
def ratings(spark, awkward_dir):
    return filter_valid_ratings(Dataset(spark, awkward_dir)["ratings"])


@pytest.fixture(scope="module")
def model(spark, awkward_dir):
    return FactorModel.load(spark, awkward_dir)


def assert_optimal_solutions(rows, groups):
    assert [row[0] for row in rows] == sorted(groups)
    for key, n_ratings, loss, features in rows:
        assert n_ratings == len(groups[key][1])
        assert min(features) >= 0
        assert loss == pytest.approx(
            solve_reference_nnls(*groups[key], 0.2)[1], abs=1e-9
        )
        assert loss == pytest.approx(
            compute_regularized_loss(features, *groups[key], 0.2), abs=1e-9
        )


def test_multi_model_solver_matches_reference_when_hot_keys_are_split(
    spark, ratings, model
):
    pairs = aggregate_rating_pairs(ratings.join(model.movies, "movie_id", "left_semi"))
    solver = FactorSolver(
        pairs, "user_id", [ModelSpec(5, 0.1), ModelSpec(10, 0.3)], block_size=100
    )
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        user_vectors = vectors_to_dict(
            solver.solve(model.movies.toDF("id", "features")).select("id", "features")
        )

    groups = group_ratings_by_id(
        collect_sorted_rows(ratings), 0, vectors_to_dict(model.movies)
    )
    assert user_vectors.keys() == groups.keys()
    for user_id, (movie_vectors, values) in groups.items():
        rank5, rank10 = np.split(np.array(movie_vectors), [5], axis=1)
        expected = np.concatenate(
            [
                solve_reference_nnls(rank5, values, 0.1)[0],
                solve_reference_nnls(rank10, values, 0.3)[0],
            ]
        )
        np.testing.assert_allclose(user_vectors[user_id], expected, atol=1e-6)


def test_fold_in_solves_new_ids_and_preserves_existing_vectors(
    spark, awkward_dir, out_dir, ratings, model
):
    rows = collect_sorted_rows(upkeep.fold_in_newcomers(spark, awkward_dir, out_dir))

    extended_model = Dataset(
        spark, JobOutput(spark, out_dir).folder("extended_model").latest().path
    )
    existing_vectors = [vectors_to_dict(model.users), vectors_to_dict(model.movies)]
    for side_index, side in enumerate(["user", "movie"]):
        groups = group_ratings_by_id(
            collect_sorted_rows(ratings), side_index, existing_vectors[1 - side_index]
        )
        new_rows = [row[1:] for row in rows if row[0] == side]
        assert_optimal_solutions(
            new_rows,
            {
                key: group
                for key, group in groups.items()
                if key not in existing_vectors[side_index]
            },
        )
        expected = dict(
            collect_sorted_rows(Dataset(spark, awkward_dir)[f"{side}_factors"])
        ) | {row[0]: row[3] for row in new_rows}
        assert repr(collect_sorted_rows(extended_model[f"{side}_factors"])) == repr(
            sorted(expected.items())
        )


def test_refresh_matches_reference_als_and_resumes_after_crash(
    spark, awkward_dir, out_dir, ratings, model
):
    with crash_before_commit("iteration2/movies"):
        upkeep.refresh_stored_model(spark, awkward_dir, out_dir, iterations=3)
    first_iteration_mtimes = get_file_mtimes(f"{out_dir}/refresh/iteration1")
    report = collect_sorted_rows(
        upkeep.refresh_stored_model(spark, awkward_dir, out_dir, iterations=3)
    )

    assert get_file_mtimes(f"{out_dir}/refresh/iteration1") == first_iteration_mtimes
    assert [row[0] for row in report] == [1, 2, 3]
    movies = vectors_to_dict(model.movies)
    rating_rows = [row for row in collect_sorted_rows(ratings) if row[1] in movies]
    for _, loss, rmse in report:
        users = {
            key: solve_reference_nnls(*group, 0.2)[0]
            for key, group in group_ratings_by_id(rating_rows, 0, movies).items()
        }
        movies = {
            key: solve_reference_nnls(*group, 0.2)[0]
            for key, group in group_ratings_by_id(rating_rows, 1, users).items()
        }
        mse = np.mean(
            [(rating - users[u] @ movies[m]) ** 2 for u, m, rating, _ in rating_rows]
        )
        penalty = 0.2 * np.mean(
            [users[u] @ users[u] + movies[m] @ movies[m] for u, m, *_ in rating_rows]
        )
        assert (loss, rmse) == pytest.approx((mse + penalty, mse**0.5), abs=1e-7)
    saved_model = FactorModel.load(
        spark, JobOutput(spark, out_dir).folder("refreshed_model").latest().path
    )
    for factors_df, expected in (
        (saved_model.users, users),
        (saved_model.movies, movies),
    ):
        np.testing.assert_allclose(
            list(vectors_to_dict(factors_df).values()),
            [expected[k] for k in sorted(expected)],
            atol=1e-6,
        )


def test_training_result_is_unaffected_by_executor_loss(spark, ratings, monkeypatch):
    def train():
        with alternation.AlsSolver(ratings, [ModelSpec(3, 0.1)]) as solver:
            return collect_sorted_rows(
                solver.run(solver.random_movies(seed=1), 4).movies
            )

    baseline = train()
    original_materialize = alternation.materialize
    monkeypatch.setattr(
        alternation,
        "materialize",
        lambda df: simulate_executor_loss(spark) or original_materialize(df),
    )
    np.testing.assert_allclose(
        [vector for _, vector in train()], [vector for _, vector in baseline], atol=1e-6
    )
