"""Tests for jobs with approximate or randomized results, and for side output tables."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.functions import vectors
from reelrank.operators import subsets
from reelrank.operators.model import FactorModel
from reelrank.operators.ratings import compute_time_cutoff
from reelrank.plans import (
    catalog,
    curation,
    exploration,
    factors,
    similarity,
    validation,
)
from reelrank.plans.exploration_sql import RATINGS_PER_MOVIE, RATINGS_PER_USER
from reelrank.plans.shared_sql import MOVIE_GENRES_CTE, MOVIE_VECTORS, VALID_RATINGS_CTE
from reelrank.sources import files
from reelrank.sources.output import JobOutput
from tests.support import (
    assert_same_table,
    run_duckdb_query,
    collect_sorted_rows,
    vectors_to_dict,
    write_tables,
)


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_random_split_is_complete_deterministic_and_80_20(spark, folder):
    rows = collect_sorted_rows(validation.split_random(spark, folder))
    expected = collect_sorted_rows(
        run_duckdb_query(
            folder,
            f"WITH {VALID_RATINGS_CTE} SELECT user_id, movie_id, rating FROM usable",
        )
    )
    assert sorted(row[:3] for row in rows) == expected
    assert rows == collect_sorted_rows(validation.split_random(spark, folder))
    for subset in (rows, [row for row in rows if row[0] == 1]):
        assert abs(np.mean([row[3] for row in subset]) - 0.8) < 2.5 / math.sqrt(
            len(subset)
        )


@pytest.mark.parametrize(
    "folder", ["larger_sample_dir", "awkward_dir", "empty_dir"], indirect=True
)
def test_audience_estimates_are_within_five_percent(spark, folder):
    count_exprs = "count(DISTINCT user_id), count(DISTINCT movie_id)"
    exact_sql = f"""
        WITH {MOVIE_GENRES_CTE}, named AS (FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
        SELECT 'all', 'all', {count_exprs} FROM named
        UNION ALL SELECT 'genre', genre, {count_exprs} FROM named JOIN genres_of_movies USING (movie_id) GROUP BY genre"""
    expected = [
        (*row[:2], *(pytest.approx(n, rel=0.05) for n in row[2:]))
        for row in collect_sorted_rows(run_duckdb_query(folder, exact_sql))
    ]
    assert (
        collect_sorted_rows(exploration.approx_audience_sizes(spark, folder))
        == expected
    )


def test_approx_quantiles_are_within_rank_error_tolerance(spark, folder):
    rows = collect_sorted_rows(exploration.approx_activity_quantiles(spark, folder))
    assert [row[:2] for row in rows] == [
        (side, p) for side in ("movie", "user") for p in (1, 25, 50, 75, 90, 99)
    ]
    for side, percent, n_ids, estimate in rows:
        counts = sorted(
            run_duckdb_query(
                folder, RATINGS_PER_USER if side == "user" else RATINGS_PER_MOVIE
            )[1].to_pylist()
        )
        acceptable_counts = [
            count
            for rank, count in enumerate(counts, 1)
            if abs(rank - percent * n_ids / 100) <= 0.001 * n_ids + 1
        ]
        assert n_ids == len(counts)
        assert estimate in acceptable_counts


def test_clusters_are_compact_and_report_distances_to_centroids(spark, folder):
    rows = collect_sorted_rows(factors.movie_clusters(spark, folder))

    nonzero_vectors = {
        key: v
        for key, v in vectors_to_dict(FactorModel.load(spark, folder).movies).items()
        if v.any()
    }
    assert [row[0] for row in rows] == list(nonzero_vectors)
    points = np.array([v / np.linalg.norm(v) for v in nonzero_vectors.values()])
    labels = np.array([row[1] for row in rows])
    assert set(labels) <= set(range(18))
    distances = {
        label: ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
        for label in set(labels)
    }
    reported_distances = np.array([row[2] for row in rows])
    np.testing.assert_allclose(
        reported_distances,
        [distances[label][i] for i, label in enumerate(labels)],
        atol=1e-12,
    )
    assert (
        np.mean(reported_distances <= np.min(list(distances.values()), axis=0) + 1e-12)
        >= 0.95
    )
    assert reported_distances.sum() <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()


def test_clustering_handles_fewer_movies_than_clusters(spark, tmp_path, empty_dir):
    collinear_dir = write_tables(
        tmp_path, movie_factors=[(1, [1.0] * 15), (2, [2.0] * 15)]
    )
    assert collect_sorted_rows(factors.movie_clusters(spark, collinear_dir)) == [
        (1, 0, 0.0),
        (2, 0, 0.0),
    ]
    assert factors.movie_clusters(spark, empty_dir).isEmpty()


def test_dense_core_iteratively_prunes_chain(spark, tmp_path, out_dir, monkeypatch):
    original_without = subsets._without
    pair_tables = []

    def spy_without(members, is_weak, weak_sides, pairs):
        pair_tables.append((pairs.count(), pairs.inputFiles()[0]))
        return original_without(members, is_weak, weak_sides, pairs)

    monkeypatch.setattr(subsets, "_without", spy_without)
    core_rows = [(user, movie, 3.0, 0) for user in (1, 2) for movie in (1, 2)] * 2
    chain_rows = [
        (user, movie, 3.0, 0) for user in range(3, 8) for movie in (user - 1, user)
    ]
    folder = write_tables(tmp_path, ratings=core_rows + chain_rows + [(7, 1, 9.0, 0)])

    core_df = curation.dense_rating_core(
        spark, folder, out_dir, min_movies=2, min_users=2
    )

    assert collect_sorted_rows(core_df) == [
        (side, key, 2) for side in ("movie", "user") for key in (1, 2)
    ]
    assert collect_sorted_rows(
        JobOutput(spark, out_dir).read("core_ratings")
    ) == sorted(core_rows)
    assert pair_tables[-1][0] <= pair_tables[0][0] / 2
    assert not any(files.exists(spark, file) for _, file in pair_tables)


@pytest.mark.parametrize("percent", [1, 50, 80, 100])
def test_time_cutoff_is_exact_across_full_bigint_range(spark, percent):
    timestamps = sorted(
        [
            -(2**63),
            2**63 - 1,
            *[1_500_000_000] * 40,
            *range(1_499_999_990, 1_500_000_040),
        ]
    )
    ratings = spark.createDataFrame(
        [(timestamp,) for timestamp in [*timestamps, None]], "rated_sec bigint"
    )
    assert (
        compute_time_cutoff(ratings, percent)
        == timestamps[math.ceil(len(timestamps) * percent / 100) - 1]
    )


def test_active_user_extract_is_idempotent(spark, awkward_dir, out_dir):
    movies = collect_sorted_rows(
        curation.active_user_extract(spark, awkward_dir, out_dir)
    )
    extract_dir = JobOutput(spark, out_dir).folder("extract").latest().path
    assert (
        collect_sorted_rows(curation.active_user_extract(spark, extract_dir)) == movies
    )


def test_invalid_ratings_are_quarantined_with_reason(spark, awkward_dir, out_dir):
    valid_count = curation.prepare_ratings(spark, awkward_dir, out_dir).count()
    reason_counts = Counter(
        row[-1]
        for row in collect_sorted_rows(
            JobOutput(spark, out_dir).read("unusable_ratings")
        )
    )
    assert reason_counts == {
        "missing user_id": 3,
        "missing movie_id": 1,
        "missing rating": 1,
        "rating off the scale": 6,
    }
    assert valid_count + reason_counts.total() == len(
        run_duckdb_query(awkward_dir, "FROM ratings")
    )


def test_integrity_violations_include_movie_ids(spark, awkward_dir, out_dir):
    curation.dataset_integrity(spark, awkward_dir, out_dir)
    movie_ids_by_rule = defaultdict(set)
    for rule, movie_id in collect_sorted_rows(
        JobOutput(spark, out_dir).read("violations").select("rule", "movie_id")
    ):
        movie_ids_by_rule[rule].add(movie_id)
    assert movie_ids_by_rule["rating_orphan"] == {1, 777}
    assert movie_ids_by_rule["link_orphan"] == {888}
    assert movie_ids_by_rule["rating_scale"] == {5, 60}


def test_lookup_reports_missing_ids(spark, awkward_dir, out_dir, caplog):
    result_df = catalog.movie_lookup(
        spark, awkward_dir, out_dir, movie_ids=[999, 70, 70, 123_456_789_012]
    )
    details_df = result_df.select("movie_id", "title", F.array_size("features"))
    assert collect_sorted_rows(details_df) == [
        (70, "Twin (2005)", None),
        (999, None, 15),
    ]
    assert collect_sorted_rows(JobOutput(spark, out_dir).read("movies_not_found")) == [
        (123_456_789_012,)
    ]
    assert "123456789012" in caplog.text


def test_requests_without_valid_vector_are_reported(spark, awkward_dir, out_dir):
    similarity.similar_cosine(spark, awkward_dir, out_dir)
    expected_sql = f"WITH {MOVIE_VECTORS} FROM requests ANTI JOIN (FROM movie_vectors WHERE length > 0) USING (movie_id)"
    reported_df = JobOutput(spark, out_dir).read("requests_without_vector")
    assert_same_table(
        reported_df.drop("reason"), run_duckdb_query(awkward_dir, expected_sql)
    )


def test_tables_and_wide_factors_are_queryable_by_name(spark, sample_dir):
    report = catalog.catalog_sql_report(spark, sample_dir).first()
    factors.factors_wide(spark, sample_dir)
    for table in ("ratings", "movies", "tags", "links"):
        assert spark.table(table).count() == len(
            run_duckdb_query(sample_dir, f"FROM {table}")
        )
    assert spark.table("genres").count() == report.n_genres
    assert (
        spark.sql(
            "SELECT feature14 FROM movie_factors_wide WHERE movie_id = 390"
        ).count()
        == 1
    )


def test_genre_counts_are_sorted_by_name(spark, awkward_dir):
    genres = [row.genre for row in catalog.genre_counts(spark, awkward_dir).collect()]
    assert genres == sorted(genres)


def test_vector_functions_on_collinear_vectors(spark):
    pair_df = spark.range(1).select(
        F.lit([1.0, 2.0, 3.0]).alias("a"), F.lit([2.0, 4.0, 6.0]).alias("b")
    )
    functions = (
        vectors.dot,
        vectors.squared_differences,
        vectors.squared_distance,
        vectors.quartic_distance,
        vectors.cosine,
    )
    row = pair_df.select(*(function("a", "b", 3) for function in functions)).first()
    assert tuple(row) == (28, [1, 4, 9], 14, 98, pytest.approx(1))
