"""Tests for vector search on Spark with broadcast and sharded candidates."""

from dataclasses import replace

import numpy as np
import pytest

from reelrank.kernels.measures import COSINE, DOT, EUCLIDEAN, QUARTIC
from reelrank.operators.model import FactorModel
from reelrank.operators.probed_search import IvfIndex
from reelrank.operators.search import BroadcastIndex, ShardedIndex, build_index
from reelrank.plans import similarity
from tests.support import (
    make_arrow_table,
    brute_force_search,
    make_clustered_vectors,
    collect_sorted_rows,
    vectors_to_dict,
)


def make_vectors_df(spark, vectors):
    return spark.createDataFrame(make_arrow_table("movie_factors", vectors.items()))


def make_random_vectors(count, dims, seed=0):
    vectors = (
        np.random.default_rng(seed).random((count, dims), np.float32).astype(float)
    )
    return {5_000_000_000 - 7 * n: vector for n, vector in enumerate(vectors)}


def filter_valid_vectors(measure, vectors):
    return {
        key: vector
        for key, vector in vectors.items()
        if vector.any() or not measure.normalize
    }


def assert_matches(actual, expected):
    actual = collect_sorted_rows(actual.drop("k"))
    assert [match[:3] for match in actual] == [match[:3] for match in expected]
    assert [match[3] for match in actual] == pytest.approx(
        [match[3] for match in expected], abs=2e-9
    )


def compute_recall(actual, expected):
    return len({(m[0], m[2]) for m in actual} & {(m[0], m[2]) for m in expected}) / len(
        expected
    )


@pytest.mark.parametrize(
    "shard_size, kind", [(5_000, BroadcastIndex), (60, ShardedIndex)]
)
@pytest.mark.parametrize(
    "measure", [DOT, COSINE, replace(QUARTIC, dims=3)], ids=["dot", "cosine", "quartic"]
)
def test_search_is_exact_with_duplicates_zero_vectors_and_exclusions(
    spark, measure, shard_size, kind
):
    vectors = make_random_vectors(600, 4)
    ids = list(vectors)
    vectors |= dict.fromkeys(ids[::3], vectors[ids[0]]) | dict.fromkeys(
        ids[1::50], np.zeros(4)
    )
    excluded_pairs = [
        (ids[a], ids[b])
        for a, b in np.random.default_rng(1).integers(0, 600, (20_000, 2))
    ]
    excluded_pairs += (
        [(ids[2], item_id) for item_id in ids[5:]]
        + [(ids[4], item_id) for item_id in ids]
        + [(None, 1), (ids[7], None)]
    )

    index = build_index(
        make_vectors_df(spark, vectors), "movie_id", measure, shard_size
    )
    exclude_df = spark.createDataFrame(excluded_pairs, "a bigint, b bigint")
    matches_df = index.search(
        make_vectors_df(spark, vectors),
        "movie_id",
        7,
        exclude=exclude_df,
        exclude_self=True,
    )

    assert isinstance(index, kind)
    vectors = filter_valid_vectors(measure, vectors)
    assert_matches(
        matches_df,
        brute_force_search(
            vectors, vectors, measure, 7, {*excluded_pairs, *zip(ids, ids)}
        ),
    )


def test_sharded_search_supports_k_larger_than_shard_size(spark):
    items = make_random_vectors(200, 3)
    queries = make_random_vectors(4, 3, seed=1)
    k_by_query = dict(zip(queries, [0, 1, 90, 2**31 - 1]))
    queries_df = spark.createDataFrame(
        list(k_by_query.items()), "movie_id long, n int"
    ).join(make_vectors_df(spark, queries), "movie_id")

    matches_df = build_index(
        make_vectors_df(spark, items), "movie_id", EUCLIDEAN, shard_size=40
    ).search(queries_df, "movie_id", "n")

    expected_per_query = (
        brute_force_search({key: queries[key]}, items, EUCLIDEAN, k)
        for key, k in k_by_query.items()
    )
    assert_matches(
        matches_df, sorted(match for matches in expected_per_query for match in matches)
    )


@pytest.mark.parametrize("measure", [DOT, EUCLIDEAN], ids=["dot", "euclidean"])
def test_queries_probe_few_shards_when_a_third_of_vectors_are_zero(
    spark, monkeypatch, measure
):
    vectors = make_random_vectors(4_500, 3)
    vectors |= dict.fromkeys(list(vectors)[::3], np.zeros(3))
    original_visit = ShardedIndex._visit
    probe_dfs = []

    def spy_visit(self, df, *args):
        probe_dfs.append(df)
        return original_visit(self, df, *args)

    monkeypatch.setattr(ShardedIndex, "_visit", spy_visit)
    build_index(
        make_vectors_df(spark, vectors), "movie_id", measure, shard_size=150
    ).search(make_vectors_df(spark, vectors), "movie_id", 5)

    assert sum(df.count() for df in probe_dfs) < 5 * len(vectors)


@pytest.mark.parametrize("measure", [DOT, EUCLIDEAN], ids=["dot", "euclidean"])
def test_approximate_search_returns_same_full_top_k_regardless_of_sharding(
    spark, measure
):
    vectors = make_random_vectors(3_000, 15)
    vectors |= dict.fromkeys(list(vectors)[::3], np.ones(15)) | dict.fromkeys(
        list(vectors)[1::100], np.zeros(15)
    )
    single_shard_rows, multi_shard_rows = (
        collect_sorted_rows(
            IvfIndex(df, "movie_id", measure, 10, shard_size).search(
                df, "movie_id", 0.5, exclude_self=True
            )
        )
        for df, shard_size in (
            (make_vectors_df(spark, vectors), 10_000),
            (make_vectors_df(spark, vectors).repartition(3), 70),
        )
    )
    assert single_shard_rows == multi_shard_rows
    assert (
        len({(query, item) for query, _, item, _ in single_shard_rows if query != item})
        == len(single_shard_rows)
        == 30_000
    )


@pytest.mark.parametrize(
    "measure, wanted, least",
    [(COSINE, 0.97, 0.95), (EUCLIDEAN, 0.97, 0.95), (DOT, 0.985, 0.95)],
)
def test_approximate_search_maintains_recall_with_sublinear_candidate_growth(
    spark, monkeypatch, measure, wanted, least
):
    original_visits = IvfIndex._visits
    candidates_per_query = {}

    def spy_visits(self, queries_df, probes):
        probes_df = original_visits(self, queries_df, probes)
        cells = np.concatenate(
            [cells for (cells,) in probes_df.select("cells").collect()]
        )
        candidates_per_query[self._size] = (
            self._cell_sizes[cells].sum() / queries_df.count()
        )
        return probes_df

    monkeypatch.setattr(IvfIndex, "_visits", spy_visits)
    queries = make_clustered_vectors(2_000, seed=1)
    for size in (5_000, 50_000):
        items = make_clustered_vectors(size)
        index = IvfIndex(
            make_vectors_df(spark, dict(enumerate(items))),
            "movie_id",
            measure,
            10,
            shard_size=8_000,
        )
        actual = collect_sorted_rows(
            index.search(
                make_vectors_df(spark, dict(enumerate(queries))), "movie_id", wanted
            )
        )
        scores = (
            measure.query_terms(measure.prepare(queries[:400]))
            @ measure.candidate_terms(measure.prepare(items)).T
        )
        exact_top_k = np.argpartition(scores, -10)[:, -10:]
        assert (
            compute_recall(
                actual,
                [
                    (query, 0, item)
                    for query, row in enumerate(exact_top_k)
                    for item in row
                ],
            )
            >= least
        )
    assert candidates_per_query[50_000] < min(
        0.05 * 50_000, 6 * candidates_per_query[5_000]
    )


@pytest.mark.parametrize(
    "job, measure",
    [
        (similarity.approx_neighbours_cosine, COSINE),
        (similarity.approx_neighbours_euclidean, EUCLIDEAN),
    ],
)
@pytest.mark.parametrize("tables", ["larger_sample_dir", "awkward_dir"])
def test_approximate_jobs_have_high_recall_against_brute_force(
    spark, request, tables, job, measure
):
    data_dir = request.getfixturevalue(tables)
    model = FactorModel.load(spark, data_dir)
    movies = filter_valid_vectors(measure, vectors_to_dict(model.movies))
    queries, excluded_pairs = (
        (vectors_to_dict(model.users), set())
        if measure is DOT
        else (movies, set(zip(movies, movies)))
    )
    expected = brute_force_search(queries, movies, measure, 10, excluded_pairs)

    actual = collect_sorted_rows(job(spark, data_dir))

    assert [match[:2] for match in actual] == [match[:2] for match in expected]
    tenth_best_scores = {query: measure.sign * score for query, _, _, score in expected}
    hits = [
        measure.sign * score >= tenth_best_scores[query] - 1e-6
        for query, _, _, score in actual
    ]
    assert np.mean(hits) > 0.95


def test_ranking_depends_on_distance_measure(spark):
    items_df = make_vectors_df(spark, {1: [3.0, 0.0], 2: [2.5, 2.5]})
    query_df = make_vectors_df(spark, {0: [0.0, 0.0]})
    nearest = {
        m: collect_sorted_rows(
            build_index(items_df, "movie_id", m).search(query_df, "movie_id", 1)
        )
        for m in (EUCLIDEAN, QUARTIC)
    }
    assert nearest == {EUCLIDEAN: [(0, 1, 1, 1, 3.0)], QUARTIC: [(0, 1, 1, 2, 78.125)]}
