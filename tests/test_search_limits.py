"""Tests for the memory usage and shuffle behavior of exact search."""

import tracemalloc

import numpy as np

from reelrank.kernels.measures import DOT
from reelrank.kernels.shard import ShardIndex, TopKBuffer
from reelrank.operators.search import build_index
from tests.support import (
    brute_force_search,
    make_clustered_vectors,
    get_final_plan,
    override_spark_conf,
)
from tests.test_search import assert_matches, make_vectors_df, make_random_vectors


def test_peak_memory_is_bounded_when_tile_exceeds_all_score_thresholds():
    shard = ShardIndex(np.arange(512), make_clustered_vectors(512), DOT)
    no_exclusions = np.zeros(0, np.int64)
    queries = make_clustered_vectors(2_048, seed=1)
    top_k_buffer = TopKBuffer(10, np.zeros(2_048), np.zeros(2_048, np.int64))

    tracemalloc.start()
    shard.search(queries, top_k_buffer, no_exclusions, no_exclusions)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert peak_bytes < 60e6
    expected_ids = np.argsort(-queries @ make_clustered_vectors(512).T)[:, :10]
    assert top_k_buffer.settle()[1].tolist() == expected_ids.ravel().tolist()


def test_sharded_search_streams_queries_and_exclusions_in_batches(spark):
    items = make_random_vectors(90, 3)
    queries = make_random_vectors(25, 3, seed=1)
    excluded_pairs = [
        (query, item)
        for query in queries
        for item in items
        if (query + item) % 3 == 0 and query % 5
    ]
    exclude_df = spark.createDataFrame(excluded_pairs * 2, "a bigint, b bigint")

    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        index = build_index(
            make_vectors_df(spark, items), "movie_id", DOT, shard_size=30
        )
        matches_df = index.search(
            make_vectors_df(spark, queries), "movie_id", 12, exclude=exclude_df
        )
        plan = get_final_plan(matches_df)
        assert_matches(
            matches_df, brute_force_search(queries, items, DOT, 12, set(excluded_pairs))
        )

    assert not any(node in plan for node in ("collect_set", "FlatMapCoGroups"))


def test_shard_index_stores_single_copy_of_vectors():
    vectors = make_clustered_vectors(100_000)

    tracemalloc.start()
    shard = ShardIndex(np.arange(len(vectors)), vectors, DOT)
    retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert shard.measure is DOT
    assert retained_bytes < 1.5 * vectors.nbytes and peak_bytes < 2 * vectors.nbytes
