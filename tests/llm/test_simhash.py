import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import pigeonhole, queries
from reelrank.llm.components import EDGE_SCHEMA, connected_components
from reelrank.llm.simhash import drop_near_duplicates, find_near_duplicate_clusters
from reelrank.llm.tiles import group_bipartite_tiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    reference_simhash_clusters,
    reference_simhash,
    get_physical_plan,
    generate_text,
    reference_connected_components,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import simulate_executor_loss


def make_skewed_fingerprints():
    """Return chains of fingerprints a few bit flips apart. A third of the chains share their low 40 bits."""
    rng, fingerprints = random.Random(0), set()
    for chain in range(90):
        fingerprint = rng.getrandbits(64) if chain % 3 else rng.getrandbits(24) << 40
        for _ in range(10):
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(0 if chain % 3 else 40, 64), rng.randint(1, 7)
                )
            )
            fingerprints.add(fingerprint - (fingerprint >> 63 << 64))
    return sorted(fingerprints)


@pytest.mark.parametrize(
    "distance, tile_rows",
    [(4, 16_384), (4, 100), (0, 16_384), (1, 16_384), (7, 16_384)],
)
def test_hamming_edges_yield_same_components_as_brute_force(spark, distance, tile_rows):
    fingerprints = make_skewed_fingerprints()
    nodes_df = spark.createDataFrame(pa.table({"node": fingerprints})).coalesce(2)
    labels = reference_connected_components(
        fingerprints,
        pigeonhole.find_hamming_edges(nodes_df, distance, tile_rows).collect(),
    )
    assert [labels[fingerprint] for fingerprint in fingerprints] == [
        fingerprints[root_index]
        for root_index in reference_simhash_clusters(fingerprints, distance)
    ]


def make_dense_tile(num_varying_bits, size=2_000):
    """Build a tile of distinct fingerprints that differ only in their low bits, with two signatures and 50% probes."""
    fingerprints = (
        np.array(random.Random(0).sample(range(1 << num_varying_bits), size)) | -1 << 63
    )
    return pa.table(
        {
            "node": fingerprints,
            "signature": np.arange(size) // 2 % 5 // 4,
            "is_probe": np.arange(size) % 2 == 0,
        }
    )


@pytest.mark.parametrize("loose_bits", [12, 18, 21, 24, 40])
def test_dense_tile_preserves_connectivity(loose_bits):
    tile = make_dense_tile(loose_bits)
    fingerprints, signatures, is_probe = (column.to_numpy() for column in tile.columns)
    is_candidate = (signatures[:, None] == signatures) & is_probe[:, None] & ~is_probe
    expected_edges = fingerprints[
        np.argwhere(
            is_candidate & (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4)
        )
    ].tolist()
    edges = [
        tuple(edge.values()) for edge in pigeonhole._verify_tile(tile, 4).to_pylist()
    ]
    assert reference_connected_components(
        fingerprints.tolist(), edges
    ) == reference_connected_components(fingerprints.tolist(), expected_edges)


def test_comparison_count_is_linear_in_number_of_near_duplicates(monkeypatch):
    comparison_counts = []
    original_bitwise_count = np.bitwise_count
    monkeypatch.setattr(
        np,
        "bitwise_count",
        lambda values: comparison_counts.append(len(values))
        or original_bitwise_count(values),
    )
    assert len(pigeonhole._verify_tile(make_dense_tile(14, 16_000), 4)) == 16_000 - 2
    assert sum(comparison_counts) < 100 * 16_000


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 6, 50)).cumsum(axis=1)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]
    for query_index, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        assert tuple(thresholds) == min(
            valid_allocations,
            key=lambda allocation: costs[
                range(3), np.add(allocation, 1), query_index
            ].sum(),
        )


def test_planner_skips_skewed_part():
    parts = [np.arange(0, 22), np.arange(22, 43), np.arange(43, 64)]
    skewed_histogram = np.eye(1, 2048)[0] * 2**20
    uniform_histograms = [
        np.full(size, 2**20 / size) for size in (2048, 1024, 2048, 1024)
    ]
    planner = pigeonhole.ProbePlanner(
        parts,
        np.concatenate([skewed_histogram, skewed_histogram, *uniform_histograms]),
        2**20,
        4,
    )
    hot_thresholds, cold_thresholds = planner.thresholds(np.array([0, -1])).T
    assert hot_thresholds[0] == -1 and hot_thresholds.sum() == 2
    assert sorted(cold_thresholds) == [0, 1, 1]


def test_groups_correlated_bits_into_same_part():
    rng = np.random.default_rng(0)
    latent_bits = rng.random((4_000, 4)) < 0.5
    bits = (latent_bits[:, np.arange(64) % 4] ^ (rng.random((4_000, 64)) < 0.2)).astype(
        float
    )
    parts = pigeonhole.group_bits(bits.T @ bits, 4_000, 4)
    assert sorted(sorted(set(part % 4)) for part in parts) == [[0], [1], [2], [3]]


def test_part_count_decreases_with_corpus_size():
    assert [
        pigeonhole.choose_part_count(corpus_size, 4)
        for corpus_size in (10**3, 10**8, 10**11)
    ] == [3, 3, 2]


def test_hot_bucket_is_split_into_bounded_tiles_covering_each_pair_once(spark):
    def count_tile_rows(tile):
        num_probes = sum(tile["is_probe"].to_pylist())
        return pa.table({"probes": [num_probes], "entries": [len(tile) - num_probes]})

    bucket_df = spark.range(900).selectExpr(
        "0L as bucket", "id as node", "id % 3 > 0 as is_probe"
    )
    tile_sizes = (
        group_bipartite_tiles(bucket_df, 100)
        .applyInArrow(count_tile_rows, "probes long, entries long")
        .collect()
    )
    assert (
        sum(num_probes * num_entries for num_probes, num_entries in tile_sizes)
        == 600 * 300
    )
    assert max(max(sizes) for sizes in tile_sizes) < 150


def test_connected_components_of_chain_and_star_exceeding_task_limit(spark):
    chain = random.Random(0).sample(range(-500, 500), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((1_000, leaf) for leaf in range(1_001, 1_400)),
        (2_000, 2_001),
        (2_000, 2_001),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA), links_per_task=100
    ).collect()
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(row.node for row in actual) == sorted(expected)
    assert (
        len({row.root for row in actual})
        == len({(row.root, expected[row.node]) for row in actual})
        == 3
    )


def test_clusters_match_brute_force_on_edge_case_and_long_texts(spark):
    base_text = generate_text(0, 1_500)
    texts = [
        *EDGE_CASE_TEXTS,
        "A b\tC",
        "a  b\x0bc",
        base_text,
        base_text + " more",
        base_text.upper(),
        generate_text(1, 70_000),
        "x " * 70_000,
    ]
    rows = collect_sorted(
        find_near_duplicate_clusters(
            with_conflicting_columns(
                create_documents_df(spark, texts), "fingerprint", "component_id"
            )
        )
    )
    assert [row.fingerprint % 2**64 for row in rows] == [
        reference_simhash(text) for text in texts
    ]
    assert [row.component_id for row in rows] == reference_simhash_clusters(
        [row.fingerprint for row in rows]
    )
    assert rows[-3].component_id == rows[-4].component_id == texts.index(base_text)


def test_handles_duplicate_and_null_ids(spark):
    first_text, second_text, third_text = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (None, first_text),
        (7, first_text),
        (7, first_text),
        (9, first_text),
        (7, second_text),
        (None, third_text),
        (None, third_text),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"), "_identity"
    )
    assert (
        sorted(
            str(row.component_id)
            for row in find_near_duplicate_clusters(docs_df).collect()
        )
        == ["7"] * 5 + ["None"] * 2
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert get_physical_plan(deduplicated_df).count("Exchange hashpartitioning") == 1
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        [rows[1], rows[4], rows[5]], key=str
    )


def test_empty_input(spark):
    assert find_near_duplicate_clusters(create_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force_after_executor_loss(spark, sample_dir):
    docs = read_stored_rows(sample_dir, "documents")
    fingerprints = [reference_simhash(doc["text"]) for doc in docs]
    doc_ids = [doc["doc_id"] for doc in docs]
    expected = [
        (doc_id, f"{fingerprint:016x}", doc_ids[root_index])
        for doc_id, fingerprint, root_index in zip(
            doc_ids, fingerprints, reference_simhash_clusters(fingerprints)
        )
    ]
    result_df = queries.near_duplicate_documents(spark, sample_dir)
    simulate_executor_loss(spark)
    assert collect_sorted(result_df) == expected
