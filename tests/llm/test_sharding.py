import random
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from reelrank.llm import queries
from reelrank.llm.sharding import assign_shards, jump_hash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    get_physical_plan,
    read_stored_rows,
    with_conflicting_columns,
)


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(0)
    shard_counts = [1, 2, 24, 1_000, 2**31 - 1]
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key long")
    actual = keys_df.select(
        *(jump_hash(F.col("key"), num_shards) for num_shards in shard_counts)
    ).collect()
    assert actual == [
        tuple(reference_jump_hash(key, num_shards) for num_shards in shard_counts)
        for key in keys
    ]


def test_adding_shard_moves_proportional_share_of_keys_only_to_new_shard(spark):
    rows = (
        spark.range(20_000)
        .select(jump_hash(F.col("id"), 24), jump_hash(F.col("id"), 25))
        .collect()
    )
    destination_shards = [after for before, after in rows if before != after]
    assert set(destination_shards) == {24} and len(destination_shards) == pytest.approx(
        20_000 / 25, rel=0.15
    )


def test_slots_are_contiguous_and_independent_of_partitioning_with_hot_key(spark):
    skewed_df = spark.range(3_000).withColumn(
        "source", F.expr("if(id % 3 = 0, 'hot', string(id))")
    )
    first, second = (
        collect_sorted(
            assign_shards(skewed_df.repartition(num_partitions), "source", 5), "id"
        )
        for num_partitions in (1, 7)
    )
    assert (
        first == second
        and len({row.shard for row in first if row.source == "hot"}) == 1
    )
    assert_contiguous_slots(first)


def test_handles_null_keys_duplicates_and_conflicting_columns(spark):
    edge_case_rows = [(None, text) for text in EDGE_CASE_TEXTS] + [
        (3, "x" * 500_000)
    ] * 3
    docs_df = with_conflicting_columns(
        spark.createDataFrame(edge_case_rows, "doc_id long, text string"),
        "shard",
        "slot",
        "lane",
        "column0",
    )
    sharded_df = assign_shards(docs_df, "doc_id", 4)
    assert [name.lower() for name in sharded_df.columns] == [
        name.lower() for name in docs_df.columns
    ]
    rows = sharded_df.collect()
    assert Counter(row.shard for row in rows) == {0: 10, reference_jump_hash(3, 4): 3}
    assert {row["LANE"] for row in rows} == {"extra"}
    assert_contiguous_slots(rows)


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(create_documents_df(spark, []), "doc_id", 3).count() == 0
    with pytest.raises(ValueError):
        assign_shards(create_documents_df(spark, []), "doc_id", 0)


def test_query_matches_reference_without_python_udfs(spark, sample_dir):
    result_df = queries.document_shards(spark, sample_dir)
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas", "SinglePartition")
    )
    rows = collect_sorted(result_df)
    for row, doc in zip(rows, read_stored_rows(sample_dir, "documents"), strict=True):
        text_bytes = doc["text"].encode()
        assert row[:5] == (
            doc["doc_id"],
            len(text_bytes) + 8,
            crc32(text_bytes),
            "key",
            reference_jump_hash(doc["doc_id"], 24),
        )
        assert row.grown_shard == reference_jump_hash(doc["doc_id"], 25)
    assert_contiguous_slots(rows)
