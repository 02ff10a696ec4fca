"""Tests for physical plans and partition balance when no table is small enough to broadcast."""

import pytest
from pyspark.sql import functions as F
from reelrank.operators.joins import lookup_join
from reelrank.operators.ordering import add_row_numbers, sort_for_write
from reelrank.plans import catalog, exploration, scoring, similarity, tastes
from tests.support import get_final_plan, collect_sorted_rows, override_spark_conf


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with override_spark_conf(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.enabled": "false",
        },
    ):
        yield


def get_max_partition_size(df):
    return max(
        size
        for _, size in collect_sorted_rows(
            df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
        )
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_duplicate_rows_without_data_loss(spark, how):
    bucket = F.col("id") % 4
    key = (
        F.when(bucket == 0, 2)
        .when(bucket == 1, -1)
        .when(bucket == 2, F.col("id") % 999)
    )
    skewed_df = spark.range(160_000, numPartitions=64).select(key.alias("key"))
    lookup_df = spark.range(500).toDF("key")

    joined_df = lookup_join(skewed_df, lookup_df, "key", how)

    assert collect_sorted_rows(joined_df.groupBy("key").count()) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how).groupBy("key").count()
    )
    assert get_max_partition_size(joined_df) < 40_000


@pytest.mark.parametrize(
    "job",
    [
        similarity.similar_cosine,
        similarity.vector_scores,
    ],
)
def test_plans_avoid_cross_joins_and_python_udfs(spark, sample_dir, job):
    plan = get_final_plan(job(spark, sample_dir))
    assert not any(
        node in plan
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


def test_plans_use_column_pruning_predicate_pushdown_and_top_k(spark, sample_dir):
    assert "struct<user_id:bigint,movie_id:bigint>" in get_final_plan(
        exploration.explore_ratings(spark, sample_dir)
    )
    assert "In(movie_id, [390,471])" in get_final_plan(
        catalog.movie_lookup(spark, sample_dir)
    )
    assert "TakeOrderedAndProject" in get_final_plan(
        exploration.ratings_preview(spark, sample_dir)
    )


def test_scoring_stays_in_the_jvm(spark, sample_dir):
    plan = get_final_plan(scoring.stored_predictions(spark, sample_dir))
    assert not any(node in plan for node in ("Python", "Arrow", "lambdafunction"))


def test_top_k_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "row_number(), 5, Partial" in get_final_plan(
        tastes.top_tags_per_movie(spark, sample_dir)
    )


def test_add_row_numbers_matches_window_function_on_skewed_groups(spark):
    df = spark.range(3_000).select(
        F.least(F.col("id") % 10, F.lit(2)).alias("group"), "id"
    )
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY group ORDER BY id DESC)"
    )
    assert collect_sorted_rows(
        add_row_numbers(df, [F.desc("id")], within=["group"])
    ) == collect_sorted_rows(expected_df)


def test_sort_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(8_000, numPartitions=8).select(
        F.least("id", F.lit(1)).alias("key")
    )
    assert get_max_partition_size(sort_for_write(duplicates_df, ["key"])) <= 2_000
