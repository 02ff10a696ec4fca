"""Tests for joining ratings to user and movie tables when neither is small enough to broadcast."""

import pytest
from pyspark.sql import functions as F

from reelrank.operators.model import FactorModel
from tests.support import get_final_plan, collect_sorted_rows, override_spark_conf


@pytest.mark.parametrize("how", ["inner", "left"])
def test_vector_join_shuffles_ratings_once_and_balances_skewed_keys(spark, how):
    def make_skewed_key(seed):
        bucket = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(10))
        return F.when(bucket < 6, 7).when(
            bucket < 9, F.pmod(F.hash("id", F.lit(seed)), F.lit(60))
        )

    pairs = spark.range(100_000, numPartitions=32).select(
        make_skewed_key(1).alias("user_id"), make_skewed_key(2).alias("movie_id")
    )
    vectors = (
        spark.range(50)
        .union(spark.range(5, 9))
        .withColumn("features", F.array(F.col("id").cast("float")))
    )
    users, movies = (
        vectors.toDF(f"{side}_id", f"{side}_features") for side in ("user", "movie")
    )
    model = FactorModel(
        users.toDF("user_id", "features"), movies.toDF("movie_id", "features"), 1
    )

    def collect_row_counts(df):
        return collect_sorted_rows(
            df.groupBy("user_id", "movie_id", "user_features", "movie_features").count()
        )

    expected = collect_row_counts(
        pairs.join(users, "user_id", how).join(movies, "movie_id", how)
    )
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = model.with_vectors(pairs, how)
        assert collect_row_counts(joined_df) == expected
        partition_counts_df = (
            joined_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
        )
        plan = get_final_plan(partition_counts_df)
    assert (
        plan.count("Exchange ") == 4 and "Sort" not in plan
    )  # One shuffle per table, plus one for the count.
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert max(partition_sizes) < 2 * sum(partition_sizes) / len(partition_sizes)
