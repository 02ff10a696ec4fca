"""Tests for shuffle behavior during scoring when a model is too large to fit in a few slices."""

import pytest
from pyspark.sql import functions as F

from reelrank.operators import joins
from reelrank.operators.model import DEFAULT_RANK, FactorModel
from reelrank.sources.output import JobOutput
from reelrank.sources.scratch import materialize
from reelrank.streaming.model import DailyError
from tests.support import get_final_plan, collect_sorted_rows, override_spark_conf
from tests.test_disk_use import list_shuffle_files


@pytest.fixture(autouse=True)
def shuffles_stay(spark):
    no_cleanup_conf = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false"
    }
    with override_spark_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"} | no_cleanup_conf
    ):
        yield


def make_random_model(spark, size, rank=DEFAULT_RANK):
    features = F.array(*(F.rand(seed).cast("float") for seed in range(rank)))
    vectors = materialize(
        spark.range(size, numPartitions=1).withColumn("features", features)
    )
    return FactorModel(
        vectors.toDF("user_id", "features"), vectors.toDF("movie_id", "features"), rank
    )


@pytest.fixture(scope="module")
def model(spark):
    return make_random_model(spark, 2_000)


@pytest.fixture(scope="module")
def ratings(spark):
    id_cols = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(2_000)) for seed in (1, 2))
    df = spark.range(30_000, numPartitions=2).select(
        *id_cols, F.col("id") % 10 / 2 + 0.5, "id"
    )
    return df.toDF("user_id", "movie_id", "rating", "rated_sec")


@pytest.fixture
def growth(spark, monkeypatch):
    """Return a function that computes the ratio of a job's join shuffle bytes with six model slices versus four."""

    def measure_shuffle_bytes(job, num_slices):
        file_sizes = []
        original_with_vectors = FactorModel.with_vectors

        def spy_with_vectors(*args):
            joined_df = original_with_vectors(*args)
            files_before = list_shuffle_files(spark)
            joined_df.toArrow()
            file_sizes.extend(
                path.stat().st_size for path in list_shuffle_files(spark) - files_before
            )
            return joined_df

        with monkeypatch.context() as patch:
            patch.setattr(
                joins,
                "_SLICE_NUMBERS",
                2_000 * (DEFAULT_RANK + joins._ROW_OVERHEAD) // num_slices + 1,
            )
            patch.setattr(FactorModel, "with_vectors", spy_with_vectors)
            assert job() == 30_000
        return sum(file_sizes)

    return lambda job: measure_shuffle_bytes(job, 6) / measure_shuffle_bytes(job, 4)


def test_predict_shuffle_size_does_not_grow_with_slice_count(model, ratings, growth):
    assert growth(lambda: model.predict(ratings).count()) < 1.1


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_vector_join_handles_skew_without_sorting_wide_rows(spark, how):
    def make_skewed_key(seed):
        bucket = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(10))
        return F.when(bucket < 4, 7).when(
            bucket < 9, F.pmod(F.hash("id", F.lit(seed)), F.lit(60)) - 10
        )

    def collect_row_counts(df):
        return collect_sorted_rows(
            df.groupBy("user_id", "movie_id", "of_user", "of_movie").count()
        )

    pairs = spark.range(100_000, numPartitions=16).select(
        make_skewed_key(1).alias("user_id"), make_skewed_key(2).alias("movie_id")
    )
    values = (
        spark.range(60_000).union(spark.range(5, 9)).withColumn("value", -F.col("id"))
    )
    users = values.toDF("user_id", "of_user")
    movies = values.toDF("movie_id", "of_movie")

    joined_df = joins.join_user_movie_tables(pairs, users, movies, how, 1)

    assert collect_row_counts(joined_df) == collect_row_counts(
        pairs.join(users, "user_id", how).join(movies, "movie_id", how)
    )
    partition_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    assert get_final_plan(partition_counts_df).count("SortMergeJoin") == 1
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_daily_error_batch_shuffle_size_does_not_grow_with_slice_count(
    spark, model, ratings, growth, tmp_path
):
    ratings.write.parquet(input_dir := str(tmp_path / "arrived"))
    stream = spark.readStream.schema(ratings.schema).parquet(input_dir)
    assert (
        growth(
            lambda: DailyError(JobOutput(spark, None), model)
            .catch_up(stream)
            .first()
            .n_scored
        )
        < 1.1
    )
