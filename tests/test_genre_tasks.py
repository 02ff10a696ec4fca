"""Tests that the genre reports bound the number of ratings processed per task."""

import re

import pytest

from reelrank.operators import joins
from reelrank.plans import tastes, tastes_sql
from tests.support import (
    assert_same_table,
    get_final_plan,
    run_duckdb_query,
    override_spark_conf,
    write_tables,
)


@pytest.mark.parametrize(
    "job, sql, key",
    [
        (tastes.user_genre_profiles, tastes_sql.USER_GENRE_PROFILES, "user_id"),
        (tastes.genre_decade_cube, tastes_sql.GENRE_DECADE_CUBE, "word"),
    ],
    ids=["profiles", "cube"],
)
def test_partition_count_scales_with_ratings_and_hot_user_is_salted(
    spark, tmp_path, monkeypatch, job, sql, key
):
    ratings = [
        (n % 701 if n % 3 else 1, n % 43, n % 10 / 2 + 0.5, 0) for n in range(12_000)
    ]
    movies = [
        (n, f"Film ({1970 + n})", ["Drama|War", "War|War|", None, ""][n % 4])
        for n in range(40)
    ]
    data_dir = write_tables(tmp_path, ratings=ratings, movies=movies)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 500, raising=False)
    monkeypatch.setattr(joins, "HOT_ROWS", 2_000)
    expected_partitions = str(max(24, spark.sparkContext.defaultParallelism))

    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = job(spark, data_dir)
        plan = get_final_plan(result_df)
        assert_same_table(result_df, run_duckdb_query(data_dir, sql))

    assert re.search(rf"hashpartitioning\({key}#\d+L, _salt", plan)
    assert re.search(rf"hashpartitioning\(movie_id#\d+L, {expected_partitions}\)", plan)
    assert set(re.findall(rf"hashpartitioning\({key}#[^)]*, (\d+)\)", plan)) == {
        expected_partitions
    }
