"""Tests for the disk usage of long-running jobs: shuffle file cleanup and checkpointing."""

import threading
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelrank.operators import alternation
from reelrank.operators.training import AlsParams, fit
from reelrank.session import run_concurrently
from reelrank.sources.output import JobOutput
from reelrank.sources.scratch import IterationCheckpoint, materialize
from reelrank.sources.tables import AppendTable
from tests.support import collect_sorted_rows


@pytest.fixture
def ratings(spark):
    row_id = F.col("id")
    return (
        spark.range(900)
        .select(row_id % 31, row_id % 37, row_id % 10 / 2 + 0.5)
        .toDF("user_id", "movie_id", "rating")
    )


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_table_writes_clean_up_shuffle_files_and_restore_conf(spark, out_dir):
    initial_files = list_shuffle_files(spark)
    initial_conf = spark.conf.getAll
    df = spark.range(1_000).repartition(3, "id")

    run_concurrently(spark, materialize, [df] * 3)
    JobOutput(spark, out_dir).table("rows", df)

    for _ in range(50):  # Spark removes shuffle files asynchronously.
        if remaining_files := list_shuffle_files(spark) - initial_files:
            time.sleep(0.1)
    assert not remaining_files
    assert spark.conf.getAll == initial_conf


def test_large_factor_tables_are_checkpointed_every_iteration(ratings, monkeypatch):
    params = AlsParams(2, 0.1, 3)
    original_write = IterationCheckpoint.write
    checkpointed_dfs = []
    expected = collect_sorted_rows(fit(ratings, params).movies)
    monkeypatch.setattr(alternation, "_NUMBERS_PER_WRITE", 100, raising=False)
    monkeypatch.setattr(
        IterationCheckpoint,
        "write",
        lambda self, df: checkpointed_dfs.append(df) or original_write(self, df),
    )

    assert collect_sorted_rows(fit(ratings, params).movies) == expected
    assert len(checkpointed_dfs) == 2


def test_batch_appends_clean_up_shuffle_files(spark, out_dir):
    initial_files = list_shuffle_files(spark)
    table = AppendTable(JobOutput(spark, out_dir).folder("rows"), "id bigint")

    for batch_id in range(2):
        table.append(spark.range(1_000).repartition(3, "id"), f"batch{batch_id}")

    for _ in range(50):
        if remaining_files := list_shuffle_files(spark) - initial_files:
            time.sleep(0.1)
    assert not remaining_files
    assert table.read().count() == 2_000
