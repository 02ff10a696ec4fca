"""Tests for job outputs, append and keyed tables, and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from reelrank.session import get_shared_dir
from reelrank.sources import files
from reelrank.sources.dataset import Dataset
from reelrank.sources.output import JobOutput
from reelrank.sources.scratch import materialize, scratch_scope
from reelrank.sources.tables import AppendTable, KeyedTable
from tests.support import (
    add_parquet_file,
    collect_sorted_rows,
    get_file_mtimes,
    crash_before_commit,
)


def test_output_is_rebuilt_only_when_inputs_change(spark, tmp_path, out_dir):
    dataset = Dataset(spark, tmp_path)
    build_calls = []

    def run_job():
        output = JobOutput(spark, out_dir, dataset.stamp("links"))
        return output.table(
            "copy", lambda: build_calls.append(1) or dataset["links"]
        ).count()

    add_parquet_file(tmp_path, "links", [(1, "1", 1)])
    assert (run_job(), run_job(), len(build_calls)) == (1, 1, 1)
    first_version_mtimes = get_file_mtimes(out_dir)
    add_parquet_file(tmp_path, "links", [(2, "2", 2)])
    assert (run_job(), len(build_calls)) == (2, 2)
    assert first_version_mtimes.items() < get_file_mtimes(out_dir).items()


def test_uncommitted_write_is_not_read_or_overwritten(spark, out_dir):
    JobOutput(spark, out_dir, "old").table("numbers", spark.range(1))
    with crash_before_commit("v00000002"):
        JobOutput(spark, out_dir, "new").table("numbers", spark.range(2))
    mtimes_after_crash = get_file_mtimes(out_dir)
    assert JobOutput(spark, out_dir).read("numbers").count() == 1
    assert (
        JobOutput(spark, out_dir, "new").table("numbers", spark.range(2)).count() == 2
    )
    assert mtimes_after_crash.items() < get_file_mtimes(out_dir).items()


def test_keyed_table_compaction_preserves_rows(spark, out_dir):
    schema = "key int, time int, value string"
    table = KeyedTable(
        JobOutput(spark, out_dir).folder("table"),
        schema,
        ["key"],
        ["time"],
        max_runs=3,
        buckets=1,
    )
    upserts = [
        [(1, 5, "a"), (2, None, "b")],
        [(1, 4, "stale")],
        [(2, 0, "c")],
        [(3, 1, "d")],
        [(3, 1, None)],
    ]
    for batch_id, rows in enumerate(upserts):
        table.upsert(spark.createDataFrame(rows, schema), f"change{batch_id}")
        assert table.last_label() == f"change{batch_id}"

    assert collect_sorted_rows(table.read()) == [(1, 5, "a"), (2, 0, "c"), (3, 1, None)]
    active_versions = {Path(file).parents[1].name for file in table.read().inputFiles()}
    assert active_versions == {"v00000005-merged-change3", "v00000006-change4"}


def test_keyed_table_prunes_buckets_and_compacts_small_upserts_without_full_rewrite(
    spark, out_dir
):
    table = KeyedTable(
        JobOutput(spark, out_dir).folder("table"),
        "id bigint, value bigint",
        ["id"],
        max_runs=2,
        buckets=4,
    )
    table.upsert(spark.range(40_000).selectExpr("id", "xxhash64(id) AS value"), "base")
    for batch_id in range(3):
        table.upsert(
            spark.range(1).selectExpr("id", f"{batch_id}L AS value"),
            f"change{batch_id}",
        )

    result_df = table.read(only=spark.range(1).selectExpr("int(id) AS id"))
    assert collect_sorted_rows(result_df) == [(0, 2)] and table.read().count() == 40_000
    assert len({Path(file).parent.name for file in result_df.inputFiles()}) == 1
    assert spark.read.parquet(f"{out_dir}/table/*merged*/*/*.parquet").count() == 2


def test_append_avoids_listing_all_versions(spark, out_dir, monkeypatch):
    folder = JobOutput(spark, out_dir).folder("table")
    original_matching = files.matching
    listed_paths = []
    for batch_id in range(100):
        with folder.new_version(f"batch{batch_id}"):
            pass
    monkeypatch.setattr(
        files,
        "matching",
        lambda *args: listed_paths.extend(paths := original_matching(*args)) or paths,
    )

    table = AppendTable(JobOutput(spark, out_dir).folder("table"), "id bigint")
    assert table.append(spark.range(2), "last").count() == 2
    assert (
        len(listed_paths) < 20
        and folder.latest().number == len(folder.finished()) == 101
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_path = Path(urlparse(materialize(outer_df).inputFiles()[0]).path)
        assert inner_path.is_relative_to(urlparse(get_shared_dir(spark)).path)
    assert not inner_path.parent.exists()
    assert outer_df.count() == 3


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert (
        get_shared_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert checkpoint_dirs == ["/shared/"]
