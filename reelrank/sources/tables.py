"""Parquet tables written incrementally by batch loads or streaming micro-batches."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.session import eager_shuffle_cleanup
from reelrank.sources import files
from reelrank.sources.versions import VersionedFolder

_MERGED_PREFIX = "merged-"
_RUNS_FILE = "_runs.json"


def read_parquet_dirs(
    spark: SparkSession, schema: str, paths: Sequence[str]
) -> DataFrame:
    """Recursively read the Parquet files under ``paths``, returning an empty DataFrame if there are none."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


class AppendTable:
    """An append-only table."""

    def __init__(self, folder: VersionedFolder, schema: str):
        self._folder, self._schema = folder, schema

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Atomically append rows and read them back. Retrying the last append with the same label writes nothing."""
        if not self._folder.is_at(label):
            with self._folder.new_version(label) as version, eager_shuffle_cleanup(
                df.sparkSession
            ):
                df.write.parquet(version.path)
        return read_parquet_dirs(
            self._folder.spark, self._schema, [self._folder.latest().path]
        )

    def read(self) -> DataFrame:
        """Return the rows of all committed appends."""
        return read_parquet_dirs(
            self._folder.spark, self._schema, [v.path for v in self._folder.finished()]
        )


class _Run(NamedTuple):
    """The data files that one version wrote to one bucket."""

    path: str
    size: int


class KeyedTable:
    """A merge-on-read table with one row per key, hash-partitioned into buckets.

    An upsert appends a run to each affected bucket, so its cost is proportional to the changed rows. Reads
    deduplicate by key, keeping the row with the highest ``precedence`` values and breaking ties by latest
    write. When a bucket exceeds ``max_runs``, its newest runs are compacted; an older run is rewritten only once
    the later runs total at least half its size. Each version has a manifest of all active runs, and unlisted runs
    can be archived. The number of ``buckets`` is fixed by the first upsert.
    """

    def __init__(
        self,
        folder: VersionedFolder,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        max_runs: int = 16,
        buckets: int = 16,
    ):
        self._folder, self._schema = folder, schema
        self._keys = list(keys)
        self._precedence = precedence
        self._max_runs = max_runs
        self._buckets = buckets

    def last_label(self) -> str | None:
        """Return the label of the last committed upsert."""
        latest = self._folder.latest()
        return latest and latest.label.removeprefix(_MERGED_PREFIX)

    def upsert(self, df: DataFrame, label: str) -> None:
        """Atomically insert or replace rows. Keys in ``df`` must be unique and non-null."""
        buckets = self._write(df, label, self._runs_by_bucket())
        retained_runs = [runs[: self._merge_from(runs)] for runs in buckets]
        if retained_runs != buckets:
            compacted_df = self._current(
                [
                    runs[len(retained) :]
                    for runs, retained in zip(buckets, retained_runs)
                ]
            )
            self._write(compacted_df, _MERGED_PREFIX + label, retained_runs)

    def read(
        self, only: DataFrame | None = None, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the current rows, optionally pruned to ``columns`` and filtered to the keys in ``only``.

        When ``only`` is given, buckets that none of its keys hash to are skipped.
        """
        buckets = self._runs_by_bucket()
        if only is not None and any(buckets):
            buckets = [
                buckets[index]
                for (index,) in only.select(self._bucket(len(buckets)))
                .distinct()
                .collect()
            ]
        return self._current(buckets, only, columns)

    def _current(
        self,
        buckets: list[list[_Run]],
        only: DataFrame | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        def read_runs(run_slice: slice) -> DataFrame:
            paths = [
                f"{self._folder.path}/{run.path}"
                for runs in buckets
                for run in runs[run_slice]
            ]
            df = read_parquet_dirs(
                self._folder.spark, f"{self._schema}, _version int", paths
            )
            if columns is not None:
                df = df.select(
                    *dict.fromkeys(
                        [*self._keys, *columns, *self._precedence, "_version"]
                    )
                )
            return (
                df
                if only is None
                else df.join(
                    only.select(self._keys).distinct(), self._keys, "left_semi"
                )
            )

        max_run_count = max(map(len, buckets), default=0)
        if max_run_count <= 1:
            df = read_runs(slice(None))
        elif self._precedence:
            df = self._winners(read_runs(slice(None)))
        else:
            # Updates always supersede the base (oldest) run, so it needs no shuffle while the updates are small.
            base_df = read_runs(slice(1))
            updates_df = read_runs(slice(1, None))
            unchanged_df = base_df.join(updates_df, self._keys, "left_anti")
            df = unchanged_df.unionByName(
                self._winners(updates_df) if max_run_count > 2 else updates_df
            )
        return df.drop("_version")

    def _write(
        self, df: DataFrame, label: str, buckets: list[list[_Run]]
    ) -> list[list[_Run]]:
        """Write ``df`` as a new run in each affected bucket and return the updated runs of all buckets."""
        spark, buckets = self._folder.spark, [list(runs) for runs in buckets]
        with self._folder.new_version(label) as version:
            df = df.withColumns(
                {
                    "_version": F.lit(version.number),
                    "key_bucket": self._bucket(len(buckets)),
                }
            )
            df.hint("rebalance", "key_bucket").write.partitionBy("key_bucket").parquet(
                version.path
            )
            for path in files.matching(spark, version.path, "key_bucket=*"):
                run = _Run("/".join(path.split("/")[-2:]), files.size(spark, path))
                buckets[int(path.rpartition("=")[2])].append(run)
            files.write_json(spark, f"{version.path}/{_RUNS_FILE}", buckets)
        return buckets

    def _runs_by_bucket(self) -> list[list[_Run]]:
        """Return each bucket's runs, oldest first."""
        latest = self._folder.latest()
        if latest is None:
            return [[] for _ in range(self._buckets)]
        manifest = files.read_json(self._folder.spark, f"{latest.path}/{_RUNS_FILE}")
        return [[_Run(*run) for run in runs] for runs in manifest]

    def _merge_from(self, runs: list[_Run]) -> int:
        """Return the index of the first run to compact, or ``len(runs)`` if no compaction is needed."""
        if len(runs) <= self._max_runs:
            return len(runs)
        start = len(runs) - 2
        while start and runs[start - 1].size <= 2 * sum(
            run.size for run in runs[start:]
        ):
            start -= 1
        return start

    def _bucket(self, num_buckets: int) -> Column:
        fields = StructType.fromDDL(self._schema)
        return F.pmod(
            F.xxhash64(*(F.col(key).cast(fields[key].dataType) for key in self._keys)),
            F.lit(num_buckets),
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        order_cols = [*self._precedence, "_version"]
        value_cols = [
            name for name in df.columns if name not in (*self._keys, *order_cols)
        ]
        deduplicated_df = df.groupBy(*self._keys).agg(
            F.max(F.struct(*order_cols, *value_cols)).alias("winner")
        )
        return deduplicated_df.select(*self._keys, "winner.*").select(*df.columns)
