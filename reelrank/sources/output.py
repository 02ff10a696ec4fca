"""Writing and versioning of job output."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelrank.session import eager_shuffle_cleanup, get_shared_dir
from reelrank.sources.csv_tables import write_csv
from reelrank.sources.scratch import scratch_scope
from reelrank.sources.versions import VersionedFolder

log = logging.getLogger(__name__)


def write_table(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write a DataFrame to a new, unversioned directory in the given format."""
    if file_format == "csv":
        write_csv(df, path)
    else:
        df.write.save(path, format=file_format)


class JobOutput:
    """A job's output directory, with one versioned subdirectory per result.

    Each result is labelled with a hash of its dependencies. A rerun skips results that are committed and
    up to date, and writes a new version of the others. If no ``path`` is given, results are written to a
    new directory under the shared directory.
    """

    def __init__(self, spark: SparkSession, path: str | None, *dependencies: object):
        self.spark = spark
        self.path = path or f"{get_shared_dir(spark)}/reelrank-runs/{uuid4().hex}"
        self.label = hashlib.sha256(repr(dependencies).encode()).hexdigest()[:12]

    def depending_on(self, *dependencies: object) -> JobOutput:
        """Return a `JobOutput` for the same directory whose label also covers the given inputs or settings."""
        return JobOutput(self.spark, self.path, self.label, *dependencies)

    def folder(self, name: str) -> VersionedFolder:
        """Return the versioned directory for the named result."""
        return VersionedFolder(self.spark, f"{self.path}/{name}")

    def step(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Return the path of the named result, calling ``write_fn`` to create a new version if it is missing or stale."""
        folder = self.folder(name)
        if folder.is_at(self.label):
            log.info("%s is up to date", folder.path)
            return folder.latest().path
        with scratch_scope(), folder.new_version(self.label) as version:
            write_fn(version.path)
        log.info("Wrote %s", version.path)
        return version.path

    def table(
        self,
        name: str,
        df: DataFrame | Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a Parquet table unless it is up to date, then read it back.

        Pass a callable if building the DataFrame itself triggers Spark jobs, so that a rerun skips those too.
        """

        def write_parquet(target_path: str) -> None:
            nonlocal df
            df = df() if callable(df) else df
            with eager_shuffle_cleanup(df.sparkSession):
                df.write.partitionBy(*partition_by).parquet(target_path)

        path = self.step(name, write_parquet)
        return (
            self.spark.read if callable(df) else self.spark.read.schema(df.schema)
        ).parquet(path)

    def view(self, name: str, df: DataFrame | Callable[[], DataFrame]) -> DataFrame:
        """Write a table with `table` and register it as a temporary view with the same name."""
        table_df = self.table(name, df)
        table_df.createOrReplaceTempView(name)
        return table_df

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version written by `table`, without checking whether it is up to date."""
        latest = self.folder(name).latest()
        if latest is None:
            raise FileNotFoundError(f"{self.path}/{name} has no finished version")
        return self.spark.read.parquet(latest.path)
