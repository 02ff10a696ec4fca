"""Typed tables loaded from CSV deliveries, with status and lineage recorded for every input line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.sources import files
from reelrank.sources.csv_lines import (
    ACCEPTED,
    HEADER,
    REJECTED,
    parse_lines,
    get_column_types,
    with_epoch_seconds,
)
from reelrank.sources.intake import (
    BYTES_PER_LOAD,
    FileSet,
    FileSource,
    ingest_new_files,
)
from reelrank.sources.tables import read_parquet_dirs
from reelrank.sources.versions import Version, VersionedFolder

_LINEAGE_COLUMNS = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "load_no": "int",
}
_REJECTION_COLUMNS = {"line": "string", "reason": "string"}


def get_latest_per_movie(accepted_df: DataFrame) -> DataFrame:
    """Deduplicate `LoadedTable.accepted` rows, keeping the most recently delivered record for each movie."""
    latest_first = Window.partitionBy("movie_id").orderBy(
        *map(F.desc, ("line_id", "load_no", "file_name", "line_no"))
    )
    return (
        accepted_df.withColumn("age", F.row_number().over(latest_first))
        .filter(F.col("age") == 1)
        .drop("age", *_LINEAGE_COLUMNS)
    )


class LoadedTable:
    """A core table, incrementally loaded from its deliveries into the ``loaded_NAME`` directory.

    Each load reads its files once and commits ``lines/status=accepted`` (the typed table), ``lines/status=rejected``
    (the quarantine), ``lines/status=header`` and a manifest as a single version. Each file is therefore loaded
    atomically.
    """

    def __init__(self, spark: SparkSession, parent_dir: str, table: str):
        self.table = table
        self.folder = VersionedFolder(spark, f"{parent_dir}/loaded_{table}")
        self._columns = get_column_types(table)

    def load(self, delivery: FileSource, bytes_per_load: int = BYTES_PER_LOAD) -> None:
        """Load new files with `ingest_new_files`, failing if a previously loaded file has changed."""

        def write_batch(lines_df: DataFrame, version: Version) -> None:
            parsed_df = parse_lines(lines_df, self.table).withColumn(
                "load_no", F.lit(version.number)
            )
            parsed_df.write.partitionBy("status").parquet(f"{version.path}/lines")

        ingest_new_files(delivery, self.folder, write_batch, bytes_per_load)

    def last_load_no(self) -> int:
        """Return the number of the last committed load, or 0 if there is none."""
        latest = self.folder.latest()
        return latest.number if latest else 0

    def rows(self) -> DataFrame:
        """Return the typed table, with one row per accepted line."""
        return self._lines(ACCEPTED).select(*self._columns)

    def as_input(self) -> DataFrame:
        """Return the table as job input, with times in epoch seconds and movies and links deduplicated by movie."""
        return (
            with_epoch_seconds(self.rows())
            if "user_id" in self._columns
            else get_latest_per_movie(self.accepted())
        )

    def as_source(self) -> FileSource:
        """Return the typed table as a `FileSource`, with times in epoch seconds."""
        spark = self.folder.spark

        def read_files(paths: list[str]) -> DataFrame:
            return with_epoch_seconds(self._read(paths).select(*self._columns))

        return FileSet(spark, self.folder.path, self._paths(ACCEPTED), read_files)

    def accepted(self, after_load_no: int = 0) -> DataFrame:
        """Return the typed rows from loads after ``after_load_no``, with their lineage columns."""
        return self._lines(ACCEPTED, after_load_no).select(
            *self._columns, *_LINEAGE_COLUMNS
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their lineage columns and rejection reason."""
        return self._lines(REJECTED).select(*_LINEAGE_COLUMNS, *_REJECTION_COLUMNS)

    def file_report(self) -> DataFrame:
        """Return per-file counts of non-header lines, accepted lines, rejected lines and distinct movies."""
        status = F.col("status")
        return (
            self._lines()
            .groupBy("file_name")
            .agg(
                F.count_if(status != HEADER).alias("n_lines"),
                F.count_if(status == ACCEPTED).alias("n_accepted"),
                F.count_if(status == REJECTED).alias("n_rejected"),
                F.count_distinct("movie_id").alias("n_movies"),
            )
        )

    def _lines(self, status: str | None = None, after_load_no: int = 0) -> DataFrame:
        status_expr = F.when(F.col("line_no") == 1, HEADER).when(
            F.col("reason").isNull(), ACCEPTED
        )
        return self._read(self._paths(status, after_load_no)).withColumn(
            "status", status_expr.otherwise(REJECTED)
        )

    def _paths(self, status: str | None, after_load_no: int = 0) -> list[str]:
        paths = [
            f"{version.path}/lines"
            for version in self.folder.finished()
            if version.number > after_load_no
        ]
        if status:
            paths = [
                partition_path
                for path in paths
                if files.exists(
                    self.folder.spark, partition_path := f"{path}/status={status}"
                )
            ]
        return paths

    def _read(self, paths: list[str]) -> DataFrame:
        schema = ", ".join(
            f"{name} {dtype}"
            for name, dtype in (
                self._columns | _LINEAGE_COLUMNS | _REJECTION_COLUMNS
            ).items()
        )
        return read_parquet_dirs(self.folder.spark, schema, paths)
