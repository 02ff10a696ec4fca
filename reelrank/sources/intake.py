"""Incremental, exactly-once file ingestion from an append-only source.

Each load is committed as a version with a manifest of its files. A file is identified by its relative path within the
source, and its size and signature are used to detect changes.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelrank.sources import files
from reelrank.sources.scratch import materialize, scratch_scope
from reelrank.sources.versions import Version, VersionedFolder

log = logging.getLogger(__name__)

# Each load commits separately, so an interruption loses at most one load's work.
BYTES_PER_LOAD = 1 << 40
_MAX_FILES_PER_LOAD = 100_000
_MANIFEST_SCHEMA = "file_name string, size bigint, signature bigint"


class FileSource(Protocol):
    """An append-only collection of immutable files."""

    def manifest(self) -> DataFrame:
        """Return ``file_name, size, signature`` for each file. Sizes are in bytes and may be estimates."""

    def read(self, file_names: Sequence[str]) -> DataFrame:
        """Read the given files. ``file_names`` must be sorted."""


class FileSet:
    """The files at or under the given paths in a base directory, excluding hidden and ``.tmp`` files."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        paths: Sequence[str],
        read_fn: Callable[[list[str]], DataFrame],
    ):
        self._spark = spark
        self._folder = base_dir
        self._paths = paths
        self._read = read_fn

    def manifest(self) -> DataFrame:
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load([files.literal(path) for path in self._paths]).filter(
            ~F.col("path").endswith(".tmp")
        )
        metadata_df = files_df.select(
            self.file_name(), "length", F.unix_millis("modificationTime")
        )
        return metadata_df.toDF("file_name", "size", "signature")

    def read(self, file_names: Sequence[str]) -> DataFrame:
        return self._read(
            [files.literal(f"{self._folder}/{name}") for name in file_names]
        )

    def file_name(self) -> Column:
        """Return a column with each row's source file path, relative to the base directory."""
        encoded_path = F.regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?", "")
        path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
        return F.substr(
            path,
            F.lit(
                len(files.get_absolute_path(self._spark, self._folder).rstrip("/")) + 2
            ),
        ).alias("file_name")


def ingest_new_files(
    source: FileSource,
    target: VersionedFolder,
    write_fn: Callable[[DataFrame, Version], None],
    bytes_per_load: int = BYTES_PER_LOAD,
) -> None:
    """Ingest new files in name order, calling ``write_fn`` to write each batch to a subdirectory of a new version.

    If a previously ingested file has changed, fail without loading anything, as its earlier rows would be duplicated.
    """
    with scratch_scope():
        for batch in _batch_pending_files(
            _find_new_files(source, target), bytes_per_load
        ):
            with scratch_scope(), target.new_version("load") as version:
                write_fn(source.read([file.file_name for file in batch]), version)
                files.write_json(
                    target.spark,
                    f"{version.path}/manifest.json",
                    [file.asDict() for file in batch],
                )
            log.info("Loaded %d files into %s", len(batch), version.path)


def _find_new_files(source: FileSource, target: VersionedFolder) -> DataFrame:
    manifest_paths = [f"{version.path}/manifest.json" for version in target.finished()]
    if not manifest_paths:
        return source.manifest()
    ingested_df = target.spark.read.schema(_MANIFEST_SCHEMA).json(manifest_paths)
    pending_df = materialize(
        source.manifest().join(ingested_df, ingested_df.columns, "left_anti")
    )
    if (
        changed_files := pending_df.join(ingested_df, "file_name", "left_semi")
        .orderBy("file_name")
        .take(10)
    ):
        raise ValueError(
            f"Changed since they were loaded into {target.path}: {', '.join(file.file_name for file in changed_files)}. "
            "Remove them from the input and deliver their new rows under new names, or use a new output folder."
        )
    return pending_df


def _batch_pending_files(
    pending_df: DataFrame, bytes_per_load: int
) -> Iterator[list[Row]]:
    remaining_df = pending_df
    while page := remaining_df.orderBy("file_name").take(_MAX_FILES_PER_LOAD):
        batch, batch_bytes = [], 0
        for file in page:
            if batch and batch_bytes + file.size > bytes_per_load:
                yield batch
                batch, batch_bytes = [], 0
            batch.append(file)
            batch_bytes += file.size
        yield batch
        if len(page) < _MAX_FILES_PER_LOAD:
            break
        remaining_df = pending_df.filter(F.col("file_name") > page[-1].file_name)
