"""Immutable versioned directories, used by all restartable outputs.

Each write goes to a new subdirectory such as ``v00000003-label`` and commits by creating a marker file. Readers
see only committed versions, so an interrupted write is invisible and nothing is overwritten, renamed or deleted.
Concurrent writers to the same directory are not supported.

A write first records its label under its version number in ``_started``. Version numbers are contiguous, so the
latest can be found by exponential search, with few lookups even when there are many versions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from reelrank.sources import files

_COMMIT_MARKER = "_FINISHED"
_COMMIT_MARKER_PATTERN = re.compile(rf"/v([0-9]{{8}})-([^/]+)/{_COMMIT_MARKER}$")


class Version(NamedTuple):
    number: int
    label: str
    path: str


class VersionedFolder:
    """A directory of numbered versions, each with a label identifying its input."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._last_seen = 0

    def finished(self) -> list[Version]:
        """Return all committed versions, oldest first, using a single file listing."""
        markers = map(
            _COMMIT_MARKER_PATTERN.search,
            files.matching(self.spark, self.path, f"v*/{_COMMIT_MARKER}"),
        )
        return sorted(
            self._version(int(marker[1]), marker[2]) for marker in markers if marker
        )

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        started = map(self._started, range(self._last_number(), 0, -1))
        return next(
            (
                version
                for version in started
                if files.exists(self.spark, f"{version.path}/{_COMMIT_MARKER}")
            ),
            None,
        )

    def is_at(self, label: str) -> bool:
        """Return whether the latest committed version has the given label."""
        latest = self.latest()
        return latest is not None and latest.label == label

    @contextmanager
    def new_version(self, label: str) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an exception."""
        version = self._version(self._last_number() + 1, label)
        files.make_directory(
            self.spark, f"{self.path}/_started/{version.number}/{label}"
        )
        yield version
        files.touch(self.spark, f"{version.path}/{_COMMIT_MARKER}")

    def _last_number(self) -> int:
        last, step = self._last_seen, 1
        while self._started(last + step):
            last, step = last + step, 2 * step
        while step := step // 2:
            if self._started(last + step):
                last += step
        self._last_seen = last
        return last

    def _started(self, number: int) -> Version | None:
        labels = files.names(self.spark, f"{self.path}/_started/{number}")
        return self._version(number, labels[0]) if labels else None

    def _version(self, number: int, label: str) -> Version:
        return Version(number, label, f"{self.path}/v{number:08d}-{label}")
