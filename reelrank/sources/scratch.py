"""Intermediate tables written to shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame

from reelrank.session import eager_shuffle_cleanup, get_shared_dir
from reelrank.sources import files

_current_scratch_manager: ContextVar[ScratchManager | None] = ContextVar(
    "scratch_owner", default=None
)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new scratch table and read them back.

    This truncates the lineage and avoids recomputation. It also gives Spark accurate size statistics, so a
    small result is broadcast in joins. The table is deleted when its `ScratchManager` is cleared or the
    application exits.
    """
    spark = rows.sparkSession
    path = f"{get_shared_dir(spark)}/reelrank-scratch/{uuid4().hex}"
    with eager_shuffle_cleanup(spark):
        rows.write.parquet(path)
    file_system, hadoop_path = files.resolve_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    if manager := _current_scratch_manager.get():
        manager._tables.append((file_system, hadoop_path))
    return spark.read.schema(rows.schema).parquet(path)


class ScratchManager:
    """Tracks the scratch tables created within its `collecting` context for later cleanup."""

    def __init__(self):
        self._tables = []

    @contextmanager
    def collecting(self) -> Iterator[None]:
        """Register tables created in this context with this manager instead of any enclosing one."""
        token = _current_scratch_manager.set(self)
        try:
            yield
        finally:
            _current_scratch_manager.reset(token)

    def clear(self) -> None:
        """Delete the tracked tables. Any DataFrame derived from them must already have been written."""
        while self._tables:
            file_system, hadoop_path = self._tables.pop()
            file_system.cancelDeleteOnExit(hadoop_path)
            file_system.delete(hadoop_path, True)


class IterationCheckpoint:
    """Checkpoints the state of an iterative job to a scratch table, retaining only the latest version."""

    def __init__(self):
        self._scratch = ScratchManager()

    def write(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, which may depend on the previous checkpoint, then delete that checkpoint."""
        with (manager := ScratchManager()).collecting():
            rows = materialize(rows)
        self.clear()
        self._scratch = manager
        return rows

    def clear(self) -> None:
        self._scratch.clear()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in this context on exit."""
    manager = ScratchManager()
    try:
        with manager.collecting():
            yield
    finally:
        manager.clear()
