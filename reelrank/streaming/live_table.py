"""Base class for stream consumers, providing checkpointing and exactly-once micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelrank.sources.output import JobOutput
from reelrank.sources.scratch import scratch_scope

# Late data is never dropped, so there are no watermarks and state grows with the number of keys.
# RocksDB keeps that state on disk. These defaults apply only where the session has no value set.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LiveTable(ABC):
    """A table in an output directory, maintained from a stream.

    On restart Spark may replay the last micro-batch with the same label, so `_apply` must be idempotent.
    """

    name: str

    def __init__(self, output: JobOutput):
        self._out = output

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. '1 minute') or, by default, with ``availableNow``."""
        spark = self._out.spark

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self._apply(batch_df, f"batch{batch_id}")

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self._accumulate(stream_df)
            .writeStream.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        unset_keys = [
            key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_STORE_CONF[key])
            return writer.start(
                checkpointLocation=f"{self._out.path}/checkpoints/{self.name}"
            )
        finally:
            for key in unset_keys:
                spark.conf.unset(key)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the updated table."""
        self.start(stream_df).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last committed micro-batch."""

    def _accumulate(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which may be stateful, that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def _apply(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch of `_accumulate`'s output."""
