"""Shared base for streaming queries that use Spark's state store. Sources must be ordered by arrival time."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadsweep.session import materialize, settings_applied
from loadsweep.streaming.live_table import Watcher

_STATE_STORE_SETTINGS = {
    # Keep state on disk in RocksDB and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The slowest source sets the global watermark. Results behind it are emitted without waiting for new data.
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}


def with_heartbeat_watermark(
    events_df: DataFrame, heartbeat_df: DataFrame, delay: str
) -> DataFrame:
    """Return the stream `events_df` with a watermark that trails the only column of `heartbeat_df` by `delay`.

    A watermark on the events' own timestamps would stall while no relevant events arrive, and one far-future event
    would make all others late. The heartbeat stream adds no rows; the column with the same name in `events_df`
    becomes the event-time column.
    """
    (event_time_col,) = heartbeat_df.columns
    # The predicate is always false, but Spark cannot optimize it away, so heartbeats still advance the watermark.
    watermark_df = heartbeat_df.withWatermark(event_time_col, delay).filter(
        f"unix_micros({event_time_col}) > {2**63 - 1}"
    )
    return watermark_df.unionByName(events_df, allowMissingColumns=True)


class StatefulStream(Watcher):
    """A streaming query whose state is part of its checkpoint, so its folder must be kept or restored as a whole."""

    @abstractmethod
    def stream(self, files_per_batch: int | None) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, label: str) -> None:
        """Write the output of one micro-batch. Must be idempotent."""

    def start(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Trigger a micro-batch every `interval`. If it is omitted, process all available files and stop."""

        def process_batch(batch_df: DataFrame, label: str) -> None:
            # Evaluating a batch updates the state store, so do it exactly once, even if the batch is already written.
            self.store(materialize(batch_df), label)

        with settings_applied(self.spark, _STATE_STORE_SETTINGS):
            return self._run(self.stream(files_per_batch), process_batch, interval)
