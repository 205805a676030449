"""Streaming latency versus load: sliding windows over two feeds, using Spark's built-in stateful aggregation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadsweep.analysis import Analysis
from loadsweep.frames import aggregate_by
from loadsweep.functions import clock
from loadsweep.operators import load_latency
from loadsweep.sources.filesystem import list_names
from loadsweep.sources.output import OutputWriter
from loadsweep.sources.stored import AppendTable
from loadsweep.streaming.stateful import StatefulStream, with_heartbeat_watermark

logger = logging.getLogger(__name__)

# Deduplication key columns for each feed.
_FEED_KEYS = {
    "broker_metrics": "cluster_name, broker_id, metric",
    "log_lines": "log_stream, line_no",
}


class LoadAndLatency(StatefulStream):
    """Appends each cluster's five-minute windows, sliding by one minute, to `closed` as soon as they are final.

    Both feeds must be in ingestion order. A row with an ingestion delay of more than five minutes is late, and goes to
    `late` instead. A row that is on time but reaches the stream after its window has closed, because its feed was out
    of order, is dropped by Spark and counted in `dropped_rows`.

    A window closes when both feeds' ingestion times are five minutes past its end, so the state holds about ten minutes
    per cluster. Spark checkpoints only the global watermark, so after a restart windows resume closing only once each
    feed has delivered a row.
    """

    def __init__(self, analysis: Analysis, folder: str) -> None:
        super().__init__(analysis, folder)
        self.closed = AppendTable(
            self.spark, f"{folder}/closed", ["window_start", "cluster_name"]
        )
        self.late = AppendTable(self.spark, f"{folder}/late", ["ts"])
        self.dropped = AppendTable(self.spark, f"{folder}/dropped", ["batch_no"])

    @property
    def dropped_rows(self) -> int:
        """The number of log lines and partial window aggregates dropped by the watermark, across all runs."""
        return (
            self.dropped.read().selectExpr("sum(dropped_rows)").first()[0]
            if self.dropped.exists
            else 0
        )

    def read(self) -> DataFrame:
        """Return the closed windows."""
        if self.closed.exists:
            return self.closed.read()
        tables = self.analysis.tables
        return load_latency.load_and_latency(
            *map(tables.empty, _FEED_KEYS), tables.empty("stacks")
        ).limit(0)

    def catch_up(
        self, files_per_batch: int | None = None, end_of_feed: bool = False
    ) -> DataFrame:
        """Process all available files and return the closed windows.

        With `end_of_feed`, open windows are also returned and written to `open`. They stay open so the feed can resume.
        """
        self.analysis = self.analysis.reopened()
        self._attend(self.start(files_per_batch=files_per_batch))
        if not end_of_feed:
            return self.read()
        return self.read().unionByName(
            OutputWriter(self.folder).table("open", self.open_windows())
        )

    def keep_up(
        self, interval_seconds: float, files_per_batch: int | None = None
    ) -> None:
        self._attend(self.start(f"{interval_seconds} seconds", files_per_batch))

    def stream(self, files_per_batch: int | None) -> DataFrame:
        def add_watermark(df: DataFrame, feed: DataFrame) -> DataFrame:
            # The extra second keeps a row delayed by exactly five minutes ahead of the watermark.
            return with_heartbeat_watermark(
                df,
                feed.selectExpr("ingested_at AS ts"),
                f"{clock.LATE_THRESHOLD_SECONDS + 1} seconds",
            )

        samples, lines = feeds = [
            self.analysis.tables.feed(name, files_per_batch) for name in _FEED_KEYS
        ]
        rows = load_latency.compute_window_partials(
            add_watermark(load_latency.get_on_time_ingress(samples), samples),
            add_watermark(load_latency.get_on_time_reports(lines), lines),
        )
        for feed, (name, key) in zip(feeds, _FEED_KEYS.items()):
            late_exprs = [f"'{name}' AS feed", f"to_json(struct({key})) AS row", "ts"]
            rows = rows.unionByName(
                feed.filter(load_latency.IS_LATE).selectExpr(*late_exprs),
                allowMissingColumns=True,
            )
        return rows

    def store(self, batch: DataFrame, label: str) -> None:
        counts = dict(batch.groupBy("feed").count().collect())
        if counts.pop(None, 0):
            stacks = self.analysis.tables.reopened()["stacks"]
            self.closed.append(
                label,
                load_latency.merge_partials_by_cluster(
                    batch.filter("feed IS NULL"), stacks
                ),
            )
        if counts:
            self.late.append(
                label, batch.filter("feed IS NOT NULL").select("feed", "row", "ts")
            )
        for feed, count in sorted(counts.items()):
            logger.warning("left out %d late rows of %s", count, feed)

    def late_rows(self) -> DataFrame:
        """Count the distinct late rows per `feed`."""
        counts = self.spark.range(1).selectExpr(
            f"explode(array{tuple(_FEED_KEYS)}) AS feed", "0L AS late_rows"
        )
        if self.late.exists:
            counts = counts.union(
                aggregate_by(
                    self.late.read().distinct(), ["feed"], late_rows="count(*)"
                )
            )
        return aggregate_by(counts, ["feed"], late_rows="sum(late_rows)")

    def open_windows(self) -> DataFrame:
        """Read the current aggregates of the open windows from the state store without modifying it."""
        checkpoint = f"{self.folder}/checkpoint"
        if not list_names(self.spark, f"{checkpoint}/commits", "[0-9]*"):
            return self.read().limit(0)
        operators = self.spark.read.format("state-metadata").load(checkpoint)
        agg_operator_id = (
            operators.filter("operatorName = 'stateStoreSave'").first().operatorId
        )
        state = (
            self.spark.read.format("statestore")
            .option("operatorId", agg_operator_id)
            .load(checkpoint)
        )
        # The state holds the aggregation buffers in order; an overflow-checked sum adds an `isEmpty` flag, unused here.
        agg_names = iter(load_latency.PARTIAL_AGGREGATES)
        fields = [
            f"{'unused' if field.name == 'isEmpty' else next(agg_names)}: {field.dataType.simpleString()}"
            for field in state.schema["value"].dataType
        ]
        partials = state.select(
            "key", state["value"].cast(f"struct<{', '.join(fields)}>").alias("value")
        )
        return load_latency.merge_partials_by_cluster(
            partials.select("key.*", "value.*"), self.analysis.tables["stacks"]
        )

    def _attend(self, query: StreamingQuery) -> None:
        """Await termination, saving dropped-row counts periodically because Spark retains only recent progress."""
        terminated = False
        while not terminated:
            try:
                terminated = query.awaitTermination(5)
            finally:
                self._store_drops(query)

    def _store_drops(self, query: StreamingQuery) -> None:
        for progress in query.recentProgress:
            label = f"batch{progress.batchId}-{progress.id}"
            dropped_count = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            if dropped_count and label not in self.dropped.labels:
                count_exprs = [
                    f"{progress.batchId}L AS batch_no",
                    f"{dropped_count}L AS dropped_rows",
                ]
                self.dropped.append(
                    label, self.spark.range(1, numPartitions=1).selectExpr(*count_exprs)
                )
                logger.warning(
                    "a feed is out of order: dropped %d lines and parts of closed windows",
                    dropped_count,
                )
