"""Streaming aggregations of broker throughput over tumbling windows."""

from __future__ import annotations

import logging
from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadsweep.analysis import Analysis
from loadsweep.frames import derive, aggregate_by
from loadsweep.functions import clock
from loadsweep.functions.numbers import bytes_to_mb
from loadsweep.operators.brokers import (
    BYTES_IN,
    BYTES_OUT,
    SKEW_LIMIT_MB,
    filter_valid_samples,
)
from loadsweep.session import materialize
from loadsweep.sources.pruning import everything, build_key_filter
from loadsweep.sources.stored import OutboxTable
from loadsweep.streaming.cluster_clocks import Backlog
from loadsweep.streaming.live_table import IncrementalTable, Progress

logger = logging.getLogger(__name__)


class BrokerWindows(IncrementalTable):
    """Aggregates each broker's samples per window, and publishes a window once it has closed.

    Lateness depends on a sample's ingestion time, not its processing time. Once a cluster's clock
    (see `cluster_clocks`) is five minutes past a window's end, all on-time samples for that window have
    therefore arrived, and the window is written exactly once. If an old file is backfilled later,
    corrections are written for the affected windows.
    """

    result_store = OutboxTable
    source = "broker_metrics"
    scope = ("window_no", "cluster_name")

    metrics: Sequence[str]
    window_seconds: int
    broker_statistic: str

    def __init__(self, analysis: Analysis, folder: str) -> None:
        super().__init__(analysis, folder)
        self.backlog = Backlog(self.spark, f"{folder}/backlog")

    @abstractmethod
    def combine_brokers(self, broker_stats: DataFrame) -> DataFrame:
        """Compute the result rows from one `value` per window, cluster, metric and broker."""

    def reduce(self, batch: DataFrame) -> DataFrame:
        samples = derive(
            filter_valid_samples(batch, self.metrics),
            window_no=clock.period_index("ts", self.window_seconds),
            late_ts=f"IF({clock.is_late('ts', 'ingested_at')}, ts, NULL)",
        )
        return aggregate_by(
            samples,
            [*self.scope, "metric", "broker_id", "late_ts"],
            value=f"{self.broker_statistic}(value)",
            ingested_at="max(ingested_at)",
        )

    def compute(self, partial_aggs: DataFrame) -> DataFrame:
        on_time = partial_aggs.filter("late_ts IS NULL")
        broker_stats = aggregate_by(
            on_time,
            [*self.scope, "metric", "broker_id"],
            value=f"{self.broker_statistic}(value)",
        )
        return self.combine_brokers(
            derive(
                broker_stats,
                window_start=f"timestamp_seconds(window_no * {self.window_seconds})",
            )
        )

    def settle(self, end_of_feed: bool = False) -> None:
        """Publish windows closed by their cluster's watermark, and correct earlier ones that received new samples."""
        committed = self.progress
        target = Progress(self.evidence.steps, end_of_feed=end_of_feed)
        if target <= committed:
            return
        new_aggs = self.new_evidence()
        if late_count := new_aggs.filter("late_ts IS NOT NULL").count():
            logger.warning("left out %d late samples", late_count)
        updated_windows = new_aggs.filter("late_ts IS NULL").select(*self.scope)
        clocks, pending_windows = self.backlog.resume(
            self.results.labels, new_aggs, updated_windows
        )
        window_end = f"timestamp_seconds((window_no + 1) * {self.window_seconds})"
        windows = clocks.with_horizon(pending_windows.union(updated_windows).distinct())
        flagged = derive(windows, is_due=f"{end_of_feed} OR {window_end} <= horizon")
        self.backlog.save(
            target.label, clocks, flagged.filter("NOT is_due").select(*self.scope)
        )
        is_full_load = end_of_feed and not self.results.exists
        row_filter = (
            everything
            if is_full_load
            else build_key_filter(
                materialize(flagged.filter("is_due").select(*self.scope))
            )
        )
        self.results.refresh(
            target.label, row_filter, self.compute(row_filter(self.all_evidence()))
        )

    def late_samples(self) -> DataFrame:
        """Count the distinct samples per cluster that were excluded for arriving late."""
        late = self.all_evidence().filter("late_ts IS NOT NULL")
        return aggregate_by(
            late,
            ["cluster_name"],
            late_samples="count(DISTINCT metric, broker_id, late_ts)",
        )

    def read(self) -> DataFrame:
        return super().read().drop("window_no")


class ClusterThroughput(BrokerWindows):
    """Inbound MB/s per cluster and five-minute window, computed as the sum of the per-broker peaks."""

    keys = BrokerWindows.scope
    metrics = (BYTES_IN,)
    window_seconds = 5 * clock.MINUTE
    broker_statistic = "max"

    def combine_brokers(self, broker_stats: DataFrame) -> DataFrame:
        return aggregate_by(
            broker_stats,
            [*self.keys, "window_start"],
            brokers="count(*)",
            mb_in=bytes_to_mb("sum(value)"),
        )


class BrokerSkewAlerts(BrokerWindows):
    """Alerts for minutes in which inbound or outbound throughput skew across brokers exceeds the dashboard's limit."""

    keys = (*BrokerWindows.scope, "direction")
    metrics = (BYTES_IN, BYTES_OUT)
    window_seconds = clock.MINUTE
    broker_statistic = "min"

    def combine_brokers(self, broker_stats: DataFrame) -> DataFrame:
        return aggregate_by(
            derive(
                broker_stats,
                direction=f"IF(metric = '{BYTES_IN}', 'in', 'out')",
                minute_ts="window_start",
            ),
            [*self.keys, "minute_ts"],
            brokers="count(*)",
            mb_stddev=bytes_to_mb("stddev_pop(value)"),
            slowest_broker="min_by(broker_id, struct(value, broker_id))",
        ).filter(f"mb_stddev > {SKEW_LIMIT_MB}")
