"""Per-cluster ingestion clocks, and the backlog of rows waiting for them to advance.

A cluster's clock is the latest ingestion time of its own samples, so a cluster whose timestamps run ahead cannot
advance the watermarks of the others. The feed's clock is the second-highest cluster clock, or the only one. A cluster
that has never reported, or that has been idle for an hour relative to the feed's clock, falls back to that clock.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from loadsweep.frames import derive, skew_join, aggregate_by
from loadsweep.functions import clock
from loadsweep.session import materialize
from loadsweep.sources.stored import SnapshotStore

IDLE_TIMEOUT_SECONDS = clock.HOUR


class ClusterClocks(NamedTuple):
    """The latest `ingested_at` per active `cluster_name`, and the feed's clock as a SQL literal."""

    active: DataFrame
    feed: str

    @classmethod
    def of(cls, arrivals: DataFrame) -> ClusterClocks:
        """Compute the clocks from the ingestion times in `arrivals`."""
        latest = aggregate_by(
            arrivals.filter("ingested_at IS NOT NULL"),
            ["cluster_name"],
            ingested_at="max(ingested_at)",
        )
        latest = materialize(latest)
        top_two = (
            latest.selectExpr("unix_micros(ingested_at) AS micros")
            .orderBy("micros", ascending=False)
            .take(2)
        )
        feed_clock = (
            f"timestamp_micros({top_two[-1].micros if top_two else 'bigint(NULL)'})"
        )
        return cls(
            latest.filter(
                f"ingested_at >= {clock.add_seconds(feed_clock, -IDLE_TIMEOUT_SECONDS)}"
            ),
            feed_clock,
        )

    def with_horizon(self, df: DataFrame) -> DataFrame:
        """Add `horizon`, the cluster's watermark: all on-time samples up to it have arrived. Null before any arrival."""
        watermark_expr = clock.add_seconds(
            f"coalesce(ingested_at, {self.feed})", -clock.LATE_THRESHOLD_SECONDS
        )
        return derive(
            skew_join(df, self.active, ["cluster_name"], "left"), horizon=watermark_expr
        ).drop("ingested_at")


class Backlog:
    """Snapshots of the active clusters' clocks and their pending rows, neither of which grows with history.

    A snapshot is saved before the corresponding results, under their label, and takes effect only once they commit.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.snapshots = SnapshotStore(spark, path, ["cluster_name"])

    def resume(
        self, labels: Sequence[str], arrivals: DataFrame, template: DataFrame
    ) -> tuple[ClusterClocks, DataFrame]:
        """Return the last label's clocks advanced by `arrivals`, and its pending rows with the columns of `template`."""
        arrivals = arrivals.select("cluster_name", "ingested_at")
        if not labels:
            return ClusterClocks.of(arrivals), template.limit(0)
        snapshot = self.snapshots.read_step(labels[-1])
        clocks = ClusterClocks.of(arrivals.union(snapshot.select(arrivals.columns)))
        return clocks, snapshot.filter("ingested_at IS NULL").select(template.columns)

    def save(self, label: str, clocks: ClusterClocks, pending_rows: DataFrame) -> None:
        """Save a snapshot of the clocks and the pending rows, which must have a `cluster_name` column."""
        self.snapshots.append(
            label, clocks.active.unionByName(pending_rows, allowMissingColumns=True)
        )
