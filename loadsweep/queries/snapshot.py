"""The fixed as-of timestamp used by the predefined queries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from loadsweep.analysis import Analysis

# Queries take no as-of argument, so running sweeps are cut off here for reproducible results. Jobs use the current time.
SNAPSHOT_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)


def load_snapshot(spark: SparkSession, data_dir: str) -> Analysis:
    """Return the analysis of a data directory as of `SNAPSHOT_TIME`."""
    return Analysis.of(spark, data_dir, SNAPSHOT_TIME)
