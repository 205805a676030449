"""Ingestion of the log feed into a deduplicated log archive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadsweep.analysis import Analysis
from loadsweep.frames import broadcast_if_small
from loadsweep.functions import clock
from loadsweep.operators import log_store
from loadsweep.session import limit_split_size
from loadsweep.sources.log_archive import LogArchive
from loadsweep.sources.pruning import build_time_range_predicate
from loadsweep.sources.stored import FOLDERS_PER_MERGE
from loadsweep.streaming.live_table import LiveTable

_BUCKET_SECONDS = 5 * clock.MINUTE


class LogIngest(LiveTable):
    """Appends new lines to the archive at `FOLDER/lines`, however late they arrive, and reports daily statistics.

    A batch replayed after a restart adds only the lines that its first attempt did not write. Each day is sorted by
    timestamp. Duplicates share a timestamp, so a batch is deduplicated only against stored lines in the same time
    buckets, and Parquet statistics skip the rest. Each day's small files are compacted as they accumulate.
    """

    source = "log_lines"

    def __init__(
        self,
        analysis: Analysis,
        folder: str,
        folders_per_merge: int = FOLDERS_PER_MERGE,
    ) -> None:
        super().__init__(analysis, folder)
        self.archive = LogArchive(self.spark, f"{folder}/lines", order=["ts"])
        self._folders_per_merge = folders_per_merge

    def lines_around(self, batch: DataFrame) -> DataFrame:
        """Read the stored lines in the batch's time buckets, which are the only possible duplicates."""
        buckets = batch.selectExpr(
            clock.period_index("ts", _BUCKET_SECONDS), f"string({clock.utc_date('ts')})"
        ).distinct()
        day_by_bucket = dict(buckets.collect())
        lines = self.archive.read(self.archive.folders_of(set(day_by_bucket.values())))
        return lines.filter(
            build_time_range_predicate(
                ((bucket, bucket) for bucket in day_by_bucket), _BUCKET_SECONDS
            )
        )

    def collect(self, batch: DataFrame, label: str) -> None:
        join_keys = list(log_store.LINE_KEY)
        new_lines = batch
        self.archive.reopen()
        if self.archive.folders:
            # Semi-join against the batch, which is usually small, to avoid shuffling the stored lines.
            existing_lines = self.lines_around(batch).join(
                batch.select(join_keys), join_keys, "left_semi"
            )
            new_lines = batch.join(
                broadcast_if_small(existing_lines.select(join_keys)),
                join_keys,
                "left_anti",
            )
        self.archive.write(new_lines, distinct=log_store.distinct_lines)
        self.archive.merge_peers(self._folders_per_merge)

    def read(self) -> DataFrame:
        return log_store.compute_daily_ingestion_stats(self.archive.read())

    def _run(
        self,
        feed: DataFrame,
        process_batch: Callable[[DataFrame, str], None],
        interval: str | None = None,
    ) -> StreamingQuery:
        """Limit the split size at query start, since those settings partition each batch before the handler gets it."""
        with limit_split_size(self.spark):
            return super()._run(feed, process_batch, interval)
