"""Incremental processing of worker log folders as files are created, modified and deleted."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from loadsweep.analysis import Analysis
from loadsweep.frames import derive, skew_join, aggregate_by
from loadsweep.operators import worker_files
from loadsweep.session import materialize
from loadsweep.sources import file_tree, folders
from loadsweep.sources.filesystem import list_names
from loadsweep.sources.folder_changes import ShardingConfig
from loadsweep.streaming.live_table import IncrementalTable

logger = logging.getLogger(__name__)

_FILE_STATE_SCHEMA = "run_id string, file_name string, modified_at timestamp, content string, path string, kind string"
_FILE_EXISTS = f"kind <=> '{file_tree.FILE}'"


class ResultsFolder(IncrementalTable):
    """Maintains one row per test under `results_dir`, with its results and counts of current and rewritten files.

    The folders are read as a stream of file states (see `sources.folder_changes`), and only changed files are read.
    Results are null for a test without a parsed producer, and otherwise match those of a batch run over the same
    folders.
    """

    source = "log_files"
    scope = keys = worker_files.TEST_KEY

    def __init__(
        self,
        analysis: Analysis,
        folder: str,
        results_dir: str,
        sharding: ShardingConfig = ShardingConfig(),
    ) -> None:
        super().__init__(analysis, folder)
        self.results_dir = results_dir
        self.sharding = sharding

    def feed(self) -> DataFrame:
        """Return the stream of file changes that this table consumes."""
        journal_path = f"{self.folder}/checkpoint/journal"
        return folders.stream_log_files(
            self.spark, self.results_dir, journal_path, self.sharding
        )

    def catch_up(
        self, files_per_batch: int | None = None, end_of_feed: bool = False
    ) -> DataFrame:
        """Process all changes since the last poll as one batch, and return the result."""
        # Each run processes a single batch, so an uncommitted batch left by an interruption needs an extra run.
        for _ in range(2 if self._batches("offsets") > self._batches("commits") else 1):
            self._run(self.feed(), self.collect).awaitTermination()
        self.settle()
        return self.read()

    def keep_up(
        self, interval_seconds: float, files_per_batch: int | None = None
    ) -> None:
        self.follow(self.feed(), f"{interval_seconds} seconds").awaitTermination()

    def collect(self, batch: DataFrame, label: str) -> None:
        file_states = materialize(batch)
        file_tree.warn_skipped_folders(file_states, self.results_dir)
        worker_logs = file_states.filter(worker_files.IS_WORKER_FILE)
        changed_count, unreadable_count = worker_logs.selectExpr(
            "count(*)", f"count_if({_FILE_EXISTS} AND content IS NULL)"
        ).first()
        if changed_count:
            super().collect(worker_logs, label)
        if unreadable_count:
            logger.warning("%d files are empty or unreadable", unreadable_count)

    def unreadable_files(self) -> DataFrame:
        """The files that were empty or unreadable when they last changed."""
        return (
            self._current(self.all_evidence())
            .filter("is_unreadable")
            .select(*worker_files.FILE_KEY)
        )

    def no_rows(self) -> DataFrame:
        return self.spark.createDataFrame([], _FILE_STATE_SCHEMA).limit(0)

    def reduce(self, batch: DataFrame) -> DataFrame:
        with_metadata = derive(
            batch,
            text_hash="xxhash64(content)",
            is_there=_FILE_EXISTS,
            is_unreadable="content IS NULL",
        )
        return worker_files.parse_worker_files(
            with_metadata, carried=["text_hash", "is_there", "is_unreadable"]
        )

    def compute(self, staged_rows: DataFrame) -> DataFrame:
        per_file = aggregate_by(
            staged_rows,
            [*self.keys, "file_name", "is_producer"],
            is_there="max_by(is_there, modified_at)",
            is_rewritten="min(text_hash) != max(text_hash)",
        )
        counts = aggregate_by(
            per_file.filter("is_there"),
            self.keys,
            producer_files="count_if(is_producer)",
            consumer_files="count_if(NOT is_producer)",
            rewritten_files="count_if(is_producer AND is_rewritten)",
        )
        return skew_join(
            counts,
            worker_files.aggregate_results_per_test(self._current(staged_rows)),
            self.keys,
            "left",
        )

    @staticmethod
    def _current(staged_rows: DataFrame) -> DataFrame:
        return worker_files.get_latest_states(staged_rows).filter("is_there")

    def _batches(self, log_name: str) -> int:
        """Return the batch count of a checkpoint log: its highest batch ID plus one, or 0 if it is empty."""
        entries = list_names(
            self.spark, f"{self.folder}/checkpoint/{log_name}", "[0-9]*"
        )
        return max((int(entry) + 1 for entry in entries), default=0)
