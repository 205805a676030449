"""Live tables for individual workers and their log files."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame

from loadsweep.analysis import Analysis
from loadsweep.frames import derive, aggregate_by
from loadsweep.functions import clock
from loadsweep.operators import bursts, console, executions, worker_files, workers
from loadsweep.plans import specs
from loadsweep.session import materialize
from loadsweep.sources.pruning import RowFilter, around, build_key_filter
from loadsweep.streaming.live_table import IncrementalTable, DimensionTrackingTable


class ScrubCounters(IncrementalTable):
    """Running counts of each worker's lines, timeouts, errors and warnings, and its latest line."""

    source = "console_lines"
    scope = keys = console.WORKER_KEY

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return console.aggregate_line_blocks(batch_df)

    def compute(self, state_df: DataFrame) -> DataFrame:
        return console.compute_worker_counters(console.merge_line_blocks(state_df))


class ErrorBursts(IncrementalTable):
    """Each worker's error lines, sessionized into bursts with no gap longer than `gap_seconds`.

    Late-arriving lines are never dropped. They can extend a burst, move its start or merge two bursts, and superseded
    bursts are deleted in the same step. Each `gap_seconds` value gets its own table within the folder.
    """

    source = "log_lines"
    scope = ("log_stream",)
    keys = ("log_stream", "start_ts")

    def __init__(
        self, analysis: Analysis, folder: str, gap_seconds: int = bursts.GAP_SECONDS
    ) -> None:
        super().__init__(analysis, f"{folder}/gap-{gap_seconds}")
        self.gap_seconds = gap_seconds

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return bursts.aggregate_error_slices(batch_df, self.gap_seconds)

    def compute(self, state_df: DataFrame) -> DataFrame:
        return bursts.merge_slices(state_df, self.gap_seconds)


class LocalResults(IncrementalTable):
    """One row per local test from its files' latest states. A test with no parsed producers left is deleted."""

    source = "log_files"
    scope = keys = worker_files.TEST_KEY

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return worker_files.parse_worker_files(batch_df)

    def compute(self, state_df: DataFrame) -> DataFrame:
        return worker_files.aggregate_results_per_test(
            worker_files.get_latest_states(state_df)
        )


class ProducerStats(DimensionTrackingTable):
    """One row per producer of a cloud sweep.

    A late-arriving line, or a change to an execution's time range or spec, can insert, update or delete a row. Only
    log streams with new lines or a changed execution are recomputed.
    """

    source = "log_lines"
    owner = "execution_id"
    link = "log_group"
    listed_in = ("executions", "stacks")
    keys = workers.STREAM_KEY
    evidence_order = ("log_stream", "log_group")

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        required_cols = [
            "log_group",
            "log_stream",
            "ts",
            "line_no",
            "role",
            "topic",
            "timeout_ms",
            "summary",
        ]
        return workers.parse_lines(batch_df).select(*required_cols)

    def list_owners(self) -> DataFrame:
        details_df = executions.details(
            *(self.analysis.tables[name] for name in self.listed_in),
            self._running_until(),
        )
        time_ranges_df = details_df.select(
            "execution_id", "log_group", "start_ts", "end_ts"
        )
        return time_ranges_df.join(
            specs.get_valid_options(self.analysis.specs_with_clusters), "execution_id"
        )

    def inputs_version(self) -> str | None:
        files_version = super().inputs_version()
        return files_version and f"{files_version} {self._running_until()}"

    def assign(self, state_df: DataFrame, executions_df: DataFrame) -> DataFrame:
        return workers.worker_lines(state_df, executions_df)

    def compute(self, assigned_df: DataFrame, executions_df: DataFrame) -> DataFrame:
        return workers.producer_stats(
            workers.get_stream_boundaries(assigned_df),
            derive(executions_df, problem="NULL"),
        )

    def recompute(self) -> tuple[RowFilter, DataFrame]:
        """Recompute the affected log streams and return a filter for the rows to replace, plus the new rows.

        Only previously processed state has to be scanned for those streams, and only streams found there can have
        existing result rows.
        """
        stream_key = ["log_stream", "log_group"]
        new_state_df = self.new_evidence()
        updated_keys_df = materialize(new_state_df.select(stream_key).distinct())
        affected_streams_df = updated_keys_df.select("log_stream")
        if self.progress.listing < self.listing.steps:
            changed_filter = build_key_filter(self.relisted())
            executions_df = self.listing.read(changed_filter)
            lines_df = self.assign(
                around(executions_df, "start_ts", "end_ts")(
                    self.evidence_of(executions_df)
                ),
                executions_df,
            )
            stale_streams_df = lines_df.select("log_stream").union(
                self.results.read(changed_filter).select("log_stream")
            )
            affected_streams_df = materialize(
                affected_streams_df.union(stale_streams_df).distinct()
            )
        prior_state_df = materialize(
            build_key_filter(affected_streams_df)(self.settled_evidence())
        )
        executions_df = self.owners_of(
            updated_keys_df.union(prior_state_df.select(stream_key))
        )
        result_df = self.compute(
            self.assign(new_state_df.unionByName(prior_state_df), executions_df),
            executions_df,
        )
        return build_key_filter(prior_state_df.select("log_stream")), result_df

    def deliver_by_quarter(self, log_lines_df: DataFrame) -> DataFrame:
        """Process one batch per UTC quarter of ingestion time, in order, skipping batches already processed.

        A batch is labeled with its quarter and line count, so a quarter that has grown since the last run
        is reprocessed. Changed executions are always recomputed.
        """
        self.relist()
        with_quarter_df = derive(
            log_lines_df, quarter=f"trunc({clock.utc_date('ingested_at')}, 'quarter')"
        )
        quarter_stats_df = aggregate_by(
            with_quarter_df,
            ["quarter"],
            lines="count(*)",
            first="unix_micros(min(ingested_at))",
            last="unix_micros(max(ingested_at))",
        )
        for quarter, line_count, min_micros, max_micros in sorted(
            quarter_stats_df.collect()
        ):
            batch_df = log_lines_df.filter(
                f"ingested_at BETWEEN timestamp_micros({min_micros}) AND timestamp_micros({max_micros})"
            )
            self.collect(
                batch_df, f"{quarter.year}Q{quarter.month // 3 + 1}-{line_count}"
            )
            self.settle_as_listed()
        self.settle_as_listed()
        return self.read()

    def _running_until(self) -> datetime:
        """Return the end time for running sweeps: `as_of`, or else the next UTC midnight so it changes only daily."""
        today = datetime.now(timezone.utc).replace(
            hour=0, minute=0, second=0, microsecond=0
        )
        return self.analysis.as_of or today + timedelta(days=1)
