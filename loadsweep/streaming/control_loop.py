"""Live tables for the control loop: completed tests, triggered stop conditions, and credit depletions.

Staged rows are keyed by log stream or cluster, so a job may be listed either before or after its data arrives.
Each batch reads stored rows only for the jobs that it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsweep.analysis import Analysis
from loadsweep.frames import aggregate_by
from loadsweep.operators import completion, depletion, job_results
from loadsweep.operators.brokers import BYTES_IN, filter_valid_samples
from loadsweep.plans import specs
from loadsweep.session import materialize
from loadsweep.sources.pruning import around, everything, build_key_filter
from loadsweep.sources.stored import OutboxTable
from loadsweep.streaming.cluster_clocks import Backlog
from loadsweep.streaming.live_table import DimensionTrackingTable, Progress

_JOB_COLUMNS = (
    "job_id",
    "execution_id",
    "series_id",
    "requested_mb_per_sec",
    "num_producers",
)


class _FinalRecordTable(DimensionTrackingTable):
    """Base class for tables computed from the final summary records of each test's producers."""

    source = "log_lines"
    owner = "job_id"
    link = "log_stream"
    listed_in = ("test_jobs", "job_attempts")
    keys = (owner,)
    evidence_order = (link,)
    result_store = OutboxTable

    def reduce(self, batch: DataFrame) -> DataFrame:
        return completion.extract_arrivals(batch)

    def list_owners(self) -> DataFrame:
        jobs = self.analysis.tables["test_jobs"]
        attempts = self.analysis.tables["job_attempts"]
        return job_results.get_producer_streams(jobs, attempts).join(
            jobs.select(*_JOB_COLUMNS), "job_id"
        )

    def assign(self, staged_rows: DataFrame, owners: DataFrame) -> DataFrame:
        return staged_rows.join(
            owners.select("job_id", "log_stream", "num_producers"), "log_stream"
        )


class CompletedTests(_FinalRecordTable):
    """Publishes a test's result once all its producers have reported; `read` also includes tests still missing.

    `streaming.overdue` raises an alarm for those as soon as their deadline has passed.
    """

    def compute(self, assigned_rows: DataFrame, owners: DataFrame) -> DataFrame:
        return completion.find_completed_tests(assigned_rows)

    def read(self) -> DataFrame:
        tables = self.analysis.tables
        records = self.assign(self.all_evidence(), self.list_owners())
        return completion.classify_timeliness(
            tables["test_jobs"], tables["job_attempts"], records, super().read()
        )


class SaturationAlerts(_FinalRecordTable):
    """Publishes an alert for each completed test that meets its sweep's stop condition."""

    listed_in = (*_FinalRecordTable.listed_in, "executions")

    def list_owners(self) -> DataFrame:
        spec_hashes = self.analysis.tables["executions"].selectExpr(
            "execution_id", "xxhash64(input) AS spec_hash"
        )
        return super().list_owners().join(spec_hashes, "execution_id")

    def compute(self, assigned_rows: DataFrame, owners: DataFrame) -> DataFrame:
        sweeps = build_key_filter(owners.select("execution_id"))(
            self.analysis.tables["executions"]
        )
        jobs = owners.select(*_JOB_COLUMNS).distinct()
        conditions = specs.parse_stop_conditions(sweeps)
        return completion.build_saturation_alerts(
            completion.find_completed_tests(assigned_rows), jobs, conditions
        )


class DepletionWatch(DimensionTrackingTable):
    """Incrementally maintains the state transitions of every credit depletion job.

    A transition is written once its cluster's clock (see `cluster_clocks`) is past its poll time by the
    five-minute lateness threshold. This also finalizes jobs whose cluster is idle.
    Late samples are still processed and correct previously written results.
    """

    source = "broker_metrics"
    owner = "job_id"
    link = "cluster_name"
    listed_in = ("test_jobs", "job_attempts", "executions", "stacks")
    keys = (owner, "event")
    evidence_order = (link, "ts")

    def __init__(self, analysis: Analysis, folder: str) -> None:
        super().__init__(analysis, folder)
        self.backlog = Backlog(self.spark, f"{folder}/backlog")

    def reduce(self, batch: DataFrame) -> DataFrame:
        # One extra row per cluster, with null sample columns, records its latest ingestion time.
        arrivals = aggregate_by(batch, ["cluster_name"], ingested_at="max(ingested_at)")
        samples = filter_valid_samples(batch, [BYTES_IN]).select(
            "cluster_name", "broker_id", "metric", "ts", "value"
        )
        return samples.unionByName(arrivals, allowMissingColumns=True)

    def list_owners(self) -> DataFrame:
        return depletion.with_thresholds(
            self.analysis.depletion_jobs, self.analysis.depletion_settings
        )

    def evidence_of(self, owners: DataFrame) -> DataFrame:
        return around(owners, "created_at", depletion.LAST_POLL_TS)(
            super().evidence_of(owners)
        )

    def assign(self, staged_rows: DataFrame, owners: DataFrame) -> DataFrame:
        return depletion.aggregate_readings(owners, staged_rows)

    def compute(self, assigned_rows: DataFrame, owners: DataFrame) -> DataFrame:
        return depletion.build_transitions(owners, assigned_rows)

    def settle(self, end_of_feed: bool = False) -> None:
        """Recompute the jobs that have changed or are still running, and write the transitions that are due."""
        self.relist()
        new_progress = Progress(self.evidence.steps, self.listing.steps, end_of_feed)
        if new_progress <= self.progress:
            return
        pending_template = self.listing.read().select(
            "job_id", "cluster_name", "created_at"
        )
        clocks, pending_jobs = self.backlog.resume(
            self.results.labels, self.new_evidence(), pending_template
        )
        row_filter = everything
        if self.results.exists:
            running = clocks.with_horizon(pending_jobs).filter(
                f"{end_of_feed} OR created_at <= horizon"
            )
            stale_ids = materialize(running.select("job_id").union(self.unsettled()))
            row_filter = build_key_filter(stale_ids)
            pending_jobs = pending_jobs.join(stale_ids, "job_id", "left_anti")
        jobs = materialize(clocks.with_horizon(self.listing.read(row_filter)))
        transitions = self.compute(self.assign(self.evidence_of(jobs), jobs), jobs)
        with_watermark = transitions.join(jobs.select("job_id", "horizon"), "job_id")
        due_transitions = materialize(
            with_watermark.filter(f"{end_of_feed} OR event_ts <= horizon").drop(
                "horizon"
            )
        )
        still_running = jobs.join(
            due_transitions.filter("event != 'exceeded'"), "job_id", "left_anti"
        )
        self.backlog.save(
            new_progress.label,
            clocks,
            pending_jobs.union(still_running.select(pending_jobs.columns)),
        )
        self.results.refresh(new_progress.label, row_filter, due_transitions)
