"""Define the dependency graph from input tables to intermediate tables. All operator wiring lives here."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loadsweep.operators import (
    broker_state,
    brokers,
    completion,
    configurations,
    control_loop,
    credits,
    depletion,
    exact_latency,
    execution_logs,
    executions,
    facts,
    flavors,
    job_results,
    result_files,
    worker_files,
    workers,
)
from loadsweep.plans import local, specs, sweep
from loadsweep.session import materialize
from loadsweep.sources.tables import Tables

HISTORY_ORIGINS = ("files", "jobs", "archive")


class Analysis:
    """Intermediate tables for one set of inputs, each built lazily on first access.

    Only the inputs that a table depends on need to exist::

        analysis = Analysis.of(spark, "/data/load-tests")
        analysis.keep("producers")
        analysis.producer_configs.where("num_groups = 2").show()

    Sweeps that are still running use `as_of` as their end time, which defaults to the current time.
    """

    def __init__(self, tables: Tables, as_of: datetime | None = None) -> None:
        self.tables = tables
        self.as_of = as_of

    @classmethod
    def of(
        cls, spark: SparkSession, data_dir: str, as_of: datetime | None = None
    ) -> Analysis:
        """Create an analysis from the Parquet tables in `data_dir`."""
        return cls(Tables(spark, data_dir), as_of)

    def reopened(self) -> Analysis:
        """Return a new analysis that reloads the same inputs to pick up changes."""
        return Analysis(self.tables.reopened(), self.as_of)

    def narrowed(self, condition: str) -> Analysis:
        """Return an analysis filtered to the executions whose `details` match a SQL condition, and their jobs."""
        execution_ids = self.details.filter(condition).select("execution_id")
        names = [
            name
            for name in ("executions", "execution_updates", "test_jobs")
            if name in self.tables
        ]
        filtered_tables = {
            name: self.tables[name].join(execution_ids, "execution_id", "left_semi")
            for name in names
        }
        return Analysis(self.tables.reopened(**filtered_tables), self.as_of)

    def keep(self, *names: str) -> None:
        """Materialize the named tables so that downstream tables built afterwards do not recompute them."""
        for name in names:
            setattr(self, name, materialize(getattr(self, name)))

    @cached_property
    def details(self) -> DataFrame:
        """Each execution's stack, log group, time range and cluster properties."""
        as_of = self.as_of or datetime.now(timezone.utc)
        return executions.details(
            self.tables["executions"], self.tables["stacks"], as_of
        )

    @cached_property
    def clusters(self) -> DataFrame:
        """Each execution's stack and cluster properties."""
        return executions.with_cluster(self.tables["executions"]).select(
            "execution_id", *executions.CLUSTER_COLUMNS
        )

    @cached_property
    def cluster_names(self) -> DataFrame:
        """Each execution's cluster name as it appears in the broker metrics."""
        return executions.cluster_names(
            self.tables["executions"], self.tables["stacks"]
        )

    @cached_property
    def specs(self) -> DataFrame:
        """Each execution's validated spec."""
        return specs.read_specs(self.tables["executions"])

    @cached_property
    def specs_with_clusters(self) -> DataFrame:
        """Each execution's validated spec, with its stack and cluster properties."""
        return specs.read_specs(
            executions.with_cluster(self.tables["executions"]),
            executions.CLUSTER_COLUMNS,
        )

    @cached_property
    def stop_conditions(self) -> DataFrame:
        """Each execution's stop condition."""
        return specs.parse_stop_conditions(self.tables["executions"])

    @cached_property
    def depletion_settings(self) -> DataFrame:
        """Thresholds for executions that deplete burst credits."""
        return specs.depletion_settings(self.tables["executions"])

    @cached_property
    def plan(self) -> DataFrame:
        """One row per planned test in each valid sweep."""
        return sweep.expand(self.specs)

    @cached_property
    def worker_lines(self) -> DataFrame:
        """The parsed commands, summaries and consumer metrics of each execution."""
        log_lines = self.tables["log_lines"]
        if self.tables.archive:
            log_lines = self.tables.archive.during(self.details, "start_ts", "end_ts")
        if self.tables.execution_ids is not None:
            log_lines = execution_logs.prefilter_by_executions(log_lines, self.details)
        return workers.worker_lines(workers.parse_lines(log_lines), self.details)

    @cached_property
    def streams(self) -> DataFrame:
        """A summary of each execution's log streams: their command, last line and consumer metrics."""
        return workers.summarize_streams(self.worker_lines)

    @cached_property
    def producers(self) -> DataFrame:
        """One row per producer with its metrics, test options and cluster properties."""
        return workers.producer_stats(self.streams, self.specs_with_clusters)

    @cached_property
    def consumers(self) -> DataFrame:
        """One row per consumer with its metrics, test options and cluster properties."""
        return workers.consumer_stats(self.streams, self.specs_with_clusters)

    @cached_property
    def producer_configs(self) -> DataFrame:
        """Producer statistics per configuration."""
        return configurations.producer_config_stats(self.producers)

    @cached_property
    def producer_lines(self) -> DataFrame:
        """A superset of the producers' log lines, prefiltered when reading an archive or selected executions."""
        archive = self.tables.archive
        log_lines = self.tables["log_lines"]
        if not archive and self.tables.execution_ids is None:
            return log_lines
        streams = job_results.get_producer_streams(
            self.tables["test_jobs"], self.tables["job_attempts"]
        )
        return job_results.filter_by_streams(
            archive.around_streams(streams) if archive else log_lines, streams
        )

    @cached_property
    def measured_tests(self) -> DataFrame:
        """Every submitted test with its producer totals."""
        return job_results.measured_tests(
            self.tables["test_jobs"], self.tables["job_attempts"], self.producer_lines
        )

    @cached_property
    def decided_tests(self) -> DataFrame:
        """The measured tests with the result of evaluating their stop condition."""
        return control_loop.with_decisions(self.measured_tests, self.stop_conditions)

    @cached_property
    def progress(self) -> DataFrame:
        """The plan with each test's job, decision and state."""
        return control_loop.progress(self.plan, self.decided_tests, self.specs)

    @cached_property
    def facts(self) -> DataFrame:
        """Fact table with the plan, cluster and results of every finished test."""
        return facts.load_test_facts(self.measured_tests, self.specs_with_clusters)

    def grace_tradeoff(
        self, grace_periods: Sequence[int] = completion.GRACE_CHOICES
    ) -> DataFrame:
        """Compute the alerts and wait time that each grace period would have caused for the finished tests."""
        jobs = self.tables["test_jobs"]
        attempts = self.tables["job_attempts"]
        streams = job_results.get_producer_streams(jobs, attempts)
        arrivals = completion.extract_arrivals(self.producer_lines).join(
            streams, "log_stream"
        )
        return completion.grace_tradeoff(
            completion.find_finished_tests(jobs, attempts), arrivals, grace_periods
        )

    @cached_property
    def latency_histograms(self) -> DataFrame:
        """Record counts by producer and latency."""
        return exact_latency.materialize_histograms(self.tables["record_latencies"])

    @cached_property
    def reported_latencies(self) -> DataFrame:
        """Producer-reported latency percentiles for tests that have histograms."""
        jobs = self.tables["test_jobs"]
        attempts = self.tables["job_attempts"]
        return exact_latency.sum_reported_percentiles(
            self.latency_histograms, jobs, attempts, self.producer_lines
        )

    def progress_with_brokers(
        self, max_age_seconds: float = broker_state.MAX_SAMPLE_AGE_SECONDS
    ) -> DataFrame:
        """Join each progress line to the state of its cluster's brokers."""
        jobs, attempts, samples = (
            self.tables[name]
            for name in ("test_jobs", "job_attempts", "broker_metrics")
        )
        return broker_state.progress_with_brokers(
            jobs,
            attempts,
            self.cluster_names,
            self.producer_lines,
            samples,
            max_age_seconds,
        )

    def credit_drain(
        self, max_distance_seconds: float = credits.MAX_DISTANCE_SECONDS
    ) -> DataFrame:
        """Compute the rate at which each test consumed its brokers' burst credits."""
        jobs, attempts, samples = (
            self.tables[name]
            for name in ("test_jobs", "job_attempts", "broker_metrics")
        )
        return credits.credit_drain(
            jobs, attempts, self.cluster_names, samples, max_distance_seconds
        )

    @cached_property
    def broker_load(self) -> DataFrame:
        """Broker load metrics for each test."""
        return brokers.compute_load_per_test(
            self.tables["test_jobs"],
            self.tables["job_attempts"],
            self.cluster_names,
            self.tables["broker_metrics"],
        )

    @cached_property
    def depletion_jobs(self) -> DataFrame:
        """Each credit depletion job with its cluster and last poll."""
        return depletion.build_poll_schedule(
            self.tables["test_jobs"], self.tables["job_attempts"], self.cluster_names
        )

    @cached_property
    def depletion_readings(self) -> DataFrame:
        """Broker ingress during each credit depletion job."""
        return depletion.aggregate_readings(
            self.depletion_jobs, self.tables["broker_metrics"]
        )

    @cached_property
    def local_specs(self) -> DataFrame:
        """Each local run's validated spec."""
        return local.read_specs(self.tables["local_runs"])

    @cached_property
    def local_plan(self) -> DataFrame:
        """One row per planned test in each valid local run."""
        return local.expand_specs(self.local_specs)

    @cached_property
    def local_results(self) -> DataFrame:
        """One row per local test, from its producers' first reports."""
        return worker_files.local_results(self.tables["log_files"])

    @cached_property
    def job_log_results(self) -> DataFrame:
        """One row per test in each container run."""
        return worker_files.job_log_results(self.tables["log_files"])

    @cached_property
    def archived_results(self) -> DataFrame:
        """One row per parseable test in the archived result files."""
        return result_files.load(self.tables["result_files"])

    @cached_property
    def campaign_comparison(self) -> DataFrame:
        """A comparison of the flavors in each archived campaign."""
        return flavors.compare_campaigns(self.archived_results)

    def history(self, origin: str) -> DataFrame:
        """Return the results for one of `HISTORY_ORIGINS`, mapped to the history table schema."""
        if origin not in HISTORY_ORIGINS:
            raise ValueError(
                f"unknown origin {origin!r}; choose from {', '.join(HISTORY_ORIGINS)}"
            )
        if origin == "archive":
            return result_files.to_history_schema(self.archived_results, origin)
        results = self.local_results if origin == "files" else self.job_log_results
        run_flavors = self.tables["local_runs"].select("run_id", "flavor")
        return result_files.to_history_schema(
            results.join(run_flavors, "run_id", "left"), origin
        )
