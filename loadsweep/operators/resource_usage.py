"""Compute each sweep's time and worker usage with a sweep-line algorithm over worker start and stop events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsweep.frames import derive, aggregate_by
from loadsweep.functions import clock
from loadsweep.operators.ordering import with_running_totals

CPUS_PER_WORKER = 2


def _active_micros(delta_col: str) -> str:
    """Build an aggregate of the microseconds with a positive running total: interval end times minus start times."""
    return f"sum(micros * (int({delta_col}_so_far - {delta_col} > 0) - int({delta_col}_so_far > 0)))"


def _compute_worker_deltas(
    spans: DataFrame, test_jobs: DataFrame, job_attempts: DataFrame
) -> DataFrame:
    """Compute the net change in running `workers` and `testers` per execution and offset from its start (`micros`)."""
    jobs = test_jobs.filter(
        "command IN ('run-performance-test', 'deplete-credits')"
    ).selectExpr(
        "job_id", "execution_id", "int(command = 'run-performance-test') AS is_test"
    )
    attempt_intervals = derive(
        job_attempts.filter("started_at IS NOT NULL").join(
            jobs.join(spans, "execution_id"), "job_id"
        ),
        begins=f"greatest({clock.micros_between('start_ts', 'started_at')}, 0)",
        ends=f"least({clock.micros_between('start_ts', 'stopped_at')}, span)",
    )
    events = attempt_intervals.filter("begins < ends").selectExpr(
        "execution_id",
        "is_test",
        "stack(2, begins, 1, double(ends - begins), ends, -1, 0D) AS (micros, step, worked)",
    )
    return aggregate_by(
        events,
        ["execution_id", "micros"],
        workers="sum(step)",
        testers="sum(step * is_test)",
        test_work="sum(worked * is_test)",
        depletion_work="sum(worked * (1 - is_test))",
    )


def compute_sweep_usage(
    executions: DataFrame,
    test_jobs: DataFrame,
    job_attempts: DataFrame,
    cpus_per_worker: float = CPUS_PER_WORKER,
) -> DataFrame:
    """Compute each execution's testing, credit-depletion-only and idle seconds, CPU hours and peak worker count.

    All attempts, including retries, are counted and clipped to the execution's time range. An unfinished attempt runs
    to the end of its execution, and an unfinished execution ends at `described_at`.
    """
    duration_micros = clock.micros_between(
        "start_ts", "coalesce(stop_ts, described_at)"
    )
    spans = executions.selectExpr(
        "execution_id", "start_ts", f"greatest({duration_micros}, 0) AS span"
    )
    worker_deltas = _compute_worker_deltas(spans, test_jobs, job_attempts)
    totals = aggregate_by(
        with_running_totals(
            worker_deltas, ["execution_id"], ["micros"], ["workers", "testers"]
        ),
        ["execution_id"],
        testing=_active_micros("testers"),
        busy=_active_micros("workers"),
        test_work="sum(test_work)",
        depletion_work="sum(depletion_work)",
        peak_workers="max(workers_so_far)",
        peak_micros="max_by(micros, struct(workers_so_far, -micros))",
    )
    metric_cols = ["testing", "busy", "test_work", "depletion_work", "peak_workers"]
    micros_per_second = clock.MICROS_PER_SECOND
    micros_per_hour = clock.HOUR * clock.MICROS_PER_SECOND
    return (
        spans.join(totals, "execution_id", "left")
        .fillna(0, metric_cols)
        .selectExpr(
            "execution_id",
            f"span / {micros_per_second} AS span_sec",
            f"testing / {micros_per_second} AS test_sec",
            f"(busy - testing) / {micros_per_second} AS depletion_sec",
            f"(span - busy) / {micros_per_second} AS idle_sec",
            f"{cpus_per_worker}D * test_work / {micros_per_hour} AS test_cpu_hours",
            f"{cpus_per_worker}D * depletion_work / {micros_per_hour} AS depletion_cpu_hours",
            "peak_workers",
            "timestamp_micros(unix_micros(start_ts) + peak_micros) AS peak_ts",
        )
    )
