"""Diagnostics for worker failures in performance tests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsweep.frames import derive, skew_join, aggregate_by
from loadsweep.functions.line_sets import block_index, count_lines, collect_line_set
from loadsweep.functions.text import matches
from loadsweep.operators.job_results import filter_by_streams, filter_performance_tests
from loadsweep.session import materialize

# Exclude JSON summary records, which are written by the wrapper rather than the worker.
_IS_PLAIN_TEXT_OUTPUT = matches("message", r"\S") + " AND NOT startswith(message, '{')"


def find_first_failures(test_jobs: DataFrame, job_attempts: DataFrame) -> DataFrame:
    """Return the failed worker count and earliest failure per affected test, using each worker's latest attempt."""
    latest_attempts = aggregate_by(
        job_attempts,
        ["job_id", "idx"],
        last="max(struct(attempt, status, stopped_at, log_stream))",
    )
    failures = aggregate_by(
        latest_attempts.select("job_id", "idx", "last.*").filter("status = 'FAILED'"),
        ["job_id"],
        failed_workers="count(*)",
        first="min(struct(stopped_at IS NULL AS is_undated, stopped_at AS failed_at, idx, log_stream))",
    )
    return failures.join(filter_performance_tests(test_jobs), "job_id").selectExpr(
        "job_id",
        "execution_id",
        "failed_workers",
        "first.idx",
        "IF(first.idx < num_producers, 'producer', 'consumer') AS role",
        "first.log_stream",
        "first.failed_at",
    )


def build_failure_report(
    test_jobs: DataFrame,
    job_attempts: DataFrame,
    executions: DataFrame,
    log_lines: DataFrame,
) -> DataFrame:
    """Enrich `find_first_failures` with the sweep status and the worker's line count and last plain-text message."""
    failures = materialize(find_first_failures(test_jobs, job_attempts))
    per_block = aggregate_by(
        derive(filter_by_streams(log_lines, failures), block=block_index("line_no")),
        ["log_stream", "block"],
        seen=collect_line_set("line_no"),
        last=f"max(struct(line_no, message)) FILTER (WHERE {_IS_PLAIN_TEXT_OUTPUT})",
    )
    per_stream = aggregate_by(
        per_block,
        ["log_stream"],
        line_count=count_lines("seen"),
        last_message="max(last).message",
    )
    statuses = executions.selectExpr("execution_id", "status AS execution_status")
    return (
        skew_join(failures, per_stream, ["log_stream"], "left")
        .join(statuses, "execution_id", "left")
        .selectExpr(
            *failures.columns[:2],
            "execution_status",
            *failures.columns[2:],
            "coalesce(line_count, 0) AS line_count",
            "last_message",
        )
    )
