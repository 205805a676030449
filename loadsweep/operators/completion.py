"""Determine when each test's result became available, based on the ingestion time of its producer summary records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadsweep.frames import derive, with_columns_evaluated_once, aggregate_by
from loadsweep.functions import clock, stop_conditions
from loadsweep.operators.job_results import (
    get_distinct_summary_records,
    filter_performance_tests,
    get_producer_attempts,
    sent_ratio,
)

# How long the control loop waits for records after a test's last worker has stopped.
GRACE_SECONDS = 30
GRACE_CHOICES = (
    0,
    10,
    GRACE_SECONDS,
    clock.MINUTE,
    5 * clock.MINUTE,
    15 * clock.MINUTE,
    clock.HOUR,
    clock.DAY,
)

_ARRIVAL_ORDER = ["ingested_at", "log_stream", "line_no"]


def extract_arrivals(log_lines: DataFrame) -> DataFrame:
    """Return the stream, arrival time and throughput of each summary record. Downstream steps ignore duplicates."""
    return get_distinct_summary_records(log_lines).select(*_ARRIVAL_ORDER, "mb_per_sec")


def find_completed_tests(records: DataFrame) -> DataFrame:
    """Return the completion time and total throughput of tests that have received `num_producers` records.

    `records` is the output of `extract_arrivals` with each test's `job_id` and `num_producers`. Only the first
    `num_producers` records count towards the total.
    """
    # Each producer writes one summary record, so a window partition has roughly one row per producer.
    arrival_no_expr = (
        f"row_number() OVER (PARTITION BY job_id ORDER BY {', '.join(_ARRIVAL_ORDER)})"
    )
    numbered = derive(records.distinct(), arrival_no=arrival_no_expr)
    return aggregate_by(
        numbered.filter("arrival_no <= num_producers"),
        ["job_id"],
        ready_at="max(ingested_at) FILTER (WHERE arrival_no = num_producers)",
        mb_per_sec_sum="IF(count(mb_per_sec) = count(*), sum(mb_per_sec), NULL)",
    ).filter("ready_at IS NOT NULL")


def classify_timeliness(
    test_jobs: DataFrame,
    job_attempts: DataFrame,
    records: DataFrame,
    completed: DataFrame,
) -> DataFrame:
    """Classify each performance test as `ready` by its deadline, `late`, or still `missing` records."""
    counts = aggregate_by(records.distinct(), ["job_id"], summaries="count(*)")
    deadlines = aggregate_by(
        job_attempts,
        ["job_id"],
        deadline=clock.add_seconds("max(stopped_at)", GRACE_SECONDS),
    )
    tests = filter_performance_tests(test_jobs)
    for job_stats in (counts, completed, deadlines):
        tests = tests.join(job_stats, "job_id", "left")
    return tests.selectExpr(
        "job_id",
        "coalesce(summaries, 0) AS summaries",
        "ready_at",
        "deadline",
        "CASE WHEN ready_at IS NULL THEN 'missing' WHEN ready_at > deadline THEN 'late' ELSE 'ready' END AS state",
        "mb_per_sec_sum",
    )


def find_finished_tests(test_jobs: DataFrame, job_attempts: DataFrame) -> DataFrame:
    """Return tests whose workers have all stopped, with the latest `stopped_at` and the `expected` record count."""
    job_ends = aggregate_by(
        job_attempts,
        ["job_id"],
        is_over="count(stopped_at) = count(*)",
        stopped_at="max(stopped_at)",
    )
    tests = filter_performance_tests(test_jobs).selectExpr(
        "job_id", "execution_id", "num_producers AS expected"
    )
    return tests.join(job_ends.filter("is_over").drop("is_over"), "job_id")


def get_expected_streams(
    test_jobs: DataFrame, job_attempts: DataFrame, grace_seconds: int = GRACE_SECONDS
) -> DataFrame:
    """Return the expected log streams and the `deadline` of each finished test.

    Each `log_stream` has one row listing the `producers` that write to it. A test with no streams has one row with nulls.
    """
    tests = derive(
        find_finished_tests(test_jobs, job_attempts),
        deadline=clock.add_seconds("stopped_at", grace_seconds),
    )
    attempts = get_producer_attempts(test_jobs, job_attempts)
    streams = aggregate_by(
        attempts, ["job_id", "log_stream"], producers="sort_array(collect_list(idx))"
    )
    return tests.drop("stopped_at").join(streams, "job_id", "left")


def grace_tradeoff(
    finished_tests: DataFrame,
    records: DataFrame,
    grace_periods: Sequence[int] = GRACE_CHOICES,
) -> DataFrame:
    """Count the finished tests that would be missing records at their deadline, for each candidate `grace_seconds`.

    An alarm is false if the records arrive later. `mean_wait_sec` is the mean time a sweep would wait after a test,
    until its last record or its deadline, whichever comes first. `records` is the output of `extract_arrivals` with
    each test's `job_id`.
    """
    if not grace_periods or min(grace_periods) < 0:
        raise ValueError("give at least one grace period, and none below 0")
    tests_with_producers = finished_tests.filter("expected > 0")
    completed = find_completed_tests(
        records.join(
            tests_with_producers.selectExpr("job_id", "expected AS num_producers"),
            "job_id",
        )
    )
    scenarios = tests_with_producers.join(completed, "job_id", "left").selectExpr(
        f"explode(array({', '.join(map(str, set(grace_periods)))})) AS grace_seconds",
        f"{clock.seconds_between('stopped_at', 'ready_at')} AS delay",
    )
    return aggregate_by(
        scenarios,
        ["grace_seconds"],
        tests="count(*)",
        alarms="count_if(delay IS NULL OR delay > grace_seconds)",
        false_alarms="count_if(delay > grace_seconds)",
        mean_wait_sec="avg(greatest(least(delay, grace_seconds), 0))",
    )


def build_saturation_alerts(
    completed: DataFrame, test_jobs: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Return an alert for each completed test that meets its sweep's stop condition."""
    with_ratio = derive(
        completed.join(test_jobs, "job_id"),
        sent_ratio=sent_ratio("mb_per_sec_sum", "requested_mb_per_sec"),
    )
    decisions = with_columns_evaluated_once(
        with_ratio.filter("sent_ratio IS NOT NULL").join(conditions, "execution_id"),
        decision=stop_conditions.evaluate_stop_condition("terms", "sent_ratio"),
    )
    return decisions.filter("decision = 'skip'").selectExpr(
        "job_id",
        "execution_id",
        "series_id",
        "requested_mb_per_sec",
        "sent_ratio",
        "ready_at AS alert_ts",
    )
