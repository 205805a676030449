"""Tests for merging worker error bursts into job-level incidents and for grace period trade-offs."""

import pytest

from loadsweep.operators import bursts
from tests.builders import (
    make_analysis,
    at,
    attempt,
    make_final_record,
    make_df,
    job,
    make_log_line,
)
from tests.support import collect_tuples


def test_merges_bursts_per_job_within_inclusive_gap(spark):
    def make_error_lines(stream, *seconds):
        return [
            make_log_line(stream, n, f"error {n} of {stream}", second)
            for n, second in enumerate(seconds, 1)
        ]

    # The s1-1 burst is contained in the s1-0 burst, so the gap is measured from the end of the s1-0 burst.
    lines = [
        *make_error_lines("s1-0", 0, 25, 50.5),
        *make_error_lines("s1-1", 0, 1),
        *make_error_lines("s1-2", 80.5),
        *make_error_lines("retry", 110.500001),
    ]
    lines += [*make_error_lines("s2-0", 10), *make_error_lines("unlisted", 95)]
    attempts = [
        *(attempt(1, idx) for idx in range(3)),
        attempt(1, attempt=1, log_stream="retry"),
        attempt(2),
    ]
    attempts += [attempt(1, 3, log_stream=None), attempt(2, 1, log_stream="s2-0")]
    worker_bursts = bursts.error_bursts(make_df(spark, "log_lines", lines * 2))
    assert collect_tuples(
        bursts.merge_into_incidents(
            worker_bursts, make_df(spark, "job_attempts", attempts)
        ),
        "*",
    ) == [
        (1, at(0), at(80.5), 3, 0.75, 6, "s1-0", "error 1 of s1-0"),
        (1, at(110.500001), at(110.500001), 1, 0.25, 1, "retry", "error 1 of retry"),
        (2, at(10), at(10), 1, 1.0, 1, "s2-0", "error 1 of s2-0"),
    ]
    assert bursts.merge_into_incidents(
        worker_bursts, make_df(spark, "job_attempts", [])
    ).isEmpty()


def test_longer_grace_period_reduces_false_alarms_and_increases_wait(spark):
    # All workers stop at 60 seconds except job 5's. Job 4's second final record never arrives.
    arrivals = {"s1-0": 50, "s2-0": 70, "s3-0": 160, "s4-0": 61, "s5-0": 61}
    lines = [
        make_log_line(stream, 1, make_final_record(), seconds, delay=0)
        for stream, seconds in arrivals.items()
    ]
    jobs = [
        job(1),
        job(2),
        job(3),
        job(4, num_producers=2),
        job(5),
        job(6, command="deplete-credits"),
        job(7),
    ]
    attempts = [
        *map(attempt, (1, 2, 3, 4, 6)),
        attempt(4, 1),
        attempt(5, stopped_at=None),
    ]
    analysis = make_analysis(
        spark, test_jobs=jobs, job_attempts=attempts, log_lines=lines * 2
    )
    actual = collect_tuples(analysis.grace_tradeoff([0, 10, 200, 10]), "*")
    assert actual == [(0, 4, 3, 2, 0), (10, 4, 2, 1, 7.5), (200, 4, 1, 0, 77.5)]
    with pytest.raises(ValueError, match="below 0"):
        analysis.grace_tradeoff([-1])
