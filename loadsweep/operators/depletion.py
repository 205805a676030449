"""Credit depletion: saturate a cluster until its burst credits are exhausted, so tests measure baseline performance.

While a depletion job runs, the cluster is polled once a minute with a five-minute lookback
window. Throughput must rise above an upper threshold and then fall below a lower threshold, if
one is configured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsweep.frames import derive, aggregate_by
from loadsweep.functions import clock
from loadsweep.functions.numbers import bytes_to_mb
from loadsweep.operators.brokers import BYTES_IN, filter_valid_samples
from loadsweep.operators.intervals import join_intervals

POLL_SECONDS = 60
LOOKBACK_POLLS = 5
MAX_POLLS = 360
LAST_POLL_TS = clock.add_seconds("created_at", f"last_poll * {POLL_SECONDS}")

_POLL_MICROS = POLL_SECONDS * clock.MICROS_PER_SECOND
_POLL_KEY = ["job_id", "poll_no"]


def build_poll_schedule(
    test_jobs: DataFrame, job_attempts: DataFrame, cluster_names: DataFrame
) -> DataFrame:
    """Return each depletion job with its cluster, its `last_poll`, and the number of workers `stopped` by then.

    Polling ends at the first poll that detects a stopped worker, or after `MAX_POLLS`.
    """
    jobs = test_jobs.filter("command = 'deplete-credits'").select(
        "job_id", "execution_id", "created_at"
    )
    elapsed_micros = clock.micros_between("created_at", "stopped_at")
    stop_polls = derive(
        jobs.join(job_attempts.filter("stopped_at IS NOT NULL"), "job_id", "left"),
        poll_no=f"IF(stopped_at IS NULL, NULL, greatest(1, ({elapsed_micros} - 1) div {_POLL_MICROS} + 1))",
    )
    stop_counts = aggregate_by(
        derive(stop_polls, last_poll=f"int(least(poll_no, {MAX_POLLS}))"),
        [*jobs.columns, "last_poll"],
        stopped=f"count_if(poll_no <= {MAX_POLLS})",
    )
    last_polls = aggregate_by(
        stop_counts,
        jobs.columns,
        last_poll="min(last_poll)",
        stopped="min_by(stopped, last_poll)",
    )
    return last_polls.join(cluster_names, "execution_id", "left")


def with_thresholds(jobs: DataFrame, settings: DataFrame) -> DataFrame:
    """Join scheduled jobs to their sweep's throughput thresholds, dropping jobs that have none."""
    return jobs.join(settings, "execution_id")


def aggregate_readings(jobs: DataFrame, broker_metrics: DataFrame) -> DataFrame:
    """Compute min and max inbound throughput per scheduled job, broker, clock minute and first poll covering the sample.

    Results from separate batches of samples can be unioned without re-aggregating.
    """
    poll_intervals = derive(jobs, last_poll_ts=LAST_POLL_TS)
    samples = join_intervals(
        filter_valid_samples(broker_metrics, [BYTES_IN]),
        poll_intervals,
        "cluster_name",
        "created_at",
        "last_poll_ts",
        clock.HOUR,
    )
    bucketed = derive(
        samples,
        first_poll=f"int({clock.micros_between('created_at', 'ts')} div {_POLL_MICROS} + 1)",
        minute=clock.period_index("ts", clock.MINUTE),
    )
    keys = ["job_id", "first_poll", "last_poll", "broker_id", "minute"]
    return aggregate_by(bucketed, keys, low="min(value)", high="max(value)")


def _assign_readings_to_polls(job_readings: DataFrame) -> DataFrame:
    poll_numbers = (
        f"sequence(first_poll, least(first_poll + {LOOKBACK_POLLS - 1}, last_poll))"
    )
    return job_readings.selectExpr("*", f"explode({poll_numbers}) AS poll_no")


def compute_poll_throughput(jobs: DataFrame, job_readings: DataFrame) -> DataFrame:
    """Return every poll of every job with `cluster_mb_in`: the sum of per-broker peaks, or null without samples."""
    peaks = aggregate_by(
        _assign_readings_to_polls(job_readings),
        [*_POLL_KEY, "broker_id"],
        high="max(high)",
    )
    throughput = aggregate_by(peaks, _POLL_KEY, cluster_mb_in=bytes_to_mb("sum(high)"))
    scheduled_polls = derive(
        jobs.selectExpr("*", "explode(sequence(1, last_poll)) AS poll_no"),
        poll_ts=clock.add_seconds("created_at", f"poll_no * {POLL_SECONDS}"),
        stopped_workers="IF(poll_no = last_poll, stopped, 0)",
    )
    return scheduled_polls.join(throughput, _POLL_KEY, "left")


def compute_poll_metrics(jobs: DataFrame, job_readings: DataFrame) -> DataFrame:
    """Return each poll's cluster throughput and the maximum per-minute broker imbalance in its lookback window."""
    minimums = aggregate_by(
        _assign_readings_to_polls(job_readings),
        [*_POLL_KEY, "minute", "broker_id"],
        low="min(low)",
    )
    stddevs = aggregate_by(minimums, [*_POLL_KEY, "minute"], spread="stddev_pop(low)")
    imbalance = aggregate_by(
        stddevs, _POLL_KEY, broker_mb_stddev=bytes_to_mb("max(spread)")
    )
    joined = compute_poll_throughput(jobs, job_readings).join(
        imbalance, _POLL_KEY, "left"
    )
    return joined.selectExpr(
        *_POLL_KEY,
        "poll_ts",
        "stopped_workers",
        "cluster_mb_in",
        "coalesce(broker_mb_stddev, 0) AS broker_mb_stddev",
    )


def _find_transition_polls(jobs: DataFrame, job_readings: DataFrame) -> DataFrame:
    """Find the first poll that `exceeded` each job's upper threshold and the poll that `ended` the job."""
    # Each window partition is bounded by the MAX_POLLS rows a job can have.
    exceeded_poll_expr = (
        "IF(stopped_workers = 0 AND cluster_mb_in > upper_mb, poll_no, NULL)"
    )
    polls = derive(
        compute_poll_throughput(jobs, job_readings),
        exceeded_poll=f"min({exceeded_poll_expr}) OVER (PARTITION BY job_id)",
    )
    with_outcome = derive(
        polls,
        outcome=f"""CASE
            WHEN stopped_workers > 0 THEN 'aborted'
            WHEN poll_no = exceeded_poll AND lower_mb IS NULL THEN 'depleted'
            WHEN poll_no > exceeded_poll AND cluster_mb_in < lower_mb THEN 'depleted'
            WHEN poll_no = {MAX_POLLS} THEN 'timed_out' END""",
    )
    poll_struct = "struct(poll_no, poll_ts, cluster_mb_in, outcome)"
    return aggregate_by(
        with_outcome,
        ["job_id"],
        exceeded=f"min({poll_struct}) FILTER (WHERE poll_no = exceeded_poll)",
        ended=f"min({poll_struct}) FILTER (WHERE outcome IS NOT NULL)",
    )


def classify_outcomes(jobs: DataFrame, job_readings: DataFrame) -> DataFrame:
    """Classify each job from `with_thresholds` as `depleted`, `aborted` by a stopped worker, or `timed_out`."""
    return _find_transition_polls(jobs, job_readings).selectExpr(
        "job_id",
        "ended.outcome",
        "ended.poll_no AS polls",
        "exceeded.poll_ts AS exceeded_ts",
        "ended.poll_ts AS ended_ts",
    )


def build_transitions(jobs: DataFrame, job_readings: DataFrame) -> DataFrame:
    """Build the transition events for each job from `with_thresholds`: `exceeded`, if reached, and its outcome."""
    events = _find_transition_polls(jobs, job_readings).selectExpr(
        "job_id",
        """stack(2, 'exceeded', exceeded.poll_ts, exceeded.cluster_mb_in,
                    ended.outcome, ended.poll_ts, ended.cluster_mb_in) AS (event, event_ts, cluster_mb_in)""",
    )
    return events.filter("event_ts IS NOT NULL")
