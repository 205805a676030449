"""Identify tests that relied on burst credits, and so ran at a load their cluster could not sustain long term.

Credit balances are sampled infrequently, so a short test may contain no samples. Each test is therefore bracketed by two
as-of joins: backward from its start, and forward from its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsweep.frames import derive, aggregate_by
from loadsweep.functions import clock
from loadsweep.operators.as_of import join_as_of
from loadsweep.operators.brokers import filter_valid_samples
from loadsweep.operators.job_results import filter_performance_tests
from loadsweep.session import materialize

BALANCE_METRICS = ("BurstBalance", "CPUCreditBalance")
MAX_DISTANCE_SECONDS = 15 * clock.MINUTE

_SERIES_KEY = ["broker_id", "metric"]


def credit_drain(
    test_jobs: DataFrame,
    job_attempts: DataFrame,
    cluster_names: DataFrame,
    broker_metrics: DataFrame,
    max_distance_seconds: float = MAX_DISTANCE_SECONDS,
) -> DataFrame:
    """Return the broker that would run out of credits first, for each finished test and balance metric.

    A broker is included if it has samples both before and after the test, each within `max_distance_seconds`.
    `drain_per_hour` is the rate of decrease between them, which may include usage by an adjacent test. `hours_left` is
    how long the remaining balance would last at that rate, or null if no balance fell. Ties go to the lowest broker id.
    """
    runs = aggregate_by(
        job_attempts,
        ["job_id"],
        is_over="count(stopped_at) = count(*)",
        before="min(started_at)",
        after="max(stopped_at)",
    )
    clusters = (
        filter_performance_tests(test_jobs)
        .join(cluster_names, "execution_id")
        .select("job_id", "cluster_name")
    )
    tests = materialize(
        clusters.join(runs.filter("is_over AND before < after"), "job_id")
    )
    samples = materialize(
        filter_valid_samples(broker_metrics, BALANCE_METRICS).drop("ingested_at")
    )

    def lookup_balance(side: str, direction: str) -> DataFrame:
        boundaries = tests.selectExpr("job_id", "cluster_name", f"{side} AS ts")
        matched = join_as_of(
            boundaries,
            samples,
            "cluster_name",
            _SERIES_KEY,
            max_distance_seconds,
            "inner",
            direction=direction,
        )
        return matched.selectExpr(
            "job_id",
            *_SERIES_KEY,
            f"sample_ts AS {side}_ts",
            f"value AS balance_{side}",
        )

    elapsed_hours = f"({clock.seconds_between('before_ts', 'after_ts')}) / {clock.HOUR}"
    balances = lookup_balance("before", "backward").join(
        lookup_balance("after", "forward"), ["job_id", *_SERIES_KEY]
    )
    drain_rates = derive(
        balances, drain_per_hour=f"(balance_before - balance_after) / ({elapsed_hours})"
    )
    broker_columns = ["broker_id", "balance_before", "balance_after", "drain_per_hour"]
    return aggregate_by(
        derive(
            drain_rates,
            hours_left="IF(drain_per_hour > 0, greatest(balance_after, 0) / drain_per_hour, NULL)",
        ),
        ["job_id", "metric"],
        brokers="count(*)",
        draining_brokers="count(hours_left)",
        weakest=f"min(struct(hours_left IS NULL, hours_left, {', '.join(broker_columns)}))",
    ).select(
        "job_id",
        "metric",
        "brokers",
        "draining_brokers",
        *(f"weakest.{name}" for name in [*broker_columns, "hours_left"]),
    )
