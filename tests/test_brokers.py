"""Test broker dashboards and credit depletion."""

from loadsweep.operators import brokers, depletion
from tests.builders import (
    MB,
    make_analysis,
    at,
    attempt,
    make_execution,
    make_df,
    job,
    sample,
    make_spec,
)
from tests.support import collect_tuples


def test_dashboard_deduplicates_samples_and_aggregates_per_broker_first(spark):
    rows = [
        *(
            sample(1, seconds, mb)
            for seconds, mb in [(0, 5), (30, 1), (40, float("nan"))]
        ),
        sample(2, 59.9, 3),
        sample(None, 0, 100),
        *[sample(1, 0, 2, "BytesOutPerSec")] * 3,
        sample(1, 30, 4, "BytesOutPerSec"),
        sample(1, 60, 1, "HeapUsedPercent"),
    ]
    dashboard = brokers.cluster_dashboard(make_df(spark, "broker_metrics", rows))
    assert collect_tuples(
        dashboard,
        "minute_ts",
        "mb_in",
        "mb_out",
        "mb_in_stddev",
        "mb_out_stddev",
        "cpu_idle",
    ) == [(at(0), 4, 3, 1, 0, None)]


def test_metric_series_aggregates_by_period(spark):
    rows = [
        sample(1, 0, 1),
        sample(1, 0, 1),
        sample(1, 100, 3),
        sample(2, 119, 6),
        sample(1, 120, 9),
    ]
    series = brokers.build_metric_series(
        make_df(spark, "broker_metrics", rows), "BytesInPerSec", 120, "avg", "sum"
    )
    assert collect_tuples(series, "period_start", "brokers", "value") == [
        (at(0), 2, 8 * MB),
        (at(120), 1, 9 * MB),
    ]


def test_skew_episode_ends_on_balanced_or_missing_minute(spark):
    gaps = {0: 2, 1: 4, 2: 1.5, 3: 2, 5: 2}
    rows = [
        sample(broker, 60 * minute, broker * gap)
        for minute, gap in gaps.items()
        for broker in (1, 2)
    ]
    assert collect_tuples(
        brokers.find_skew_episodes(make_df(spark, "broker_metrics", rows)).drop(
            "cluster_name"
        ),
        "*",
    ) == [
        (at(0), at(120), 2, 2),
        (at(180), at(240), 1, 1),
        (at(300), at(360), 1, 1),
    ]


def test_skew_episode_spans_day_boundaries(spark):
    midnight = 12 * 60
    minutes = [*range(midnight - 2, midnight + 1443), midnight + 2879, midnight + 4320]
    rows = [
        sample(broker, 60 * minute, broker * 2)
        for minute in minutes
        for broker in (1, 2)
    ]
    episodes = brokers.find_skew_episodes(make_df(spark, "broker_metrics", rows))
    assert collect_tuples(episodes, "start_ts", "skewed_minutes") == [
        (at(60 * minutes[0]), 1445),
        (at(60 * minutes[-2]), 1),
        (at(60 * minutes[-1]), 1),
    ]


def make_depletions(spark, cases):
    """Build an Analysis with one depletion job per case.

    Each case is (upper threshold, lower threshold, seconds until a worker stops).
    Cluster throughput peaks in the second minute.
    """

    def make_threshold_spec(upper, lower):
        return make_spec(
            depletion_configuration={
                "upper_threshold": {"mb_per_sec": upper},
                "lower_threshold": {"mb_per_sec": lower},
            }
        )

    return make_analysis(
        spark,
        executions=[
            make_execution(n, input=make_threshold_spec(upper, lower))
            for n, (upper, lower, _) in enumerate(cases)
        ],
        test_jobs=[
            job(n, execution_id=n, command="deplete-credits", created_at=at(30))
            for n in range(len(cases))
        ],
        job_attempts=[
            attempt(n, stopped_at=stop and at(30 + stop))
            for n, (*_, stop) in enumerate(cases)
        ],
        broker_metrics=[
            sample(1, 29, 999),
            sample(1, 30, 10),
            sample(1, 90, 60),
            sample(2, 91, 40),
            sample(1, 400, 20),
        ],
    )


def test_polls_use_five_minute_lookback_and_end_when_worker_stops(spark):
    analysis = make_depletions(spark, [(50, None, 420)])
    polls = depletion.compute_poll_metrics(
        analysis.depletion_jobs, analysis.depletion_readings
    )
    assert collect_tuples(
        polls, "poll_no", "stopped_workers", "cluster_mb_in", "broker_mb_stddev"
    ) == [
        (1, 0, 10, 0),
        *((n, 0, 100, 10) for n in range(2, 7)),
        (7, 1, 20, 0),
    ]


def test_depletion_requires_crossing_upper_then_lower_threshold(spark):
    cases = [
        (50, None, None),
        (50, 30, None),
        (50, 200, None),
        (50, 30, 420),
        (50, 20, None),
        (100, None, None),
        (1, None, -5),
        ("1", None, None),
    ]
    analysis = make_depletions(spark, cases)
    jobs = depletion.with_thresholds(
        analysis.depletion_jobs, analysis.depletion_settings
    )
    outcomes = depletion.classify_outcomes(jobs, analysis.depletion_readings)
    assert collect_tuples(outcomes, "job_id", "outcome", "polls", "exceeded_ts") == [
        (0, "depleted", 2, at(150)),
        (1, "depleted", 7, at(150)),
        (2, "depleted", 3, at(150)),
        (3, "aborted", 7, at(150)),
        (4, "timed_out", 360, at(150)),
        (5, "timed_out", 360, None),
        (6, "aborted", 1, None),
    ]
