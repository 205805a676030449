"""Tests for tail latency attribution, latency shifts between load steps and broker credit drain."""

import pytest

from loadsweep.operators import credits, exact_latency
from tests.builders import at, attempt, make_df, job
from tests.support import collect_tuples


def make_histogram_bins(spark, histograms):
    rows = [
        (*producer_key, *latency_bin)
        for producer_key, histogram in histograms.items()
        for latency_bin in histogram.items()
    ]
    schema = "job_id bigint, log_stream string, latency_ms int, record_count bigint"
    return exact_latency.materialize_histograms(make_df(spark, schema, rows * 2))


def test_low_volume_producer_can_contribute_all_tail_records(spark):
    bins = make_histogram_bins(
        spark,
        {
            (1, "a"): {5: 70, 9: 10},
            (1, "b"): {9: 10, 800: 10, 900: 0},
            (2, "c"): {7: 3, 8: None},
        },
    )
    assert collect_tuples(exact_latency.tail_sources(bins, 0.9), "*") == [
        (1, "a", 9, 80, 0, 0.8, 0),
        (1, "b", 9, 20, 10, 0.2, 1),
        (2, "c", 7, 3, 0, 1, None),
    ]


def test_distinguishes_tail_growth_from_uniform_latency_shift(spark):
    # Job 4 has no histogram, so neither it nor job 5 is compared. Job 6 starts a new series.
    histograms = {
        1: {10: 4},
        2: {12: 8},
        3: {8: 1, 12: 2, 416: 1},
        5: {10: 1},
        6: {10: 1},
    }
    bins = make_histogram_bins(
        spark,
        {(job_id, f"s{job_id}"): histogram for job_id, histogram in histograms.items()},
    )
    schema = "job_id bigint, execution_id bigint, series_no int, ordinal int, requested_mb_per_sec double"
    facts = make_df(spark, schema, [(n, 1, n // 6, n, 10.0 * n) for n in range(1, 7)])
    assert collect_tuples(exact_latency.compute_load_step_shifts(bins, facts), "*") == [
        (2, 1, 20, 10, 1, 10, 2, 2),
        (3, 2, 30, 20, 0.25, 8, 102, 100),
    ]


def test_credit_drain_finds_first_broker_to_deplete_from_surrounding_samples(spark):
    # The test runs from 0 to 60 seconds. Broker 3 reports too long after it ends, and job 2 is still running.
    balances = {
        (1, "BurstBalance"): {-900: 0.0, -300: 90.0, 30: 1.0, 60: 80.0, 120: 0.0},
        (2, "BurstBalance"): {0: 12.0, 61: float("nan"), 900: 2.0},
        (3, "BurstBalance"): {0: 50.0, 960.000001: 0.0},
        (1, "CPUCreditBalance"): {-900: 5.0, 900: 6.0},
    }
    rows = [
        ("c", *series_key, at(s), value, at(s))
        for series_key, datapoints in balances.items()
        for s, value in datapoints.items()
    ]
    schema = "cluster_name string, broker_id bigint, metric string, ts timestamp, value double, ingested_at timestamp"
    attempts = [attempt(n, started_at=at(0), stopped_at=at(60)) for n in (1, 2, 3)] + [
        attempt(2, 1, stopped_at=None)
    ]
    jobs = make_df(
        spark, "test_jobs", [job(1), job(2), job(3, command="deplete-credits")]
    )
    clusters = jobs.selectExpr("execution_id", "'c' AS cluster_name").distinct()
    samples = make_df(spark, schema, rows * 2)
    assert collect_tuples(
        credits.credit_drain(
            jobs, make_df(spark, "job_attempts", attempts), clusters, samples
        ),
        "*",
    ) == [
        (1, "BurstBalance", 2, 2, 2, 12, 2, 40, pytest.approx(0.05)),
        (1, "CPUCreditBalance", 1, 0, 1, 5, 6, -2, None),
    ]
