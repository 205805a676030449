"""Tests that validate sketches and models against exact results and held-out data."""

import math
import random
from bisect import bisect_left, bisect_right
from itertools import compress, pairwise
from statistics import NormalDist

import numpy as np
import pytest

from loadsweep.analysis import Analysis
from loadsweep.frames import derive, aggregate_by
from loadsweep.operators import bottlenecks, brokers, log_store, models, pooled_latency
from loadsweep.queries import control, insights, sweeps
from loadsweep.session import materialize
from tests.builders import make_df, make_full_report
from tests.support import assert_same_rows, collect_tuples

POOLED_COLUMNS = ("pooled_p50", "pooled_p95", "pooled_p99", "pooled_p999")


def assert_is_quantile(value, quantile, sorted_values):
    assert value in sorted_values
    assert bisect_left(sorted_values, value) <= (quantile + 0.002) * len(sorted_values)
    assert bisect_right(sorted_values, value) >= (quantile - 0.002) * len(sorted_values)


def make_skewed_values(spark):
    """Return rows with skewed group sizes and the largest values duplicated, plus each group's original values."""
    df = spark.range(1, 60000, numPartitions=8).selectExpr(
        "id",
        "string(floor(log(4, id))) AS name",
        "double(pmod(hash(id), 100000)) AS value",
        "timestamp_seconds(id) AS ts",
    )
    groups = {}
    for name, value in collect_tuples(df, "name", "value"):
        groups.setdefault(name, []).append(value)
    return df.union(df.filter("value > 80000")), groups


def test_metric_quantiles_are_within_rank_error(spark):
    df, groups = make_skewed_values(spark)
    samples = derive(df, cluster_name="name", metric="'CpuIdle'", broker_id="1L")
    invalid_samples = derive(samples, value="double('nan')").union(
        derive(samples, broker_id="bigint(NULL)")
    )
    for row in brokers.compute_metric_quantiles(
        samples.union(invalid_samples)
    ).collect():
        values = groups.pop(row.cluster_name)
        assert (row.n, row.value_min, row.value_max) == (
            len(values),
            values[0],
            values[-1],
        )
        for value, quantile in [
            (row.value_q05, 0.05),
            (row.value_q50, 0.5),
            (row.value_q95, 0.95),
        ]:
            assert_is_quantile(value, quantile, values)
    assert not groups


def test_latency_quantiles_are_within_rank_error(spark):
    df, groups = make_skewed_values(spark)
    lines = derive(
        df,
        log_group="name",
        log_stream="'s'",
        line_no="id",
        message=f"replace('{make_full_report(avg='X')}', 'X', value)",
    )
    non_progress_lines = derive(
        lines,
        line_no="-id",
        message="IF(id % 2 = 0, concat(message, ', 1 ms 50th'), NULL)",
    )
    for row in log_store.compute_latency_quantiles(
        lines.union(non_progress_lines)
    ).collect():
        values = groups.pop(row.log_group)
        assert (row.n, row.latency_max) == (len(values), values[-1])
        for value, quantile in [
            (row.latency_q50, 0.5),
            (row.latency_q95, 0.95),
            (row.latency_q99, 0.99),
        ]:
            assert_is_quantile(value, quantile, values)
    assert not groups


def test_distinct_worker_estimates_are_within_five_percent(spark):
    lines = spark.range(200000).selectExpr(
        "string(id % 150000) AS log_stream",
        "IF(id < 100000, timestamp'2025-01-31 23:59:59Z', timestamp'2025-02-01 00:00:00Z') AS ts",
        "IF(id < 100000, concat('producer-perf-test.sh --topic t', id % 30000), NULL) AS message",
    )
    estimates = {
        period: counts
        for period, *counts in collect_tuples(
            log_store.estimate_distinct_workers(lines), "*"
        )
    }
    exact = {"2025-01": [100000, 30000], "2025-02": [100000, 0], "all": [150000, 30000]}
    assert estimates == {
        period: pytest.approx(counts, rel=0.05) for period, counts in exact.items()
    }
    assert collect_tuples(log_store.estimate_distinct_workers(lines.limit(0)), "*") == [
        ("all", 0, 0)
    ]


def compute_pooled_percentiles(spark, summaries):
    schema = """num_groups int, sent_records double, latency_ms_p50 double, latency_ms_p95 double,
        latency_ms_p99 double, latency_ms_p999 double, latency_ms_max double"""
    return pooled_latency.estimate_pooled_percentiles(
        make_df(spark, schema, summaries), ["num_groups"]
    )


def test_pooled_percentiles_approximate_exact_percentiles(spark):
    rng = np.random.default_rng(3)
    latencies = [
        rng.lognormal(math.log(median), 0.5, size)
        for median, size in [(5, 90000), (6, 70000), (60, 8000)]
    ]
    percentiles = [50, 95, 99, 99.9]
    summaries = [
        (1, float(len(sample)), *np.percentile(sample, [*percentiles, 100]).tolist())
        for sample in latencies
    ]
    row = compute_pooled_percentiles(spark, summaries).first()
    exact = np.percentile(np.concatenate(latencies), percentiles)
    assert [
        row.pooled_p50,
        row.pooled_p95,
        row.pooled_p99,
        row.pooled_p999,
    ] == pytest.approx(exact, rel=0.15)
    assert row.mean_p50 > 4 * exact[0]


def test_pooled_percentiles_match_mixture_cdf_on_dense_grid(spark):
    rng = np.random.default_rng(5)
    summaries = [
        (
            n % 6,
            float(rng.integers(1, 10**6)),
            *np.cumsum(rng.uniform(1, 80, 5)).tolist(),
        )
        for n in range(40)
    ]
    grid = np.linspace(0, 7, 200001)
    quantiles = [0.5, 0.95, 0.99, 0.999]
    z_scores = [-1.645, *map(NormalDist().inv_cdf, quantiles), 4.5]
    positions = np.linspace(0, 5, 41)
    cdf_values = [
        0,
        *map(NormalDist().cdf, np.interp(positions, range(6), z_scores)[1:-1]),
        1,
    ]

    def interpolate_cdf(latencies):
        knots = np.log1p(latencies)
        return np.interp(
            grid,
            np.interp(positions, range(6), [max(0, 2 * knots[0] - knots[1]), *knots]),
            cdf_values,
        )

    for group, *estimates in collect_tuples(
        compute_pooled_percentiles(spark, summaries), "num_groups", *POOLED_COLUMNS
    ):
        group_summaries = [summary[1:] for summary in summaries if summary[0] == group]
        cum_counts = sum(
            sent_records * interpolate_cdf(latencies)
            for sent_records, *latencies in group_summaries
        )
        assert estimates == pytest.approx(
            np.expm1(grid[np.searchsorted(cum_counts / cum_counts[-1], quantiles)]),
            rel=0.002,
        )


def test_pooling_handles_single_constant_idle_and_non_finite_summaries(spark):
    single = (10.0, 3, 9, 14, 28, 30)
    constant = (30.0, 7, 7, 7, 7, 7)
    zero_latency = (70.0, 0, 0, 0, 0, 0)
    idle = (
        0.0,
        50,
        50,
        50,
        50,
        50,
    )
    result = compute_pooled_percentiles(
        spark,
        [
            (1, *single),
            (1, *idle),
            (None, *constant),
            (None, *zero_latency),
            (3, *idle),
            (3, *single[:-1], math.inf),
        ],
    )
    assert collect_tuples(result, "num_groups", "producers", *POOLED_COLUMNS) == [
        (None, 2, 0, *[pytest.approx(7, rel=0.001)] * 3),
        (1, 1, 3, 9, 14, 28),
    ]


def test_pooled_percentiles_cover_every_configuration_and_are_monotonic(
    spark, data_dir
):
    result = sweeps.pooled_latency_percentiles(spark, data_dir).collect()
    assert len(result) == sweeps.producer_config_stats(spark, data_dir).count()
    assert all(
        row.pooled_p50
        <= row.pooled_p95
        <= row.pooled_p99
        <= row.pooled_p999
        <= row.latency_ms_max
        for row in result
    )


def test_pooled_p99_is_more_accurate_than_mean_p99(spark, large_data_dir):
    histograms = (
        spark.read.parquet(f"{large_data_dir}/record_latencies.parquet")
        .distinct()
        .filter("record_count > 0")
    )
    totals = aggregate_by(
        histograms, ["job_id", "log_stream"], sent_records="double(sum(record_count))"
    )
    producers = Analysis.of(spark, large_data_dir).producers.dropDuplicates(
        ["log_stream"]
    )
    complete_producers = materialize(
        producers.join(totals, ["log_stream", "sent_records"])
    )
    recorded_p99 = aggregate_by(
        histograms.join(complete_producers, "log_stream", "left_semi"),
        ["job_id"],
        p99="percentile(latency_ms, 0.99, record_count)",
    )
    test_count, pooled_error, mean_error = (
        pooled_latency.estimate_pooled_percentiles(complete_producers, ["job_id"])
        .join(recorded_p99, "job_id")
        .selectExpr(
            "count(*)", "avg(abs(ln(pooled_p99 / p99)))", "avg(abs(ln(mean_p99 / p99)))"
        )
        .first()
    )
    assert test_count > 100
    assert pooled_error < min(0.1, mean_error)


@pytest.fixture(scope="module")
def past_and_later(spark, large_data_dir):
    return models.split_by_time(
        Analysis.of(spark, large_data_dir).facts, insights.FORECAST_START
    )


def test_saturation_forecast_beats_base_rate_on_holdout(past_and_later):
    history, holdout = past_and_later
    forecast = models.forecast_saturation(
        history, holdout.select("job_id", *models.PLANNED_COLUMNS)
    )
    base_rate = history.selectExpr("avg(int(saturated))").first()[0]
    brier_score, baseline_brier_score = (
        forecast.join(holdout, "job_id")
        .selectExpr(
            "avg(pow(probability - int(saturated), 2))",
            f"avg(pow({base_rate} - int(saturated), 2))",
        )
        .first()
    )
    assert brier_score <= 0.85 * baseline_brier_score
    repartitioned_forecast = models.forecast_saturation(history.repartition(3), holdout)
    assert_same_rows(
        repartitioned_forecast.select("job_id", "probability"),
        forecast.select("job_id", "probability"),
    )


def test_latency_forecast_beats_mean_baseline_on_holdout(past_and_later):
    history, holdout = map(models.healthy_tests, past_and_later)
    forecast = models.forecast_latency(
        history, holdout.select("job_id", *models.PLANNED_COLUMNS)
    )
    log_mean = history.selectExpr("avg(ln(latency_ms_p99))").first()[0]
    rmse, baseline_rmse = (
        forecast.join(holdout, "job_id")
        .selectExpr(
            "sqrt(avg(pow(ln(predicted_ms / latency_ms_p99), 2)))",
            f"sqrt(avg(pow({log_mean} - ln(latency_ms_p99), 2)))",
        )
        .first()
    )
    assert rmse <= 0.9 * baseline_rmse


def test_latency_forecast_learns_rare_category_of_high_cardinality_feature(spark):
    # 5000 synthetic broker types with three low-latency tests each, and one with two high-latency tests.
    tests = spark.range(15002, numPartitions=2).selectExpr(
        "IF(id < 15000, concat('type', id div 3), 'rare') AS broker_type",
        "IF(id < 15000, 10D + id % 3, 500D) AS latency_ms_p99",
        "false AS saturated",
        "'' AS producer_props",
        "'t' AS in_cluster_encryption",
    )
    tests = derive(
        tests,
        **{name: "3" for name in models.PLANNED_COLUMNS if name not in tests.columns},
    )
    forecast = models.forecast_latency(
        tests, tests.filter("broker_type IN ('rare', 'type7')")
    )
    assert dict(
        collect_tuples(forecast, "broker_type", "predicted_ms")
    ) == pytest.approx({"rare": 500, "type7": 11}, rel=0.05)


@pytest.mark.parametrize("history_size", [0, 1, 200])
def test_forecasts_handle_unseen_values_and_are_null_only_without_history(
    past_and_later, history_size
):
    history = (
        models.healthy_tests(past_and_later[0]).orderBy("job_id").limit(history_size)
    )
    unseen_df = derive(
        past_and_later[1].limit(1),
        broker_type="'z9huge'",
        num_brokers="int(NULL)",
        in_cluster_encryption="string(NULL)",
        producer_props="'batch.size=many linger.ms=-4'",
        requested_mb_per_sec="1e300",
    )
    probability = models.forecast_saturation(history, unseen_df).first().probability
    latency = models.forecast_latency(history, unseen_df).first().predicted_ms
    if history_size:
        assert 0 <= probability <= 1
        assert 0 < latency < math.inf
    else:
        assert probability is None
        assert latency is None


def test_pending_test_saturation_probability_is_non_decreasing_with_load(
    spark, data_dir
):
    forecast = insights.pending_test_forecast(spark, data_dir)
    pending = control.sweep_progress(spark, data_dir).filter(
        "state = 'pending' AND requested_mb_per_sec > 0"
    )
    assert collect_tuples(forecast, "execution_id", "ordinal") == collect_tuples(
        pending, "execution_id", "ordinal"
    )
    by_load = forecast.groupBy("execution_id", "series_no", "requested_mb_per_sec").avg(
        "probability"
    )
    for lower, higher in pairwise(collect_tuples(by_load, "*")):
        assert lower[:2] != higher[:2] or lower[3] <= higher[3]


def diagnose(spark, readings):
    schema = """job_id bigint, series_no bigint, saturated boolean, cpu_idle_min double, burst_balance_min double,
        shaping_max double, under_replicated_max double"""
    df = make_df(spark, schema, readings)
    tests = derive(
        df.select("job_id", "series_no", "saturated"),
        execution_id="1",
        broker_type="'m5large'",
        num_brokers="2",
        requested_mb_per_sec="40D",
        sent_ratio="0.5D",
    )
    return bottlenecks.diagnose(tests, df.drop("series_no", "saturated"))


def test_bottlenecks_prefer_symptoms_absent_from_series_baseline(spark):
    readings = [
        (0, 1, False, 60, 0, 0, 0),
        (1, 1, True, 30, 0, 5, 2),
        (2, 2, True, 30, 0, 5, 2),
        (3, 2, True, 2, 80, None, 1),
        (4, 2, True, 70, None, None, None),
        (5, 2, True, None, None, None, None),
    ]
    diagnoses = diagnose(spark, readings)
    assert collect_tuples(diagnoses, "job_id", "symptoms", "suspected_limit") == [
        (1, "burst_credits+network_allowance+replication", "network_allowance"),
        (2, "burst_credits+network_allowance+replication", "burst_credits"),
        (3, "cpu+replication", "cpu"),
        (4, "none", "unexplained"),
        (5, "none", "no_metrics"),
    ]
    assert (
        collect_tuples(
            bottlenecks.summarize_diagnoses(diagnoses),
            "tests",
            "sent_mb_per_broker_mean",
        )
        == [(1, 10)] * 5
    )


def test_bottlenecks_match_brute_force_reference(spark):
    def get_symptoms(cpu_idle, burst_balance, shaping, under_replicated):
        flags = [
            cpu_idle is not None and cpu_idle < 10,
            burst_balance is not None and burst_balance < 5,
            shaping,
            under_replicated,
        ]
        return list(
            compress(
                ["cpu", "burst_credits", "network_allowance", "replication"], flags
            )
        )

    rng = random.Random(6)
    readings = [
        (n, n % 60, rng.random() < 0.7, *rng.choices([None, 0, 5, 10], k=4))
        for n in range(300)
    ]
    expected = []
    for job_id, series_no, saturated, *values in readings:
        baseline = {
            name
            for other in readings
            if other[1:3] == (series_no, False)
            for name in get_symptoms(*other[3:])
        }
        fallback = "no_metrics" if values == [None] * 4 else "unexplained"
        if saturated:
            expected.append(
                (
                    job_id,
                    min(
                        get_symptoms(*values),
                        key=lambda name: name in baseline,
                        default=fallback,
                    ),
                )
            )
    assert (
        collect_tuples(diagnose(spark, readings), "job_id", "suspected_limit")
        == expected
    )
