"""Tests that the analyses recover known effects from synthetic load test results."""

import math

import pytest

from loadsweep.operators import facts, models
from tests.builders import make_df
from tests.support import collect_tuples

SCHEMA = """execution_id bigint, series_no bigint, ordinal bigint, stack_name string, broker_type string,
    num_brokers int, requested_mb_per_sec double, num_producers int, num_groups int, group_size int,
    num_partitions int, record_size_byte int, replication_factor int, duration_sec int, acks string,
    batch_size string, linger_ms string, saturated boolean, mb_per_sec_sum double, latency_ms_p99 double"""


def make_finished_test(**overrides):
    return {
        "execution_id": 1,
        "series_no": 0,
        "saturated": False,
        "mb_per_sec_sum": 10.0,
        **overrides,
    }


def test_setting_effects_compare_only_otherwise_identical_tests(spark):
    rows = [
        make_finished_test(acks="1", num_partitions=6, latency_ms_p99=10.0),
        make_finished_test(acks="all", num_partitions=6, latency_ms_p99=20.0),
        make_finished_test(acks=None, num_partitions=6, latency_ms_p99=99.0),
        make_finished_test(
            acks="1", num_partitions=30, latency_ms_p99=5.0, mb_per_sec_sum=20.0
        ),
        make_finished_test(execution_id=2, acks="1", latency_ms_p99=1.0),
        make_finished_test(execution_id=2, acks="all", latency_ms_p99=8.0),
        make_finished_test(execution_id=3, acks="0", latency_ms_p99=1.0),
    ]
    assert collect_tuples(
        facts.compute_setting_effects(make_df(spark, SCHEMA, rows)), "*"
    ) == [
        ("acks", "1", "all", 2, pytest.approx(4), pytest.approx(1)),
        ("num_partitions", "30", "6", 1, pytest.approx(2), pytest.approx(0.5)),
    ]


def test_latency_fit_recovers_exact_curve_from_unsaturated_tests(spark):
    rows = [
        make_finished_test(
            requested_mb_per_sec=mb, latency_ms_p99=5 * math.exp(mb / 20)
        )
        for mb in (10.0, 20.0, 40.0)
    ]
    rows += [
        make_finished_test(
            requested_mb_per_sec=50.0, latency_ms_p99=9000.0, saturated=True
        )
    ]
    rows += [
        make_finished_test(series_no=1, requested_mb_per_sec=mb, latency_ms_p99=mb)
        for mb in (1.0, 2.0, 2.0)
    ]
    [fit] = collect_tuples(models.fit_latency_curves(make_df(spark, SCHEMA, rows)), "*")
    assert fit == pytest.approx((1, 0, 3, 40, 5, 5 * math.e**2, 1))


def test_stack_latency_effects_control_for_workload_mix(spark):
    run_counts = {
        ("slow", "0"): 3,
        ("slow", "all"): 1,
        ("fast", "0"): 1,
        ("fast", "all"): 3,
    }
    factors = {"slow": 2.0, "fast": 1.0, "0": 1.0, "all": 100.0}
    rows = [
        make_finished_test(
            stack_name=stack, acks=acks, latency_ms_p99=factors[stack] * factors[acks]
        )
        for (stack, acks), count in run_counts.items()
        for _ in range(count)
    ]
    estimates = dict(
        collect_tuples(
            models.estimate_stack_latency_effects(make_df(spark, SCHEMA, rows)),
            "stack_name",
            "latency_factor",
        )
    )
    assert estimates["slow"] / estimates["fast"] == pytest.approx(2, rel=1e-4)


def test_broker_size_scaling_is_per_broker_and_excludes_unsaturated_series(spark):
    series = [
        ("m5large", 3, 30.0, True),
        ("m54xlarge", 6, 240.0, True),
        ("m5xlarge", 3, 900.0, False),
    ]
    rows = [
        make_finished_test(
            series_no=n, ordinal=step, broker_type=broker_type, num_brokers=num_brokers
        )
        | {"requested_mb_per_sec": mb + step, "saturated": saturates and step == 1}
        for n, (broker_type, num_brokers, mb, saturates) in enumerate(series)
        for step in (0, 1)
    ]
    scaling = facts.compute_broker_size_scaling(make_df(spark, SCHEMA, rows))
    assert collect_tuples(scaling, "size_rank", "mb_per_broker_mean", "gain") == [
        (0, 10, None),
        (4, 40, 4),
    ]
