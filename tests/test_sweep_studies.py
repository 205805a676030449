"""Tests for follow-up specs (against a reference implementation), resource usage, exact percentiles and broker state."""

import json
import math
from itertools import product

import pytest

from loadsweep import cli
from loadsweep.operators import broker_state, exact_latency, resource_usage
from loadsweep.plans import follow_ups
from loadsweep.plans.specs import THROUGHPUT_KEY
from loadsweep.queries import QUERIES, sql
from tests.builders import (
    MB,
    PARAMETERS,
    make_analysis,
    at,
    attempt,
    make_final_record,
    make_execution,
    make_df,
    make_full_report,
    job,
    make_log_line,
    generate_log_lines,
    sample,
    make_summary,
)
from tests.support import connect_duckdb, records, collect_tuples, collect_task_metrics


def expand_combinations(parameters):
    """Return the Cartesian product of the options as one dict per test, with the first key varying fastest."""
    return [
        dict(zip(reversed(parameters), options))
        for options in product(*reversed(parameters.values()))
    ]


def reference_follow_up(spec_json, series_no, sustainable_mb, saturated_mb, steps=4):
    lower = sustainable_mb or 0
    upper = 2 * lower if saturated_mb is None else saturated_mb
    loads = sorted(
        {
            mb
            for i in range(1, steps + 1)
            if (mb := math.floor(lower + (upper - lower) * i / steps)) > lower
        }
    )
    if not loads:
        return None
    spec = json.loads(spec_json)
    parameters = spec["test_specification"]["parameters"]
    series_parameters = dict(
        list(parameters.items())[list(parameters).index(THROUGHPUT_KEY) + 1 :]
    )
    parameters |= {
        key: [option]
        for key, option in expand_combinations(series_parameters)[series_no].items()
    } | {THROUGHPUT_KEY: loads}
    tests = expand_combinations(parameters)
    action = "extend" if saturated_mb is None else "refine"
    return (
        action,
        lower,
        upper,
        loads,
        len(tests),
        sum(test["duration_sec"] for test in tests),
        spec,
        [*parameters],
    )


def to_follow_up_tuple(row):
    *values, spec_json = list(row.values())[2:]
    return (
        *values,
        json.loads(spec_json),
        list(json.loads(spec_json)["test_specification"]["parameters"]),
    )


def test_follow_ups_match_reference_implementation(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        limits = connection.sql(sql.build_statement("max_sustainable_throughput"))
        limits_with_specs = limits.join(connection.view("executions"), "execution_id")
        series = limits_with_specs.select(
            "execution_id, input, series_no, sustainable_mb, first_saturated_mb"
        ).fetchall()
    expected = {
        (row[0], row[2]): reference
        for row in series
        if (reference := reference_follow_up(*row[1:]))
    }
    proposed = QUERIES["follow_up_sweeps"](spark, data_dir)
    assert [dtype for _, dtype in proposed.dtypes[3:8]] == [
        "double",
        "double",
        "array<double>",
        "bigint",
        "bigint",
    ]
    assert {action for action, *_ in expected.values()} == {"refine", "extend"}
    assert {
        (row["execution_id"], row["series_no"]): to_follow_up_tuple(row)
        for row in records(proposed)
    } == expected


def test_follow_up_preserves_special_characters_key_order_and_deeply_nested_condition(
    spark,
):
    condition = "sent_div_requested_mb_per_sec"
    for _ in range(600):
        condition = {"less-than": [condition, 0.5]}
    parameters = {
        "duration_sec": [],
        'a "b"\\': [None, {"z": [1]}],
        **PARAMETERS,
        "zone": ["é", "$1\u0001", 3],
    }
    parameters |= {"duration_sec": [60, 90], "num_producers": [2, 4]}
    test_spec = {
        "note": None,
        "parameters": parameters,
        "skip_remaining_throughput": condition,
    }
    spec_json = json.dumps(
        {"zeta": "x", "test_specification": test_spec, "alpha": [1.5]}
    )
    limits = [
        (1, 3, 10.5, 13.0),
        (1, 4, 8.0, None),
        (1, 0, None, 2.5),
        (1, 1, 20.0, 10.0),
        (1, 2, 7.0, 7.9),
    ]
    schema = "execution_id bigint, series_no bigint, sustainable_mb double, first_saturated_mb double"
    loads = follow_ups.compute_next_loads(make_df(spark, schema, limits), steps=3)
    rows = records(
        follow_ups.build_follow_up_specs(
            loads,
            make_analysis(spark, executions=[make_execution(input=spec_json)]).specs,
        )
    )
    assert {row["series_no"]: to_follow_up_tuple(row) for row in rows} == {
        limit[1]: reference_follow_up(spec_json, *limit[1:], steps=3)
        for limit in limits[:3]
    }
    assert list(json.loads(rows[0]["spec_json"])) == [
        "zeta",
        "test_specification",
        "alpha",
    ]


def test_plan_sweeps_accepts_propose_sweeps_output(spark, tiny_data_dir, tmp_path):
    cli.main(
        [
            "propose-sweeps",
            "--data",
            tiny_data_dir,
            "--output",
            str(tmp_path / "next"),
            "--steps",
            "2",
        ]
    )
    cli.main(
        [
            "plan-sweeps",
            "--specs",
            str(tmp_path / "next" / "specs"),
            "--output",
            str(tmp_path / "planned"),
        ]
    )
    proposed, plan = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("next/follow_ups", "planned/plan")
    )
    expected_totals = proposed.selectExpr(
        "count(*)", "sum(tests)", "sum(test_seconds)"
    ).first()
    assert expected_totals[0] > 0
    assert (
        plan.selectExpr(
            "count(DISTINCT execution_id)", "count(*)", "sum(duration_sec)"
        ).first()
        == expected_totals
    )


def test_sweep_duration_is_split_into_test_depletion_and_idle_time(spark):
    def make_attempt(job_id, idx, start, stop):
        return attempt(
            job_id, idx, started_at=start and at(start), stopped_at=stop and at(stop)
        )

    sweeps = [
        make_execution(1, stop_ts=None, described_at=at(100)),
        make_execution(2, stop_ts=at(-5)),
    ]
    jobs = [
        job(1),
        job(2, command="deplete-credits"),
        job(3, command="other"),
        job(4, execution_id=2),
    ]
    test_attempts = [
        make_attempt(1, 0, 20, 40),
        make_attempt(1, 1, 40, 50.5),
        make_attempt(1, 2, 90, None),
        make_attempt(1, 3, 70, 60),
        make_attempt(1, 4, None, 99),
    ]
    other_attempts = [
        make_attempt(2, 0, -30, 25),
        make_attempt(2, 1, 95, 300),
        make_attempt(3, 0, 1, 99),
        make_attempt(4, 0, 1, 9),
    ]
    tables = make_analysis(
        spark,
        executions=sweeps,
        test_jobs=jobs,
        job_attempts=test_attempts + other_attempts,
    ).tables
    usage = resource_usage.compute_sweep_usage(
        tables["executions"], tables["test_jobs"], tables["job_attempts"]
    )
    active_sweep, empty_sweep = collect_tuples(usage, "*")
    assert active_sweep == (
        1,
        100,
        40.5,
        20,
        39.5,
        pytest.approx(81 / 3600),
        pytest.approx(60 / 3600),
        2,
        at(20),
    )
    assert empty_sweep == (2, 0, 0, 0, 0, 0, 0, 0, None)


def test_exact_percentiles_capture_tail_latency_missed_by_averaging(spark):
    bins = [
        (1, "s1-0", 2, 5_000_000_000),
        (1, "s1-1", 2, 4_900_000_000),
        (1, "s1-1", 900, 100_000_000),
    ] * 2
    bins += [(9, "unlisted", 1000, 1), (2, "s2-0", 5, 0), (2, "s2-0", 6, None)]
    final_records = [
        make_final_record(test_summary=make_summary(p99=p99)) for p99 in (2, 900, 7777)
    ]
    analysis = make_analysis(
        spark,
        record_latencies=bins,
        test_jobs=[job(1, num_producers=3), job(2)],
        job_attempts=[attempt(1, 0), attempt(1, 1), attempt(1, 2), attempt(2)],
        log_lines=[
            make_log_line(stream, 1, text)
            for stream, text in zip(("s1-0", "s1-1", "s2-0"), final_records)
        ]
        + [
            make_log_line("s1-2", 1, make_final_record(test_summary=make_full_report()))
        ],
    )
    latencies = analysis.latency_histograms, analysis.reported_latencies
    columns = [
        "producers",
        "records",
        "latency_ms_p99",
        "latency_ms_p999",
        "latency_ms_max",
        "reported_p99",
    ]
    assert collect_tuples(
        exact_latency.compute_percentiles_per_test(*latencies), "job_id", *columns
    ) == [
        (None, 3, 10**10 + 1, 900, 900, 1000, 451),
        (1, 2, 10**10, 2, 900, 900, 451),
        (9, 1, 1, 1000, 1000, 1000, None),
    ]
    series_percentiles = exact_latency.compute_percentiles_per_group(
        *latencies, analysis.tables["test_jobs"], ["series_id"]
    )
    assert collect_tuples(series_percentiles, "series_id", *columns) == [
        (7, 2, 10**10, 2, 900, 900, 451)
    ]
    assert exact_latency.compute_percentiles_per_test(
        latencies[0].limit(0), latencies[1]
    ).isEmpty()


def test_progress_line_joins_latest_sample_per_broker_within_five_minutes(spark):
    def make_idle_sample(broker, seconds, percent):
        return sample(broker, seconds, percent / MB, "CpuIdle")

    bytes_in_samples = [
        sample(1, 50, 9),
        sample(1, 300, 2, delay=1e6),
        sample(1, 300.000001, 50),
        sample(2, 0, 3),
    ]
    ignored_samples = [
        sample(3, -0.000001, 70),
        sample(2, 200, float("nan")),
        sample(None, 200, 80),
    ]
    analysis = make_analysis(
        spark,
        executions=[make_execution(), make_execution(2, "unknown")],
        test_jobs=[job(1), job(2, execution_id=2)],
        job_attempts=[attempt(1), attempt(2)],
        log_lines=[
            make_log_line(stream, 1, make_full_report(), 300)
            for stream in ("s1-0", "s1-0", "s2-0", "foreign")
        ],
        broker_metrics=[
            *bytes_in_samples * 2,
            *ignored_samples,
            make_idle_sample(5, 10, 20),
            make_idle_sample(4, 20, 20),
            make_idle_sample(1, 5, 1),
            make_idle_sample(1, 6, 30),
        ],
    )
    columns = [
        "job_id",
        "brokers",
        "sample_ts",
        "broker_mb_in",
        "cpu_idle_min",
        "busiest_broker",
    ]
    unmatched_row = (2, 0, None, None, None, None)
    assert collect_tuples(analysis.progress_with_brokers(), *columns) == [
        (1, 4, at(300), 5, 20, 4),
        unmatched_row,
    ]
    assert collect_tuples(analysis.progress_with_brokers(60), *columns) == [
        (1, 1, at(300), 2, None, None),
        unmatched_row,
    ]


def test_progress_join_memory_does_not_scale_with_broker_count(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    lines = generate_log_lines(session, 200_000, message=f"'{make_full_report()}'")
    jobs = make_df(session, "test_jobs", [job(1)])
    attempts = make_df(session, "job_attempts", [attempt(1)])
    cluster_names = make_df(
        session, "execution_id bigint, cluster_name string", [(1, "cluster")]
    )

    def measure_peak_memory(num_brokers):
        series = list(product(range(num_brokers), ("BytesInPerSec", "CpuIdle")))
        samples = [
            sample(broker, seconds, 1, metric)
            for broker, metric in series
            for seconds in (0, 100_000)
        ]
        samples = make_df(session, "broker_metrics", samples)
        actual = []
        states = broker_state.progress_with_brokers(
            jobs, attempts, cluster_names, lines, samples, 100_000
        )
        state_counts = states.groupBy(
            "brokers", "broker_mb_in", "busiest_broker"
        ).count()
        task_metrics = collect_task_metrics(
            session,
            tmp_path / str(num_brokers),
            lambda: actual.extend(collect_tuples(state_counts, "*")),
        )
        assert actual == [(num_brokers, num_brokers, 0, 20_000)]
        return task_metrics["most_memory"]

    assert measure_peak_memory(40) < 1.5 * measure_peak_memory(1)
