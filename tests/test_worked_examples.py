"""Query tests on small synthetic datasets with hand-computed expected results."""

import pyarrow.parquet as pq
import pytest

from loadsweep.operators import configurations, facts
from loadsweep.queries import QUERIES
from loadsweep.sources.schemas import TABLE_SCHEMAS
from tests.builders import (
    MB,
    PARAMETERS,
    STACK,
    make_arrow_table,
    at,
    attempt,
    make_final_record,
    make_command,
    make_execution,
    make_df,
    job,
    make_log_line,
    make_metric_lines,
    sample,
    make_spec,
    make_spec_with_overrides,
    stream,
    make_summary,
    make_topic,
)
from tests.support import collect_tuples


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that writes the given rows and a default stack to Parquet, then runs a query."""

    def run_query(query_name, **tables):
        for table, rows in {
            "stacks": [(STACK, "logs", "cluster", at(0))],
            **tables,
        }.items():
            pq.write_table(
                make_arrow_table(TABLE_SCHEMAS[table], rows),
                tmp_path / f"{table}.parquet",
            )
        return QUERIES[query_name](spark, str(tmp_path))

    return run_query


def test_consumer_group_balance_compares_consumed_to_produced_including_retries(query):
    attempts = [attempt(1, idx) for idx in range(5)] + [
        attempt(1, 3, attempt=1, log_stream="retry")
    ]
    lines = [
        *stream("s1-0", make_command(), make_summary()),
        *stream("s1-1", make_command(), make_summary()),
    ]
    for stream_name, lag in [("s1-2", 4), ("retry", 9), ("s1-4", "NaN")]:
        lines += stream(stream_name, make_command("consumer"), *make_metric_lines(lag))
    jobs = [job(1, num_producers=2, num_groups=2, group_size=2)]
    balance_df = query(
        "consumer_group_balance",
        executions=[make_execution()],
        test_jobs=jobs,
        job_attempts=attempts,
        log_lines=lines,
    )
    assert collect_tuples(balance_df, "*") == [
        (1, 0, 2, 2, 1800, 2000, 0.9, 9, True),
        (1, 1, 1, 2, 900, 2000, 0.45, None, False),
    ]


def test_broker_load_window_includes_first_start_and_excludes_last_stop(query):
    samples = [
        sample(1, -1, 99),
        *[sample(1, 0, 2)] * 2,
        sample(1, 89, 4, delay=9000),
        sample(1, 90, 99),
        sample(2, 5, 10),
        sample(2, 6, float("nan")),
        sample(None, 5, 99),
        sample(3, 5, 40 / MB, "CpuIdle"),
        sample(3, 5, 7 / MB, "PpsAllowanceExceeded"),
    ]
    load_df = query(
        "broker_load_per_test",
        executions=[make_execution(1), make_execution(2, stack="unknown")],
        test_jobs=[job(1), job(2, execution_id=2), job(3)],
        job_attempts=[
            attempt(1),
            attempt(1, attempt=1, stopped_at=at(90)),
            attempt(2),
            attempt(3, stopped_at=None),
        ],
        broker_metrics=samples,
    )
    assert collect_tuples(load_df, "*") == [
        (1, at(0), at(90), 3, 13, 40, None, None, 7),
        (2, at(0), at(60), 0, None, None, None, None, None),
    ]


def test_top_configurations_keeps_ties_at_rank_ten(query):
    throughputs = [20, 19, 18, 17, 16, 15, 14, 13, 13, 5, 5, 4]
    lines = [
        row
        for n, mb in enumerate(throughputs)
        for row in stream(
            f"s{n}", make_command(on=make_topic(n)), make_summary(float(mb))
        )
    ]
    execution = make_execution(
        input=make_spec_with_overrides(cluster_throughput_mb_per_sec=list(range(1, 13)))
    )
    top_rows = collect_tuples(
        query("top_configurations", executions=[execution], log_lines=lines),
        "place",
        "assured_mb",
    )
    assert (top_rows[0], top_rows[7:]) == (
        (1, 40),
        [(8, 26), (8, 26), (10, 10), (10, 10)],
    )


def test_replication_cost_counts_unthrottled_tests_with_zero_storage(query):
    spec_json = make_spec_with_overrides(
        cluster_throughput_mb_per_sec=[10, 10, 0, -1], replication_factor=[3, 4]
    )
    executions = [
        make_execution(1, input=spec_json),
        make_execution(
            2,
            "bare",
            input=make_spec_with_overrides(cluster_throughput_mb_per_sec=[-1]),
        ),
    ]
    assert collect_tuples(query("replication_cost", executions=executions), "*") == [
        (1, 3, 4, 2, 2, 1200, 3600, True),
        (1, 4, 4, 2, 3, 1200, 4800, False),
        (2, 3, 1, 1, 2, 0, 0, None),
    ]


def test_plan_feasibility_uses_strict_comparisons_and_defaults_for_missing_host_resources(
    query,
):
    spec_json = make_spec_with_overrides(
        cluster_throughput_mb_per_sec=[10], num_producers=[8]
    )
    hosts = [(7, 2048, 4), (6, 2047, 3), (None, None, None)]
    runs = [(n, 1, "small", at(0), spec_json, *host) for n, host in enumerate(hosts)]
    assert collect_tuples(query("plan_feasibility", local_runs=runs), "*") == [
        (0, 1, 2048, 14, False, False, False, False),
        (1, 1, 2048, 14, True, True, True, True),
        (2, 1, 2048, 14, False, False, True, None),
    ]


def test_depletion_plan_requires_numeric_upper_threshold_and_timeout(query):
    def make_depletion_execution(execution_id, upper, lower, timeout_hours):
        thresholds = {
            "upper_threshold": {"mb_per_sec": upper},
            "lower_threshold": {"mb_per_sec": lower},
        }
        parameters = {**PARAMETERS, "cluster_throughput_mb_per_sec": [10]}
        spec_json = make_spec(
            parameters,
            depletion_configuration={
                **thresholds,
                "approximate_timeout_hours": timeout_hours,
            },
        )
        return make_execution(execution_id, input=spec_json)

    configs = [(50, 70, 0.0125), (50, "9", 1), ("50", 9, 1), (50, 9, None)]
    executions = [
        make_depletion_execution(n, *config) for n, config in enumerate(configs, 1)
    ]
    assert collect_tuples(
        query("depletion_plan", executions=executions).drop("test_index"), "*"
    ) == [
        (1, 0, -1, 1, 2147483647, 45, 4, 50, 70),
        (2, 0, -1, 1, 2147483647, 3600, 4, 50, None),
    ]


def test_statuses_are_counted_for_listed_executions_only(query):
    executions = [
        make_execution(1),
        make_execution(2, start_ts=at(9)),
        make_execution(3, status=None),
        make_execution(4, "deleted", status="FAILED"),
        make_execution(5, execution_arn="no colon"),
        make_execution(6, execution_arn=None, saved_stack_name=STACK),
    ]
    assert collect_tuples(
        query("execution_status_counts", executions=executions), "*"
    ) == [
        (None, "SUCCEEDED", 1, at(0)),
        ("deleted", "FAILED", 1, at(0)),
        (STACK, None, 1, at(0)),
        (STACK, "SUCCEEDED", 2, at(9)),
    ]


def test_frequent_errors_deduplicates_lines_and_masks_numbers(query):
    messages = [
        "TimeoutException after 120 ms",
        "TimeoutException after 7 ms",
        "disk error 1.5",
        "Error 3",
        None,
    ]
    lines = [
        (1, "producer", n, message, at(n)) for n, message in enumerate(messages, 1)
    ]
    assert collect_tuples(query("frequent_errors", console_lines=lines * 2), "*") == [
        ("TimeoutException after # ms", 2, 3),
        ("disk error #.#", 1, 3),
    ]


def test_peak_intake_sums_broker_peaks_and_breaks_ties_by_latest_period(query):
    samples = [
        sample(1, 0, 2),
        sample(1, 299, 5),
        sample(2, 10, 3),
        sample(1, 300, 8),
        sample(1, 900, 1),
    ]
    assert collect_tuples(
        query("cluster_peak_intake", broker_metrics=samples), "*"
    ) == [("cluster", 3, 8, at(300), 1, at(900))]


def test_topic_cleanup_marks_only_test_and_depletion_topics_as_managed(query):
    depletion_topic = "test-id-1--throughput-series-id-2--depletion"
    stream_topics = [
        ("a", make_topic()),
        ("a", make_topic()),
        ("b", make_topic()),
        ("c", depletion_topic),
        ("d", "orders--depletion"),
    ]
    lines = [
        make_log_line(stream_name, n, make_command(on=topic))
        for n, (stream_name, topic) in enumerate(stream_topics, 1)
    ]
    lines += [
        make_log_line("e", 1, "producer-perf-test.sh --topic"),
        make_log_line("f", 1, "topics.sh --topic other"),
    ]
    assert collect_tuples(
        query("topic_cleanup", log_lines=lines).drop("log_group"), "*"
    ) == [
        ("orders--depletion", False, "foreign", 1, at(5)),
        (depletion_topic, True, "depletion", 1, at(4)),
        (make_topic(), True, "test", 2, at(3)),
    ]


def test_stop_condition_is_invalid_when_malformed_or_ratio_is_missing(query):
    conditions = {
        1: {"at-most": [1, 2]},
        2: {"less-than": ["sent_div_requested_mb_per_sec", 1]},
    }
    jobs = [
        job(1),
        job(2),
        job(3),
        job(4, execution_id=2),
        job(5, execution_id=2, requested_mb_per_sec=-1.0),
    ]
    invalid_df = query(
        "invalid_stop_conditions",
        executions=[
            make_execution(n, input=make_spec(skip_remaining_throughput=condition))
            for n, condition in conditions.items()
        ],
        test_jobs=jobs,
        job_attempts=[attempt(n) for n in range(1, 6)],
        log_lines=[
            make_log_line(f"s{n}-0", 1, make_final_record()) for n in range(2, 6)
        ],
    )
    assert collect_tuples(invalid_df, "*") == [(1, 2, 2), (2, 1, 5)]


def test_local_chart_points_breaks_ties_by_test_id_and_groups_unplanned_tests_separately(
    query,
):
    run = {
        "run_id": 1,
        "spec": make_spec_with_overrides(cluster_throughput_mb_per_sec=[4, 16, -1]),
    }
    files = [
        (1, f"test-{n}-producer-0.log", at(0), make_summary(mb))
        for n, mb in [(1, 8.0), (2, 8.0), (3, 2.0), (9, 1.0)]
    ]
    points_df = query("local_chart_points", local_runs=[run], log_files=files)
    assert collect_tuples(
        points_df,
        "test_id",
        "num_groups",
        "point_no",
        "requested_mb_per_sec",
        "efficiency",
    ) == [
        (1, 1, 2, 4, 2),
        (2, 1, 3, 16, 0.5),
        (3, 1, 1, -1, 0),
        (9, None, 1, None, None),
    ]


def test_failed_test_report_selects_earliest_failed_worker(query):
    attempts = [
        attempt(1, 0, status="FAILED", stopped_at=at(1)),
        attempt(1, 0, attempt=1, log_stream="retry"),
        attempt(1, 1, status="FAILED", stopped_at=None),
        attempt(1, 2, status="FAILED", stopped_at=at(9)),
        attempt(1, 3, status="FAILED", stopped_at=at(9)),
        attempt(2, status="FAILED", log_stream=None, stopped_at=None),
        attempt(3, status="failed"),
    ]
    report_df = query(
        "failed_test_report",
        executions=[make_execution(status="FAILED")],
        test_jobs=[job(1), job(2, execution_id=8), job(3)],
        job_attempts=attempts,
        log_lines=stream(
            "s1-2", "starting", " out of memory ", " \t", None, make_final_record()
        )
        * 2,
    )
    assert collect_tuples(report_df, "*") == [
        (1, 1, "FAILED", 3, 2, "consumer", "s1-2", at(9), 5, " out of memory "),
        (2, 8, None, 1, 0, "producer", None, None, 0, None),
    ]


def test_flat_test_parameters_flattens_all_option_types_and_keeps_last_duplicate_key(
    query,
):
    nested_option = 7
    for _ in range(450):
        nested_option = {"d": nested_option}
    tuning = {
        "z": {"b": 1, "empty": {}, "no": None},
        "z.b": 2.5,
        "on": True,
        "list": [1, {"y": "a", "x": 2}],
    }
    spec_json = make_spec_with_overrides(
        client_props=[{"producer": "acks=1 flag acks=a=b", "consumer": " x= "}],
        tuning=["other", {**tuning, "quoted": "8", "braces": "{}"}],
        replication_factor_min=[1, 2],
        unnamed=[1],
        deep=[nested_option],
        **{"producer.acks": ["lost"], "broker_type": ["lost"]},
    )
    topic = f"{make_topic()}--tuning-1--replication-fac-1--deep-0--producer-acks-0--broker-type-0"
    flattened_df = query(
        "flat_test_parameters",
        executions=[make_execution(input=spec_json)],
        log_lines=stream("s", make_command(on=topic)),
    )
    rows = collect_tuples(flattened_df, "parameter", "number_value", "text_value")
    assert {name: text for name, number, text in rows if number is None} == {
        "client_props.producer": "acks=1 flag acks=a=b",
        "client_props.consumer": " x= ",
        "producer.acks": "a=b",
        "consumer.x": "",
        "tuning.on": "true",
        "tuning.list": '[1,{"y":"a","x":2}]',
        "tuning.quoted": "8",
        "tuning.braces": "{}",
        "cluster_id": "trial",
        "broker_type": "m5large",
        "in_cluster_encryption": "t",
        "broker_version": "331",
    }
    numeric_values = {name: number for name, number, text in rows if text is None}
    assert len(rows) == 12 + len(numeric_values) == 28
    expected = {
        "tuning.z.b": 2.5,
        "replication_factor": 3,
        "replication_factor_min": 2,
        "deep" + ".d" * 450: 7,
    }
    assert (
        numeric_values.items()
        >= {**expected, "consumer_groups.size": 2, "throughput_series_id": 7}.items()
    )


def test_recommends_smallest_cluster_whose_lower_median_meets_target(spark):
    schema = """execution_id int, series_no int, ordinal int, saturated boolean, requested_mb_per_sec double,
        mb_per_sec_sum double, replication_factor int, num_groups int, acks string, num_brokers int,
        broker_type string"""
    series = [
        (3, "m5large", 60),
        (3, "m5large", 500),
        (6, "m5large", 130),
        (3, "m5xlarge", 130),
    ]
    series += [(3, "m54xlarge", 300), (1, "t3small", 900)]
    rows = [
        (1, n, 0, False, mb, mb, 3, 0, None, num_brokers, broker_type)
        for n, (num_brokers, broker_type, mb) in enumerate(series)
    ]
    assert collect_tuples(
        facts.recommend_cluster_sizes(make_df(spark, schema, rows)).drop(
            "replication_factor", "num_groups"
        ),
        "*",
    ) == [
        (None, 50, 4, 3, "m5large", 60, 2),
        (None, 120, 3, 3, "m5xlarge", 130, 1),
        (None, 300, 1, 3, "m54xlarge", 300, 1),
        (None, 600, 0, None, None, None, None),
    ]


def test_pareto_frontier_keeps_non_dominated_points_including_ties(spark):
    schema = """requested_mb_per_sec double, latency_ms_p99_mean double, sent_div_requested_mb_per_sec double,
        brokers string, replication_factor int, num_groups int"""
    points = [
        (10, 1, 1),
        (10, 6, 1),
        (20, 5, 1),
        (30, 5, 1),
        (30, 5, 0.995),
        (30, 7, 1),
        (40, 9, 1),
        (50, 1, 0.99),
    ]
    frontier_df = configurations.find_pareto_frontier(
        make_df(spark, schema, [(*point, "3 small", 3, 0) for point in points])
    )
    assert collect_tuples(frontier_df, "requested_mb_per_sec", "rivals_beaten") == [
        (10, 1),
        (30, 3),
        (30, 3),
        (40, 0),
    ]
