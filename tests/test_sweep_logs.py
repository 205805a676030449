"""Tests for deriving worker and configuration statistics from executions and log lines."""

import pytest

from loadsweep.operators import configurations, execution_logs, executions, workers
from tests.builders import (
    AS_OF,
    STACK,
    make_analysis,
    at,
    make_command,
    make_execution,
    make_df,
    make_full_report,
    make_log_line,
    make_metric_line,
    make_metric_lines,
    make_spec_with_overrides,
    stream,
    make_summary,
    make_topic,
)
from tests.support import assert_same_rows, collect_tuples


def test_details_resolve_listed_running_and_saved_executions(spark):
    rows = [
        make_execution(1),
        make_execution(
            2, stack="gone--b--6-m5xlarge-100-f-280-250", status="RUNNING", stop_ts=None
        ),
        make_execution(
            3,
            execution_arn=None,
            status=None,
            saved_stack_name=STACK,
            saved_log_group="kept",
        ),
        make_execution(4, stack="bare3-m5large-800-t-331"),
    ]
    details = make_analysis(spark, executions=rows).details
    columns = [
        "execution_id",
        "log_group",
        "end_ts",
        "requery",
        "cluster_id",
        "provisioned_throughput",
    ]
    assert collect_tuples(details, *columns) == [
        (1, "logs", at(3600), False, "trial", 0),
        (2, None, AS_OF, True, "gone--b", 250),
        (3, "kept", at(3600), False, "trial", 0),
        (4, None, at(3600), False, None, 0),
    ]


def test_reusable_details_resolve_after_stack_deletion(spark):
    analysis = make_analysis(
        spark,
        executions=[
            make_execution(1),
            make_execution(2, status="RUNNING", stop_ts=None),
        ],
    )
    saved_details = executions.build_reusable_details(
        analysis.details, analysis.tables["executions"]
    )
    assert collect_tuples(
        saved_details.filter("execution_arn IS NOT NULL"), "execution_id"
    ) == [(2,)]
    restored_details = executions.details(
        saved_details.select(analysis.tables["executions"].columns),
        make_df(spark, "stacks", []),
        AS_OF,
    )
    assert_same_rows(
        restored_details.filter("execution_id = 1"),
        analysis.details.filter("execution_id = 1"),
    )


def test_upsert_keeps_latest_record_and_prefers_update_on_tie(spark):
    existing = make_df(
        spark, "executions", [make_execution(n, status="RUNNING") for n in (1, 2, 3)]
    )
    updates = [
        make_execution(1, described_at=at(3999)),
        make_execution(2),
        make_execution(2),
        make_execution(4, status="RUNNING"),
    ]
    report = executions.build_refresh_report(
        executions.apply_updates(existing, make_df(spark, "execution_updates", updates))
    )
    assert collect_tuples(report, "execution_id", "change", "requery") == [
        (1, "kept", True),
        (2, "updated", False),
        (3, "kept", True),
        (4, "inserted", True),
    ]


def test_lines_join_to_all_overlapping_executions_at_second_precision(spark):
    rows = [
        make_execution(1, start_ts=at(10.9), stop_ts=at(20.1)),
        make_execution(2, start_ts=at(20), stop_ts=None),
    ]
    lines = [
        make_log_line("s", n, make_summary(), seconds)
        for n, seconds in enumerate([9.99, 10.0, 20.99, 21.0, 10**7])
    ]
    analysis = make_analysis(
        spark,
        executions=rows,
        log_lines=[*lines, *lines, make_log_line("s", 9, make_full_report(), 15)],
    )
    execution_lines = execution_logs.extract_execution_lines(
        analysis.tables["log_lines"], analysis.details
    )
    assert collect_tuples(execution_lines, "execution_id", "line_no") == [
        (1, 1),
        (1, 2),
        (2, 2),
        (2, 3),
        (2, 4),
    ]


@pytest.mark.parametrize(("limit", "truncated"), [(5, True), (12, False)])
def test_first_lines_limit_counts_distinct_lines_across_minutes(
    spark, limit, truncated
):
    lines = stream("b", *[make_summary()] * 6) + stream("a", *[make_summary()] * 6) * 2
    analysis = make_analysis(spark, executions=[make_execution()], log_lines=lines)
    first_lines = execution_logs.get_first_lines(
        analysis.tables["log_lines"], analysis.details, limit
    )
    expected = [(n + 1, "ab"[n % 2], n // 2 + 1, truncated) for n in range(limit)]
    assert (
        collect_tuples(first_lines, "line_rank", "log_stream", "line_no", "truncated")
        == expected
    )


@pytest.fixture(scope="module")
def mixed(spark):
    consumer_command = make_command("consumer")
    lines = [
        *stream("producer", make_command(), make_summary(1.0), make_summary(5.0), None)
        * 2,
        *stream(
            "consumer",
            consumer_command,
            *make_metric_lines(lag="NaN"),
            make_metric_line("records-consumed-total", 1),
        ),
        *stream("untimed", make_command("consumer", options=""), *make_metric_lines()),
        *stream("single_line", make_command()) * 3,
        *stream("no_command", make_summary(), make_command(), make_summary()),
        *stream(
            "bad_topic", make_command(on=make_topic(load_position=2)), make_summary()
        ),
        *stream(
            "bad_summary",
            make_command(),
            make_summary(),
            make_summary().replace("5.0", "5,0"),
        ),
        *stream(
            "missing_metric",
            consumer_command,
            *make_metric_lines()[:4],
            make_metric_line("records-lag-max", 1, "client-id=c, partition=0"),
        ),
        make_log_line("bad_spec", 1, make_command(), 5000),
        make_log_line("bad_spec", 2, make_summary(), 5001),
    ]
    bad_spec_execution = make_execution(
        2, start_ts=at(4000), stop_ts=at(6000), input="{"
    )
    return make_analysis(
        spark, executions=[make_execution(), bad_spec_execution], log_lines=lines
    )


def test_producer_stats_use_last_summary(mixed):
    stats = collect_tuples(
        mixed.producers,
        "log_stream",
        "test_id",
        "requested_mb_per_sec",
        "sent_mb_sec",
        "duration_ratio",
    )
    assert stats == [("producer", 5, 10, 5, 1)]


def test_consumer_stats_use_first_line_of_each_metric(mixed):
    columns = [
        "log_stream",
        "consumed_mb",
        "consumed_records",
        "records_lag_max",
        "duration_ratio",
    ]
    assert collect_tuples(mixed.consumers, *columns) == [
        ("consumer", 8, 900, None, 2),
        ("untimed", 8, 900, 4, None),
    ]


def test_invalid_streams_are_skipped_with_reason(mixed):
    skipped = workers.skipped_streams(
        workers.summarize_streams(mixed.worker_lines, with_line_count=True), mixed.specs
    )
    line_counts = {
        "single_line": 1,
        "no_command": 3,
        "bad_topic": 2,
        "bad_summary": 3,
        "missing_metric": 5,
        "bad_spec": 2,
    }
    assert collect_tuples(skipped, "log_stream", "reason", "line_count") == sorted(
        (name, name, n) for name, n in line_counts.items()
    )


def test_decodes_non_standard_spec_keys(spark):
    spec_json = make_spec_with_overrides(
        **{"repeat.of (test)": ["a", {"b": 1}], "zone": [None]}
    )
    suffixes = {
        "both": "--repeat-of--test-1--zone-0",
        "out_of_range": "--zone-1",
        "neither": "",
    }
    lines = [
        make_log_line(name, 1, make_command(on=make_topic() + suffix))
        for name, suffix in suffixes.items()
    ]
    analysis = make_analysis(
        spark, executions=[make_execution(input=spec_json)], log_lines=lines
    )
    assert collect_tuples(
        workers.get_extra_params(analysis.streams, analysis.specs).drop("execution_id"),
        "*",
    ) == [
        ("both", "repeat.of (test)", 1, '{"b":1}'),
        ("both", "zone", 0, "null"),
    ]


def test_colliding_truncated_keys_are_resolved_in_spec_order(spark):
    spec_json = make_spec_with_overrides(
        replication_factor_min=[1, 2], replication_factor_max=[4, 5, 6]
    )
    lines = [
        make_log_line(
            "s",
            1,
            make_command(on=f"{make_topic()}--replication-fac-1--replication-fac-2"),
        )
    ]
    analysis = make_analysis(
        spark, executions=[make_execution(input=spec_json)], log_lines=lines
    )
    assert collect_tuples(
        workers.get_extra_params(analysis.streams, analysis.specs),
        "spec_key",
        "option_json",
    ) == [
        ("replication_factor_max", "6"),
        ("replication_factor_min", "2"),
    ]


@pytest.mark.parametrize("with_line_count", [False, True])
def test_metric_parsing_excludes_only_the_header_line(spark, with_line_count):
    header, second_command = (
        make_command("consumer", options=f"--timeout 1 --show records-lag-max {lag}")
        for lag in (5, 77)
    )
    lines = [
        *stream("before", header, second_command, *make_metric_lines()),
        *stream("instead", header, *make_metric_lines()[:4], second_command),
        *stream("after", header, *make_metric_lines(), second_command),
        *stream("header_only", header, *make_metric_lines()[:4]),
    ]
    analysis = make_analysis(spark, executions=[make_execution()], log_lines=lines * 2)
    consumers = workers.consumer_stats(
        workers.summarize_streams(analysis.worker_lines, with_line_count),
        analysis.specs,
    )
    assert collect_tuples(consumers, "log_stream", "records_lag_max") == [
        ("after", 4),
        ("before", 77),
        ("instead", 77),
    ]


def test_summarizes_many_command_lines_without_collect_aggregates(spark, capsys):
    def make_command_lines(log_stream, *line_nos):
        messages = (
            make_command("consumer", options=f"--show records-lag-max {idx}")
            for idx in range(len(line_nos))
        )
        return [
            make_log_line(log_stream, line_no, message, idx)
            for idx, (line_no, message) in enumerate(zip(line_nos, messages))
        ]

    # The second line's number differs from the header's in many bits, in one high bit, and only in the sign bit, respectively.
    lines = [
        *make_command_lines("flood", *range(512, 0, -1)),
        *make_command_lines("high", 1, 2**62 + 1, 2),
        *make_command_lines("sign", 0, -(2**63)),
    ]
    analysis = make_analysis(spark, executions=[make_execution()], log_lines=lines * 2)
    stream_summaries = workers.summarize_streams(
        analysis.worker_lines, with_line_count=True
    )
    stream_summaries.explain()
    assert "collect_" not in capsys.readouterr().out
    actual = collect_tuples(
        stream_summaries, "log_stream", "first_records_lag_max.value", "line_count"
    )
    assert actual == [("flood", 1, 512), ("high", 1, 3), ("sign", 1, 2)]


@pytest.fixture(scope="module")
def two_durations(spark):
    later_execution = make_execution(
        2,
        start_ts=at(4000),
        stop_ts=at(6000),
        input=make_spec_with_overrides(duration_sec=[120]),
    )
    lines = [
        *stream("b", make_command(), make_summary(5.0, p99=10)),
        *stream("c", make_command(), make_summary(4.0, p99=20)),
        make_log_line("a", 1, make_command(), 5000),
        make_log_line("a", 2, make_summary(4.5, p99=30), 5060),
    ]
    analysis = make_analysis(
        spark, executions=[make_execution(), later_execution], log_lines=lines
    )
    analysis.keep("producers")
    return analysis


def test_configurations_span_executions_and_use_the_slowest_producer(two_durations):
    columns = [
        "brokers",
        "latency_ms_p99_mean",
        "latency_ms_p99_stdev",
        "num_tests",
        "sent_div_requested_mb_per_sec",
    ]
    assert collect_tuples(two_durations.producer_configs, *columns) == [
        ("3 m5large", 20, 10, 1.5, 0.8)
    ]


def test_ignored_parameters_are_configurable(two_durations):
    configs = configurations.producer_config_stats(
        two_durations.producers, ignored=["producer_props", "num_producers"]
    )
    assert collect_tuples(
        configs, "duration_sec", "acks", "num_tests", "latency_ms_p99_mean"
    ) == [
        (60, "all", 1, 15),
        (120, "all", 0.5, 30),
    ]
    with pytest.raises(ValueError, match="colour"):
        configurations.producer_config_stats(
            two_durations.producers, ignored=["colour"]
        )


def test_custom_aggregation_applies_filters_and_includes_representative_value(
    two_durations,
):
    groups = configurations.aggregate_workers(
        two_durations.producers,
        keys=["num_groups"],
        measures=[("sent_mb_sec", "sum")],
        shown=["duration_sec"],
        before="sent_mb_sec > 4",
        after="workers = 2",
    )
    assert collect_tuples(groups, "*") == [(1, 2, 120, 9.5)]
