"""Parse the raw log lines of a cloud sweep into one row per producer and consumer.

Lines are parsed before the shuffle, so that only a few fields per line are shuffled. Each stream
is then aggregated to its first line, its last line and its first line per metric. These min/max
aggregates support map-side partial aggregation and are unaffected by duplicate lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsweep.frames import derive, with_columns_evaluated_once, aggregate_by
from loadsweep.functions import client_props, clock, lines, topics
from loadsweep.functions.line_sets import block_index, count_lines, collect_line_set
from loadsweep.functions.numbers import bytes_to_mb
from loadsweep.functions.text import contains
from loadsweep.operators.execution_logs import (
    assign_to_executions,
    filter_relevant_lines,
)
from loadsweep.operators.executions import CLUSTER_COLUMNS
from loadsweep.plans.specs import (
    OPTION_COLUMNS,
    STANDARD_KEYS,
    TYPED_LIST_COLUMNS,
    build_option_exprs,
    get_extra_options,
    get_valid_options,
)

STREAM_KEY = ("execution_id", "log_stream")

# Maps each output column to its producer summary metric.
PRODUCER_MEASURES = {
    "sent_records": "records",
    "sent_records_sec": "records_per_sec",
    "sent_mb_sec": "mb_per_sec",
    **{
        metric: metric
        for metric in ("latency_ms_avg", "latency_ms_max", *lines.PERCENTILES)
    },
}
CONSUMER_MEASURES = (
    "consumed_mb",
    "consumed_mb_sec",
    "consumed_records",
    "consumed_records_sec",
    "records_lag_max",
)

_HAS_RESULT_LINES = "header.line_no != last_line.line_no"
_HAS_SUMMARY = f"{_HAS_RESULT_LINES} AND last_line.summary IS NOT NULL"
_HAS_ALL_METRICS = " AND ".join(
    f"first_{column} IS NOT NULL" for column in lines.CONSUMER_METRICS
)
_BOUNDARY_AGGREGATES = {"header": "min(header)", "last_line": "max(last_line)"}


def parse_lines(log_lines: DataFrame) -> DataFrame:
    """Extract command fields, producer summaries and consumer metrics from the relevant log lines."""
    relevant_lines = derive(
        filter_relevant_lines(log_lines), is_command=lines.is_command("message")
    )
    return relevant_lines.selectExpr(
        "log_group",
        "log_stream",
        "ts",
        "line_no",
        f"IF(is_command, {lines.extract_command_role('message')}, NULL) AS role",
        f"IF(is_command, {lines.extract_command_topic('message')}, NULL) AS topic",
        f"IF(is_command, {lines.extract_command_timeout_ms('message')}, NULL) AS timeout_ms",
        f"{lines.extract_summary('message')} AS summary",
        f"{lines.metric_value('message')} AS value",
        *(
            f"{contains('message', name)} AS names_{column}"
            for column, name in lines.CONSUMER_METRICS.items()
        ),
    )


def worker_lines(parsed_lines: DataFrame, execution_details: DataFrame) -> DataFrame:
    """Assign parsed lines to executions and add candidate `header` and `last_line` structs for stream aggregation."""
    return derive(
        assign_to_executions(parsed_lines, execution_details),
        header="struct(ts, line_no, role, topic, timeout_ms)",
        last_line="struct(ts, line_no, summary)",
    )


def get_stream_boundaries(parsed_lines: DataFrame) -> DataFrame:
    """Return the `header` and `last_line` of each stream, which is all that producer statistics require.

    Results for separate batches of a log can be unioned and re-aggregated with this function.
    """
    return aggregate_by(parsed_lines, STREAM_KEY, **_BOUNDARY_AGGREGATES)


def summarize_streams(
    parsed_lines: DataFrame, with_line_count: bool = False
) -> DataFrame:
    """Return the `get_stream_boundaries` columns plus the first line after the header for each consumer metric.

    Including `line_count` costs an extra shuffle.

    The header is not known until the stream has been aggregated. Only a command can be a valid header, so the rare
    commands that contain a metric name are aggregated separately, in two buckets per bit of their line number. Every
    such line except the header falls in at least one bucket without the header, and only those buckets contribute
    their metrics. This limits each stream to 129 partial aggregates.
    """
    metric_flags = {
        f"first_{column}": f"names_{column}" for column in lines.CONSUMER_METRICS
    }
    bit_index = f"explode_outer(IF(role IS NOT NULL AND ({' OR '.join(metric_flags.values())}), sequence(0, 63), NULL))"
    bucketed = derive(
        derive(parsed_lines, bit=bit_index),
        half="getbit(line_no, bit)",
        block=block_index("line_no"),
    )
    bucket_key = [*STREAM_KEY, "bit", "half"]
    partial_aggs = {
        column: f"min(struct(ts, line_no, value)) FILTER (WHERE {flag})"
        for column, flag in metric_flags.items()
    }
    final_aggs = {
        column: f"min({column}) FILTER (WHERE bit IS NULL OR NOT holds_header)"
        for column in metric_flags
    }
    if with_line_count:
        line_set = collect_line_set("line_no", "bit IS NULL OR bit = 0")
        bucketed = aggregate_by(
            bucketed,
            [*bucket_key, "block"],
            **_BOUNDARY_AGGREGATES,
            **partial_aggs,
            seen=line_set,
        )
        partial_aggs = {
            **{column: f"min({column})" for column in metric_flags},
            "line_count": count_lines("seen"),
        }
        final_aggs["line_count"] = "sum(line_count)"
    partials = aggregate_by(
        bucketed, bucket_key, **_BOUNDARY_AGGREGATES, **partial_aggs
    )
    contains_header = (
        f"header = min(header) OVER (PARTITION BY {', '.join(STREAM_KEY)})"
    )
    return aggregate_by(
        derive(partials, holds_header=contains_header),
        STREAM_KEY,
        **_BOUNDARY_AGGREGATES,
        **final_aggs,
    )


def _decode_stream_headers(streams: DataFrame, specs: DataFrame) -> DataFrame:
    """Look up the options encoded in each header's topic name; `is_decoded` is true if all of them exist."""
    with_positions = with_columns_evaluated_once(
        streams,
        on_test_topic=topics.is_test_topic("header.topic"),
        positions=topics.decode_positions("header.topic", STANDARD_KEYS),
    )
    # Consumer settings that differ only in whitespace are the same configuration.
    consumer_props_column = TYPED_LIST_COLUMNS["consumer_props"]
    option_lists = derive(
        get_valid_options(specs),
        has_valid_spec="true",
        **{
            consumer_props_column: f"transform({consumer_props_column}, props -> {client_props.normalize_whitespace('props')})"
        },
    )
    option_exprs = build_option_exprs(
        lambda key: f"positions[{STANDARD_KEYS.index(key)}]"
    )
    return derive(
        with_positions.join(option_lists, "execution_id", "left"),
        role="header.role",
        topic="header.topic",
        test_id=topics.decode_test_id("header.topic"),
        series_id=topics.decode_series_id("header.topic"),
        start_ts="header.ts",
        end_ts="last_line.ts",
        is_decoded=" AND ".join(
            [
                "on_test_topic",
                *(f"{expr} IS NOT NULL" for expr in option_exprs.values()),
            ]
        ),
        **option_exprs,
    )


def _worker_metadata_columns(specs: DataFrame) -> list[str]:
    """List the columns that identify a worker and its test, including any cluster columns present in `specs`."""
    cluster_columns = [column for column in CLUSTER_COLUMNS if column in specs.columns]
    return [
        *STREAM_KEY,
        "topic",
        "test_id",
        "series_id",
        *OPTION_COLUMNS,
        *cluster_columns,
        "start_ts",
        "end_ts",
    ]


def decode_workers(streams: DataFrame, specs: DataFrame) -> DataFrame:
    """Return the role, topic, IDs and test options of every stream that starts with a command on a test topic."""
    return (
        _decode_stream_headers(streams, specs)
        .filter("is_decoded")
        .select("role", *_worker_metadata_columns(specs))
    )


def get_worker_params(streams: DataFrame, specs: DataFrame) -> DataFrame:
    """Return the role, IDs, start time and standard options of each worker from `decode_workers`."""
    param_columns = ["role", "test_id", "series_id", "start_ts", *OPTION_COLUMNS]
    return decode_workers(streams, specs).select(*STREAM_KEY, *param_columns)


def get_extra_params(streams: DataFrame, specs: DataFrame) -> DataFrame:
    """Return the option encoded in each worker's topic name for every non-standard spec key."""
    test_streams = streams.selectExpr(*STREAM_KEY, "header.topic").filter(
        topics.is_test_topic("topic")
    )
    with_positions = with_columns_evaluated_once(
        test_streams.join(get_extra_options(specs), "execution_id"),
        option_no=topics.decode_position("topic", "topic_part"),
    )
    return with_positions.filter("option_no < size(options)").selectExpr(
        *STREAM_KEY, "spec_key", "option_no", "options[option_no] AS option_json"
    )


def producer_stats(streams: DataFrame, specs: DataFrame) -> DataFrame:
    """Return the metrics and test options of each producer whose last line is a summary.

    There is no fallback to an interim summary if the last one cannot be parsed.
    """
    producers = _decode_stream_headers(
        streams.filter(f"header.role = 'producer' AND {_HAS_SUMMARY}"), specs
    )
    return producers.filter("is_decoded").selectExpr(
        *_worker_metadata_columns(specs),
        *(
            f"{lines.extract_report_metric('last_line.summary', metric)} AS {name}"
            for name, metric in PRODUCER_MEASURES.items()
        ),
        f"{clock.seconds_between('start_ts', 'end_ts')} / duration_sec AS duration_ratio",
    )


def consumer_stats(streams: DataFrame, specs: DataFrame) -> DataFrame:
    """Return the metrics and test options of each consumer that logged all five metrics.

    A consumer waits for its timeout after the last message, so the timeout is added to the requested duration.
    """
    consumers = _decode_stream_headers(
        streams.filter(f"header.role = 'consumer' AND {_HAS_ALL_METRICS}"), specs
    )
    return consumers.filter("is_decoded").selectExpr(
        *_worker_metadata_columns(specs),
        f"{bytes_to_mb('first_consumed_bytes.value')} AS consumed_mb",
        f"{bytes_to_mb('first_consumed_bytes_sec.value')} AS consumed_mb_sec",
        "first_consumed_records.value AS consumed_records",
        "first_consumed_records_sec.value AS consumed_records_sec",
        "first_records_lag_max.value AS records_lag_max",
        f"{clock.seconds_between('start_ts', 'end_ts')} / (duration_sec + header.timeout_ms / 1000) AS duration_ratio",
    )


def skipped_streams(streams: DataFrame, specs: DataFrame) -> DataFrame:
    """Return the streams that yield no statistics, with the first applicable reason. Requires a `line_count` column."""
    classified = derive(
        _decode_stream_headers(streams, specs),
        reason=f"""CASE
            WHEN line_count = 1 THEN 'single_line'
            WHEN has_valid_spec IS NULL THEN 'bad_spec'
            WHEN role IS NULL THEN 'no_command'
            WHEN NOT is_decoded THEN 'bad_topic'
            WHEN role = 'producer' AND NOT ({_HAS_SUMMARY}) THEN 'bad_summary'
            WHEN role = 'consumer' AND NOT ({_HAS_ALL_METRICS}) THEN 'missing_metric' END""",
    )
    return classified.filter("reason IS NOT NULL").selectExpr(
        *STREAM_KEY, "reason", "line_count", "start_ts AS first_ts"
    )


def with_client_settings(stats: DataFrame) -> DataFrame:
    """Parse the client property strings into columns for common producer settings and maps of all settings."""
    return derive(
        stats,
        **client_props.producer_settings("producer_props"),
        producer_settings=client_props.settings_map("producer_props"),
        consumer_settings=client_props.settings_map("consumer_props"),
    )
