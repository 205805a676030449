"""Parse the log files of local runs and aggregate them into one row per test.

Files are parsed before being deduplicated to their latest version, so that the aggregation shuffles
a few metrics per file rather than the file content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadsweep.frames import (
    derive,
    with_columns_evaluated_once,
    skew_join,
    aggregate_by,
)
from loadsweep.functions import lines, strict_json
from loadsweep.functions.text import contains, extract, first_match, literal, matches
from loadsweep.operators.result_files import with_assumed_settings
from loadsweep.plans.local import with_swept_options

TEST_KEY = ("run_id", "test_id")
FILE_KEY = ("run_id", "file_name")

# A producer's first full report covers its first few seconds; its last report covers the whole test.
REPORT_SELECTORS = ("first", "last")

PRODUCER_FILE_PATTERN = r"\Atest-\d+-producer-(\d+)\.log\z"
CONSUMER_FILE_PATTERN = r"\Atest-\d+-consumer-(\d+)-\d+\.log\z"
JOB_FILE_PATTERN = r"\Atest-\d+-job-\d+\.log\z"

_TEST_ID = extract("file_name", r"\Atest-(\d+)", "bigint")
_IS_PRODUCER = matches("file_name", PRODUCER_FILE_PATTERN)
_IS_CONSUMER = matches("file_name", CONSUMER_FILE_PATTERN)
IS_WORKER_FILE = f"{_IS_PRODUCER} OR {_IS_CONSUMER}"
_REPORT_COLUMNS = {
    "records_sent": ("records", "bigint"),
    "records_per_sec": ("records_per_sec", "double"),
    "mb_per_sec": ("mb_per_sec", "double"),
    "avg_latency_ms": ("latency_ms_avg", "double"),
    "max_latency_ms": ("latency_ms_max", "double"),
}
# A container's record only needs a full report, a p50 and a p99, in that order, with any text in between.
# Atomic groups avoid backtracking: if matching fails after the first report or p50, it also fails after later ones.
_LENIENT_SUMMARY_PATTERN = r"(?s)\A(?>.*?({}))(?>.*?({})).*?({})".format(
    lines.FULL_REPORT,
    lines.PERCENTILES["latency_ms_p50"],
    lines.PERCENTILES["latency_ms_p99"],
)


def _split_lines(content_expr: str) -> str:
    return rf"split({content_expr}, '\n')"


def _with_producer_report(
    files: DataFrame, content_expr: str, selectors: Sequence[str]
) -> DataFrame:
    """Return one row per file and selector with the selected full report's metrics, or else the last short report's."""
    unknown_selectors = sorted(set(selectors) - set(REPORT_SELECTORS))
    if unknown_selectors:
        raise ValueError(
            f"unknown report choice: {', '.join(unknown_selectors)}; choose from {', '.join(REPORT_SELECTORS)}"
        )

    def first_line_no(report_type: str) -> str:
        return f"nullif(array_position(forms, '{report_type}'), 0)"

    def last_line_no(report_type: str) -> str:
        return f"size(forms) + 1 - nullif(array_position(reverse(forms), '{report_type}'), 0)"

    classified = with_columns_evaluated_once(
        derive(files, file_lines=_split_lines(content_expr)),
        forms=f"""transform(file_lines, line -> CASE
            WHEN NOT {contains("line", " records sent,")} THEN NULL
            WHEN {matches("line", lines.FULL_REPORT)} THEN 'full'
            WHEN {matches("line", lines.SHORT_REPORT)} THEN 'short' END)""",
    )
    selected_lines = derive(
        classified.selectExpr(
            "*", f"explode(array({', '.join(map(literal, selectors))})) AS pick"
        ),
        line_no=f"int(coalesce(IF(pick = 'first', {first_line_no('full')}, {last_line_no('full')}), {last_line_no('short')}))",
    )
    line = "file_lines[line_no - 1]"
    is_full = "forms[line_no - 1] = 'full'"
    reports = derive(
        selected_lines,
        report=f"IF({is_full}, {first_match(line, lines.FULL_REPORT)}, {first_match(line, lines.SHORT_REPORT)})",
        percentiles=f"IF({is_full}, {lines.extract_percentiles(line)}, NULL)",
    )
    return derive(
        reports,
        **{
            name: lines.extract_report_metric("report", metric, sql_type)
            for name, (metric, sql_type) in _REPORT_COLUMNS.items()
        },
        **{
            metric: lines.extract_report_metric("percentiles", metric)
            for metric in lines.PERCENTILES
        },
    )


def _with_consumer_report(files: DataFrame, content_expr: str) -> DataFrame:
    """Add a consumer's first reported rate, and the duration from the first line with both start and end times."""
    start_pattern = r"start\.ms=(\d+)"
    end_pattern = r"end\.ms=(\d+)"
    is_timing_line = f"{contains('line', 'end.ms=')} AND {matches('line', start_pattern)} AND {matches('line', end_pattern)}"
    reports = derive(
        files,
        rate=first_match(content_expr, lines.RATE),
        timing=f"get(filter({_split_lines(content_expr)}, line -> {is_timing_line}), 0)",
    )
    return derive(
        reports,
        read_records_per_sec=lines.extract_report_metric("rate", "records_per_sec"),
        read_mb_per_sec=lines.extract_report_metric("rate", "mb_per_sec"),
        duration_ms=f"{extract('timing', end_pattern, 'bigint')} - {extract('timing', start_pattern, 'bigint')}",
        has_consumer_report="rate IS NOT NULL OR timing IS NOT NULL",
    )


def get_latest_states(states: DataFrame, keys: Sequence[str] = FILE_KEY) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the latest `modified_at`."""
    return aggregate_by(
        states,
        keys,
        **{c: f"max_by({c}, modified_at)" for c in states.columns if c not in keys},
    )


def parse_producer_metrics(
    log_files: DataFrame, selectors: Sequence[str] = REPORT_SELECTORS
) -> DataFrame:
    """Return the selected report's line number and metrics for each producer file and selector."""
    states = _with_producer_report(
        log_files.filter(_IS_PRODUCER), "content", selectors
    ).selectExpr(
        *FILE_KEY,
        "pick",
        f"{_TEST_ID} AS test_id",
        f"{extract('file_name', PRODUCER_FILE_PATTERN, 'int')} AS producer_id",
        "line_no IS NOT NULL AS parsed",
        "line_no",
        *_REPORT_COLUMNS,
        *lines.PERCENTILES,
        "modified_at",
    )
    return get_latest_states(states, [*FILE_KEY, "pick"]).drop("modified_at")


def parse_consumer_metrics(log_files: DataFrame) -> DataFrame:
    """Return the throughput and duration for each consumer file."""
    consumer_id = extract("file_name", r"(\d+)\.log\z", "int")
    states = _with_consumer_report(
        log_files.filter(_IS_CONSUMER), "content"
    ).selectExpr(
        *FILE_KEY,
        f"{_TEST_ID} AS test_id",
        f"{extract('file_name', CONSUMER_FILE_PATTERN, 'int')} AS group_no",
        f"{consumer_id} AS consumer_id",
        "has_consumer_report AS parsed",
        "read_records_per_sec AS records_per_sec",
        "read_mb_per_sec AS mb_per_sec",
        "duration_ms",
        "modified_at",
    )
    return get_latest_states(states).drop("modified_at")


def parse_worker_files(
    log_files: DataFrame, pick: str = "first", carried: Sequence[str] = ()
) -> DataFrame:
    """Parse producer and consumer files in one pass and return their latest states for `aggregate_results_per_test`."""
    files = derive(
        log_files.filter(IS_WORKER_FILE), is_producer=contains("file_name", "producer")
    )
    with_producer_reports = _with_producer_report(
        files, "IF(is_producer, content, NULL)", [pick]
    )
    states = _with_consumer_report(
        with_producer_reports, "IF(is_producer, NULL, content)"
    ).selectExpr(
        *FILE_KEY,
        f"{_TEST_ID} AS test_id",
        "is_producer",
        "line_no IS NOT NULL OR has_consumer_report AS parsed",
        *_REPORT_COLUMNS,
        *lines.PERCENTILES,
        "read_mb_per_sec",
        "modified_at",
        *carried,
    )
    return get_latest_states(states)


def aggregate_results_per_test(parsed_files: DataFrame) -> DataFrame:
    """Compute totals and averages for each test with a parsed producer. Percentiles no producer reported default to 0."""
    producer_count = "count_if(parsed AND is_producer)"
    consumer_count = "count_if(parsed AND NOT is_producer)"
    consumer_throughput = (
        "IF(parsed AND NOT is_producer, coalesce(read_mb_per_sec, 0), NULL)"
    )
    return aggregate_by(
        parsed_files,
        TEST_KEY,
        num_producers=producer_count,
        num_consumers=consumer_count,
        total_records_sent="try_sum(records_sent)",
        avg_records_per_sec="avg(records_per_sec)",
        total_mb_per_sec="sum(mb_per_sec)",
        avg_mb_per_sec="avg(mb_per_sec)",
        **{f"avg_{name}": f"coalesce(avg({name}), 0)" for name in lines.PERCENTILES},
        max_latency_ms="coalesce(max(max_latency_ms), 0)",
        producer_success_rate=f"try_divide({producer_count}, count_if(is_producer))",
        consumer_total_mb_per_sec=f"sum({consumer_throughput})",
        consumer_avg_mb_per_sec=f"avg({consumer_throughput})",
        consumer_success_rate=f"IF({consumer_count} > 0, {consumer_count} / count_if(NOT is_producer), NULL)",
    ).filter("num_producers > 0")


def local_results(log_files: DataFrame, pick: str = "first") -> DataFrame:
    """Return one row per test for runs that write a separate log file for each producer and consumer."""
    return aggregate_results_per_test(parse_worker_files(log_files, pick))


def job_log_results(log_files: DataFrame) -> DataFrame:
    """Return one row per test for container runs, whose producer logs are identified only by their final JSON record."""
    is_producer_record = (
        f"startswith(line, '{{') AND {contains('line', lines.PRODUCER_RECORD_TEXT)} "
        f"AND {strict_json.parse('line')} IS NOT NULL"
    )
    records = with_columns_evaluated_once(
        log_files.filter(matches("file_name", JOB_FILE_PATTERN)),
        record=f"try_element_at(filter({_split_lines('content')}, line -> {is_producer_record}), -1)",
    )
    summaries = derive(
        records,
        summary=strict_json.field("try_parse_json(record)", "test_summary", "string"),
    )
    summary_exprs = {
        name: first_match("summary", _LENIENT_SUMMARY_PATTERN, group)
        for group, name in enumerate(("report", "p50", "p99"), 1)
    }
    states = derive(summaries, **summary_exprs).selectExpr(
        *FILE_KEY,
        f"{_TEST_ID} AS test_id",
        f"{lines.extract_report_metric('report', 'mb_per_sec')} AS mb_per_sec",
        f"{lines.extract_report_metric('report', 'latency_ms_max')} AS max_latency_ms",
        f"{lines.extract_report_metric('p50', 'latency_ms_p50')} AS latency_ms_p50",
        f"{lines.extract_report_metric('p99', 'latency_ms_p99')} AS latency_ms_p99",
        "modified_at",
    )
    return aggregate_by(
        get_latest_states(states).filter("mb_per_sec IS NOT NULL"),
        TEST_KEY,
        num_producers="count(*)",
        total_mb_per_sec="sum(mb_per_sec)",
        avg_mb_per_sec="avg(mb_per_sec)",
        avg_latency_ms_p50="avg(latency_ms_p50)",
        avg_latency_ms_p99="avg(latency_ms_p99)",
        max_latency_ms="max(max_latency_ms)",
    )


def unreadable_files(log_files: DataFrame) -> DataFrame:
    """Return the files whose latest version has null content."""
    states = log_files.selectExpr(
        *FILE_KEY, "content IS NULL AS is_unreadable", "modified_at"
    )
    return get_latest_states(states).filter("is_unreadable").select(*FILE_KEY)


def _curve_position(group_column: str) -> str:
    """Build an expression ranking a curve's tests by throughput. Partitions are small, as one host runs the tests serially."""
    # Round so that floating-point summation order cannot affect tie-breaking.
    return f"row_number() OVER (PARTITION BY run_id, {group_column} ORDER BY round(total_mb_per_sec, 6), test_id)"


def chart_points(results: DataFrame, specs: DataFrame) -> DataFrame:
    """Build latency-versus-throughput curves per run and consumer group count, including each test's efficiency."""
    metrics = results.select(
        *TEST_KEY, "total_mb_per_sec", "avg_latency_ms_p50", "avg_latency_ms_p99"
    )
    metrics_with_options = with_swept_options(metrics, specs)
    return metrics_with_options.selectExpr(
        *TEST_KEY,
        "num_groups",
        f"{_curve_position('num_groups')} AS point_no",
        "requested_mb_per_sec",
        "total_mb_per_sec",
        "avg_latency_ms_p50",
        "avg_latency_ms_p99",
        "IF(requested_mb_per_sec <= 0, 0, total_mb_per_sec / requested_mb_per_sec) AS efficiency",
    )


def build_unplanned_chart_points(results: DataFrame) -> DataFrame:
    """Build curves like `build_chart_points` for runs without a spec, assuming the default test grid."""
    return derive(
        with_assumed_settings(results, ["run_id"]),
        point_no=_curve_position("consumer_groups"),
    )


def reconcile(
    planned_workers: DataFrame, local_runs: DataFrame, log_files: DataFrame
) -> DataFrame:
    """Return the worker files that are `missing`, `unexpected` or `unparsed`, excluding container runs."""
    container_runs = (
        log_files.filter(matches("file_name", JOB_FILE_PATTERN))
        .select("run_id")
        .distinct()
    )
    non_container_runs = local_runs.select("run_id").join(
        container_runs, "run_id", "left_anti"
    )
    expected = planned_workers.selectExpr(*FILE_KEY, "true AS is_expected")
    reconciled = expected.join(
        parse_worker_files(log_files).select(*FILE_KEY, "parsed"),
        list(FILE_KEY),
        "full",
    ).selectExpr(
        *FILE_KEY,
        f"{_TEST_ID} AS test_id",
        """CASE WHEN parsed IS NULL THEN 'missing'
                WHEN is_expected IS NULL THEN 'unexpected'
                WHEN NOT parsed THEN 'unparsed' END AS problem""",
    )
    return skew_join(
        reconciled.filter("problem IS NOT NULL"),
        non_container_runs,
        ["run_id"],
        "left_semi",
    )
