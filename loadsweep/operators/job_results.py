"""Per-test metrics computed from producer summary records and progress lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsweep.frames import (
    broadcast_if_small,
    derive,
    with_columns_evaluated_once,
    skew_join,
    aggregate_by,
)
from loadsweep.functions import clock, lines, strict_json
from loadsweep.functions.text import contains, first_match, matches

# A cluster is saturated when its throughput is below this fraction of the requested load.
SATURATION_RATIO = 0.995


def filter_performance_tests(test_jobs: DataFrame) -> DataFrame:
    """Return performance test jobs, excluding burst credit depletion jobs."""
    return test_jobs.filter("command = 'run-performance-test'")


def sent_ratio(sent_mb: str, requested_mb: str) -> str:
    """Return a SQL expression for the ratio of sent to requested throughput; null for unthrottled loads.

    The ratio is rounded so that floating-point error from summation order cannot affect comparisons.
    """
    return f"IF({requested_mb} > 0, round({sent_mb} / ({requested_mb}), 9), NULL)"


def get_producer_attempts(test_jobs: DataFrame, job_attempts: DataFrame) -> DataFrame:
    """Return the `idx` and `log_stream` of each test's producers.

    Retries are excluded because they ran out of sync with the other workers.
    """
    first_attempts = job_attempts.filter(
        "attempt = 0 AND idx >= 0 AND log_stream IS NOT NULL"
    )
    producers = first_attempts.join(
        filter_performance_tests(test_jobs), "job_id"
    ).filter("idx < num_producers")
    return producers.select("job_id", "idx", "log_stream")


def get_producer_streams(test_jobs: DataFrame, job_attempts: DataFrame) -> DataFrame:
    """Return each test's distinct log streams from `get_producer_attempts`."""
    return get_producer_attempts(test_jobs, job_attempts).drop("idx").distinct()


def filter_by_streams(log_lines: DataFrame, streams: DataFrame) -> DataFrame:
    """Filter log lines to `streams`. A small set is broadcast, dropping other lines at the scan, before parsing."""
    return log_lines.join(
        broadcast_if_small(streams.select("log_stream").distinct()),
        "log_stream",
        "left_semi",
    )


def parse_summary_records(log_lines: DataFrame) -> DataFrame:
    """Parse the JSON summary records at the end of producer logs, without deduplicating.

    `is_readable` is true if a record has both a throughput and a non-negative integer error count.
    """
    # The second substring catches records that use JSON Unicode escapes in the key.
    candidate_filter = " OR ".join(
        contains("message", substring) for substring in ("_summary", "\\u00")
    )
    documents = with_columns_evaluated_once(
        log_lines.filter(candidate_filter), record=strict_json.parse("message")
    )
    fields = with_columns_evaluated_once(
        documents,
        **{
            name: strict_json.field("record", name, "string")
            for name in ("type", "test_summary", "error_count")
        },
    )
    records = derive(
        fields.filter(
            "type = 'producer' AND test_summary IS NOT NULL AND error_count IS NOT NULL"
        ),
        report=first_match("test_summary", lines.SHORT_REPORT),
        summary=first_match("test_summary", lines.SUMMARY),
        has_plain_count=matches("error_count", r"\A\d+\z"),
    )
    return records.selectExpr(
        "log_stream",
        "line_no",
        "ingested_at",
        "report IS NOT NULL AND has_plain_count AS is_readable",
        "try_cast(error_count AS bigint) AS error_count",
        f"{lines.extract_report_metric('report', 'mb_per_sec')} AS mb_per_sec",
        *(
            f"{lines.extract_report_metric('summary', name)} AS {name}"
            for name in lines.PERCENTILES
        ),
    )


def get_distinct_summary_records(log_lines: DataFrame) -> DataFrame:
    """Parse summary records and deduplicate them by log stream and line number."""
    return parse_summary_records(log_lines).dropDuplicates(["log_stream", "line_no"])


def measured_tests(
    test_jobs: DataFrame, job_attempts: DataFrame, log_lines: DataFrame
) -> DataFrame:
    """Return every performance test with metrics aggregated from its producers' summary records.

    `state` is `incomplete` while records are missing, `unreadable` if any is malformed, and otherwise
    `complete`. Metrics are null unless the test is complete, so late logs are never mistaken for saturation.
    """
    # Pre-aggregate per stream so that even a high-volume stream contributes only one row to the join.
    per_stream = aggregate_by(
        get_distinct_summary_records(log_lines),
        ["log_stream"],
        summaries="count(*)",
        is_readable="every(is_readable)",
        error_count="try_sum(error_count)",
        mb_sum="sum(mb_per_sec)",
        mb_min="min(mb_per_sec)",
        with_latency="count(latency_ms_p99)",
        p50_sum="sum(latency_ms_p50)",
        p99_sum="sum(latency_ms_p99)",
    )
    metric_aggregates = {
        "error_count_sum": "try_sum(error_count)",
        "mb_per_sec_sum": "sum(mb_sum)",
        "mb_per_sec_min": "min(mb_min)",
        "latency_ms_p50": "try_divide(sum(p50_sum), sum(with_latency))",
        "latency_ms_p99": "try_divide(sum(p99_sum), sum(with_latency))",
    }
    per_job = aggregate_by(
        skew_join(
            get_producer_streams(test_jobs, job_attempts), per_stream, ["log_stream"]
        ),
        ["job_id"],
        summaries="sum(summaries)",
        is_readable="every(is_readable)",
        **metric_aggregates,
    )
    tests = derive(
        filter_performance_tests(test_jobs).join(per_job, "job_id", "left"),
        summaries="coalesce(summaries, 0)",
        state="""CASE WHEN coalesce(summaries, 0) < num_producers THEN 'incomplete'
                      WHEN NOT is_readable THEN 'unreadable'
                      ELSE 'complete' END""",
    )
    masked = derive(
        tests,
        **{name: f"IF(state = 'complete', {name}, NULL)" for name in metric_aggregates},
    )
    return derive(
        masked, sent_ratio=sent_ratio("mb_per_sec_sum", "requested_mb_per_sec")
    ).drop("is_readable")


def select_online_results(measurements: DataFrame) -> DataFrame:
    """Select the `measured_tests` columns used by the control loop."""
    return measurements.select(
        "job_id",
        "execution_id",
        "summaries",
        "state",
        "error_count_sum",
        "mb_per_sec_sum",
        "mb_per_sec_min",
        "sent_ratio",
    )


def classify_saturation_or_straggler(
    measurements: DataFrame, threshold: float = SATURATION_RATIO
) -> DataFrame:
    """Classify tests as `saturated` (low total throughput), `straggler` (a slow producer) or `healthy`."""
    ratios = measurements.filter("sent_ratio IS NOT NULL").selectExpr(
        "job_id",
        "sent_ratio AS sent_ratio_sum",
        f"{sent_ratio('mb_per_sec_min', 'try_divide(requested_mb_per_sec, num_producers)')} AS sent_ratio_min",
    )
    return derive(
        ratios,
        verdict=f"""CASE WHEN sent_ratio_sum < {threshold} THEN 'saturated'
                         WHEN sent_ratio_min < {threshold} THEN 'straggler'
                         ELSE 'healthy' END""",
    )


def parse_progress_reports(log_lines: DataFrame) -> DataFrame:
    """Parse the progress reports logged by running producers, without deduplicating."""
    candidates = log_lines.filter(lines.may_be_progress("message"))
    reports = with_columns_evaluated_once(
        candidates, report=first_match("message", lines.FULL_REPORT)
    ).filter("report IS NOT NULL")
    return reports.selectExpr(
        "log_group",
        "log_stream",
        "line_no",
        "ts",
        f"{lines.extract_report_metric('report', 'records', 'bigint')} AS records",
        *(
            f"{lines.extract_report_metric('report', name)} AS {name}"
            for name in ("mb_per_sec", "latency_ms_avg", "latency_ms_max")
        ),
    )


def throughput_timeline(
    test_jobs: DataFrame, job_attempts: DataFrame, log_lines: DataFrame
) -> DataFrame:
    """Aggregate throughput and latency per test and clock minute, including unfinished tests."""
    reports = (
        parse_progress_reports(log_lines)
        .drop("log_group")
        .dropDuplicates(["log_stream", "line_no"])
    )
    per_stream = aggregate_by(
        derive(reports, minute_ts=clock.period_start("ts", clock.MINUTE)),
        ["log_stream", "minute_ts"],
        records="try_sum(records)",
        mb_per_sec="avg(mb_per_sec)",
        total_latency_ms="sum(records * latency_ms_avg)",
        latency_ms_max="max(latency_ms_max)",
    )
    return aggregate_by(
        per_stream.join(get_producer_streams(test_jobs, job_attempts), "log_stream"),
        ["job_id", "minute_ts"],
        producers_reporting="count(*)",
        records_sent="try_sum(records)",
        mb_per_sec="sum(mb_per_sec)",
        latency_ms_avg="try_divide(sum(total_latency_ms), try_sum(records))",
        latency_ms_max="max(latency_ms_max)",
    )


def consumer_group_balance(
    test_jobs: DataFrame,
    job_attempts: DataFrame,
    producers: DataFrame,
    consumers: DataFrame,
) -> DataFrame:
    """Compute the fraction of sent records consumed per test and consumer group, including retries."""
    attempts = job_attempts.join(
        filter_performance_tests(test_jobs).filter("group_size > 0"), "job_id"
    ).select(
        "job_id", "execution_id", "log_stream", "idx", "num_producers", "group_size"
    )
    stream_key = ["execution_id", "log_stream"]
    producer_totals = aggregate_by(
        attempts.join(producers.select(*stream_key, "sent_records"), stream_key),
        ["job_id"],
        producers="count(*)",
        sent_records="sum(sent_records)",
    )
    consumer_attempts = derive(
        attempts.filter("idx >= num_producers"),
        consumer_group="try_cast((bigint(idx) - num_producers) div group_size AS int)",
    )
    consumer_totals = aggregate_by(
        consumer_attempts.join(
            consumers.select(*stream_key, "consumed_records", "records_lag_max"),
            stream_key,
        ),
        ["job_id", "consumer_group", "num_producers", "group_size"],
        consumers="count(*)",
        consumed_records="sum(consumed_records)",
        records_lag_max="max(records_lag_max)",
    )
    return (
        consumer_totals.join(producer_totals, "job_id", "left")
        .fillna({"producers": 0})
        .selectExpr(
            "job_id",
            "consumer_group",
            "consumers",
            "producers",
            "consumed_records",
            "sent_records",
            "try_divide(consumed_records, sent_records) AS consumed_share",
            "records_lag_max",
            "consumers = group_size AND producers = num_producers AS all_reported",
        )
    )
