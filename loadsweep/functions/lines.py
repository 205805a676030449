"""Patterns and expressions for parsing load generator log lines.

A producer logs a *full report* every few seconds and a *summary* when it finishes::

    500 records sent, 50.0 records/sec (0.05 MB/sec)                  short report
    ..., 4.1 ms avg latency, 30.0 ms max latency                      full report
    ..., 3 ms 50th, 9 ms 95th, 14 ms 99th, 28 ms 99.9th               summary

A worker's first line is its *command*, and a consumer's log ends with *metric lines*.

Reports are parsed in two steps: a pattern matches the report in a line, then `extract_report_metric`
extracts each metric from the match. This takes one regex evaluation per line instead of one per metric.
"""

from __future__ import annotations

import re

from loadsweep.functions.text import (
    all_matches,
    contains,
    extract,
    first_match,
    matches,
)

# Maps each report metric to the suffix that follows its value.
PERCENTILE_UNITS = {
    "latency_ms_p50": "ms 50th",
    "latency_ms_p95": "ms 95th",
    "latency_ms_p99": "ms 99th",
    "latency_ms_p999": "ms 99.9th",
}
UNITS = {
    "records": "records sent",
    "records_per_sec": "records/sec",
    "mb_per_sec": "MB/sec",
    "latency_ms_avg": "ms avg latency",
    "latency_ms_max": "ms max latency",
    **PERCENTILE_UNITS,
}

# Maps each parsed consumer metric to its name in the logs.
CONSUMER_METRICS = {
    "consumed_bytes": "bytes-consumed-total",
    "consumed_bytes_sec": "bytes-consumed-rate",
    "consumed_records": "records-consumed-total",
    "consumed_records_sec": "records-consumed-rate",
    "records_lag_max": "records-lag-max",
}

# Substrings that identify errors and warnings in a worker's output.
TIMEOUT_TEXT = "TimeoutException"
ERROR_TEXT = "error"
TOO_FEW_MESSAGES_TEXT = (
    "WARNING: Exiting before consuming the expected number of messages"
)

# Substring that identifies a producer's final record.
PRODUCER_RECORD_TEXT = '"type": "producer"'

# Numbers are matched with possessive quantifiers and only from their first digit, so a long digit
# sequence is scanned once instead of once per digit.
_NUMBER = r"\d++(?:\.\d++)?+"
_NO_PRECEDING_DIGIT = r"(?<!\d)"
_COMMA = r",\s*+"
_RATE = rf"{_NUMBER} records/sec \({_NUMBER} MB/sec\)"

PERCENTILES = {
    name: rf"{_NO_PRECEDING_DIGIT}{_NUMBER} ?{re.escape(unit)}"
    for name, unit in PERCENTILE_UNITS.items()
}
RATE = _NO_PRECEDING_DIGIT + _RATE
SHORT_REPORT = rf"{_NO_PRECEDING_DIGIT}\d++ records sent{_COMMA}{_RATE}"
FULL_REPORT = (
    rf"{SHORT_REPORT}{_COMMA}{_NUMBER} ms avg latency{_COMMA}{_NUMBER} ms max latency"
)
SUMMARY = _COMMA.join([FULL_REPORT, *PERCENTILES.values()])

_ANY_PERCENTILE = rf"{_NO_PRECEDING_DIGIT}{_NUMBER} ?(?:{'|'.join(map(re.escape, PERCENTILE_UNITS.values()))})"
_METRIC_LINE = rf"consumer-fetch-manager-metrics:(?:{'|'.join(CONSUMER_METRICS.values())}):\{{\S+\}}"
_SUMMARY_LINE = r"\A\d++ records sent[^\n]*99\.9th"


def extract_report_metric(report: str, metric: str, sql_type: str = "double") -> str:
    """Extract a metric listed in `UNITS` from a matched report, or null if the report does not include it."""
    unit = UNITS[metric]
    delimiter = "(" if metric == "mb_per_sec" else ","
    raw_value = (
        f"substring_index(substring_index({report}, '{unit}', 1), '{delimiter}', -1)"
    )
    return f"IF({contains(report, unit)}, try_cast({raw_value} AS {sql_type}), NULL)"


def extract_percentiles(message: str) -> str:
    """Join all percentile matches in a line into a string. `extract_report_metric` reads the first match of each."""
    return f"array_join({all_matches(message, _ANY_PERCENTILE)}, ',')"


def extract_summary(message: str) -> str:
    """Extract the summary from a line, or null if there is none."""
    return f"IF({contains(message, '99.9th')}, {first_match(message, SUMMARY)}, NULL)"


def is_command(message: str) -> str:
    """Check whether the line is a producer or consumer launch command."""
    tool = "perf-test.sh --topic"
    has_role = f"{contains(message, f'producer-{tool}')} OR {contains(message, f'consumer-{tool}')}"
    return f"({contains(message, tool)} AND ({has_role}))"


def is_relevant(message: str) -> str:
    """Check whether the line is needed for sweep analysis: a command, a summary or a consumer metric."""
    is_summary = f"{contains(message, '99.9th')} AND {matches(message, _SUMMARY_LINE)}"
    is_metric = (
        f"{contains(message, 'fetch-manager')} AND {matches(message, _METRIC_LINE)}"
    )
    # Cheap prefilter: all three line types contain "h" and progress lines do not, so one scan rejects most lines.
    return f"({contains(message, 'h')} AND ({is_summary} OR {is_metric} OR {is_command(message)}))"


def may_be_progress(message: str) -> str:
    """Build a cheap prefilter for progress lines. A match is a progress line if it also contains a full report."""
    return f"({contains(message, 'max latency')} AND NOT {contains(message, '50th')})"


def extract_command_topic(message: str) -> str:
    """Extract the `--topic` value from a command."""
    return first_match(message, r"--topic\s++(\S++)", 1)


def extract_command_role(message: str) -> str:
    """Return `producer` or `consumer`, depending on the tool that the command launches."""
    return f"IF({contains(message, 'producer-perf-test')}, 'producer', 'consumer')"


def extract_command_timeout_ms(message: str) -> str:
    """Extract the message wait timeout, in milliseconds, from a consumer command."""
    return extract(message, r"--timeout (\d++)", "double")


def metric_value(message: str) -> str:
    """Parse the last token of a metric line as a double. Return null for NaN or anything but a plain number."""
    return extract(message, rf"\s({_NUMBER})\s*+\z", "double")
