"""Process raw load generator output, which can be heavily skewed towards a single worker."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsweep.frames import derive, skew_join, aggregate_by
from loadsweep.functions import lines
from loadsweep.functions.line_sets import (
    block_index,
    count_lines,
    line_numbers,
    collect_line_set,
)
from loadsweep.functions.text import contains
from loadsweep.operators.ordering import compute_block_offsets, number_rows_in_blocks

WORKER_KEY = ("worker_id", "worker_role")
MARKER_INTERVAL = 100000

_IS_TIMEOUT = contains("message", lines.TIMEOUT_TEXT)
_IS_ERROR = contains("message", lines.ERROR_TEXT)
_COUNTER_CONDITIONS = {
    "line_count": "true",
    "timeout_lines": _IS_TIMEOUT,
    "error_lines": _IS_ERROR,
    "warning_lines": contains("message", lines.TOO_FEW_MESSAGES_TEXT),
}
_BLOCKS_PER_SPAN = 256


def suppress_timeout_lines(
    console_lines: DataFrame, marker_interval: int = MARKER_INTERVAL
) -> DataFrame:
    """Drop producer timeout lines, replacing every `marker_interval`-th one with a marker.

    To avoid shuffling every timeout line, timeouts are counted per span of line numbers. Only
    spans where the running count crosses a multiple of the interval are exploded and sorted.
    """
    if marker_interval < 1:
        raise ValueError("the marker interval must be positive")
    is_producer_timeout = f"worker_role = 'producer' AND {_IS_TIMEOUT}"
    retained_lines = (
        console_lines.filter(f"({is_producer_timeout}) IS NOT TRUE")
        .select(*WORKER_KEY, "line_no", "message")
        .distinct()
    )

    timeout_lines = derive(
        console_lines.filter(is_producer_timeout), block=block_index("line_no")
    )
    blocks = derive(
        aggregate_by(
            timeout_lines, ["worker_id", "block"], timeouts=collect_line_set("line_no")
        ),
        span=f"block div {_BLOCKS_PER_SPAN}",
    )
    marker_spans = compute_block_offsets(
        blocks, ["worker_id"], "span", size=count_lines("timeouts")
    ).filter(
        f"(rows_before + block_rows) div {marker_interval} > rows_before div {marker_interval}"
    )
    exploded = skew_join(blocks, marker_spans, ["worker_id", "span"]).selectExpr(
        "worker_id",
        "span",
        "rows_before",
        f"explode({line_numbers('block', 'timeouts')}) AS line_no",
    )
    numbered = number_rows_in_blocks(
        exploded, ["worker_id"], "span", ["line_no"], "timeout_no"
    )
    markers = numbered.filter(f"timeout_no % {marker_interval} = 0").selectExpr(
        "worker_id",
        "'producer' AS worker_role",
        "line_no",
        "concat('Filtered ', timeout_no, ' TimeoutExceptions.') AS message",
        "true AS is_marker",
    )
    return derive(retained_lines, is_marker="false").unionByName(markers)


def aggregate_line_blocks(console_lines: DataFrame) -> DataFrame:
    """Collect each counter's line set and the last line, per worker and block of line numbers."""
    return aggregate_by(
        derive(console_lines, block=block_index("line_no")),
        [*WORKER_KEY, "block"],
        **{
            name: collect_line_set("line_no", condition)
            for name, condition in _COUNTER_CONDITIONS.items()
        },
        last_line="max(struct(line_no, message))",
    )


def merge_line_blocks(blocks: DataFrame) -> DataFrame:
    """Merge `aggregate_line_blocks` results from multiple, possibly overlapping, batches of output."""
    return aggregate_by(
        blocks,
        [*WORKER_KEY, "block"],
        **{name: f"bit_or({name})" for name in _COUNTER_CONDITIONS},
        last_line="max(last_line)",
    )


def compute_worker_counters(blocks: DataFrame) -> DataFrame:
    """Compute each worker's line, timeout, error and warning counts and last line from `aggregate_line_blocks` output."""
    return aggregate_by(
        blocks,
        WORKER_KEY,
        **{name: count_lines(name) for name in _COUNTER_CONDITIONS},
        last_line_no="max(last_line).line_no",
        last_message="max(last_line).message",
    )


def summary_records(console_lines: DataFrame) -> DataFrame:
    """Build each worker's final summary record, both as columns and as JSON with string values."""
    worker_counters = compute_worker_counters(
        aggregate_line_blocks(
            console_lines.filter("worker_role IN ('producer', 'consumer')")
        )
    )
    summaries = worker_counters.selectExpr(
        *WORKER_KEY,
        "IF(worker_role = 'producer', coalesce(last_message, ''), NULL) AS test_summary",
        "IF(worker_role = 'producer', timeout_lines, NULL) AS timeout_exception_count",
        "IF(worker_role = 'producer', error_lines, NULL) AS error_count",
        "IF(worker_role = 'consumer', warning_lines, NULL) AS too_few_messages_count",
    )
    json_fields = ", ".join(
        f"string({name}) AS {name}"
        for name in summaries.columns
        if name not in WORKER_KEY
    )
    return derive(
        summaries,
        record_json=f"to_json(struct(worker_role AS type, {json_fields}), map('ignoreNullFields', 'true'))",
    )


def frequent_errors(console_lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the message patterns (digits masked) that make up at least `min_share` of all error and timeout lines.

    Counts are exact, since line sets make exact counting as cheap as an approximate sketch.
    """
    error_lines = derive(
        console_lines.filter(f"{_IS_TIMEOUT} OR {_IS_ERROR}"),
        pattern="regexp_replace(message, '[0-9]+', '#')",
        block=block_index("line_no"),
    )
    blocks = aggregate_by(
        error_lines, ["pattern", "worker_id", "block"], seen=collect_line_set("line_no")
    )
    patterns = aggregate_by(blocks, ["pattern"], line_count=count_lines("seen"))
    with_total = patterns.withColumn(
        "total_lines", patterns.selectExpr("sum(line_count)").scalar()
    )
    return with_total.filter(f"line_count >= {min_share} * total_lines")
