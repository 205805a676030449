"""Tests for filtering and summarising raw worker output, using synthetic data."""

import json

import pytest

from loadsweep.functions.lines import TOO_FEW_MESSAGES_TEXT
from loadsweep.operators import console
from tests.builders import at, make_df
from tests.support import assert_same_rows, collect_tuples


@pytest.mark.parametrize("interval", [1000, 40000])
def test_emits_marker_for_every_nth_distinct_timeout(spark, interval):
    lines = spark.range(1, 130000).selectExpr(
        "1L AS worker_id",
        "'producer' AS worker_role",
        "id AS line_no",
        "IF(id % 3 = 0, 'fine', 'a TimeoutException') AS message",
    )
    filtered = console.suppress_timeout_lines(
        lines.union(lines.filter("line_no % 5 = 0")), interval
    )
    timeouts = [n for n in range(1, 130000) if n % 3]
    assert collect_tuples(filtered.filter("is_marker"), "line_no", "message") == [
        (timeouts[count - 1], f"Filtered {count} TimeoutExceptions.")
        for count in range(interval, len(timeouts) + 1, interval)
    ]
    assert filtered.filter("NOT is_marker").count() == 129999 - len(timeouts)


def test_suppresses_only_producer_timeouts(spark):
    expected = [
        (1, "producer", 1, None),
        (1, "producer", 2, ""),
        (1, "producer", 3, "timeoutexception"),
        (2, "consumer", 1, "TimeoutException"),
    ]
    lines = make_df(
        spark,
        "console_lines",
        [*expected, *expected, (1, "producer", 4, "TimeoutException")],
    )
    assert (
        collect_tuples(console.suppress_timeout_lines(lines).drop("is_marker"), "*")
        == expected
    )


def test_summary_records_round_trip_through_json(spark):
    last_message = 'said "no"\tat C:\\tmp, TimeoutException error'
    rows = [
        (1, "producer", 64, last_message),
        (1, "producer", 64, last_message),
        (1, "producer", 63, "error"),
        (1, "producer", 1, "Error"),
    ]
    rows += [
        (2, "producer", 1, None),
        (3, "consumer", 1, TOO_FEW_MESSAGES_TEXT),
        (4, "admin", 1, "error"),
    ]
    records = collect_tuples(
        console.summary_records(make_df(spark, "console_lines", rows)),
        "worker_id",
        "record_json",
    )
    assert [json.loads(text) for _, text in records] == [
        {
            "type": "producer",
            "test_summary": last_message,
            "timeout_exception_count": "1",
            "error_count": "2",
        },
        {
            "type": "producer",
            "test_summary": "",
            "timeout_exception_count": "0",
            "error_count": "0",
        },
        {"type": "consumer", "too_few_messages_count": "1"},
    ]


def test_merging_overlapping_blocks_matches_full_aggregation(spark):
    rows = [
        (1, "producer", n, "error" if n % 2 else None, at(0))
        for n in (-1, 0, 1, 63, 64, 65, 2**40)
    ]
    first, second, full = (
        console.aggregate_line_blocks(make_df(spark, "console_lines", batch))
        for batch in (rows[:5], rows[2:], rows)
    )
    merged = console.compute_worker_counters(
        console.merge_line_blocks(first.union(second))
    )
    assert_same_rows(merged, console.compute_worker_counters(full))
    assert collect_tuples(
        merged, "line_count", "error_lines", "last_line_no", "last_message"
    ) == [(7, 4, 2**40, None)]
