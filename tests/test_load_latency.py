"""Tests for sliding load and latency windows: shuffle volume and edge cases. All log lines are synthetic."""

import pytest

from loadsweep.operators.load_latency import load_and_latency
from tests.builders import (
    STACK,
    at,
    make_df,
    make_full_report,
    make_log_line,
    generate_log_lines,
)
from tests.support import collect_tuples, collect_task_metrics


def compute_windows(lines_df, **window_options):
    spark = lines_df.sparkSession
    stacks_df = make_df(
        spark,
        "stacks",
        [(STACK, "logs", "cluster", at(0)), ("unlogged", None, "other", at(0))],
    )
    return load_and_latency(
        make_df(spark, "broker_metrics", []), lines_df, stacks_df, **window_options
    )


def test_windows_are_pre_aggregated_before_shuffle_regardless_of_partition_count(
    spark, tmp_path
):
    session, rows = spark.newSession(), []
    session.conf.set("spark.sql.shuffle.partitions", "100")
    # Stateful streaming queries run without adaptive query execution.
    session.conf.set("spark.sql.adaptive.enabled", "false")
    windows_df = compute_windows(
        generate_log_lines(session, 6000, message=repr(make_full_report(records=10)))
    )
    task_metrics = collect_task_metrics(
        session, tmp_path / "events", lambda: rows.extend(windows_df.collect())
    )
    assert sum(row.records_sent for row in rows) == 5 * 6000 * 10
    assert task_metrics["rows_shuffled"] < 2.1 * 6000


@pytest.mark.parametrize(("length", "slide"), [(300, 60), (90, 60), (7, 7)])
def test_line_is_counted_once_per_window_containing_its_timestamp(spark, length, slide):
    pre_epoch_offset = -at(0).timestamp() - 0.5
    line_offsets = [
        (1, pre_epoch_offset),
        (2, 29.999999),
        (2, 30),
        (None, 59),
        (-5, 60),
        (4095, 3599.999999),
        (4096, 3600),
    ]
    lines = [
        make_log_line(
            None if n % 2 else "s", line_no, make_full_report(records=2**n), offset
        )
        for n, (line_no, offset) in enumerate(line_offsets)
    ]
    ignored_lines = [
        make_log_line("t", 1, None),
        make_log_line("t", 2, ""),
        (None, *make_log_line("t", 3, make_full_report())[1:]),
    ]
    windows_df = compute_windows(
        make_df(spark, "log_lines", lines * 2 + ignored_lines),
        window_seconds=length,
        slide_seconds=slide,
    )

    expected = {}
    for n, (_, offset) in enumerate(line_offsets):
        epoch_seconds = int(at(offset).timestamp() // 1)
        for start in range(
            epoch_seconds - epoch_seconds % slide, epoch_seconds - length, -slide
        ):
            expected[start] = expected.get(start, 0) + 2**n
    actual_df = windows_df.selectExpr(
        "unix_seconds(window_start) AS start", "records_sent"
    )
    assert collect_tuples(actual_df, "*") == sorted(expected.items())
    assert compute_windows(make_df(spark, "log_lines", [])).isEmpty()
