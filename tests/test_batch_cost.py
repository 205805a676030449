"""Test that the read cost of a small batch does not grow with the size of a live table."""

import pytest

from loadsweep.analysis import Analysis
from loadsweep.sources.pruning import (
    MAX_LISTED_VALUES,
    around,
    build_time_range_predicate,
    build_key_filter,
)
from loadsweep.sources.stored import ROWS_PER_PAGE
from loadsweep.streaming.broker_windows import ClusterThroughput
from loadsweep.streaming.control_loop import DepletionWatch, SaturationAlerts
from loadsweep.streaming.log_ingest import LogIngest
from loadsweep.streaming.workers import ProducerStats
from tests.builders import (
    BELOW_99_PERCENT,
    STACK,
    append_rows,
    make_analysis,
    at,
    attempt,
    make_final_record,
    make_command,
    process_batch,
    make_execution,
    make_df,
    job,
    make_log_line,
    generate_log_lines,
    sample,
    make_spec,
    stream,
    make_summary,
)
from tests.support import collect_tuples, collect_task_metrics

DAY = 86400
DELIVERIES, JOBS_EACH = 52, 100


def lines_of_day(day, jobs):
    messages = [make_command(), make_summary(), make_final_record(5.0)]
    streams = (f"s{day * JOBS_EACH + n}-0" for n in range(jobs))
    return [
        make_log_line(stream, n, text, day * DAY + n)
        for stream in streams
        for n, text in enumerate(messages, 1)
    ]


def samples_of_day(day, brokers):
    return [
        sample(broker, day * DAY + seconds, 60)
        for broker in range(brokers)
        for seconds in (10, 400, 900)
    ]


@pytest.mark.parametrize(
    "kind", [SaturationAlerts, ProducerStats, DepletionWatch, ClusterThroughput]
)
def test_small_batch_read_cost_does_not_grow_with_table_size(
    spark, tmp_path, record_property, kind
):
    job_ids = range(DELIVERIES * JOBS_EACH)
    depletion_jobs = [
        job(-1 - day, command="deplete-credits", created_at=at(day * DAY))
        for day in range(DELIVERIES)
    ]
    thresholds = {"upper_threshold": {"mb_per_sec": 5}}
    spec = make_spec(
        skip_remaining_throughput=BELOW_99_PERCENT, depletion_configuration=thresholds
    )
    append_rows(
        tmp_path,
        stacks=[(STACK, "logs", "cluster", at(0))],
        executions=[make_execution(input=spec, status="RUNNING", stop_ts=None)],
        test_jobs=[*map(job, job_ids), *depletion_jobs],
        job_attempts=list(map(attempt, job_ids)),
    )
    table = kind(Analysis.of(spark, str(tmp_path)), str(tmp_path / "live"))
    rows_read = []
    make_rows = lines_of_day if kind.source == "log_lines" else samples_of_day
    for day in range(DELIVERIES):
        if day not in (5, 51):
            table.collect(
                make_df(spark, kind.source, make_rows(day, JOBS_EACH)).coalesce(1),
                f"day{day}",
            )
            continue
        table.settle()
        count_before, small_batch = table.results.read().count(), make_df(
            spark, kind.source, make_rows(day, 2)
        )
        rows_read.append(
            collect_task_metrics(
                spark,
                tmp_path / f"events{day}",
                lambda: table.apply(small_batch, f"day{day}"),
            )["rows_read"]
        )
        assert table.results.read().count() > count_before
    record_property("rows_read", rows_read)
    assert 0 < rows_read[1] <= 1.2 * rows_read[0] < 4 * ROWS_PER_PAGE


def test_large_producer_batch_scans_new_rows_twice_and_existing_rows_once(
    spark, tmp_path
):
    def make_batch(stream_ids):
        return make_df(
            spark,
            "log_lines",
            [
                row
                for n in stream_ids
                for row in stream(f"s{n}", make_command(), make_summary())
            ],
        )

    num_streams = 2 * MAX_LISTED_VALUES
    table = ProducerStats(
        make_analysis(spark, executions=[make_execution()]), str(tmp_path / "live")
    )
    table.apply(make_batch(range(0, 2 * num_streams, 2)), "even")
    table.collect(make_batch(range(1, 2 * num_streams, 2)), "odd")
    lines_per_batch = 2 * num_streams
    assert (
        collect_task_metrics(spark, tmp_path / "events", table.settle_as_listed)[
            "rows_read"
        ]
        < 3.1 * lines_per_batch
    )
    assert table.read().count() == 2 * num_streams


def test_ingested_files_are_compacted_incrementally(spark, tmp_path):
    table = LogIngest(make_analysis(spark), str(tmp_path), folders_per_merge=2)
    for n in range(1, 6):
        ingest_stats = process_batch(
            table, f"batch{n}", [make_log_line("s", n, "x"), make_log_line("s", 1, "x")]
        )
    assert collect_tuples(ingest_stats, "line_count") == [(5,)]
    assert [folder.rank for folder in table.archive.folders] == [0, 2]
    assert len(table.archive.superseded_folders()) == 6


def test_ingest_shuffles_lines_once_in_initial_and_incremental_batches(spark, tmp_path):
    table = LogIngest(make_analysis(spark), str(tmp_path / "live"))
    for label, start in (("first", 0), ("overlapping", 9_900)):
        batch = generate_log_lines(spark, start + 10_000, start).union(
            generate_log_lines(spark, start + 200, start)
        )
        assert (
            collect_task_metrics(
                spark, tmp_path / label, lambda: table.apply(batch, label)
            )["rows_shuffled"]
            < 11_000
        )
    assert collect_tuples(table.read(), "line_count", "stream_count") == [(19_900, 10)]


@pytest.mark.parametrize("max_listed", [1, 100])
@pytest.mark.parametrize("columns", [["name"], ["n"], ["name", "n"]])
def test_in_list_and_range_key_filters_select_same_rows(spark, columns, max_listed):
    stored_rows = [
        (name, n)
        for name in (None, "", "it's", "${x}\\", "NULL", "é\n", "z")
        for n in (None, -(2**63), 0, 7)
    ]
    lookup_keys = [
        (None, None),
        ("", -(2**63)),
        ("it's", 7),
        ("${x}\\", 7),
        ("é\n", None),
    ]
    df, keys = (
        make_df(spark, "name string, n bigint", rows)
        for rows in (stored_rows, lookup_keys * 2)
    )
    keys = keys.select(columns)
    expected = [
        row for row in collect_tuples(df, *columns) if row in collect_tuples(keys, "*")
    ]
    assert collect_tuples(build_key_filter(keys, max_listed)(df), *columns) == expected
    assert build_key_filter(keys.limit(0), max_listed)(df).isEmpty()


def test_time_ranges_split_at_largest_gaps(spark):
    hours = spark.range(100).selectExpr("id", "timestamp_seconds(id * 3600) AS ts")
    filtered_df = hours.filter(
        build_time_range_predicate(
            [(90, 90), (1, 9), (2, 3), (12, 12), (50, 51)], 3600, max_ranges=3
        )
    )
    assert [n for (n,) in collect_tuples(filtered_df, "id")] == [
        *range(1, 13),
        50,
        51,
        90,
    ]
    intervals = hours.filter("id IN (3, 70)").selectExpr(
        "ts AS a", "IF(id = 3, ts + INTERVAL 1 HOUR, ts) AS b"
    )
    assert collect_tuples(around(intervals, "a", "b")(hours), "id") == [
        (3,),
        (4,),
        (70,),
    ]
