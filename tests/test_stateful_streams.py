"""Tests for deadlines and sliding windows in Spark's state store across micro-batches, failures and restarts."""

import os
import subprocess
import sys
from functools import partial
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loadsweep.analysis import Analysis
from loadsweep.sources.schemas import TABLE_SCHEMAS
from loadsweep.streaming.load_latency import LoadAndLatency
from loadsweep.streaming.overdue import OverdueTests
from tests.builders import (
    STACK,
    append_rows,
    make_arrow_table,
    at,
    attempt,
    make_final_record,
    make_full_report,
    job,
    make_log_line,
    sample,
)
from tests.support import assert_matches_sql, fail_after, collect_tuples


def opened(table_factory, spark, folder):
    return table_factory(Analysis.of(spark, str(folder)), str(folder / "live"))


def run_until_failure(table, stored=True):
    table.store = fail_after(table.store if stored else lambda *args: None)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        table.catch_up()


def make_heartbeat_line(ingested_sec):
    """Return a log line that belongs to no test and is ingested at the given time."""
    return make_log_line(
        "other", round(ingested_sec * 1e6), None, ingested_sec, delay=0
    )


def record(log_stream, ingested_sec, line_no=1):
    return make_log_line(
        log_stream, line_no, make_final_record(), 60, delay=ingested_sec - 60
    )


@pytest.mark.parametrize(
    ("name", "kind", "feeds", "static"),
    [
        (
            "stream_overdue_tests",
            OverdueTests,
            ["log_lines"],
            ["test_jobs", "job_attempts"],
        ),
        (
            "stream_load_and_latency",
            LoadAndLatency,
            ["log_lines", "broker_metrics"],
            ["stacks"],
        ),
    ],
)
def test_in_order_stream_matches_batch_result_after_crash(
    spark, tiny_data_dir, tmp_path, name, kind, feeds, static
):
    def append_chunk(chunk_index):
        for feed in feeds:
            rows = pq.read_table(f"{tiny_data_dir}/{feed}.parquet")
            chunk_size = len(rows) // 3 + 1
            sorted_rows = rows.take(pc.sort_indices(rows["ingested_at"]))
            append_rows(
                tmp_path,
                **{
                    feed: sorted_rows.slice(
                        chunk_index * chunk_size, chunk_size + 1
                    ).to_pylist()
                },
            )

    for table in static:
        (tmp_path / f"{table}.parquet").symlink_to(f"{tiny_data_dir}/{table}.parquet")
    append_chunk(0)
    opened(kind, spark, tmp_path).catch_up()
    append_chunk(1)
    run_until_failure(opened(kind, spark, tmp_path))
    append_chunk(2)
    assert_matches_sql(
        opened(kind, spark, tmp_path).catch_up(end_of_feed=True), name, tiny_data_dir
    )


def test_alert_fires_when_feed_is_one_microsecond_past_deadline(
    spark, tmp_path, caplog
):
    def ingest_and_collect_alerts(*lines):
        append_rows(tmp_path, log_lines=list(lines))
        return collect_tuples(opened(OverdueTests, spark, tmp_path).catch_up(), "*")

    jobs = [
        job(1, num_producers=3),
        job(2),
        job(3),
        job(4),
        job(5, command="deplete-credits"),
        job(6),
        job(7),
    ]
    attempts = [
        attempt(1, 0),
        attempt(1, 1),
        attempt(1, 1, attempt=1, log_stream="retry"),
        attempt(2),
        attempt(3),
    ]
    attempts += [
        attempt(4),
        attempt(4, 1, stopped_at=None),
        attempt(5),
        attempt(7, stopped_at=at(9000)),
    ]
    append_rows(tmp_path, test_jobs=jobs, job_attempts=attempts)
    assert opened(OverdueTests, spark, tmp_path).read().isEmpty()
    assert (
        ingest_and_collect_alerts(
            record("s1-0", 70), record("retry", 80), make_heartbeat_line(90)
        )
        == []
    )
    assert ingest_and_collect_alerts(record("s1-0", 70), record("s2-0", 90)) == []
    expected_alerts = [(1, 1, at(90), 3, 1, [1, 2]), (3, 1, at(90), 1, 0, [0])]
    assert ingest_and_collect_alerts(record("s1-1", 90.000001)) == expected_alerts
    assert "2 tests are overdue" in caplog.text
    assert (
        ingest_and_collect_alerts(record("s1-0", 70), record("s3-0", 500))
        == expected_alerts
    )
    state = (
        spark.read.format("statestore")
        .option("stateVarName", "test")
        .load(str(tmp_path / "live" / "checkpoint"))
    )
    assert collect_tuples(state, "key.job_id") == [(7,)]


def test_handles_late_arriving_job_metadata_across_crashes(spark, tmp_path):
    append_rows(
        tmp_path,
        test_jobs=[],
        job_attempts=[],
        log_lines=[record("s1-0", 61), record("s2-0", 62)],
    )
    assert opened(OverdueTests, spark, tmp_path).catch_up().isEmpty()
    append_rows(tmp_path, log_lines=[record("s1-1", 63), make_heartbeat_line(500)])
    run_until_failure(opened(OverdueTests, spark, tmp_path), stored=False)
    attempts = [attempt(n, idx) for n in (1, 2) for idx in (0, 1)]
    append_rows(
        tmp_path,
        test_jobs=[job(n, num_producers=2) for n in (1, 2)],
        job_attempts=attempts,
    )
    columns = ["job_id", "found", "missing_producers"]
    assert collect_tuples(
        opened(OverdueTests, spark, tmp_path).catch_up(), *columns
    ) == [(2, 1, [1])]
    append_rows(
        tmp_path, test_jobs=[job(3)], job_attempts=[attempt(3, log_stream=None)]
    )
    run_until_failure(opened(OverdueTests, spark, tmp_path))
    assert collect_tuples(
        opened(OverdueTests, spark, tmp_path).catch_up(), *columns
    ) == [(2, 1, [1]), (3, 0, [0])]


def test_late_arriving_retry_or_worker_extends_deadline_without_duplicate_alerts(
    spark, tmp_path
):
    def ingest_and_collect_alerts(**rows_by_table):
        append_rows(tmp_path, **rows_by_table)
        return collect_tuples(
            opened(OverdueTests, spark, tmp_path).catch_up(),
            "job_id",
            "deadline",
            "missing_producers",
        )

    def make_retry(job_id, stopped_at):
        return attempt(
            job_id, attempt=1, log_stream=f"retry{job_id}", stopped_at=stopped_at
        )

    jobs = [job(1), job(2, num_producers=2), job(3), job(4), job(5)]
    attempts = [*map(attempt, (1, 2, 3, 4)), attempt(5, stopped_at=at(0))]
    initial_alerts = [(5, at(30), [0])]
    assert (
        ingest_and_collect_alerts(
            test_jobs=jobs, job_attempts=attempts, log_lines=[record("s2-0", 61)]
        )
        == initial_alerts
    )

    append_rows(tmp_path, job_attempts=[make_retry(4, None)])
    late_attempts = [
        make_retry(1, at(200)),
        attempt(2, 1, stopped_at=at(200)),
        make_retry(3, at(200)),
        make_retry(5, at(200)),
    ]
    assert (
        ingest_and_collect_alerts(
            job_attempts=late_attempts,
            log_lines=[record("s1-0", 100), make_heartbeat_line(150)],
        )
        == initial_alerts
    )

    stopped_retry = make_arrow_table(
        TABLE_SCHEMAS["job_attempts"], [make_retry(4, at(300))]
    )
    pq.write_table(stopped_retry, tmp_path / "job_attempts.parquet" / "1.parquet")
    assert ingest_and_collect_alerts(log_lines=[make_heartbeat_line(400)]) == [
        (2, at(230), [1]),
        (3, at(230), [0]),
        (4, at(330), [0]),
        *initial_alerts,
    ]
    state = (
        spark.read.format("statestore")
        .option("stateVarName", "test")
        .load(str(tmp_path / "live" / "checkpoint"))
    )
    assert state.isEmpty()


def test_changed_grace_period_applies_after_crash(spark, tmp_path):
    append_rows(
        tmp_path,
        test_jobs=[job(1), job(2)],
        job_attempts=[attempt(1), attempt(2)],
        log_lines=[make_heartbeat_line(70)],
    )
    assert opened(OverdueTests, spark, tmp_path).catch_up().isEmpty()
    append_rows(tmp_path, log_lines=[record("s1-0", 160), record("s2-0", 161)])
    run_until_failure(opened(OverdueTests, spark, tmp_path), stored=False)
    extended_grace_table = opened(
        partial(OverdueTests, grace_seconds=100), spark, tmp_path
    )
    assert collect_tuples(extended_grace_table.catch_up(), "job_id", "deadline") == [
        (2, at(160))
    ]


def test_streams_start_when_library_is_importable_only_on_driver(spark, tmp_path):
    append_rows(
        tmp_path,
        test_jobs=[job(1)],
        job_attempts=[attempt(1)],
        log_lines=[make_heartbeat_line(500)],
    )
    (tmp_path / "results").mkdir()
    (tmp_path / "results" / "test-1-producer-0.log").write_text(make_full_report())
    driver_script = f"""
import sys
sys.path.insert(0, {str(Path(__file__).parents[1])!r})
from pyspark.sql import SparkSession
from loadsweep.analysis import Analysis
from loadsweep.streaming.overdue import OverdueTests
from loadsweep.streaming.results_folder import ResultsFolder
builder = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
analysis = Analysis.of(builder.config("spark.sql.shuffle.partitions", "2").getOrCreate(), ".")
assert OverdueTests(analysis, "overdue").catch_up().count() == 1
assert ResultsFolder(analysis, "folder", "results").catch_up().count() == 1
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", driver_script],
        cwd=tmp_path,
        env=env,
        check=True,
        timeout=300,
    )


def test_windows_close_on_min_watermark_and_late_and_dropped_rows_are_counted(
    spark, tmp_path
):
    def ingest_and_catch_up(end_of_feed=False, **rows_by_table):
        append_rows(tmp_path, **rows_by_table)
        table = opened(LoadAndLatency, spark, tmp_path)
        return table, table.catch_up(end_of_feed=end_of_feed).filter(
            "cluster_name = 'cluster'"
        ).drop("cluster_name")

    seconds_per_year = 365 * 86400
    stack_rows = [
        (STACK, "logs", "cluster", at(0)),
        ("again", "logs", "cluster", at(0)),
        ("next", "logs", "other", at(0)),
    ]
    reports = [
        make_log_line("s", 1, make_full_report(records=100, avg=2.0), 0),
        make_log_line("s", 2, make_full_report(records=900), 0, delay=301),
    ]
    samples = [
        sample(1, 0, 1),
        sample(1, 30, 3),
        sample(1, seconds_per_year, 7, delay=40 - seconds_per_year),
        sample(9, 359, 1, "CpuIdle"),
    ]
    table, closed_windows = ingest_and_catch_up(
        stacks=stack_rows,
        broker_metrics=samples,
        log_lines=[*reports * 2, make_heartbeat_line(5000)],
    )
    assert closed_windows.isEmpty()

    max_delay_sample = sample(2, 60, 4, delay=300)
    table, closed_windows = ingest_and_catch_up(
        broker_metrics=[
            max_delay_sample,
            sample(3, 59, 50, delay=301),
            sample(9, 420, 1, "CpuIdle"),
        ]
    )
    assert closed_windows.isEmpty()
    table, closed_windows = ingest_and_catch_up(
        broker_metrics=[sample(9, 420, 1, "CpuIdle")],
        log_lines=[make_heartbeat_line(5001)],
    )
    initial_windows = [(at(-240), 1, 3, 100, 2, 90), (at(-180), 2, 7, 100, 2, 90)]
    assert collect_tuples(closed_windows, "*") == initial_windows
    assert (
        collect_tuples(
            table.read().filter("cluster_name = 'other'"), "brokers", "mb_in"
        )
        == [(0, None)] * 2
    )
    assert (table.dropped_rows, collect_tuples(table.late_rows(), "*")) == (
        0,
        [("broker_metrics", 1), ("log_lines", 1)],
    )

    out_of_order_sample = sample(4, 1, 10)
    table, windows = ingest_and_catch_up(
        True,
        broker_metrics=[out_of_order_sample, sample(9, 4000, 1, "CpuIdle")],
        log_lines=[make_heartbeat_line(5002)],
    )
    assert (
        table.dropped_rows == opened(LoadAndLatency, spark, tmp_path).dropped_rows == 2
    )
    later_windows = [(at(start), 3, 17, 100, 2, 90) for start in (-120, -60, 0)] + [
        (at(60), 1, 4, 0, None, None)
    ]
    future_windows = [
        (at(seconds_per_year + start), 1, 7, 0, None, None)
        for start in range(-240, 60, 60)
    ]
    assert (
        collect_tuples(windows, "*") == initial_windows + later_windows + future_windows
    )
    assert (
        collect_tuples(table.open_windows().drop("cluster_name"), "*") == future_windows
    )
