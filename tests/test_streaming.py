"""Streaming tables produce the same results regardless of input order, batch boundaries and restarts."""

import os
import random
from shutil import copytree, ignore_patterns

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loadsweep.analysis import Analysis
from loadsweep.operators import worker_files
from loadsweep.sources.folders import read_log_files
from loadsweep.sources.schemas import TABLE_SCHEMAS
from loadsweep.sources.stored import OutboxTable, AppendTable
from loadsweep.streaming.broker_windows import BrokerSkewAlerts, ClusterThroughput
from loadsweep.streaming.control_loop import (
    CompletedTests,
    DepletionWatch,
    SaturationAlerts,
)
from loadsweep.streaming.log_ingest import LogIngest
from loadsweep.streaming.results_folder import ResultsFolder
from loadsweep.streaming.workers import (
    ErrorBursts,
    LocalResults,
    ProducerStats,
    ScrubCounters,
)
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
    sample,
    make_spec,
    make_summary,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    fail_after,
    collect_tuples,
)

LIVE_TABLES = {
    "stream_log_ingest": LogIngest,
    "stream_scrub_counters": ScrubCounters,
    "stream_error_bursts": ErrorBursts,
    "stream_cluster_throughput": ClusterThroughput,
    "stream_broker_skew_alerts": BrokerSkewAlerts,
    "stream_depletion_watch": DepletionWatch,
    "stream_test_completion": CompletedTests,
    "stream_saturation_alerts": SaturationAlerts,
    "stream_local_results": LocalResults,
}


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_shuffled_overlapping_input_matches_batch_result_after_crash(
    spark, tiny_data_dir, tmp_path, name
):
    table_cls = LIVE_TABLES[name]
    for static_table in TABLE_SCHEMAS.keys() - {table_cls.source}:
        (tmp_path / f"{static_table}.parquet").symlink_to(
            f"{tiny_data_dir}/{static_table}.parquet"
        )
    source_dir = tmp_path / f"{table_cls.source}.parquet"
    source_dir.mkdir()
    rows = pq.read_table(f"{tiny_data_dir}/{table_cls.source}.parquet")
    rows = rows.take(random.Random(0).sample(range(len(rows)), len(rows)))
    chunk_size = len(rows) // 3

    def open_table():
        return table_cls(Analysis.of(spark, str(tmp_path)), str(tmp_path / "live"))

    pq.write_table(rows.slice(0, chunk_size + 20), source_dir / "1.parquet")
    failing_table = open_table()
    failing_table.collect = fail_after(failing_table.collect)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        failing_table.catch_up()

    pq.write_table(rows.slice(chunk_size, chunk_size + 20), source_dir / "2.parquet")
    pq.write_table(rows.slice(2 * chunk_size), source_dir / "3.parquet")
    open_table().catch_up(files_per_batch=1)
    table = open_table()
    assert_matches_sql(table.flush(), name, tiny_data_dir)
    if getattr(table, "result_store", None) is OutboxTable:
        assert_same_rows(table.results.announced.read(), table.results.read())
        assert not table.results.corrections.exists


def test_partitioned_source_resumes_after_checkpoint_loss(spark, tmp_path):
    def add_line(line_no):
        df = make_df(spark, "console_lines", [(1, "producer", line_no, "error", at(0))])
        df.write.mode("append").partitionBy("worker_role").parquet(
            str(tmp_path / "console_lines.parquet")
        )

    def catch_up(folder):
        counters = ScrubCounters(
            Analysis.of(spark, str(tmp_path)), str(tmp_path / folder)
        ).catch_up()
        return collect_tuples(counters, "worker_role", "error_lines")

    add_line(1)
    assert catch_up("live") == [("producer", 1)]
    copytree(
        tmp_path / "live", tmp_path / "restored", ignore=ignore_patterns("checkpoint")
    )
    add_line(2)
    assert catch_up("restored") == [("producer", 2)]


def test_recovers_from_crash_between_state_and_result_writes(spark, tmp_path):
    rows = [(1, "producer", 1, "error", at(0))]
    failing_table = ScrubCounters(make_analysis(spark), str(tmp_path))
    assert failing_table.read().isEmpty()
    failing_table.evidence.append = fail_after(failing_table.evidence.append)
    with pytest.raises(RuntimeError, match="stopped on purpose"):
        process_batch(failing_table, "first", rows)
    assert collect_tuples(
        process_batch(
            ScrubCounters(make_analysis(spark), str(tmp_path)), "first", rows
        ),
        "error_lines",
    ) == [(1,)]


def test_windows_are_emitted_once_after_watermark_passes(spark, tmp_path):
    table = ClusterThroughput(make_analysis(spark), str(tmp_path))
    assert process_batch(table, "a", [sample(1, 0, 1), sample(1, 310, 8)]).isEmpty()
    assert process_batch(
        table, "b", [sample(2, 299, 2, delay=300), sample(3, 298, 50, delay=301)]
    ).isEmpty()
    assert process_batch(table, "quiet", []).isEmpty()
    assert collect_tuples(
        process_batch(table, "c", [sample(1, 600, 5)]), "window_start", "mb_in"
    ) == [(at(0), 3)]
    assert collect_tuples(table.flush(), "window_start", "mb_in") == [
        (at(0), 3),
        (at(300), 8),
        (at(600), 5),
    ]
    assert table.results.announced.read().count() == 3
    assert not table.results.corrections.exists
    assert collect_tuples(table.late_samples(), "*") == [("cluster", 1)]


def test_backfill_recomputes_only_affected_windows_and_writes_corrections(
    spark, tmp_path
):
    process_batch(
        ClusterThroughput(make_analysis(spark), str(tmp_path)),
        "a",
        [sample(1, t, 1) for t in (0, 300, 600, 5000)],
    )
    table = ClusterThroughput(make_analysis(spark), str(tmp_path))
    compute_inputs = []
    original_compute = table.compute
    table.compute = lambda state_df: compute_inputs.append(
        state_df
    ) or original_compute(state_df)
    columns = ["window_start", "brokers", "mb_in"]
    initial_rows = [(at(0), 1, 1), (at(300), 1, 1), (at(600), 1, 1)]
    assert collect_tuples(
        process_batch(table, "old", [sample(2, 10, 5)]), *columns
    ) == [(at(0), 2, 6), *initial_rows[1:]]
    assert collect_tuples(table.results.announced.read(), *columns) == initial_rows
    assert collect_tuples(table.results.corrections.read(), *columns) == [(at(0), 2, 6)]
    assert [state_df.count() for state_df in compute_inputs] == [2]


def with_cluster_name(name, *samples):
    return [(name, *row[1:]) for row in samples]


def test_clock_skew_does_not_close_windows_of_other_clusters(spark, tmp_path):
    table = ClusterThroughput(make_analysis(spark), str(tmp_path))
    seconds_per_year = 365 * 86400
    assert process_batch(
        table, "ahead", with_cluster_name("wrong clock", sample(1, seconds_per_year, 9))
    ).isEmpty()
    assert process_batch(table, "a", [sample(1, 0, 1)]).isEmpty()
    assert process_batch(table, "b", [sample(2, 10, 5)]).isEmpty()
    process_batch(table, "c", [sample(1, 600, 1)])
    assert collect_tuples(
        table.results.announced.read(), "window_start", "brokers", "mb_in"
    ) == [(at(0), 2, 6)]
    assert not table.results.corrections.exists


def test_idle_cluster_windows_close_when_two_other_clusters_are_an_hour_ahead(
    spark, tmp_path
):
    def restart_and_process(label, rows):
        table = ClusterThroughput(make_analysis(spark), str(tmp_path))
        return collect_tuples(process_batch(table, label, rows), "cluster_name"), table

    assert (
        restart_and_process(
            "a", [sample(1, 0, 1), *with_cluster_name("x", sample(1, 9000, 1))]
        )[0]
        == []
    )
    assert restart_and_process("b", with_cluster_name("y", sample(1, 3600, 1)))[0] == []
    cluster_names, table = restart_and_process(
        "c", with_cluster_name("y", sample(1, 3601, 1))
    )
    assert cluster_names == [("cluster",)]
    assert set(
        collect_tuples(
            table.backlog.snapshots.read_step(table.results.labels[-1]), "cluster_name"
        )
    ) == {("x",), ("y",)}


def test_clock_skew_does_not_time_out_depletion_on_other_clusters(spark, tmp_path):
    spec_json = make_spec(
        depletion_configuration={"upper_threshold": {"mb_per_sec": 50}}
    )
    jobs = [job(1, command="deplete-credits")]
    analysis = make_analysis(
        spark,
        executions=[make_execution(input=spec_json)],
        test_jobs=jobs,
        job_attempts=[],
    )
    table = DepletionWatch(analysis, str(tmp_path))
    assert process_batch(
        table,
        "a",
        [
            sample(1, 10, 5),
            *with_cluster_name("wrong clock", sample(1, 365 * 86400, 9)),
        ],
    ).isEmpty()
    assert process_batch(table, "b", [sample(1, 70, 60)]).isEmpty()
    events = process_batch(table, "c", [sample(1, 420, 0, metric="CpuIdle")])
    assert collect_tuples(events, "event", "event_ts") == [
        ("depleted", at(120)),
        ("exceeded", at(120)),
    ]


def test_late_line_merges_two_bursts_and_replaces_both(spark, tmp_path):
    table = ErrorBursts(make_analysis(spark), str(tmp_path))
    columns = ["start_ts", "end_ts", "line_count", "first_message"]
    non_error_lines = [
        make_log_line("s", 20 + n, text, 30)
        for n, text in enumerate([None, "Error", '{"error_count": "1"}', ""])
    ]
    error_lines = [
        make_log_line("s", 2, "an error", 0),
        make_log_line("s", 1, "TimeoutException", 0),
        make_log_line("s", 4, "error b", 60),
    ]
    error_lines.append(make_log_line("s", 5, "error c", 90.000001))
    last_burst = (at(90.000001), at(90.000001), 1, "error c")
    bursts = [
        (at(0), at(0), 2, "TimeoutException"),
        (at(60), at(60), 1, "error b"),
        last_burst,
    ]
    assert (
        collect_tuples(
            process_batch(table, "a", error_lines + non_error_lines), *columns
        )
        == bursts
    )
    late_line = make_log_line("s", 3, "error", 30, delay=3e6)
    merged_bursts = [(at(0), at(60), 4, "TimeoutException"), last_burst]
    assert (
        collect_tuples(
            process_batch(table, "b", [late_line, *error_lines[:2]]), *columns
        )
        == merged_bursts
    )
    wide_gap_table = ErrorBursts(make_analysis(spark), str(tmp_path), gap_seconds=60)
    assert collect_tuples(
        process_batch(wide_gap_table, "a", error_lines), *columns
    ) == [(at(0), at(90.000001), 4, "TimeoutException")]


def test_high_volume_errors_form_one_burst_with_compact_state(spark, tmp_path):
    error_lines = spark.range(200_000).selectExpr(
        "'logs' AS log_group",
        "'s' AS log_stream",
        "timestamp_millis(id % 100000 * 10) AS ts",
        "id % 100000 AS line_no",
        "'TimeoutException' AS message",
    )
    table = ErrorBursts(make_analysis(spark), str(tmp_path))
    table.apply(error_lines, "flood")
    assert collect_tuples(table.read(), "line_count") == [(100_000,)]
    assert table.evidence.read().count() < 2000


def test_corrections_retract_and_restore_skew_alert(spark, tmp_path):
    table = BrokerSkewAlerts(make_analysis(spark), str(tmp_path))
    columns = ["brokers", "mb_stddev", "slowest_broker"]
    samples_at_threshold = [sample(1, 60, 1), sample(2, 60, 2.5)]
    skewed_samples = [
        sample(1, 0, 9),
        sample(1, 30, 3),
        sample(2, 0, 1),
        sample(None, 0, 50),
        sample(3, 0, 50, delay=301),
    ]
    assert collect_tuples(
        process_batch(
            table, "a", [*skewed_samples, *samples_at_threshold, sample(1, 900, 1)]
        ),
        *columns,
    ) == [(2, 1, 2)]
    assert process_batch(table, "b", [sample(3, 1, 2), sample(4, 1, 2)]).isEmpty()
    assert collect_tuples(process_batch(table, "c", [sample(5, 1, 12)]), "brokers") == [
        (5,)
    ]
    assert collect_tuples(
        table.results.announced.read(), "direction", "minute_ts", *columns
    ) == [("in", at(0), 2, 1, 2)]
    corrections = table.results.corrections
    assert [
        collect_tuples(corrections.read_step(label), "_deleted")
        for label in corrections.labels
    ] == [[(True,)], [(False,)]]


@pytest.mark.parametrize(
    ("kind", "column", "expected"),
    [
        (CompletedTests, "state", ["ready"]),
        (SaturationAlerts, "sent_ratio", [0.5]),
        (DepletionWatch, "event", ["depleted", "exceeded"]),
        (ProducerStats, "sent_mb_sec", [5]),
    ],
)
def test_includes_rows_that_arrive_before_their_job_metadata(
    spark, tmp_path, kind, column, expected
):
    append_rows(
        tmp_path,
        stacks=[(STACK, "logs", "cluster", at(0))],
        executions=[],
        test_jobs=[],
        job_attempts=[],
        log_lines=[
            make_log_line("s1-0", 1, make_command()),
            make_log_line("s1-0", 2, make_summary()),
            make_log_line("s1-0", 3, make_final_record(5.0)),
        ],
        broker_metrics=[sample(1, 10, 60), sample(1, 900, 60)],
    )
    table = kind(Analysis.of(spark, str(tmp_path)), str(tmp_path / "live"))
    assert table.catch_up().isEmpty()
    thresholds = {"upper_threshold": {"mb_per_sec": 5}}
    spec_json = make_spec(
        skip_remaining_throughput=BELOW_99_PERCENT, depletion_configuration=thresholds
    )
    jobs = [job(1), job(2, command="deplete-credits")]
    append_rows(
        tmp_path,
        executions=[make_execution(input=spec_json)],
        test_jobs=jobs,
        job_attempts=[attempt(1)],
    )
    assert collect_tuples(table.catch_up(), column) == [(value,) for value in expected]
    previous_progress = table.progress
    table.catch_up()
    assert table.progress == previous_progress


def test_completion_deadline_is_thirty_seconds_after_last_worker_inclusive(
    spark, tmp_path
):
    attempts = [attempt(1), attempt(2), attempt(3), attempt(4, stopped_at=None)]
    attempts += [attempt(3, attempt=1, log_stream="retry", stopped_at=at(100))]
    analysis = make_analysis(
        spark, test_jobs=[job(n) for n in (1, 2, 3, 4)], job_attempts=attempts
    )
    records = [
        make_log_line("s1-0", 1, make_final_record(3.0), 60, delay=30),
        make_log_line("s1-0", 2, make_final_record(9.0), 60, delay=500),
        make_log_line(
            "s2-0", 1, make_final_record(test_summary="cut"), 60, delay=30.000001
        ),
        make_log_line("retry", 1, make_final_record(), 60),
        make_log_line("s4-0", 1, make_final_record(2.0), 60, delay=9000),
    ]
    assert collect_tuples(
        process_batch(CompletedTests(analysis, str(tmp_path)), "a", records * 2), "*"
    ) == [
        (1, 2, at(90), at(90), "ready", 3),
        (2, 1, at(90.000001), at(90), "late", None),
        (3, 0, None, at(130), "missing", None),
        (4, 1, at(9060), None, "ready", 2),
    ]


def test_log_ingest_deduplicates_against_matching_time_ranges_only(spark, tmp_path):
    table = LogIngest(make_analysis(spark), str(tmp_path))
    half_day_seconds = 12 * 3600
    first_batch = [
        make_log_line("a", 1, "x", 0, delay=300),
        make_log_line("a", 2, None, 4000, delay=300.0019),
        make_log_line("b", 1, "", 8000),
    ]
    second_batch = [
        first_batch[0],
        first_batch[2],
        make_log_line("b", 2, "y", half_day_seconds),
    ]
    process_batch(table, "first", first_batch * 2)
    dedup_candidates = table.lines_around(make_df(spark, "log_lines", second_batch))
    assert collect_tuples(dedup_candidates, "log_stream", "line_no") == [
        ("a", 1),
        ("b", 1),
    ]
    assert collect_tuples(process_batch(table, "second", second_batch), "*") == [
        ("logs", at(0).date(), 3, 2, 1, 1, 300001),
        ("logs", at(half_day_seconds).date(), 1, 1, 0, 0, 1000),
    ]


def test_results_folder_tracks_added_modified_and_removed_files(
    spark, tmp_path, caplog
):
    run_dir = tmp_path / "results" / "small"
    run_dir.mkdir(parents=True)

    def poll():
        table = ResultsFolder(
            make_analysis(spark), str(tmp_path / "live"), str(run_dir.parent)
        )
        return table, table.catch_up()

    columns = [
        "test_id",
        "producer_files",
        "consumer_files",
        "rewritten_files",
        "total_mb_per_sec",
    ]
    assert poll()[1].isEmpty()
    contents = {
        "1-producer-0": make_summary(1.0),
        "1-producer-1": "",
        "2-producer-0": make_summary(),
        "3-job-0": make_summary(),
    }
    for name, content in contents.items():
        (run_dir / f"test-{name}.log").write_text(content)
    assert collect_tuples(poll()[1], *columns) == [(1, 2, 0, 0, 1), (2, 1, 0, 0, 5)]
    assert "1 files are empty or unreadable" in caplog.text

    (run_dir / "test-1-producer-0.log").write_text(make_summary(7.0))
    os.utime(run_dir / "test-1-producer-0.log", (1000, 1000))
    (run_dir / "test-2-producer-0.log").rename(run_dir / "test-4-consumer-0-0.log")
    table, results = poll()
    assert collect_tuples(results, *columns) == [(1, 2, 0, 1, 7), (4, 0, 1, 0, None)]
    assert collect_tuples(table.unreadable_files(), "*") == [
        ("results/small", "test-1-producer-1.log")
    ]
    batch_results = worker_files.local_results(
        read_log_files(spark, str(run_dir.parent))
    )
    assert_same_rows(
        results.filter("num_producers > 0").select(batch_results.columns), batch_results
    )
    assert poll()[0].evidence.steps == table.evidence.steps == 2


def test_follow_accepts_any_streaming_dataframe(spark, tmp_path):
    append_rows(tmp_path, console_lines=[(1, "producer", 1, "error", at(0))])
    table = ScrubCounters(Analysis.of(spark, str(tmp_path)), str(tmp_path / "live"))
    table.follow(table.analysis.tables.feed("console_lines")).awaitTermination()
    assert collect_tuples(table.read(), "error_lines") == [(1,)]


def test_depletion_events_are_emitted_when_watermark_passes_poll_time(spark, tmp_path):
    thresholds = {
        "upper_threshold": {"mb_per_sec": 50},
        "lower_threshold": {"mb_per_sec": 30},
    }
    spec_json = make_spec(depletion_configuration=thresholds)
    analysis = make_analysis(
        spark,
        executions=[
            make_execution(1, input=spec_json),
            make_execution(2, stack="silent", input=spec_json),
        ],
        test_jobs=[
            job(n, execution_id=min(n, 2), command="deplete-credits") for n in (1, 2, 3)
        ],
        job_attempts=[attempt(2, stopped_at=at(400))],
    )
    table = DepletionWatch(analysis, str(tmp_path))
    columns = ["job_id", "event", "event_ts"]
    assert table.read().isEmpty()
    assert collect_tuples(
        process_batch(table, "a", [sample(1, 70, 60), sample(1, 419, 20)]), *columns
    ) == [(1, "exceeded", at(120))]
    late_and_new_samples = [sample(1, 10, 55, delay=700), sample(1, 720, 20)]
    expected_events = [
        (1, "depleted", at(420)),
        (1, "exceeded", at(60)),
        (2, "aborted", at(420)),
    ]
    assert (
        collect_tuples(process_batch(table, "b", late_and_new_samples), *columns)
        == expected_events
    )
    assert collect_tuples(table.flush(), *columns) == [
        *expected_events,
        (3, "timed_out", at(6 * 3600)),
    ]


def test_saturation_alert_waits_for_all_producers_to_report(spark, tmp_path):
    analysis = make_analysis(
        spark,
        executions=[
            make_execution(input=make_spec(skip_remaining_throughput=BELOW_99_PERCENT))
        ],
        test_jobs=[job(n, num_producers=2) for n in (1, 2)],
        job_attempts=[attempt(n, idx) for n in (1, 2) for idx in (0, 1)],
    )
    alerts = SaturationAlerts(analysis, str(tmp_path))
    first_producer_lines = [
        make_log_line("s1-0", 1, make_final_record(5.0)),
        make_log_line("s2-0", 1, make_final_record(5.0)),
    ]
    assert process_batch(alerts, "a", first_producer_lines).isEmpty()
    second_producer_lines = [
        make_log_line("s1-1", 9, make_final_record(5.0)),
        make_log_line("s2-1", 9, make_final_record(1.0)),
        make_log_line("s2-1", 10, make_final_record(4.0)),
    ]
    assert collect_tuples(
        process_batch(alerts, "b", first_producer_lines + second_producer_lines),
        "job_id",
        "sent_ratio",
        "alert_ts",
    ) == [(2, 0.6, at(10))]


def test_local_result_is_deleted_by_newer_version_and_not_restored_by_stale_one(
    spark, tmp_path
):
    table = LocalResults(make_analysis(spark), str(tmp_path))
    file_name = "test-1-producer-0.log"
    assert (
        process_batch(
            table,
            "a",
            [
                (1, file_name, at(1), make_summary()),
                (2, file_name, at(1), make_summary()),
            ],
        ).count()
        == 2
    )
    assert collect_tuples(
        process_batch(table, "b", [(1, file_name, at(3), "")]), "run_id"
    ) == [(2,)]
    assert collect_tuples(
        process_batch(table, "c", [(1, file_name, at(2), make_summary())]), "run_id"
    ) == [(2,)]


def test_late_lines_insert_update_and_delete_producer_stats(spark, tmp_path):
    table = ProducerStats(
        make_analysis(spark, executions=[make_execution()]), str(tmp_path)
    )
    assert process_batch(
        table, "a", [make_log_line("s", 2, make_summary(1.0))]
    ).isEmpty()
    assert collect_tuples(
        process_batch(table, "b", [make_log_line("s", 1, make_command())]),
        "sent_mb_sec",
    ) == [(1,)]
    new_and_duplicate_lines = [
        make_log_line("s", 3, make_summary(2.0)),
        make_log_line("s", 2, make_summary(1.0)),
    ]
    assert collect_tuples(
        process_batch(table, "c", new_and_duplicate_lines), "sent_mb_sec"
    ) == [(2,)]
    assert process_batch(
        table, "d", [make_log_line("s", 4, "7 records sent, cut short 99.9th")]
    ).isEmpty()


def test_producer_stats_for_edge_case_streams_match_batch_result_after_each_micro_batch(
    spark, tmp_path
):
    def make_line_in_group(log_group, *line_args):
        return (log_group, *make_log_line(*line_args)[1:])

    # Synthetic log streams: one with a null name, one in several log groups, and one that is redelivered.
    batches = [
        [
            make_log_line(None, 1, make_command()),
            make_log_line("both", 1, make_command()),
            make_log_line("both", 2, make_summary(1.0)),
            make_log_line("s", 1, make_command()),
        ],
        [
            make_log_line(None, 2, make_summary(2.0)),
            make_line_in_group("more", "both", 3, make_command()),
            make_log_line("s", 2, make_summary()),
            make_log_line("s", 3, None),
        ],
        [],
        [
            make_line_in_group("more", "both", 4, make_summary(3.0)),
            make_line_in_group(None, "both", 5, make_summary()),
            make_log_line("s", 2, make_summary()),
        ],
        [
            make_log_line(None, 3, make_command()),
            make_log_line("both", 6, make_summary(4.0)),
        ],
    ]
    stacks = [(STACK, "logs", "cluster", at(0)), ("next", "more", "cluster", at(0))]
    static_tables = {
        "stacks": stacks,
        "executions": [make_execution(1), make_execution(2), make_execution(3, "next")],
    }
    table = ProducerStats(make_analysis(spark, **static_tables), str(tmp_path))
    accumulated_lines = []
    table.evidence = AppendTable(
        spark, str(tmp_path / "evidence"), table.evidence_order, folders_per_merge=2
    )
    assert table.flush().isEmpty()
    for n, lines in enumerate(batches):
        accumulated_lines += lines
        expected = make_analysis(
            spark, log_lines=accumulated_lines, **static_tables
        ).producers
        assert_same_rows(process_batch(table, f"batch{n}", lines * 2), expected)
    assert collect_tuples(
        table.read().filter("log_stream = 'both'"), "execution_id", "sent_mb_sec"
    ) == [(1, 4), (2, 4), (3, 3)]


def test_quarterly_batches_are_reprocessed_only_when_they_have_new_rows(
    spark, tmp_path
):
    def process_quarters(lines):
        table = ProducerStats(
            make_analysis(spark, executions=[make_execution()]), str(tmp_path)
        )
        return (
            collect_tuples(
                table.deliver_by_quarter(make_df(spark, "log_lines", lines)),
                "sent_mb_sec",
            ),
            table.evidence.labels,
        )

    lines = [
        make_log_line("s", 1, make_command()),
        make_log_line("s", 2, make_summary(1.0), delay=40 * 86400),
    ]
    assert (
        process_quarters(lines)
        == process_quarters(lines)
        == ([(1,)], ["2025Q1-1", "2025Q2-1"])
    )
    assert process_quarters(
        [*lines, make_log_line("s", 3, make_summary(2.0), delay=41 * 86400)]
    ) == (
        [(2,)],
        ["2025Q1-1", "2025Q2-1", "2025Q2-2"],
    )
