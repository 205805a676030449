"""End-to-end tests that run the jobs through the CLI. All input files are synthetic."""

import json
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException, SparkRuntimeException

from loadsweep import cli
from loadsweep.jobs.sweeps import refresh_executions, refresh_producers
from loadsweep.queries import QUERIES
from loadsweep.sources.output import OutputWriter
from loadsweep.sources.schemas import TABLE_SCHEMAS
from loadsweep.sources.tables import Tables
from tests.builders import (
    STACK,
    START,
    make_analysis,
    make_arrow_table,
    at,
    make_final_record,
    make_command,
    make_execution,
    make_df,
    make_full_report,
    make_log_line,
    make_metric_lines,
    make_spec,
    make_spec_with_overrides,
    stream,
    make_summary,
    make_topic,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    records,
    collect_tuples,
)


@pytest.fixture
def out(spark, tmp_path):
    return tmp_path / "out"


def run(*args):
    cli.main([str(arg) for arg in args])


def write_files(folder, contents):
    for name, content in contents.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return folder


def read_text_lines(folder):
    return [
        line
        for part in sorted(folder.rglob("part-*"))
        for line in part.read_text().split("\n")
        if line
    ]


def read_json_documents(folder):
    return [json.loads(line) for line in read_text_lines(folder)]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            "plan-sweeps",
            {
                "load_params": "plan_load_params",
                "topic_names": "plan_topic_names",
                "workers": "plan_workers",
            },
        ),
        (
            "track-sweeps",
            {
                "test_results": "online_test_results",
                "progress": "sweep_progress",
                "resume_points": "sweep_resume",
            },
        ),
        (
            "study-latency",
            {
                "test_percentiles": "exact_latency_percentiles",
                "tail_sources": "tail_latency_sources",
                "latency_shifts": "latency_shifts",
                "progress_broker_state": "progress_broker_state",
            },
        ),
        (
            "track-depletions",
            {
                "depletion_polls": "depletion_polls",
                "depletion_outcomes": "depletion_outcomes",
                "credit_drain": "burst_credit_drain",
            },
        ),
        (
            "study-tests",
            {
                "load_test_facts": "load_test_facts",
                "sustainable_throughput": "max_sustainable_throughput",
            },
        ),
        (
            "plan-local-runs",
            {
                "plan": "local_plan",
                "rejected_specs": "local_spec_rejects",
                "feasibility": "plan_feasibility",
            },
        ),
        (
            "chart-local-runs",
            {
                "chart_points": "local_chart_points",
                "file_problems": "missing_worker_files",
            },
        ),
        (
            "build-dashboards",
            {
                "cluster_series": "cluster_dashboard",
                "broker_series": "broker_dashboard",
                "load_and_latency": "stream_load_and_latency",
            },
        ),
    ],
)
def test_job_outputs_match_query_results(spark, tiny_data_dir, out, job, expected):
    run(job, "--data", tiny_data_dir, "--output", out)
    for table, query in expected.items():
        assert_matches_sql(spark.read.parquet(str(out / table)), query, tiny_data_dir)


def test_sweep_report_rerun_overwrites_previous_output(spark, tiny_data_dir, out):
    write_files(out, {"notes.txt": "mine", "chart_points/draft.txt": "also mine"})
    filter_args = [
        "--before",
        "num_groups = 0",
        "--after",
        "requested_mb_per_sec > 20",
        "--as-of",
        "2026-02-01",
    ]
    grouping_args = [
        "--ignore",
        "test_id",
        "series_id",
        "--layout",
        '{"row_keys": ["stack_name"]}',
        "--exclude",
        '{"acks": "0"}',
    ]
    run(
        "report-sweeps",
        "--data",
        tiny_data_dir,
        "--output",
        out,
        *filter_args,
        *grouping_args,
    )
    points_df = spark.read.parquet(str(out / "chart_points"))
    assert "stack_name" in points_df.columns
    assert points_df.filter("num_groups != 0 OR requested_mb_per_sec <= 20").isEmpty()

    run("report-sweeps", "--data", tiny_data_dir, "--output", out)
    assert_matches_sql(
        spark.read.parquet(str(out / "chart_points")).select(
            QUERIES["sweep_report"](spark, tiny_data_dir).columns
        ),
        "sweep_report",
        tiny_data_dir,
    )
    for table in ("skipped_streams", "producer_config_stats", "consumer_config_stats"):
        assert_matches_sql(spark.read.parquet(str(out / table)), table, tiny_data_dir)
    assert {"acks", "producer_settings", "broker_type", "duration_sec"} <= set(
        spark.read.parquet(str(out / "consumer_stats")).columns
    )
    assert (out / "notes.txt").read_text() == "mine"
    assert [
        backup.read_text() for backup in out.glob("_earlier/*/chart_points/draft.txt")
    ] == ["also mine"]


def test_refresh_executions_is_idempotent(spark, data_dir, out):
    tables = Tables(spark, data_dir)
    first_df = refresh_executions(tables, str(out))
    second_df = refresh_executions(tables, str(out))
    assert_same_rows(second_df, first_df)
    expected_df = QUERIES["execution_refresh"](spark, data_dir).drop(
        "change", "requery"
    )
    assert_same_rows(second_df.select(expected_df.columns), expected_df)
    assert spark.read.parquet(str(max((out / "executions").iterdir()))).isEmpty()


@pytest.mark.parametrize(
    ("job", "key"), [("plan-sweeps", "execution_id"), ("plan-local-runs", "run_id")]
)
def test_plans_valid_spec_files_and_rejects_malformed_ones(
    spark, tmp_path, out, job, key
):
    folder = write_files(
        tmp_path / "specs",
        {"good.json": make_spec(), "cut.json": make_spec()[:-5], "empty.json": ""},
    )
    run(job, "--specs", folder, "--output", out)
    assert collect_tuples(
        spark.read.parquet(str(out / "plan")), key, "requested_mb_per_sec"
    ) == [
        ("specs/good.json", 10),
        ("specs/good.json", 20),
    ]
    assert collect_tuples(spark.read.parquet(str(out / "rejected_specs")), "*") == [
        ("specs/cut.json", "bad_json"),
        ("specs/empty.json", "bad_json"),
    ]


def test_process_results_writes_json_and_overwrites_on_rerun(
    spark, tmp_path, out, caplog
):
    contents = {
        "test-1-producer-0.log": f"{make_full_report(1.0)}\n{make_summary(2.0)}\n",
        "test-1-producer-1.log": make_summary(4.0),
        "test-1-producer-2.log": "",
        "test-1-producer-3.log": b"\xff\xfe not text",
        "test-7-job-0.log": make_final_record(8.0),
        "notes.txt": make_summary(),
    }
    folder = write_files(tmp_path / "my results + 100%", contents)
    run("process-results", "--results", folder, "--output", out)
    results_file = out / "processed_results" / f"{folder.name}-results.json"
    [result] = json.loads(results_file.read_text())
    assert (
        result["test_id"],
        result["total_mb_per_sec"],
        result["producer_success_rate"],
    ) == (1, 5, 0.5)
    assert "consumer_success_rate" not in result
    assert [
        document["run_id"] for document in read_json_documents(out / "summaries")
    ] == [folder.name]
    assert "unreadable_files: 2" in caplog.text

    run("process-results", "--results", folder, "--output", out, "--pick", "last")
    assert [
        result["total_mb_per_sec"] for result in json.loads(results_file.read_text())
    ] == [6]
    run("process-results", "--results", folder, "--output", out, "--containers")
    assert read_text_lines(out / "report") == [
        "Test 7: 8.00 MB/s, P50 latency: 3.0ms, P99 latency: 20.0ms"
    ]


@pytest.mark.parametrize(
    "contents", [{"notes.txt": "nothing"}, {"test-1-producer-0.log": "crashed"}]
)
def test_process_results_writes_nothing_without_results(
    tmp_path, out, caplog, contents
):
    run(
        "process-results",
        "--results",
        write_files(tmp_path / "results", contents),
        "--output",
        out,
    )
    assert not out.exists()
    assert "No test results found" in caplog.text


def test_report_suites_builds_comparison_from_flavor_folders(spark, tmp_path, out):
    logs = {
        "small": make_summary(10.0),
        "medium": "crashed",
        "large": make_summary(30.0),
        "scratch": make_summary(99.0),
    }
    folder = write_files(
        tmp_path / "nightly",
        {f"{flavor}/test-1-producer-0.log": text for flavor, text in logs.items()},
    )
    run("report-suites", "--results", folder, "--output", out, "--baseline-mb", 10)
    comparison_df = spark.read.parquet(str(out / "comparison"))
    assert collect_tuples(
        comparison_df,
        "suite_id",
        "flavor",
        "scaling_efficiency_pct",
        "scaling_factor",
        "is_best",
    ) == [
        ("nightly", "large", 75, 3, True),
        ("nightly", "small", 100, None, False),
    ]
    assert collect_tuples(
        spark.read.parquet(str(out / "skipped_flavors")), "flavor"
    ) == [("medium",)]
    [result] = json.loads(
        (out / "flavor_results" / "nightly" / "large-results.json").read_text()
    )
    assert result["total_mb_per_sec"] == 30
    [document] = read_json_documents(out / "summaries")
    assert (document["suite_id"], document["recommendations"]["best_performance"]) == (
        "nightly",
        "large",
    )

    run(
        "report-campaigns",
        "--results",
        out,
        "--output",
        tmp_path / "again",
        "--baseline-mb",
        10,
    )
    columns = [
        "flavor",
        "total_tests",
        "max_throughput",
        "avg_p50_latency",
        "scaling_efficiency_pct",
    ]
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "again" / "comparison")), *columns
    ) == collect_tuples(comparison_df, *columns)
    assert not list(tmp_path.rglob("*=*"))


def test_suite_results_export_round_trips(spark, tiny_data_dir):
    exported_df = QUERIES["suite_results_export"](spark, tiny_data_dir)
    report_df = QUERIES["flavor_suite_report"](spark, tiny_data_dir)
    common_columns = [
        column for column in exported_df.columns if column in report_df.columns
    ]
    assert_same_rows(
        exported_df.select(common_columns), report_df.select(common_columns)
    )
    results = {
        (row["run_id"], row["test_id"]): row
        for row in records(QUERIES["local_results"](spark, tiny_data_dir))
    }
    for run_id, content in collect_tuples(exported_df, "run_id", "content"):
        for test in json.loads(content):
            expected = {
                name: value
                for name, value in results[run_id, test["test_id"]].items()
                if value is not None
            }
            assert {"run_id": run_id, **test} == pytest.approx(expected)


def test_failed_overwrite_preserves_previous_output(spark, out):
    writer = OutputWriter(str(out))
    writer.table("numbers", spark.range(3))
    with pytest.raises(SparkRuntimeException, match="lost"):
        writer.table(
            "numbers",
            spark.range(8, numPartitions=4).selectExpr(
                "IF(id = 7, raise_error('lost'), id) AS id"
            ),
        )
    assert collect_tuples(spark.read.parquet(writer.path("numbers")), "id") == [
        (0,),
        (1,),
        (2,),
    ]
    assert not (out / "_earlier").exists()


def test_output_writer_rejects_path_traversal(spark, out):
    with pytest.raises(PythonException, match="leads out"):
        OutputWriter(str(out)).files(
            "documents",
            make_df(spark, "path string, content string", [("../../other.json", "[]")]),
        )
    assert not (out / "other.json").exists()


@pytest.fixture
def running_sweep(tmp_path):
    """Write tables for a running sweep that started an hour ago. Its tests differ only in a custom parameter."""
    start_offset = (
        datetime.now(timezone.utc) - timedelta(hours=1) - START
    ).total_seconds()
    client_props = [{"producer": "acks=all", "consumer": "fetch.min.bytes=9"}]
    spec_json = make_spec_with_overrides(zone=[10, 9, 11], client_props=client_props)
    stream_messages = {}
    for index, p99 in enumerate([30, 50, 70]):
        stream_messages[f"p{index}"] = [
            make_command(on=f"{make_topic()}--zone-{index}"),
            make_summary(p99=p99),
        ]
        stream_messages[f"c{index}"] = [
            make_command("consumer", f"{make_topic()}--zone-{index}"),
            *make_metric_lines(lag=p99),
        ]
    tables = {
        "stacks": [(STACK, "logs", "cluster", at(0))],
        "executions": [
            make_execution(
                status="RUNNING",
                start_ts=at(start_offset),
                stop_ts=None,
                input=spec_json,
            )
        ],
        "log_lines": [
            make_log_line(name, n, message, start_offset + n)
            for name, messages in stream_messages.items()
            for n, message in enumerate(messages, 1)
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rows), tmp_path / f"{name}.parquet"
        )
    return tmp_path


def test_report_sweeps_includes_running_sweep_and_groups_by_any_parameter(
    spark, running_sweep, out
):
    predicate = "numbers['zone'] < 11 AND texts['consumer.fetch.min.bytes'] = '9'"
    options = [
        "--also-by",
        "zone",
        "--before",
        predicate,
        "--layout",
        '{"color_keys": ["by_zone"]}',
    ]
    run("report-sweeps", "--data", running_sweep, "--output", out, *options)
    series_df = spark.read.parquet(str(out / "chart_series")).filter(
        "metric = 'latency_ms_p99_mean'"
    )
    values_by_label = dict(collect_tuples(series_df, "label", "metric_value"))
    assert values_by_label == {
        "by_zone=10 latency_ms_p99": 30,
        "by_zone=9 latency_ms_p99": 50,
    }


def test_report_grid_accepts_any_parameter_as_key_or_filter(spark, running_sweep, out):
    axis_args = [
        "--rows",
        "zone",
        "--columns",
        "consumer.fetch.min.bytes",
        "--colors",
        "broker_type",
        "unheard.of",
    ]
    run(
        "report-grid",
        "--data",
        running_sweep,
        "--output",
        out,
        *axis_args,
        "--after",
        "numbers['zone'] != 11",
    )
    for role, metric in [
        ("producer", "latency_ms_p99_mean"),
        ("consumer", "records_lag_max_max"),
    ]:
        points_df = spark.read.parquet(str(out / f"{role}_chart_points")).filter(
            f"metric = '{metric}'"
        )
        assert collect_tuples(
            points_df, "row_index", "by_zone.text", "metric_value"
        ) == [(0, "9", 50), (1, "10", 30)]
        texts = spark.read.parquet(str(out / f"{role}_configurations")).first().texts
        assert (
            texts["producer.acks"],
            texts["broker_type"],
            "cluster_id" in texts,
        ) == ("all", "m5large", False)
    with pytest.raises(ValueError, match="ignored: zone"):
        run(
            "report-grid",
            "--data",
            running_sweep,
            "--output",
            out,
            *axis_args,
            "--ignore",
            "zone",
        )


def test_refresh_producers_reprocesses_executions_when_time_range_or_spec_changes(
    spark, out
):
    def run_refresh(as_of, spec_json):
        executions = [make_execution(status="RUNNING", stop_ts=None, input=spec_json)]
        tables = make_analysis(
            spark,
            executions=executions,
            log_lines=stream("s", make_command(), make_summary()),
        ).tables
        return collect_tuples(
            refresh_producers(tables, str(out), as_of), "num_partitions"
        )

    assert run_refresh(at(45), make_spec()) == []
    assert run_refresh(at(90), make_spec()) == [(6,)]
    assert run_refresh(at(90), make_spec_with_overrides(num_partitions=[12])) == [(12,)]
    assert run_refresh(at(90), "no longer a spec") == []


def test_report_campaigns_writes_summaries_and_charts(spark, tmp_path, out):
    def make_results_json(mb_per_sec):
        return json.dumps(
            [
                {
                    "test_id": 1,
                    "total_mb_per_sec": mb_per_sec,
                    "avg_latency_ms_p50": 1,
                    "avg_latency_ms_p99": 2,
                }
            ],
            indent=2,
        )

    contents = {
        "may/small-results.json": make_results_json(0),
        "may/large-results.json": make_results_json(80),
        "june/small-results.json": "[{",
    }
    run(
        "report-campaigns",
        "--results",
        write_files(tmp_path / "old", contents),
        "--output",
        out,
    )
    assert collect_tuples(
        spark.read.parquet(str(out / "throughput_chart")), "campaign_id", "flavor"
    ) == [("old/may", "large")]
    assert collect_tuples(
        spark.read.parquet(str(out / "rejected_results")), "campaign_id", "problem"
    ) == [("old/june", "unreadable_file")]
    assert sorted(
        document["max_throughput"]
        for document in read_json_documents(out / "file_summaries")
    ) == [0, 80]
    assert len(read_json_documents(out / "campaign_summaries")) == 1


def test_load_history_overwrites_only_reloaded_origin(spark, tiny_data_dir, out):
    run("load-history", "--data", tiny_data_dir, "--output", out)
    run(
        "load-history", "--data", tiny_data_dir, "--output", out, "--origins", "archive"
    )
    history_df = spark.read.parquet(str(out / "history"))
    assert_matches_sql(
        history_df.selectExpr("origin", "* EXCEPT (origin)"),
        "results_union",
        tiny_data_dir,
    )


def read_rows_in_file_order(folder, columns):
    with connect_duckdb(str(folder)) as connection:
        part_files = sorted(map(str, folder.glob("part-*")))
        return connection.read_parquet(part_files).select(columns).fetchall()


def test_archive_logs_deduplicates_and_sorts_lines(spark, tiny_data_dir, out):
    run("archive-logs", "--data", tiny_data_dir, "--output", out)
    index_df = spark.read.parquet(str(out / "stream_index"))
    assert_matches_sql(index_df, "log_archive", tiny_data_dir)
    assert_matches_sql(
        spark.read.parquet(str(out / "error_bursts")),
        "stream_error_bursts",
        tiny_data_dir,
    )
    partitions = sorted(out.glob("lines/*/log_day=*"))
    sort_keys = "log_group, log_stream, epoch_us(ts), line_no"
    lines = [
        (partition.name, *row)
        for partition in partitions
        for row in read_rows_in_file_order(partition, sort_keys)
    ]
    assert lines == sorted(set(lines))
    assert len(lines) == index_df.selectExpr("sum(line_count)").first()[0]


def test_scrub_output_writes_sorted_lines_and_jsonl_records(tiny_data_dir, out):
    run(
        "scrub-output",
        "--data",
        tiny_data_dir,
        "--output",
        out,
        "--marker-interval",
        100,
    )
    lines = read_rows_in_file_order(
        out / "scrubbed_lines", "worker_id, line_no, is_marker"
    )
    assert lines == sorted(lines)
    assert any(is_marker for *_, is_marker in lines)
    assert {
        record["type"] for record in read_json_documents(out / "summary_records")
    } == {"producer", "consumer"}


def test_watch_and_query_commands(spark, tiny_data_dir, out, capsys):
    run(
        "watch",
        "cluster-throughput",
        "--data",
        tiny_data_dir,
        "--output",
        out,
        "--end-of-feed",
    )
    run("query", "stack_names", "--data", tiny_data_dir, "--output", out)
    run("list-queries")
    assert_matches_sql(
        spark.read.parquet(str(out / "stack_names")), "stack_names", tiny_data_dir
    )
    stdout = capsys.readouterr().out
    assert "window_start" in stdout
    assert all(name in stdout for name in QUERIES)
