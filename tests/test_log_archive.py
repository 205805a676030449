"""Tests for the day-partitioned log archive: partition pruning, log bundles for unsuccessful sweeps, and retention."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from loadsweep import cli
from loadsweep.analysis import Analysis
from loadsweep.jobs.operations import bundle_logs, expire_logs, archive_log_lines
from loadsweep.operators import log_store, post_mortem, retention
from loadsweep.sources.log_archive import LogArchive
from loadsweep.sources.tables import Tables
from tests.builders import (
    AS_OF,
    STACK,
    append_rows,
    at,
    attempt,
    make_final_record,
    make_command,
    make_execution,
    make_df,
    job,
    make_log_line,
    generate_log_lines,
    make_summary,
)
from tests.support import assert_same_rows, collect_tuples, collect_task_metrics

DAY = 86400


def make_archived_tables(spark, folder, **rows):
    append_rows(folder, stacks=[(STACK, "logs", "cluster", at(0))], **rows)
    return Tables(
        spark,
        str(folder),
        archive=archive_log_lines(Tables(spark, str(folder)), str(folder / "archive")),
    )


@pytest.fixture(scope="module")
def six_days(spark, tmp_path_factory):
    """Archive six daily sweeps. The second and fifth failed; all other partitions are corrupted so reads raise."""
    folder = tmp_path_factory.mktemp("days")
    session = spark.newSession()
    days = range(6)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    messages = [make_command(), make_summary(), make_final_record()]
    time_ranges = [{"start_ts": at(n * DAY), "stop_ts": at(n * DAY + 60)} for n in days]
    tables = make_archived_tables(
        session,
        folder,
        executions=[
            make_execution(
                n, status="FAILED" if n in (1, 4) else "SUCCEEDED", **time_ranges[n]
            )
            for n in days
        ],
        test_jobs=[job(n, execution_id=n) for n in days],
        job_attempts=[attempt(n) for n in days],
        log_lines=[
            make_log_line(f"s{n}-0", line_no, message, n * DAY + line_no)
            for n in days
            for line_no, message in enumerate(messages, 1)
        ],
    )
    for n in set(days) - {1, 4}:
        for part in folder.glob(f"archive/*/log_day={at(n * DAY).date()}/part-*"):
            part.write_bytes(b"deliberately corrupted for this test")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        tables["log_lines"].collect()
    return folder, tables


@pytest.mark.parametrize(
    "chosen", [post_mortem.ENDED_ABNORMALLY, "num_brokers = 3 AND execution_id % 3 = 1"]
)
def test_execution_filter_triggers_dynamic_partition_pruning(six_days, capsys, chosen):
    _, tables = six_days
    bundles_df = post_mortem.build_log_bundles(
        tables.archive, Analysis(tables, AS_OF).details.filter(chosen)
    )
    bundles_df.explain()
    assert re.search(
        r"PartitionFilters: \[[^\]]*dynamicpruningexpression\(log_day",
        capsys.readouterr().out,
    )
    assert collect_tuples(bundles_df, "execution_id", "line_no") == [
        (n, line_no) for n in (1, 4) for line_no in (1, 2, 3)
    ]


def test_filtered_analysis_prunes_partitions_by_time_range_and_stream(six_days):
    analysis = Analysis(six_days[1], AS_OF).narrowed("status = 'FAILED'")
    assert collect_tuples(analysis.producers, "execution_id", "sent_mb_sec") == [
        (1, 5),
        (4, 5),
    ]
    assert collect_tuples(analysis.measured_tests, "job_id", "state") == [
        (1, "complete"),
        (4, "complete"),
    ]
    assert analysis.narrowed("false").producers.isEmpty()


def test_jobs_accept_archive_and_where_options(spark, six_days, tmp_path):
    folder, _ = six_days
    common_args = ["--data", str(folder), "--output", str(tmp_path), "--archive"]
    for condition, expected in (("true", [(1,), (4,)]), ("execution_id > 2", [(4,)])):
        cli.main(
            ["bundle-logs", *common_args, str(folder / "archive"), "--where", condition]
        )
        assert (
            collect_tuples(
                spark.read.parquet(str(tmp_path / "bundles")).filter("line_no = 1"),
                "execution_id",
            )
            == expected
        )
    with pytest.raises(FileNotFoundError, match="no log archive"):
        cli.main(["expire-logs", *common_args, str(tmp_path / "mistyped")])


def test_bundle_uses_whole_second_bounds_includes_unrelated_streams_and_reports_per_day(
    spark, tmp_path
):
    midnight = 12 * 3600
    job_lines = [
        make_log_line("s1-0", 1, "early", 9.9),
        make_log_line("s1-0", 2, "é", 10),
        make_log_line("s1-0", 3, None, midnight + 5.9, delay=1e7),
    ]
    unrelated_lines = [
        make_log_line("x", 1, "abc", 20),
        make_log_line("x", 2, "late", midnight + 6),
        ("elsewhere", *make_log_line("y", 1, "z", 20)[1:]),
    ]
    executions = [
        make_execution(
            1, status="ABORTED", start_ts=at(10.7), stop_ts=at(midnight + 5.2)
        )
    ]
    executions += [
        make_execution(2, status="FAILED", start_ts=at(15), stop_ts=at(25)),
        make_execution(3, "gone", status="TIMED_OUT"),
    ]
    executions += [
        make_execution(4, status="failed"),
        make_execution(5, status="FAILED", start_ts=at(25), stop_ts=at(-DAY)),
    ]
    job_tables = {"test_jobs": [job(1)], "job_attempts": [attempt(1)]}
    tables = make_archived_tables(
        spark,
        tmp_path,
        executions=executions,
        log_lines=(job_lines + unrelated_lines) * 2,
        **job_tables,
    )
    assert collect_tuples(bundle_logs(tables, str(tmp_path / "out")), "*") == [
        (1, at(0).date(), 2, 2, 5, 1, at(10), at(20)),
        (1, at(DAY).date(), 1, 1, 0, 0, at(midnight + 5.9), at(midnight + 5.9)),
        (2, at(0).date(), 1, 1, 3, 1, at(20), at(20)),
        (3, None, 0, 0, 0, 0, None, None),
        (5, None, 0, 0, 0, 0, None, None),
    ]


def test_expire_logs_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path
):
    def make_other_group_line(*args):
        return ("other", *make_log_line(*args)[1:])

    def run_expiry():
        reopened = tables.reopened()
        return (
            collect_tuples(
                expire_logs(reopened, str(tmp_path / "out"), at(8 * DAY)).drop("as_of"),
                "*",
            ),
            reopened.archive,
        )

    retained_lines = [
        make_log_line("a", 1, "x", DAY),
        make_other_group_line("b", 3, None, DAY),
        make_log_line("a", 2, "y", 2 * DAY),
        make_log_line("a", 3, "", 3 * DAY),
    ]
    tables = make_archived_tables(
        spark,
        tmp_path,
        log_lines=[
            *retained_lines,
            make_other_group_line("b", 1, "x", 0),
            make_other_group_line("b", 2, "x", DAY - 0.000001),
        ],
    )
    retained_lines.append(make_log_line("a", 4, "appended", 3 * DAY))
    tables.archive.write(make_df(spark, "log_lines", retained_lines[-1:]))
    unchanged_folders = tables.archive.folders_of([str(at(2 * DAY).date())])

    report, archive = run_expiry()
    assert report == [("logs", 365, 0, 4, 0, at(DAY)), ("other", 7, 2, 1, 1, at(DAY))]
    assert collect_tuples(archive.read().drop("log_day"), "*") == sorted(retained_lines)
    assert len(archive.folders) == len(archive.days) == 3 and set(
        unchanged_folders
    ) < set(archive.folders)
    superseded_folders = [
        Path(row.value)
        for row in spark.read.text(
            str(tmp_path / "out" / "superseded_folders")
        ).collect()
    ]
    assert len(superseded_folders) == 4 and all(
        folder.is_dir() for folder in superseded_folders
    )

    report, rerun_archive = run_expiry()
    assert report == [("logs", 365, 0, 4, 0, at(DAY)), ("other", 7, 0, 1, 0, at(DAY))]
    assert rerun_archive.version == archive.version


def test_expire_logs_scans_rewritten_lines_once_without_shuffling_them(spark, tmp_path):
    def run_expiry():
        reports.append(
            expire_logs(tables, str(tmp_path / "out" / str(len(reports))), at(30 * DAY))
        )

    lines_df = generate_log_lines(spark, 10_000)
    reports = []
    other_group_df = make_df(
        spark, "log_lines", [("other", *make_log_line("b", 1, "x")[1:])]
    )
    archive = archive_log_lines(
        Tables(spark, log_lines=lines_df.union(other_group_df)),
        str(tmp_path / "archive"),
    )
    tables = Tables(
        spark,
        archive=archive,
        stacks=make_df(spark, "stacks", [(STACK, "logs", "cluster", at(0))]),
    )
    task_metrics = collect_task_metrics(spark, tmp_path / "first", run_expiry)
    assert task_metrics["rows_read"] < 11_000 and task_metrics["rows_shuffled"] < 100
    assert (
        collect_task_metrics(spark, tmp_path / "again", run_expiry)["rows_read"] < 100
    )
    counts = [
        collect_tuples(report_df, "log_group", "expired_lines", "kept_lines")
        for report_df in reports
    ]
    assert counts == [[("logs", 0, 10_000), ("other", 1, 0)], [("logs", 0, 10_000)]]
    assert_same_rows(archive.read().drop("log_day"), lines_df)
    assert (
        archive.around_streams(lines_df).count() == 10_000
        and archive.around_streams(other_group_df).isEmpty()
    )


def test_expire_logs_compacts_files_of_mostly_expired_partition(
    spark, tmp_path, monkeypatch
):
    def expire_and_count_rows_per_file(seconds):
        expire_logs(tables, str(tmp_path / "out"), at(7 * DAY + seconds))
        return [
            pq.read_metadata(path.removeprefix("file://")).num_rows
            for path in archive.read().inputFiles()
        ]

    monkeypatch.setattr("loadsweep.sources.log_archive.RANGE_BYTES", 100_000)
    lines_df = generate_log_lines(spark, 10_000)
    archive = archive_log_lines(
        Tables(spark, log_lines=lines_df.union(lines_df)), str(tmp_path / "archive")
    )
    tables = Tables(spark, archive=archive, stacks=make_df(spark, "stacks", []))
    assert len(archive.read().inputFiles()) > 20
    row_counts = expire_and_count_rows_per_file(100)
    assert sum(row_counts) == 9_900 and max(row_counts) < 1_500
    assert expire_and_count_rows_per_file(9_900) == [100]


@pytest.mark.parametrize("is_counted", [True, False])
def test_expire_logs_matches_row_level_retention_on_edge_cases(
    spark, tmp_path, is_counted
):
    # Synthetic lines with nulls in every column and streams that span multiple log groups.
    offsets = [0, 1, DAY - 0.000001, DAY, 2 * DAY, 2 * DAY + 1, 3 * DAY]
    combinations = [
        (group, name, offset)
        for group in ("logs", "other", None)
        for name in ("a", None)
        for offset in offsets
    ]
    lines = [
        (group, *make_log_line(name, n, None, offset)[1:])
        for n, (group, name, offset) in enumerate(combinations)
    ]
    lines += [make_log_line("long", n, "", 2 * DAY + n) for n in range(9)] + [
        ("logs", "untimed", None, None, "x", None)
    ]
    tables = make_archived_tables(spark, tmp_path, log_lines=lines * 2)
    tables.archive.write(
        make_df(spark, "log_lines", [make_log_line("a", 99, "appended", 3 * DAY)])
    )
    if not is_counted:
        manifest_path = max(tmp_path.glob("archive/_versions/*.json"))
        manifest = json.loads(manifest_path.read_text())
        manifest |= {
            "version": manifest["version"] + 1,
            "folders": [folder[:3] for folder in manifest["folders"]],
        }
        manifest_path.with_name(f"{manifest['version']:010d}.json").write_text(
            json.dumps(manifest)
        )

    for as_of in (at(8 * DAY), at(10 * DAY), at(367 * DAY + 1), at(999 * DAY)):
        tables = tables.reopened()
        policy = retention.RetentionPolicy.of(tables["stacks"], as_of)
        before_df = tables.archive.read()
        assert_same_rows(
            expire_logs(tables, str(tmp_path / "out"), as_of),
            retention.build_retention_report(policy.tally(before_df)),
        )
        retained_df = (
            policy.judge(before_df)
            .filter("is_expired IS NOT TRUE")
            .select(before_df.columns)
        )
        assert_same_rows(tables.archive.read(), retained_df)


def test_expire_logs_returns_empty_report_for_empty_archive(spark, tmp_path):
    assert expire_logs(
        make_archived_tables(spark, tmp_path, log_lines=[]),
        str(tmp_path / "out"),
        AS_OF,
    ).isEmpty()


def test_failed_or_conflicting_rewrite_does_not_lose_or_duplicate_rows(spark, tmp_path):
    path = make_archived_tables(
        spark,
        tmp_path,
        log_lines=[make_log_line("s", 1, "x"), make_log_line("s", 2, "x", DAY)],
    ).archive.path
    rewriter, stale_rewriter, appender = (LogArchive(spark, path) for _ in range(3))
    with pytest.raises(SparkRuntimeException, match="lost"):
        rewriter.write(
            rewriter.read().filter("IF(line_no = 2, raise_error('lost'), true)"),
            replacing=rewriter.folders,
        )
    appender.write(make_df(spark, "log_lines", [make_log_line("s", 3, "x")]))
    rewriter.write(rewriter.read().filter("line_no = 2"), replacing=rewriter.folders)
    with pytest.raises(RuntimeError, match="another job"):
        stale_rewriter.write(stale_rewriter.read(), replacing=stale_rewriter.folders)
    assert collect_tuples(LogArchive(spark, path).read(), "line_no") == [(2,), (3,)]


def test_archiving_deduplicates_and_sorts_in_one_shuffle(spark, tmp_path):
    lines_df = generate_log_lines(spark, 10_000)
    path = str(tmp_path / "archive")
    tables = Tables(spark, log_lines=lines_df.union(generate_log_lines(spark, 500)))
    assert (
        collect_task_metrics(
            spark, tmp_path / "events", lambda: archive_log_lines(tables, path)
        )["rows_shuffled"]
        < 11_000
    )
    assert_same_rows(LogArchive(spark, path).read().drop("log_day"), lines_df)


def test_large_day_is_range_partitioned_by_size_and_sorted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("loadsweep.sources.log_archive.RANGE_BYTES", 100_000)
    lines_df = generate_log_lines(spark, 10_000)
    archive_log_lines(Tables(spark, log_lines=lines_df.union(lines_df)), str(tmp_path))
    parts = [
        pq.read_table(part).to_pylist()
        for part in sorted(tmp_path.glob("*/log_day=*/part-*"))
    ]
    assert max(map(len, parts)) < 800
    stored_keys = [
        (row["log_stream"], row["line_no"]) for part in parts for row in part
    ]
    assert stored_keys == collect_tuples(lines_df, "log_stream", "line_no")


def test_stream_index_uses_small_input_splits_regardless_of_core_count(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    lines_df = generate_log_lines(session, 320_000, message="sha2(string(id), 512)")
    lines_df.write.parquet(str(tmp_path / "log_lines.parquet"), compression="none")
    stored_df = Tables(session, str(tmp_path))["log_lines"]
    index_rows = []
    task_metrics = collect_task_metrics(
        session,
        tmp_path / "events",
        lambda: index_rows.extend(log_store.stream_index(stored_df).collect()),
    )
    assert task_metrics["most_rows_read"] < 120_000
    assert [(row.line_count, row.missing_lines) for row in index_rows] == [
        (32_000, 0)
    ] * 10
    assert session.conf.get("spark.sql.files.maxPartitionBytes", None) is None
