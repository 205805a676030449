"""Tests for the folder streaming source and skipped-folder handling, using synthetic files."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loadsweep.sources.file_tree import FileTree
from loadsweep.sources.folder_changes import FolderChangesDataSource, ShardingConfig
from loadsweep.sources.folders import stream_log_files, read_log_files
from loadsweep.streaming.results_folder import ResultsFolder
from tests.builders import make_analysis, make_summary
from tests.support import fail_after, collect_tuples


def write_report(folder, mb_per_sec=5.0, producer=0):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f"test-1-producer-{producer}.log").write_text(make_summary(mb_per_sec))


def test_polls_emit_each_change_once_and_replay_deterministically(spark, tmp_path):
    results = tmp_path / "results"
    locations = {
        name: FileTree.at(spark, str(tmp_path / name)).location
        for name in ("results", "journal")
    }
    options = {
        "folder": locations["results"],
        "journal": locations["journal"],
        "pattern": "*.log",
        "shards": "3",
    }
    reader = FolderChangesDataSource(options).streamReader(None)

    def read_changes(end_offset):
        batches = [
            batch
            for partition in reader.partitions(reader.initialOffset(), end_offset)
            for batch in reader.read(partition)
        ]
        return sorted(
            (row["path"], row["kind"], row["seen_at"])
            for batch in batches
            for row in batch.to_pylist()
        )

    for run in "abcdef":
        write_report(results / run / "deep")
    first_offset = reader.latestOffset()
    initial_changes = read_changes(first_offset)
    assert [row[:2] for row in initial_changes] == [
        (f"{run}/deep/test-1-producer-0.log", "file") for run in "abcdef"
    ]
    write_report(results / "a", producer=1)
    assert read_changes(first_offset) == initial_changes

    # seen_at must keep increasing even though the poll timestamps decrease.
    timestamps = [initial_changes[0][2]]
    for poll in range(40, 0, -1):
        os.utime(results / "a" / "test-1-producer-1.log", (poll, poll))
        ((path, _, seen_at),) = read_changes({"poll": poll})
        assert path == "a/test-1-producer-1.log" and seen_at > timestamps[-1]
        timestamps.append(seen_at)
    assert read_changes(reader.latestOffset()) == []
    (results / "a" / "deep").rename(results / "a" / "_deep")
    changes = [row[:2] for row in read_changes(reader.latestOffset())]
    assert changes == [("a/_deep", "hidden"), ("a/deep/test-1-producer-0.log", None)]
    journal_files = max(
        (sorted(shard.iterdir()) for shard in (tmp_path / "journal").iterdir()), key=len
    )
    assert [
        n for n, file in enumerate(journal_files[:-1]) if len(pq.read_table(file)) > 1
    ] == [0, 16, 32]


@pytest.mark.parametrize(("depth", "busy_shards"), [(1, 1), (2, 1), (3, 4), (9, 4)])
def test_deeper_sharding_distributes_large_folder_and_emits_each_entry_once(
    spark, tmp_path, depth, busy_shards
):
    results = tmp_path / "results"
    runs = [f"2025/march/run{number}" for number in range(40)]
    for folder in (*runs, ".", "2025", "2025/_old"):
        write_report(results / folder)
    folder, journal = (
        FileTree.at(spark, str(path)).location
        for path in (results, tmp_path / "journal")
    )
    options = {
        "folder": folder,
        "journal": journal,
        "pattern": "*.log",
        "shards": "4",
        "depth": str(depth),
    }
    reader = FolderChangesDataSource(options).streamReader(None)
    partitions = reader.partitions(reader.initialOffset(), reader.latestOffset())
    paths_by_shard = [
        [path for batch in reader.read(partition) for path in batch["path"].to_pylist()]
        for partition in partitions
    ]
    files = [
        os.path.normpath(f"{folder}/test-1-producer-0.log")
        for folder in (*runs, ".", "2025")
    ]
    assert sorted(path for paths in paths_by_shard for path in paths) == sorted(
        [*files, "2025/_old"]
    )
    assert sum(len(paths) > 3 for paths in paths_by_shard) == busy_shards


def test_stream_rejects_resume_with_different_sharding(spark, tmp_path):
    def catch_up(sharding):
        table = ResultsFolder(
            make_analysis(spark),
            str(tmp_path / "live"),
            str(tmp_path / "results"),
            sharding,
        )
        return collect_tuples(table.catch_up(), "producer_files", "total_mb_per_sec")

    for producer in range(6):
        write_report(tmp_path / "results" / "run", 1.0, producer)
    assert catch_up(ShardingConfig(3, depth=2)) == [(6, 6)]
    with pytest.raises(ValueError, match="another sharding"):
        catch_up(ShardingConfig(3))


def test_running_query_detects_new_and_overwritten_files(spark, tmp_path):
    def wait_for_contents(min_rows):
        deadline = time.monotonic() + 90
        while (
            spark.table("folder_states").count() < min_rows
            and query.isActive
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        return [
            content
            for _, content in collect_tuples(
                spark.table("folder_states"), "modified_at", "content"
            )
        ]

    write_report(tmp_path / "results" / "run", 1.0)
    states = stream_log_files(
        spark, str(tmp_path / "results"), str(tmp_path / "journal")
    )
    writer = states.writeStream.format("memory").queryName("folder_states")
    query = (
        writer.option("checkpointLocation", str(tmp_path / "checkpoint"))
        .trigger(processingTime="1 second")
        .start()
    )
    try:
        assert wait_for_contents(1) == [make_summary(1.0)]
        write_report(tmp_path / "next", 22.0)
        (tmp_path / "next" / "test-1-producer-0.log").replace(
            tmp_path / "results" / "run" / "test-1-producer-0.log"
        )
        assert wait_for_contents(2) == [make_summary(1.0), make_summary(22.0)]
    finally:
        query.stop()


def test_interrupted_poll_is_replayed_before_next_poll(spark, tmp_path):
    def open_table():
        return ResultsFolder(
            make_analysis(spark), str(tmp_path / "live"), str(tmp_path / "results")
        )

    write_report(tmp_path / "results" / "run", 1.0)
    failing_table = open_table()
    failing_table.collect = fail_after(lambda batch, label: batch.collect())
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        failing_table.catch_up()
    write_report(tmp_path / "results" / "run", 2.0, producer=1)
    assert collect_tuples(
        open_table().catch_up(), "producer_files", "rewritten_files", "total_mb_per_sec"
    ) == [(2, 0, 3)]


@pytest.mark.parametrize("as_stream", [False, True])
def test_logs_skipped_folders_and_deduplicates_symlinked_folders(
    spark, tmp_path, caplog, as_stream
):
    results = tmp_path / "results"
    external = tmp_path / "elsewhere"
    for run in (
        results / "ok",
        results / "_nightly",
        results / "_kept",
        external / "run",
    ):
        write_report(run)
    links = {
        "latest": results / "ok",
        "kept": results / "_kept",
        "far": external,
        "far-again": external,
    }
    for name, target in {
        **links,
        "ok/up": tmp_path,
        "far/latest": external / "run",
        "far/back": results,
    }.items():
        (results / name).symlink_to(target)
    if as_stream:
        df = ResultsFolder(
            make_analysis(spark), str(tmp_path / "live"), str(results)
        ).catch_up()
    else:
        df = read_log_files(spark, str(results))
    assert collect_tuples(df, "run_id") == [
        ("results/far/run",),
        ("results/kept",),
        ("results/ok",),
    ]
    assert (
        "passed over 2 folders whose names begin with '_' or '.', such as _kept"
        in caplog.text
    )
    assert (
        "passed over 5 folders that are further names of other folders, such as far-again"
        in caplog.text
    )
