"""Tests for stored tables that are updated through atomic commits."""

from pathlib import Path
from shutil import copytree, ignore_patterns

import pytest
from pyspark.errors import SparkRuntimeException

from loadsweep.sources.stored import AppendTable, KeyedTable
from tests.builders import make_df
from tests.support import collect_tuples


def make_key_value_df(spark, *rows):
    return make_df(spark, "k int, v string", list(rows))


def test_replace_writes_only_inserts_updates_and_deletes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"])
    table.replace(
        "first",
        None,
        make_key_value_df(
            spark, (1, "same"), (2, "old"), (3, "gone"), (None, None), (9, "elsewhere")
        ),
    )
    table.replace(
        "second",
        table.read().filter("NOT k <=> 9"),
        make_key_value_df(spark, (1, "same"), (2, None), (4, "new"), (None, None)),
    )
    reopened = KeyedTable(spark, str(tmp_path), ["k"])
    assert collect_tuples(reopened.read(), "*") == [
        (None, None),
        (1, "same"),
        (2, None),
        (4, "new"),
        (9, "elsewhere"),
    ]
    assert collect_tuples(reopened.read_step("second"), "k") == [(2,), (3,), (4,)]


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    AppendTable(spark, str(tmp_path), ["k"]).append(
        "first", make_key_value_df(spark, (1, "a"))
    )
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "int(id) AS k", "IF(id = 7, raise_error('lost'), 'b') AS v"
    )
    with pytest.raises(SparkRuntimeException, match="lost"):
        AppendTable(spark, str(tmp_path), ["k"]).append("second", failing_df)
    table = AppendTable(spark, str(tmp_path), ["k"])
    assert collect_tuples(table.read(), "*") == [(1, "a")]
    table.append("second", make_key_value_df(spark, (2, "b")))
    table.append("second", make_key_value_df(spark, (2, "again")))
    assert collect_tuples(table.read(), "*") == [(1, "a"), (2, "b")]


def test_compaction_preserves_rows_and_limits_folders_scanned(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], folders_per_merge=2)
    for n in range(7):
        df = make_key_value_df(spark, (0, "kept"), (1, str(n)), (10 + n, "brief"))
        table.replace(f"step{n}", table.read() if n else None, df)
    reopened = KeyedTable(spark, str(tmp_path), ["k"])
    assert collect_tuples(reopened.read(), "*") == [
        (0, "kept"),
        (1, "6"),
        (16, "brief"),
    ]
    assert reopened.labels == [f"step{n}" for n in range(7)]
    scanned_folders = {Path(path).parent.name for path in reopened.read().inputFiles()}
    assert len(scanned_folders) == 3
    assert {folder.name for folder in tmp_path.iterdir()} - scanned_folders == {
        Path(path).name for path in reopened.superseded_folders
    }


def test_superseded_folders_are_not_needed(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "full"), ["k"], folders_per_merge=2)
    for n in range(3):
        table.append(f"step{n}", make_key_value_df(spark, (n, "v")))
    superseded = [Path(path).name for path in table.superseded_folders]
    copytree(tmp_path / "full", tmp_path / "lean", ignore=ignore_patterns(*superseded))
    vacuumed_table = AppendTable(
        spark, str(tmp_path / "lean"), ["k"], folders_per_merge=2
    )
    vacuumed_table.append("step3", make_key_value_df(spark, (3, "v")))
    assert collect_tuples(vacuumed_table.read(), "k") == [(0,), (1,), (2,), (3,)]


def test_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        AppendTable(spark, str(tmp_path), ["k"]).append(
            "../elsewhere", make_key_value_df(spark)
        )
