"""Tests for intermediate output directories and input table loading."""

from unittest.mock import Mock

import pytest

from loadsweep.session import new_work_folder, get_shared_folder
from loadsweep.sources.tables import Tables
from tests.builders import make_execution, make_df, job
from tests.support import collect_tuples


def make_fake_session(master, checkpoint_dir=None):
    """Return a mock session, since a running session's checkpoint setting cannot be changed."""
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_work_folders_are_unique_and_under_shared_folder():
    session = make_fake_session("yarn", "hdfs:///shared/")
    first = new_work_folder(session, "feed")
    second = new_work_folder(session, "feed")
    assert first.startswith("hdfs:///shared/feed-")
    assert first != second


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_does_not_fall_back_to_local_folder(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session(master))


def test_local_session_uses_temporary_folder(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_fake_session("local[4]")
    folder = get_shared_folder(session)
    assert folder.startswith(str(tmp_path))
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_tables_can_be_filtered_by_execution_id(spark):
    tables = Tables(
        spark,
        execution_ids=[2],
        executions=make_df(spark, "executions", [make_execution(1), make_execution(2)]),
        test_jobs=make_df(spark, "test_jobs", [job(10), job(20, execution_id=2)]),
    )
    assert collect_tuples(tables["executions"], "execution_id") == [(2,)]
    assert collect_tuples(tables["test_jobs"], "job_id") == [(20,)]


def test_missing_or_unknown_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="log_lines"):
        Tables(spark, str(tmp_path)).feed("log_lines")
    with pytest.raises(ValueError, match="log_line"):
        Tables(spark, log_line=spark.range(0))
