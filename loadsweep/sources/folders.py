"""Read folders of log files, result files and specs into DataFrames that mirror the input tables.

Folders are read recursively. Each folder's id is its path starting with the root folder's name,
such as `nightly/small`, and is used in place of the tables' numeric ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadsweep.frames import derive, aggregate_by
from loadsweep.functions.text import literal
from loadsweep.sources import folder_changes
from loadsweep.sources.file_tree import FileTree
from loadsweep.sources.folder_changes import ShardingConfig
from loadsweep.sources.tables import Tables

LOG_FILE_GLOB = "test-*.log"


def _parent_path_expr(path_expr: str) -> str:
    return f"regexp_replace({path_expr}, '/?[^/]+$', '')"


def _basename_expr(path_expr: str) -> str:
    return f"substring_index({path_expr}, '/', -1)"


def with_path_columns(files_df: DataFrame, tree: FileTree) -> DataFrame:
    """Add each file's `folder` id and `file_name`."""
    prefixed_path_expr = f"concat({literal(tree.name)}, '/', path)"
    return derive(
        files_df,
        folder=_parent_path_expr(prefixed_path_expr),
        file_name=_basename_expr("path"),
    )


def _read_text_files(spark: SparkSession, folder: str, name_pattern: str) -> DataFrame:
    """Read the files that match `name_pattern`. `content` is null for empty or unreadable files."""
    tree = FileTree.at(spark, folder)
    return with_path_columns(tree.read(tree.list(spark, name_pattern)), tree)


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read worker logs as `log_files`, treating each folder as one run."""
    return _read_text_files(spark, folder, LOG_FILE_GLOB).selectExpr(
        "folder AS run_id",
        "file_name",
        "timestamp_micros(modified_ns div 1000) AS modified_at",
        "content",
    )


def stream_log_files(
    spark: SparkSession,
    folder: str,
    journal_dir: str,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Stream worker logs as `log_files`, with each entry's `path` and `kind`; see `folder_changes.follow`.

    `modified_at` is the time a change was detected. Deleted files and skipped folders have null `content`.
    """
    tree = FileTree.at(spark, folder)
    changes_df = with_path_columns(
        folder_changes.follow(spark, tree, LOG_FILE_GLOB, journal_dir, sharding), tree
    )
    return changes_df.selectExpr(
        "folder AS run_id",
        "file_name",
        "seen_at AS modified_at",
        "content",
        "path",
        "kind",
    )


def get_flavor_runs(log_files_df: DataFrame) -> DataFrame:
    """Derive runs from log files in `SUITE/FLAVOR` folders, with the columns that a suite report needs."""
    runs_df = aggregate_by(log_files_df, ["run_id"], started_at="min(modified_at)")
    return derive(
        runs_df, suite_id=_parent_path_expr("run_id"), flavor=_basename_expr("run_id")
    )


def read_result_files(spark: SparkSession, folder: str) -> DataFrame:
    """`FLAVOR-results.json` files as `result_files`; each folder is one campaign."""
    return _read_text_files(spark, folder, "*-results.json").selectExpr(
        "folder AS campaign_id", "file_name", "content"
    )


def read_spec_files(spark: SparkSession, folder: str) -> Tables:
    """Read multi-line JSON specs, one per file, as `executions` and `local_runs` that have not started yet."""
    files_df = derive(
        _read_text_files(spark, folder, "*.json"), path="concat(folder, '/', file_name)"
    )
    null_host_exprs = (
        f"int(NULL) AS {column}"
        for column in ("cpu_cores", "available_memory_mb", "num_brokers")
    )
    return Tables(
        spark,
        executions=files_df.selectExpr("path AS execution_id", "content AS input"),
        local_runs=files_df.selectExpr(
            "path AS run_id", "content AS spec", *null_host_exprs
        ),
    )
