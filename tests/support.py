"""Test helpers for comparing Spark results with DuckDB and with each other."""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loadsweep.queries import sql
from loadsweep.sources.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "INTEGER[]": "array<int>",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def records(data: DataFrame | pa.Table) -> list[dict]:
    """Return rows as dictionaries with UTC timestamps, sorted deterministically by value."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    utc_fields = [
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]

    def sort_key(row: dict) -> tuple:
        non_floats = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        return non_floats, [
            float(f"{value:.7g}") for value in row.values() if isinstance(value, float)
        ]

    return sorted(table.cast(pa.schema(utc_fields)).to_pylist(), key=sort_key)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    values = [tuple(row.values()) for row in records(df.select(*columns))]
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def _close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-7, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs contain the same rows in any order, within floating-point tolerance."""
    actual_rows = records(actual)
    expected_rows = records(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(_close, actual_row.values(), expected_row.values())
        ), f"\n got    {actual_row}\n wanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that `actual` matches the schema and rows returned by the reference SQL for `query_name`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql.build_statement(query_name))
        assert actual.dtypes == [
            (column, _SPARK_TYPES[str(dtype)])
            for column, dtype in zip(expected.columns, expected.types)
        ]
        assert_same_rows(actual, expected.to_arrow_table())


def collect_task_metrics(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> dict[str, int]:
    """Run `action` and return its input, shuffle and peak memory metrics from an event log in a new `log_dir`."""
    context = spark.sparkContext._jsc.sc()
    log_dir.mkdir()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener_args = (
        "work",
        context.applicationAttemptId(),
        spark._jvm.java.net.URI(log_dir.as_uri()),
    )
    listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
        *listener_args, conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "work").read_text().rstrip().split("\n"))
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    return {
        "rows_read": sum(task["Input Metrics"]["Records Read"] for task in tasks),
        "bytes_shuffled": sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
        ),
        "rows_shuffled": sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
        ),
        "most_rows_read": max(
            (task["Input Metrics"]["Records Read"] for task in tasks), default=0
        ),
        "most_memory": max(
            (task["Peak Execution Memory"] for task in tasks), default=0
        ),
    }


def fail_after(step: Callable[..., object]) -> Callable[..., None]:
    """Wrap `step` to raise after it completes, simulating a job interrupted at that point."""

    def wrapper(*args: object) -> None:
        step(*args)
        raise RuntimeError("stopped on purpose")

    return wrapper
