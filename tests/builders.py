"""Builders for small test inputs. All names, ARNs and log lines are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadsweep.analysis import Analysis
from loadsweep.sources.schemas import TABLE_SCHEMAS
from loadsweep.sources.tables import Tables
from loadsweep.streaming.live_table import LiveTable

MB = 1048576
STACK = "trial--3-m5large-800-t-331"
START = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)
AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)
BELOW_99_PERCENT = {"less-than": ["sent_div_requested_mb_per_sec", 0.99]}

PARAMETERS = {
    "cluster_throughput_mb_per_sec": [10, 20],
    "num_producers": [2],
    "consumer_groups": [{"num_groups": 1, "size": 2}],
    "client_props": [{"producer": "acks=all batch.size=100", "consumer": ""}],
    "num_partitions": [6],
    "record_size_byte": [1024],
    "replication_factor": [3],
    "duration_sec": [60],
}


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after the start of the synthetic sweep."""
    return START + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dictionaries. Missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame. `schema` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(TABLE_SCHEMAS.get(schema, schema), rows)
    )


def append_rows(folder: Path, **tables: list) -> None:
    """Append one Parquet file of rows to each of the given input tables in `folder`."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )


def process_batch(table: LiveTable, label: str, rows: list) -> DataFrame:
    """Apply one batch to a live table and return the table's updated contents."""
    table.apply(make_df(table.spark, table.source, rows), label)
    return table.read()


def make_analysis(spark: SparkSession, **rows: list) -> Analysis:
    """Build an `Analysis` over the given rows, with a single stack by default."""
    rows.setdefault("stacks", [(STACK, "logs", "cluster", at(0))])
    return Analysis(
        Tables(
            spark,
            **{
                name: make_df(spark, name, table_rows)
                for name, table_rows in rows.items()
            },
        ),
        AS_OF,
    )


def make_spec(parameters: dict | None = None, **sections) -> str:
    """Build a JSON spec with exactly the given parameters, or `PARAMETERS` if omitted."""
    return json.dumps(
        {
            "test_specification": {
                "parameters": PARAMETERS if parameters is None else parameters,
                **sections,
            }
        },
        indent=1,
    )


def make_spec_with_overrides(**parameters) -> str:
    """Build the default spec with the given option lists overridden."""
    return make_spec({**PARAMETERS, **parameters})


def make_execution(execution_id: int = 1, stack: str = STACK, **columns) -> dict:
    return {
        "execution_id": execution_id,
        "execution_arn": f"arn:test:execution:{stack}-main:run",
        "status": "SUCCEEDED",
        "start_ts": at(0),
        "stop_ts": at(3600),
        "input": make_spec(),
        "described_at": at(4000),
        **columns,
    }


def job(job_id: int, test_index: tuple[int, ...] = (), **columns) -> dict:
    return {
        "job_id": job_id,
        "execution_id": 1,
        "command": "run-performance-test",
        "created_at": at(0),
        "test_index": [*test_index, *[0] * (8 - len(test_index))],
        "series_id": 7,
        "requested_mb_per_sec": 10.0,
        "num_producers": 1,
        "num_groups": 0,
        "group_size": 0,
        **columns,
    }


def attempt(job_id: int, idx: int = 0, **columns) -> dict:
    return {
        "job_id": job_id,
        "idx": idx,
        "attempt": 0,
        "log_stream": f"s{job_id}-{idx}",
        "status": "SUCCEEDED",
        "started_at": at(0),
        "stopped_at": at(60),
        **columns,
    }


def make_log_line(
    log_stream: str,
    line_no: int,
    message: str | None,
    seconds: float | None = None,
    delay: float = 1,
) -> tuple:
    seconds = line_no if seconds is None else seconds
    return "logs", log_stream, at(seconds), line_no, message, at(seconds + delay)


def stream(name: str, *messages: str | None) -> list[tuple]:
    """Build a log stream with one line every thirty seconds."""
    return [
        make_log_line(name, line_no, message, seconds=30 * line_no)
        for line_no, message in enumerate(messages, 1)
    ]


def sample(
    broker_id: int | None,
    seconds: float,
    mb_per_sec: float,
    metric: str = "BytesInPerSec",
    delay: float = 1,
) -> tuple:
    return (
        "cluster",
        broker_id,
        metric,
        at(seconds),
        mb_per_sec * MB,
        at(seconds + delay),
    )


def make_topic(load_position: int = 0) -> str:
    other_params = [
        "num-producers",
        "consumer-groups",
        "client-props",
        "num-partitions",
        "record-size-byt",
        "replication-fac",
    ]
    suffix = "".join(f"--{name}-0" for name in [*other_params, "duration-sec"])
    return f"test-id-5--throughput-series-id-7--cluster-through-{load_position}{suffix}"


def make_command(
    role: str = "producer", on: str | None = None, options: str = "--timeout 30000"
) -> str:
    return f"+ /bin/{role}-perf-test.sh --topic {on or make_topic()} {options}"


def make_short_report(mb_per_sec: float = 5.0, records: int = 1000) -> str:
    return f"{records} records sent, 100.5 records/sec ({mb_per_sec} MB/sec)"


def make_full_report(
    mb_per_sec: float = 5.0, records: int = 1000, avg: float = 4.5
) -> str:
    return f"{make_short_report(mb_per_sec, records)}, {avg} ms avg latency, 90.0 ms max latency"


def make_summary(mb_per_sec: float = 5.0, p99: float = 20) -> str:
    return f"{make_full_report(mb_per_sec)}, 3 ms 50th, 10 ms 95th, {p99} ms 99th, 80 ms 99.9th."


def make_final_record(mb_per_sec: float = 10.0, **fields) -> str:
    return json.dumps(
        {
            "type": "producer",
            "test_summary": make_summary(mb_per_sec),
            "error_count": "0",
            **fields,
        }
    )


def make_metric_line(name: str, value: object, tags: str = "client-id=c") -> str:
    return f"consumer-fetch-manager-metrics:{name}:{{{tags}}}   : {value}"


def make_metric_lines(lag: object = 4.0) -> list[str]:
    metrics = {
        "bytes-consumed-total": 8 * MB,
        "bytes-consumed-rate": 2 * MB,
        "records-consumed-total": 900,
        "records-consumed-rate": 15.5,
        "records-lag-max": lag,
    }
    return [make_metric_line(name, value) for name, value in metrics.items()]


def generate_log_lines(spark, stop, start=0, message="concat('line ', id)"):
    """Generate synthetic log lines across ten streams, one line per second starting at `at(start)`."""
    ts_expr = f"timestamp_seconds({int(at(0).timestamp())} + id)"
    return spark.range(start, stop, numPartitions=8).selectExpr(
        "'logs' AS log_group",
        "concat('s', id % 10, '-0') AS log_stream",
        f"{ts_expr} AS ts",
        "id div 10 + 1 AS line_no",
        f"{message} AS message",
        f"{ts_expr} AS ingested_at",
    )
