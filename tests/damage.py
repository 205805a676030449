"""Create a deliberately corrupted copy of the input tables. All corruption is synthetic and for tests only.

The copy preserves the tables' invariants: keys stay non-null and unique, and duplicate rows stay identical.
"""

from __future__ import annotations

import random
import re
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loadsweep.sources.schemas import TABLE_SCHEMAS

_INSERTIONS = (
    " ",
    "\t",
    "\r",
    "\u00a0",
    "\u2028",
    "é",
    "\U0001f600",
    '"',
    "\\",
    "'",
    ",",
    ".",
    "-",
    "--",
    "٣",
    "$1",
    "%s",
)
_JSON_VALUES = (
    "null",
    "true",
    '"7"',
    "0",
    "-3",
    "2.0",
    "1e1",
    "0.25",
    "[]",
    "{}",
    "[2]",
)


def _corrupt_text(rng: random.Random, value: str) -> str | None:
    pos = rng.randrange(len(value) + 1)
    return rng.choice(
        [
            None,
            "",
            value[:pos],
            value[pos:],
            value[:pos] + rng.choice(_INSERTIONS) + value[pos:],
            value[:pos] + value[pos + 1 :],
            value + rng.choice(_INSERTIONS),
            rng.choice(_INSERTIONS) + value,
            value + " " + value,
            value.replace(", ", rng.choice([",", ",\t ", " , "])),
            value.replace(" ms ", "ms "),
            value.swapcase(),
        ]
    )


def _corrupt_json(rng: random.Random, value: str) -> str | None:
    scalars = list(
        re.finditer(r'(?<=[\s\[])-?[\d.]+(?=[\s,\]}])|(?<=: )"[^"]*"', value)
    )
    if not scalars or rng.random() < 0.25:
        return rng.choice(
            [
                None,
                value[: len(value) // 2],
                value + value,
                value + " ]",
                f" {value}\r\n",
                "null",
                "[]",
            ]
        )
    scalar = rng.choice(scalars)
    return value[: scalar.start()] + rng.choice(_JSON_VALUES) + value[scalar.end() :]


def _one_of(*choices):
    return lambda rng, value: rng.choice(choices)


def _shift_timestamp(rng: random.Random, value):
    return rng.choice(
        [
            value.replace(microsecond=0),
            value.replace(second=0, microsecond=0),
            value + timedelta(seconds=rng.randint(-400, 400)),
        ]
    )


def _shift_or_null_timestamp(rng: random.Random, value):
    return rng.choice(
        [
            None,
            value + timedelta(days=rng.choice([-1, 1, 2000])),
            _shift_timestamp(rng, value),
        ]
    )


_SMALL_INT_MUTATOR = _one_of(None, 0, 1, 7)
_COLUMN_MUTATORS = {
    "stacks": {"log_group": _one_of(None, "")},
    "executions": {
        "execution_arn": _corrupt_text,
        "status": _corrupt_text,
        "stop_ts": _shift_or_null_timestamp,
        "input": _corrupt_json,
    },
    "execution_updates": {"stop_ts": _shift_or_null_timestamp},
    "test_jobs": {
        "test_index": lambda rng, index: rng.choice(
            [[], index[:-1], [*index, 0], [99, *index[1:]], [0] * len(index)]
        ),
        "requested_mb_per_sec": _one_of(0.0, -1.0, 0.5),
        "num_producers": _one_of(1, 2, 50),
        "group_size": _one_of(0, 1),
        "execution_id": _one_of(-1),
    },
    "job_attempts": {
        "log_stream": _one_of(None, ""),
        "started_at": _shift_or_null_timestamp,
        "stopped_at": _shift_or_null_timestamp,
    },
    "log_lines": {
        "message": _corrupt_text,
        "ts": _shift_timestamp,
        "ingested_at": _shift_timestamp,
    },
    "broker_metrics": {
        "value": _one_of(None, float("nan"), float("inf"), float("-inf"), -5.0, 0.0),
        "ingested_at": _shift_timestamp,
    },
    "record_latencies": {
        "record_count": _one_of(None, 0, -3, 2**40),
        "job_id": _one_of(-1),
    },
    "console_lines": {"message": _corrupt_text},
    "local_runs": {
        "spec": _corrupt_json,
        "cpu_cores": _SMALL_INT_MUTATOR,
        "available_memory_mb": _SMALL_INT_MUTATOR,
        "num_brokers": _SMALL_INT_MUTATOR,
    },
    "log_files": {"content": _corrupt_text},
    "result_files": {"content": _corrupt_json},
    "cluster_requests": {
        "instance_type": _corrupt_text,
        "brokers_per_zone": _SMALL_INT_MUTATOR,
        "disk_mb_s": _SMALL_INT_MUTATOR,
        "bootstrap_brokers": _corrupt_text,
    },
}
# Columns holding whole documents get a higher rate, since each mutation affects only one of their many values.
_CORRUPTION_RATES = {"input": 0.3, "spec": 0.5, "content": 0.5}


def write_corrupted_copy(
    source_dir: str, target_dir: Path, seed: int = 0, rate: float = 0.04
) -> str:
    """Corrupt about `rate` of the eligible values, shuffle the rows, and return the output directory."""
    for name in TABLE_SCHEMAS:
        table = pq.read_table(Path(source_dir) / f"{name}.parquet")
        rows = table.to_pylist()
        for row in rows:
            rng = random.Random(f"{seed}{row}")
            for column, mutate in _COLUMN_MUTATORS[name].items():
                if row[column] is not None and rng.random() < _CORRUPTION_RATES.get(
                    column, rate
                ):
                    row[column] = mutate(rng, row[column])
        random.Random(seed).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)
