"""Test planning for local runs, in which a single host runs all producers and consumers."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from loadsweep.frames import derive, explode_range
from loadsweep.functions import strict_json
from loadsweep.functions.numbers import BYTES_PER_MB, floor_div, format_plain
from loadsweep.functions.text import extract, literal
from loadsweep.plans import specs as sweep_specs
from loadsweep.plans.sweep import decode_ordinals, enumerate_tests

PLAN_KEY = ("run_id", "test_id")
HOST_COLUMNS = ("cpu_cores", "available_memory_mb", "num_brokers")

# The local runner's defaults for keys that a spec omits.
DEFAULT_BUFFER_MEMORY = 2147483648
DEFAULT_OPTIONS = {
    "num_producers": [6],
    "num_partitions": [36],
    "replication_factor": [3],
    "duration_sec": [300],
    "record_size_byte": [1024],
    "client_props": [
        {"producer": "acks=all linger.ms=5 batch.size=262114 buffer.memory=2147483648"}
    ],
}
# The runner starts this many consumers per group, regardless of the group size in the spec.
CONSUMERS_PER_GROUP = 6

# Resource thresholds for the load generator host, and defaults for hosts that did not report their resources.
MEMORY_PER_PRODUCER_MB = 256
LOW_MEMORY_MB = 2048
ASSUMED_MEMORY_MB = 8192
ASSUMED_CORES = 4

# The keys that a local run sweeps, fastest-varying first. All other keys use their first option.
_SWEPT_KEYS = (
    "client_props",
    "num_producers",
    "consumer_groups",
    sweep_specs.THROUGHPUT_KEY,
)
_WORKER_COUNT_EXPR = f"(num_producers + {CONSUMERS_PER_GROUP}L * num_groups)"


def read_specs(local_runs: DataFrame) -> DataFrame:
    """Return each run's host metadata, options with defaults applied, and any `problem`. Extra keys are ignored."""
    provided_options = strict_json.field(
        "document", sweep_specs.PARAMETERS_PATH, sweep_specs.OPTION_LISTS_TYPE
    )
    defaults = f"cast(parse_json({literal(json.dumps(DEFAULT_OPTIONS))}) AS {sweep_specs.OPTION_LISTS_TYPE})"
    standard_keys = ", ".join(map(literal, sweep_specs.STANDARD_KEYS))
    documents = sweep_specs.with_parsed_document(
        local_runs.select("run_id", "spec", *HOST_COLUMNS), "spec"
    )
    specs = derive(
        derive(documents, given=provided_options),
        option_lists=f"""map_concat(
            map_filter(given, (key, list) -> key IN ({standard_keys})),
            map_filter({defaults}, (key, list) -> NOT map_contains_key(given, key)))""",
        grid_keys=f"array({', '.join(map(literal, _SWEPT_KEYS))})",
    )
    parsers = sweep_specs.build_option_parsers()
    for side in ("producer", "consumer"):
        is_omitted = f"{strict_json.is_object('option')} AND {strict_json.field('option', side)} IS NULL"
        parsers[f"{side}_props"] = f"IF({is_omitted}, '', {parsers[f'{side}_props']})"
    return sweep_specs.validate_options(specs, parsers).drop("given")


def rejected_specs(specs: DataFrame) -> DataFrame:
    """Return the runs that cannot be planned, each with its first validation error."""
    return sweep_specs.rejected_specs(specs, "run_id")


def _enumerate_valid_tests(specs: DataFrame) -> DataFrame:
    return derive(
        enumerate_tests(sweep_specs.get_valid_grids(specs), "run_id"),
        test_id="ordinal + 1",
    )


def expand_specs(specs: DataFrame) -> DataFrame:
    """Expand each valid spec into one row per test, numbered from 1 with throughput varying slowest."""
    buffer_memory = extract("producer_props", r"buffer\.memory=(\d+)", "bigint")
    return _enumerate_valid_tests(specs).selectExpr(
        *PLAN_KEY,
        "requested_mb_per_sec",
        "num_groups",
        "num_producers",
        "producer_props",
        "consumer_props",
        "num_partitions",
        "record_size_byte",
        "replication_factor",
        "duration_sec",
        f"coalesce({buffer_memory}, {DEFAULT_BUFFER_MEMORY}) AS buffer_memory",
    )


def with_swept_options(tests: DataFrame, specs: DataFrame) -> DataFrame:
    """Add the requested throughput and consumer group count to rows keyed by `PLAN_KEY`, without expanding the plan.

    Both columns are null for tests that are not in any plan.
    """
    with_ordinals = derive(
        tests.join(sweep_specs.get_valid_grids(specs), "run_id", "left"),
        ordinal="IF(test_id BETWEEN 1 AND plan_size, test_id - 1, NULL)",
    )
    return decode_ordinals(with_ordinals).select(
        *tests.columns, "requested_mb_per_sec", "num_groups"
    )


def load_params(plan: DataFrame) -> DataFrame:
    """Compute the record rate, counts, timeout and topic name of each test. Every producer is given the full rate."""
    rate = floor_div(
        f"floor(requested_mb_per_sec * {BYTES_PER_MB})", "record_size_byte"
    )
    with_record_counts = derive(
        derive(plan, records_per_sec=rate),
        num_records="try_multiply(records_per_sec, duration_sec)",
    )
    return with_record_counts.selectExpr(
        *PLAN_KEY,
        "records_per_sec",
        "num_records",
        f"{floor_div('num_records', 'num_producers')} AS consumer_messages",
        f"{_WORKER_COUNT_EXPR} AS num_jobs",
        "duration_sec * 1000L + 10000 AS timeout_ms",
        f"""concat('perf-test-', test_id, '-throughput-', {format_plain("requested_mb_per_sec")},
                   '-consumers-', num_groups) AS topic_name""",
    )


def check_feasibility(specs: DataFrame) -> DataFrame:
    """Flag tests that would overload the load generator host or run too many producers per broker."""
    available_memory = f"coalesce(available_memory_mb, {ASSUMED_MEMORY_MB})"
    required_memory = f"{MEMORY_PER_PRODUCER_MB}L * num_producers"
    return _enumerate_valid_tests(specs).selectExpr(
        *PLAN_KEY,
        f"{required_memory} AS required_memory_mb",
        f"{_WORKER_COUNT_EXPR} AS processes",
        f"{available_memory} < {LOW_MEMORY_MB} AS low_memory",
        f"{available_memory} < {required_memory} AS memory_short",
        f"{_WORKER_COUNT_EXPR} > 2L * coalesce(cpu_cores, {ASSUMED_CORES}) AS too_many_processes",
        "num_producers > 2L * num_brokers AS too_many_producers",
    )


def expand_workers(plan: DataFrame) -> DataFrame:
    """Expand each test into one row per worker, with its `role` and log `file_name`."""
    consumer_no = "(worker_no - num_producers)"
    return derive(
        explode_range(plan, _WORKER_COUNT_EXPR, "worker_no", PLAN_KEY),
        role="IF(worker_no < num_producers, 'producer', 'consumer')",
        file_name=f"""concat('test-', test_id, IF(worker_no < num_producers,
            concat('-producer-', worker_no),
            concat('-consumer-', {consumer_no} div {CONSUMERS_PER_GROUP}, '-', {consumer_no})), '.log')""",
    ).drop("worker_no")
