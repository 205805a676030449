"""Build the test plan of a cloud sweep, in control loop execution order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsweep.frames import (
    derive,
    with_columns_evaluated_once,
    explode_range,
    aggregate_by,
)
from loadsweep.functions import topics
from loadsweep.functions.numbers import BYTES_PER_MB
from loadsweep.plans.specs import (
    OPTION_COLUMNS,
    THROUGHPUT_KEY,
    build_option_exprs,
    get_valid_grids,
)

PLAN_KEY = ("execution_id", "ordinal")
PLAN_COLUMNS = (*PLAN_KEY, "series_no", "test_index", *OPTION_COLUMNS)

# Sentinel values that disable the load generators' rate and record count limits.
UNLIMITED_RATE = -1
UNLIMITED_RECORDS = 2147483647

_WORKER_COUNT = "num_producers + bigint(num_groups) * group_size"


def decode_ordinals(tests: DataFrame) -> DataFrame:
    """Derive the option columns and `test_index` from each row's parameter grid and `ordinal`.

    Keys that are not part of the grid default to their first option.
    """

    def option_index_expr(key: str) -> str:
        return f"IF({key}_no < 0, 0, int(ordinal div strides[{key}_no] % option_counts[{key}_no]))"

    # Select the options first, so their arrays are pruned before the lambda forces Spark to copy each row.
    test_index_expr = "zip_with(strides, option_counts, (stride, count) -> int(ordinal div stride % count))"
    return with_columns_evaluated_once(
        derive(tests, **build_option_exprs(option_index_expr)),
        test_index=test_index_expr,
    )


def enumerate_tests(grids: DataFrame, spec_id_col: str) -> DataFrame:
    """Explode each grid into one row per combination, with its `ordinal`, `test_index` and option columns."""
    return decode_ordinals(explode_range(grids, "plan_size", "ordinal", [spec_id_col]))


def _with_series_no(tests: DataFrame) -> DataFrame:
    """Add `series_no`, which increments each time the throughput options wrap around."""
    throughput_index_col = f"{THROUGHPUT_KEY}_no"
    return derive(
        tests,
        series_no=f"ordinal div (strides[{throughput_index_col}] * option_counts[{throughput_index_col}])",
    )


def expand(specs: DataFrame) -> DataFrame:
    """Expand valid specs into one row per test, with `PLAN_COLUMNS` and the `short_names` of the grid keys."""
    grids = derive(get_valid_grids(specs), short_names=topics.short_names("grid_keys"))
    return _with_series_no(enumerate_tests(grids, "execution_id")).select(
        *PLAN_COLUMNS, "short_names"
    )


def lookup_plan_columns(tests: DataFrame, specs: DataFrame) -> DataFrame:
    """Look up plan columns by `execution_id` and `test_index`, without expanding the plan.

    Rows whose index is out of range for the plan are dropped.
    """
    in_range_expr = "zip_with(test_index, option_counts, (position, count) -> position >= 0 AND position < count)"
    offsets_expr = (
        "zip_with(test_index, strides, (position, stride) -> position * stride)"
    )
    tests_with_options = derive(
        tests.join(get_valid_grids(specs), "execution_id"),
        **build_option_exprs("get(test_index, {}_no)".format),
    )
    is_planned_expr = f"plan_size IS NOT NULL AND forall({in_range_expr}, fits -> fits)"
    tests_with_ordinal = with_columns_evaluated_once(
        tests_with_options,
        ordinal=f"IF({is_planned_expr}, aggregate({offsets_expr}, 0L, (sum, offset) -> sum + offset), NULL)",
    )
    return _with_series_no(tests_with_ordinal.filter("ordinal IS NOT NULL"))


def _with_load_params(plan: DataFrame) -> DataFrame:
    def if_rate_limited(limited_expr: str, unlimited_value: int) -> str:
        return f"IF(requested_mb_per_sec > 0, {limited_expr}, {unlimited_value})"

    def record_count_expr(bytes_per_sec_col: str) -> str:
        total_bytes_expr = f"cast({bytes_per_sec_col} AS decimal(19, 0)) * duration_sec"
        return if_rate_limited(
            f"{total_bytes_expr} div record_size_byte", UNLIMITED_RECORDS
        )

    cluster_byte_rate_expr = f"floor(requested_mb_per_sec * {BYTES_PER_MB})"
    plan_with_rates = derive(
        plan,
        producer_bytes_sec=if_rate_limited(
            f"{cluster_byte_rate_expr} div num_producers", UNLIMITED_RATE
        ),
        # Each consumer group reads every record, so the load is divided by the group size only.
        consumer_bytes_sec=if_rate_limited(
            f"IF(group_size = 0, 0, {cluster_byte_rate_expr} div group_size)",
            UNLIMITED_RATE,
        ),
    )
    return derive(
        plan_with_rates,
        records_per_sec="greatest(1, producer_bytes_sec div record_size_byte)",
        num_records_producer=record_count_expr("producer_bytes_sec"),
        num_records_consumer=record_count_expr("consumer_bytes_sec"),
        num_jobs=_WORKER_COUNT,
    )


def load_params(plan: DataFrame) -> DataFrame:
    """Compute the rates, record counts and worker count used to submit each test."""
    return _with_load_params(plan).select(
        *PLAN_KEY,
        "producer_bytes_sec",
        "consumer_bytes_sec",
        "records_per_sec",
        "num_records_producer",
        "num_records_consumer",
        "num_jobs",
    )


def workers(plan: DataFrame) -> DataFrame:
    """Explode each test into one row per worker, indexing producers first and then consumers by group."""
    return explode_range(
        _with_load_params(plan), "num_jobs", "idx", PLAN_KEY
    ).selectExpr(
        *PLAN_KEY,
        "int(idx) AS idx",
        "IF(idx < num_producers, 'producer', 'consumer') AS role",
        "IF(idx < num_producers, NULL, int((idx - num_producers) div group_size)) AS consumer_group",
        "IF(idx < num_producers, num_records_producer, num_records_consumer) AS num_records",
    )


def topic_names(plan: DataFrame) -> DataFrame:
    """Build each test's topic names, using the ordinal and series number as IDs to keep them deterministic."""
    return plan.selectExpr(
        *PLAN_KEY,
        f"{topics.encode('ordinal', 'series_no', 'short_names', 'test_index')} AS topic_name",
        f"{topics.encode_depletion('ordinal', 'series_no')} AS depletion_topic_name",
    )


def depletion_plan(specs: DataFrame, settings: DataFrame) -> DataFrame:
    """Plan the unthrottled load that depletes burst credits before each test, for sweeps with a depletion timeout."""
    grids = get_valid_grids(specs).join(
        settings.filter("timeout_hours IS NOT NULL"), "execution_id"
    )
    return enumerate_tests(grids, "execution_id").selectExpr(
        *PLAN_KEY,
        "test_index",
        f"double({UNLIMITED_RATE}) AS requested_mb_per_sec",
        "1L AS records_per_sec",
        f"bigint({UNLIMITED_RECORDS}) AS num_records",
        "timeout_hours * 3600 AS duration_sec",
        f"{_WORKER_COUNT} AS num_jobs",
        "upper_mb",
        "lower_mb",
    )


def replication_cost(plan: DataFrame, clusters: DataFrame) -> DataFrame:
    """Estimate storage per sweep and replication factor, and flag whether the cluster has enough brokers."""
    payload_totals = aggregate_by(
        plan,
        ["execution_id", "replication_factor"],
        tests="count(*)",
        unlimited_tests="count_if(requested_mb_per_sec <= 0)",
        payload_mb="sum(greatest(requested_mb_per_sec, 0) * duration_sec)",
    )
    return payload_totals.join(clusters, "execution_id").selectExpr(
        "execution_id",
        "replication_factor",
        "tests",
        "unlimited_tests",
        "replication_factor - 1 AS tolerated_failures",
        "payload_mb",
        "payload_mb * replication_factor AS stored_mb",
        "replication_factor <= num_brokers AS fits_cluster",
    )
