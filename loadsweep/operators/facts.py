"""Fact table with one row per completed load test, and the descriptive analyses built on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadsweep.frames import derive, skew_join, aggregate_by
from loadsweep.functions import client_props, stacks
from loadsweep.operators.control_loop import get_latest_jobs
from loadsweep.operators.job_results import SATURATION_RATIO
from loadsweep.operators.ordering import with_previous_row
from loadsweep.plans.specs import OPTION_COLUMNS
from loadsweep.session import materialize

SERIES_KEY = ["execution_id", "series_no"]

TARGET_LOADS_MB = (50, 120, 300, 600)

COMPARED_SETTINGS = ("acks", "batch_size", "num_partitions", "num_groups")
_CONTROL_COLUMNS = (
    "execution_id",
    "requested_mb_per_sec",
    "num_producers",
    "group_size",
    "record_size_byte",
    "replication_factor",
    "duration_sec",
    "linger_ms",
)


def load_test_facts(
    measurements: DataFrame, specs: DataFrame, threshold: float = SATURATION_RATIO
) -> DataFrame:
    """Return the plan, cluster and results of each planned test whose latest job is complete and rate-limited.

    `specs` must include the cluster columns. The same `threshold` determines `saturated` for all sweeps,
    regardless of their own stop conditions.
    """
    jobs = get_latest_jobs(
        measurements,
        specs,
        "mb_per_sec_sum",
        "sent_ratio",
        "latency_ms_p50",
        "latency_ms_p99",
    )
    completed_jobs = jobs.filter("sent_ratio IS NOT NULL")
    return derive(
        completed_jobs, **client_props.producer_settings("producer_props")
    ).selectExpr(
        "job_id",
        "execution_id",
        "ordinal",
        "series_no",
        "created_at",
        *OPTION_COLUMNS,
        "stack_name",
        "num_brokers",
        "broker_type",
        "in_cluster_encryption",
        "acks",
        "batch_size",
        "linger_ms",
        "mb_per_sec_sum",
        "sent_ratio",
        f"sent_ratio < {threshold} AS saturated",
        "latency_ms_p50",
        "latency_ms_p99",
    )


def _find_series_limits(facts: DataFrame, *extra_columns: str) -> DataFrame:
    """Find each series' first saturated load; `best` holds the highest load before it, with `extra_columns`."""
    tests = materialize(
        facts.select(
            *SERIES_KEY,
            "ordinal",
            "saturated",
            "requested_mb_per_sec",
            "mb_per_sec_sum",
            *extra_columns,
        )
    )
    first_saturated = aggregate_by(
        tests.filter("saturated"),
        SERIES_KEY,
        saturated_ordinal="min(ordinal)",
        first_saturated_mb="min_by(requested_mb_per_sec, ordinal)",
    )
    return aggregate_by(
        skew_join(tests, first_saturated, SERIES_KEY, "left"),
        SERIES_KEY,
        tests="count(*)",
        peak_sent_mb="max(mb_per_sec_sum)",
        first_saturated_mb="max(first_saturated_mb)",
        best=f"""max(struct(requested_mb_per_sec AS sustainable_mb, -ordinal AS earliness, {", ".join(extra_columns)}))
                 FILTER (WHERE saturated_ordinal IS NULL OR ordinal < saturated_ordinal)""",
    )


def sustainable_throughput(facts: DataFrame) -> DataFrame:
    """Return the highest load each series sustained before it first saturated, ignoring any later recovery."""
    return (
        _find_series_limits(facts, "job_id", "latency_ms_p99")
        .select("*", "best.*")
        .drop("best", "earliness")
    )


def compute_broker_size_scaling(facts: DataFrame) -> DataFrame:
    """Compute sustainable throughput per broker by broker size, using only series that reached saturation."""
    limits = _find_series_limits(
        facts, "replication_factor", "num_groups", "broker_type", "num_brokers"
    )
    broker_throughput = derive(
        limits.filter("first_saturated_mb IS NOT NULL").select("best.*"),
        size_rank=stacks.size_rank("broker_type"),
        mb_per_broker="try_divide(sustainable_mb, num_brokers)",
    )
    per_size = aggregate_by(
        broker_throughput.filter("size_rank IS NOT NULL"),
        ["replication_factor", "num_groups", "size_rank"],
        series_count="count(*)",
        mb_per_broker_mean="avg(mb_per_broker)",
        mb_per_broker_max="max(mb_per_broker)",
    )
    # Window partitions are small: one row per available broker size.
    previous_mean = "lag(mb_per_broker_mean) OVER (PARTITION BY replication_factor, num_groups ORDER BY size_rank)"
    return derive(per_size, gain=f"try_divide(mb_per_broker_mean, {previous_mean})")


def recommend_cluster_sizes(
    facts: DataFrame, targets_mb: Sequence[int] = TARGET_LOADS_MB
) -> DataFrame:
    """Count the tested clusters that sustain each workload and target load, and select the smallest.

    A cluster's capacity is the lower median of its series' sustainable throughput. Ties on size are broken by
    higher capacity, then by fewer brokers.
    """
    workload_columns = ["replication_factor", "num_groups", "acks"]
    cluster_columns = ["num_brokers", "broker_type"]
    limits = _find_series_limits(facts, *workload_columns, *cluster_columns).select(
        "best.*"
    )
    capacities = aggregate_by(
        derive(limits, units=stacks.broker_size_units("broker_type")).filter(
            "units IS NOT NULL"
        ),
        [*workload_columns, *cluster_columns, "units"],
        capacity_mb="percentile_disc(0.5) WITHIN GROUP (ORDER BY sustainable_mb)",
        series_count="count(*)",
    )
    targets_sql = ", ".join(str(int(target)) for target in sorted(set(targets_mb)))
    output_columns = [*cluster_columns, "capacity_mb", "series_count"]
    recommendations = aggregate_by(
        capacities.selectExpr("*", f"explode(array({targets_sql})) AS target_mb"),
        [*workload_columns, "target_mb"],
        candidates="count_if(capacity_mb >= target_mb)",
        best=f"""min(struct(num_brokers IS NULL, num_brokers * units, -capacity_mb, {", ".join(output_columns)}))
                 FILTER (WHERE capacity_mb >= target_mb)""",
    )
    return recommendations.select(
        *workload_columns,
        "target_mb",
        "candidates",
        *(f"best.{name}" for name in output_columns),
    )


def compute_setting_effects(facts: DataFrame) -> DataFrame:
    """Compute p99 and throughput ratios for each pair of values of a setting, holding all else constant.

    The ratios are geometric means over all matched test pairs, computed without enumerating the pairs.
    A sum of log differences equals a difference of log sums, so tests are first aggregated per set of
    values tested together, and only those sums are compared.
    """
    per_config = aggregate_by(
        facts.filter("latency_ms_p99 > 0 AND mb_per_sec_sum > 0"),
        [*_CONTROL_COLUMNS, *COMPARED_SETTINGS],
        log_p99="ln(avg(latency_ms_p99))",
        log_mb="ln(avg(mb_per_sec_sum))",
    )

    def build_setting_struct(setting: str) -> str:
        other_settings = ", ".join(
            f"string({other})" for other in COMPARED_SETTINGS if other != setting
        )
        return f"struct('{setting}' AS setting, string({setting}) AS value, array({other_settings}) AS other_settings)"

    unpivoted = per_config.selectExpr(
        "*", f"inline(array({', '.join(map(build_setting_struct, COMPARED_SETTINGS))}))"
    )
    # The collected lists are bounded: values tested together come from a single option list in one spec.
    trials = aggregate_by(
        unpivoted.filter("value IS NOT NULL"),
        ["setting", *_CONTROL_COLUMNS, "other_settings"],
        cells="sort_array(collect_list(struct(value, log_p99, log_mb)))",
    )
    totals = aggregate_by(
        trials.filter("size(cells) > 1").selectExpr(
            "setting", "cells.value AS tried", "inline(cells)"
        ),
        ["setting", "tried", "value"],
        total="struct(value, count(*) AS trials, sum(log_p99) AS log_p99, sum(log_mb) AS log_mb)",
    )
    value_pairs = (
        aggregate_by(
            totals, ["setting", "tried"], totals="sort_array(collect_list(total))"
        )
        .selectExpr("setting", "totals", "posexplode(totals) AS (position, a)")
        .selectExpr(
            "setting", "a", "explode(slice(totals, position + 2, size(totals))) AS b"
        )
    )
    return aggregate_by(
        derive(value_pairs, value_a="a.value", value_b="b.value"),
        ["setting", "value_a", "value_b"],
        pairs="sum(a.trials)",
        p99_ratio="exp(sum(b.log_p99 - a.log_p99) / sum(a.trials))",
        throughput_ratio="exp(sum(b.log_mb - a.log_mb) / sum(a.trials))",
    )


def compare_with_previous_runs(facts: DataFrame) -> DataFrame:
    """Compare each test with the previous run that used the same options on the same stack."""
    partition_keys = ["stack_name", *OPTION_COLUMNS]
    lag_columns = ["job_id", "latency_ms_p99", "mb_per_sec_sum", "saturated"]
    runs = facts.filter("stack_name IS NOT NULL").select(
        *partition_keys, "created_at", *lag_columns
    )
    reruns = with_previous_row(
        runs, partition_keys, ["created_at", "job_id"], lag_columns
    ).filter("previous IS NOT NULL")
    return reruns.selectExpr(
        "job_id",
        "previous.job_id AS previous_job_id",
        "try_divide(latency_ms_p99, previous.latency_ms_p99) AS p99_change",
        "try_divide(mb_per_sec_sum, previous.mb_per_sec_sum) AS throughput_change",
        "saturated AND NOT previous.saturated AS newly_saturated",
    )
