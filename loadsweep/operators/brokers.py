"""Broker metrics: dashboard series, load skew, baselines and per-test load."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from loadsweep.frames import derive, aggregate_by
from loadsweep.functions import clock
from loadsweep.functions.numbers import is_finite, bytes_to_mb
from loadsweep.functions.text import literal
from loadsweep.operators.intervals import join_intervals
from loadsweep.operators.job_results import filter_performance_tests

BYTES_IN = "BytesInPerSec"
BYTES_OUT = "BytesOutPerSec"

# Load is skewed when the standard deviation of throughput across brokers exceeds this many MB/s.
SKEW_LIMIT_MB = 0.75

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Per-broker dashboard series: the source metric and its per-minute aggregate function.
_BROKER_SERIES = {
    "bytes_in": (BYTES_IN, "min"),
    "bytes_out": (BYTES_OUT, "avg"),
    "burst_balance": ("BurstBalance", "min"),
    "cpu_credit_balance": ("CPUCreditBalance", "min"),
    "cpu_idle": ("CpuIdle", "min"),
    "bw_in_exceeded": ("BwInAllowanceExceeded", "max"),
    "bw_out_exceeded": ("BwOutAllowanceExceeded", "max"),
    "pps_exceeded": ("PpsAllowanceExceeded", "max"),
    "conntrack_exceeded": ("ConntrackAllowanceExceeded", "max"),
    "partition_count": ("PartitionCount", "max"),
}
_CLUSTER_INPUTS = {
    **{
        name: _BROKER_SERIES[name]
        for name in ("bytes_in", "bytes_out", "cpu_idle", "partition_count")
    },
    "bytes_out_low": (BYTES_OUT, "min"),
    "under_replicated": ("UnderReplicatedPartitions", "max"),
    "under_min_isr": ("UnderMinIsrPartitionCount", "max"),
}
_CLUSTER_MINUTE_KEY = ("cluster_name", "minute_ts")


def filter_valid_samples(
    broker_metrics: DataFrame, metrics: Iterable[str] | None = None
) -> DataFrame:
    """Keep samples with a broker id and a finite value, optionally restricted to `metrics`."""
    valid_samples = broker_metrics.filter(
        f"broker_id IS NOT NULL AND {is_finite('value')}"
    )
    if metrics is None:
        return valid_samples
    return valid_samples.filter(
        f"metric IN ({', '.join(map(literal, sorted(set(metrics))))})"
    )


def _aggregate_samples(
    samples: DataFrame, keys: Sequence[str], series: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Group by `keys` and compute the min, max or avg of the values matching each series' condition.

    Duplicates only affect averages, so only averaged samples are deduplicated by timestamp.
    All others are partially aggregated to one row per key before the first shuffle.
    """
    avg_condition = " OR ".join(
        condition for condition, statistic in series.values() if statistic == "avg"
    )
    aggregates = {
        name: f"{'max' if statistic == 'avg' else statistic}(value) FILTER (WHERE {condition})"
        for name, (condition, statistic) in series.items()
    }
    if not avg_condition:
        return aggregate_by(samples, keys, **aggregates)
    deduplicated = aggregate_by(
        derive(samples, sample_ts=f"IF({avg_condition}, ts, NULL)"),
        [*keys, "sample_ts"],
        **aggregates,
    )
    return aggregate_by(
        deduplicated,
        keys,
        **{name: f"{statistic}({name})" for name, (_, statistic) in series.items()},
    )


def _aggregate_by_broker_minute(
    broker_metrics: DataFrame, series: Mapping[str, tuple[str, str]]
) -> DataFrame:
    samples = filter_valid_samples(
        broker_metrics, (metric for metric, _ in series.values())
    )
    return _aggregate_samples(
        derive(samples, minute_ts=clock.period_start("ts", clock.MINUTE)),
        ["cluster_name", "broker_id", "minute_ts"],
        {
            name: (f"metric = '{metric}'", statistic)
            for name, (metric, statistic) in series.items()
        },
    )


def build_metric_series(
    broker_metrics: DataFrame,
    metric: str,
    period_seconds: int,
    per_broker: str,
    across_brokers: str,
) -> DataFrame:
    """Aggregate a metric to one `value` per cluster and period, with the number of reporting `brokers`.

    Each broker's samples are aggregated by `per_broker`: min, max or avg. `across_brokers` is the SQL
    aggregate that combines them, such as sum or stddev_pop. Filter the input to select clusters or time ranges.
    """
    if per_broker not in ("min", "max", "avg"):
        raise ValueError(
            f"cannot reduce a broker's samples by {per_broker!r}; choose from min, max, avg"
        )
    samples = derive(
        filter_valid_samples(broker_metrics, [metric]),
        period_start=clock.period_start("ts", period_seconds),
    )
    period_keys = ["cluster_name", "period_start"]
    broker_stats = _aggregate_samples(
        samples, [*period_keys, "broker_id"], {"value": ("true", per_broker)}
    )
    return aggregate_by(
        broker_stats, period_keys, brokers="count(*)", value=f"{across_brokers}(value)"
    )


def compute_peak_ingress(broker_metrics: DataFrame) -> DataFrame:
    """Compute each cluster's peak and latest five-minute ingress, used to choose depletion thresholds."""
    return aggregate_by(
        build_metric_series(
            broker_metrics,
            BYTES_IN,
            5 * clock.MINUTE,
            per_broker="max",
            across_brokers="sum",
        ),
        ["cluster_name"],
        periods="count(*)",
        peak_mb_in=bytes_to_mb("max(value)"),
        peak_start="max_by(period_start, struct(value, period_start))",
        latest_mb_in=bytes_to_mb("max_by(value, period_start)"),
        latest_start="max(period_start)",
    )


def broker_dashboard(broker_metrics: DataFrame) -> DataFrame:
    """Aggregate throughput, burst balances, CPU, traffic shaping and partition count per broker and minute."""
    per_minute = _aggregate_by_broker_minute(broker_metrics, _BROKER_SERIES)
    per_minute_mb = derive(
        per_minute, bytes_in=bytes_to_mb("bytes_in"), bytes_out=bytes_to_mb("bytes_out")
    )
    return per_minute_mb.withColumnsRenamed(
        {"bytes_in": "mb_in", "bytes_out": "mb_out"}
    )


def cluster_dashboard(broker_metrics: DataFrame) -> DataFrame:
    """Aggregate throughput, its stddev across brokers, CPU and replication health per cluster and minute."""
    return aggregate_by(
        _aggregate_by_broker_minute(broker_metrics, _CLUSTER_INPUTS),
        _CLUSTER_MINUTE_KEY,
        mb_in=bytes_to_mb("sum(bytes_in)"),
        mb_out=bytes_to_mb("sum(bytes_out)"),
        mb_in_stddev=bytes_to_mb("stddev_pop(bytes_in)"),
        mb_out_stddev=bytes_to_mb("stddev_pop(bytes_out_low)"),
        cpu_idle="avg(cpu_idle)",
        under_replicated="sum(under_replicated)",
        under_min_isr="sum(under_min_isr)",
        partition_count="sum(partition_count)",
    )


def _merge_adjacent_intervals(intervals: DataFrame, within: str) -> DataFrame:
    """Merge adjacent minute intervals, partitioned by cluster and the expression `within`.

    Gaps and islands: an interval's end minus the cumulative length is constant across contiguous intervals.
    """
    cumulative_minutes = (
        "sum(minutes) OVER (PARTITION BY cluster_name, part ORDER BY first_minute)"
    )
    islands = derive(
        derive(intervals, part=within),
        chain=f"first_minute + minutes - {cumulative_minutes}",
    )
    return aggregate_by(
        islands,
        ["cluster_name", "part", "chain"],
        first_minute="min(first_minute)",
        minutes="sum(minutes)",
        peak_stddev="max(peak_stddev)",
    )


def find_skew_episodes(
    broker_metrics: DataFrame, limit_mb: float = SKEW_LIMIT_MB
) -> DataFrame:
    """Find maximal runs of consecutive minutes in which a cluster's ingress was skewed across brokers.

    Runs are computed per day first. Only those that start or end at midnight are then merged across days.
    """
    ingress = _aggregate_by_broker_minute(
        broker_metrics, {"bytes_in": _BROKER_SERIES["bytes_in"]}
    )
    ingress_stddev = aggregate_by(
        ingress, _CLUSTER_MINUTE_KEY, peak_stddev=bytes_to_mb("stddev_pop(bytes_in)")
    )
    skewed = derive(
        ingress_stddev.filter(f"peak_stddev > {limit_mb}"),
        first_minute=clock.period_index("minute_ts", clock.MINUTE),
        minutes="1",
    )
    minutes_per_day = clock.DAY // clock.MINUTE
    daily_episodes = _merge_adjacent_intervals(
        skewed, within=f"floor(first_minute / {minutes_per_day})"
    )
    at_day_boundary = f"first_minute % {minutes_per_day} = 0 OR (first_minute + minutes) % {minutes_per_day} = 0"
    return _merge_adjacent_intervals(
        daily_episodes, within=f"IF({at_day_boundary}, NULL, first_minute)"
    ).selectExpr(
        "cluster_name",
        f"timestamp_seconds(first_minute * {clock.MINUTE}) AS start_ts",
        f"timestamp_seconds((first_minute + minutes) * {clock.MINUTE}) AS end_ts",
        "minutes AS skewed_minutes",
        "peak_stddev",
    )


def compute_metric_quantiles(broker_metrics: DataFrame) -> DataFrame:
    """Compute approximate quantiles (from mergeable sketches) and the exact min and max per cluster and metric."""
    samples = (
        filter_valid_samples(broker_metrics)
        .select("cluster_name", "broker_id", "metric", "ts", "value")
        .distinct()
    )
    quantiles = f"percentile_approx(value, array(0.05, 0.5, 0.95), {QUANTILE_ACCURACY})"
    return aggregate_by(
        samples,
        ["cluster_name", "metric"],
        n="count(*)",
        value_min="min(value)",
        value_q05=f"{quantiles}[0]",
        value_q50=f"{quantiles}[1]",
        value_q95=f"{quantiles}[2]",
        value_max="max(value)",
    )


def compute_load_per_test(
    test_jobs: DataFrame,
    job_attempts: DataFrame,
    cluster_names: DataFrame,
    broker_metrics: DataFrame,
) -> DataFrame:
    """Aggregate broker metrics for each test, from its first worker's start to its last worker's stop."""
    job_intervals = aggregate_by(
        job_attempts, ["job_id"], from_ts="min(started_at)", to_ts="max(stopped_at)"
    )
    tests = job_intervals.filter("from_ts IS NOT NULL AND to_ts IS NOT NULL").join(
        filter_performance_tests(test_jobs).select("job_id", "execution_id"), "job_id"
    )
    samples = join_intervals(
        filter_valid_samples(broker_metrics),
        tests.join(cluster_names, "execution_id"),
        "cluster_name",
        "from_ts",
        "to_ts",
        bucket_seconds=15 * clock.MINUTE,
    )
    min_max_series = {
        "cpu_idle_min": ("metric = 'CpuIdle'", "min"),
        "burst_balance_min": ("metric = 'BurstBalance'", "min"),
        "under_replicated_max": ("metric = 'UnderReplicatedPartitions'", "max"),
        "shaping_max": ("endswith(metric, 'AllowanceExceeded')", "max"),
    }
    broker_stats = _aggregate_samples(
        samples,
        ["job_id", "broker_id"],
        {"bytes_in": (f"metric = '{BYTES_IN}'", "avg"), **min_max_series},
    )
    load = aggregate_by(
        broker_stats,
        ["job_id"],
        brokers_seen="count(*)",
        broker_mb_in=bytes_to_mb("sum(bytes_in)"),
        **{
            name: f"{statistic}({name})"
            for name, (_, statistic) in min_max_series.items()
        },
    )
    return (
        tests.drop("execution_id")
        .join(load, "job_id", "left")
        .fillna({"brokers_seen": 0})
    )
