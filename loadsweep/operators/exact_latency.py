"""Exact record-level latency percentiles from raw producer histograms, alongside the means of reported percentiles.

A mean of percentiles is not a percentile: it averages away a slow producer's tail latency and weights all producers
equally, regardless of record count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from loadsweep.frames import derive, skew_join, aggregate_by
from loadsweep.operators.distances import compute_distribution_distances
from loadsweep.operators.facts import SERIES_KEY
from loadsweep.operators.job_results import (
    get_distinct_summary_records,
    filter_by_streams,
    get_producer_streams,
)
from loadsweep.operators.quantiles import compute_weighted_quantiles
from loadsweep.session import materialize

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99, "p999": 0.999}


def materialize_histograms(record_latencies: DataFrame) -> DataFrame:
    """Deduplicate the non-empty histogram bins and materialize them for reuse."""
    return materialize(record_latencies.filter("record_count > 0").distinct())


def sum_reported_percentiles(
    bins: DataFrame, test_jobs: DataFrame, job_attempts: DataFrame, log_lines: DataFrame
) -> DataFrame:
    """Count the `summaries` and sum each reported percentile per stream, for tests that have histograms."""
    streams = materialize(
        get_producer_streams(test_jobs, job_attempts).join(
            bins.select("job_id").distinct(), "job_id"
        )
    )
    summaries = get_distinct_summary_records(
        filter_by_streams(log_lines, streams)
    ).filter("latency_ms_p50 IS NOT NULL")
    sums = {name: f"sum(latency_ms_{name})" for name in QUANTILES}
    return skew_join(
        streams,
        aggregate_by(summaries, ["log_stream"], summaries="count(*)", **sums),
        ["log_stream"],
    )


def _compute_pooled_percentiles(
    bins: DataFrame,
    reported: DataFrame,
    keys: Sequence[str],
    with_keys: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    quantiles = {
        f"latency_ms_{name}": quantile
        for name, quantile in {**QUANTILES, "max": 1}.items()
    }
    exact = compute_weighted_quantiles(
        with_keys(bins), keys, "latency_ms", "record_count", quantiles
    )
    streams = with_keys(bins.select("job_id", "log_stream").distinct())
    producer_counts = aggregate_by(
        streams, keys, producers="count(DISTINCT log_stream)"
    )
    means = {f"reported_{name}": f"sum({name}) / sum(summaries)" for name in QUANTILES}
    joined = skew_join(
        skew_join(exact, producer_counts, keys),
        aggregate_by(with_keys(reported), keys, **means),
        keys,
        "left",
    )
    return joined.selectExpr(
        *keys,
        "producers",
        "try_cast(total_weight AS bigint) AS records",
        *quantiles,
        *means,
    )


def compute_percentiles_per_test(bins: DataFrame, reported: DataFrame) -> DataFrame:
    """Compute exact and reported percentiles per test, plus an overall row with a null `job_id`."""
    return _compute_pooled_percentiles(
        bins,
        reported,
        ["job_id"],
        lambda df: derive(df, job_id="explode(array(job_id, NULL))"),
    )


def compute_percentiles_per_group(
    bins: DataFrame, reported: DataFrame, tests: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute exact and reported percentiles by `keys`, only for jobs in `tests`, which must have `job_id` and `keys`."""
    groups = materialize(tests.select("job_id", *keys))
    return _compute_pooled_percentiles(
        bins, reported, keys, lambda df: df.join(groups, "job_id")
    )


def tail_sources(bins: DataFrame, quantile: float = QUANTILES["p99"]) -> DataFrame:
    """Compute each producer's share of its test's records and of the tail records above the test's exact `quantile`.

    If the cluster is slow, every producer's `tail_share` is close to its `record_share`. A much higher `tail_share`
    indicates that the producer itself was slow. `tail_share` is null if no record exceeds the quantile.
    """
    thresholds = compute_weighted_quantiles(
        bins, ["job_id"], "latency_ms", "record_count", {"tail_above_ms": quantile}
    )
    producers = aggregate_by(
        skew_join(bins, thresholds, ["job_id"]),
        ["job_id", "log_stream", "tail_above_ms"],
        records="try_sum(record_count)",
        tail_records="try_sum(IF(latency_ms > tail_above_ms, record_count, 0))",
    )
    # Each window partition has one row per producer in the test.
    return derive(
        producers,
        record_share="records / sum(double(records)) OVER (PARTITION BY job_id)",
        tail_share="try_divide(tail_records, sum(double(tail_records)) OVER (PARTITION BY job_id))",
    )


def compute_latency_shifts(bins: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the latency distribution distances between `previous_job_id` and `job_id` to each pair.

    `pairs` must have one row per `job_id`. Pairs where either test has no histogram are dropped. See
    `compute_distribution_distances` for the metrics.
    """
    pairs = materialize(pairs.filter("previous_job_id IS NOT NULL"))
    sides = pairs.selectExpr(
        "job_id",
        "stack(2, previous_job_id, false, job_id, true) AS (side_id, is_after)",
    )
    weighted_bins = derive(
        sides.join(bins.withColumnRenamed("job_id", "side_id"), "side_id"),
        before="IF(is_after, 0, record_count)",
        after="IF(is_after, record_count, 0)",
    )
    distances = compute_distribution_distances(
        weighted_bins, ["job_id"], "latency_ms", "before", "after"
    )
    column_renames = {
        name: f"{name}_ms" for name in ("max_gap_at", "mean_move", "mean_shift")
    }
    return pairs.join(distances.withColumnsRenamed(column_renames), "job_id")


def compute_load_step_shifts(bins: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute latency shifts between consecutive finished tests in each throughput series.

    A `max_gap` near 1 means the whole distribution shifted. A small `max_gap` with a large `mean_move_ms` means only
    the tail shifted.
    """
    # A series has one test per throughput option in its spec.
    series_window = f"OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY ordinal)"
    load_steps = facts.selectExpr(
        "job_id",
        f"lag(job_id) {series_window} AS previous_job_id",
        "requested_mb_per_sec",
        f"lag(requested_mb_per_sec) {series_window} AS previous_mb_per_sec",
    )
    return compute_latency_shifts(bins, load_steps)
