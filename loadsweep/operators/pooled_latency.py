"""Estimate latency percentiles over all records of a configuration from per-producer summaries.

Averaging per-producer percentiles does not give a valid percentile: with one slow producer among ten,
the true p99 is that producer's p90. Instead, each summary is modeled as a distribution that matches
its reported percentiles and is log-normal between them, using a piecewise linear approximation. These
form a mixture weighted by record count, whose percentiles are computed in a single pass over the
latencies at which its density changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise, starmap
from statistics import NormalDist

from pyspark.sql import DataFrame

from loadsweep.frames import derive, skew_join, aggregate_by
from loadsweep.functions.numbers import is_finite
from loadsweep.session import materialize

# Fraction of a producer's records at or below each reported latency.
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99, "p999": 0.999}
_REPORTED_LATENCY_COLUMNS = [f"latency_ms_{name}" for name in (*QUANTILES, "max")]

# Latencies are bucketed on a log scale in steps of 0.1%. Only the distinct steps are sorted per
# configuration, and 15,000 steps cover latencies of up to an hour.
_STEPS_PER_LOG_UNIT = 1000
_ROUNDING_TOLERANCE = 1e-9
_SEGMENTS_PER_INTERVAL = 8
# Assumed z-scores of the minimum and maximum latency.
_LOWEST_SCORE, _HIGHEST_SCORE = -1.645, 4.5


def _pieces() -> list[tuple[int, float, float, float]]:
    """Return each segment's latency interval index, relative start and end in that interval, and probability mass."""
    normal = NormalDist()
    z_scores = [_LOWEST_SCORE, *map(normal.inv_cdf, QUANTILES.values()), _HIGHEST_SCORE]
    starts = [
        (interval, n / _SEGMENTS_PER_INTERVAL)
        for interval in range(len(z_scores) - 1)
        for n in range(_SEGMENTS_PER_INTERVAL)
    ]
    cdf_values = [
        normal.cdf(
            z_scores[interval] + start * (z_scores[interval + 1] - z_scores[interval])
        )
        for interval, start in starts
    ]
    masses = [upper - lower for lower, upper in pairwise([0, *cdf_values[1:], 1])]
    return [
        (interval, start, start + 1 / _SEGMENTS_PER_INTERVAL, mass)
        for (interval, start), mass in zip(starts, masses)
    ]


def _compute_density_changes(producers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the point mass (records exactly at the step) and the change in density for each group and step."""
    # Summaries report no minimum, so estimate it by reflecting p95 around the median on the log scale.
    log_latencies = [
        f"log1p(greatest(0, {', '.join(_REPORTED_LATENCY_COLUMNS[: n + 1])}))"
        for n in range(len(_REPORTED_LATENCY_COLUMNS))
    ]
    knots = ", ".join(
        [f"greatest(0, 2 * {log_latencies[0]} - {log_latencies[1]})", *log_latencies]
    )
    segment_structs = ", ".join(
        starmap(
            "struct({} AS gap, {}D AS start, {}D AS stop, {}D AS share)".format,
            _pieces(),
        )
    )
    interpolate_step = f"rint((knots[gap] * (1 - {{0}}) + knots[gap + 1] * {{0}}) * {_STEPS_PER_LOG_UNIT})".format
    segments = derive(
        derive(producers, knots=f"array({knots})").selectExpr(
            "*", f"inline(array({segment_structs}))"
        ),
        low=interpolate_step("start"),
        high=interpolate_step("stop"),
        records="sent_records * share",
    )
    endpoints = segments.selectExpr(
        "*", "stack(2, low, 1, high, -1) AS (step, direction)"
    )
    return aggregate_by(
        endpoints,
        [*keys, "step"],
        records_here="sum(IF(high = low AND direction = 1, records, 0))",
        density_change="sum(IF(high = low, 0, direction * records / (high - low)))",
    )


def _compute_mixture_percentiles(
    density_changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute cumulative record counts by step and interpolate the latency at each quantile."""
    group_window = f"PARTITION BY {', '.join(keys)}"
    ordered_window = f"{group_window} ORDER BY step"
    intervals = derive(
        density_changes,
        density=f"greatest(0, sum(density_change) OVER ({ordered_window}))",
        width=f"coalesce(lead(step) OVER ({ordered_window}) - step, 0)",
    )
    record_count = "sum(records_here + density * width)"
    cumulative = derive(
        intervals,
        reached=f"{record_count} OVER ({ordered_window})",
        total=f"{record_count} OVER ({group_window})",
    )

    def interpolate_latency(quantile: float) -> str:
        overshoot_steps = (
            f"coalesce(try_divide(reached - {quantile} * total, density), width)"
        )
        crossing = f"step + width - greatest(0, least(width, {overshoot_steps}))"
        first_crossing = f"min({crossing}) FILTER (WHERE reached >= {quantile - _ROUNDING_TOLERANCE}D * total)"
        return f"round(expm1({first_crossing} / {_STEPS_PER_LOG_UNIT}), 3)"

    return aggregate_by(
        cumulative,
        keys,
        **{
            f"pooled_{name}": interpolate_latency(quantile)
            for name, quantile in QUANTILES.items()
        },
    )


def estimate_pooled_percentiles(producers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate `pooled_p50` to `pooled_p999` by `keys`, alongside the unweighted means `mean_p50` to `mean_p999`.

    Each pooled percentile is clamped to the range the producers reported for it, so a single
    producer's percentiles are returned unchanged. Producers that sent no records are excluded.
    """
    metric_cols = ["sent_records", *_REPORTED_LATENCY_COLUMNS]
    is_valid = "sent_records > 0 AND " + is_finite(
        f"greatest({', '.join(metric_cols)})"
    )
    summaries = materialize(producers.select(*keys, *metric_cols)).filter(is_valid)
    reported_stats = aggregate_by(
        summaries,
        keys,
        producers="count(*)",
        sent_records="sum(sent_records)",
        latency_ms_max="max(latency_ms_max)",
        **{
            f"{agg}_{name}": f"{agg}(latency_ms_{name})"
            for name in QUANTILES
            for agg in ("min", "max", "mean")
        },
    )
    return skew_join(
        reported_stats,
        _compute_mixture_percentiles(_compute_density_changes(summaries, keys), keys),
        keys,
    ).selectExpr(
        *keys,
        "producers",
        "sent_records",
        *(
            f"greatest(min_{name}, least(max_{name}, pooled_{name})) AS pooled_{name}"
            for name in QUANTILES
        ),
        "latency_ms_max",
        *(f"mean_{name}" for name in QUANTILES),
    )
