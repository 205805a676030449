"""Compare cluster sizes (flavors) within an archived campaign or a suite of local runs.

After aggregation to one row per flavor, a comparison has at most four rows, which bounds the window
partitions and collected lists in this module.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from loadsweep.frames import derive, aggregate_by
from loadsweep.functions.numbers import format_fixed
from loadsweep.operators.result_files import ARCHIVE_KEY, summary


class Flavor(NamedTuple):
    """Nominal configuration of a cluster size."""

    size_factor: int
    producers: int
    num_partitions: int
    replication: int


FLAVORS = {
    "small": Flavor(1, 3, 12, 1),
    "medium": Flavor(2, 6, 24, 2),
    "large": Flavor(4, 12, 48, 3),
    "xlarge": Flavor(8, 18, 72, 3),
}

# Expected throughput of the smallest flavor, used as the baseline for scaling efficiency.
BASELINE_MB = 50.0

_IS_KNOWN_FLAVOR = "flavor IN (" + ", ".join(f"'{name}'" for name in FLAVORS) + ")"
_SUMMARY_COLUMNS = (
    "total_tests",
    "max_throughput",
    "avg_throughput",
    "min_p50_latency",
    "max_p50_latency",
    "avg_p50_latency",
)
_RECOMMENDATION_AGGREGATES = {
    "flavors": "count(*)",
    "best_flavor": "max_by(flavor, struct(max_throughput, -size_factor))",
    "max_throughput_achieved": "max(max_throughput)",
    "p50_low": "min(min_p50_latency)",
    "p50_high": "max(max_p50_latency)",
    "typical_p99_reported": "avg(avg_p50_latency)",
    "typical_p99": "avg(avg_p99_latency)",
}


def _compare_flavors(
    summaries: DataFrame, keys: list[str], baseline_mb: float
) -> DataFrame:
    def build_config_expr(field: str) -> str:
        cases = " ".join(
            f"WHEN '{name}' THEN {getattr(flavor, field)}"
            for name, flavor in FLAVORS.items()
        )
        return f"CASE flavor {cases} END"

    return derive(
        summaries, **{field: build_config_expr(field) for field in Flavor._fields}
    ).selectExpr(
        *keys,
        *Flavor._fields,
        *_SUMMARY_COLUMNS,
        "avg_p99_latency",
        f"avg_throughput / (size_factor * {baseline_mb}D) * 100 AS scaling_efficiency_pct",
        "max_throughput > 0 AS charted",
    )


def compare_campaigns(
    archived_results: DataFrame, baseline_mb: float = BASELINE_MB
) -> DataFrame:
    """Return configuration, throughput, latency and scaling efficiency per campaign and known flavor."""
    return _compare_flavors(
        summary(archived_results.filter(_IS_KNOWN_FLAVOR)),
        list(ARCHIVE_KEY),
        baseline_mb,
    )


def get_latest_runs(local_runs: DataFrame) -> DataFrame:
    """Return the `run_id` of the latest run for each suite and known flavor."""
    return aggregate_by(
        local_runs.filter(_IS_KNOWN_FLAVOR),
        ["suite_id", "flavor"],
        run_id="max(struct(started_at, run_id)).run_id",
    )


def compare_suites(
    runs: DataFrame, results: DataFrame, baseline_mb: float = BASELINE_MB
) -> DataFrame:
    """Compare flavors within each suite, using the runs from `get_latest_runs` that have results."""
    summaries = runs.join(summary(results, ["run_id"]), "run_id")
    return _compare_flavors(summaries, ["suite_id", "flavor", "run_id"], baseline_mb)


def _with_smaller_flavor(comparison: DataFrame, key: str) -> DataFrame:
    size_window = f"OVER (PARTITION BY {key} ORDER BY size_factor)"
    return derive(
        comparison,
        smaller_flavor=f"lag(flavor) {size_window}",
        smaller_max=f"lag(max_throughput) {size_window}",
    )


def build_suite_report(comparison: DataFrame) -> DataFrame:
    """Report each flavor's gain over the next smaller one and flag the best, given `compare_suites` output."""
    # Round so that floating-point error from summation order cannot break a tie.
    throughput_window = (
        "PARTITION BY suite_id ORDER BY round(max_throughput, 6) DESC, size_factor"
    )
    return _with_smaller_flavor(comparison, "suite_id").selectExpr(
        "suite_id",
        "flavor",
        "run_id",
        *_SUMMARY_COLUMNS,
        "scaling_efficiency_pct",
        "try_divide(max_throughput, smaller_max) AS scaling_factor",
        f"row_number() OVER ({throughput_window}) = 1 AS is_best",
    )


def _with_scaling_factor(comparison: DataFrame, key: str) -> DataFrame:
    """Add `scaling_factor` and `description` relative to the next smaller flavor; null if it had no throughput."""
    factors = derive(
        _with_smaller_flavor(comparison, key),
        scaling_factor="IF(smaller_max > 0, max_throughput / smaller_max, NULL)",
    )
    return derive(
        factors,
        description=f"concat(flavor, ' is ', {format_fixed('scaling_factor', 2)}, 'x faster than ', smaller_flavor)",
    )


def scaling_insights(comparison: DataFrame, key: str = "campaign_id") -> DataFrame:
    """Return each flavor's speedup over the next smaller tested flavor."""
    pairs = _with_scaling_factor(comparison, key).filter("smaller_max > 0")
    return pairs.selectExpr(
        key,
        "smaller_flavor AS from_flavor",
        "flavor AS to_flavor",
        "scaling_factor",
        "description",
    )


def build_recommendations(comparison: DataFrame, key: str = "campaign_id") -> DataFrame:
    """Return the highest-throughput flavor (the smaller on a tie) and latency statistics across all flavors.

    Legacy summaries mislabeled the mean p50 as p99. `typical_p99_reported` preserves that
    value for comparison; `typical_p99` is the actual mean p99.
    """
    return aggregate_by(comparison, [key], **_RECOMMENDATION_AGGREGATES)


def build_summary_documents(
    comparison: DataFrame, key: str = "campaign_id"
) -> DataFrame:
    """Build one nested row per campaign or suite with `flavor_analysis`, `scaling_insights` and `recommendations`."""
    build_map_expr = "map_from_entries(sort_array(collect_list(struct({}, struct({}))) FILTER (WHERE {})))".format
    config_expr = (
        "struct(producers, num_partitions AS partitions, replication) AS config"
    )
    documents = aggregate_by(
        _with_scaling_factor(comparison, key),
        [key],
        flavor_analysis=build_map_expr(
            "flavor", ", ".join([*_SUMMARY_COLUMNS, config_expr]), "true"
        ),
        scaling_insights=build_map_expr(
            "concat(smaller_flavor, '_to_', flavor)",
            "scaling_factor, description",
            "smaller_max > 0",
        ),
        **_RECOMMENDATION_AGGREGATES,
    )
    return documents.selectExpr(
        key,
        "flavor_analysis",
        "scaling_insights",
        f"""struct(
            best_flavor AS best_performance,
            max_throughput_achieved,
            struct(concat({format_fixed("p50_low", 1)}, ' - ', {format_fixed("p50_high", 1)}, ' ms') AS p50_range,
                   concat({format_fixed("typical_p99", 1)}, ' ms') AS typical_p99,
                   concat({format_fixed("typical_p99_reported", 1)}, ' ms') AS typical_p99_reported
            ) AS latency_characteristics) AS recommendations""",
    )


def format_report_lines(comparison: DataFrame, key: str = "campaign_id") -> DataFrame:
    """Format one report line per flavor."""
    return comparison.selectExpr(
        key,
        "flavor",
        f"""concat(upper(flavor), ' cluster: max ', {format_fixed("max_throughput", 1)}, ' MB/s, avg ',
                   {format_fixed("avg_throughput", 1)}, ' MB/s, P50 latency ', {format_fixed("avg_p50_latency", 1)},
                   ' ms, tests completed: ', total_tests) AS report_line""",
    )
