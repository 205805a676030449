"""Statistics per tested configuration: workers with the same parameters, across all executions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from loadsweep.frames import derive, skew_join, aggregate_by
from loadsweep.functions import client_props, stacks
from loadsweep.operators.job_results import SATURATION_RATIO
from loadsweep.operators.ordering import number_rows
from loadsweep.plans.specs import OPTION_COLUMNS
from loadsweep.session import materialize

Measure = tuple[str, str]
Condition = Column | str

# All test parameters, and those excluded from the configuration key by default.
# Individual producer settings are only needed as keys when the full `producer_props` string is ignored.
_ID_COLUMNS = ("stack_name", "execution_id", "test_id", "series_id")
PARAMETERS = (
    *OPTION_COLUMNS,
    *stacks.CLUSTER_PROPERTIES,
    *client_props.PRODUCER_SETTINGS,
    *_ID_COLUMNS,
)
DEFAULT_IGNORED = (
    "duration_sec",
    "cluster_id",
    *client_props.PRODUCER_SETTINGS,
    *_ID_COLUMNS,
)

STATISTICS = {
    "sum": "sum",
    "min": "min",
    "max": "max",
    "mean": "avg",
    "stdev": "stddev_samp",
    "variance": "var_samp",
}

_TIMING_STATISTICS = (("duration_ratio", "max"), ("start_ts", "min"), ("end_ts", "max"))
PRODUCER_STATISTICS = (
    ("sent_mb_sec", "min"),
    *(
        (f"latency_ms_{metric}", stat)
        for metric in ("avg", "p50", "p95", "p99", "p999")
        for stat in ("mean", "stdev")
    ),
    ("latency_ms_max", "max"),
    ("latency_ms_max", "stdev"),
    *_TIMING_STATISTICS,
)
CONSUMER_STATISTICS = (
    ("consumed_mb", "sum"),
    ("consumed_mb_sec", "sum"),
    ("consumed_records", "sum"),
    ("records_lag_max", "max"),
    *_TIMING_STATISTICS,
)

_BROKERS_LABEL = "concat(num_brokers, ' ', broker_type)"


def get_configuration_keys(ignored: Sequence[str] = DEFAULT_IGNORED) -> list[str]:
    """Return the parameters that identify a configuration."""
    unknown = sorted(set(ignored) - set(PARAMETERS))
    if unknown:
        raise ValueError(f"not test parameters: {', '.join(unknown)}")
    return [name for name in PARAMETERS if name not in ignored]


def aggregate_workers(
    stats: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure],
    shown: Sequence[str] = (),
    before: Condition | None = None,
    after: Condition | None = None,
) -> DataFrame:
    """Group producer or consumer rows by `keys`, with the row count in `workers`.

    Each measure pairs a column with one of `STATISTICS` and produces `COLUMN_STATISTIC`. The
    `shown` columns come from a representative row, the one with the smallest stream name.
    `before` filters the workers before aggregation, and `after` filters the resulting groups.
    """
    unknown = sorted({stat for _, stat in measures} - STATISTICS.keys())
    if unknown:
        raise ValueError(
            f"unknown statistics: {', '.join(unknown)}; choose from {', '.join(STATISTICS)}"
        )
    groups = aggregate_by(
        stats if before is None else stats.filter(before),
        keys,
        workers="count(*)",
        **{
            column: f"min_by({column}, struct(log_stream, execution_id))"
            for column in shown
        },
        **{
            f"{column}_{stat}": f"{STATISTICS[stat]}({column})"
            for column, stat in measures
        },
    )
    return groups if after is None else groups.filter(after)


def _aggregate_by_configuration(
    stats: DataFrame,
    ignored: Sequence[str],
    extra_keys: Sequence[str],
    measures: Sequence[Measure],
    labels: Sequence[str],
    ratios: Sequence[str],
) -> DataFrame:
    """Aggregate by configuration. Labels and ratios read ignored parameters from each group's representative row."""
    keys = [*get_configuration_keys(ignored), *extra_keys]
    with_settings = derive(stats, **client_props.producer_settings("producer_props"))
    groups = aggregate_workers(with_settings, keys, measures, shown=ignored)
    return groups.selectExpr(
        *keys, *labels, *(f"{column}_{stat}" for column, stat in measures), *ratios
    )


def producer_config_stats(
    producers: DataFrame,
    ignored: Sequence[str] = DEFAULT_IGNORED,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate latency and throughput by configuration and `extra_keys`. The sent ratio uses the slowest producer."""
    min_sent_ratio = "sent_mb_sec_min / (requested_mb_per_sec / num_producers)"
    return _aggregate_by_configuration(
        producers,
        ignored,
        extra_keys,
        PRODUCER_STATISTICS,
        labels=[
            f"{_BROKERS_LABEL} AS brokers",
            f"{stacks.size_rank('broker_type')} AS brokers_type_numeric",
        ],
        ratios=[
            "workers / num_producers AS num_tests",
            f"IF(requested_mb_per_sec > 0, {min_sent_ratio}, NULL) AS sent_div_requested_mb_per_sec",
        ],
    )


def consumer_config_stats(
    consumers: DataFrame,
    ignored: Sequence[str] = DEFAULT_IGNORED,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate volume, rate and lag by configuration and `extra_keys`. Sums cover all tests in a group."""
    return _aggregate_by_configuration(
        consumers,
        ignored,
        extra_keys,
        CONSUMER_STATISTICS,
        labels=[f"{_BROKERS_LABEL} AS brokers"],
        ratios=["try_divide(workers, bigint(num_groups) * group_size) AS num_tests"],
    )


def top_configurations(
    configs: DataFrame, top_n: int = 10, ignored: Sequence[str] = DEFAULT_IGNORED
) -> DataFrame:
    """Return the top configurations per cluster size, ranked by slowest producer throughput times producer count.

    Ties share a rank. Spark applies the limit within each partition before shuffling for the window.
    """
    with_throughput = derive(
        configs, assured_mb="round(sent_mb_sec_min * num_producers, 6)"
    )
    ranked = derive(
        with_throughput,
        place="rank() OVER (PARTITION BY brokers ORDER BY assured_mb DESC)",
    )
    return ranked.filter(f"place <= {top_n}").select(
        *get_configuration_keys(ignored),
        "brokers",
        "place",
        "assured_mb",
        "latency_ms_p99_mean",
    )


def find_pareto_frontier(
    configs: DataFrame, threshold: float = SATURATION_RATIO
) -> DataFrame:
    """Return the sustained configurations that are Pareto-optimal on load and p99 latency.

    Configurations are compared within groups that share brokers, replication factor and consumer group count.
    `rivals_beaten` counts the configurations that each one dominates, without pairwise comparison. When sorted by
    ascending latency and then descending load, every row before a non-dominated configuration either ties with it or
    has a lower load. The count is therefore the number of rows at or below its load, minus its position in that order.
    """
    group_keys = ["brokers", "replication_factor", "num_groups"]
    sustained = configs.filter(
        f"brokers IS NOT NULL AND round(sent_div_requested_mb_per_sec, 9) >= {threshold}"
    )
    points = materialize(
        derive(
            sustained,
            latency="round(latency_ms_p99_mean, 6)",
            ease="-requested_mb_per_sec",
        )
    )
    ranked = number_rows(
        points.select(*group_keys, "latency", "ease"),
        group_keys,
        ["latency", "ease"],
        "place",
    )
    load_stats = aggregate_by(
        ranked,
        [*group_keys, "ease"],
        tried="count(*)",
        best="min(struct(latency, -place AS lead))",
    )
    # Each window partition has one row per distinct load.
    load_window = f"PARTITION BY {', '.join(group_keys)} ORDER BY ease"
    frontier = load_stats.selectExpr(
        *group_keys,
        "ease",
        "best.latency",
        f"min(best.latency) OVER ({load_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_above",
        f"sum(tried) OVER ({load_window} DESC) + best.lead AS rivals_beaten",
    ).filter("best_above IS NULL OR latency < best_above")
    return skew_join(points, frontier, [*group_keys, "ease", "latency"]).select(
        *configs.columns, "rivals_beaten"
    )
