"""Chart-ready tables for a sweep: a facet grid of line charts with requested throughput on the x-axis."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadsweep.frames import derive, skew_join, aggregate_by
from loadsweep.functions import client_props
from loadsweep.operators.ordering import with_nested_ranks, number_rows
from loadsweep.session import materialize

LATENCY_METRICS = ("latency_ms_p50_mean", "latency_ms_p99_mean")
REPORT_METRICS = (
    *LATENCY_METRICS,
    "latency_ms_p50_stdev",
    "latency_ms_p99_stdev",
    "sent_div_requested_mb_per_sec",
    "duration_ratio_max",
    "num_tests",
)


@dataclass(frozen=True)
class ChartLayout:
    """The configuration columns that assign each point to a chart and series."""

    row_keys: Sequence[str] = ("num_producers", "num_groups")
    column_keys: Sequence[str] = ("acks", "batch_size", "num_partitions")
    color_keys: Sequence[str] = ("brokers_type_numeric", "brokers")
    title_keys: Sequence[str] = (
        "broker_version",
        "broker_storage",
        "provisioned_throughput",
        "in_cluster_encryption",
        "security_protocol",
    )
    palette_size: int = 10

    def __post_init__(self) -> None:
        if not (self.row_keys and self.column_keys and self.color_keys):
            raise ValueError("rows, columns and colours each need at least one key")
        if len(set(self.series_keys)) < len(self.series_keys):
            raise ValueError("a key can choose only one of row, column and colour")

    def check(self, configuration_keys: Sequence[str]) -> None:
        """Raise ValueError if configurations grouped by `configuration_keys` lack a key this layout requires."""
        settings = (
            client_props.PRODUCER_SETTINGS
            if "producer_props" in configuration_keys
            else ()
        )
        available = {*configuration_keys, *settings, "brokers", "brokers_type_numeric"}
        missing = [
            key
            for key in (*self.series_keys, "requested_mb_per_sec")
            if key not in available
        ]
        if missing:
            raise ValueError(
                f"the charts need keys that are unknown or ignored: {', '.join(missing)}"
            )

    @property
    def cell_keys(self) -> list[str]:
        """The columns that identify one chart in the grid."""
        return [*self.row_keys, *self.column_keys]

    @property
    def series_keys(self) -> list[str]:
        """The columns that identify a series: the lines that share a color in one chart."""
        return [*self.cell_keys, *self.color_keys]


DEFAULT_LAYOUT = ChartLayout()


def _with_producer_settings(configs: DataFrame) -> DataFrame:
    """Extract common producer settings into columns for use as layout keys, if `producer_props` is present."""
    if "producer_props" not in configs.columns:
        return configs
    return derive(configs, **client_props.producer_settings("producer_props"))


def _format_caption(values: Mapping[str, str]) -> str:
    """Build a SQL expression that lists non-null values as `name=value`, or yields null if there are none."""
    parts = ", ".join(f"concat('{name}=', {value})" for name, value in values.items())
    return f"nullif(concat_ws(', ', {parts or 'NULL'}), '')"


def _caption_values(df: DataFrame, keys: Sequence[str]) -> dict[str, str]:
    """Map each key to its caption expression, using the `text` field for structs that hold a number and text."""
    return {
        key: f"{key}.text" if isinstance(df.schema[key].dataType, StructType) else key
        for key in keys
    }


def build_points(
    configs: DataFrame, keys: Sequence[str], metrics: Sequence[str] = REPORT_METRICS
) -> DataFrame:
    """Unpivot to one row per configuration and metric, with `keys` as id columns. Null values are kept."""
    return _with_producer_settings(configs).unpivot(
        list(keys), list(metrics), "metric", "metric_value"
    )


def assign_grid_positions(
    configs: DataFrame, layout: ChartLayout, per: Sequence[str] = ()
) -> DataFrame:
    """Assign each series a grid row, a column in that row and a color in that chart, with one grid per `per` group."""
    return _compute_grid_positions(
        configs.select(*per, *layout.series_keys).distinct(), layout, per
    )


def _compute_grid_positions(
    all_series: DataFrame, layout: ChartLayout, per: Sequence[str] = ()
) -> DataFrame:
    levels = {
        "row_no": layout.row_keys,
        "column_no": layout.column_keys,
        "color_no": layout.color_keys,
    }
    return with_nested_ranks(all_series, per, levels).selectExpr(
        *per,
        *layout.series_keys,
        "int(row_no - 1) AS row_index",
        "int(column_no - 1) AS column_index",
        f"int((color_no - 1) % {layout.palette_size}) AS color_index",
    )


def build_facets(configs: DataFrame, layout: ChartLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Return each series' grid position (see `assign_grid_positions`) and the grid dimensions."""
    all_series = materialize(
        _with_producer_settings(configs).select(*layout.series_keys).distinct()
    )
    dimensions = {"num_rows": layout.row_keys, "num_columns": layout.column_keys}
    return _compute_grid_positions(all_series, layout).withColumns(
        {
            name: all_series.select(*keys).distinct().selectExpr("count(*)").scalar()
            for name, keys in dimensions.items()
        }
    )


def exclude_configurations(
    configs: DataFrame, parameter_sets: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Drop the configurations that match all values of any parameter set; None matches null."""
    for parameters in parameter_sets:
        conditions = [
            F.col(name).eqNullSafe(F.lit(value)) for name, value in parameters.items()
        ]
        configs = configs.filter(~reduce(and_, conditions))
    return configs


def build_series(
    configs: DataFrame,
    layout: ChartLayout = DEFAULT_LAYOUT,
    metrics: Sequence[str] = LATENCY_METRICS,
    excluded: Sequence[Mapping[str, object]] = (),
) -> DataFrame:
    """Build each chart's labeled lines, one per series and metric, with points numbered in plotting order."""
    line_keys = [*layout.series_keys, "metric"]
    filtered_configs = exclude_configurations(
        _with_producer_settings(configs), excluded
    )
    points = build_points(
        filtered_configs, [*layout.series_keys, "requested_mb_per_sec"], metrics
    )
    numbered_points = number_rows(
        points, line_keys, ["requested_mb_per_sec", "metric_value"], "point_no"
    )
    endpoints = aggregate_by(
        numbered_points, line_keys, max_requested_mb="max(requested_mb_per_sec)"
    )
    # Omit the broker size rank: it only orders the colors, and the brokers label already names the size.
    label_values = _caption_values(
        filtered_configs,
        [key for key in layout.color_keys if key != "brokers_type_numeric"],
    )
    label = f"concat_ws(' ', {_format_caption(label_values)}, replace(metric, '_mean'))"
    return skew_join(numbered_points, endpoints, line_keys).selectExpr(
        *line_keys,
        "int(point_no) AS point_no",
        "requested_mb_per_sec",
        "metric_value",
        "max_requested_mb",
        f"{label} AS label",
    )


def build_titles(configs: DataFrame, layout: ChartLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Build each chart's title. Keys that vary within a chart are shown as `mixed`; ignored keys are omitted."""
    enriched_configs = _with_producer_settings(configs)
    title_keys = [key for key in layout.title_keys if key in enriched_configs.columns]
    title_aggregates = {
        f"title_{key}": f"IF(min({key}) <=> max({key}) AND count({key}) IN (0, count(*)), string(min({key})), 'mixed')"
        for key in title_keys
    }
    cells = aggregate_by(
        enriched_configs,
        layout.cell_keys,
        configurations="count(*)",
        **title_aggregates,
    )
    title_lines = [
        _format_caption({key: f"title_{key}" for key in title_keys}),
        _format_caption(_caption_values(cells, layout.row_keys)),
        _format_caption(_caption_values(cells, layout.column_keys)),
    ]
    title = f"concat_ws(char(10), {', '.join(title_lines)})"
    return cells.selectExpr(*layout.cell_keys, "configurations", f"{title} AS title")


def find_duplicate_points(
    configs: DataFrame, layout: ChartLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Find throughputs at which a line has multiple points because the layout omits a distinguishing key."""
    return aggregate_by(
        _with_producer_settings(configs),
        [*layout.series_keys, "requested_mb_per_sec"],
        configurations="count(*)",
        p99_low="min(latency_ms_p99_mean)",
        p99_high="max(latency_ms_p99_mean)",
    ).filter("configurations > 1")


def compute_axis_ticks(
    configs: DataFrame, layout: ChartLayout = DEFAULT_LAYOUT, max_intervals: int = 8
) -> DataFrame:
    """Compute each chart's throughput axis ticks, including one at every series' maximum tested throughput.

    Regular ticks cover 0 through the chart's maximum throughput, in at most `max_intervals` steps
    of 1, 2, 2.5 or 5 times a power of ten. The tick nearest to a series' endpoint is snapped to it:
    `regular_mb` is the original position, `tick_mb` the final position, and `series_ending` the number
    of series that end there. Unthrottled loads are excluded.
    """
    cell_keys = layout.cell_keys
    throttled = _with_producer_settings(configs).filter("requested_mb_per_sec > 0")
    series_max = aggregate_by(
        throttled, layout.series_keys, tick_mb="max(requested_mb_per_sec)"
    )
    endpoints = materialize(
        aggregate_by(series_max, [*cell_keys, "tick_mb"], series_ending="count(*)")
    )

    min_step = f"axis_mb / {max_intervals}"
    candidate_steps = f"transform(array(1D, 2D, 2.5D, 5D, 10D), factor -> factor * pow(10, floor(log10({min_step}))))"
    axes = derive(
        aggregate_by(endpoints, cell_keys, axis_mb="max(tick_mb)"),
        step_mb=f"array_min(filter({candidate_steps}, step -> step >= {min_step}))",
    )
    regular_ticks = axes.selectExpr(
        *cell_keys,
        "step_mb",
        "explode(sequence(0, ceil(axis_mb / step_mb))) AS step_no",
    )
    # If two ticks are equally close to an endpoint, snap the lower one.
    snapped_ticks = skew_join(endpoints, axes, cell_keys).selectExpr(
        *cell_keys,
        "ceil(tick_mb / step_mb - 0.5) AS step_no",
        "tick_mb",
        "series_ending",
    )
    ticks = derive(
        skew_join(regular_ticks, snapped_ticks, [*cell_keys, "step_no"], "left"),
        regular_mb="round(step_no * step_mb, 9)",
    )
    return ticks.selectExpr(
        *cell_keys,
        "coalesce(tick_mb, regular_mb) AS tick_mb",
        "regular_mb",
        "coalesce(series_ending, 0) AS series_ending",
    )
