"""Report job for sweeps that vary non-standard parameters."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from loadsweep.analysis import Analysis
from loadsweep.frames import skew_join
from loadsweep.operators import charts, parameters
from loadsweep.operators.configurations import (
    CONSUMER_STATISTICS,
    PRODUCER_STATISTICS,
    Condition,
)
from loadsweep.plans.specs import THROUGHPUT_KEY
from loadsweep.sources.output import OutputWriter
from loadsweep.sources.tables import Tables

_CHART_METRICS = {
    "producer": (*charts.LATENCY_METRICS, "sent_mb_sec_min", "duration_ratio_max"),
    "consumer": ("consumed_mb_sec_sum", "records_lag_max_max", "duration_ratio_max"),
}


def report_grid(
    tables: Tables,
    output_dir: str,
    row_parameters: Sequence[str] = ("num_producers", "consumer_groups.num_groups"),
    column_parameters: Sequence[str] = (
        "producer.acks",
        "producer.batch.size",
        "num_partitions",
    ),
    color_parameters: Sequence[str] = ("num_brokers", "broker_type"),
    ignored_parameters: Sequence[str] = parameters.DEFAULT_IGNORED,
    before: Condition = "true",
    after: Condition = "true",
    as_of: datetime | None = None,
) -> None:
    """Group, filter and chart producers and consumers by any spec option, client setting or cluster property.

    Workers are grouped by all parameters except the ignored ones. `before` filters the workers and `after` the
    aggregated configurations; both can reference any parameter, as in `texts['producer.acks'] = 'all'` or
    `numbers['consumer_groups.size'] > 2`. For each role, the job writes the configurations with all their
    parameters, and the chart points with their row, column and color.
    """
    axes = (row_parameters, column_parameters, color_parameters)
    chart_parameters = [name for names in axes for name in names]
    if conflicts := sorted(
        {*chart_parameters, THROUGHPUT_KEY} & set(ignored_parameters)
    ):
        raise ValueError(
            f"the charts need parameters that are ignored: {', '.join(conflicts)}"
        )
    layout = charts.ChartLayout(
        *([parameters.column_name(name) for name in names] for names in axes)
    )
    analysis = Analysis(tables, as_of)
    writer = OutputWriter(output_dir)
    analysis.keep("streams")
    roles = {
        "producer": (analysis.producers, PRODUCER_STATISTICS),
        "consumer": (analysis.consumers, CONSUMER_STATISTICS),
    }
    for role, (workers_df, measures) in roles.items():
        enriched_df = parameters.with_parameters(workers_df, analysis.specs)
        configs_df = parameters.aggregate_by_configuration(
            enriched_df, measures, ignored_parameters, before, after
        )
        configs_df = parameters.with_parameter_columns(
            writer.table(f"{role}_configurations", configs_df), chart_parameters
        )
        points_df = charts.build_series(configs_df, layout, _CHART_METRICS[role])
        writer.table(
            f"{role}_chart_points",
            skew_join(
                points_df,
                charts.assign_grid_positions(configs_df, layout),
                layout.series_keys,
            ),
        )
