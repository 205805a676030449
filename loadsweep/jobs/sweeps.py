"""Jobs for planning, tracking and reporting on cloud sweeps."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from loadsweep.analysis import Analysis
from loadsweep.operators import (
    bottlenecks,
    broker_state,
    charts,
    completion,
    configurations,
    control_loop,
    depletion,
    exact_latency,
    executions,
    facts,
    failures,
    job_results,
    models,
    parameters,
    resource_usage,
    subtotals,
    workers,
)
from loadsweep.operators.configurations import Condition
from loadsweep.plans import follow_ups, specs, sweep
from loadsweep.session import materialize
from loadsweep.sources.output import OutputWriter
from loadsweep.sources.stored import KeyedTable
from loadsweep.sources.tables import Tables
from loadsweep.streaming.workers import ProducerStats


def _check_specs(analysis: Analysis, writer: OutputWriter) -> None:
    writer.set_aside(
        "rejected_specs", specs.rejected_specs(analysis.specs, "execution_id")
    )


def plan_sweeps(tables: Tables, output_dir: str) -> None:
    """Validate each sweep's spec, and write the test plan and submission inputs for the valid ones."""
    analysis = Analysis(tables)
    writer = OutputWriter(output_dir)
    _check_specs(analysis, writer)
    plan_df = writer.table("plan", analysis.plan)
    writer.table("load_params", sweep.load_params(plan_df))
    writer.table("topic_names", sweep.topic_names(plan_df))
    writer.table("workers", sweep.workers(plan_df))
    writer.table(
        "depletion_plan",
        sweep.depletion_plan(analysis.specs, analysis.depletion_settings),
    )


def save_details(
    tables: Tables, output_dir: str, as_of: datetime | None = None
) -> None:
    """Save execution details for reuse after their stacks are deleted; running executions keep their ARN."""
    details_df = Analysis(tables, as_of).details
    OutputWriter(output_dir).table(
        "execution_details",
        executions.build_reusable_details(details_df, tables["executions"]),
    )


def report_sweeps(
    tables: Tables,
    output_dir: str,
    as_of: datetime | None = None,
    ignored: Sequence[str] = configurations.DEFAULT_IGNORED,
    layout: charts.ChartLayout = charts.DEFAULT_LAYOUT,
    before: Condition = "true",
    after: Condition = "true",
    excluded: Sequence[Mapping[str, object]] = (),
    also_by: Sequence[str] = (),
) -> None:
    """Aggregate raw execution logs into worker, configuration and chart tables.

    Workers are grouped by the standard test parameters except the `ignored` ones, and by any extra spec
    keys or client settings in `also_by`; a layout references an extra key such as `consumer.fetch.min.bytes`
    as `by_consumer_fetch_min_bytes`. `before` filters workers before aggregation, by their columns or by any
    parameter in `numbers[NAME]` and `texts[NAME]`, and `after` filters the aggregated producer configurations.
    Parameter sets in `excluded` are omitted from the chart series only. The log store is read once.
    """
    extra_keys = [parameters.column_name(name) for name in also_by]
    group_keys = [*configurations.get_configuration_keys(ignored), *extra_keys]
    layout.check(group_keys)
    analysis = Analysis(tables, as_of)
    writer = OutputWriter(output_dir)
    _check_specs(analysis, writer)
    save_details(tables, output_dir, as_of)

    analysis.streams = materialize(
        workers.summarize_streams(analysis.worker_lines, with_line_count=True)
    )

    def enrich_with_parameters(stats_df: DataFrame) -> DataFrame:
        enriched_df = parameters.with_parameters(
            workers.with_client_settings(stats_df), analysis.specs
        )
        return parameters.with_parameter_columns(
            enriched_df.drop("parameters"), also_by
        )

    producers_df = writer.table(
        "producer_stats", enrich_with_parameters(analysis.producers)
    ).filter(before)
    consumers_df = writer.table(
        "consumer_stats", enrich_with_parameters(analysis.consumers)
    ).filter(before)
    writer.set_aside(
        "skipped_streams",
        workers.skipped_streams(analysis.streams, analysis.specs),
        by="reason",
    )

    writer.table(
        "consumer_config_stats",
        configurations.consumer_config_stats(consumers_df, ignored, extra_keys),
    )
    configs_df = configurations.producer_config_stats(
        producers_df, ignored, extra_keys
    ).filter(after)
    configs_df = writer.table("producer_config_stats", configs_df)

    writer.table(
        "chart_points",
        charts.build_points(
            configs_df, list(dict.fromkeys([*group_keys, *layout.series_keys]))
        ),
    )
    writer.table("chart_facets", charts.build_facets(configs_df, layout))
    writer.table(
        "chart_series",
        charts.build_series(configs_df, layout, charts.REPORT_METRICS, excluded),
    )
    writer.table("chart_titles", charts.build_titles(configs_df, layout))
    writer.table("chart_axis_ticks", charts.compute_axis_ticks(configs_df, layout))
    writer.set_aside(
        "chart_duplicate_points",
        charts.find_duplicate_points(configs_df, layout),
        by=None,
    )


def track_sweeps(
    tables: Tables,
    output_dir: str,
    grace_choices: Sequence[int] = completion.GRACE_CHOICES,
) -> None:
    """Write each test's result and decision, each sweep's progress, cost and resume point, and a failure report.

    Tests whose logs have not all arrived are incomplete; a later run backfills them. `grace_periods` shows the
    trade-off of waiting longer for late-arriving logs.
    """
    analysis = Analysis(tables)
    writer = OutputWriter(output_dir)
    _check_specs(analysis, writer)
    plan_df = writer.table("plan", analysis.plan)
    analysis.keep("decided_tests")
    writer.table(
        "test_results", job_results.select_online_results(analysis.decided_tests)
    )
    writer.table("decisions", control_loop.get_skip_decisions(analysis.decided_tests))
    writer.set_aside(
        "invalid_conditions",
        control_loop.find_invalid_conditions(analysis.decided_tests),
        by=None,
    )
    progress_df = control_loop.progress(plan_df, analysis.decided_tests, analysis.specs)
    writer.table("progress", control_loop.build_progress_report(progress_df))
    writer.table("resume_points", control_loop.resume_points(progress_df))
    input_dfs = (
        tables[name]
        for name in ("test_jobs", "job_attempts", "executions", "log_lines")
    )
    writer.set_aside(
        "failed_tests", failures.build_failure_report(*input_dfs), by="role"
    )
    usage_df = resource_usage.compute_sweep_usage(
        tables["executions"], tables["test_jobs"], tables["job_attempts"]
    )
    writer.table("resource_usage", usage_df)
    writer.table("grace_periods", analysis.grace_tradeoff(grace_choices))


def track_depletions(tables: Tables, output_dir: str) -> None:
    """Write the polls and outcome of each credit depletion, and the credits that the tests still consumed."""
    analysis = Analysis(tables)
    writer = OutputWriter(output_dir)
    analysis.keep("depletion_jobs", "depletion_readings")
    writer.table(
        "depletion_polls",
        depletion.compute_poll_metrics(
            analysis.depletion_jobs, analysis.depletion_readings
        ),
    )
    jobs_df = depletion.with_thresholds(
        analysis.depletion_jobs, analysis.depletion_settings
    )
    writer.table(
        "depletion_outcomes",
        depletion.classify_outcomes(jobs_df, analysis.depletion_readings),
    )
    writer.table("credit_drain", analysis.credit_drain())


def study_tests(
    tables: Tables, output_dir: str, targets_mb: Sequence[int] = facts.TARGET_LOADS_MB
) -> None:
    """Write a fact table of finished tests, their limits, effects and bottlenecks, and forecasts for pending tests."""
    analysis = Analysis(tables)
    writer = OutputWriter(output_dir)
    analysis.keep("measured_tests")
    facts_df = writer.table("load_test_facts", analysis.facts)
    writer.table("sustainable_throughput", facts.sustainable_throughput(facts_df))
    writer.table("broker_size_scaling", facts.compute_broker_size_scaling(facts_df))
    writer.table("cluster_sizing", facts.recommend_cluster_sizes(facts_df, targets_mb))
    writer.table("saturation_rollup", subtotals.compute_saturation_rollup(facts_df))
    writer.table("saturation_factors", subtotals.compute_saturation_by_factor(facts_df))
    writer.table("setting_effects", facts.compute_setting_effects(facts_df))
    writer.table("regressions", facts.compare_with_previous_runs(facts_df))
    writer.table("latency_curves", models.fit_latency_curves(facts_df))
    writer.table(
        "stack_latency_effects", models.estimate_stack_latency_effects(facts_df)
    )
    writer.table("bottlenecks", bottlenecks.diagnose(facts_df, analysis.broker_load))
    writer.table(
        "pending_forecast",
        models.forecast_pending(facts_df, analysis.progress, analysis.clusters),
    )


def study_latency(
    tables: Tables,
    output_dir: str,
    pooled_by: Sequence[str] = subtotals.CLUSTER_HIERARCHY,
    max_age_seconds: float = broker_state.MAX_SAMPLE_AGE_SECONDS,
) -> None:
    """Write exact latency percentiles from the raw histograms, and progress lines enriched with broker state.

    Percentiles are computed per test, overall, and for unsaturated tests grouped by any fact table columns.
    `tail_sources` shows contributions to tail latency, and `latency_shifts` how the distribution shifts with load.
    """
    analysis = Analysis(tables)
    writer = OutputWriter(output_dir)
    analysis.keep("reported_latencies", "facts")
    latency_dfs = analysis.latency_histograms, analysis.reported_latencies
    writer.table(
        "test_percentiles", exact_latency.compute_percentiles_per_test(*latency_dfs)
    )
    unsaturated_df = analysis.facts.filter("NOT saturated")
    writer.table(
        "pooled_percentiles",
        exact_latency.compute_percentiles_per_group(
            *latency_dfs, unsaturated_df, pooled_by
        ),
    )
    writer.table(
        "tail_sources", exact_latency.tail_sources(analysis.latency_histograms)
    )
    writer.table(
        "latency_shifts",
        exact_latency.compute_load_step_shifts(
            analysis.latency_histograms, analysis.facts
        ),
    )
    writer.table(
        "progress_broker_state", analysis.progress_with_brokers(max_age_seconds)
    )


def propose_sweeps(
    tables: Tables, output_dir: str, steps: int = follow_ups.DEFAULT_STEPS
) -> DataFrame:
    """Write and return follow-up specs that narrow or extend the search for each series' throughput limit.

    One document per series is written to the `specs` folder, which `plan-sweeps --specs` reads. Each is validated
    first, and those that cannot be planned are listed in `rejected_specs` instead.
    """
    analysis = Analysis(tables)
    writer = OutputWriter(output_dir)
    next_loads_df = follow_ups.compute_next_loads(
        facts.sustainable_throughput(analysis.facts), steps
    )
    follow_ups_df = writer.table(
        "follow_ups", follow_ups.build_follow_up_specs(next_loads_df, analysis.specs)
    )
    documents_df = follow_ups_df.selectExpr(
        "concat('execution-', execution_id, '/series-', series_no, '.json') AS execution_id",
        "spec_json AS input",
    )
    rejected_df = materialize(
        specs.rejected_specs(specs.read_specs(documents_df), "execution_id")
    )
    writer.set_aside(
        "rejected_specs", rejected_df.withColumnRenamed("execution_id", "path")
    )
    valid_df = documents_df.join(rejected_df, "execution_id", "left_anti")
    writer.files(
        "specs", valid_df.selectExpr("execution_id AS path", "input AS content")
    )
    return follow_ups_df


def refresh_executions(tables: Tables, output_dir: str) -> DataFrame:
    """Upsert execution updates into a stored copy of the executions table, and return that copy.

    The first run creates the copy. Only the updated executions are rewritten, in one atomic commit,
    and the upsert is idempotent.
    """
    target_table = KeyedTable(
        tables.spark, OutputWriter(output_dir).path("executions"), ["execution_id"]
    )
    if not target_table.exists:
        target_table.replace("copy", None, tables["executions"])
    updates_df = tables["execution_updates"]
    updated_ids_df = updates_df.select("execution_id").distinct()
    existing_df = target_table.read(
        lambda df: df.join(updated_ids_df, "execution_id", "left_semi")
    )
    target_table.replace(
        f"updates-{uuid.uuid4().hex}",
        existing_df,
        executions.apply_updates(existing_df, updates_df).drop("change"),
    )
    return target_table.read()


def refresh_producers(
    tables: Tables, output_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Incrementally merge log lines from new or appended-to quarters into a stored producer table, and return it."""
    producer_stats = ProducerStats(
        Analysis(tables, as_of), OutputWriter(output_dir).path("producers")
    )
    return producer_stats.deliver_by_quarter(tables["log_lines"])
