"""Sweep execution metadata: stack, time range and cluster properties."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsweep.frames import derive, with_columns_evaluated_once, aggregate_by
from loadsweep.functions import stacks

CLUSTER_COLUMNS = ("stack_name", *stacks.CLUSTER_PROPERTIES)
DESCRIPTION_COLUMNS = (
    "execution_arn",
    "status",
    "start_ts",
    "stop_ts",
    "input",
    "described_at",
)

_NEEDS_REFRESH = "execution_arn IS NOT NULL AND status <=> 'RUNNING'"


def with_cluster(executions: DataFrame) -> DataFrame:
    """Add `CLUSTER_COLUMNS`: the execution's stack name and the cluster properties parsed from it."""
    stack_name = f"IF(execution_arn IS NULL, saved_stack_name, {stacks.stack_name_from_arn('execution_arn')})"
    return derive(
        with_columns_evaluated_once(executions, stack_name=stack_name),
        **stacks.cluster_properties("stack_name"),
    )


def cluster_names(executions: DataFrame, known_stacks: DataFrame) -> DataFrame:
    """Return the cluster name used in broker metrics for each execution with a known stack."""
    return (
        with_cluster(executions)
        .join(known_stacks, "stack_name")
        .select("execution_id", "cluster_name")
    )


def details(
    executions: DataFrame, known_stacks: DataFrame, as_of: datetime
) -> DataFrame:
    """Resolve each execution to its stack, log group, time range and cluster properties.

    Executions that have not stopped use `as_of` as their end time. Manually saved details are passed through.
    """
    log_groups = known_stacks.select("stack_name", "log_group")
    resolved = with_cluster(executions).join(log_groups, "stack_name", "left")
    return resolved.withColumn(
        "end_ts", F.coalesce("stop_ts", F.lit(as_of))
    ).selectExpr(
        "execution_id",
        "stack_name",
        "IF(execution_arn IS NULL, saved_log_group, log_group) AS log_group",
        "status",
        "start_ts",
        "end_ts",
        f"{_NEEDS_REFRESH} AS requery",
        *stacks.CLUSTER_PROPERTIES,
    )


def build_reusable_details(resolved: DataFrame, executions: DataFrame) -> DataFrame:
    """Convert `details` output to a form that can replace the executions table after the stacks are deleted.

    Finished executions become saved details. Running executions keep their ARN so they can be refreshed.
    """
    descriptions = executions.select(
        "execution_id", "execution_arn", "stop_ts", "input", "described_at"
    )
    return derive(
        resolved.join(descriptions, "execution_id"),
        execution_arn="IF(requery, execution_arn, NULL)",
        saved_stack_name="stack_name",
        saved_log_group="log_group",
    )


def apply_updates(executions: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `executions`, recording each row's change type in `change`.

    The row with the latest `described_at` is kept. Updates take precedence on ties.
    """
    combined = derive(executions, is_update="false").unionByName(
        derive(updates, is_update="true"), allowMissingColumns=True
    )
    latest = aggregate_by(
        combined,
        ["execution_id"],
        winner=f"max_by(struct({', '.join(DESCRIPTION_COLUMNS)}, is_update), struct(described_at, is_update))",
        saved_stack_name="max(saved_stack_name)",
        saved_log_group="max(saved_log_group)",
        is_new="every(is_update)",
    )
    return latest.selectExpr(
        "execution_id",
        *(f"winner.{column}" for column in DESCRIPTION_COLUMNS),
        "saved_stack_name",
        "saved_log_group",
        "CASE WHEN is_new THEN 'inserted' WHEN winner.is_update THEN 'updated' ELSE 'kept' END AS change",
    )


def build_refresh_report(refreshed: DataFrame) -> DataFrame:
    """Report how `apply_updates` changed each execution and whether it needs another refresh."""
    return derive(
        refreshed.drop("input", "saved_stack_name", "saved_log_group"),
        requery=_NEEDS_REFRESH,
    )


def count_by_status(executions: DataFrame) -> DataFrame:
    """Count executions per stack and status, excluding manually saved details."""
    with_stack = derive(
        executions.filter("execution_arn IS NOT NULL"),
        stack_name=stacks.stack_name_from_arn("execution_arn"),
    )
    return aggregate_by(
        with_stack,
        ["stack_name", "status"],
        execution_count="count(*)",
        last_start_ts="max(start_ts)",
    )
