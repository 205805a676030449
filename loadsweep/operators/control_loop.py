"""Sweep control loop decisions: whether to continue or skip the rest of a series, and where to resume."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsweep.frames import (
    derive,
    with_columns_evaluated_once,
    skew_join,
    aggregate_by,
)
from loadsweep.functions import stop_conditions
from loadsweep.plans.sweep import PLAN_KEY, lookup_plan_columns
from loadsweep.session import materialize

_SERIES_KEY = ["execution_id", "series_no"]


def with_decisions(test_results: DataFrame, conditions: DataFrame) -> DataFrame:
    """Add a `decision` column by evaluating each complete test's stop condition. Other tests get null."""
    decision_expr = stop_conditions.evaluate_stop_condition("terms", "sent_ratio")
    with_terms = test_results.join(conditions, "execution_id", "left")
    return with_columns_evaluated_once(
        with_terms, decision=f"IF(state = 'complete', {decision_expr}, NULL)"
    ).drop("terms")


def get_skip_decisions(decisions: DataFrame) -> DataFrame:
    """Return the decision for each complete test."""
    return decisions.filter("state = 'complete'").select(
        "job_id", "execution_id", "sent_ratio", "decision"
    )


def find_invalid_conditions(decisions: DataFrame) -> DataFrame:
    """Return executions whose stop condition could not be evaluated, with the number of affected tests."""
    invalid = decisions.filter("decision = 'invalid'")
    return aggregate_by(
        invalid,
        ["execution_id"],
        undecided_tests="count(*)",
        first_job_id="min(job_id)",
    )


def get_latest_jobs(
    tests: DataFrame, specs: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the latest job for each submitted test in the plan, with its plan columns and `extra_columns`."""
    job_fields = ", ".join(["created_at", "job_id", *extra_columns])
    latest = aggregate_by(
        tests, ["execution_id", "test_index"], job=f"max(struct({job_fields}))"
    )
    return lookup_plan_columns(
        latest.select("execution_id", "test_index", "job.*"), specs
    )


def progress(plan: DataFrame, decisions: DataFrame, specs: DataFrame) -> DataFrame:
    """Mark every planned test as `executed`, `pending`, or `skipped` because of an earlier test in its series."""
    jobs = materialize(
        get_latest_jobs(decisions, specs, "decision").select(
            *PLAN_KEY, "series_no", "job_id", "decision"
        )
    )
    cutoffs = aggregate_by(
        jobs.filter("decision = 'skip'"), _SERIES_KEY, cut_ordinal="min(ordinal)"
    )
    joined = skew_join(
        plan.join(jobs.drop("series_no"), list(PLAN_KEY), "left"),
        cutoffs,
        _SERIES_KEY,
        "left",
    )
    return derive(
        joined,
        state="""CASE WHEN ordinal > cut_ordinal THEN 'skipped'
                      WHEN job_id IS NOT NULL THEN 'executed'
                      ELSE 'pending' END""",
    ).drop("cut_ordinal")


def build_progress_report(test_states: DataFrame) -> DataFrame:
    """Select the report columns from the output of `progress`."""
    return test_states.select(
        *PLAN_KEY, "series_no", "requested_mb_per_sec", "job_id", "decision", "state"
    )


def resume_points(test_states: DataFrame) -> DataFrame:
    """Return each sweep's resume point, with the work completed, skipped and remaining.

    The control loop visits exactly the non-skipped tests and stops at the first one without a
    valid decision, so there is no need to replay it step by step.
    """
    tests = materialize(
        test_states.selectExpr(
            *PLAN_KEY,
            "test_index",
            "duration_sec",
            "state = 'skipped' AS is_skipped",
            "state != 'skipped' AND coalesce(decision, 'invalid') = 'invalid' AS halts",
        )
    )
    resume_points = aggregate_by(
        tests.filter("halts"),
        ["execution_id"],
        next_ordinal="min(ordinal)",
        next_test_index="min_by(test_index, ordinal)",
    )
    counts = aggregate_by(
        derive(
            skew_join(tests, resume_points, ["execution_id"], "left"),
            is_left="coalesce(ordinal >= next_ordinal, false)",
        ),
        ["execution_id", "next_ordinal", "next_test_index"],
        tests_done="count_if(NOT is_left AND NOT is_skipped)",
        tests_skipped="count_if(NOT is_left AND is_skipped)",
        tests_left="count_if(is_left)",
        seconds_left="sum(IF(is_left, duration_sec, 0))",
    )
    return counts.selectExpr(
        "execution_id", "next_ordinal IS NULL AS finished", "* EXCEPT (execution_id)"
    )
