"""Diagnose the bottleneck of each saturated test from broker metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsweep.frames import skew_join, aggregate_by
from loadsweep.operators.facts import SERIES_KEY
from loadsweep.session import materialize


def diagnose(
    facts: DataFrame,
    broker_load: DataFrame,
    min_cpu_idle: float = 10.0,
    min_burst_balance: float = 5.0,
) -> DataFrame:
    """Return one row per saturated test, with its combined `symptoms` label and a `suspected_limit`.

    An overloaded cluster tends to show several symptoms at once. A symptom that also appears in the
    series' unsaturated tests, such as deliberately depleted credits, is weak evidence, so
    `new_symptoms` take priority. Ties rank causes before effects: high CPU usage, depleted burst
    credits, an exceeded network allowance, then replication lag. A test is `unexplained` if its
    brokers looked healthy, and `no_metrics` if none of the four metrics was sampled.
    """
    symptom_rules = {
        "cpu": ("cpu_idle_min", f"< {min_cpu_idle}"),
        "burst_credits": ("burst_balance_min", f"< {min_burst_balance}"),
        "network_allowance": ("shaping_max", "> 0"),
        "replication": ("under_replicated_max", "> 0"),
    }
    metric_columns = [column for column, _ in symptom_rules.values()]
    test_columns = [
        *SERIES_KEY,
        "job_id",
        "broker_type",
        "num_brokers",
        "requested_mb_per_sec",
        "sent_ratio",
    ]
    tests = materialize(
        facts.join(broker_load, "job_id", "left").select(
            *test_columns, "saturated", *metric_columns
        )
    )
    baseline = aggregate_by(
        tests.filter("NOT saturated"),
        SERIES_KEY,
        **{
            f"usual_{name}": f"any({column} {condition})"
            for name, (column, condition) in symptom_rules.items()
        },
    )
    symptoms = [
        f"IF({column} {condition}, '{name}', NULL)"
        for name, (column, condition) in symptom_rules.items()
    ]
    new_symptoms = [
        f"IF(usual_{name}, NULL, {symptom})"
        for name, symptom in zip(symptom_rules, symptoms, strict=True)
    ]
    fallback = f"IF(coalesce({', '.join(metric_columns)}) IS NULL, 'no_metrics', 'unexplained')"
    return skew_join(
        tests.filter("saturated"), baseline, SERIES_KEY, "left"
    ).selectExpr(
        *test_columns,
        *metric_columns,
        f"coalesce(nullif(concat_ws('+', {', '.join(symptoms)}), ''), 'none') AS symptoms",
        f"coalesce(nullif(concat_ws('+', {', '.join(new_symptoms)}), ''), 'none') AS new_symptoms",
        f"coalesce({', '.join([*new_symptoms, *symptoms])}, {fallback}) AS suspected_limit",
    )


def summarize_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Aggregate test count and mean load by broker type, symptoms and suspected limit."""
    return aggregate_by(
        diagnoses,
        ["broker_type", "symptoms", "suspected_limit"],
        tests="count(*)",
        sent_ratio_mean="avg(sent_ratio)",
        sent_mb_per_broker_mean="avg(try_divide(requested_mb_per_sec * sent_ratio, num_brokers))",
    )
