"""Models fitted to completed tests: latency curves, workload-adjusted stack effects and forecasts for planned tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsweep.frames import derive, skew_join, aggregate_by
from loadsweep.functions import client_props
from loadsweep.functions.numbers import is_finite
from loadsweep.operators.facts import SERIES_KEY
from loadsweep.session import materialize

# To avoid data leakage, forecasts may only use columns that are known before a test runs.
PLANNED_COLUMNS = (
    "requested_mb_per_sec",
    "num_producers",
    "num_groups",
    "producer_props",
    "num_partitions",
    "record_size_byte",
    "replication_factor",
    "num_brokers",
    "broker_type",
    "in_cluster_encryption",
)

# These features affect capacity and latency multiplicatively, so they are log-transformed.
_NUMERIC_FEATURES = (
    "requested_mb_per_sec",
    "num_brokers",
    "replication_factor",
    "num_groups + 1L",
    "bigint(replication_factor) + num_groups",
    "num_producers",
    "num_partitions",
    "record_size_byte",
    "try_cast(batch_size AS int)",
    "try_cast(linger_ms AS int) + 1L",
)
_CATEGORICAL_FEATURES = (
    "broker_type",
    "in_cluster_encryption",
    "acks",
    "security_protocol",
)
# Every category value in the training data gets a feature; only unseen values fall back to the baseline.
_ALL_VALUES = 2**31 - 1
_RIDGE_PENALTY = 1e-4
_TOLERANCE = 1e-3

# Fitting adds partial sums in task completion order; rounding hides the resulting floating-point noise.
_DECIMALS = 6
_CHECKPOINT_INTERVAL = 2


def healthy_tests(facts: DataFrame) -> DataFrame:
    """Return unsaturated tests with a positive p99. Under saturation, queueing delay dominates latency."""
    return facts.filter("NOT saturated AND latency_ms_p99 > 0")


def fit_latency_curves(facts: DataFrame) -> DataFrame:
    """Fit `ln(p99) = a + b * load` to each series that has at least three distinct loads.

    `error_factor` is the typical ratio between a measured and a fitted latency, 1 for a perfect fit.
    """
    y = "ln(latency_ms_p99)"
    x = "requested_mb_per_sec"
    fits = aggregate_by(
        healthy_tests(facts),
        SERIES_KEY,
        points="count(*)",
        loads=f"count(DISTINCT {x})",
        top_mb=f"max({x})",
        a=f"regr_intercept({y}, {x})",
        b=f"regr_slope({y}, {x})",
        mean_squared_residual=f"var_pop({y}) - regr_slope({y}, {x}) * covar_pop({y}, {x})",
    )
    return fits.filter("loads >= 3").selectExpr(
        *SERIES_KEY,
        "points",
        "top_mb",
        "exp(a) AS idle_latency_ms",
        "exp(a + b * top_mb) AS top_latency_ms",
        "exp(sqrt(greatest(mean_squared_residual, 0))) AS error_factor",
    )


def estimate_stack_latency_effects(
    facts: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Estimate each stack's relative p99, controlling for workload; a `latency_factor` above 1 is slower.

    Log latency is decomposed into workload and stack effects by alternating least squares. Iterations
    run on data pre-aggregated to one row per stack and workload, not on individual tests.
    """
    if num_iterations < 0:
        raise ValueError("the number of passes cannot be negative")
    tests = derive(
        healthy_tests(facts).filter("stack_name IS NOT NULL"),
        workload="struct(acks, linger_ms, replication_factor, num_groups)",
    )
    group_stats = materialize(
        aggregate_by(
            tests,
            ["stack_name", "workload"],
            n="count(*)",
            log_sum="sum(ln(latency_ms_p99))",
        )
    )
    # The initial workload effects absorb the overall mean, so log latencies do not need centering.
    residual_mean = "sum(log_sum - n * effect) / sum(n)"
    stack_effects = aggregate_by(
        group_stats, ["stack_name"], tests="sum(n)", effect="0D"
    )
    for iteration in range(num_iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            stack_effects = materialize(stack_effects)
        workload_effects = aggregate_by(
            skew_join(group_stats, stack_effects, ["stack_name"]),
            ["workload"],
            effect=residual_mean,
        )
        stack_effects = aggregate_by(
            skew_join(group_stats, workload_effects, ["workload"]),
            ["stack_name"],
            tests="sum(n)",
            effect=residual_mean,
        )
    return stack_effects.selectExpr(
        "stack_name", "tests", "exp(effect) AS latency_factor"
    )


def _with_features(tests: DataFrame) -> DataFrame:
    """Add `_numbers` and `_categories` using only `PLANNED_COLUMNS`. Numeric features get missing-value indicators."""
    numeric_exprs = ", ".join(
        f"coalesce(ln({feature}), 0), double(ln({feature}) IS NULL)"
        for feature in _NUMERIC_FEATURES
    )
    categorical_exprs = ", ".join(
        f"concat_ws('=', '{name}', {name})" for name in _CATEGORICAL_FEATURES
    )
    with_settings = derive(tests, **client_props.producer_settings("producer_props"))
    return with_settings.select(
        *tests.columns,
        array_to_vector(F.expr(f"array({numeric_exprs})")).alias("_numbers"),
        F.expr(f"array({categorical_exprs}) AS _categories"),
    )


def _fit_and_predict(
    estimator: Estimator, training_data: DataFrame, planned_tests: DataFrame
) -> DataFrame:
    """Fit `estimator` to the `label` column of `training_data` and return predictions for `planned_tests`."""
    stages = [
        CountVectorizer(
            inputCol="_categories", outputCol="_indicators", vocabSize=_ALL_VALUES
        ),
        VectorSizeHint(
            inputCol="_numbers",
            size=2 * len(_NUMERIC_FEATURES),
            handleInvalid="optimistic",
        ),
        VectorAssembler(inputCols=["_numbers", "_indicators"], outputCol="features"),
        estimator,
    ]
    return (
        Pipeline(stages=stages)
        .fit(_with_features(training_data))
        .transform(_with_features(planned_tests))
    )


def forecast_saturation(history: DataFrame, planned_tests: DataFrame) -> DataFrame:
    """Add the `probability` of saturation to `planned_tests`, training on the completed tests in `history`.

    Uses logistic regression. The probability is null if `history` is empty. `history` is
    scanned several times, so it should be persisted or checkpointed.
    """
    if history.isEmpty():
        return derive(planned_tests, probability="double(NULL)")
    estimator = LogisticRegression(
        family="binomial", regParam=_RIDGE_PENALTY, tol=_TOLERANCE
    )
    predictions = _fit_and_predict(
        estimator, derive(history, label="double(saturated)"), planned_tests
    )
    probability = F.round(vector_to_array("probability")[1], _DECIMALS)
    return predictions.select(*planned_tests.columns, probability.alias("probability"))


def forecast_latency(history: DataFrame, planned_tests: DataFrame) -> DataFrame:
    """Add `predicted_ms` to `planned_tests`: the predicted p99, assuming the cluster does not saturate.

    Uses linear regression on log latency, with predictions clipped to the range seen in training.
    The prediction is null if `history` has no healthy tests.
    """
    training_data = derive(healthy_tests(history), label="ln(latency_ms_p99)").filter(
        is_finite("label")
    )
    min_label, max_label = training_data.selectExpr("min(label)", "max(label)").first()
    if min_label is None:
        return derive(planned_tests, predicted_ms="double(NULL)")
    predictions = _fit_and_predict(
        LinearRegression(solver="l-bfgs", regParam=_RIDGE_PENALTY, tol=_TOLERANCE),
        training_data,
        planned_tests,
    )
    predicted_ms = f"exp(round(greatest({min_label}D, least({max_label}D, prediction)), {_DECIMALS}))"
    return predictions.selectExpr(
        *planned_tests.columns, f"{predicted_ms} AS predicted_ms"
    )


def _prepare_training_data(facts: DataFrame) -> DataFrame:
    """Select the columns needed for training and materialize them, since fitting makes several passes."""
    return materialize(
        facts.select(
            "job_id", "created_at", "saturated", "latency_ms_p99", *PLANNED_COLUMNS
        )
    )


def forecast_pending(
    facts: DataFrame, progress: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Forecast saturation and latency for every pending rate-limited test, training on all completed tests."""
    history = _prepare_training_data(facts)
    pending_tests = progress.filter(
        "state = 'pending' AND requested_mb_per_sec > 0"
    ).join(clusters, "execution_id")
    forecasts = forecast_latency(history, forecast_saturation(history, pending_tests))
    return forecasts.select(
        *SERIES_KEY, "ordinal", "requested_mb_per_sec", "probability", "predicted_ms"
    )


def split_by_time(facts: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split tests into a training set submitted before `cutoff` and a holdout set submitted at or after it."""
    tests = _prepare_training_data(facts)
    is_before_cutoff = F.col("created_at") < F.lit(cutoff)
    return tests.filter(is_before_cutoff), tests.filter(~is_before_cutoff)
