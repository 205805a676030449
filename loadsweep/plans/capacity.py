"""Stack naming and capacity estimation for clusters before deployment."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsweep.frames import derive
from loadsweep.functions import stacks

MIN_ZONES = 3

# Default per-broker bandwidth in MB/s, and the fraction of it available for payload.
DEFAULT_DISK_MB_S = 500
DEFAULT_NETWORK_MB_S = 1000
DISK_UTILIZATION_FACTOR = 0.7
NETWORK_UTILIZATION_FACTOR = 0.6

# Recommended test loads, as percentages of the estimated maximum throughput.
LOAD_PERCENTS = (30, 40, 50, 60, 70, 80)
MAX_STEP_FRACTION = 0.8


def _with_broker_count(requests: DataFrame) -> DataFrame:
    """Add the number of brokers to deploy, which is null for existing clusters."""
    broker_count = (
        f"try_multiply(brokers_per_zone, greatest(private_subnets, {MIN_ZONES}))"
    )
    return derive(
        requests, num_brokers=f"IF(bootstrap_brokers IS NULL, {broker_count}, NULL)"
    )


def stack_names(requests: DataFrame) -> DataFrame:
    """Build the stack name for each request. Existing clusters use only the name prefix."""
    encoded_name = stacks.encode(
        "name_prefix",
        "num_brokers",
        "instance_type",
        "volume_gb",
        "encrypt_in_cluster",
        "broker_version",
    )
    return _with_broker_count(requests).selectExpr(
        "request_id",
        "num_brokers",
        f"IF(bootstrap_brokers IS NULL, {encoded_name}, name_prefix) AS stack_name",
    )


def _compute_throughput_limits(requests: DataFrame) -> DataFrame:
    """Compute the throughput limits of new clusters, using exact decimals so that ties round predictably."""
    limits = derive(
        _with_broker_count(requests).filter("num_brokers IS NOT NULL"),
        disk_limit_mb=f"{DISK_UTILIZATION_FACTOR} * num_brokers * coalesce(disk_mb_s, {DEFAULT_DISK_MB_S})",
        network_limit_mb=f"{NETWORK_UTILIZATION_FACTOR} * num_brokers * coalesce(network_mb_s, {DEFAULT_NETWORK_MB_S})",
    )
    return derive(limits, max_mb="least(disk_limit_mb, network_limit_mb)")


def estimate_capacity(requests: DataFrame) -> DataFrame:
    """Estimate each new cluster's maximum throughput, with one recommended load per entry in `LOAD_PERCENTS`."""
    percents = ", ".join(map(str, LOAD_PERCENTS))
    loads = _compute_throughput_limits(requests).selectExpr(
        "*", f"explode(array({percents})) AS load_pct"
    )
    return loads.selectExpr(
        "request_id",
        "load_pct",
        "double(disk_limit_mb) AS disk_limit_mb",
        "double(network_limit_mb) AS network_limit_mb",
        "double(max_mb) AS max_mb",
        "double(max_mb * load_pct) / 100 AS recommended_mb",
    )


def build_throughput_steps(requests: DataFrame, steps: int = 10) -> DataFrame:
    """Build evenly spaced throughput steps for each new cluster, rounded half-even to the nearest ten."""
    if steps < 1:
        raise ValueError("a ladder needs at least one step")
    step_rows = _compute_throughput_limits(requests).selectExpr(
        "*", f"explode(sequence(1, {steps})) AS step_no"
    )
    return step_rows.selectExpr(
        "request_id",
        "step_no",
        f"bigint(bround(max_mb * {MAX_STEP_FRACTION} * step_no / {steps}, -1)) AS step_mb",
    )
