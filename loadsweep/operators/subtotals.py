"""Single-scan aggregation over grouping sets, and the saturation summaries built on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLUSTER_HIERARCHY = ("broker_type", "num_brokers", "replication_factor")
WORKLOAD_FACTORS = ("broker_type", "replication_factor", "acks", "num_groups")

_SATURATION_AGGREGATES = {
    "tests": "count(*)",
    "saturated_tests": "count_if(saturated)",
    "saturated_share": "count_if(saturated) / count(*)",
    "stack_count": "count(DISTINCT stack_name)",
    "max_unsaturated_mb": "max(mb_per_sec_sum) FILTER (WHERE NOT saturated)",
}


def aggregate_grouping_sets(
    rows: DataFrame, grouping_sets: Sequence[Sequence[str]], /, **aggregates: str
) -> DataFrame:
    """Compute the named aggregates for each grouping set. The empty set gives the grand total.

    Keys outside a row's grouping set are null. `grouped_by` lists the keys in that set, which distinguishes a
    subtotal from a group whose key is actually null. Empty input produces no rows, not even a grand total.
    """
    keys = list(
        dict.fromkeys(key for grouping_set in grouping_sets for key in grouping_set)
    )
    active_keys = F.array_compact(
        F.array(*(F.when(F.grouping(key) == 0, key) for key in keys))
    )
    agg_exprs = (F.expr(sql).alias(name) for name, sql in aggregates.items())
    distinct_sets = list(
        {
            frozenset(grouping_set): list(grouping_set)
            for grouping_set in grouping_sets
        }.values()
    )
    grouped = rows.groupingSets(distinct_sets, *keys).agg(
        active_keys.alias("grouped_by"), *agg_exprs
    )
    return grouped.select("grouped_by", *keys, *aggregates)


def compute_saturation_rollup(
    facts: DataFrame, hierarchy: Sequence[str] = CLUSTER_HIERARCHY
) -> DataFrame:
    """Roll up saturation rates over `hierarchy`. `level` is the number of leading keys used; 0 is the grand total."""
    totals = aggregate_grouping_sets(
        facts,
        [hierarchy[:level] for level in range(len(hierarchy) + 1)],
        **_SATURATION_AGGREGATES,
    )
    return totals.select(
        F.size("grouped_by").alias("level"), *hierarchy, *_SATURATION_AGGREGATES
    )


def compute_saturation_by_factor(
    facts: DataFrame, factors: Sequence[str] = WORKLOAD_FACTORS
) -> DataFrame:
    """Compute saturation rates overall, by each factor, and by the first factor paired with each of the others."""
    primary_factor, *other_factors = factors
    grouping_sets = [
        [],
        *([factor] for factor in factors),
        *([primary_factor, other] for other in other_factors),
    ]
    return aggregate_grouping_sets(
        facts, grouping_sets, **_SATURATION_AGGREGATES
    ).withColumn("grouped_by", F.array_join("grouped_by", ", "))
