"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries run the operators with their standard parameters. If a query can be expressed in SQL, the
equivalent statement is stored in `sql/` under the query's name.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadsweep.queries import (
    archives,
    cluster_metrics,
    control,
    insights,
    live,
    local_runs,
    logs,
    planning,
    sweeps,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        planning,
        sweeps,
        control,
        cluster_metrics,
        logs,
        local_runs,
        archives,
        insights,
        live,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
