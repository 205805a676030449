"""Distributed connected components, without requiring the graph to fit on one machine.

Iterations alternate between contracting bounded groups of edges into stars and pointer jumping (pointing each node
at its root's root). This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), except that it contracts a whole group rather than a single node's neighbourhood.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsweep.frames import skew_join
from loadsweep.session import materialize, apply_tuning_defaults
from loadsweep.shipping import distribute_library

STAR_EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_TASK = 1_000_000


def contract_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contract each component into a star rooted at its smallest node, returning one edge per non-root node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
    is_leaf = nodes != nodes[roots]
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _contract_group(links: pa.Table) -> pa.Table:
    return pa.table(
        contract_edges(links["node"].to_numpy(), links["root"].to_numpy()),
        names=["node", "root"],
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check that every node has exactly one root and that no root also appears in the `node` column."""
    ids = edges.selectExpr(
        "inline(array(struct(node AS id, true AS is_node), struct(root AS id, false AS is_node)))"
    )
    degrees = ids.groupBy("id").agg(
        F.bool_or("is_node").alias("is_node"), F.count("*").alias("uses")
    )
    return not degrees.filter("is_node AND uses > 1").count()


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each connected `node` to its `root`, the smallest node in its component. Roots have no row of their own.

    `edges` must already have been passed through `contract_edges` by the tasks that produced them. Each node then
    has at most one edge per task, so grouping by node is not skewed. Roots can be hot keys, so they are only used in
    joins and aggregations. Every iteration is checkpointed.
    """
    spark = edges.sparkSession
    apply_tuning_defaults(spark)
    distribute_library(spark)
    edges = materialize(edges)
    num_groups = max(
        spark.sparkContext.defaultParallelism, math.ceil(edges.count() / links_per_task)
    )
    while not _has_converged(edges):
        parents = (
            edges.groupBy("node")
            .agg(F.min("root").alias("above"))
            .withColumnRenamed("node", "root")
        )
        updated_edges = skew_join(edges, parents, ["root"], "left").selectExpr(
            "node", "coalesce(above, root) AS root"
        )
        grouped = updated_edges.withColumn(
            "group", F.pmod(F.xxhash64("node"), F.lit(num_groups))
        ).groupBy("group")
        edges = materialize(grouped.applyInArrow(_contract_group, STAR_EDGE_SCHEMA))
    return edges
