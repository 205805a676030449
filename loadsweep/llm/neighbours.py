"""Approximate nearest neighbour search by inner product, with one vantage-point tree per shard.

Top-level vantage points partition the vectors into cells by direction. Each cell is hash-partitioned by id into as
many shards as it needs, so duplicates and clusters do not cause skew. The index is an ordinary DataFrame with one row
per shard, so it can be saved and reused.

A query first searches its *home* shard, the one nearest in direction. The k-th score found there is a lower bound
(`floor`) used to prune shards by the triangle inequality, and a second pass searches the rest. In each pass a tree is
shuffled once, to a task (`host`) that holds several trees, and the queries are streamed through that task.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadsweep.llm.arrays import (
    iter_vector_blocks,
    get_list_values,
    to_single_row_list_array,
    to_matrix,
    run_start_mask,
)
from loadsweep.llm.hosts import HOST_BYTES, Service, estimate_num_hosts, stream_past
from loadsweep.llm.joins import join_summary_as_struct
from loadsweep.llm.tasks import configure_executors
from loadsweep.llm.vp_tree import (
    BoundingCone,
    VpTree,
    normalize_vectors,
    sample_farthest_points,
)
from loadsweep.session import materialize

# Vector components per shard and per query block: 16384 and 4096 vectors of 64 dimensions.
SHARD_COMPONENTS = 1 << 20
BLOCK_COMPONENTS = 1 << 18
# Maximum number of components sampled to select the top-level vantage points (16 MB on the driver).
SAMPLE_COMPONENTS = 1 << 21
LEAF_SIZE = 256
RELAXATION = 2.0
MIN_RECALL = 0.97
TRIAL_QUERIES = 48

_CELLS_PER_SHARD = 4
_SAMPLED_PER_CELL = 16
_PAIR_BATCH_SIZE = 1 << 16
_NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double"


def _select_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return one row per `id` with its `vector` and `dimension`, keeping only finite, non-zero vectors."""
    vector = F.col("vector")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    valid_df = (
        rows.select(
            F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")
        )
        .filter(
            F.col("id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
        )
        .groupBy("id")
        .agg(F.min(vector).alias("vector"))
    )
    return materialize(
        valid_df.withColumn("dimension", F.size(vector)), free_shuffles=True
    )


def _select_vantage_points(
    vectors: DataFrame, shard_components: int, sample_components: int
) -> dict[int, np.ndarray]:
    """Select vantage points for each dimension by farthest-point sampling over a bounded sample."""
    components, max_dim = vectors.selectExpr(
        "coalesce(sum(dimension), 0)", "coalesce(max(dimension), 1)"
    ).first()
    num_cells = math.ceil(_CELLS_PER_SHARD * components / shard_components)
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(
        min(num_cells * _SAMPLED_PER_CELL, sample_components // max_dim)
    )
    by_dimension = defaultdict(list)
    for vector in sample.select("vector").toArrow()["vector"]:
        by_dimension[len(vector)].append(vector.values.to_numpy())
    return {
        dimension: sample_farthest_points(
            np.array(candidates), math.ceil(len(candidates) / _SAMPLED_PER_CELL)
        )
        for dimension, candidates in by_dimension.items()
    }


def _assign_cells(
    points: Mapping[int, np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, vectors in (
        block for batch in batches for block in iter_vector_blocks(batch, 1024)
    ):
        vantage_points = points.get(vectors.shape[1], vectors[:1])
        yield rows.append_column(
            "cell", pa.array((vectors @ vantage_points.T).argmax(axis=1))
        )


def build_index(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_components: int = SHARD_COMPONENTS,
    leaf_size: int = LEAF_SIZE,
    sample_components: int = SAMPLE_COMPONENTS,
) -> DataFrame:
    """Build an index of every row that has an integer id and a valid vector.

    Vectors that are null, empty or zero, or that contain null, NaN or infinity, are dropped. Rows are deduplicated by
    id, keeping the smallest vector. Sampling only affects the partitioning; every remaining row is assigned to a shard.
    """
    configure_executors(rows.sparkSession)
    vectors = _select_valid_vectors(rows, id_col, vector_col)
    points = _select_vantage_points(vectors, shard_components, sample_components)
    assigned = materialize(
        vectors.mapInArrow(
            partial(_assign_cells, points), f"{vectors.schema.toDDL()}, cell bigint"
        )
    )
    shard_counts = assigned.groupBy("dimension", "cell").agg(
        F.ceil(F.sum("dimension") / shard_components).alias("parts")
    )
    salted, summary_col = join_summary_as_struct(
        assigned, shard_counts, {key: F.col(key) for key in ("dimension", "cell")}
    )
    salted = salted.withColumn(
        "part", F.pmod(F.xxhash64("id"), F.col(summary_col)["parts"])
    ).drop(summary_col)

    def build_shard(shard: pa.Table) -> pa.Table:
        tree = VpTree.build(
            shard["id"].to_numpy(), to_matrix(shard["vector"]), leaf_size
        )
        arrays = {
            name: to_single_row_list_array(values.ravel())
            for name, values in tree._asdict().items()
        }
        axis, radius, max_norm = BoundingCone.around(tree.vectors)
        cone = {
            "axis": to_single_row_list_array(axis),
            "radius": [radius],
            "longest": [max_norm],
        }
        return pa.table(
            {
                "dimension": shard["dimension"][:1],
                "shard": [tree.ids.min()],
                **cone,
                **arrays,
            }
        )

    schema = f"""dimension int, shard bigint, axis array<double>, radius double, longest double, ids array<bigint>,
        vectors {dict(vectors.dtypes)["vector"]}, vantage_points array<double>, shells array<double>"""
    return materialize(
        salted.groupBy("dimension", "cell", "part").applyInArrow(build_shard, schema),
        free_shuffles=True,
    )


def _pair_queries_with_cones(
    cones: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, pa.Table, BoundingCone]]:
    """Yield each query block with its vectors, the shards of the same dimension sorted by host, and their cones."""
    by_dimension = {}
    sorted_cones = cones.sort_by([("tree_host", "ascending"), ("shard", "ascending")])
    for dimension in sorted_cones["dimension"].unique().to_pylist():
        shards = sorted_cones.filter(pc.equal(sorted_cones["dimension"], dimension))
        bounds = shards["radius"].to_numpy(), shards["longest"].to_numpy()
        by_dimension[dimension] = shards, BoundingCone(
            to_matrix(shards["axis"]), *bounds
        )
    for batch in batches:
        for queries, vectors in iter_vector_blocks(
            batch, _PAIR_BATCH_SIZE // len(cones)
        ):
            if vectors.shape[1] in by_dimension:
                yield queries, vectors, *by_dimension[vectors.shape[1]]


def _find_nearest_shards(
    cones: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for queries, vectors, shards, cone in _pair_queries_with_cones(cones, batches):
        cosines = normalize_vectors(vectors) @ cone.axis.T
        home_shards = shards["shard"].to_numpy()[cosines.argmax(axis=1)]
        yield pa.record_batch(
            [queries["id"], home_shards, cosines.max(axis=1)],
            names=["id", "home", "cosine"],
        )


def _route_queries_to_hosts(
    cones: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each query once per `host` with candidate `shards`: non-home shards that could score at least `floor`."""
    for queries, vectors, shards, cone in _pair_queries_with_cones(cones, batches):
        shard_ids = shards["shard"].to_numpy()
        hosts = shards["tree_host"].to_numpy()
        is_candidate = (
            cone.highest_scores(vectors) >= queries["floor"].to_numpy()[:, None]
        )
        rows, columns = np.nonzero(
            is_candidate & (shard_ids != queries["home"].to_numpy()[:, None])
        )
        starts = np.flatnonzero(run_start_mask(rows) | run_start_mask(hosts[columns]))
        target_shards = pa.ListArray.from_arrays(
            np.append(starts, len(rows)), shard_ids[columns]
        )
        routed = queries.drop_columns("home").take(rows[starts])
        yield routed.append_column("shards", target_shards).append_column(
            "host", pa.array(hosts[columns[starts]])
        )


def _calibrate_relaxation(
    tree: VpTree,
    query_arrays: tuple[np.ndarray, ...],
    k: int,
    relaxation: float,
    min_recall: float,
) -> float:
    """Return `relaxation`, lowered if needed until a sample of the queries reaches `min_recall` on this tree."""
    if relaxation == 1 or min_recall == 0:
        return relaxation
    sample_indices = np.argsort(query_arrays[0])[
        :: -(-len(query_arrays[0]) // TRIAL_QUERIES)
    ]
    ids, queries, min_scores = (values[sample_indices] for values in query_arrays)

    def find_pairs(factor: float) -> set[tuple[int, int]]:
        return set(zip(*tree.search(ids, queries, k, factor, min_scores)[:2]))

    exact = find_pairs(1)
    factors = (relaxation ** (1 / root) for root in (1, 2, 4, 8))
    return next(
        (
            factor
            for factor in factors
            if len(find_pairs(factor) & exact) >= min_recall * len(exact)
        ),
        1,
    )


def _search_trees(
    k: int,
    relaxation: float,
    min_recall: float,
    components: int,
    shards: pa.Table,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    trees = {}
    for row, (shard, dimension) in enumerate(
        zip(shards["shard"].to_pylist(), shards["dimension"].to_pylist())
    ):
        ids, vectors, points, shells = (
            get_list_values(shards, name, row) for name in VpTree._fields
        )
        trees[shard] = VpTree(
            ids,
            vectors.reshape(-1, dimension),
            points.reshape(-1, dimension),
            shells.reshape(-1, 2),
        )
    for block, vectors in (
        block
        for batch in batches
        for block in iter_vector_blocks(batch, len(batch), components)
    ):
        target_shards = block["shards"].flatten().to_numpy()
        query_indices = np.repeat(
            np.arange(len(block)), pc.list_value_length(block["shards"]).to_numpy()
        )
        for shard in np.unique(target_shards):
            rows = query_indices[target_shards == shard]
            tree = trees[shard]
            query_arrays = (
                block["id"].to_numpy()[rows],
                vectors[rows],
                block["floor"].to_numpy()[rows],
            )
            results = tree.search(
                *query_arrays[:2],
                k,
                _calibrate_relaxation(tree, query_arrays, k, relaxation, min_recall),
                query_arrays[2],
            )
            yield pa.record_batch(list(results), names=["query_id", "vec_id", "score"])


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = RELAXATION,
    min_recall: float = MIN_RECALL,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_components: int = BLOCK_COMPONENTS,
    host_bytes: int = HOST_BYTES,
) -> DataFrame:
    """Return each query's approximate top `k` by inner product: `query_id`, 1-based `rank`, `vec_id` and exact `score`.

    A `relaxation` of 1 gives an exact search; higher values prune more of each tree. The loss of recall depends on
    the vectors, mainly on how much their norms vary. Each block therefore tests the value on `TRIAL_QUERIES` of its
    queries and lowers it until they reach `min_recall`. A `min_recall` of 0 disables this calibration.

    A query never matches its own id, and only matches vectors of the same dimension. Ties go to the smaller id, and a
    query with fewer than `k` candidates returns fewer rows. Queries are filtered and deduplicated as in `build_index`.
    The result is empty if either input is, and other columns are ignored. `block_components` and `host_bytes` only
    control batching and partitioning.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")
    configure_executors(index.sparkSession)
    component_bytes = 8 if dict(index.dtypes)["vectors"] == "array<double>" else 4
    num_hosts = estimate_num_hosts(
        index, f"{component_bytes}L * size(vectors)", host_bytes
    )
    # The cones form one partition unless they are too large for a task. Queries are distributed across replicas.
    num_parts = max(
        1,
        math.ceil(
            (index.select(F.sum(8 * F.col("dimension"))).first()[0] or 0) / host_bytes
        ),
    )
    num_replicas = math.ceil(
        index.sparkSession.sparkContext.defaultParallelism / num_parts
    )

    def assign_host(shard_col: str) -> Column:
        return F.pmod(F.xxhash64(shard_col), F.lit(num_hosts))

    def map_with_cones(rows: DataFrame, handler: Service, schema: str) -> DataFrame:
        cones = index.select(
            "dimension",
            "shard",
            *BoundingCone._fields,
            assign_host("shard").alias("tree_host"),
        )
        replica_hosts = F.sequence(
            F.col("tree_host") % num_parts,
            F.lit(num_parts * num_replicas - 1),
            F.lit(num_parts),
        )
        first_host = F.pmod(F.xxhash64("id"), F.lit(num_replicas)) * num_parts
        replicated_cones = cones.withColumn("host", F.explode(replica_hosts))
        routed = rows.withColumn(
            "host", F.explode(F.sequence(first_host, first_host + num_parts - 1))
        )
        return stream_past(
            replicated_cones,
            routed,
            num_parts * num_replicas,
            handler,
            schema,
            ["dimension"],
        )

    def search_shards(routed: DataFrame) -> DataFrame:
        handler = partial(_search_trees, k, relaxation, min_recall, block_components)
        trees = index.select(
            "dimension", "shard", *VpTree._fields, assign_host("shard").alias("host")
        )
        return stream_past(
            trees, routed, num_hosts, handler, _NEIGHBOUR_SCHEMA, ["dimension", "id"]
        )

    valid_queries = _select_valid_vectors(queries, id_col, vector_col)
    nearest_shards = map_with_cones(
        valid_queries, _find_nearest_shards, "id bigint, home bigint, cosine double"
    )
    home_shards = nearest_shards.groupBy("id").agg(
        F.max(F.struct("cosine", "home"))["home"].alias("home")
    )
    valid_queries = materialize(valid_queries.join(home_shards.hint("merge"), "id"))
    neg_inf = F.lit(-math.inf)
    home_queries = valid_queries.withColumns(
        {"floor": neg_inf, "shards": F.array("home"), "host": assign_host("home")}
    )
    home_results = materialize(search_shards(home_queries), free_shuffles=True)
    min_scores = home_results.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    bounded = valid_queries.join(min_scores.hint("merge"), "id", "left").withColumn(
        "floor", F.coalesce("floor", neg_inf)
    )
    routed = map_with_cones(
        bounded,
        _route_queries_to_hosts,
        f"{bounded.drop('home').schema.toDDL()}, shards array<bigint>, host bigint",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = home_results.union(search_shards(routed)).select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)


def recall(found: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours that were found, or 1 if there are none. Use it to tune `relaxation`."""
    hits = found.select("query_id", "vec_id", F.lit(True).alias("hit"))
    joined = ground_truth.select("query_id", "vec_id").join(
        hits, ["query_id", "vec_id"], "left"
    )
    return joined.selectExpr("coalesce(try_divide(count(hit), count(*)), 1D)").first()[
        0
    ]
