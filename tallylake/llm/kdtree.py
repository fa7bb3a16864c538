"""Exact top-k search over integer vectors, with one KD-tree per shard.

Rows are hash-partitioned into shards by id, so duplicate vectors cannot cause skew. Each shard is
split at the median of its widest dimension until the leaves are small, and every node stores the
minimum bounding box of its vectors. The forest is a table with one row per node.

Each task searches one tree for one block of queries. It visits nodes best-first, and only for the
queries whose kth result the node's bound could still beat. Shards are searched in rounds that grow
eightfold, each seeded with the kth results so far. This enables pruning from the root and leaves
only a small multiple of k rows to merge per query and round, regardless of the shard count.

Bounding boxes prune well on low-dimensional or clustered vectors. On unclustered, high-dimensional
vectors the search stays exact but degrades to a blocked matrix multiplication.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tallylake.llm.batches import to_list_array, flatten_lists, lengths_to_offsets
from tallylake.sources.scratch import materialize

INNER_PRODUCT = "inner_product"
EUCLIDEAN = "euclidean"
_WAVE_GROWTH = 8
_LONG_MAX = (1 << 63) - 1
_NO_SCORE = -(1 << 63)


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Map each component x to floor(scale * x) as a long, or to null if x is null or not finite."""

    def quantize_component(component: Column) -> Column:
        x = component.cast("double")
        return when(F.abs(x) < math.inf, floor(x * scale))

    return transform(vector, quantize_component)


@dataclass(frozen=True)
class KDForest:
    """One KD-tree per shard. Node n has children 2n + 1 and 2n + 2; only leaves store rows."""

    nodes: DataFrame
    shards: int


def build_forest(
    rows: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    *,
    shard_rows: int = 16_384,
    leaf_rows: int = 128,
) -> KDForest:
    """Index every row that has an id and a vector without null components.

    Vectors of unequal length are zero-padded. Duplicate rows are indexed once per occurrence.
    """
    valid_df = _filter_valid_vectors(rows, id_column, vector_column)
    num_shards = max(1, math.ceil(valid_df.count() / shard_rows))

    def build_shard(shard: pa.Table) -> pa.Table:
        return _build_tree(shard, leaf_rows)

    nodes = (
        valid_df.withColumn("shard", pmod(xxhash64("id"), lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(
            build_shard,
            "shard long, node long, least_id long, lower array<long>, upper array<long>, "
            "ids array<long>, vectors array<array<long>>",
        )
    )
    return KDForest(materialize(nodes), num_shards)


def top_k(
    forest: KDForest,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    *,
    metric: str = INNER_PRODUCT,
    skip_own_id: bool = True,
    block_queries: int = 16_384,
) -> DataFrame:
    """Return up to k best matches per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the inner product or the negative squared Euclidean distance. It is exact, but
    clamped to the range of a long. Ties go to the smaller id. Queries are filtered and padded like
    indexed rows, and duplicate queries each get their own results. Other columns are ignored.
    """
    if k < 1 or metric not in (INNER_PRODUCT, EUCLIDEAN):
        raise ValueError(
            f"k must be positive and the metric {INNER_PRODUCT} or {EUCLIDEAN}"
        )
    valid_df = _filter_valid_vectors(queries, id_column, vector_column)
    query_df = materialize(valid_df.withColumn("query", monotonically_increasing_id()))
    num_blocks = max(1, math.ceil(query_df.count() / block_queries))
    query_df = query_df.withColumn("block", pmod(xxhash64("query"), lit(num_blocks)))
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )

    def search_shard(tree: pa.Table, block: pa.Table) -> pa.Table:
        return _search_tree(tree, block, k, metric, skip_own_id)

    zero = lit(0).cast("long")
    top_df = query_df.select("query", "id", zero, zero, lit(0)).limit(0)
    top_df = top_df.toDF("query", "query_id", "vec_id", "score", "rank")
    first_shard = 0
    while first_shard < forest.shards:
        last_shard = min(max(1, first_shard * _WAVE_GROWTH), forest.shards) - 1
        trees_df = forest.nodes.filter(col("shard").between(first_shard, last_shard))
        cutoff_df = top_df.filter(col("rank") == k).select("query", "vec_id", "score")
        bounded_df = query_df.join(cutoff_df, "query", "left").withColumn(
            "shard", _explode_range(first_shard, last_shard)
        )
        candidates_df = (
            trees_df.withColumn("block", _explode_range(0, num_blocks - 1))
            .groupBy("shard", "block")
            .cogroup(bounded_df.groupBy("shard", "block"))
            .applyInArrow(
                search_shard, "query long, query_id long, vec_id long, score long"
            )
        )
        ranked_df = (
            top_df.drop("rank").unionByName(candidates_df).withColumn("rank", rank)
        )
        top_df = materialize(ranked_df.filter(col("rank") <= k))
        first_shard = last_shard + 1
    return top_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    typed_df = rows.select(
        col(id_column).cast("long"), col(vector_column).cast("array<long>")
    )
    has_no_nulls = forall("vector", lambda component: component.isNotNull())
    return typed_df.toDF("id", "vector").filter(col("id").isNotNull() & has_no_nulls)


def _explode_range(first: int, last: int) -> Column:
    return explode(sequence(lit(first).cast("long"), lit(last).cast("long")))


def _max_dimension(vectors: pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(vectors)).as_py() or 1


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        flatten_lists(vectors)
    )
    return matrix


def _vectors(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _build_tree(shard: pa.Table, leaf_rows: int) -> pa.Table:
    ids = shard["id"].to_numpy()
    points = _to_matrix(shard["vector"], _max_dimension(shard["vector"]))
    nodes, stack = [], [(0, np.arange(len(ids)))]
    while stack:
        node, indices = stack.pop()
        lower = points[indices].min(axis=0)
        upper = points[indices].max(axis=0)
        is_leaf = len(indices) <= max(leaf_rows, 1)
        nodes.append(
            (
                node,
                ids[indices].min(),
                lower,
                upper,
                indices if is_leaf else indices[:0],
            )
        )
        if not is_leaf:
            axis = np.argmax(upper.astype(np.float64) - lower)
            sorted_indices = indices[np.lexsort((ids[indices], points[indices, axis]))]
            stack += zip(
                (2 * node + 1, 2 * node + 2), np.array_split(sorted_indices, 2)
            )
    node_ids, min_ids, lower_bounds, upper_bounds, indices_per_node = zip(*nodes)
    sizes = [len(indices) for indices in indices_per_node]
    leaf_order = np.concatenate(indices_per_node)
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(nodes)),
            "node": np.array(node_ids),
            "least_id": np.array(min_ids),
            "lower": _vectors(np.array(lower_bounds)),
            "upper": _vectors(np.array(upper_bounds)),
            "ids": to_list_array(ids[leaf_order], sizes),
            "vectors": to_list_array(_vectors(points[leaf_order]), sizes),
        }
    )


class _Scorer:
    """Computes exact scores and their upper bounds for a block of queries."""

    def __init__(self, queries: np.ndarray, points: np.ndarray, metric: str) -> None:
        self._whole = queries
        self._real = queries.astype(np.float64)
        self._metric = metric
        magnitude = sum(
            np.abs(matrix.astype(np.float64)).max(initial=0)
            for matrix in (queries, points)
        )
        max_abs_score = queries.shape[1] * magnitude * magnitude
        # Doubles represent all integers below 2**53 exactly. Beyond that, use Python ints.
        self._in_doubles = max_abs_score < 2**53
        self._slack = 0.0 if self._in_doubles else max_abs_score * 1e-9

    def bounds(
        self, query_idx: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        queries = self._real[query_idx]
        if self._metric == INNER_PRODUCT:
            terms = np.maximum(queries * lower, queries * upper)
        else:
            terms = -np.square(queries - np.clip(queries, lower, upper))
        return np.maximum(terms.sum(axis=1), _NO_SCORE) + self._slack

    def scores(self, query_idx: np.ndarray, points: np.ndarray) -> np.ndarray:
        queries = (
            self._real[query_idx]
            if self._in_doubles
            else self._whole[query_idx].astype(object)
        )
        points = points.astype(queries.dtype)
        scores = queries @ points.T
        if self._metric == EUCLIDEAN:
            scores = (
                2 * scores - (queries**2).sum(axis=1)[:, None] - (points**2).sum(axis=1)
            )
        return np.clip(scores, -_LONG_MAX, _LONG_MAX).astype(np.int64)


def _outranks(
    score: np.ndarray, key: np.ndarray, other_score: np.ndarray, other_key: np.ndarray
) -> np.ndarray:
    return (score > other_score) | ((score == other_score) & (key < other_key))


def _search_tree(
    tree: pa.Table, block: pa.Table, k: int, metric: str, skip_own_id: bool
) -> pa.Table:
    dim = max(_max_dimension(tree["lower"]), _max_dimension(block["vector"]))
    lower = _to_matrix(tree["lower"], dim)
    upper = _to_matrix(tree["upper"], dim)
    ids = flatten_lists(tree["ids"])
    points = _to_matrix(pc.list_flatten(tree["vectors"]), dim)
    offsets = lengths_to_offsets(pc.list_value_length(tree["ids"]).to_numpy())
    row_by_node = {node: row for row, node in enumerate(tree["node"].to_pylist())}
    min_ids = tree["least_id"].to_numpy()
    query_ids = block["id"].to_numpy()
    scorer = _Scorer(_to_matrix(block["vector"], dim), points, metric)

    # Initialize all k slots with the kth result from the previous rounds.
    cutoff = block["score"].fill_null(_NO_SCORE).to_numpy()[:, None]
    cutoff_id = block["vec_id"].fill_null(_NO_SCORE).to_numpy()[:, None]
    top_scores = np.repeat(cutoff, k, axis=1)
    top_ids = np.repeat(cutoff_id, k, axis=1)
    frontier = []

    def can_improve(row: int, query_idx: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return _outranks(
            bounds, min_ids[row], top_scores[query_idx, -1], top_ids[query_idx, -1]
        )

    def enqueue_node(node: int, query_idx: np.ndarray) -> None:
        bounds = scorer.bounds(
            query_idx, lower[row_by_node[node]], upper[row_by_node[node]]
        )
        if (mask := can_improve(row_by_node[node], query_idx, bounds)).any():
            heapq.heappush(
                frontier, (-bounds[mask].max(), node, query_idx[mask], bounds[mask])
            )

    def scan_leaf(leaf: slice, query_idx: np.ndarray) -> None:
        scores = scorer.scores(query_idx, points[leaf])
        if skip_own_id:
            scores[query_ids[query_idx, None] == ids[leaf]] = _NO_SCORE
        improved = _outranks(
            scores, ids[leaf], top_scores[query_idx, -1:], top_ids[query_idx, -1:]
        ).any(axis=1)
        query_idx = query_idx[improved]
        merged_scores = np.hstack([top_scores[query_idx], scores[improved]])
        merged_ids = np.hstack(
            [top_ids[query_idx], np.tile(ids[leaf], (len(query_idx), 1))]
        )
        order = np.lexsort((merged_ids, ~merged_scores))[:, :k]
        top_scores[query_idx], top_ids[query_idx] = (
            np.take_along_axis(a, order, 1) for a in (merged_scores, merged_ids)
        )

    if row_by_node:
        enqueue_node(0, np.arange(len(block)))
    while frontier:
        _, node, query_idx, bounds = heapq.heappop(frontier)
        row = row_by_node[node]
        query_idx = query_idx[can_improve(row, query_idx, bounds)]
        if offsets[row] < offsets[row + 1]:
            scan_leaf(slice(offsets[row], offsets[row + 1]), query_idx)
        else:
            enqueue_node(2 * node + 1, query_idx)
            enqueue_node(2 * node + 2, query_idx)

    query_rows, slots = np.nonzero(_outranks(top_scores, top_ids, cutoff, cutoff_id))
    return pa.table(
        {
            "query": block["query"].to_numpy()[query_rows],
            "query_id": query_ids[query_rows],
            "vec_id": top_ids[query_rows, slots],
            "score": top_scores[query_rows, slots],
        }
    )
