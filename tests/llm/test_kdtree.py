import math
import random
from itertools import zip_longest

import pyarrow as pa
import pytest

from tallylake.llm import kdtree, queries, statements
from tests.comparison import QueryResult
from tests.llm import corpus
from tests.llm.corpus import to_multiset, frame

VECTORS_DDL = "vec_id long, vector array<long>"
METRICS = [kdtree.INNER_PRODUCT, kdtree.EUCLIDEAN]


def generate_random_vectors(count: int, dimensions: int, max_abs: int) -> list[tuple]:
    rng = random.Random(count)
    return [
        (n, [rng.randint(-max_abs, max_abs) for _ in range(dimensions)])
        for n in range(count)
    ]


def brute_force_knn(
    rows: list[tuple], query_rows: list[tuple], k: int, metric: str
) -> list[tuple]:
    def filter_valid(vectors: list[tuple]) -> list[tuple]:
        return [
            (vec_id, v)
            for vec_id, v in vectors
            if None not in (vec_id, v) and None not in v
        ]

    def score(a: list[int], b: list[int]) -> int:
        pairs = zip_longest(a, b, fillvalue=0)
        exact = sum(
            x * y if metric == kdtree.INNER_PRODUCT else -((x - y) ** 2)
            for x, y in pairs
        )
        return max(1 - 2**63, min(exact, 2**63 - 1))

    expected = []
    for query_id, vector in filter_valid(query_rows):
        ranked = sorted(
            (-score(vector, v), vec_id)
            for vec_id, v in filter_valid(rows)
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -s)
            for rank, (s, vec_id) in enumerate(ranked[:k], 1)
        ]
    return expected


def assert_matches_brute_force(
    spark, rows, query_rows, k, metric, **build_options
) -> None:
    forest = kdtree.build_forest(
        corpus.add_colliding_columns(frame(spark, rows, VECTORS_DDL)), **build_options
    )
    query_df = corpus.add_colliding_columns(frame(spark, query_rows, VECTORS_DDL))
    actual = kdtree.top_k(forest, query_df, k, metric=metric, block_queries=16)
    assert to_multiset(actual) == to_multiset(
        brute_force_knn(rows, query_rows, k, metric)
    )


@pytest.mark.parametrize("metric", METRICS)
def test_top_k_handles_ties_across_shards_and_blocks(shuffling_spark, metric):
    rows = [
        (vec_id, [2, 2, 2] if vec_id % 3 == 0 else v)
        for vec_id, v in generate_random_vectors(900, 3, 3)
    ]
    assert_matches_brute_force(
        shuffling_spark, rows, rows[::23], 10, metric, shard_rows=90, leaf_rows=4
    )


@pytest.mark.parametrize("metric", METRICS)
def test_top_k_handles_edge_cases_and_scores_beyond_double_precision(spark, metric):
    extreme_rows = [
        *((20 + n, [2**31, n + 1]) for n in range(3)),
        (23, [2**62, 0]),
        (24, [-(2**63)]),
    ]
    edge_cases = [
        (30, None),
        (31, [1, None]),
        (None, [1, 1]),
        (32, []),
        (33, [5]),
        (34, [1, 2, 3, 4]),
    ]
    rows = [*generate_random_vectors(12, 2, 9), *extreme_rows, *edge_cases, (33, [5])]
    assert_matches_brute_force(
        spark, rows, [*rows, (99, [1] * 9)], 6, metric, shard_rows=4, leaf_rows=2
    )


@pytest.mark.parametrize(("indexed", "asked"), [(0, 2), (3, 0), (1, 1), (3, 3)])
def test_top_k_handles_fewer_than_k_rows(spark, indexed, asked):
    assert_matches_brute_force(
        spark,
        generate_random_vectors(indexed, 2, 5),
        generate_random_vectors(asked, 2, 5),
        10,
        kdtree.INNER_PRODUCT,
    )


def test_bounding_boxes_and_prior_kth_score_prune_most_leaves(spark, monkeypatch):
    tree = kdtree.build_forest(
        frame(spark, generate_random_vectors(4096, 2, 10_000), VECTORS_DDL),
        leaf_rows=16,
    )
    nodes = tree.nodes.toArrow()
    scanned = []
    original_scores = kdtree._Scorer.scores
    monkeypatch.setattr(
        kdtree._Scorer,
        "scores",
        lambda *args: scanned.append(1) or original_scores(*args),
    )

    def count_scanned_leaves(kth_score: int | None) -> int:
        threshold = pa.array([kth_score], pa.int64())
        block = {
            "query": [0],
            "id": [-1],
            "vector": [[70, 90]],
            "score": threshold,
            "vec_id": threshold,
        }
        scanned.clear()
        kdtree._search_tree(nodes, pa.table(block), 10, kdtree.EUCLIDEAN, True)
        return len(scanned)

    assert count_scanned_leaves(-4) < count_scanned_leaves(None) <= 8


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [0.5, -0.0001, 0.9999, 3e38, None, math.nan, math.inf, -math.inf]
    quantized_df = frame(spark, [(values,), (None,)], "v array<float>").select(
        kdtree.quantize("v")
    )
    assert [row[0] for row in quantized_df.collect()] == [
        [512, -1, 1023, 2**63 - 1, *[None] * 4],
        None,
    ]


def test_query_matches_reference_sql(spark):
    folder = corpus.get_sample_folder()
    answer = QueryResult.of(queries.nearest_vectors(spark, folder), folder)
    answer.assert_equals(statements.NEAREST_VECTORS_SQL)
