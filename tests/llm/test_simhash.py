import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col

from tallylake.llm import queries, simhash
from tallylake.llm.trie_join import find_hamming_edges
from tests.comparison import get_physical_plan
from tests.llm import corpus
from tests.llm.corpus import to_multiset, frame, prose


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, 1)) if words else ()
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts
    ]
    bit_counts = [
        int((np.array(hashes, np.uint64) >> np.uint64(bit) & 1).sum())
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(keys, edges) -> dict[int, frozenset]:
    components = {key: frozenset([key]) for key in keys}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def brute_force_components(keys, max_distance: int) -> dict[int, frozenset]:
    return find_connected_components(
        keys, ((a, b) for a in keys for b in keys if distance(a, b) <= max_distance)
    )


def generate_random_walk_keys(
    seed: int, num_walks: int, walk_length: int, max_bit_flips: int, bits: int = 64
) -> set[int]:
    """Generate keys from random walks, flipping up to `max_bit_flips` of the lowest `bits` bits per step."""
    rng, keys = random.Random(seed), set()
    for _ in range(num_walks):
        key = rng.getrandbits(bits)
        for _ in range(walk_length):
            key ^= sum(
                1 << bit
                for bit in rng.sample(range(bits), rng.randint(1, max_bit_flips))
            )
            keys.add(key - 2**63)
    return keys


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 7])
def test_trie_join_components_match_brute_force(spark, max_distance):
    keys = (
        generate_random_walk_keys(1, 250, 4, max_distance + 1)
        | generate_random_walk_keys(2, 30, 5, 3, bits=24)
        | {0, -1, 1, 2**63 - 1}
    )
    edges = find_hamming_edges(
        frame(spark, zip(keys), "key long"), max_distance
    ).collect()
    assert find_connected_components(keys, edges) == brute_force_components(
        keys, max_distance
    )


def test_splitting_large_trie_nodes_across_tasks_preserves_components(spark):
    keys = generate_random_walk_keys(3, 150, 3, 6, bits=48) | generate_random_walk_keys(
        4, 40, 3, 5
    )
    edges = find_hamming_edges(
        frame(spark, zip(keys), "key long"), 4, task_keys=40
    ).collect()
    assert find_connected_components(keys, edges) == brute_force_components(keys, 4)


def test_dense_cluster_produces_few_edges_per_key(spark):
    keys_df = spark.range(1 << 15).select((col("id") * 1024).alias("key"))
    edges = find_hamming_edges(keys_df, 4).toArrow()
    assert len(edges) < 5 * (1 << 15)
    assert len({*edges["one"].to_pylist(), *edges["other"].to_pylist()}) == 1 << 15


def test_assigns_fingerprints_and_clusters_to_edge_case_rows(shuffling_spark):
    rows = [
        *corpus.EDGE_CASE_ROWS,
        (20, prose(1, 69_900)),
        (21, "two\twords"),
        (22, "a b c d e"),
    ]
    docs = corpus.add_colliding_columns(frame(shuffling_spark, rows))
    actual = simhash.cluster_near_duplicates(docs).collect()
    canonical_ids = {1: 0, 2: 0, 20: 9, 21: 4}
    expected = [
        (doc_id, fingerprint(text), canonical_ids.get(doc_id, doc_id))
        for doc_id, text in rows
    ]
    assert to_multiset(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual
    ) == to_multiset(expected)


def test_deduplication_keeps_one_row_per_cluster(shuffling_spark):
    duplicates = [
        (None, "again " * 50),
        (None, prose(3, 30)),
        *((50 + i, "ONE") for i in range(200)),
    ]
    docs = corpus.add_colliding_columns(
        frame(shuffling_spark, [*corpus.EDGE_CASE_ROWS, *duplicates])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert (
        deduplicated_df.columns == docs.columns
        and get_physical_plan(deduplicated_df).count("Exchange") == 2
    )
    expected = {row for row in corpus.EDGE_CASE_ROWS if row[0] not in (1, 2)}
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected
    )


def test_empty_input_produces_no_clusters(spark):
    assert simhash.cluster_near_duplicates(frame(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    docs = pq.read_table(f"{corpus.get_sample_folder()}/documents.parquet").sort_by(
        "doc_id"
    )
    fingerprints = {doc["doc_id"]: fingerprint(doc["text"]) for doc in docs.to_pylist()}
    components = brute_force_components(set(fingerprints.values()), 4)
    component_ids = {}
    expected = [
        (doc_id, f"{fp:016x}", component_ids.setdefault(components[fp], doc_id))
        for doc_id, fp in fingerprints.items()
    ]
    assert to_multiset(
        queries.near_duplicates(spark, corpus.get_sample_folder())
    ) == to_multiset(expected)
