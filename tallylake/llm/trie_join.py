"""Find edges between 64-bit keys within a Hamming distance using a binary trie self-join.

The join traverses node pairs from the root down. A pair's distance is the number of bits in which
its two nodes differ so far; a pair that exceeds the distance budget is pruned with its descendants.

Allowing the full budget d from the first bit would leave far too many candidate pairs. Instead, the
bits are split into d + 1 blocks, with one trie for each cyclic rotation of the blocks. For any two
keys within distance d, some rotation has fewer than j differing bits in its first j blocks, for
every j (the pigeonring principle; Qin and Xiao 2018). The budget can therefore start at 0 and grow
by one per block without missing an edge.

Spark traverses the upper levels of the tries with joins while a node pair has too many keys for one
task. Tasks resolve the small pairs locally and return a spanning forest of the matches, so a dense
cluster yields about as many edges as it has keys.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from tallylake.operators.joins import salted_lookup
from tallylake.sizing import get_shuffle_partitions
from tallylake.sources.scratch import materialize

_BITS = 64
_STRIDE = 4
_PAIR_BATCH_SIZE = 1 << 14
_PAIR_KEYS = ("trie", "low", "high")
_ALL_BITS = ~np.uint64(0)


def find_hamming_edges(
    keys: DataFrame, max_distance: int, task_keys: int = 200_000
) -> DataFrame:
    """Return edges (``one``, ``other``) spanning the components of keys within `max_distance`.

    The edges give exactly the same connected components as all pairs within that distance would.
    `keys` must be one column of distinct, non-null longs. `task_keys` is the maximum number of keys
    in a node pair that is resolved in a single task, and the approximate total per task.
    """
    if not 0 <= max_distance < _BITS or task_keys < 2:
        raise ValueError("max_distance must be from 0 to 63, and task_keys at least 2")
    num_tries = max_distance + 1
    key = col(keys.columns[0])
    rotated_keys = [
        shiftleft(key, start).bitwiseOR(shiftrightunsigned(key, _BITS - start))
        for start in (
            _block_start(trie_index, num_tries) for trie_index in range(num_tries)
        )
    ]
    # Each member row records that the key's node at the current depth is paired with `partner`.
    depth, small_pairs = _BITS // num_tries, []
    members = keys.select(posexplode(array(*rotated_keys)).alias("trie", "key"))
    members = members.withColumn("partner", _key_prefix(depth))
    while True:
        prefixes = _key_prefix(depth), col("partner")
        paired = members.withColumns(
            {"low": least(*prefixes), "high": greatest(*prefixes), "depth": lit(depth)}
        )
        large_pairs = materialize(
            paired.groupBy(*_PAIR_KEYS).count().filter(col("count") > task_keys)
        )
        if large_pairs.isEmpty():
            small_pairs.append(paired)
            break
        with_counts = materialize(
            salted_lookup(paired, large_pairs, _PAIR_KEYS, "left", spread_by=["key"])
        )
        small_pairs.append(with_counts.filter("count IS NULL").drop("count"))
        members, depth = _expand_node_pairs(
            with_counts.filter("count IS NOT NULL"), depth, num_tries
        )

    def resolve_group(group: pa.Table) -> pa.Table:
        return _resolve_pairs_locally(group, num_tries)

    all_members = reduce(DataFrame.unionByName, small_pairs)
    num_tasks = max(
        2 * get_shuffle_partitions(keys.sparkSession), all_members.count() / task_keys
    )
    bucket = pmod(xxhash64(*_PAIR_KEYS), lit(math.ceil(num_tasks / num_tries))).alias(
        "lot"
    )
    grouped = all_members.select("trie", bucket, "key", "partner", "depth").groupBy(
        "trie", "lot"
    )
    return grouped.applyInArrow(resolve_group, "one long, other long")


def _block_start(block_index: int, num_blocks: int) -> int:
    return block_index * _BITS // num_blocks


def _block_ends(trie_index: int, num_tries: int) -> list[int]:
    """Return the depths up to which a trie allows zero differing bits, one bit, and so on."""
    return [
        _block_start(trie_index + j, num_tries) - _block_start(trie_index, num_tries)
        for j in range(1, num_tries + 1)
    ]


def _key_prefix(depth: int) -> Column:
    return col("key").bitwiseAND(lit(-1 << (_BITS - depth)).cast("long"))


def _expand_node_pairs(
    members: DataFrame, depth: int, num_tries: int
) -> tuple[DataFrame, int]:
    """Expand node pairs into the descendant pairs that stay within the distance budget."""
    next_depth = min(depth + _STRIDE, _BITS)
    children = members.select(
        "trie",
        _key_prefix(depth).alias("partner"),
        _key_prefix(next_depth).alias("child"),
    )
    budgets = [
        sum(end < next_depth for end in _block_ends(i, num_tries))
        for i in range(num_tries)
    ]
    distance = bit_count(_key_prefix(next_depth).bitwiseXOR(col("child")))
    paired = salted_lookup(
        members.select("trie", "key", "partner"),
        materialize(children.distinct()),
        ["trie", "partner"],
        where=distance <= lit(budgets)[col("trie")],
        spread_by=["key"],
    )
    return (
        materialize(paired.select("trie", "key", col("child").alias("partner"))),
        next_depth,
    )


def _resolve_pairs_locally(members: pa.Table, num_tries: int) -> pa.Table:
    trie_index = members["trie"][0].as_py()
    member_keys, partners = (
        members[name].to_numpy().view(np.uint64) for name in ("key", "partner")
    )
    suffix_mask = _ALL_BITS >> members["depth"].to_numpy().astype(np.uint64)
    keys = np.unique(member_keys)
    # A node is a range of the sorted keys. Use only its first key so each pair is listed once.
    is_first = member_keys == keys[np.searchsorted(keys, member_keys & ~suffix_mask)]
    selected = is_first & (member_keys & ~suffix_mask <= partners)
    prefixes = np.concatenate([member_keys[selected], partners[selected]])
    suffix_mask = np.tile(suffix_mask[selected], 2)
    starts = np.searchsorted(keys, prefixes & ~suffix_mask)
    stops = np.searchsorted(keys, prefixes | suffix_mask, "right")
    root_ranges, pairs = np.unique(
        np.stack([starts, stops]), axis=1, return_inverse=True
    )
    labels = _Subtries(keys, *root_ranges).connect(
        pairs.reshape(2, -1), _block_ends(trie_index, num_tries)
    )

    rotation = np.uint64(_block_start(trie_index, num_tries))
    original_keys = (keys >> rotation | keys << (np.uint64(_BITS) - rotation)).view(
        np.int64
    )
    is_non_root = labels != np.arange(len(keys))
    return pa.table(
        {"one": original_keys[is_non_root], "other": original_keys[labels[is_non_root]]}
    )


class _Subtries:
    """Path-compressed tries over ranges of ascending keys, stored as one array per node field.

    The input ranges are the root nodes and are numbered first. A node's right child directly follows
    its `left` child. `fixed` is a mask of the bits on which all of a node's keys agree: its prefix
    and any other shared bits.
    """

    def __init__(self, keys: np.ndarray, start: np.ndarray, stop: np.ndarray) -> None:
        levels, num_nodes = [], 0
        while len(start):
            num_nodes += len(start)
            is_internal = stop - start > 1
            levels.append(
                (
                    start,
                    stop,
                    np.where(
                        is_internal, num_nodes + 2 * np.cumsum(is_internal) - 2, -1
                    ),
                )
            )
            start = start[is_internal]
            stop = stop[is_internal]
            suffix_mask = keys[start] ^ keys[stop - 1]
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> np.uint64(shift)
            split = np.searchsorted(
                keys, keys[start] | suffix_mask >> np.uint64(1), "right"
            )
            start = np.ravel([start, split], "F")
            stop = np.ravel([split, stop], "F")
        self.keys = keys
        self.start, self.stop, self.left = map(np.concatenate, zip(*levels))
        self.value = keys[self.start]
        self.fixed = np.full(num_nodes, _ALL_BITS)
        for *_, left in reversed(levels):
            num_nodes -= len(left)
            parent = num_nodes + np.flatnonzero(left >= 0)
            left = left[left >= 0]
            matching_bits = ~(self.value[left] ^ self.value[left + 1])
            self.fixed[parent] = self.fixed[left] & self.fixed[left + 1] & matching_bits

    def connect(self, pairs: np.ndarray, block_ends: list[int]) -> np.ndarray:
        """Traverse the pairs depth-first and return the smallest index in each key's component."""
        prefix_masks = [_ALL_BITS << np.uint64(_BITS - end) for end in block_ends]
        labels = np.arange(len(self.keys))
        component = self._components(labels)
        stack = [pairs]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > _PAIR_BATCH_SIZE:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            a, b = pairs
            differing_bits = (
                (self.value[a] ^ self.value[b]) & self.fixed[a] & self.fixed[b]
            )
            is_candidate = (component[a] != component[b]) | (component[a] < 0)
            for budget, prefix_mask in enumerate(prefix_masks):
                is_candidate &= np.bitwise_count(differing_bits & prefix_mask) <= budget
            a, b = a[is_candidate], b[is_candidate]
            is_leaf_pair = (self.left[a] < 0) & (self.left[b] < 0)
            if is_leaf_pair.any():
                labels = _union_sets(
                    labels, self.start[a[is_leaf_pair]], self.start[b[is_leaf_pair]]
                )
                component = self._components(labels)
            if not is_leaf_pair.all():
                stack.append(self._child_pairs(a[~is_leaf_pair], b[~is_leaf_pair]))
        return labels

    def _components(self, labels: np.ndarray) -> np.ndarray:
        """Return each node's component, or -1 if its keys span several components.

        Edges within a component are redundant, so node pairs in the same one can be pruned.
        """
        run_ids = np.cumsum(np.diff(labels, prepend=-1) != 0)
        return np.where(
            run_ids[self.start] == run_ids[self.stop - 1], labels[self.start], -1
        )

    def _child_pairs(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Split the larger node of each pair; a node paired with itself gives three pairs."""
        child, a, b = self.left[a[a == b]], a[a != b], b[a != b]
        a_is_larger = self.stop[a] - self.start[a] >= self.stop[b] - self.start[b]
        left = self.left[np.where(a_is_larger, a, b)]
        smaller = np.where(a_is_larger, b, a)
        return np.hstack(
            [
                [child, child],
                [child, child + 1],
                [child + 1, child + 1],
                [left, smaller],
                [left + 1, smaller],
            ]
        )


def _union_sets(parents: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the union-find sets joined by each edge. Each index points to its set's minimum."""
    while (parents[src] != parents[dst]).any():
        roots = parents[src], parents[dst]
        np.minimum.at(parents, np.maximum(*roots), np.minimum(*roots))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    return parents
