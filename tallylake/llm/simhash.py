"""Near-duplicate detection by SimHash (Charikar 2002).

Texts are scanned once to compute their fingerprints. A partial aggregation deduplicates identical
fingerprints, so any number of exact duplicates contributes a single key to the trie join that finds
edges between similar fingerprints. Clusters are the connected components of those edges.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    row_number,
    struct,
    xxhash64,
)

from tallylake.llm.batches import limit_arrow_batch_size
from tallylake.llm.columns import pack_columns, sanitize_text, unpack_columns
from tallylake.llm.trie_join import find_hamming_edges
from tallylake.operators.components import connected_components
from tallylake.operators.joins import salted_lookup
from tallylake.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A to Z are lowercased. Shingles are joined with
    spaces and weighted by frequency. A text shorter than `shingle_words` forms a single shingle.
    Null texts and texts with no words have the fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    return simhash(sanitize_text(text).cast("binary"))


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its cluster's minimum id).

    Rows share a cluster if their fingerprints are connected by edges with a Hamming distance of at
    most `max_distance`. Null texts and texts with no words all share one cluster. Clustering uses
    only the text, so rows with null or duplicate ids are included; ``component_id`` is null if all
    ids in the cluster are null. Other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    fingerprint_col = fingerprint(text_column, shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(col(id_column).alias("doc_id"), fingerprint_col)
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        find_hamming_edges(distinct.select("fingerprint"), max_distance)
    )
    with_roots = materialize(
        distinct.join(
            roots.toDF("fingerprint", "root"), "fingerprint", "left"
        ).withColumn("root", coalesce("root", "fingerprint"))
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    with_component_ids = salted_lookup(
        with_roots, component_ids, ["root"], spread_by=["fingerprint"]
    )
    clusters = with_component_ids.select("fingerprint", "component_id")
    return salted_lookup(fingerprints, clusters, ["fingerprint"], spread_by=["doc_id"])


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per cluster, unchanged: the one with the smallest id, nulls last.

    Ties are broken by a hash of the row's content, so the result is deterministic.
    """
    # This key matches a row even if its id is null or duplicated, and sorts by id with nulls last.
    row_key = struct(isnull(id_column), id_column, xxhash64(text_column))
    keyed = pack_columns(
        docs, doc_id=row_key, text=col(text_column), key=row_key.cast("string")
    )
    clusters = cluster_near_duplicates(
        keyed, shingle_words=shingle_words, max_distance=max_distance
    )
    canonical_keys = clusters.select(
        col("component_id").cast("string").alias("key")
    ).distinct()
    # A plain join key and an inner join let the window reuse the join's shuffle of the texts.
    canonical_rows = keyed.select("row", "key").join(materialize(canonical_keys), "key")
    window = Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
    return unpack_columns(
        canonical_rows.withColumn("copy", row_number().over(window)).filter("copy = 1")
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, _SEED) for shingle in shingles], "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )
