"""Bottom-k MinHash sketches: the k smallest hashes of a text's word shingles (Broder 1997).

A sketch is an ascending ``array<long>``. A sketch with fewer than k hashes covers every shingle, so
its estimates are exact; otherwise the error shrinks with the square root of k. Sketches can be
merged to get the sketch of a union. This module uses only Spark's built-in functions.

Null texts and texts with no words produce an empty sketch, and a null sketch is treated as empty. A
text shorter than the shingle size forms a single shingle. Duplicate shingles count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallylake.llm.columns import eval_once, pack_columns, unpack_columns, split_words

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a case-sensitive sketch of the full text, treating all whitespace as equivalent."""

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        hashes = transform(
            starts,
            lambda start: xxhash64(
                *(get(words, start + i) for i in range(shingle_words))
            ),
        )
        return _empty_if_null(when(size(words) > 0, hashes))

    word_hashes = transform(split_words(text), lambda word: xxhash64(word))
    return _bottom_k(array_distinct(eval_once(word_hashes, hash_shingles)), k)


def merge_sketches(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Merge two sketches into the sketch of the union of their shingles.

    For two chunks that overlap by ``shingle_words - 1`` words, this is the sketch of the full text.
    """
    return _bottom_k(array_union(_empty_if_null(left), _empty_if_null(right)), k)


def merge_sketches_by_key(
    df: DataFrame, keys: Sequence[str], column: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge all sketches for each key, returning one row per key, including null keys.

    For k up to 1,000, Spark keeps only a key's k smallest hashes in each task before the shuffle,
    so a key can have any number of sketches.
    """
    hashes = df.select(struct(*keys).alias("key"), explode_outer(column).alias("hash"))
    rank = row_number().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    smallest_hashes = (
        hashes.distinct().withColumn("place", rank).filter(col("place") <= k)
    )
    merged = smallest_hashes.groupBy("key").agg(
        sort_array(collect_list("hash")).alias("merged")
    )
    return merged.select("key.*", col("merged").alias(column))


def estimate_jaccard(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles. Returns 1 if both are empty."""
    intersection = array_intersect(_empty_if_null(left), _empty_if_null(right))
    return coalesce(
        _overlap_ratio(merge_sketches(left, right, k), intersection), lit(1.0)
    )


def estimate_containment(
    query: Column | str, reference: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of `query`'s shingles found in `reference`; 1 if `query` is empty.

    Only hashes within the range covered by the `reference` sketch can be compared. The result is
    null if the query text is so much smaller that none of its hashes fall in that range.
    """
    query, reference = _empty_if_null(query), _empty_if_null(reference)
    hashes_in_range = eval_once(
        get(reference, k - 1),
        lambda cutoff: F.filter(query, lambda h: cutoff.isNull() | (h <= cutoff)),
    )
    return when(size(query) == 0, 1.0).otherwise(
        _overlap_ratio(hashes_in_range, reference)
    )


def distinct_shingles(hashes: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the distinct shingle count as k - 1 divided by the kth hash normalized to [0, 1]."""
    hashes = _empty_if_null(hashes)
    normalized_hash = get(hashes, k - 1) / float(1 << 64) + 0.5
    return coalesce(
        try_divide(lit(k - 1), normalized_hash), size(hashes).cast("double")
    )


def compare_versions(
    docs: DataFrame,
    version_columns: Sequence[str],
    text_column: str = "text",
    *,
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Sketch each row's text and compare it with the texts in `version_columns`.

    Adds the text's ``sketch`` and ``distinct_shingles`` and, for each version, ``<version>_sketch``,
    ``near_<version>`` (Jaccard similarity) and ``contained_in_<version>`` (the fraction of the text
    found in that version). Rows are processed independently, including duplicates. Existing columns
    with these names are overwritten.
    """
    version_sketches = {
        f"other_{i}": sketch(name, k, shingle_words)
        for i, name in enumerate(version_columns)
    }
    sketched = pack_columns(
        docs, own=sketch(text_column, k, shingle_words), **version_sketches
    )
    results = {"sketch": col("own"), "distinct_shingles": distinct_shingles("own", k)}
    for name, sketch_column in zip(version_columns, version_sketches):
        results[f"{name}_sketch"] = col(sketch_column)
        results[f"near_{name}"] = estimate_jaccard("own", sketch_column, k)
        results[f"contained_in_{name}"] = estimate_containment("own", sketch_column, k)
    return unpack_columns(sketched, **results)


def sketch_to_hex(hashes: Column | str) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    hex_hashes = transform(_empty_if_null(hashes), lambda h: lpad(F.hex(h), 16, "0"))
    return lower(array_join(hex_hashes, ""))


def _bottom_k(distinct_hashes: Column, k: int) -> Column:
    if k < 2:
        raise ValueError("a sketch needs room for at least two hashes")
    return F.slice(sort_array(distinct_hashes), 1, k)


def _overlap_ratio(sample: Column, reference: Column) -> Column:
    return eval_once(
        sample, lambda s: try_divide(size(array_intersect(s, reference)), size(s))
    )


def _empty_if_null(hashes: Column | str) -> Column:
    return coalesce(hashes, array().cast("array<long>"))
