"""Skew-tolerant lookup joins that check the size of a table before broadcasting it."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from tallylake.sizing import fits_broadcast, fits_per_partition
from tallylake.sources.scratch import materialize

# Maximum number of key hashes to broadcast for a prefilter: 4 MB at eight bytes each.
SIEVE_CAPACITY = 500_000
# Number of hash buckets used to detect key skew.
_NUM_BUCKETS = 2048


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table that has one row per key, or at most a few.

    The join is null-safe. Filter null keys out of the table if they should not match.

    The table is broadcast if it passes `fits_broadcast`. Otherwise both sides are shuffled and
    adaptive query execution (AQE) splits skewed partitions by byte size. Spark only does this when
    the join reads directly from its own two shuffles. That is not true of a plain equi-join next
    to an aggregation on the same key, but it is of a null-safe join, which partitions by its own
    expressions.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    lookup_df = table.withColumnsRenamed(aliases)
    if fits_broadcast(table):
        lookup_df = broadcast(lookup_df)
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    if where is not None:
        condition.append(where)
    return rows.join(lookup_df, condition, how).drop(*aliases.values())


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    *,
    spread_by: Sequence[str],
    origin: DataFrame | None = None,
) -> DataFrame:
    """Like `lookup`, but splitting hot keys by their rows instead of their bytes.

    Narrow rows of one key compress so well that adaptive execution overlooks them. So, unless the
    table is broadcast, the rows are first counted per bucket of keys, which is cheap if they come
    straight from Parquet; otherwise name their `origin`, to be counted instead. Each crowded bucket
    is cut into pieces by the `spread_by` columns and its entries are copied to every piece, which
    adds about half of the table at most.
    """
    if fits_broadcast(table):
        return lookup(rows, table, keys, how, where)
    if fits_per_partition(table):
        # A shuffled hash join avoids sorting, but unlike a sort-merge join it cannot spill to disk.
        table = table.hint("shuffle_hash")
    bucket = pmod(F.hash(*keys), lit(_NUM_BUCKETS))
    skew_splits = _compute_skew_splits(rows if origin is None else origin, bucket)
    if not skew_splits:
        return lookup(rows, table, keys, how, where)
    if rows.select(*keys).dtypes != table.select(*keys).dtypes:
        raise TypeError(f"{keys} must have the same types on both sides to hash alike")
    splits_map = expr(f"map({', '.join(f'{b}, {n}' for b, n in skew_splits.items())})")
    num_salts = coalesce(try_element_at(splits_map, bucket), lit(1))
    salted_df = rows.withColumn("_salt", pmod(F.hash(*spread_by), num_salts))
    replicated_df = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return lookup(salted_df, replicated_df, [*keys, "_salt"], how, where).drop("_salt")


def find_unmatched_keys(
    rows: DataFrame, reference_df: DataFrame, key: str
) -> DataFrame:
    """Materialize the distinct keys of `rows` that have no match in `reference_df`, including null.

    The unmatched keys are usually small enough to broadcast even when the reference keys are not,
    so a membership check shuffles each distinct key instead of each row.
    """
    keys_df = rows.select(key).distinct()
    return materialize(
        keys_df.join(reference_df.select(key).distinct(), key, "left_anti").hint(
            "rebalance"
        )
    )


def flag_matched_keys(
    rows: DataFrame,
    reference_df: DataFrame,
    key: str,
    flag_col: str,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each row's key exists in `reference_df`.

    `reference_df` may contain duplicate keys. Null keys never match. If given, `origin` must
    contain every key in `rows` and should be cheaper to scan, such as their unfiltered source.
    """
    if fits_broadcast(reference_df):
        keys_df = reference_df.select(key).filter(col(key).isNotNull()).distinct()
        flagged_df = lookup(
            rows, keys_df.withColumn(flag_col, lit(True)), [key], "left"
        )
        return flagged_df.withColumn(flag_col, col(flag_col).isNotNull())
    unmatched_df = find_unmatched_keys(
        rows if origin is None else origin, reference_df, key
    )
    lookup_df = unmatched_df.withColumn(flag_col, lit(False))
    flagged_df = salted_lookup(
        rows, lookup_df, [key], "left", spread_by=rows.columns, origin=origin
    )
    return flagged_df.withColumn(flag_col, col(flag_col).isNull())


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], key_count: int
) -> DataFrame:
    """Prefilter `rows` before a join with `keys_df` to avoid shuffling rows that cannot match.

    Every matching row is kept. Only key hashes are broadcast. If `key_count`, the caller's row
    count for `keys_df`, exceeds `SIEVE_CAPACITY`, `rows` is returned unfiltered.
    """
    if key_count > SIEVE_CAPACITY:
        return rows
    hashes_df = broadcast(keys_df.select(xxhash64(*keys).alias("_wanted")))
    return rows.join(hashes_df, xxhash64(*keys) == col("_wanted"), "left_semi")


def _compute_skew_splits(rows: DataFrame, bucket: Column) -> dict[int, int]:
    """Return the number of splits each skewed bucket needs to stay within twice the mean size."""
    counts = dict(rows.groupBy(bucket).count().collect())
    max_rows = 2 * math.ceil(sum(counts.values()) / _NUM_BUCKETS)
    return {
        bucket_id: math.ceil(count / max_rows)
        for bucket_id, count in counts.items()
        if count > max_rows
    }
