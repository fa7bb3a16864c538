"""Deterministic deduplication and top-N selection by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, row_number, struct, xxhash64


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key, sorted ascending by `order_by` with nulls last.

    Null keys form one group. The result is deterministic if `order_by` covers every column in which
    duplicates can differ. Each task drops its own duplicates before the shuffle, so heavily
    duplicated keys do not cause skew.
    """
    ascending = [asc_nulls_last(column) for column in order_by]
    return top_per_group(df, sort_optimized_keys(keys), ascending, 1).drop("position")


def sort_optimized_keys(keys: Sequence[str]) -> list[Column | str]:
    """Return window partition keys that produce the same groups as `keys` but sort faster.

    Ids often share a prefix, and Spark's sort compares only a short prefix before it falls back to
    comparing whole rows. Leading with a hash avoids that fallback.
    """
    return [xxhash64(*keys), *keys]


def sort_key(order_by: Sequence[Column]) -> Column:
    """Build a single sortable struct that orders rows the same way as `deduplicate_by_key`."""
    return struct(
        *(struct(c.isNull().alias("missing"), c.alias("value")) for c in order_by)
    )


def top_per_group(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in ``position``.

    For limits up to 1,000, Spark applies the limit in every task before the shuffle, so a large
    group is never shuffled in full to a single partition.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)
