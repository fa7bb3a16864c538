"""Exact running totals, row numbers, ntiles and quantiles over groups of any size.

A window function processes each group in a single task. To avoid that, rows are first
range-partitioned into slices of similar size, regardless of group boundaries. Each window covers
only a group's rows within one slice, and sums from the group's other slices are added as offsets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)

from tallylake.operators.dedupe import sort_optimized_keys
from tallylake.operators.joins import lookup
from tallylake.sources.scratch import materialize

_SLICE_COLUMN = "_slice"


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add a running total and a group total for each measure.

    For every name in `measures`, adds ``<name>``, the sum up to and including the current row, and
    ``<name>_total``, the sum over the whole group. Nulls are ignored, and the group total is null
    if all values are null. Ties in `order_by` stay in one slice in nondeterministic order, so the
    ordering should be unique.
    """
    # Range boundaries are sampled, so materialize to give both reads below the same slices.
    sliced_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
    )
    partition_cols = [_SLICE_COLUMN, *group_by]
    window = Window.partitionBy(*sort_optimized_keys(partition_cols)).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    sums = {}
    for name, measure in measures.items():
        sums[name] = zeroifnull(F.sum(measure).over(running_window)) + zeroifnull(
            f"_before_{name}"
        )
        sums[f"{name}_total"] = coalesce(
            f"_all_{name}", F.sum(measure).over(full_window)
        )

    # Safe to broadcast: only a slice's first and last groups can span slices, so it adds at most two rows.
    offsets_df = broadcast(_compute_slice_offsets(sliced_df, group_by, measures))
    repartitioned_df = sliced_df.repartitionById(
        len(sliced_df.inputFiles()), _SLICE_COLUMN
    )
    return lookup(repartitioned_df, offsets_df, partition_cols, "left").select(
        *df.columns, *(value.alias(name) for name, value in sums.items())
    )


def _compute_slice_offsets(
    sliced_df: DataFrame, group_by: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """For each slice of a multi-slice group, compute the sums over preceding slices and all slices."""
    subtotals_df = sliced_df.groupBy(_SLICE_COLUMN, *group_by).agg(
        *(F.sum(measure).alias(f"_part_{name}") for name, measure in measures.items())
    )
    window = Window.partitionBy(*group_by).orderBy(_SLICE_COLUMN)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        subtotals_df.select(
            _SLICE_COLUMN,
            *group_by,
            count("*").over(full_window).alias("_parts"),
            *(
                F.sum(f"_part_{name}").over(preceding_window).alias(f"_before_{name}")
                for name in measures
            ),
            *(
                F.sum(f"_part_{name}").over(full_window).alias(f"_all_{name}")
                for name in measures
            ),
        )
        .filter(col("_parts") > 1)
        .drop("_parts")
    )


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number per group as ``<name>`` and the group size as ``<name>_total``."""
    return with_running_totals(df, group_by, order_by, {name: lit(1)})


def with_ntile(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    num_tiles: int,
    name: str,
) -> DataFrame:
    """Split each group into equal tiles like SQL's NTILE, with remainder rows in the first tiles."""
    row_index = col("_row") - 1
    group_size = col("_row_total")
    tile_size = _integer_divide(group_size, lit(num_tiles))
    remainder = group_size % num_tiles
    tile_index = when(
        row_index < remainder * (tile_size + 1),
        _integer_divide(row_index, tile_size + 1),
    ).otherwise(_integer_divide(row_index - remainder, tile_size))
    numbered_df = with_row_number(df, group_by, order_by, "_row")
    return numbered_df.select(*df.columns, (tile_index + 1).cast("int").alias(name))


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    frequency_col: str | None = None,
) -> DataFrame:
    """For each group and quantile q, return the smallest value with cumulative distribution >= q.

    Nulls are ignored. Values are aggregated into counts first, so only distinct values are sorted.
    For pre-aggregated input, `frequency_col` gives the number of observations each row represents.
    """
    grouped = df.filter(col(value_col).isNotNull()).groupBy(*group_by, value_col)
    histogram_df = grouped.agg(F.sum(frequency_col or lit(1)).alias("count"))
    cumulative_df = with_running_totals(
        histogram_df, group_by, [value_col], {"_seen": col("count")}
    )
    running_count = col("_seen")
    group_size = col("_seen_total")
    return cumulative_df.groupBy(*group_by).agg(
        *(
            F.min(
                when(
                    running_count * q.denominator >= group_size * q.numerator,
                    col(value_col),
                )
            ).alias(name)
            for name, q in quantiles.items()
        )
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
