"""Breakdowns of debit spending for dashboards."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    grouping,
    grouping_id,
    row_number,
    try_divide,
    when,
)

from tallylake.functions.money import is_debit, total
from tallylake.functions.months import format_month_index, month_index
from tallylake.operators.dedupe import top_per_group
from tallylake.operators.joins import lookup
from tallylake.plans import marts
from tallylake.schemas import MONTH_COLUMNS
from tallylake.sizing import estimate_input_bytes, get_shuffle_partitions
from tallylake.sources.scratch import materialize

# 4 MiB of Parquet is about 300,000 transactions; a task can sort their aggregates in a few dozen MB.
_INPUT_BYTES_PER_TASK = 4 << 20


def build_spend_cube(transactions: DataFrame, owners: DataFrame) -> DataFrame:
    """Build a cube of debit totals and distinct customer counts by month, segment and category.

    ``level`` is the grouping ID bitmask of rolled-up dimensions: month 4, segment 2, category 1.

    Each customer is counted only in their first row per month, per category and overall, which
    turns the distinct counts into sums. A customer belongs to one segment, so the counts are also
    additive across segments. This avoids expanding customer-level rows for every grouping set.
    """
    sum_exprs = F.sum("txns").alias("txns"), total("total_spend").alias("total_spend")
    customer_spend_df = (
        marts.with_owner(transactions.filter(is_debit()), owners)
        .groupBy("customer_id", "segment", month_index().alias("period"), "category")
        .agg(F.count("*").alias("txns"), F.sum("amount").alias("total_spend"))
    )
    num_partitions = math.ceil(
        estimate_input_bytes(transactions) / _INPUT_BYTES_PER_TASK
    )
    num_partitions = max(
        num_partitions, get_shuffle_partitions(transactions.sparkSession)
    )

    def is_first_customer_row(*group_keys: str) -> Column:
        window = Window.partitionBy("customer_id", "segment", *group_keys)
        sort_keys = [name for name in ("period", "category") if name not in group_keys]
        return row_number().over(window.orderBy(*sort_keys)) == 1

    first_row_flags = {
        "overall": is_first_customer_row(),
        "in_period": is_first_customer_row("period"),
        "in_category": is_first_customer_row("category"),
    }
    base_agg_df = (
        customer_spend_df.repartition(num_partitions, "customer_id")
        .withColumns(first_row_flags)
        .groupBy("period", "segment", "category")
        .agg(
            F.count("*").alias("in_cell"),
            *(count_if(c).alias(c) for c in first_row_flags),
            *sum_exprs,
        )
    )
    by_period = grouping("period") == 0
    by_category = grouping("category") == 0
    customer_count = (
        when(by_period & by_category, F.sum("in_cell"))
        .when(by_period, F.sum("in_period"))
        .when(by_category, F.sum("in_category"))
        .otherwise(F.sum("overall"))
    )
    return (
        base_agg_df.cube("period", "segment", "category")
        .agg(
            grouping_id().alias("level"), customer_count.alias("customers"), *sum_exprs
        )
        .select(
            col("level").cast("int"),
            format_month_index(col("period")).alias("period"),
            "segment",
            "category",
            "txns",
            "customers",
            "total_spend",
        )
    )


def get_top_merchants(transactions: DataFrame, count: int = 5) -> DataFrame:
    """Return the top merchants per month and category, with their share of the group's debit spend."""
    group_keys = [*MONTH_COLUMNS, "category"]
    spend_df = materialize(
        transactions.filter(is_debit())
        .dropna(subset=["category", "merchant"])
        .groupBy(*group_keys, "merchant")
        .agg(F.count("*").alias("txns"), F.sum("amount").alias("total_spend"))
    )
    top_merchants_df = top_per_group(
        spend_df, group_keys, [desc("total_spend"), "merchant"], count
    )
    totals_df = spend_df.groupBy(*group_keys).agg(
        F.sum("total_spend").cast("double").alias("market")
    )
    share = try_divide(col("total_spend").cast("double"), col("market")).alias("share")
    return lookup(top_merchants_df, totals_df, group_keys).select(
        *group_keys, "position", "merchant", "txns", "total_spend", share
    )
