"""Sketch-based approximate aggregations: single pass, fixed memory per group, minimal shuffle."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallylake.functions.money import is_debit
from tallylake.schemas import MONTH_COLUMNS, TRANSACTIONS, Feed, TableSchema

ACTIVITY_SKETCHES = TableSchema(
    "customer_activity_sketches",
    {
        "segment": "string",
        **dict.fromkeys(MONTH_COLUMNS, "int"),
        "txns": "bigint",
        "customers": "binary",
    },
)

# 2^15 HyperLogLog registers take 16 KB and give a standard error of about 0.6%.
_HLL_LG_CONFIG_K = 15
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2_000
# A frequent value's count error is at most 3.5 times the row count divided by this value.
_MAX_TRACKED_VALUES = 10_000
# Number of groups used to merge the per-partition frequency sketches in parallel.
_MERGE_GROUPS = 512


def build_activity_sketches(fact_df: DataFrame) -> DataFrame:
    """Count transactions and build a mergeable HLL sketch of customers per segment and month."""
    return fact_df.groupBy("segment", *MONTH_COLUMNS).agg(
        count("*").alias("txns"), _build_hll_sketch("customer_id").alias("customers")
    )


def estimate_active_customers(sketches_df: DataFrame) -> DataFrame:
    """Estimate each segment's active customers by month, by year and overall.

    Yearly rows have a null month; overall rows have a null year and month.
    """
    grouping_sets = [["segment", "year", "month"], ["segment", "year"], ["segment"]]
    return sketches_df.groupingSets(grouping_sets, "segment", *MONTH_COLUMNS).agg(
        F.sum("txns").alias("txns"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("active_customers"),
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile debit amounts per month and category."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "amount", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        transactions.filter(is_debit())
        .groupBy(*MONTH_COLUMNS, "category")
        .agg(
            count("*").alias("txns"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: list[str], min_share: float = 0.005
) -> DataFrame:
    """Find values in the given string columns that occur in at least `min_share` of all rows.

    There are no false negatives. Values that miss the threshold by less than 0.07% of the rows may
    be included as false positives.
    """
    cutoff = min_share - 3.5 / _MAX_TRACKED_VALUES
    if cutoff < 1 / _MAX_TRACKED_VALUES:
        raise ValueError(f"a share of {min_share} is below what the sketch can resolve")

    def aggregate_sketches(
        grouped: GroupedData, row_count: Column, agg_func: str
    ) -> DataFrame:
        sketches = (
            expr(f"{agg_func}(`{c}`, {_MAX_TRACKED_VALUES})").alias(c) for c in columns
        )
        return grouped.agg(row_count.alias("row_count"), *sketches)

    groups = df.withColumn("group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "group"
    )
    partial_df = aggregate_sketches(groups, count("*"), "approx_top_k_accumulate")
    # Spark cannot combine zero sketches. Grouping by a constant returns no rows for empty input.
    merged_df = aggregate_sketches(
        partial_df.groupBy(lit("all")), F.sum("row_count"), "approx_top_k_combine"
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {math.ceil(1 / cutoff)}))"
    return (
        merged_df.unpivot("row_count", columns, "key_column", "sketch")
        .selectExpr("row_count", "key_column", f"{top_k_expr} AS (key_value, est_txns)")
        .filter(
            col("key_value").isNotNull()
            & (col("est_txns") >= col("row_count") * cutoff)
        )
        .drop("row_count")
    )


def profile_columns(raw_df: DataFrame, feed: Feed = TRANSACTIONS) -> DataFrame:
    """Profile each field per batch: row count, null count, max length and distinct count.

    Only the distinct count is approximate.
    """
    profiles = (
        struct(
            lit(field).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(field)).alias("null_count"),
            F.max(length(field)).alias("max_length"),
            hll_sketch_estimate(_build_hll_sketch(field)).alias("distinct_values"),
        )
        for field in feed.fields
    )
    batch_profiles_df = raw_df.groupBy("ingest_date").agg(
        array(*profiles).alias("profiles")
    )
    return batch_profiles_df.select("ingest_date", inline("profiles"))


def _build_hll_sketch(column: str) -> Column:
    # Hash the values first, because the sketch ignores empty strings as well as nulls.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _HLL_LG_CONFIG_K
    )
