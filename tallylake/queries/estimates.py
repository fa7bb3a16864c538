"""Approximate queries based on mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.queries.inputs import fact_rows, stored_transactions
from tallylake.reports import estimates
from tallylake.schemas import TRANSACTIONS
from tallylake.sources.contents import open_source
from tallylake.sources.lake import Lake


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate active customers by segment per month, year and overall from stored monthly sketches."""
    sketch_table = Lake.in_scratch(spark).curated(estimates.ACTIVITY_SKETCHES)
    sketch_table.replace(estimates.build_activity_sketches(fact_rows(spark, folder)))
    return estimates.estimate_active_customers(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of debit amounts per month and category."""
    return estimates.estimate_amount_quantiles(stored_transactions(spark, folder))


def approx_frequent_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the accounts and merchants that appear in at least 0.5% of transactions."""
    transactions = stored_transactions(spark, folder)
    return estimates.find_frequent_values(transactions, ["account_id", "merchant"])


def approx_raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile null counts, value lengths and cardinality per column and transaction batch."""
    return estimates.profile_columns(open_source(spark, folder).raw(TRANSACTIONS))
