"""Standard reports on volume, customers, categories and portfolios.

`customer_totals` can be any table with ``customer_id``, ``segment``, ``txn_count`` and
``total_debit``, at any grain, such as the monthly customer table or per-account totals.
For `owners`, see `tallylake.plans.marts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    desc,
    lag,
    lit,
    rank,
    when,
)

from tallylake.functions.money import (
    cash_flow_rollup_aggs,
    is_debit,
    is_plain_credit,
    percent,
    rounded_ratio,
    total,
)
from tallylake.operators.running import with_ntile
from tallylake.plans.marts import aggregate_fact
from tallylake.schemas import MONTH_COLUMNS, TOTAL_TYPE

NUM_DECILES = 10


def monthly_volume(rows: DataFrame, owners: DataFrame | None = None) -> DataFrame:
    """Return monthly transaction counts and plain debit and credit totals (null if none)."""
    amount = col("amount")
    amount_exprs = {
        "debit_total": when(is_debit(), amount),
        "credit_total": when(is_plain_credit(), amount),
    }
    monthly = aggregate_fact(
        rows, owners, MONTH_COLUMNS, {"txns": lit(1), **amount_exprs}
    )
    return monthly.withColumns(
        {name: col(name).cast(TOTAL_TYPE) for name in amount_exprs}
    ).orderBy(*MONTH_COLUMNS)


def mom_growth(rows: DataFrame, owners: DataFrame | None = None) -> DataFrame:
    """Compute month-over-month growth in debit spend, skipping months without debits."""
    monthly = aggregate_fact(
        rows.filter(is_debit()), owners, MONTH_COLUMNS, {"spend": col("amount")}
    )
    monthly = monthly.withColumn("spend", col("spend").cast(TOTAL_TYPE))
    # An unpartitioned window is safe here because the input has one row per month.
    spend = col("spend")
    prev_spend = lag("spend").over(Window.orderBy(*MONTH_COLUMNS))
    return monthly.select(
        *MONTH_COLUMNS,
        spend.cast("double").alias("spend"),
        prev_spend.cast("double").alias("prev_spend"),
        percent(spend - prev_spend, prev_spend, 2).alias("mom_pct"),
    ).orderBy(*MONTH_COLUMNS)


def top_customers(customer_totals: DataFrame, count: int = 10) -> DataFrame:
    """Return the top customers by debit spend, breaking ties by ascending id."""
    return (
        customer_totals.groupBy("customer_id", "segment")
        .agg(
            total("total_debit").alias("total_spend"), F.sum("txn_count").alias("txns")
        )
        .orderBy(desc("total_spend"), "customer_id")
        .limit(count)
    )


def category_share(category_months: DataFrame) -> DataFrame:
    """Return each category's total across transaction types and percentage of the grand total."""
    totals = category_months.groupBy("category").agg(
        total("total_amount").alias("total")
    )
    grand_total = totals.agg(total("total")).scalar()
    shares = totals.withColumn("pct_of_total", percent(col("total"), grand_total, 2))
    return shares.orderBy(desc("total"), asc_nulls_last("category"))


def account_type_cashflow(account_summary: DataFrame) -> DataFrame:
    """Return active accounts, transactions and cash flow by account type, highest net flow first."""
    return (
        account_summary.groupBy("account_type")
        .agg(
            F.count("*").alias("accounts"),
            F.sum("txn_count").alias("txns"),
            total("total_credit").alias("credits"),
            total("total_debit").alias("debits"),
        )
        .withColumn("net_flow", col("credits") - col("debits"))
        .orderBy(desc("net_flow"), asc_nulls_last("account_type"))
    )


def segment_profile(customer_totals: DataFrame) -> DataFrame:
    """Return each segment's active customer count, debit spend and average spend per customer."""
    avg_spend = rounded_ratio(col("total_spend"), col("customers"), 2)
    return (
        customer_totals.groupBy("segment")
        .agg(
            count_distinct("customer_id").alias("customers"),
            total("total_debit").alias("total_spend"),
        )
        .withColumn("spend_per_customer", avg_spend)
        .orderBy(desc("spend_per_customer"), asc_nulls_last("segment"))
    )


def aggregate_by_segment_month(customer_months: DataFrame) -> DataFrame:
    """Aggregate active customers, transactions, debits and credits by month and segment."""
    return customer_months.groupBy(*MONTH_COLUMNS, "segment").agg(
        F.count("*").alias("customers"), *cash_flow_rollup_aggs()
    )


def portfolio_by_segment(portfolio_summary: DataFrame) -> DataFrame:
    """Rank the products in each segment by amount invested; ties share a rank."""
    rank_window = Window.partitionBy("segment").orderBy(desc("invested"))
    return (
        portfolio_summary.groupBy("segment", "product")
        .agg(
            F.count("*").alias("investors"),
            F.sum("num_trades").alias("trades"),
            F.sum("total_invested").alias("invested"),
        )
        .withColumn("rank_in_segment", rank().over(rank_window))
        .orderBy(
            asc_nulls_last("segment"), "rank_in_segment", asc_nulls_last("product")
        )
    )


def assign_spend_deciles(customer_totals: DataFrame, *group_keys: str) -> DataFrame:
    """Return each customer's debit ``spend`` and ``decile`` (1 is highest), overall or by group."""
    spend = customer_totals.groupBy(*group_keys, "customer_id").agg(
        total("total_debit").alias("spend")
    )
    return with_ntile(
        spend, group_keys, [desc("spend"), "customer_id"], NUM_DECILES, "decile"
    )


def spend_concentration(customer_totals: DataFrame) -> DataFrame:
    """Return each customer decile's share of total debit spend."""
    deciles = (
        assign_spend_deciles(customer_totals)
        .groupBy("decile")
        .agg(F.count("*").alias("customers"), total("spend").alias("spend"))
    )
    # An unpartitioned window is safe here because the input has at most ten rows.
    grand_total = F.sum("spend").over(Window.partitionBy())
    shares = deciles.withColumn("pct_of_total", percent(col("spend"), grand_total, 1))
    return shares.orderBy("decile")


def compute_decile_migration(
    customer_totals: DataFrame, from_year: int, to_year: int
) -> DataFrame:
    """Summarize customer transitions between spend deciles from one ``year`` to another.

    A customer without transactions in one of the years is assigned decile 0 for that year.
    """
    years = (from_year, to_year)
    ranked = assign_spend_deciles(
        customer_totals.filter(col("year").isin(*years)), "year"
    )
    pivoted = ranked.groupBy("customer_id").agg(
        *(
            F.max(when(col("year") == year, col(name)).otherwise(0)).alias(
                f"{name}_{year}"
            )
            for name in ("decile", "spend")
            for year in years
        )
    )
    return pivoted.groupBy(*(f"decile_{year}" for year in years)).agg(
        F.count("*").alias("customers"),
        *(total(f"spend_{year}").alias(f"spend_{year}") for year in years),
    )
