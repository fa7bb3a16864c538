"""Standard business reports, computed directly from the typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans import curated, marts
from tallylake.queries.inputs import (
    aggregate_fact_by_account,
    typed_layer,
    read_fact_inputs,
)
from tallylake.reports import business, outliers, questions
from tallylake.sources.catalog import Catalog
from tallylake.sources.lake import Lake
from tallylake.sources.scratch import materialize

# Summary columns for each query result: two keys, a monetary amount and one additional metric.
_HEADLINE_COLUMNS = {
    "monthly_volume": ("year", "month", "debit_total", "txns"),
    "mom_growth": ("year", "month", "spend", "mom_pct"),
    "top_customers": ("customer_id", "segment", "total_spend", "txns"),
    "category_share": ("category", "NULL", "total", "pct_of_total"),
    "account_type_cashflow": ("account_type", "NULL", "net_flow", "accounts"),
    "segment_profile": ("segment", "NULL", "total_spend", "spend_per_customer"),
    "portfolio_by_segment": ("segment", "product", "invested", "rank_in_segment"),
    "outlier_transactions": ("txn_id", "customer_id", "amount", "z_score"),
    "spend_concentration": ("decile", "NULL", "spend", "pct_of_total"),
}


def monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return transaction counts and debit and credit totals by month."""
    return business.monthly_volume(*read_fact_inputs(spark, folder))


def mom_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-over-month growth in debit spend."""
    return business.mom_growth(*read_fact_inputs(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers by lifetime debit spend."""
    return business.top_customers(aggregate_fact_by_account(spark, folder))


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's share of the total transaction amount."""
    return business.category_share(
        marts.category_summary_monthly(*read_fact_inputs(spark, folder))
    )


def account_type_cashflow(spark: SparkSession, folder: str) -> DataFrame:
    """Return net cash flow and activity by account type."""
    return business.account_type_cashflow(aggregate_fact_by_account(spark, folder))


def segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average spend per customer in each segment."""
    return business.segment_profile(aggregate_fact_by_account(spark, folder))


def portfolio_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the investment products in each segment by amount invested."""
    typed = typed_layer(spark, folder)
    holdings = marts.portfolio_summary(typed.investments, typed.customers)
    return business.portfolio_by_segment(holdings)


def outlier_transactions(
    spark: SparkSession, folder: str, year: int = 2026
) -> DataFrame:
    """Return a year's top twenty debits beyond three standard deviations of their category mean."""
    transactions, owners = read_fact_inputs(spark, folder)
    return outliers.sigma_outliers(
        outliers.filter_categorized_debits(transactions, year), owners
    )


def spend_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer decile's share of total spend."""
    return business.spend_concentration(aggregate_fact_by_account(spark, folder))


def catalog_business_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nine SQL queries on the registered curated tables and union their results."""

    def select_summary_columns(query_name: str, result: DataFrame) -> DataFrame:
        first_key, second_key, amount, metric = _HEADLINE_COLUMNS[query_name]
        return result.selectExpr(
            f"'{query_name}' AS question",
            f"string({first_key}) AS key_1",
            f"string({second_key}) AS key_2",
            f"CAST({amount} AS decimal(38,2)) AS amount",
            f"double({metric}) AS figure",
        )

    lake = Lake.in_scratch(spark)
    curated.build_curated(spark, lake.base, source=typed_layer(spark, folder))
    with Catalog.temporary(lake) as catalog:
        catalog.register()
        results = questions.run_queries(spark, catalog.database)
        return materialize(
            reduce(
                DataFrame.union, map(select_summary_columns, results, results.values())
            )
        )
