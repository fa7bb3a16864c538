"""Analytical queries on accounts, customers and spending."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans.account_history import with_status_as_of
from tallylake.quality import validation
from tallylake.queries.inputs import (
    fact_rows,
    aggregate_fact_by_account,
    stored_transactions,
    typed_layer,
    read_fact_inputs,
)
from tallylake.reports import accounts, business, customers, outliers, spending
from tallylake.schemas import ACCOUNTS, CUSTOMERS, INVESTMENTS, TRANSACTIONS
from tallylake.sources.contents import open_source
from tallylake.sources.scratch import materialize


def account_status_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid raw transaction with its account's status as of the transaction date."""
    source = open_source(spark, folder)
    snapshots = source.raw(ACCOUNTS)
    validated = validation.validate(TRANSACTIONS, source.raw(TRANSACTIONS), snapshots)
    output_columns = ["ingest_date", "txn_id", "account_id", "txn_date"]
    valid = materialize(
        validation.accepted(TRANSACTIONS, validated).select(output_columns)
    )
    return with_status_as_of(valid, snapshots)


def account_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return statement lines with the account's running balance after each transaction."""
    typed = typed_layer(spark, folder)
    return accounts.build_statement_lines(typed.transactions, typed.accounts)


def dormant_accounts(
    spark: SparkSession, folder: str, as_of: date = date(2026, 6, 30)
) -> DataFrame:
    """Find accounts that still hold a balance but have had no transactions for 180 days."""
    typed = typed_layer(spark, folder)
    return accounts.find_dormant_accounts(typed.transactions, typed.accounts, as_of)


def recurring_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Find identical debits to the same merchant in three or more consecutive months."""
    return accounts.find_recurring_payments(stored_transactions(spark, folder))


def linked_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Link customer records that belong to the same person."""
    return customers.link_customer_records(open_source(spark, folder).stored(CUSTOMERS))


def customer_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per customer summarizing accounts, cash flow and investments."""
    return customers.build_customer_overview(typed_layer(spark, folder))


def rolling_customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's debit spend over a trailing 30-day window."""
    return customers.compute_rolling_spend(fact_rows(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count active customers per signup-month cohort in each subsequent month."""
    return customers.compute_cohort_retention(typed_layer(spark, folder))


def portfolio_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's running position and average cost per product and trading day."""
    return customers.compute_portfolio_positions(
        open_source(spark, folder).stored(INVESTMENTS)
    )


def spend_decile_migration(
    spark: SparkSession, folder: str, year: int = 2026
) -> DataFrame:
    """Compute customer migration between spend deciles from the previous year to `year`."""
    return business.compute_decile_migration(
        aggregate_fact_by_account(spark, folder, "year"), year - 1, year
    )


def spend_dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of debit spend by month, segment and category, including subtotals."""
    return spending.build_spend_cube(*read_fact_inputs(spark, folder))


def top_merchants_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five merchants per month and category, with their share of its debits."""
    return spending.get_top_merchants(stored_transactions(spark, folder))


def robust_outliers(spark: SparkSession, folder: str, year: int = 2026) -> DataFrame:
    """Find debits in `year` above their category's outer Tukey fence, using exact quartiles."""
    transactions, owners = read_fact_inputs(spark, folder)
    return outliers.quartile_outliers(
        outliers.filter_categorized_debits(transactions, year), owners
    )


def clipped_category_baselines(
    spark: SparkSession, folder: str, year: int = 2026
) -> DataFrame:
    """Compute each category's mean and standard deviation after three-sigma clipping converges."""
    debits = outliers.filter_categorized_debits(
        stored_transactions(spark, folder), year
    )
    return outliers.compute_clipped_baselines(debits)
