"""DataFrame transformations that define the curated tables.

Functions with an optional `owners` argument expect fact rows when it is omitted. When it is given,
they expect typed transactions and include only the accounts in `owners`, avoiding the fact join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, max_by, struct

from tallylake.functions.money import cash_flow_aggs, cash_flow_rollup_aggs, trade_value
from tallylake.operators.joins import lookup, salted_lookup, find_unmatched_keys
from tallylake.schemas import (
    ACCOUNT_SUMMARY,
    CATEGORY_MONTHS,
    CUSTOMER_MONTHS,
    FACT,
    MONTH_COLUMNS,
    PORTFOLIO_SUMMARY,
    SALT_COLUMNS,
    TOTAL_TYPE,
)
from tallylake.sizing import fits_broadcast
from tallylake.sources.lake import TypedLayer

ACCOUNT_ATTRIBUTES = ("customer_id", "account_type", "account_status")


def join_account_owners(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per account with a known customer, with account and customer attributes.

    Joining the two dimensions first means that transactions are shuffled at most once.
    """
    account_dim = accounts.selectExpr(
        "account_id", "customer_id", "account_type", "status AS account_status"
    )
    return lookup(
        account_dim, customers.select("customer_id", "segment", "city"), ["customer_id"]
    )


def with_owner(transactions: DataFrame, owners: DataFrame) -> DataFrame:
    """Enrich transactions with account attributes, dropping those with an unknown account."""
    return salted_lookup(transactions, owners, ["account_id"], spread_by=SALT_COLUMNS)


def fact_transactions(transactions: DataFrame, owners: DataFrame) -> DataFrame:
    """Build fact rows by inner joining transactions to their account and customer attributes."""
    return FACT.conform(with_owner(transactions, owners))


def aggregate_fact(
    rows: DataFrame,
    owners: DataFrame | None,
    keys: Sequence[str],
    sum_exprs: Mapping[str, Column],
    max_exprs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute sums and maxima over fact rows, grouped by `keys`, which must be transaction columns.

    `owners` is only used to filter accounts. If it is too large to broadcast, the unmatched account
    ids are usually small enough, so transactions are still not shuffled. If neither fits, rows are
    pre-aggregated per account to avoid skew in the join.
    """
    max_exprs = max_exprs or {}
    aggs = [
        *(F.sum(n).alias(n) for n in sum_exprs),
        *(F.max(n).alias(n) for n in max_exprs),
    ]
    measures = rows.withColumns({**sum_exprs, **max_exprs})
    if owners is not None:
        accounts = owners.select("account_id")
        keep_matched = fits_broadcast(owners)
        if not keep_matched:
            accounts = find_unmatched_keys(rows, owners, "account_id")
            if not fits_broadcast(accounts):
                measures = measures.groupBy("account_id", *keys).agg(*aggs)
        # Use an outer join because Spark may push a semi or anti join below the aggregation.
        joined = lookup(
            measures, accounts.withColumn("listed", lit(True)), ["account_id"], "left"
        )
        measures = joined.filter(col("listed").isNotNull() == keep_matched)
    return measures.groupBy(*keys).agg(*aggs)


def monthly_spend_by_customer(
    rows: DataFrame, owners: DataFrame | None = None
) -> DataFrame:
    """Compute each customer's monthly transaction count, debits, credits and net flow."""
    if owners is None:
        df, aggs = rows, cash_flow_aggs()
    else:
        df = aggregate_owned_accounts(rows, owners, *MONTH_COLUMNS)
        aggs = cash_flow_rollup_aggs()
    totals = df.groupBy(*MONTH_COLUMNS, "customer_id", "segment").agg(*aggs)
    net_flow = col("total_credit") - col("total_debit")
    return CUSTOMER_MONTHS.conform(totals.withColumn("net_flow", net_flow))


def category_summary_monthly(
    rows: DataFrame, owners: DataFrame | None = None
) -> DataFrame:
    """Compute each category's monthly count and total, mean and maximum amount across all types.

    The mean is first rounded to six decimal places to match Spark's built-in average of amounts.
    """
    amount = col("amount")
    sums = {"txn_count": lit(1), "total_amount": amount}
    totals = aggregate_fact(
        rows, owners, [*MONTH_COLUMNS, "category"], sums, {"max_amount": amount}
    )
    mean = F.round(col("total_amount").cast(TOTAL_TYPE) / col("txn_count"), 6)
    return CATEGORY_MONTHS.conform(totals.withColumn("avg_amount", F.round(mean, 2)))


def account_totals(transactions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute cash flow and first and last transaction dates by account and any `group_cols`."""
    return transactions.groupBy("account_id", *group_cols).agg(
        *cash_flow_aggs(),
        F.min("txn_date").alias("first_txn_date"),
        F.max("txn_date").alias("last_txn_date"),
    )


def account_rollup_aggs() -> list[Column]:
    """Return the aggregate expressions that roll up `account_totals` rows."""
    return [
        *cash_flow_rollup_aggs(),
        F.min("first_txn_date").alias("first_txn_date"),
        F.max("last_txn_date").alias("last_txn_date"),
    ]


def aggregate_owned_accounts(
    transactions: DataFrame, owners: DataFrame, *group_cols: str
) -> DataFrame:
    """Aggregate transactions per account, then join to `owners`. Pre-aggregating avoids skew."""
    return lookup(account_totals(transactions, *group_cols), owners, ["account_id"])


def account_summary(transactions: DataFrame, owners: DataFrame) -> DataFrame:
    """Each account's lifetime totals, straight from the typed layer."""
    return ACCOUNT_SUMMARY.conform(aggregate_owned_accounts(transactions, owners))


def yearly_subtotals(monthly_totals: DataFrame) -> DataFrame:
    """Roll up monthly `account_totals` by account, year and account attributes.

    Selecting the latest attributes would sort every monthly row, so `combine_subtotals` does that.
    """
    grouped = monthly_totals.groupBy("account_id", "year", *ACCOUNT_ATTRIBUTES)
    return grouped.agg(*account_rollup_aggs())


def combine_subtotals(subtotals: DataFrame) -> DataFrame:
    """Combine partial `account_totals` of a materialized fact table into one row per account.

    An account's attributes may differ between months built at different times. The result uses
    the attributes of its latest transaction.
    """
    latest = max_by(struct(*ACCOUNT_ATTRIBUTES), "last_txn_date").alias("latest")
    totals = subtotals.groupBy("account_id").agg(latest, *account_rollup_aggs())
    return totals.select("*", "latest.*").drop("latest")


def portfolio_summary(investments: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarize trades, units and amount invested per known customer and product."""
    holdings = investments.groupBy("customer_id", "product").agg(
        count("*").alias("num_trades"),
        F.sum("units").alias("total_units"),
        F.sum(trade_value()).alias("total_invested"),
        F.round(avg("price"), 2).alias("avg_price"),
    )
    segments = customers.select("customer_id", "segment")
    return PORTFOLIO_SUMMARY.conform(lookup(holdings, segments, ["customer_id"]))


def get_account_owners(typed: TypedLayer) -> DataFrame:
    """Apply `join_account_owners` to a typed layer's accounts and customers."""
    return join_account_owners(typed.accounts, typed.customers)


def build_fact_view(typed: TypedLayer) -> DataFrame:
    """Build a fact view over a typed layer, for reports that do not need a materialized table."""
    return fact_transactions(typed.transactions, get_account_owners(typed))
