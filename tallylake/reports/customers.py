"""Customer-level and cohort reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    nullif,
    unix_date,
    when,
)

from tallylake.functions.money import (
    cash_flow_rollup_aggs,
    is_debit,
    total,
    trade_value,
)
from tallylake.functions.months import format_month_index, month_index, to_month_index
from tallylake.functions.text import lower_case
from tallylake.operators.components import connected_components
from tallylake.operators.dedupe import sort_optimized_keys
from tallylake.operators.joins import lookup
from tallylake.plans import marts
from tallylake.schemas import INVESTED_TYPE, MONTH_COLUMNS, TOTAL_TYPE
from tallylake.sources.lake import TypedLayer


def build_customer_overview(typed: TypedLayer) -> DataFrame:
    """Build one row per customer, active or not, with account, cash flow and investment totals.

    Accounts (with their transaction totals) and trades are unioned and aggregated rather than
    joined to each other, which avoids double counting from join fan-out.
    """
    accounts = typed.accounts.join(
        marts.account_totals(typed.transactions), "account_id", "left"
    )
    trades = typed.investments.select("customer_id", trade_value().alias("trade_value"))
    customer_totals = (
        accounts.unionByName(trades, allowMissingColumns=True)
        .unionByName(typed.customers.select("customer_id"), allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            count("account_id").alias("accounts"),
            total("balance", "decimal(24,2)").alias("total_balance"),
            *cash_flow_rollup_aggs(),
            F.max("last_txn_date").alias("last_txn_date"),
            count("trade_value").alias("num_trades"),
            total("trade_value", INVESTED_TYPE).alias("total_invested"),
        )
    )
    return typed.customers.select("customer_id", "segment").join(
        customer_totals, "customer_id"
    )


def link_customer_records(customers: DataFrame) -> DataFrame:
    """Group records that match on email, or on name and city, including transitive matches.

    Each record is linked only to the minimum id with the same match key, rather than to every
    match, so a placeholder address shared by millions produces just one edge per record.
    """

    def normalize(field: str) -> Column:
        return nullif(lower_case(col(field)), lit(""))

    email, name, city = map(normalize, ("email", "name", "city"))
    email_key = when(email.isNotNull(), array(email))
    name_city_key = when(name.isNotNull() & city.isNotNull(), array(name, city))
    match_keys = customers.select(
        "customer_id", explode(array(email_key, name_city_key)).alias("trait")
    )
    match_keys = match_keys.filter(col("trait").isNotNull())
    shared_keys = (
        match_keys.groupBy("trait")
        .agg(F.min("customer_id").alias("hub"), count("*").alias("records"))
        .filter(col("records") > 1)
    )
    edges = lookup(match_keys, shared_keys, ["trait"]).select("customer_id", "hub")

    non_root_members = connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = non_root_members.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    grouped = lookup(
        customers.select("customer_id"), non_root_members, ["customer_id"], "left"
    )
    grouped = grouped.withColumn("group_id", coalesce("group_id", "customer_id"))
    return lookup(grouped, group_sizes, ["group_id"], "left").fillna({"group_size": 1})


def compute_rolling_spend(fact: DataFrame, days: int = 30) -> DataFrame:
    """Compute each customer's daily and trailing-window spend for every day with a debit.

    Debits are aggregated by day first, so each window partition has at most one row per day.
    """
    daily = (
        fact.filter(is_debit())
        .groupBy("customer_id", "txn_date")
        .agg(F.sum("amount").alias("day_spend"), count("*").alias("day_txns"))
    )
    customer_window = Window.partitionBy(*sort_optimized_keys(["customer_id"])).orderBy(
        unix_date("txn_date")
    )
    trailing_window = customer_window.rangeBetween(1 - days, Window.currentRow)
    return daily.select(
        "customer_id",
        "txn_date",
        "day_spend",
        F.sum("day_spend")
        .over(trailing_window)
        .cast(TOTAL_TYPE)
        .alias(f"spend_{days}d"),
        F.sum("day_txns").over(trailing_window).alias(f"txns_{days}d"),
    )


def compute_cohort_retention(typed: TypedLayer) -> DataFrame:
    """Compute the share of each monthly signup cohort that is active in each month since signup."""
    signups = typed.customers.select(
        "customer_id", to_month_index(col("signup_date")).alias("cohort")
    )
    owners = lookup(
        typed.accounts.select("account_id", "customer_id"), signups, ["customer_id"]
    )
    active_counts = (
        lookup(
            typed.transactions.select("account_id", *MONTH_COLUMNS).distinct(),
            owners,
            ["account_id"],
        )
        .withColumn("months_since_signup", month_index() - col("cohort"))
        .filter(col("months_since_signup") >= 0)
        .groupBy("cohort", "months_since_signup")
        .agg(count_distinct("customer_id").alias("active_customers"))
    )
    cohort_sizes = signups.groupBy("cohort").agg(count("*").alias("cohort_size"))
    return lookup(active_counts, cohort_sizes, ["cohort"]).select(
        format_month_index(col("cohort")).alias("cohort"),
        "months_since_signup",
        "cohort_size",
        "active_customers",
        (col("active_customers") / col("cohort_size")).alias("retention"),
    )


def compute_portfolio_positions(investments: DataFrame) -> DataFrame:
    """Compute each customer's cumulative position and average cost per product and trade date.

    Purchases are aggregated by day first, so each window partition has at most one row per day.
    """
    daily = investments.groupBy("customer_id", "product", "trade_date").agg(
        F.sum("units").alias("units_bought"), F.sum(trade_value()).alias("paid")
    )
    cumulative_window = Window.partitionBy("customer_id", "product").orderBy(
        "trade_date"
    )
    running_totals = {
        "units_held": F.sum("units_bought").over(cumulative_window),
        "total_invested": F.sum("paid").over(cumulative_window).cast(INVESTED_TYPE),
    }
    avg_cost = col("total_invested").cast("double") / col("units_held")
    return (
        daily.withColumns(running_totals).withColumn("avg_cost", avg_cost).drop("paid")
    )
