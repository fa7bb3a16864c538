"""Audits of the typed layer for issues that row-level validation cannot detect."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from tallylake.functions.money import is_debit, total, trade_value
from tallylake.operators.joins import lookup, salted_lookup
from tallylake.schemas import MONTH_COLUMNS, SALT_COLUMNS, TOTAL_TYPE, TRANSACTIONS
from tallylake.sources.lake import Lake, TypedLayer

# Predicates each transaction must satisfy once joined to its account. Null counts as a failure.
_TRANSACTION_CHECKS = {
    "txn_account_known": "account_known",
    "txn_type_known": "txn_type IN ('DEBIT', 'CREDIT')",
    "txn_category_filled": "category != ''",
    "txn_amount_positive": "amount > 0",
    "txn_not_in_future": "txn_date <= CAST(ingest_date AS date)",
    "txn_after_opening": "open_date IS NULL OR txn_date >= open_date",
}


def run_checks(typed: TypedLayer) -> DataFrame:
    """Return checked and failed row counts and a PASS or FAIL status for each scheduled check."""
    accounts = typed.accounts.selectExpr(
        "account_id", "open_date", "true AS account_known"
    )
    enriched = salted_lookup(
        typed.transactions, accounts, ["account_id"], "left", spread_by=SALT_COLUMNS
    )
    txn_id_counts = typed.transactions.groupBy("txn_id").count()

    def check_customer_exists(df: DataFrame, check_name: str) -> DataFrame:
        customer_counts = _with_owner_known_flag(
            df.groupBy("customer_id").count(), typed
        )
        return _evaluate_checks(
            customer_counts, {check_name: "owner_known"}, col("count")
        )

    results = (
        _evaluate_checks(enriched, _TRANSACTION_CHECKS),
        _evaluate_checks(txn_id_counts, {"txn_id_unique": "count = 1"}, col("count")),
        check_customer_exists(typed.accounts, "account_customer_known"),
        check_customer_exists(typed.investments, "investment_customer_known"),
    )
    status = when(col("rows_failed") == 0, "PASS").otherwise("FAIL")
    return reduce(DataFrame.unionByName, results).withColumn("status", status)


def _with_owner_known_flag(df: DataFrame, typed: TypedLayer) -> DataFrame:
    customers = typed.customers.selectExpr("customer_id", "true AS owner_known")
    return lookup(df, customers, ["customer_id"], "left").fillna({"owner_known": False})


def _evaluate_checks(
    df: DataFrame, checks: Mapping[str, str], weight: Column | None = None
) -> DataFrame:
    """Evaluate all checks in a single pass, counting each input row as `weight` table rows."""
    weight = lit(1) if weight is None else weight
    failure_counts = (
        total(when(expr(f"({predicate}) IS NOT TRUE"), weight), "bigint").alias(name)
        for name, predicate in checks.items()
    )
    counts = df.agg(total(weight, "bigint").alias("rows_checked"), *failure_counts)
    unpivoted = counts.unpivot(
        "rows_checked", list(checks), "check_name", "rows_failed"
    )
    return unpivoted.select("check_name", "rows_checked", "rows_failed")


def compute_table_totals(lake: Lake) -> DataFrame:
    """Return row counts and any monetary control totals for the typed tables and quarantine."""
    typed = lake.typed_layer()
    total_type = "decimal(38,2)"
    tables = {
        "transactions": (typed.transactions, total("amount", total_type)),
        "accounts": (typed.accounts, total("balance", total_type)),
        "investments": (typed.investments, total(trade_value(), total_type)),
        "customers": (typed.customers, lit(None)),
        "quarantine": (lake.quarantine(TRANSACTIONS).read(), lit(None)),
    }
    table_totals = (
        df.agg(lit(f"stored_{name}"), count("*"), control_total)
        for name, (df, control_total) in tables.items()
    )
    return reduce(DataFrame.union, table_totals).toDF(
        "table_name", "row_count", "control_total"
    )


def find_fact_join_losses(typed: TypedLayer) -> DataFrame:
    """Return the count, amount and cause of rows the fact join drops, per month and account."""
    accounts = _with_owner_known_flag(
        typed.accounts.select("account_id", "customer_id"), typed
    )
    monthly_totals = typed.transactions.groupBy(*MONTH_COLUMNS, "account_id").agg(
        count("*").alias("lost_rows"), total("amount").alias("lost_amount")
    )
    cause = "if(owner_known IS NULL, 'missing_account', 'missing_customer') AS cause"
    return (
        lookup(monthly_totals, accounts, ["account_id"], "left")
        .filter("owner_known IS NOT TRUE")
        .selectExpr(
            *MONTH_COLUMNS,
            "account_id",
            "customer_id",
            cause,
            "lost_rows",
            "lost_amount",
        )
    )


def find_cross_month_duplicates(transactions: DataFrame) -> DataFrame:
    """Find ids duplicated across months and the amount in excess of their first ingested row.

    Ids are unique within a month, so there are no hot keys and map-side aggregation gains nothing.
    Repartitioning first avoids a sort and shuffles rows instead of much wider partial aggregates.
    """
    original_amount = min_by("amount", struct("ingest_date", "txn_date"))
    payment = struct("account_id", "amount")
    return (
        transactions.repartition("txn_id")
        .groupBy("txn_id")
        .agg(
            count("*").alias("copies"),
            F.min("txn_date").alias("first_txn_date"),
            F.max("txn_date").alias("last_txn_date"),
            (F.sum("amount") - original_amount).cast(TOTAL_TYPE).alias("excess_amount"),
            (F.min(payment) == F.max(payment)).alias("same_payment"),
        )
        .filter(col("copies") > 1)
    )


def find_duplicate_charges(transactions: DataFrame) -> DataFrame:
    """Find debits that share account, date, merchant and amount, which id deduplication misses."""
    charge_key = ["account_id", "txn_date", "merchant", "amount"]
    return (
        transactions.filter(is_debit() & col("merchant").isNotNull())
        .groupBy(*charge_key)
        .agg(count("*").alias("charges"), F.min("txn_id").alias("first_txn_id"))
        .filter(col("charges") > 1)
        .withColumn(
            "excess_amount", (col("amount") * (col("charges") - 1)).cast(TOTAL_TYPE)
        )
    )


def profile_late_arrivals(
    transactions: DataFrame, late_after_days: int = 7
) -> DataFrame:
    """Return ingestion lag statistics and the number of contributing batches per month.

    Rows are pre-aggregated by day and batch, so the window for the exact 99th percentile covers at
    most 31 rows per batch.
    """
    daily_totals = transactions.groupBy(*MONTH_COLUMNS, "txn_date", "ingest_date").agg(
        count("*").alias("size"), F.sum("amount").alias("amount")
    )
    lag = datediff(col("ingest_date").cast("date"), "txn_date")
    txn_count = col("size")
    by_month = Window.partitionBy(*MONTH_COLUMNS)
    reaches_p99 = (
        F.sum(txn_count).over(by_month.orderBy(lag)) * 100
        >= F.sum(txn_count).over(by_month) * 99
    )
    is_late = lag > late_after_days
    return (
        daily_totals.withColumn("covers_99", reaches_p99)
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.sum(txn_count).alias("txns"),
            count_distinct("ingest_date").alias("batches"),
            F.max("ingest_date").alias("last_ingest_date"),
            total(when(is_late, txn_count), "bigint").alias("late_txns"),
            total(when(is_late, col("amount"))).alias("late_amount"),
            F.max(lag).alias("max_lag_days"),
            F.min(when(col("covers_99"), lag)).alias("p99_lag_days"),
        )
    )
