"""Account-level reports: statements, dormancy and recurring payments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    desc_nulls_first,
    lit,
    row_number,
)

from tallylake.functions.money import is_debit, signed_amount
from tallylake.functions.months import month_index
from tallylake.operators.dedupe import sort_optimized_keys
from tallylake.operators.running import with_running_totals
from tallylake.schemas import NET_TYPE


def build_statement_lines(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Number each known account's transactions and compute the running balance after each one.

    The stored balance is the closing balance; earlier balances are computed backwards from it.
    It is unioned with the account's transactions as an extra row to avoid a join. Even the largest
    account is distributed across many tasks.
    """
    signed_txns = transactions.select(
        "account_id", "txn_date", "txn_id", signed_amount().alias("signed_amount")
    )
    rows = signed_txns.unionByName(
        accounts.select("account_id", "balance"), allowMissingColumns=True
    )
    is_transaction = col("txn_id").isNotNull()
    newest_first = [desc_nulls_first("txn_date"), desc("txn_id")]
    sum_exprs = {
        "lines": is_transaction.cast("int"),
        "balances": (~is_transaction).cast("int"),
        "balance_before": coalesce("balance", -col("signed_amount")),
    }
    return (
        with_running_totals(rows, ["account_id"], newest_first, sum_exprs)
        .filter(is_transaction & (col("balances") > 0))
        .select(
            "account_id",
            (col("lines_total") - col("lines") + 1).alias("line_no"),
            "txn_id",
            "txn_date",
            "signed_amount",
            (col("balance_before") + col("signed_amount"))
            .cast(NET_TYPE)
            .alias("balance_after"),
        )
    )


def find_dormant_accounts(
    transactions: DataFrame, accounts: DataFrame, as_of: date, idle_days: int = 180
) -> DataFrame:
    """Find accounts with a non-zero balance that are inactive for at least `idle_days` at `as_of`.

    Inactivity is measured from the last transaction, or from the open date if there is none.
    """
    last_activity = (
        transactions.filter(col("txn_date") <= as_of)
        .groupBy("account_id")
        .agg(F.max("txn_date").alias("last_txn_date"))
    )
    days_inactive = datediff(lit(as_of), coalesce("last_txn_date", "open_date")).alias(
        "idle_days"
    )
    return (
        accounts.filter(col("balance") != 0)
        .join(last_activity, "account_id", "left")
        .select(
            "account_id",
            "customer_id",
            "status",
            "balance",
            "last_txn_date",
            days_inactive,
        )
        .filter(col("idle_days") >= idle_days)
    )


def find_recurring_payments(transactions: DataFrame, min_months: int = 3) -> DataFrame:
    """Find streaks of consecutive months in which an account paid a merchant the same amount.

    Payments are aggregated by month first, so each window partition has at most one row per month.
    """
    payment_keys = ["account_id", "merchant", "amount"]
    debits = transactions.filter(is_debit() & col("merchant").isNotNull())
    monthly = debits.groupBy(*payment_keys, month_index().alias("month_no")).agg(
        F.min("txn_date").alias("first_txn_date"),
        F.max("txn_date").alias("last_txn_date"),
        count("*").alias("payments"),
    )
    # Gaps and islands: month index minus row number is constant across consecutive months.
    payment_window = Window.partitionBy(*sort_optimized_keys(payment_keys))
    streak_id = col("month_no") - row_number().over(payment_window.orderBy("month_no"))
    return (
        monthly.withColumns(
            {"run": streak_id, "all_months": count("*").over(payment_window)}
        )
        .filter(col("all_months") >= min_months)
        .groupBy(*payment_keys, "run")
        .agg(
            F.min("first_txn_date").alias("first_txn_date"),
            F.max("last_txn_date").alias("last_txn_date"),
            count("*").cast("int").alias("months"),
            F.sum("payments").alias("payments"),
        )
        .filter(col("months") >= min_months)
        .drop("run")
    )
