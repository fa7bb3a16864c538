"""Control totals for the materialized curated layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from tallylake.functions.money import total
from tallylake.schemas import (
    ACCOUNT_SUMMARY,
    CATEGORY_MONTHS,
    CUSTOMER_MONTHS,
    FACT,
    MONTH_COLUMNS,
    PORTFOLIO_SUMMARY,
)
from tallylake.sources.lake import Lake

# Per curated table: SQL expressions for a row's transaction or trade count and for its amount.
_CONTROL_TOTAL_SPECS = (
    (FACT, "1", "amount"),
    (CUSTOMER_MONTHS, "txn_count", "total_debit + total_credit"),
    (CATEGORY_MONTHS, "txn_count", "total_amount"),
    (ACCOUNT_SUMMARY, "txn_count", "total_debit + total_credit"),
    (PORTFOLIO_SUMMARY, "num_trades", "total_invested"),
)


def control_totals(lake: Lake) -> DataFrame:
    """Compute each curated table's row count, source row count and total amount."""
    table_totals = (
        lake.curated(schema)
        .read()
        .agg(
            lit(schema.name).alias("table_name"),
            count("*").alias("row_count"),
            total(expr(count_expr), "bigint").alias("source_rows"),
            total(expr(amount_expr), "decimal(38,2)").alias("control_total"),
        )
        for schema, count_expr, amount_expr in _CONTROL_TOTAL_SPECS
    )
    return reduce(DataFrame.unionByName, table_totals)


def compute_monthly_totals(lake: Lake) -> DataFrame:
    """Compute the three monthly tables' row counts and the fact table's total amount per month."""
    dfs = (
        lake.curated(FACT)
        .read()
        .selectExpr(*MONTH_COLUMNS, "1 AS fact_rows", "amount"),
        lake.curated(CUSTOMER_MONTHS)
        .read()
        .selectExpr(*MONTH_COLUMNS, "1 AS customer_rows"),
        lake.curated(CATEGORY_MONTHS)
        .read()
        .selectExpr(*MONTH_COLUMNS, "1 AS category_rows"),
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return combined.groupBy(*MONTH_COLUMNS).agg(
        count("fact_rows").alias("fact_rows"),
        total("amount").alias("total_amount"),
        count("customer_rows").alias("customer_rows"),
        count("category_rows").alias("category_rows"),
    )
