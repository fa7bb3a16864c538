"""Column expressions and aggregates for monetary amounts.

A transaction is a debit if its type is exactly ``DEBIT``. Every other non-null type is an inflow.
A transaction with a null type is included in counts but does not affect cash flow totals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from tallylake.schemas import AMOUNT_TYPE, TOTAL_TYPE


def is_debit() -> Column:
    """Return whether a transaction is a debit, or null if its type is null."""
    return col("txn_type") == "DEBIT"


def is_plain_credit() -> Column:
    """Match only the ``CREDIT`` type, excluding fees, reversals and other inflow types."""
    return col("txn_type") == "CREDIT"


def signed_amount() -> Column:
    """Return the balance change: the amount, negated for debits, or 0 if the type is null."""
    amount = col("amount")
    return (
        when(is_debit(), -amount)
        .when(~is_debit(), amount)
        .otherwise(0)
        .cast(AMOUNT_TYPE)
    )


def total(amount: Column | str, decimal_type: str = TOTAL_TYPE) -> Column:
    """Return the exact sum cast to `decimal_type`, or 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(decimal_type)


def compact_sum(amount: Column) -> Column:
    """Compute the `total` of two-decimal amounts with less shuffle, for high-cardinality keys.

    Spark shuffles a partial decimal sum as 32 bytes. Summing whole millions and the remaining cents
    separately takes 16, and cannot overflow in a group of under 90 billion rows.
    """
    millions = (amount * Decimal("0.000001")).cast("bigint")
    cents = to_cents(amount - millions * Decimal(1_000_000))
    # Zeros compress better than interspersed nulls.
    high, low = (total(coalesce(part, lit(0)), "bigint") for part in (millions, cents))
    return (high * Decimal(1_000_000) + low * Decimal("0.01")).cast(TOTAL_TYPE)


def cash_flow_aggs() -> list[Column]:
    """Return the ``txn_count``, ``total_debit`` and ``total_credit`` transaction aggregates."""
    debit, amount = is_debit(), col("amount")
    return [
        count("*").alias("txn_count"),
        compact_sum(when(debit, amount)).alias("total_debit"),
        compact_sum(when(~debit, amount)).alias("total_credit"),
    ]


def cash_flow_rollup_aggs() -> list[Column]:
    """Return aggregates that roll up `cash_flow_aggs` results to a coarser grain."""
    return [
        coalesce(F.sum("txn_count"), lit(0)).alias("txn_count"),
        compact_sum(col("total_debit")).alias("total_debit"),
        compact_sum(col("total_credit")).alias("total_credit"),
    ]


def trade_value() -> Column:
    """Return the cost of an investment purchase: units times price."""
    return col("units") * col("price")


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents."""
    return (amount * 100).cast("bigint")


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the rounded ratio of two decimals as a double, or null for a zero denominator.

    Rounding happens before the cast to double, so exact ties round away from zero and are not
    affected by floating-point error.
    """
    return F.round(try_divide(numerator, denominator), scale).cast("double")


def percent(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return a `rounded_ratio` expressed as a percentage."""
    return rounded_ratio(numerator * 100, denominator, scale)
