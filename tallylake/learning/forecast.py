"""Linear trend forecasts of monthly debit spending."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, sequence

from tallylake.functions.money import is_debit
from tallylake.functions.months import from_month_index, month_index
from tallylake.sources.scratch import materialize


def forecast_spend(fact: DataFrame, months_ahead: int = 3) -> DataFrame:
    """Fit a least-squares trend per segment and category and extrapolate it, floored at zero.

    All series span the same months, and months without debits count as 0. With time centered on the
    midpoint, those months add nothing to the two sums used by the fit, so no gap filling is needed.
    """
    series_keys = ["segment", "category"]
    monthly = materialize(
        fact.filter(is_debit())
        .groupBy(*series_keys, month_index().alias("month_no"))
        .agg(F.sum("amount").alias("spend"))
    )
    first, last = monthly.agg(F.min("month_no"), F.max("month_no")).fillna(0).first()
    num_months = last - first + 1
    midpoint = (first + last) / 2
    sum_xx = num_months * (num_months**2 - 1) / 12

    # Twice the offset from the midpoint is an integer, which keeps the sum exact.
    sum_xy = (
        F.sum(col("spend") * (2 * col("month_no") - first - last)).cast("double") / 2
    )
    trends = monthly.groupBy(*series_keys).agg(
        (F.sum("spend").cast("double") / num_months).alias("level"),
        (sum_xy / sum_xx if num_months > 1 else lit(0.0)).alias("slope"),
    )
    future_months = explode(sequence(lit(last + 1), lit(last + months_ahead)))
    forecast = col("level") + col("slope") * (col("month_no") - midpoint)
    return (
        trends.withColumn("month_no", future_months)
        .withColumns(from_month_index(col("month_no")))
        .select(
            *series_keys,
            "year",
            "month",
            "slope",
            greatest(forecast, lit(0.0)).alias("forecast"),
        )
    )
