"""Mean and sample standard deviation of amounts, computed from exact sums of integer cents.

Floating-point aggregates depend on task completion order, so a value at a threshold could fall
on either side of it from one run to the next. Integer sums are deterministic, and can also be
computed as running totals over sorted rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sqrt, try_divide


def moment_terms(cents: Column, frequency: Column) -> dict[str, Column]:
    """Return an amount's frequency-weighted terms for ``n``, ``sum_cents`` and ``sum_squares``."""
    weighted = cents.cast("decimal(12,0)") * frequency
    return {"n": frequency, "sum_cents": weighted, "sum_squares": weighted * cents}


def mean_cents() -> Column:
    """Compute the mean from the summed `moment_terms`."""
    return _integer_mean() + _mean_remainder().cast("double") / col("n")


def stddev_cents() -> Column:
    """Compute the sample standard deviation from the summed `moment_terms`; null if ``n`` is 1."""
    # Center the sum of squares on the integer part of the mean in exact arithmetic first, to
    # avoid catastrophic cancellation when subtracting doubles.
    shifted_ss = col("sum_squares") - _integer_mean() * (
        col("sum_cents") + _mean_remainder()
    )
    centered_ss = shifted_ss.cast("double") - F.pow(_mean_remainder(), 2) / col("n")
    return sqrt(try_divide(centered_ss, col("n") - 1))


def _integer_mean() -> Column:
    return expr("sum_cents div n")


def _mean_remainder() -> Column:
    return expr("sum_cents % n")
