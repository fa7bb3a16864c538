"""Calendar month helpers for the ``year`` and ``month`` partition columns."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, format_string, last_day, lit, when

Month = tuple[int, int]


def month_columns(date_col: Column) -> dict[str, Column]:
    """Derive the partition columns from a date."""
    return {"year": F.year(date_col), "month": F.month(date_col)}


def month_index() -> Column:
    """Return a row's month index. Consecutive months differ by one, even across years."""
    return col("year") * 12 + col("month") - 1


def to_month_index(date_col: Column) -> Column:
    """Convert a date to its `month_index`."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def from_month_index(index: Column) -> dict[str, Column]:
    """Convert a month index to ``year`` and ``month`` columns."""
    return {
        "year": floor(index / 12).cast("int"),
        "month": (index % 12 + 1).cast("int"),
    }


def format_month_index(index: Column) -> Column:
    """Format a month index as yyyy-MM, preserving nulls."""
    parts = from_month_index(index).values()
    return when(index.isNotNull(), format_string("%04d-%02d", *parts))


def in_months(months: Collection[Month]) -> Column:
    """Build a filter for the given months on partition columns only, to allow partition pruning."""
    exact_match = month_index().isin([year * 12 + month - 1 for year, month in months])
    # Parquet predicate pushdown only works on plain columns, so filter on those as well.
    years, month_nums = ({month[i] for month in months} for i in (0, 1))
    return (
        col("year").isin(sorted(years))
        & col("month").isin(sorted(month_nums))
        & exact_match
    )


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of calendar months."""

    first: Month
    last: Month

    def __post_init__(self) -> None:
        if date(*self.first, 1) > date(*self.last, 1):
            raise ValueError(
                f"a period cannot start in {self.first} and end in {self.last}"
            )

    @classmethod
    def parse(cls, text: str) -> MonthRange:
        """A year (``2026``), a month (``2026-03``) or a span of either (``2025-10..2026``)."""
        match = re.fullmatch(r"(\d{4})(?:-(\d\d))?(?:\.\.(\d{4})(?:-(\d\d))?)?", text)
        if not match:
            raise ValueError(f"{text!r} is not a period")
        last_year, last_month = match.group(3, 4) if match[3] else match.group(1, 2)
        return cls(
            (int(match[1]), int(match[2] or 1)), (int(last_year), int(last_month or 12))
        )

    def by_partition(self) -> Column:
        """Build a ``year`` and ``month`` range filter that supports metastore partition pruning."""
        year, month = col("year"), col("month")
        (first_year, first_month), (last_year, last_month) = self.first, self.last
        lower_bound = (year > first_year) | (
            (year == first_year) & (month >= first_month)
        )
        upper_bound = (year < last_year) | ((year == last_year) & (month <= last_month))
        return lower_bound & upper_bound

    def by_date(self) -> Column:
        """Build a ``txn_date`` range filter for tables that are not partitioned by month."""
        start = lit(date(*self.first, 1))
        end = last_day(lit(date(*self.last, 1)))
        return col("txn_date").between(start, end)
