"""Queries over a range of months, and their scan cost under each table layout.

There are three layouts: ``flat``, the unpartitioned fact table; ``partitioned``, the fact table
partitioned by month; and ``summary``, the monthly customer table, for queries at that grain.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from tallylake.concurrency import run_concurrently
from tallylake.functions.money import is_debit, percent, total
from tallylake.functions.months import MonthRange
from tallylake.plans import marts
from tallylake.schemas import CUSTOMER_MONTHS, FACT, FLAT_FACT, MONTH_COLUMNS
from tallylake.sources.lake import Lake

LAYOUTS = {"flat": FLAT_FACT, "partitioned": FACT, "summary": CUSTOMER_MONTHS}

Report = Callable[[DataFrame], DataFrame]


def category_spend(fact: DataFrame) -> DataFrame:
    """Return debit spend and transaction count per category, highest spend first."""
    return (
        fact.filter(is_debit())
        .groupBy("category")
        .agg(total("amount").alias("total_spend"), F.count("*").alias("txns"))
        .orderBy(desc("total_spend"), asc_nulls_last("category"))
    )


def segment_spend(fact: DataFrame) -> DataFrame:
    """Return debit spend per month of the year and segment."""
    return (
        fact.filter(is_debit())
        .groupBy("month", "segment")
        .agg(total("amount").alias("total_spend"))
        .orderBy("month", asc_nulls_last("segment"))
    )


def top_spenders(fact: DataFrame, count: int = 10) -> DataFrame:
    """Return the top customers by debit spend, breaking ties by ascending customer ID."""
    return _get_top_customers_by(fact.filter(is_debit()), "amount", count)


def top_spenders_from_summary(customer_months: DataFrame, count: int = 10) -> DataFrame:
    """Return the top customers by debit spend from the monthly summary.

    Unlike in `top_spenders`, customers with no debits are ranked too, with a spend of 0.
    """
    return _get_top_customers_by(customer_months, "total_debit", count)


def _get_top_customers_by(df: DataFrame, amount_column: str, count: int) -> DataFrame:
    spend_df = df.groupBy("customer_id").agg(total(amount_column).alias("total_spend"))
    return spend_df.orderBy(desc("total_spend"), "customer_id").limit(count)


@dataclass(frozen=True)
class PeriodQuery:
    """A report with a ``total_spend`` column, restricted to one period."""

    name: str
    period: MonthRange
    from_fact: Report
    from_summary: Report | None = None

    @property
    def layouts(self) -> list[str]:
        """The layouts that support this query."""
        return [
            layout for layout in LAYOUTS if layout != "summary" or self.from_summary
        ]

    def scope(self, df: DataFrame, layout: str) -> DataFrame:
        """Apply the period's partition filter, except on the flat layout, which needs a full scan."""
        return df if layout == "flat" else df.filter(self.period.by_partition())

    def answer(self, lake: Lake, layout: str = "partitioned") -> DataFrame:
        """Run the query against the lake's table for the given layout."""
        if layout not in self.layouts:
            raise ValueError(
                f"{self.name} can be answered from {self.layouts}, not {layout!r}"
            )
        df = self.scope(lake.curated(LAYOUTS[layout]).read(), layout)
        if layout == "summary":
            return self.from_summary(df)
        return self.from_fact(
            df.filter(self.period.by_date()) if layout == "flat" else df
        )


def write_derived_layouts(lake: Lake) -> None:
    """Write the flat and summary layouts from the lake's partitioned fact table."""
    fact_df = lake.curated(FACT).read()
    run_concurrently(
        lake.spark,
        lambda: lake.curated(FLAT_FACT).replace(fact_df),
        lambda: lake.curated(CUSTOMER_MONTHS).replace(
            marts.monthly_spend_by_customer(fact_df)
        ),
    )


def compare_layouts(lake: Lake, queries: Sequence[PeriodQuery]) -> DataFrame:
    """Report row count, total spend and differences from the flat result per query and layout.

    ``differing_rows`` counts rows that appear in only one of the two results, comparing all
    columns. The results are unioned and counted together, so each is computed only once.
    """

    def compare_results(query: PeriodQuery) -> DataFrame:
        result_dfs = (
            query.answer(lake, layout).select(struct("*").alias("line"), lit(layout))
            for layout in query.layouts
        )
        unioned_df = reduce(DataFrame.union, result_dfs).toDF("line", "layout")
        row_counts_df = unioned_df.groupBy("line").agg(
            *(
                count_if(col("layout") == layout).alias(layout)
                for layout in query.layouts
            )
        )
        metrics = (
            struct(
                lit(query.name).alias("question"),
                lit(layout).alias("layout"),
                total(layout, "bigint").alias("result_rows"),
                total(col("line.total_spend") * col(layout)).alias("total_spend"),
                total(F.abs(col(layout) - col("flat")), "bigint").alias(
                    "differing_rows"
                ),
            )
            for layout in query.layouts
        )
        return row_counts_df.agg(array(*metrics).alias("figures")).select(
            inline("figures")
        )

    return reduce(DataFrame.unionByName, map(compare_results, queries))


def scan_report(lake: Lake, queries: Sequence[PeriodQuery]) -> DataFrame:
    """Report rows, files and bytes to scan per query and layout, and the reduction versus flat.

    Sizes come from the file listing and row counts from Parquet footers; no column data is read.
    """

    def get_layout_stats(layout: str) -> DataFrame:
        table = lake.curated(LAYOUTS[layout])
        row_counts_df = table.read().groupBy(*table.schema.partition_by).count()
        return table.data_files().unionByName(row_counts_df, allowMissingColumns=True)

    stats_by_layout = {layout: get_layout_stats(layout) for layout in LAYOUTS}
    scan_stats_dfs = (
        query.scope(stats_by_layout[layout], layout).agg(
            lit(query.name).alias("question"),
            lit(layout).alias("layout"),
            total("count", "bigint").alias("rows_in_scope"),
            F.count("file_path").alias("files"),
            total("file_size", "bigint").alias("bytes"),
        )
        for query in queries
        for layout in query.layouts
    )
    scan_bytes = col("bytes")
    is_flat = col("layout") == "flat"
    flat_bytes = F.max(when(is_flat, scan_bytes)).over(Window.partitionBy("question"))
    reduction_pct = percent(
        (flat_bytes - scan_bytes).cast("decimal(20,0)"), flat_bytes, 1
    )
    report_df = reduce(DataFrame.unionByName, scan_stats_dfs)
    return report_df.withColumn(
        "reduction_pct", when(is_flat, 0.0).otherwise(reduction_pct)
    )


def compute_fact_fingerprint(fact: DataFrame, layout: str) -> DataFrame:
    """Compute one row of summary metrics that must match across copies of the fact table."""
    return fact.agg(
        lit(layout).alias("layout"),
        F.count("*").alias("row_count"),
        count_distinct(*MONTH_COLUMNS).alias("months"),
        total("amount").alias("total_amount"),
        F.min("txn_date").alias("first_txn_date"),
        F.max("txn_date").alias("last_txn_date"),
    )
