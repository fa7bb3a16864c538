"""Three date-range queries that show the effect of partitioning and pre-aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.months import MonthRange
from tallylake.plans import marts
from tallylake.queries.inputs import create_lake_with_fact, read_fact_inputs
from tallylake.reports import periods
from tallylake.reports.periods import PeriodQuery
from tallylake.schemas import CUSTOMER_MONTHS, FACT, FLAT_FACT
from tallylake.sources.catalog import Catalog
from tallylake.sources.lake import Lake
from tallylake.sources.scratch import materialize

QUARTER_QUERY = PeriodQuery(
    "quarter_category_spend", MonthRange((2026, 1), (2026, 3)), periods.category_spend
)
NINE_MONTH_QUERY = PeriodQuery(
    "period_top_customers",
    MonthRange((2025, 10), (2026, 6)),
    periods.top_spenders,
    periods.top_spenders_from_summary,
)
HALF_YEAR_QUERY = PeriodQuery(
    "half_year_segment_spend", MonthRange((2025, 7), (2025, 12)), periods.segment_spend
)
PERIOD_QUERIES = (QUARTER_QUERY, NINE_MONTH_QUERY, HALF_YEAR_QUERY)


def quarter_category_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Query the fact table for debit spend by category from January to March 2026."""
    return QUARTER_QUERY.answer(create_lake_with_fact(spark, folder))


def period_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Query the fact table for the top ten spenders from October 2025 to June 2026."""
    return NINE_MONTH_QUERY.answer(create_lake_with_fact(spark, folder))


def period_top_customers_from_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Query the monthly customer table for the top ten spenders from October 2025 to June 2026."""
    lake = Lake.in_scratch(spark)
    summary = marts.monthly_spend_by_customer(*read_fact_inputs(spark, folder))
    lake.curated(CUSTOMER_MONTHS).replace(summary)
    return NINE_MONTH_QUERY.answer(lake, "summary")


def half_year_segment_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Query the fact table for monthly debits by segment from July to December 2025."""
    return HALF_YEAR_QUERY.answer(create_lake_with_fact(spark, folder))


def flat_fact_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the fact table into an unpartitioned catalog table and compare the two."""
    with Catalog.temporary(create_lake_with_fact(spark, folder)) as catalog:
        catalog.register(FACT)
        catalog.create_flat_fact()
        partitioned = periods.compute_fact_fingerprint(
            catalog.table(FACT), "partitioned"
        )
        flat = periods.compute_fact_fingerprint(catalog.table(FLAT_FACT), "flat")
        return materialize(partitioned.unionByName(flat))


def layout_equivalence(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether every layout matches the unpartitioned table on all three queries."""
    return periods.compare_layouts(
        _create_lake_with_layouts(spark, folder), PERIOD_QUERIES
    )


def scan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the files and bytes that each query scans under each layout."""
    return periods.scan_report(_create_lake_with_layouts(spark, folder), PERIOD_QUERIES)


def _create_lake_with_layouts(spark: SparkSession, folder: str) -> Lake:
    lake = create_lake_with_fact(spark, folder)
    periods.write_derived_layouts(lake)
    return lake
