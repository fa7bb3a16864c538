"""Registry of the standard reports and audits that can be run against a lake by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallylake.functions.months import MonthRange
from tallylake.plans.compaction import get_partition_stats
from tallylake.quality import curated, deliveries
from tallylake.reports import business, outliers, periods
from tallylake.schemas import (
    ACCOUNT_SUMMARY,
    CATEGORY_MONTHS,
    CUSTOMER_MONTHS,
    FACT,
    PORTFOLIO_SUMMARY,
    TRANSACTIONS,
    TableSchema,
)
from tallylake.sources.lake import Lake
from tallylake.sources.ledger import LOAD_JOB


def _find_outlier_transactions(fact: DataFrame) -> DataFrame:
    return outliers.sigma_outliers(outliers.filter_categorized_debits(fact))


# Each report reads the smallest curated table that has the data it needs.
REPORTS: dict[str, tuple[TableSchema, periods.Report]] = {
    "monthly_volume": (FACT, business.monthly_volume),
    "mom_growth": (FACT, business.mom_growth),
    "top_customers": (CUSTOMER_MONTHS, business.top_customers),
    "category_share": (CATEGORY_MONTHS, business.category_share),
    "account_type_cashflow": (ACCOUNT_SUMMARY, business.account_type_cashflow),
    "segment_profile": (CUSTOMER_MONTHS, business.segment_profile),
    "portfolio_by_segment": (PORTFOLIO_SUMMARY, business.portfolio_by_segment),
    "outlier_transactions": (FACT, _find_outlier_transactions),
    "spend_concentration": (CUSTOMER_MONTHS, business.spend_concentration),
    "category_spend": (FACT, periods.category_spend),
    "segment_spend": (FACT, periods.segment_spend),
}

AUDITS: dict[str, Callable[[Lake], DataFrame]] = {
    "deliveries": deliveries.batch_inventory,
    "ledger": lambda lake: lake.ledger(LOAD_JOB).entries().orderBy("ingest_date"),
    "file_layout": lambda lake: get_partition_stats(lake.typed(TRANSACTIONS)),
    "control_totals": curated.control_totals,
}


def run_report(lake: Lake, name: str, period: MonthRange | None = None) -> DataFrame:
    """Run a standard report on the curated layer, pruning partitions to `period` if given."""
    schema, report = REPORTS[name]
    df = lake.curated(schema).read()
    if period is None:
        return report(df)
    if not schema.partition_by:
        raise ValueError(
            f"{name} comes from lifetime totals and cannot be limited to a period"
        )
    return report(df.filter(period.by_partition()))
