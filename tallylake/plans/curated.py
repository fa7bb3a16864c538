"""Build the curated layer from the typed layer, rebuilding only the months that changed."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_list, sort_array, when

from tallylake.concurrency import run_concurrently
from tallylake.functions.months import Month, in_months
from tallylake.plans import marts
from tallylake.plans.merge import count_by_partition
from tallylake.plans.summary import RunSummary
from tallylake.schemas import (
    ACCOUNT_SUMMARY,
    CATEGORY_MONTHS,
    CUSTOMER_MONTHS,
    FACT,
    MONTH_COLUMNS,
    PORTFOLIO_SUMMARY,
    SNAPSHOT_FEEDS,
    TRANSACTIONS,
    TableSchema,
)
from tallylake.sources.lake import Lake, TypedLayer
from tallylake.sources.ledger import CURATED_JOB, LOAD_JOB, batches_in
from tallylake.sources.tables import count_rows_per_partition

log = logging.getLogger(__name__)

# Pre-aggregated account subtotals, so a build only reads the fact partitions it rebuilds.
ACCOUNT_YEARS = TableSchema(
    "account_years", {**ACCOUNT_SUMMARY.types, "year": "int"}, ("year",)
)
ACCOUNT_MONTHS = TableSchema(
    "account_months", {**ACCOUNT_YEARS.types, "month": "int"}, MONTH_COLUMNS
)


@dataclass(frozen=True)
class JoinCheck:
    """Source transaction and fact table row counts for a rebuilt month."""

    year: int
    month: int
    transactions: int
    fact_rows: int


@dataclass(frozen=True)
class CuratedBuild(RunSummary):
    """Run summary for the fact table, with a join check for each rebuilt month."""

    months: Sequence[JoinCheck] = ()

    @property
    def status(self) -> str:
        """``PASS`` if the fact join kept every transaction of the rebuilt months, else ``FAIL``."""
        counts_match = all(
            month.transactions == month.fact_rows for month in self.months
        )
        return "PASS" if counts_match else "FAIL"

    def report(self) -> None:
        log.log(
            logging.INFO if self.status == "PASS" else logging.WARNING,
            "join check over %d rebuilt months: %d transactions, %d fact rows: %s",
            len(self.months),
            sum(month.transactions for month in self.months),
            sum(month.fact_rows for month in self.months),
            self.status,
        )


def build_curated(
    spark: SparkSession,
    base: str,
    until: str | None = None,
    *,
    full: bool = False,
    source: TypedLayer | None = None,
) -> CuratedBuild:
    """Incrementally update the curated layer of the lake at `base` with batches up to `until`.

    Each month that was revised or touched by a pending batch is rebuilt from all its rows,
    including those from later batches. Other partitions are left untouched. Batches are recorded in
    the ledger last, so the next run redoes any interrupted work. Transactions with unknown accounts
    fail the join check, which is logged but does not stop the build.

    `full` treats every batch as pending, which backfills account and customer changes into old
    months. `source` overrides the lake's typed layer as the input, for example with an export.
    """
    lake = Lake.recovered(spark, base)
    typed = source or _require_typed_layer(lake)
    fact = lake.curated(FACT)
    ledger = lake.ledger(CURATED_JOB)
    list_batches = partial(batches_in, typed.transactions)
    finished = sorted(ledger.finished())
    # Parquet dictionary filtering skips files that contain only finished batches.
    pending_counts = count_by_partition(
        typed.transactions.filter(~col("ingest_date").isin([] if full else finished))
    )
    # A batch that has landed but is not recorded as loaded may be partially written.
    in_flight = lake.ledger(LOAD_JOB).pending(lake.landing.batches(TRANSACTIONS.name))
    pending = sorted(
        {
            b
            for b, *_ in pending_counts
            if b not in in_flight and (until is None or b <= until)
        }
    )
    revised_months = lake.revisions.unbuilt()
    log.info("%d batches are pending for the curated layer", len(pending))
    if not pending and revised_months is None:
        return CuratedBuild(fact, list_batches, finished)

    pending_months = (
        (year, month) for batch, year, month in pending_counts if batch in pending
    )
    months = sorted(
        {*pending_months, *(revised_months or ()), *(fact.partitions() if full else ())}
    )
    previous_count = fact.read_partitions(months).count() if fact.exists() else 0
    fact_counts, txn_counts = run_concurrently(
        spark,
        lambda: rebuild(lake, typed, months),
        lambda: count_rows_per_partition(
            typed.transactions.filter(in_months(months)), MONTH_COLUMNS
        ),
    )
    checks = [
        JoinCheck(*month, txn_counts.get(month, 0), fact_counts[month])
        for month in months
    ]
    build = CuratedBuild(
        fact,
        list_batches,
        finished,
        pending,
        months,
        fact_counts.total() - previous_count,
        checks,
    )
    build.report()
    ledger.record([{"ingest_date": batch} for batch in build.pending])
    lake.revisions.mark_built()
    return build


def follow_revisions(lake: Lake) -> None:
    """Rebuild revised months if the curated layer has been built before. Records no batches."""
    months = lake.revisions.unbuilt()
    if months is not None and (
        lake.ledger(CURATED_JOB).finished() or lake.curated(FACT).exists()
    ):
        rebuild(lake, _require_typed_layer(lake), months)
        lake.revisions.mark_built()


def preview_build(transactions: DataFrame, built_batches: Sequence[str]) -> DataFrame:
    """Return one row per month that the next build would rebuild, given the batches already built.

    Each row has the month's ``transactions`` count, which indicates the rebuild cost, and the
    ``pending_rows`` and ``pending_batches`` that trigger it. No tables are modified.
    """
    is_pending = ~col("ingest_date").isin(list(built_batches))
    pending_batches = sort_array(collect_list(when(is_pending, col("ingest_date"))))
    return (
        transactions.groupBy(*MONTH_COLUMNS, "ingest_date")
        .count()
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.sum("count").alias("transactions"),
            F.sum(when(is_pending, col("count"))).alias("pending_rows"),
            array_join(pending_batches, ",").alias("pending_batches"),
        )
        .filter(col("pending_rows") > 0)
    )


def rebuild(lake: Lake, typed: TypedLayer, months: Sequence[Month]) -> Counter[Month]:
    """Rebuild the given months and both lifetime tables, and return fact row counts per month."""
    portfolio_df = marts.portfolio_summary(typed.investments, typed.customers)
    fact_counts, _ = run_concurrently(
        lake.spark,
        lambda: _rebuild_from_transactions(lake, typed, months),
        lambda: lake.curated(PORTFOLIO_SUMMARY).replace(portfolio_df),
    )
    return Counter(fact_counts)


def write_fact(
    lake: Lake, typed: TypedLayer, months: Sequence[Month] | None = None
) -> None:
    """Overwrite the given fact table months (all by default) with no shuffle after the join."""
    table = lake.curated(FACT)
    owners = marts.get_account_owners(typed)
    if months is None:
        table.replace(marts.fact_transactions(typed.transactions, owners), gather=False)
    else:
        filtered_df = typed.transactions.filter(in_months(months))
        table.replace_partitions(
            marts.fact_transactions(filtered_df, owners), months, gather=False
        )


def _rebuild_from_transactions(
    lake: Lake, typed: TypedLayer, months: Sequence[Month]
) -> dict[Month, int]:
    write_fact(lake, typed, months)
    # Read the fact table back so each aggregate scans a few columns instead of repeating the join.
    fact_df = lake.curated(FACT).read_partitions(months)
    customer_table = lake.curated(CUSTOMER_MONTHS)
    category_table = lake.curated(CATEGORY_MONTHS)
    spend_df = marts.monthly_spend_by_customer(fact_df)
    *_, fact_counts = run_concurrently(
        lake.spark,
        lambda: _refresh_account_summary(lake, months),
        lambda: customer_table.replace_partitions(spend_df, months, gather=False),
        lambda: category_table.replace_partitions(
            marts.category_summary_monthly(fact_df), months
        ),
        lambda: count_rows_per_partition(fact_df, MONTH_COLUMNS),
    )
    return fact_counts


def _refresh_account_summary(lake: Lake, months: Sequence[Month]) -> None:
    """Aggregate the rebuilt months per account, then roll up to yearly and lifetime totals."""
    fact = lake.curated(FACT)
    monthly_table = lake.table("state", ACCOUNT_MONTHS)
    yearly_table = lake.table("state", ACCOUNT_YEARS)
    months = sorted(
        {*months, *set(fact.partitions()).difference(monthly_table.partitions())}
    )
    monthly_df = marts.account_totals(
        fact.read_partitions(months), *MONTH_COLUMNS, *marts.ACCOUNT_ATTRIBUTES
    )
    monthly_table.replace_partitions(monthly_df, months, gather=False)

    years = sorted({(year,) for year, _ in months})
    yearly_df = marts.yearly_subtotals(monthly_table.read_partitions(years))
    yearly_table.replace_partitions(yearly_df, years, gather=False)
    lake.curated(ACCOUNT_SUMMARY).replace(marts.combine_subtotals(yearly_table.read()))


def _require_typed_layer(lake: Lake) -> TypedLayer:
    """Return the typed layer, raising if any snapshot table is missing.

    Without the snapshots, a build would record empty months as complete.
    """
    if missing := [
        feed.name for feed in SNAPSHOT_FEEDS if not lake.typed(feed).exists()
    ]:
        raise FileNotFoundError(
            f"load the snapshots first: {lake.base} has no typed {missing}"
        )
    return lake.typed_layer()
