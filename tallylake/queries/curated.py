"""Run curated-layer build and maintenance jobs in a scratch lake and return their output."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallylake.concurrency import run_concurrently
from tallylake.functions.months import Month
from tallylake.plans import account_history as history
from tallylake.plans import account_totals, curated, dimensions, marts, restatement
from tallylake.quality.curated import control_totals, compute_monthly_totals
from tallylake.queries.inputs import (
    create_lake_with_fact,
    typed_layer,
    read_fact_inputs,
)
from tallylake.schemas import (
    ACCOUNT_SUMMARY,
    ACCOUNTS,
    CATEGORY_MONTHS,
    CURATED,
    CUSTOMER_MONTHS,
    CUSTOMERS,
    FACT,
    MONTH_COLUMNS,
    PORTFOLIO_SUMMARY,
    TRANSACTIONS,
    TableSchema,
)
from tallylake.sources.catalog import Catalog
from tallylake.sources.contents import open_source
from tallylake.sources.lake import Lake
from tallylake.sources.ledger import CURATED_JOB, filter_batches
from tallylake.sources.scratch import materialize
from tallylake.sources.tables import create_literal_df


def fact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Write transactions enriched with account and customer attributes, partitioned by month."""
    return create_lake_with_fact(spark, folder).curated(FACT).read()


def monthly_spend_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Write transaction count, debits, credits and net flow per customer, partitioned by month."""
    return _write_and_read_table(
        CUSTOMER_MONTHS,
        marts.monthly_spend_by_customer(*read_fact_inputs(spark, folder)),
    )


def category_summary_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Write the count, total, mean and maximum amount per category, partitioned by month."""
    return _write_and_read_table(
        CATEGORY_MONTHS,
        marts.category_summary_monthly(*read_fact_inputs(spark, folder)),
    )


def account_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write each account's lifetime count, debits, credits and first and last transaction date."""
    typed = typed_layer(spark, folder)
    summary = marts.account_summary(typed.transactions, marts.get_account_owners(typed))
    return _write_and_read_table(ACCOUNT_SUMMARY, summary)


def portfolio_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the trade count, units and amount invested per customer and product."""
    typed = typed_layer(spark, folder)
    return _write_and_read_table(
        PORTFOLIO_SUMMARY, marts.portfolio_summary(typed.investments, typed.customers)
    )


def build_curated(spark: SparkSession, folder: str) -> DataFrame:
    """Build all five curated tables from scratch and return their control totals."""
    lake = Lake.in_scratch(spark)
    curated.build_curated(spark, lake.base, source=typed_layer(spark, folder))
    return control_totals(lake)


def refresh_curated(
    spark: SparkSession, folder: str, until: str = "2026-05-31"
) -> DataFrame:
    """Incrementally refresh the curated layer up to a cutoff batch and return monthly totals.

    The layer is first built to the state recorded in the source's ledger. ``lost_rows`` counts
    the rows that the join dropped from a ``rebuilt`` month.
    """
    source = open_source(spark, folder)
    lake = Lake.in_scratch(spark)
    typed = source.typed_layer()
    processed_txns = filter_batches(
        typed.transactions, source.finished_batches(CURATED_JOB)
    )
    curated.build_curated(
        spark, lake.base, source=typed._replace(transactions=processed_txns)
    )
    refresh_result = curated.build_curated(spark, lake.base, until, source=typed)

    join_losses = create_literal_df(
        spark,
        [asdict(month) for month in refresh_result.months],
        "year int, month int, transactions bigint, fact_rows bigint",
    ).selectExpr(*MONTH_COLUMNS, "transactions - fact_rows AS lost_rows")
    totals = compute_monthly_totals(lake)
    metric_columns = [name for name in totals.columns if name not in MONTH_COLUMNS]
    return (
        totals.join(join_losses, list(MONTH_COLUMNS), "full")
        .fillna(0, metric_columns)
        .selectExpr(
            *MONTH_COLUMNS,
            "lost_rows IS NOT NULL AS rebuilt",
            *metric_columns,
            "lost_rows",
        )
    )


def affected_months(spark: SparkSession, folder: str) -> DataFrame:
    """List the months the next curated build will rebuild, with triggering batches and cost."""
    source = open_source(spark, folder)
    return curated.preview_build(
        source.stored(TRANSACTIONS), source.finished_batches(CURATED_JOB)
    )


def register_catalog_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Register the curated tables without their latest month, then build and register that month.

    Returns each table's catalog partition count after each step, and its final row count.
    """
    typed = typed_layer(spark, folder)
    lake = Lake.in_scratch(spark)
    counts = marts.aggregate_fact(
        typed.transactions,
        marts.get_account_owners(typed),
        MONTH_COLUMNS,
        {"rows": lit(1)},
    )
    months = lake.curated(FACT).partitions_of(counts)

    def build_and_register(
        catalog: Catalog, target_months: Sequence[Month]
    ) -> dict[str, int]:
        curated.rebuild(lake, typed, target_months)
        catalog.register()
        return {t.name: catalog.partition_count(t) for t in CURATED if t.partition_by}

    with Catalog.temporary(lake) as catalog:
        before = build_and_register(catalog, months[:-1])
        after = build_and_register(catalog, months[-1:])
        table_stats = (
            catalog.table(schema).agg(
                lit(schema.name).alias("table_name"),
                lit(before.get(schema.name)).cast("bigint").alias("partitions_before"),
                lit(after.get(schema.name)).cast("bigint").alias("partitions_after"),
                count("*").alias("row_count"),
            )
            for schema in CURATED
        )
        return materialize(reduce(DataFrame.unionByName, table_stats))


def account_summary_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize lifetime account totals from the processed batches, then merge in the rest.

    The latest batch is then replayed to simulate a retry, which must be a no-op.
    """
    source = open_source(spark, folder)
    lake = Lake.in_scratch(spark)
    typed = source.typed_layer()
    processed_batches = source.finished_batches(CURATED_JOB)
    account_totals.initialize_account_totals(spark, lake.base, processed_batches, typed)
    update_totals = partial(
        account_totals.fold_account_totals, spark, lake.base, source=typed
    )
    merged_batches = update_totals()
    update_totals(batches=merged_batches[-1:])
    return lake.rolling(account_totals.ACCOUNT_TOTALS).read()


def restate_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Restate past months with the latest snapshot's segments and return the reassigned volume."""
    source = open_source(spark, folder)
    lake = source.restore(raw=[CUSTOMERS])
    typed = source.typed_layer()
    monthly_spend = marts.monthly_spend_by_customer(
        typed.transactions, marts.get_account_owners(typed)
    )
    run_concurrently(
        spark,
        lambda: curated.write_fact(lake, typed),
        lambda: lake.curated(CUSTOMER_MONTHS).replace(monthly_spend, gather=False),
        lambda: dimensions.load_snapshot(lake, CUSTOMERS),
    )
    return restatement.restate_segments(spark, lake.base)


def account_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each account's owner and status history, merging the latest snapshot last."""
    lake = open_source(spark, folder).restore(raw=[ACCOUNTS])
    for until in lake.landing.batches(ACCOUNTS.name)[-2:]:
        history.update_account_history(spark, lake.base, until)
    return lake.rolling(history.ACCOUNT_HISTORY).read()


def _write_and_read_table(schema: TableSchema, rows: DataFrame) -> DataFrame:
    table = Lake.in_scratch(rows.sparkSession).curated(schema)
    table.replace(rows)
    return table.read()
