"""Run the maintenance jobs against a scratch lake and return their output."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tallylake.concurrency import run_concurrently
from tallylake.functions.money import total
from tallylake.plans import corrections, curated, dimensions, erasure, orphans, rollback
from tallylake.plans.transactions import load_transactions
from tallylake.quality.curated import control_totals, compute_monthly_totals
from tallylake.quality.stored import compute_table_totals
from tallylake.schemas import (
    ACCOUNT_SUMMARY,
    ACCOUNTS,
    CASH_FLOW_TYPES,
    CUSTOMERS,
    FACT,
    FEEDS,
    LIFETIME_TYPES,
    MONTH_COLUMNS,
    TRANSACTION_KEY,
    TRANSACTIONS,
    Feed,
)
from tallylake.sources import files
from tallylake.sources.contents import DatasetSource, open_source
from tallylake.sources.lake import Lake
from tallylake.sources.ledger import (
    CURATED_JOB,
    PROCESSED_DATES_KEY,
    LOAD_JOB,
    filter_batches,
)
from tallylake.sources.scratch import materialize
from tallylake.sources.tables import create_literal_df

_LOAD_INPUTS = (TRANSACTIONS, ACCOUNTS)


def incremental_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load and the curated refresh twice and return a summary for each job run."""
    source = open_source(spark, folder)
    lake = source.restore(raw=_LOAD_INPUTS, typed=FEEDS, jobs=[LOAD_JOB, CURATED_JOB])
    typed = source.typed_layer()
    processed_rows = filter_batches(
        typed.transactions, lake.ledger(CURATED_JOB).finished()
    )
    months = lake.curated(FACT).partitions_of(processed_rows)
    curated.rebuild(lake, typed._replace(transactions=processed_rows), months)
    summaries = [
        {"run": run, "job": name, **job(spark, lake.base).figures()}
        for run in (1, 2)
        for name, job in (
            (LOAD_JOB, load_transactions),
            (CURATED_JOB, curated.build_curated),
        )
    ]
    return create_literal_df(
        spark,
        summaries,
        "run int, job string, available array<string>, finished array<string>, "
        "pending array<string>, affected_months array<string>, new_rows bigint, "
        "already_present bigint, table_rows bigint",
    )


def json_state_handover(spark: SparkSession, folder: str) -> DataFrame:
    """Run a load, simulate an external tool resetting batches in the state file, and load again.

    The reset batches are those that were already processed at the start and have raw files.
    Returns each batch in the final state file, the run that loaded it and what that run added.
    """
    source = open_source(spark, folder)
    lake = source.restore(raw=_LOAD_INPUTS, typed=[TRANSACTIONS], jobs=[LOAD_JOB])
    state_file = lake.ledger(LOAD_JOB).path
    run_load = partial(load_transactions, spark, lake.base, batches_per_commit=1)

    def read_processed_batches() -> list[str]:
        return json.loads(files.read_small_file(spark, state_file) or "{}").get(
            PROCESSED_DATES_KEY, []
        )

    first_run = run_load()
    reset_batches = set(first_run.finished).intersection(first_run.available())
    retained_batches = [
        batch for batch in read_processed_batches() if batch not in reset_batches
    ]
    files.write_note(
        spark, state_file, json.dumps({PROCESSED_DATES_KEY: retained_batches})
    )
    run_by_batch = dict.fromkeys(first_run.pending, 1) | dict.fromkeys(
        run_load().pending, 2
    )

    batches = [
        {
            "ingest_date": batch,
            "position": position,
            "loaded_in": run_by_batch.get(batch, 0),
        }
        for position, batch in enumerate(read_processed_batches(), 1)
    ]
    after = (
        lake.typed(TRANSACTIONS).read().selectExpr("ingest_date", "1 AS rows", "amount")
    )
    before = source.stored(TRANSACTIONS).selectExpr("ingest_date", "-1", "-amount")
    deltas = after.union(before).groupBy("ingest_date")
    deltas = deltas.agg(
        F.sum("rows").alias("added_rows"),
        total("amount").alias("added_amount"),
        count_if(col("rows") > 0).alias("stored_rows"),
    )
    state = create_literal_df(
        spark, batches, "ingest_date string, position int, loaded_in int"
    )
    return state.join(deltas, "ingest_date", "left").fillna(0)


def release_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Release quarantined orphans whose account has since arrived and return all transactions.

    Each row includes a ``released`` flag and its customer and segment from the fact table.
    """
    source = open_source(spark, folder)
    join_keys = list(TRANSACTION_KEY)
    lake = _create_populated_lake(source, raw=[CUSTOMERS, ACCOUNTS])
    for feed in (CUSTOMERS, ACCOUNTS):
        dimensions.load_snapshot(lake, feed)
    orphans.release_orphans(spark, lake.base)
    before = source.stored(TRANSACTIONS).selectExpr(*join_keys, "false AS released")
    owners = lake.curated(FACT).read().select(*join_keys, "customer_id", "segment")
    flagged = (
        lake.typed(TRANSACTIONS)
        .read()
        .join(before, join_keys, "left")
        .fillna({"released": True})
    )
    output_columns = *TRANSACTIONS.typed.columns, "released", "customer_id", "segment"
    return flagged.join(owners, join_keys, "left").select(*output_columns)


def propagate_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's lifetime totals once corrections have reached them, and how they changed."""
    lake = open_source(spark, folder).restore(
        raw=_LOAD_INPUTS, typed=FEEDS, jobs=[LOAD_JOB]
    )
    curated.build_curated(spark, lake.base)
    summary = lake.curated(ACCOUNT_SUMMARY)
    renames = {name: f"old_{name}" for name in CASH_FLOW_TYPES}
    before = materialize(
        summary.read().select("account_id", *renames).withColumnsRenamed(renames)
    )
    corrections.propagate_corrections(spark, lake.base)
    return (
        summary.read()
        .join(before, "account_id", "full")
        .fillna(0)
        .selectExpr(
            "account_id",
            *LIFETIME_TYPES,
            "txn_count - old_txn_count AS count_change",
            "total_debit - old_total_debit AS debit_change",
            "total_credit - old_total_credit AS credit_change",
        )
    )


def rollback_batches(
    spark: SparkSession, folder: str, until: str = "2026-05-31"
) -> DataFrame:
    """Roll back all batches after a cutoff and return removed and remaining totals by month."""
    source = open_source(spark, folder)
    lake = _create_populated_lake(source, jobs=[LOAD_JOB])
    rollback.roll_back(spark, lake.base, until)
    before = source.stored(TRANSACTIONS).selectExpr(
        *MONTH_COLUMNS, "1 AS rows", "amount"
    )
    after = lake.typed(TRANSACTIONS).read().selectExpr(*MONTH_COLUMNS, "-1", "-amount")
    deltas = before.union(after).groupBy(*MONTH_COLUMNS)
    deltas = deltas.agg(
        F.sum("rows").alias("removed_rows"),
        total("amount").alias("removed_amount"),
        count_if(col("rows") < 0).alias("typed_rows"),
    )
    action = "if(removed_rows = 0, 'untouched', if(typed_rows = 0, 'dropped', 'rebuilt')) AS action"
    monthly = deltas.join(
        compute_monthly_totals(lake), list(MONTH_COLUMNS), "left"
    ).fillna(0)
    return monthly.selectExpr(*MONTH_COLUMNS, action, "* EXCEPT (year, month)")


def erase_departed_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Erase departed customers and return each table's before/after row counts and final amount."""
    lake = _create_populated_lake(open_source(spark, folder), raw=[CUSTOMERS])

    def compute_totals() -> DataFrame:
        return compute_table_totals(lake).unionByName(
            control_totals(lake).drop("source_rows")
        )

    before = materialize(
        compute_totals().selectExpr("table_name", "row_count AS rows_before")
    )
    erasure.erase_departed_customers(spark, lake.base)
    return before.join(
        compute_totals().withColumnRenamed("row_count", "rows_after"), "table_name"
    )


def _create_populated_lake(
    source: DatasetSource, raw: Sequence[Feed] = (), jobs: Sequence[str] = ()
) -> Lake:
    """Create a lake with the typed layer and its quarantine, and build the curated layer."""
    lake = source.restore(raw, FEEDS, jobs)
    run_concurrently(
        source.spark,
        lambda: lake.quarantine(TRANSACTIONS).replace(source.quarantined()),
        lambda: curated.build_curated(source.spark, lake.base),
    )
    return lake
