"""Run the load jobs against a scratch lake and return their output."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from tallylake.functions.money import total
from tallylake.plans import (
    compaction,
    corrections,
    dimensions,
    end_to_end,
    orphans,
    transactions,
)
from tallylake.quality import validation
from tallylake.quality.reconciliation import Reconciliation, explain_rejects
from tallylake.reports.business import aggregate_by_segment_month
from tallylake.schemas import (
    ACCOUNTS,
    CUSTOMER_MONTHS,
    CUSTOMERS,
    FEEDS,
    INVESTMENTS,
    MONTH_COLUMNS,
    SNAPSHOT_FEEDS,
    TRANSACTIONS,
    Feed,
)
from tallylake.sources.contents import RESTORED_RUN_ID, open_source
from tallylake.sources.lake import Lake
from tallylake.sources.ledger import LOAD_JOB, ROW_COUNT_COLUMNS, batches_in
from tallylake.sources.scratch import materialize
from tallylake.sources.tables import create_literal_df


def load_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the pending batches and return the typed transaction table."""
    lake = _restore_lake_before_load(spark, folder)
    transactions.load_transactions(spark, lake.base)
    return lake.typed(TRANSACTIONS).read()


def load_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Run the transaction load and return the per-batch row counts recorded in its ledger."""
    lake = _restore_lake_before_load(spark, folder)
    transactions.load_transactions(spark, lake.base)
    entries = lake.ledger(LOAD_JOB).entries()
    return entries.filter(col("recorded_by") != RESTORED_RUN_ID).select(
        "ingest_date", *ROW_COUNT_COLUMNS
    )


def compact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Load transactions and return monthly file and row counts before and after compaction."""
    lake = _restore_lake_before_load(spark, folder)

    def get_partition_counts(suffix: str) -> DataFrame:
        stats = compaction.get_partition_stats(lake.typed(TRANSACTIONS))
        return stats.selectExpr(
            *MONTH_COLUMNS, f"files AS files_{suffix}", f"row_count AS rows_{suffix}"
        )

    transactions.load_transactions(spark, lake.base)
    before = materialize(get_partition_counts("before"))
    compaction.compact_transactions(spark, lake.base)
    return before.join(get_partition_counts("after"), list(MONTH_COLUMNS), "full")


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest customer snapshot and return the typed rows."""
    return _load_snapshots(spark, folder, CUSTOMERS)


def load_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest account snapshot and return the typed rows with a valid customer."""
    return _load_snapshots(spark, folder, CUSTOMERS, ACCOUNTS)


def load_investments(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest investment snapshot and return the typed rows with a valid customer."""
    return _load_snapshots(spark, folder, CUSTOMERS, INVESTMENTS)


def load_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Run the snapshot load and return the reconciliation result for each dataset."""
    lake = open_source(spark, folder).restore(raw=SNAPSHOT_FEEDS)
    return create_literal_df(
        spark,
        [asdict(result) for result in dimensions.load_dimensions(spark, lake.base)],
        "dataset string, ingest_date string, rows_read bigint, duplicates bigint, "
        "valid bigint, rejected bigint, status string",
    )


def rejected_dimension_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the id, reason and offending value of each row quarantined by the snapshot load."""
    lake = open_source(spark, folder).restore(raw=SNAPSHOT_FEEDS)
    dimensions.load_dimensions(spark, lake.base)
    rejects = (
        explain_rejects(feed, lake.quarantine(feed).read()) for feed in SNAPSHOT_FEEDS
    )
    return reduce(DataFrame.unionByName, rejects)


def rejected_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return rejected rows from all raw batches, loaded or not, with reasons and source files."""
    source = open_source(spark, folder)
    quarantine = Lake.in_scratch(spark).quarantine(TRANSACTIONS)
    raw = source.raw(TRANSACTIONS)
    validated = validation.validate(TRANSACTIONS, raw, source.raw(ACCOUNTS))
    partitions = [(batch,) for batch in batches_in(raw)]
    quarantine.replace_partitions(
        validation.rejected(TRANSACTIONS, validated), partitions
    )
    return quarantine.read()


def raw_to_curated(spark: SparkSession, folder: str) -> DataFrame:
    """Run all three pipeline jobs and return monthly totals by segment from the curated layer."""
    lake = _restore_lake_before_load(spark, folder, raw=FEEDS)
    end_to_end.raw_to_curated(spark, lake.base)
    return aggregate_by_segment_month(lake.curated(CUSTOMER_MONTHS).read())


def resume_transaction_load(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a failure between a batch's write and its ledger commit, then restart the load.

    The failure is injected at the second pending batch, or the first if there is only one. Returns
    each batch in the final ledger with the run that recorded it and its stored row count and total
    amount.
    """
    lake = _restore_lake_before_load(spark, folder)
    batches_to_fail = transactions.list_pending_batches(lake)[:2][-1:]

    def inject_failure(results: Sequence[Reconciliation]) -> None:
        if [result.ingest_date for result in results] == batches_to_fail:
            raise InterruptedError(f"drill: stopped before recording {batches_to_fail}")

    with suppress(InterruptedError):
        transactions.load_transactions(
            spark,
            lake.base,
            batches_per_commit=1,
            gate=inject_failure,
            run_name="first_run",
        )
    transactions.load_transactions(spark, lake.base, run_name="restart")

    stored = lake.typed(TRANSACTIONS).read()
    batch_totals = stored.groupBy("ingest_date").agg(
        count("*").alias("stored_rows"), total("amount").alias("total_amount")
    )
    ledger_entries = (
        lake.ledger(LOAD_JOB).entries().select("ingest_date", "recorded_by")
    )
    return ledger_entries.join(batch_totals, "ingest_date", "left").fillna(0)


def upsert_transaction_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the pending batches as corrections and return the transaction table.

    ``action`` is ``insert``, ``update`` or ``unchanged``, or ``kept`` if no batch had the id.
    """
    lake = _restore_lake_before_load(spark, folder)
    corrections.load_corrections(spark, lake.base)
    table = lake.typed(TRANSACTIONS).read()
    correction_log = lake.correction_log().read()
    actions = correction_log.select("txn_id", "action")
    # Upserted rows have their batch's ingest_date, so older rows only need to join to unchanged ids.
    is_recent = coalesce(
        col("ingest_date").isin(batches_in(correction_log)), lit(False)
    )
    unchanged = materialize(actions.filter(col("action") == "unchanged"))
    recent_rows = table.filter(is_recent).join(actions, "txn_id", "left")
    older_rows = table.filter(~is_recent).join(unchanged, "txn_id", "left")
    return recent_rows.unionByName(older_rows).fillna({"action": "kept"})


def replay_orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return orphan transactions (unknown account) with the snapshot that releases each one."""
    source = open_source(spark, folder)
    lake = Lake.in_scratch(spark)
    orphan_rows = orphans.replay_orphans(
        lake, source.raw(TRANSACTIONS), source.raw(ACCOUNTS), source.stored(ACCOUNTS)
    )
    return orphan_rows.select(
        "ingest_date", "txn_id", "account_id", "txn_date", "amount", "released_on"
    )


def _restore_lake_before_load(
    spark: SparkSession, folder: str, raw: Sequence[Feed] = (TRANSACTIONS, ACCOUNTS)
) -> Lake:
    return open_source(spark, folder).restore(
        raw=raw, typed=[TRANSACTIONS], jobs=[LOAD_JOB]
    )


def _load_snapshots(spark: SparkSession, folder: str, *feeds: Feed) -> DataFrame:
    """Load each feed's snapshot in order and return the last feed's typed table."""
    lake = open_source(spark, folder).restore(raw=feeds)
    for feed in feeds:
        dimensions.load_snapshot(lake, feed)
    return lake.typed(feeds[-1]).read()
