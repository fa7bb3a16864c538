"""Erase customers who were deleted from the source system, along with all their data.

Landing files and the account id index built from them are retained. So is Spark's streaming state;
restart streams from a new checkpoint if that state must be erased too.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tallylake.concurrency import run_concurrently
from tallylake.operators.joins import lookup, salted_lookup
from tallylake.plans import curated
from tallylake.plans.account_history import ACCOUNT_HISTORY
from tallylake.plans.account_totals import ACCOUNT_TOTALS
from tallylake.plans.dimensions import read_latest_snapshot
from tallylake.plans.orphans import RELEASED, UNRESOLVED_ORPHANS
from tallylake.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    FACT,
    FLAT_FACT,
    INVESTMENTS,
    SNAPSHOT_FEEDS,
    TRANSACTIONS,
)
from tallylake.sizing import fits_broadcast
from tallylake.sources.lake import Lake
from tallylake.sources.scratch import staged
from tallylake.sources.tables import ParquetTable, Partition, RollingTable
from tallylake.streaming.load import STREAMED_TRANSACTIONS, STREAMED_REJECTS
from tallylake.streaming.refunds import REFUND_CANDIDATES, REFUND_MATCHES

# Auxiliary tables where other jobs store copies of transactions, as (layer, schema) pairs.
_SIDE_TABLES = (
    ("curated", FLAT_FACT),
    ("curated", REFUND_MATCHES),
    ("rejected", UNRESOLVED_ORPHANS),
    ("rejected", STREAMED_REJECTS),
    ("state", REFUND_CANDIDATES),
    ("transformed", RELEASED),
    ("transformed", STREAMED_TRANSACTIONS),
)


def erase_departed_customers(spark: SparkSession, base: str) -> int:
    """Erase stored customers who are missing from the latest snapshot and return their count.

    Run this before loading that snapshot. Their accounts, transactions, rejects and trades are
    deleted from every table, and only the affected month and batch partitions are rewritten.
    Customer rows are deleted last, so the next run completes an interrupted one.

    A customer with an invalid row still counts as present, and an empty snapshot erases nothing.
    A snapshot with malformed lines raises ValueError, since they could belong to any customer.
    """
    lake = Lake.recovered(spark, base)
    snapshot_ids = _read_erasure_requests(lake)
    if snapshot_ids is None:
        return 0
    customers = lake.typed(CUSTOMERS)
    accounts = lake.typed(ACCOUNTS)
    missing_customers = customers.read().join(snapshot_ids, "customer_id", "left_anti")
    with staged(missing_customers.select("customer_id")) as customer_ids:
        if count := customer_ids.count():
            owned_accounts = lookup(
                accounts.read(), customer_ids, ["customer_id"], "left_semi"
            )
            with staged(owned_accounts.select("account_id")) as account_ids:
                _erase_customer_data(lake, customer_ids, account_ids)
            _erase_from_table(lake, accounts, customer_ids)
            _erase_from_table(lake, customers, customer_ids)
    return count


def _read_erasure_requests(lake: Lake) -> DataFrame | None:
    snapshot = read_latest_snapshot(lake, CUSTOMERS)
    if snapshot is None:
        return None
    batch, snapshot_df = snapshot
    line_count, malformed_count = snapshot_df.agg(
        F.count("*"), count_if("malformed")
    ).first()
    if malformed_count:
        raise ValueError(
            f"the customer snapshot of {batch} has {malformed_count} unreadable lines"
        )
    return snapshot_df.select("customer_id").distinct() if line_count else None


def _erase_customer_data(
    lake: Lake, customer_ids: DataFrame, account_ids: DataFrame
) -> None:
    transactions = lake.typed(TRANSACTIONS)
    # A month built before an account changed owner may also reference a deleted customer.
    fact_months = _find_affected_partitions(lake.curated(FACT), customer_ids)
    lake.revisions.announce(
        [*_find_affected_partitions(transactions, account_ids), *fact_months]
    )
    account_tables = [transactions, lake.quarantine(TRANSACTIONS)]
    account_tables += [lake.table(layer, schema) for layer, schema in _SIDE_TABLES]
    customer_tables = [lake.typed(INVESTMENTS), *map(lake.quarantine, SNAPSHOT_FEEDS)]
    rolling_tables = map(lake.rolling, (ACCOUNT_TOTALS, ACCOUNT_HISTORY))
    run_concurrently(
        lake.spark,
        *(
            partial(_erase_from_table, lake, table, account_ids)
            for table in account_tables
        ),
        *(
            partial(_erase_from_table, lake, table, customer_ids)
            for table in customer_tables
        ),
        *(partial(_erase_from_rolling, table, account_ids) for table in rolling_tables),
    )
    curated.follow_revisions(lake)


def _find_affected_partitions(table: ParquetTable, ids: DataFrame) -> list[Partition]:
    """Return the partitions containing any of `ids`, or ``[()]`` if an unpartitioned table does."""
    if not table.exists():
        return []
    stored_ids = table.read().select(*ids.columns, *table.schema.partition_by)
    matches = lookup(
        stored_ids if fits_broadcast(ids) else stored_ids.distinct(), ids, ids.columns
    )
    if table.schema.partition_by:
        return table.partitions_of(matches)
    return [] if matches.isEmpty() else [()]


def _exclude_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    return salted_lookup(df, ids, ids.columns, "left_anti", spread_by=df.columns)


def _erase_from_table(lake: Lake, table: ParquetTable, ids: DataFrame) -> None:
    if partitions := _find_affected_partitions(table, ids):
        lake.rewrite(
            table, _exclude_ids(table.read_partitions(partitions), ids), partitions
        )


def _erase_from_rolling(table: RollingTable, ids: DataFrame) -> None:
    if (progress := table.progress()) is not None:
        table.publish(_exclude_ids(table.read(), ids), progress)
        table.forget_previous()
