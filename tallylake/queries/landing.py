"""Inspect landing files as the load jobs will read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallylake.plans.known_accounts import known_accounts
from tallylake.quality import deliveries
from tallylake.schemas import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from tallylake.sources.contents import open_source
from tallylake.sources.lake import Lake
from tallylake.sources.ledger import LOAD_JOB
from tallylake.sources.text_files import write_text_files


def discover_batches(spark: SparkSession, folder: str) -> DataFrame:
    """List the batches and snapshots in the landing folders and which the next run will load."""
    return deliveries.batch_inventory(_create_lake_with_files(spark, folder, LOAD_JOB))


def read_transaction_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all landed transactions as raw strings, with their source file and batch."""
    landing = _create_lake_with_files(spark, folder).landing
    return landing.read(TRANSACTIONS, landing.batches(TRANSACTIONS.name)).drop(
        "malformed"
    )


def read_customer_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest customer snapshot as raw strings, flagging corrupt records ``malformed``."""
    landing = _create_lake_with_files(spark, folder).landing
    return landing.read(CUSTOMERS, landing.batches(CUSTOMERS.name)[-1:]).drop(
        "source_file"
    )


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each transaction file's header and count its blank, short and long lines."""
    return deliveries.audit_csv_files(open_source(spark, folder).landing_lines())


def known_account_ids(spark: SparkSession, folder: str) -> DataFrame:
    """List the accounts used by the orphan check, with the first and last snapshot of each.

    To simulate late-arriving files, snapshots land in two parts: open accounts first, then the rest
    with the column order reversed. An account is ``late`` if it appears only in the second part.
    """
    accounts = open_source(spark, folder).raw(ACCOUNTS)
    lake = Lake.in_scratch(spark)
    is_open = col("status").eqNullSafe("OPEN")
    lake.landing.repack(ACCOUNTS, accounts.filter(is_open))
    initial_accounts = known_accounts(lake).selectExpr("account_id", "false AS late")
    lake.landing.repack(ACCOUNTS, accounts.filter(~is_open), ACCOUNTS.fields[::-1])
    return (
        known_accounts(lake)
        .join(initial_accounts, "account_id", "left")
        .fillna({"late": True})
    )


def _create_lake_with_files(spark: SparkSession, folder: str, *jobs: str) -> Lake:
    source = open_source(spark, folder)
    lake = source.restore(jobs=jobs)
    write_text_files(source.landing_lines(), lake.base)
    return lake
