"""Data-quality audits of the raw batches and the typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallylake.concurrency import run_concurrently
from tallylake.plans.transactions import preview_load
from tallylake.quality import deliveries, faults, reconciliation, stored, validation
from tallylake.queries.inputs import stored_transactions, typed_layer
from tallylake.schemas import ACCOUNTS, CUSTOMERS, FEEDS, TRANSACTIONS
from tallylake.sources.contents import open_source
from tallylake.sources.lake import Lake
from tallylake.sources.ledger import filter_latest_batch


def batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count the duplicate, rejected, new and already loaded rows in each batch."""
    source = open_source(spark, folder)
    return preview_load(
        source.raw(TRANSACTIONS), source.raw(ACCOUNTS), source.stored(TRANSACTIONS)
    )


def reject_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile rejected rows by batch and reason to help diagnose bad batches."""
    return reconciliation.profile_rejects(_validate_transactions(spark, folder))


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return every batch's valid rows, typed and standardized, before the merge."""
    validated = _validate_transactions(spark, folder)
    return TRANSACTIONS.typed.conform(validation.accepted(TRANSACTIONS, validated))


def conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find ids with conflicting duplicates within a batch, where deduplication loses data."""
    return deliveries.find_conflicting_duplicates(
        open_source(spark, folder).raw(TRANSACTIONS)
    )


def unparsable_value_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Profile unparsable number and date patterns in all feeds, and when each was first seen."""
    source = open_source(spark, folder)
    profiles = (
        deliveries.profile_unparsable_values(source.raw(feed), feed) for feed in FEEDS
    )
    return reduce(DataFrame.unionByName, profiles)


def standardization_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the type, category and merchant values that need standardization in each batch."""
    return deliveries.profile_standardization(
        open_source(spark, folder).raw(TRANSACTIONS)
    )


def customer_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the latest customer snapshot against the stored table: inserts, deletes and updates."""
    source = open_source(spark, folder)
    validated = validation.validate(
        CUSTOMERS, filter_latest_batch(source.raw(CUSTOMERS))
    )
    return deliveries.diff_snapshot(validated, source.stored(CUSTOMERS))


def fact_join_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and amount dropped by the fact join, per month and account."""
    return stored.find_fact_join_losses(typed_layer(spark, folder))


def repeated_txn_id_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find transaction ids duplicated across months and their double-counted amounts."""
    return stored.find_cross_month_duplicates(stored_transactions(spark, folder))


def possible_double_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Find debits stored more than once under different ids."""
    return stored.find_duplicate_charges(stored_transactions(spark, folder))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return ingestion lag statistics and the number of contributing batches per month."""
    return stored.profile_late_arrivals(stored_transactions(spark, folder))


def stored_layer_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nine scheduled data-quality checks on the typed tables."""
    return stored.run_checks(typed_layer(spark, folder))


def inject_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored transactions as strings with labelled faults, plus a ground-truth table."""
    typed = typed_layer(spark, folder)
    lake = Lake.in_scratch(spark)
    labelled = faults.assign_faults(typed.transactions)
    faulty_table = lake.table("drills", faults.FAULTY_TRANSACTIONS)
    run_concurrently(
        spark,
        lambda: faulty_table.replace(
            faults.corrupt(labelled, typed.accounts, typed.transactions)
        ),
        lambda: lake.table("drills", faults.FAULT_GROUND_TRUTH).replace(
            faults.count_injected_faults(labelled)
        ),
    )
    return faulty_table.read()


def fault_answer_key(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows `inject_faults` assigns to each fault, without generating them."""
    return faults.count_injected_faults(
        faults.assign_faults(stored_transactions(spark, folder))
    )


def fault_detection_score(spark: SparkSession, folder: str) -> DataFrame:
    """Measure whether validation detects every injected fault with no false positives."""
    typed = typed_layer(spark, folder)
    return faults.score_fault_detection(typed.transactions, typed.accounts)


def _validate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    source = open_source(spark, folder)
    return validation.validate(
        TRANSACTIONS, source.raw(TRANSACTIONS), source.raw(ACCOUNTS)
    )
