"""Replay a lake through the streaming jobs, with a restart midway, and return their tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans import marts
from tallylake.queries.inputs import stored_transactions, typed_layer
from tallylake.reports.outliers import filter_categorized_debits
from tallylake.schemas import ACCOUNTS, TRANSACTIONS
from tallylake.sources.contents import open_source
from tallylake.sources.lake import Lake
from tallylake.streaming import alerts, load, refunds, totals
from tallylake.streaming.runner import replay


def stream_load_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming load over all raw transactions and return the typed table."""
    source = open_source(spark, folder)
    lake = Lake.in_scratch(spark)
    job = partial(
        load.load_transactions, lake=lake, accounts=lambda: source.raw(ACCOUNTS)
    )
    replay(source.raw(TRANSACTIONS), job)
    return (
        lake.table("transformed", load.STREAMED_TRANSACTIONS)
        .read()
        .select(*TRANSACTIONS.typed.columns)
    )


def stream_validation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return running counts of valid and invalid rows per source file."""
    source = open_source(spark, folder)
    lake = Lake.in_scratch(spark)
    job = partial(
        totals.validation_counts, lake=lake, accounts=lambda: source.raw(ACCOUNTS)
    )
    replay(source.raw(TRANSACTIONS), job)
    return lake.rolling(totals.VALIDATION_COUNTS).read()


def stream_daily_segment_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return running daily totals per customer segment, including late-arriving rows."""
    typed = typed_layer(spark, folder)
    lake = Lake.in_scratch(spark)
    job = partial(
        totals.daily_segment_volume,
        lake=lake,
        owners=lambda: marts.get_account_owners(typed),
    )
    replay(typed.transactions.drop("txn_id", "category", "merchant"), job)
    return lake.rolling(totals.DAILY_SEGMENT_VOLUME).read()


def stream_account_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's running net flow and latest transaction."""
    lake = Lake.in_scratch(spark)
    transactions = stored_transactions(spark, folder).drop("category", "merchant")
    replay(transactions, partial(totals.account_flows, lake=lake))
    return lake.upserted(totals.ACCOUNT_FLOWS).read()


def stream_outlier_alerts(
    spark: SparkSession, folder: str, year: int = 2026
) -> DataFrame:
    """Flag incoming debits more than three standard deviations above their category mean.

    Baselines are computed from the stored transactions for `year`.
    """
    source = open_source(spark, folder)
    lake = Lake.in_scratch(spark)
    alerts.publish_baselines(
        lake, filter_categorized_debits(source.stored(TRANSACTIONS), year)
    )
    replay(source.raw(TRANSACTIONS), partial(alerts.outlier_alerts, lake=lake))
    return lake.curated(alerts.OUTLIER_ALERTS).read()


def stream_refund_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Match credits to the debits they may refund, regardless of arrival order."""
    lake = Lake.in_scratch(spark)
    payments = stored_transactions(spark, folder).drop("category")
    replay(payments, partial(refunds.refund_matches, lake=lake))
    return lake.curated(refunds.REFUND_MATCHES).read().drop("micro_batch")
