"""Overwrite the typed customers, accounts and investments tables with their latest snapshots."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallylake.concurrency import run_concurrently
from tallylake.quality import validation
from tallylake.quality.reconciliation import Reconciliation, reconcile
from tallylake.schemas import ACCOUNTS, CUSTOMERS, INVESTMENTS, Feed
from tallylake.sources.lake import Lake
from tallylake.sources.landing import get_default_ingest_date
from tallylake.sources.scratch import staged
from tallylake.sources.tables import create_empty_df

log = logging.getLogger(__name__)


def load_dimensions(
    spark: SparkSession, base: str, ingest_date: str | None = None
) -> list[Reconciliation]:
    """Load all three snapshots of the lake at `base` and return their reconciliations.

    Customers load first because the other two feeds are validated against the customers table.
    `ingest_date` (today by default) is used for datasets delivered without snapshot directories.
    """
    load = partial(load_snapshot, Lake.recovered(spark, base), ingest_date=ingest_date)
    customers_result = load(CUSTOMERS)
    return [
        customers_result,
        *run_concurrently(spark, partial(load, ACCOUNTS), partial(load, INVESTMENTS)),
    ]


def load_snapshot(
    lake: Lake, feed: Feed, ingest_date: str | None = None
) -> Reconciliation:
    """Overwrite a feed's typed and quarantine tables, then reconcile the written row counts.

    If the feed has no snapshot, an existing table is left unchanged.
    """
    table = lake.typed(feed)
    quarantine = lake.quarantine(feed)
    snapshot = read_latest_snapshot(lake, feed, ingest_date)
    if snapshot is None:
        log.warning("no snapshot of %s has been delivered", feed.name)
        if not table.exists():
            table.replace(create_empty_df(lake.spark, feed.typed.ddl))
        return Reconciliation(feed.name, None)
    snapshot_date, snapshot_df = snapshot
    customers_df = None if feed is CUSTOMERS else lake.typed(CUSTOMERS).read()
    with (
        staged(feed.raw.conform(snapshot_df)) as raw_df,
        staged(validation.validate(feed, raw_df, customers_df)) as checked_df,
    ):
        run_concurrently(
            lake.spark,
            lambda: table.replace(validation.accepted(feed, checked_df)),
            lambda: quarantine.replace(
                validation.rejected(feed, checked_df).hint("rebalance")
            ),
        )
        counts = reconcile(feed, raw_df, table.read(), quarantine.read()).collect()
    result = Reconciliation(
        feed.name, **(counts[0].asDict() if counts else {"ingest_date": snapshot_date})
    )
    result.report()
    return result


def read_latest_snapshot(
    lake: Lake, feed: Feed, fallback_date: str | None = None
) -> tuple[str, DataFrame] | None:
    """Return the date and raw rows of a feed's latest snapshot, or None if there is no snapshot."""
    if batches := lake.landing.batches(feed.name):
        return batches[-1], lake.landing.read(feed, batches[-1:])
    if lake.landing.has_flat_files(feed):
        snapshot_date = fallback_date or get_default_ingest_date()
        return snapshot_date, lake.landing.read_flat(feed, snapshot_date)
    return None
