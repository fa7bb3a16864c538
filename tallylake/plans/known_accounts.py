"""Index the accounts a transaction may reference: every id seen in any delivered account file.

Invalid rows are included, so a transaction is not rejected for an error in its account's row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallylake.schemas import ACCOUNTS, TableSchema, string_columns
from tallylake.sources.lake import Lake
from tallylake.sources.landing import UNPARTITIONED_BATCH

KNOWN_ACCOUNTS = TableSchema(
    "account_index", string_columns("account_id", "first_snapshot", "last_snapshot")
)


def known_accounts(lake: Lake) -> DataFrame:
    """Incrementally refresh the lake's account id index and return it.

    Full snapshots accumulate much faster than transactions, so the index stores a file signature
    per snapshot and reads only new or changed ones, regardless of age. If there are none, nothing
    is written. The ``account_id`` column is located using each file's own header.
    """
    landing = lake.landing
    index = lake.rolling(KNOWN_ACCOUNTS, "state")
    snapshots = landing.batches(ACCOUNTS.name) + [
        UNPARTITIONED_BATCH
    ] * landing.has_flat_files(ACCOUNTS)
    signatures = {
        snapshot: landing.signature(ACCOUNTS.name, snapshot) for snapshot in snapshots
    }
    indexed_signatures = index.progress() or {}
    if changed := [s for s in snapshots if signatures[s] != indexed_signatures.get(s)]:
        ids = landing.read_by_header(ACCOUNTS, changed, "account_id").dropna(
            subset="account_id"
        )
        snapshot_columns = dict.fromkeys(
            ("first_snapshot", "last_snapshot"), col("ingest_date")
        )
        combined = index.read().union(
            KNOWN_ACCOUNTS.conform(ids.withColumns(snapshot_columns))
        )
        # Most ids occur once per task, so map-side aggregation would only add a sort.
        grouped = combined.repartition("account_id").groupBy("account_id")
        first_seen = F.min("first_snapshot")
        last_seen = F.max("last_snapshot")
        index.publish(
            grouped.agg(first_seen, last_seen).toDF(*KNOWN_ACCOUNTS.columns), signatures
        )
    return index.read()
