"""Roll back bad loads by removing every batch after a cutoff so that it can be reloaded."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tallylake.functions.months import Month
from tallylake.plans import account_totals, curated
from tallylake.schemas import TRANSACTIONS
from tallylake.sources.lake import Lake
from tallylake.sources.ledger import CURATED_JOB, LOAD_JOB


def roll_back(spark: SparkSession, base: str, cutoff: str) -> list[Month]:
    """Remove the batches after `cutoff` from the lake at `base` and return the affected months.

    Batches are removed from the typed layer, the quarantine, the curated tables and both job
    ledgers; their landing files are retained. Each step derives its work from the current state,
    so the next run completes an interrupted one.

    Raises ValueError if corrections in these batches overwrote rows, which cannot be restored.
    """
    lake = Lake.recovered(spark, base)
    table = lake.typed(TRANSACTIONS)
    quarantine = lake.quarantine(TRANSACTIONS)
    after_cutoff = col("ingest_date") > cutoff
    log = lake.correction_log()
    if (
        log.exists()
        and not log.read().filter(after_cutoff & (col("action") == "update")).isEmpty()
    ):
        raise ValueError(
            f"corrections after {cutoff} replaced rows that cannot be brought back"
        )

    if months := table.partitions_of(table.read().filter(after_cutoff)):
        lake.revisions.announce(months)
        lake.rewrite(table, table.read_partitions(months).filter(~after_cutoff), months)
    quarantine.empty(
        partition for partition in quarantine.partitions() if partition > (cutoff,)
    )
    curated.follow_revisions(lake)
    account_totals.apply_revisions(lake)
    for ledger in map(lake.ledger, (CURATED_JOB, LOAD_JOB)):
        ledger.reopen(batch for batch in ledger.finished() if batch > cutoff)
    return months
