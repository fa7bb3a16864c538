"""Release transactions that were quarantined only because their account had not arrived yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallylake.concurrency import run_concurrently
from tallylake.functions.months import Month
from tallylake.operators.dedupe import deduplicate_by_key, sort_key
from tallylake.operators.joins import salted_lookup
from tallylake.plans import account_totals, curated
from tallylake.plans.known_accounts import known_accounts
from tallylake.plans.merge import new_rows, get_merge_candidates
from tallylake.quality import validation
from tallylake.schemas import MONTH_COLUMNS, TRANSACTION_KEY, TRANSACTIONS, TableSchema
from tallylake.sources.lake import Lake
from tallylake.sources.ledger import batches_in, filter_batches
from tallylake.sources.scratch import materialize, staged
from tallylake.sources.tables import count_rows_per_partition

RELEASED = TableSchema(
    "released_transactions",
    {**TRANSACTIONS.typed.types, "released_on": "string"},
    MONTH_COLUMNS,
)
UNRESOLVED_ORPHANS = TableSchema(
    "orphan_transactions", TRANSACTIONS.rejected.types, ("ingest_date",)
)


def release_orphans(spark: SparkSession, base: str) -> dict[Month, int]:
    """Move quarantined orphans whose account has since arrived into the typed layer.

    Rows are deduplicated by id and month, keeping the first delivered, and existing rows are never
    replaced. Returns the inserted row count per month and rebuilds those months of the curated
    layer. Rows are removed from quarantine only after the merge, so the next run completes an
    interrupted one.
    """
    lake = Lake.recovered(spark, base)
    quarantine = lake.quarantine(TRANSACTIONS)
    is_orphan = col("reject_reason").eqNullSafe("orphan_account")
    orphans = quarantine.read().filter(is_orphan)
    insert_counts = {}
    with staged(
        validation.check(TRANSACTIONS, orphans, known_accounts(lake))
    ) as validated:
        is_valid = col("reject_reason").isNull()
        if batches := batches_in(validated.filter(is_valid)):
            insert_counts = _merge_released(lake, validated)
            partitions = [(batch,) for batch in batches]
            unresolved = filter_batches(validated.filter(~is_valid), batches)
            unresolved = unresolved.withColumn("reject_reason", lit("orphan_account"))
            other_rejects = quarantine.read_partitions(partitions).filter(~is_orphan)
            lake.rewrite(
                quarantine,
                other_rejects.unionByName(quarantine.schema.conform(unresolved)),
                partitions,
            )
    curated.follow_revisions(lake)
    account_totals.apply_revisions(lake)
    return insert_counts


def _merge_released(lake: Lake, validated: DataFrame) -> dict[Month, int]:
    table = lake.typed(TRANSACTIONS)
    order_cols = map(
        col, ["ingest_date", *validation.get_dedup_order_columns(TRANSACTIONS)]
    )
    clean = validation.accepted(
        TRANSACTIONS, validated.withColumn("rank", sort_key([*order_cols]))
    )
    row_counts = count_rows_per_partition(clean, MONTH_COLUMNS)
    candidates = get_merge_candidates(
        table.read_partitions(row_counts), clean, row_counts
    )
    deduplicated = deduplicate_by_key(clean, TRANSACTION_KEY, ["rank"]).drop("rank")
    with staged(new_rows(deduplicated, candidates, several_batches=False)) as inserts:
        if insert_counts := count_rows_per_partition(inserts, MONTH_COLUMNS):
            lake.revisions.announce(insert_counts)
            table.append(inserts)
    return insert_counts


def find_orphan_transactions(
    raw: DataFrame, raw_accounts: DataFrame, stored_accounts: DataFrame
) -> DataFrame:
    """Return rows that failed validation only because their account was unknown at ingest date.

    ``released_on`` is the date of the first snapshot containing the account, or null if none does.
    """
    validated = validation.validate(TRANSACTIONS, raw, stored_accounts)
    orphans = validated.filter(
        "reject_reason = 'orphan_account' AND account_id IS NOT NULL"
    )
    # Cast to date so that min uses a hash aggregate; a string would force a sort aggregate.
    first_date = F.min(col("ingest_date").cast("date")).cast("string")
    release_dates = raw_accounts.groupBy("account_id").agg(
        first_date.alias("released_on")
    )
    quarantined = materialize(orphans)
    joined = salted_lookup(
        quarantined, release_dates, ["account_id"], "left", spread_by=["txn_id"]
    )
    return joined.filter("released_on IS NULL OR released_on > ingest_date")


def replay_orphans(
    lake: Lake, raw: DataFrame, raw_accounts: DataFrame, stored_accounts: DataFrame
) -> DataFrame:
    """Reconstruct orphans and their release dates from past batches and return them as typed rows.

    Released rows go to ``transformed/released_transactions``, ready to be merged. The others go to
    ``rejected/orphan_transactions`` with their raw values. Each run overwrites both tables.
    """
    orphans = materialize(find_orphan_transactions(raw, raw_accounts, stored_accounts))
    typed = validation.accepted(
        TRANSACTIONS, orphans.withColumn("reject_reason", lit(None))
    )
    is_released = col("released_on").isNotNull()
    run_concurrently(
        lake.spark,
        lambda: lake.table("transformed", RELEASED).replace(typed.filter(is_released)),
        lambda: lake.table("rejected", UNRESOLVED_ORPHANS).replace(
            orphans.filter(~is_released)
        ),
    )
    return RELEASED.conform(typed)
