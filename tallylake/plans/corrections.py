"""Load transaction batches as corrections, upserting the latest record for each transaction ID."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_list, desc, inline, struct, when

from tallylake.concurrency import run_concurrently
from tallylake.operators.dedupe import top_per_group
from tallylake.operators.joins import lookup, prefilter_by_keys
from tallylake.plans.account_totals import ACCOUNT_TOTALS, fold_account_totals
from tallylake.plans.curated import CuratedBuild, build_curated
from tallylake.plans.end_to_end import require_reconciled
from tallylake.plans.merge import any_batch_built, swap_rows, count_by_partition
from tallylake.plans.transactions import LoadResult, load_transactions
from tallylake.schemas import MONTH_COLUMNS, TRANSACTION_KEY, TRANSACTIONS
from tallylake.sources.lake import Lake
from tallylake.sources.scratch import staged
from tallylake.sources.tables import Partition


def load_corrections(spark: SparkSession, base: str) -> LoadResult:
    """Run the transaction load with `upsert_rows` instead of the insert-only merge."""
    return load_transactions(spark, base, merge=upsert_rows)


def propagate_corrections(spark: SparkSession, base: str) -> CuratedBuild:
    """Load pending batches as corrections and propagate them to downstream tables.

    Every month with an inserted, updated or removed row is rebuilt, so replaced rows are no longer
    counted. Each step derives its pending work from the lake's state, so a run interrupted between
    steps is completed by the next run.
    """
    require_reconciled(load_corrections(spark, base).reconciliations)
    build = build_curated(spark, base)
    if Lake(spark, base).rolling(ACCOUNT_TOTALS).progress():
        fold_account_totals(spark, base)
    return build


def upsert_rows(
    lake: Lake, clean: DataFrame, batches: Sequence[str]
) -> Counter[Partition]:
    """Upsert clean rows into the typed transactions table and log the action for each ID.

    A correction can move a row out of any month, so all partitions are scanned, but only for their
    key columns. Full rows are read only from partitions that contain a matching ID.
    """
    table = lake.typed(TRANSACTIONS)
    keys_df = prefilter_by_keys(
        table.read().select(*TRANSACTION_KEY), clean, ["txn_id"], clean.count()
    )
    with staged(
        keys_df.join(clean.select("txn_id"), "txn_id", "left_semi")
    ) as matched_keys_df:
        candidates_df = table.read_partitions(table.partitions_of(matched_keys_df))
        existing_df = lookup(
            candidates_df, matched_keys_df, TRANSACTION_KEY, "left_semi"
        )
        with staged(classify_corrections(clean, existing_df)) as actions_df:
            upserts_df = actions_df.filter(col("action") != "unchanged")
            deletes_df = actions_df.select("txn_id", inline("old_months"))
            written_counts, revised_months, _ = run_concurrently(
                lake.spark,
                lambda: count_by_partition(upserts_df),
                lambda: table.partitions_of(deletes_df),
                lambda: lake.correction_log().append(actions_df),
            )
            if any_batch_built(lake, batches):
                revised_months += [(year, month) for _, year, month in written_counts]
            if revised_months:
                lake.revisions.announce(revised_months)
            swap_rows(lake, table, deletes_df, upserts_df)
    return written_counts


def classify_corrections(clean: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the latest clean row per ID with its ``action`` and the replaced rows' ``old_months``.

    The action is ``insert`` for a new ID, ``unchanged`` if the ID exists exactly once with the same
    values, and ``update`` otherwise. An ID has at most one row per batch and one per stored month,
    so groups stay small.
    """
    values = struct(*TRANSACTIONS.fields)
    latest_df = top_per_group(clean, ["txn_id"], [desc("ingest_date")], 1)
    existing_by_id_df = existing_df.groupBy("txn_id").agg(
        collect_list(values).alias("old_values"),
        collect_list(struct(*MONTH_COLUMNS)).alias("months"),
    )
    is_unchanged = col("old_values") == array(values)
    return latest_df.join(existing_by_id_df, "txn_id", "left").select(
        *clean.columns,
        when(is_unchanged, "unchanged")
        .when(~is_unchanged, "update")
        .otherwise("insert")
        .alias("action"),
        when(~is_unchanged, col("months")).alias("old_months"),
    )
