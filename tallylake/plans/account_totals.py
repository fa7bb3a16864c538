"""Update lifetime account totals incrementally from new batches, without rereading history.

Incremental updates are only correct while previously processed batches are unchanged. The totals
therefore track each batch's row count and the lake's revision, and are fully recomputed when either
changes: after corrections, releases, rollbacks, erasures or late-arriving files in a reopened batch.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallylake.plans import marts
from tallylake.schemas import LIFETIME_TYPES, TableSchema
from tallylake.sources.lake import Lake, TypedLayer
from tallylake.sources.ledger import filter_batches, count_rows_per_batch

ACCOUNT_TOTALS = TableSchema(
    "account_totals", {"account_id": "string", **LIFETIME_TYPES, "added_txns": "bigint"}
)


def initialize_account_totals(
    spark: SparkSession,
    base: str,
    batches: Iterable[str] | None = None,
    source: TypedLayer | None = None,
) -> None:
    """Compute the totals from scratch for the given batches (all by default)."""
    lake = Lake.recovered(spark, base)
    typed = source or lake.typed_layer()
    row_counts = count_rows_per_batch(typed.transactions)
    selected_batches = sorted(row_counts if batches is None else set(batches))
    totals_df = _compute_batch_totals(typed, selected_batches).withColumn(
        "added_txns", lit(0)
    )
    lake.rolling(ACCOUNT_TOTALS).publish(
        totals_df, _build_progress_state(lake, row_counts, selected_batches)
    )


def fold_account_totals(
    spark: SparkSession,
    base: str,
    batches: Iterable[str] | None = None,
    source: TypedLayer | None = None,
) -> list[str]:
    """Merge any unprocessed `batches` (all by default) into the totals and return those merged.

    ``added_txns`` is the number of rows the latest update added to an account. The totals and their
    batch list are published atomically, so resubmitting a batch never counts it twice.
    """
    lake = Lake.recovered(spark, base)
    typed = source or lake.typed_layer()
    table = lake.rolling(ACCOUNT_TOTALS)
    row_counts = count_rows_per_batch(typed.transactions)
    progress = table.progress()
    processed_batches = list(progress["batch_rows"]) if progress else []
    pending_batches = sorted(
        set(row_counts if batches is None else batches).difference(processed_batches)
    )
    is_stale = progress is not None and progress != _build_progress_state(
        lake, row_counts, processed_batches
    )
    if pending_batches or is_stale:
        increment_df = _compute_batch_totals(typed, pending_batches).withColumn(
            "added_txns", col("txn_count")
        )
        baseline_df = (
            _compute_batch_totals(typed, processed_batches)
            if is_stale
            else table.read()
        )
        merged_df = (
            baseline_df.withColumn("added_txns", lit(0))
            .unionByName(increment_df)
            .groupBy("account_id")
            .agg(*marts.account_rollup_aggs(), F.sum("added_txns").alias("added_txns"))
        )
        table.publish(
            merged_df,
            _build_progress_state(
                lake, row_counts, [*processed_batches, *pending_batches]
            ),
        )
    return pending_batches


def apply_revisions(lake: Lake) -> None:
    """Refresh the totals, if they exist, to reflect changes to already processed batches."""
    if lake.rolling(ACCOUNT_TOTALS).progress():
        fold_account_totals(lake.spark, lake.base, batches=())


def _build_progress_state(
    lake: Lake, row_counts: Counter[str], batches: Iterable[str]
) -> dict:
    batch_rows = {batch: row_counts[batch] for batch in sorted(batches)}
    return {"revision": lake.revisions.count(), "batch_rows": batch_rows}


def _compute_batch_totals(typed: TypedLayer, batches: list[str]) -> DataFrame:
    summary_df = marts.account_summary(
        filter_batches(typed.transactions, batches), marts.get_account_owners(typed)
    )
    return summary_df.select("account_id", *LIFETIME_TYPES)
