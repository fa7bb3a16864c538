"""Streaming transaction ingestion whose result is independent of arrival order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif
from pyspark.sql.streaming import DataStreamWriter

from tallylake.concurrency import run_concurrently
from tallylake.operators.dedupe import deduplicate_by_key, sort_key
from tallylake.plans.merge import get_merge_candidates, swap_rows
from tallylake.quality import validation
from tallylake.schemas import (
    MONTH_COLUMNS,
    TRANSACTION_KEY,
    TRANSACTIONS,
    TableSchema,
    string_columns,
)
from tallylake.sources.lake import Lake
from tallylake.sources.scratch import released_afterwards, staged
from tallylake.sources.tables import ParquetTable, count_rows_per_partition

# A stored row must be ranked against duplicates that arrive later, so it keeps its source file and
# any raw value that differs from the typed value. These columns are almost always null.
_RAW_COLUMN_NAMES = {field: f"delivered_{field}" for field in TRANSACTIONS.fields[1:]}

STREAMED_TRANSACTIONS = TableSchema(
    "streamed_transactions",
    {
        **TRANSACTIONS.typed.types,
        **string_columns("source_file", *_RAW_COLUMN_NAMES.values()),
    },
    MONTH_COLUMNS,
)
STREAMED_REJECTS = TableSchema(
    STREAMED_TRANSACTIONS.name,
    {**TRANSACTIONS.rejected.types, "micro_batch": "bigint"},
    ("micro_batch",),
)


def load_transactions(
    arrivals: DataFrame, lake: Lake, accounts: Callable[[], DataFrame]
) -> DataStreamWriter:
    """Validate raw transactions, quarantine the invalid ones and merge the rest by month.

    Valid rows are deduplicated by ID within each month, keeping the first by ingest date, source
    file and raw values, regardless of arrival order. `accounts` is called on every micro-batch to
    get the known accounts, so a running job picks up new snapshots.
    """
    table = lake.table("transformed", STREAMED_TRANSACTIONS)
    quarantine = lake.table("rejected", STREAMED_REJECTS)

    def process_batch(raw_df: DataFrame, micro_batch: int) -> None:
        lake.recover()
        with (
            released_afterwards(),
            staged(raw_df) as parsed_df,
            staged(
                validation.check(TRANSACTIONS, parsed_df, accounts())
            ) as validated_df,
        ):
            rejected_df = validation.rejected(TRANSACTIONS, validated_df)
            rejected_df = rejected_df.withColumn("micro_batch", lit(micro_batch))
            run_concurrently(
                lake.spark,
                lambda: quarantine.replace_partitions(rejected_df, [(micro_batch,)]),
                lambda: _merge(
                    lake, table, _select_valid_with_raw_values(validated_df)
                ),
            )

    writer = arrivals.writeStream.foreachBatch(process_batch)
    return writer.option(
        "checkpointLocation", lake.stream_checkpoint(STREAMED_TRANSACTIONS.name)
    )


def _select_valid_with_raw_values(validated_df: DataFrame) -> DataFrame:
    raw_values = {raw_col: col(field) for field, raw_col in _RAW_COLUMN_NAMES.items()}
    raw_if_different = {
        raw_col: nullif(raw_col, value.cast("string"))
        for raw_col, value in raw_values.items()
    }
    valid_df = validation.accepted(TRANSACTIONS, validated_df.withColumns(raw_values))
    return STREAMED_TRANSACTIONS.conform(valid_df.withColumns(raw_if_different))


def _get_dedup_order() -> list[Column]:
    raw_values = (
        coalesce(raw_col, col(field).cast("string"))
        for field, raw_col in _RAW_COLUMN_NAMES.items()
    )
    return [col("ingest_date"), col("source_file"), *raw_values]


def _merge(lake: Lake, table: ParquetTable, valid_df: DataFrame) -> None:
    """Insert new keys, and replace existing rows when the incoming row ranks first in dedup order."""
    row_counts = count_rows_per_partition(valid_df, MONTH_COLUMNS)
    merge_key = list(TRANSACTION_KEY)
    source_df = deduplicate_by_key(valid_df, merge_key, _get_dedup_order())
    if row_counts.keys().isdisjoint(table.partitions()):
        table.append(source_df)
        return
    rank = sort_key(_get_dedup_order())
    target_df = table.read_partitions(row_counts)
    target_ranks_df = get_merge_candidates(target_df, valid_df, row_counts).select(
        *merge_key, rank.alias("stored_rank")
    )
    is_new = col("stored_rank").isNull()
    upserts_df = source_df.join(target_ranks_df, merge_key, "left").filter(
        is_new | (rank < col("stored_rank"))
    )
    with staged(upserts_df) as staged_df:
        swap_rows(lake, table, staged_df.filter(~is_new), staged_df)
