"""Streaming counts and running totals. None uses a watermark, so late rows are never dropped."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from tallylake.functions.money import cash_flow_aggs, signed_amount
from tallylake.plans import marts
from tallylake.quality import validation
from tallylake.schemas import (
    AMOUNT_TYPE,
    CASH_FLOW_TYPES,
    NET_TYPE,
    TRANSACTIONS,
    TableSchema,
    string_columns,
)
from tallylake.sources.lake import Lake
from tallylake.sources.scratch import materialize, released_afterwards

VALIDATION_COUNTS = TableSchema(
    "validation_counts",
    {**string_columns("ingest_date", "source_file", "outcome"), "row_count": "bigint"},
)
DAILY_SEGMENT_VOLUME = TableSchema(
    "daily_segment_volume", {"txn_date": "date", "segment": "string", **CASH_FLOW_TYPES}
)
ACCOUNT_FLOWS = TableSchema(
    "account_flows",
    {
        "account_id": "string",
        "txn_count": "bigint",
        "net_flow": NET_TYPE,
        "last_txn_date": "date",
        "last_txn_id": "string",
        "last_amount": AMOUNT_TYPE,
    },
)


def validation_counts(
    arrivals: DataFrame, lake: Lake, accounts: Callable[[], DataFrame]
) -> DataStreamWriter:
    """Count each source file's rows by validation outcome: ``valid`` or the reject reason."""
    keys = ["ingest_date", "source_file", "outcome"]

    def count_outcomes(raw_df: DataFrame) -> DataFrame:
        parsed_df = materialize(raw_df.drop("txn_type", "category", "merchant"))
        validated_df = validation.check(TRANSACTIONS, parsed_df, accounts())
        outcomes_df = validated_df.withColumn(
            "outcome", coalesce("reject_reason", lit("valid"))
        )
        return outcomes_df.groupBy(*keys).agg(count("*").alias("row_count"))

    return _write_running_totals(
        arrivals, lake, VALIDATION_COUNTS, keys, count_outcomes
    )


def daily_segment_volume(
    arrivals: DataFrame, lake: Lake, owners: Callable[[], DataFrame]
) -> DataStreamWriter:
    """Maintain transaction counts and debit and credit totals per day and customer segment."""
    keys = ["txn_date", "segment"]

    def aggregate_volume(batch_df: DataFrame) -> DataFrame:
        return (
            marts.with_owner(batch_df, owners()).groupBy(*keys).agg(*cash_flow_aggs())
        )

    return _write_running_totals(
        arrivals, lake, DAILY_SEGMENT_VOLUME, keys, aggregate_volume
    )


def _write_running_totals(
    arrivals: DataFrame,
    lake: Lake,
    schema: TableSchema,
    keys: Sequence[str],
    aggregate_batch: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Add each micro-batch's aggregates to a rolling table of running totals, exactly once.

    The aggregations join on the account. In a stateful query that join would run without adaptive
    query execution and send a hot account to one task; a batch query can split the skewed key.
    The table records the last committed micro-batch, so a replayed one is skipped.
    """
    table = lake.rolling(schema)

    def process_batch(batch_df: DataFrame, micro_batch: int) -> None:
        last_committed = table.progress()
        if last_committed == micro_batch:
            return
        if micro_batch != (0 if last_committed is None else last_committed + 1):
            raise RuntimeError(
                f"{table.path} and its stream's checkpoint do not belong together"
            )
        sums = (F.sum(name).alias(name) for name in schema.columns if name not in keys)
        with released_afterwards():
            combined_df = table.read().unionByName(aggregate_batch(batch_df))
            table.publish(combined_df.groupBy(*keys).agg(*sums), micro_batch)

    writer = arrivals.writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", lake.stream_checkpoint(schema.name))


def account_flows(arrivals: DataFrame, lake: Lake) -> DataStreamWriter:
    """Maintain each account's transaction count, net flow and latest transaction.

    The state store holds the totals, and only the accounts that changed are emitted and upserted.
    Rows contain full totals rather than increments, so the writes are idempotent.
    """
    latest_txn = F.max(struct("txn_date", "txn_id", "amount"))
    totals_df = arrivals.groupBy("account_id").agg(
        count("*").alias("txn_count"),
        F.sum(signed_amount()).alias("net_flow"),
        latest_txn["txn_date"].alias("last_txn_date"),
        latest_txn["txn_id"].alias("last_txn_id"),
        latest_txn["amount"].alias("last_amount"),
    )
    upsert = lake.upserted(ACCOUNT_FLOWS).upsert
    writer = totals_df.writeStream.outputMode("update").foreachBatch(upsert)
    return writer.option(
        "checkpointLocation", lake.stream_checkpoint(ACCOUNT_FLOWS.name)
    )
