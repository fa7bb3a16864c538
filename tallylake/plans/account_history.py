"""SCD Type 2 history of each account's owner and status, built from full snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, lead, lit, max_by, struct

from tallylake.functions.text import upper_case
from tallylake.operators.joins import lookup, salted_lookup
from tallylake.quality.validation import deduplicate
from tallylake.schemas import ACCOUNTS, TableSchema, string_columns
from tallylake.sources.lake import Lake
from tallylake.sources.tables import create_literal_df

ACCOUNT_HISTORY = TableSchema(
    "account_history",
    {
        "account_id": "string",
        "valid_from": "date",
        "valid_to": "date",
        **string_columns("customer_id", "status"),
        "is_current": "boolean",
    },
)


def update_account_history(
    spark: SparkSession, base: str, until: str | None = None
) -> list[str]:
    """Merge pending account snapshots up to `until` into the history and return their dates.

    Normally only the pending snapshots are read. A late-arriving snapshot, older than the latest
    one merged, affects closed versions and so triggers a rebuild from all snapshots.
    """
    lake = Lake(spark, base)
    table = lake.rolling(ACCOUNT_HISTORY)
    merged_dates = table.progress() or []
    available_dates = lake.landing.batches(ACCOUNTS.name)
    pending_dates = [
        d
        for d in available_dates
        if d not in merged_dates and (until is None or d <= until)
    ]
    if pending_dates:
        all_dates = sorted([*merged_dates, *pending_dates])
        in_order = all_dates == [*merged_dates, *pending_dates]
        history_df, dates = (
            (table.read(), pending_dates)
            if in_order
            else (table.read().limit(0), all_dates)
        )
        table.publish(
            merge_snapshots(history_df, lake.landing.read(ACCOUNTS, dates), dates),
            all_dates,
        )
    return pending_dates


def extract_account_states(raw_accounts: DataFrame) -> DataFrame:
    """Return each account's owner and status per snapshot, including rows that fail validation."""
    deduped_df = deduplicate(
        ACCOUNTS, raw_accounts.filter(col("account_id").isNotNull())
    )
    return deduped_df.select(
        "account_id",
        col("ingest_date").cast("date").alias("snapshot_date"),
        "customer_id",
        upper_case(col("status")).alias("status"),
    )


def merge_snapshots(
    history_df: DataFrame, raw_accounts: DataFrame, dates: Sequence[str]
) -> DataFrame:
    """Merge newer snapshots into the history. `dates` must be in ascending order.

    A snapshot row is valid until the next snapshot, and a current version until the first new
    snapshot. Adjacent intervals with the same owner and status are merged. An account has at most
    one interval per snapshot, which bounds the window size. Closed versions are not shuffled.
    """
    date_ranges_df = create_literal_df(
        history_df.sparkSession,
        [
            {"valid_from": start, "valid_to": end}
            for start, end in zip(dates, [*dates[1:], None])
        ],
        "valid_from date, valid_to date",
    )
    states_df = extract_account_states(raw_accounts).withColumnRenamed(
        "snapshot_date", "valid_from"
    )
    current_df = history_df.filter("is_current").withColumn(
        "valid_to", lit(dates[0]).cast("date")
    )
    intervals_df = lookup(states_df, date_ranges_df, ["valid_from"]).unionByName(
        current_df.drop("is_current")
    )

    window = Window.partitionBy("account_id").orderBy("valid_from")
    end_state = struct(col("valid_to").alias("day"), "customer_id", "status")
    start_state = struct(col("valid_from").alias("day"), "customer_id", "status")
    versions_df = (
        intervals_df.withColumn(
            "is_new", ~lag(end_state).over(window).eqNullSafe(start_state)
        )
        .withColumn("version", count_if("is_new").over(window))
        .groupBy("account_id", "version", "customer_id", "status")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
        )
        .withColumn("is_current", col("valid_to").isNull())
    )
    return history_df.filter("NOT is_current").unionByName(
        ACCOUNT_HISTORY.conform(versions_df)
    )


def with_status_as_of(transactions: DataFrame, raw_accounts: DataFrame) -> DataFrame:
    """Add ``account_status`` from the account's latest snapshot on or before ``txn_date``.

    Also adds the matching ``snapshot_date``; both are null if there is no match. Only snapshot rows
    are windowed. Transactions are matched with a salted as-of join to handle skewed accounts.
    """
    window = Window.partitionBy("account_id").orderBy("snapshot_date")
    intervals_df = extract_account_states(raw_accounts).select(
        "account_id",
        "snapshot_date",
        col("status").alias("account_status"),
        lead("snapshot_date").over(window).alias("superseded_on"),
    )
    in_interval = expr(
        "snapshot_date <= txn_date AND coalesce(txn_date < superseded_on, true)"
    )
    joined_df = salted_lookup(
        transactions,
        intervals_df,
        ["account_id"],
        "left",
        in_interval,
        spread_by=["txn_id"],
    )
    return joined_df.drop("superseded_on")
