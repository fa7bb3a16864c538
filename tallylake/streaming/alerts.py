"""Detect unusually large debits as they arrive and append deduplicated alerts to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tallylake.functions.money import is_debit
from tallylake.quality.validation import RULES
from tallylake.reports.outliers import filter_z_score_outliers, category_baselines
from tallylake.schemas import AMOUNT_TYPE, TRANSACTIONS, TableSchema, string_columns
from tallylake.sources.lake import Lake

ALERT_BASELINES = TableSchema(
    "alert_baselines",
    {"category": "string", "mean_cents": "double", "deviation_cents": "double"},
)
OUTLIER_ALERTS = TableSchema(
    "outlier_alerts",
    {
        **string_columns("txn_id", "category"),
        "amount": AMOUNT_TYPE,
        "z_score": "double",
    },
)


def publish_baselines(lake: Lake, debits_df: DataFrame) -> None:
    """Overwrite the category baselines for `outlier_alerts`. Call while that job is stopped."""
    lake.curated(ALERT_BASELINES).replace(category_baselines(debits_df))


def outlier_alerts(arrivals: DataFrame, lake: Lake) -> DataStreamWriter:
    """Alert on raw debits more than three standard deviations above their category's baseline.

    Date and account are not validated, so a debit that the load would reject still raises an
    alert. A row may be redelivered at any time, so deduplication state never expires; it grows
    with the number of alerts, not the input volume. The file sink's commit log makes replays
    idempotent.
    """
    typed_df = RULES[TRANSACTIONS.name].convert(arrivals)
    debits_df = typed_df.filter(col("txn_id").isNotNull() & is_debit())
    alert_key = ["txn_id", "category", "amount"]
    outliers_df = filter_z_score_outliers(
        debits_df.select(*alert_key), lake.curated(ALERT_BASELINES).read()
    )
    return (
        OUTLIER_ALERTS.conform(outliers_df.dropDuplicates(alert_key))
        .writeStream.format("parquet")
        .option("path", lake.curated(OUTLIER_ALERTS).path)
        .option("checkpointLocation", lake.stream_checkpoint(OUTLIER_ALERTS.name))
    )
