"""Backfill customer segment changes into curated months that were built before the change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tallylake.functions.money import total
from tallylake.operators.joins import lookup, salted_lookup
from tallylake.schemas import CUSTOMER_MONTHS, CUSTOMERS, FACT, MONTH_COLUMNS
from tallylake.sources.lake import Lake
from tallylake.sources.scratch import materialize, staged


def restate_segments(spark: SparkSession, base: str) -> DataFrame:
    """Update the fact and monthly customer tables with segments from the typed customers table.

    Customers who are no longer in that table keep their segment, and months without a restated
    row are not rewritten. Returns the restated volume per month, old segment and new segment.

    Stale rows are detected in the smaller monthly table. It is rewritten last, so the next run
    completes an interrupted one.
    """
    lake = Lake.recovered(spark, base)
    fact = lake.curated(FACT)
    monthly = lake.curated(CUSTOMER_MONTHS)
    segments = (
        lake.typed(CUSTOMERS).read().selectExpr("customer_id", "segment AS new_segment")
    )
    with staged(
        _find_stale_rows(monthly.read(), segments).select(
            *MONTH_COLUMNS, *segments.columns
        )
    ) as stale:
        months = monthly.partitions_of(stale)
        updates = stale.select(*segments.columns).distinct()
        summary = materialize(
            summarize_segment_changes(fact.read_partitions(months), updates)
        )
        for table in (fact, monthly):
            lake.rewrite(
                table, restated(table.read_partitions(months), updates), months
            )
    return summary


def summarize_segment_changes(fact: DataFrame, segments: DataFrame) -> DataFrame:
    """Summarize the fact volume that would change segment, given each customer's ``new_segment``.

    Rows are pre-aggregated per customer and month to avoid skew in the join.
    """
    amount = total("amount").alias("amount")
    monthly = fact.groupBy(*MONTH_COLUMNS, "customer_id", "segment").agg(
        count("*").alias("rows"), amount
    )
    return (
        _find_stale_rows(monthly, segments)
        .groupBy(*MONTH_COLUMNS, col("segment").alias("old_segment"), "new_segment")
        .agg(
            count("*").alias("customers"),
            F.sum("rows").alias("txn_count"),
            total("amount").alias("total_amount"),
        )
    )


def restated(df: DataFrame, segments: DataFrame) -> DataFrame:
    """Set ``segment`` to ``new_segment`` for rows whose customer is in `segments`."""
    updates = segments.withColumn("moved", lit(True))
    joined = salted_lookup(df, updates, ["customer_id"], "left", spread_by=df.columns)
    return joined.withColumn("segment", expr("if(moved, new_segment, segment)"))


def _find_stale_rows(df: DataFrame, segments: DataFrame) -> DataFrame:
    segment_changed = ~col("segment").eqNullSafe(col("new_segment"))
    return lookup(df, segments, ["customer_id"], where=segment_changed)
