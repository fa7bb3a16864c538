"""Compact the small files that batch appends leave in the typed layer's monthly partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallylake.schemas import MONTH_COLUMNS, TRANSACTIONS
from tallylake.sources.lake import Lake
from tallylake.sources.tables import ParquetTable, Partition

# Approximate size below which opening a file costs Spark more than reading it.
SMALL_FILE_BYTES = 4 * 1024 * 1024


def compact_transactions(
    spark: SparkSession, base: str, small_file_bytes: int = SMALL_FILE_BYTES
) -> list[Partition]:
    """Compact monthly partitions with a small average file size and return those partitions.

    Partitions are selected from a file listing, without opening any files. The data is unchanged,
    so the curated layer stays up to date. Using the average prevents a few small files from
    triggering a rewrite of a large partition. Do not run this during a load.
    """
    lake = Lake.recovered(spark, base)
    table = lake.typed(TRANSACTIONS)
    num_files = col("files")
    total_bytes = col("bytes")
    fragmented_df = _get_file_sizes(table).filter(
        (num_files > 1) & (total_bytes < num_files * small_file_bytes)
    )
    months = table.partitions_of(fragmented_df)
    lake.rewrite(
        table, table.read_partitions(months).hint("rebalance", *MONTH_COLUMNS), months
    )
    return months


def get_partition_stats(table: ParquetTable) -> DataFrame:
    """Return ``files``, ``bytes`` and ``row_count`` for each non-empty partition."""
    partition_cols = list(table.schema.partition_by)
    row_counts_df = (
        table.read().groupBy(*partition_cols).agg(count("*").alias("row_count"))
    )
    return _get_file_sizes(table).join(row_counts_df, partition_cols)


def _get_file_sizes(table: ParquetTable) -> DataFrame:
    files_by_partition = table.data_files().groupBy(*table.schema.partition_by)
    return files_by_partition.agg(
        count("*").alias("files"), F.sum("file_size").alias("bytes")
    )
