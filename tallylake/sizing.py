"""Estimate DataFrame input sizes from query plan statistics, without reading the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size in bytes of a DataFrame's input files or other sources."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a lookup table's total input size is within the broadcast threshold.

    Spark estimates a join's size as the product of its sides, so on its own it would shuffle all
    rows before detecting that a join of two small dimensions is small enough to broadcast.
    """
    return estimate_input_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def fits_per_partition(df: DataFrame) -> bool:
    """Return whether the mean input size per shuffle partition is within the broadcast threshold."""
    spark = df.sparkSession
    return estimate_input_bytes(df) <= _get_broadcast_threshold(
        spark
    ) * get_shuffle_partitions(spark)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
