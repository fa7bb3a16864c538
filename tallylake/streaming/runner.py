"""Helpers to create file stream sources and to start or replay streaming jobs."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tallylake.settings import overridden, enable_concurrent_writers
from tallylake.sizing import estimate_input_bytes, get_shuffle_partitions
from tallylake.sources import files
from tallylake.sources.ledger import batches_in
from tallylake.sources.scratch import get_shared_root

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# RocksDB lets state exceed executor memory. Tracking its row count for progress metrics would cost
# a read per write, and no job here relies on no-data micro-batches to emit output.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

BYTES_PER_TRIGGER = 64 * 1024**3


def create_file_stream_reader(
    spark: SparkSession,
    max_bytes: int | None = BYTES_PER_TRIGGER,
    max_age_days: int | None = None,
) -> DataStreamReader:
    """Create a file stream reader limited to about `max_bytes` per micro-batch (None for no limit).

    Spark tracks processed files for `max_age_days` and skips any that are older. Late files may
    have been copied with their original timestamps, so by default files never age out.
    """
    reader = spark.readStream.option("maxFileAge", f"{max_age_days or 36_500}d")
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    trigger_interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query with a processing-time trigger, or ``availableNow`` if no interval is given.

    The first start fixes `state_partitions` for the life of the checkpoint, so size it for the
    expected state growth; it defaults to the session's shuffle partitions. `STATE_SETTINGS`
    supplies defaults for any keys that the session has not set.
    """
    settings = {
        key: v for key, v in STATE_SETTINGS.items() if spark.conf.get(key, None) is None
    }
    settings["spark.sql.shuffle.partitions"] = str(
        state_partitions or get_shuffle_partitions(spark)
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    # A query copies the session's settings when it starts, so they can be restored immediately.
    with overridden(spark, settings):
        return writer.trigger(**trigger).start()


def replay(df: DataFrame, job: Callable[[DataFrame], DataStreamWriter]) -> None:
    """Replay a batch DataFrame through a new streaming job in ``ingest_date`` order.

    Batches are grouped into chunks of about `BYTES_PER_TRIGGER`, at least two if there are multiple
    batches. For each chunk the job resumes from its checkpoint and stops again, as it would under
    a scheduler. The input is copied to a staging directory, so pass only the columns the job reads.
    """
    spark, batches = df.sparkSession, batches_in(df)
    if not batches:
        return
    num_chunks = min(
        max(2, math.ceil(estimate_input_bytes(df) / BYTES_PER_TRIGGER)), len(batches)
    )
    start_dates = [batches[len(batches) * i // num_chunks] for i in range(num_chunks)]
    chunk_col = size(
        F.filter(lit(start_dates), lambda start_date: start_date <= col("ingest_date"))
    )
    # The checkpoint is used only for this replay, so size state partitions for the current cores.
    num_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    num_partitions = int(num_partitions or spark.sparkContext.defaultParallelism)
    enable_concurrent_writers(spark)
    with files.temporary_folder(spark, get_shared_root(spark)) as staging_dir:
        df.withColumn("wave", chunk_col).write.partitionBy("wave").parquet(
            f"{staging_dir}/waiting"
        )
        for chunk_id in range(1, num_chunks + 1):
            files.move(
                spark,
                f"{staging_dir}/waiting/wave={chunk_id}",
                f"{staging_dir}/arrived/{chunk_id}",
            )
            reader = create_file_stream_reader(spark, None).schema(df.schema)
            stream_df = reader.option("recursiveFileLookup", True).parquet(
                f"{staging_dir}/arrived"
            )
            start(
                spark, job(stream_df), state_partitions=num_partitions
            ).awaitTermination()
