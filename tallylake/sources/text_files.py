"""Reconstruct the source text files from a DataFrame of numbered lines."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import md5

from tallylake.sources import files

_PARALLEL_RENAMES = 16
_RENAMES_IN_FLIGHT = 1024


def write_text_files(lines_df: DataFrame, base_dir: str) -> None:
    """Write each ``file_path`` under `base_dir`, with its ``line_text`` ordered by ``line_no``.

    Executors stream each file through a sort that can spill to disk, and Spark's commit protocol
    makes retries safe. Spark does not support custom output file names, so the files are renamed
    afterwards; only their names are fetched to the driver, in batches.
    """
    spark = lines_df.sparkSession
    file_key = md5("file_path").alias("file_key")
    with files.temporary_folder(spark, base_dir) as staging_dir:
        (
            lines_df.select(file_key, "line_no", "line_text")
            .repartition("file_key")
            .sortWithinPartitions("file_key", "line_no")
            .drop("line_no")
            .write.option("maxRecordsPerFile", 0)
            .partitionBy("file_key")
            .text(staging_dir, compression="none")
        )

        def move_to_target(row: Row) -> None:
            staged_path = files.find_data_file(
                spark, f"{staging_dir}/file_key={row.file_key}"
            )
            files.move(
                spark,
                staged_path,
                f"{base_dir}/{_validate_relative_path(row.file_path)}",
            )

        file_rows = (
            lines_df.select("file_path")
            .distinct()
            .select(file_key, "file_path")
            .toLocalIterator()
        )
        with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
            while batch := list(islice(file_rows, _RENAMES_IN_FLIGHT)):
                list(pool.map(move_to_target, batch))


def _validate_relative_path(relative_path: str) -> str:
    if ".." in relative_path.split("/"):
        raise ValueError(f"{relative_path!r} would leave the target folder")
    return relative_path
