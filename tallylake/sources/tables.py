"""Parquet table abstractions with declared schemas and append, overwrite and upsert support."""

from __future__ import annotations

import json
import re
import secrets
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline, lit

from tallylake.operators.dedupe import deduplicate_by_key
from tallylake.schemas import TableSchema
from tallylake.settings import enable_concurrent_writers
from tallylake.sizing import estimate_input_bytes
from tallylake.sources import files

Partition = tuple[Any, ...]

_NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
_VERSIONS_BETWEEN_COMPACTIONS = 16

# Characters that Spark percent-encodes in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few metadata records without starting Python workers."""
    parsed = from_json(lit(json.dumps(list(records))), f"array<struct<{ddl}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    return create_literal_df(spark, [], ddl).limit(0)


def count_rows_per_partition(
    df: DataFrame, partition_by: Sequence[str]
) -> dict[Partition, int]:
    """Collect row counts by partition. The result size is bounded by the number of partitions."""
    counts = df.groupBy(*partition_by).count().collect()
    return {tuple(partition): count for *partition, count in counts}


@dataclass(frozen=True)
class ParquetTable:
    """A directory of Parquet files. A table that was never written reads as empty.

    Partitioned writes are rebalanced, which coalesces a small partition into one file and splits
    a large one across tasks. Pass `gather=False` to skip that shuffle when the input tasks are
    already balanced and well sized; each task then writes one file per table partition it holds.
    """

    spark: SparkSession
    path: str
    schema: TableSchema
    compression: str = "snappy"

    def exists(self) -> bool:
        """Return whether the table has committed data files. Incomplete writes do not count."""
        return next(self._filled(()), None) is not None

    def read(self) -> DataFrame:
        """Read the table's current contents. Call again after a write."""
        return self.read_partitions([()])

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """List and read only the given partitions. ``(2026,)`` selects every month of 2026."""
        paths = map(self._folder, partitions)
        existing_paths = [
            files.literal(path) for path in paths if files.exists(self.spark, path)
        ]
        if not existing_paths:
            return create_empty_df(self.spark, self.schema.ddl)
        reader = self.spark.read.schema(self.schema.ddl).option("basePath", self.path)
        return reader.parquet(*existing_paths).selectExpr(*self.schema.columns)

    def partitions(self) -> list[Partition]:
        """Return the partitions that contain a data file, sorted."""
        return sorted(self._filled(()))

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in `df`, sorted."""
        return sorted(count_rows_per_partition(df, self.schema.partition_by))

    def data_files(self) -> DataFrame:
        """List each data file's partition, ``file_path`` and ``file_size`` without opening it."""
        types = {
            column: self.schema.types[column] for column in self.schema.partition_by
        }
        files_schema = TableSchema(
            "files", {**types, "file_path": "string", "file_size": "bigint"}
        )
        if not self.exists():
            return create_empty_df(self.spark, files_schema.ddl)
        files_df = self.spark.read.format("binaryFile").load(files.literal(self.path))
        renames = {"path": "file_path", "length": "file_size"}
        return files_schema.conform(files_df.withColumnsRenamed(renames))

    def replace(self, df: DataFrame, *, gather: bool = True) -> None:
        """Overwrite the whole table. `df` must not read from this table."""
        self._write(df, "overwrite", {"partitionOverwriteMode": "static"}, gather)

    def append(self, df: DataFrame) -> None:
        """Append rows as new files, leaving existing files unchanged."""
        # A killed application leaves finished task output under _temporary/<attempt>, and the
        # next write with the same attempt ID would commit it along with its own output.
        attempt_id = 1 + secrets.randbelow(2**31 - 1)
        self._write(df, "append", {"mapreduce.job.application.attempt.id": attempt_id})

    def replace_partitions(
        self, df: DataFrame, partitions: Sequence[Partition], *, gather: bool = True
    ) -> None:
        """Overwrite the given partitions with `df`, leaving all others unchanged.

        Every row must belong to one of `partitions`; any that receives no rows is truncated. A
        crash during the commit can lose a partition, so use `Lake.rewrite` for data that has no
        other copy.
        """
        if not partitions:
            return
        to_check = partitions if files.exists(self.spark, self.path) else ()
        old_files = {
            p: files.find_data_file(self.spark, self._folder(p)) for p in to_check
        }
        self._write(df, "overwrite", {"partitionOverwriteMode": "dynamic"}, gather)
        # Dynamic overwrite skips partitions with no new rows, so truncate those with old files left.
        self.empty(
            p
            for p, file in old_files.items()
            if file and files.exists(self.spark, file)
        )

    def empty(self, partitions: Iterable[Partition] = ((),)) -> None:
        """Truncate the given partitions, or the whole table by default, leaving no files."""
        # An empty unpartitioned write would still create a schema-only file.
        writer = create_empty_df(self.spark, "part int, value int").write.partitionBy(
            "part"
        )
        writer = writer.options(
            partitionOverwriteMode="static", **_NO_SUCCESS_MARKER_OPTIONS
        )
        for partition in partitions:
            writer.parquet(self._folder(partition), "overwrite")

    def _write(
        self, df: DataFrame, mode: str, options: dict[str, Any], gather: bool = True
    ) -> None:
        df = self.schema.conform(df)
        partition_cols = list(self.schema.partition_by)
        if partition_cols and gather:
            df = df.hint("rebalance", *partition_cols)
        elif partition_cols:
            enable_concurrent_writers(df.sparkSession)
        writer = df.write.options(**options, **_NO_SUCCESS_MARKER_OPTIONS)
        writer.parquet(self.path, mode, partition_cols or None, self.compression)

    def _filled(self, parent: Partition) -> Iterator[Partition]:
        path = self._folder(parent)
        remaining_cols = self.schema.partition_by[len(parent) :]
        if not remaining_cols:
            yield from [parent] if files.find_data_file(self.spark, path) else []
            return
        prefix = f"{remaining_cols[0]}="
        parse = unquote if self.schema.types[remaining_cols[0]] == "string" else int
        for name in files.list_subfolders(self.spark, path):
            if name.startswith(prefix):
                yield from self._filled((*parent, parse(name.removeprefix(prefix))))

    def _folder(self, partition: Partition) -> str:
        values = (
            _PARTITION_ESCAPE_PATTERN.sub(_percent_encode, str(value))
            for value in partition
        )
        segments = (
            f"{column}={value}"
            for column, value in zip(self.schema.partition_by, values)
        )
        return "/".join([self.path, *segments])


@dataclass(frozen=True)
class RollingTable:
    """A double-buffered table computed from its own previous state, such as running totals.

    Applying the same input twice would double-count it, so the data and its progress marker must
    be committed atomically. Writes alternate between two directories: the new state goes to the
    inactive one and becomes current once its progress marker is written.
    """

    spark: SparkSession
    path: str
    schema: TableSchema

    def read(self) -> DataFrame:
        """Read the current version. It stays readable until the second subsequent `publish`."""
        return self._copy(self._current()["version"]).read()

    def progress(self) -> Any:
        """Return the progress recorded by the last `publish`, or None before the first."""
        return self._current()["progress"]

    def publish(self, df: DataFrame, progress: Any) -> None:
        """Atomically commit `df` and its JSON-serializable `progress` as a new version."""
        version = self._current()["version"] + 1
        self._copy(version).replace(df)
        marker = json.dumps({"version": version, "progress": progress})
        files.write_note(self.spark, self._note(version), marker)

    def forget_previous(self) -> None:
        """Delete the previous version."""
        self._copy(self._current()["version"] - 1).empty()

    def _copy(self, version: int) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.path}/copy-{version % 2}", self.schema)

    def _note(self, version: int) -> str:
        return f"{self._copy(version).path}/_progress.json"

    def _current(self) -> dict[str, Any]:
        markers = (
            files.read_small_file(self.spark, self._note(version)) for version in (0, 1)
        )
        return max(
            (json.loads(marker) for marker in markers if marker),
            key=lambda marker: marker["version"],
            default={"version": 0, "progress": None},
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table keyed by its first column. Upserts write only the changed rows.

    Each version writes a delta to its own partition, and reads return the latest row per key.
    Deltas are periodically compacted into the base table once they are at least as large as it.
    """

    spark: SparkSession
    path: str
    schema: TableSchema

    def read(self) -> DataFrame:
        base = self._settled()
        deltas_df = (
            self._changes().read().filter(col("version") >= (base.progress() or 0))
        )
        versions_df = deltas_df.unionByName(base.read(), allowMissingColumns=True)
        return deduplicate_by_key(
            versions_df, self.schema.columns[:1], [-col("version")]
        ).drop("version")

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert rows by key. Versions increase from 0, and the latest may be retried."""
        deltas, base = self._changes(), self._settled()
        deltas.replace_partitions(df.withColumn("version", lit(version)), [(version,)])
        compaction_due = (version + 1) % _VERSIONS_BETWEEN_COMPACTIONS == 0
        if compaction_due and estimate_input_bytes(
            deltas.read()
        ) >= estimate_input_bytes(base.read()):
            base.publish(self.read(), version + 1)
            deltas.empty()

    def _settled(self) -> RollingTable:
        return RollingTable(self.spark, f"{self.path}/settled", self.schema)

    def _changes(self) -> ParquetTable:
        schema = TableSchema(
            "changes", {**self.schema.types, "version": "bigint"}, ("version",)
        )
        return ParquetTable(self.spark, f"{self.path}/changes", schema)


def _percent_encode(character: re.Match[str]) -> str:
    return f"%{ord(character[0]):02X}"
