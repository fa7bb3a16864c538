"""Rewrite a table from its own rows, using a write-ahead journal to prevent data loss on failure.

Spark commits an overwrite by deleting the old files and then moving the new ones into place. To
survive a crash in between, the new rows are first staged in a journal in the lake, followed by an
intent file describing the target. The rewrite can then be replayed from the journal alone, which
the next job does if it finds a pending intent.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tallylake.schemas import TableSchema
from tallylake.sources import files
from tallylake.sources.tables import ParquetTable, Partition

_INTENT_FILE = "_intent.json"


@dataclass(frozen=True)
class RewriteJournal:
    """Write-ahead journals for the lake at `base`, with one folder per rewritten table."""

    spark: SparkSession
    base: str

    def apply(
        self, table: ParquetTable, df: DataFrame, partitions: Sequence[Partition]
    ) -> None:
        """Overwrite the given partitions with `df`. ``[()]`` means the whole table.

        The rows are not shuffled, so they keep the clustering they were read with.
        """
        if not partitions:
            return
        relative_path = table.path.removeprefix(f"{self.base}/")
        journal = self._journal(relative_path.replace("/", "-"), table.schema)
        journal.replace(df)
        intent = {
            "table": relative_path,
            "schema": asdict(table.schema),
            "compression": table.compression,
            "partitions": partitions,
        }
        files.write_note(
            self.spark, f"{journal.path}/{_INTENT_FILE}", json.dumps(intent)
        )
        self._finish(journal.schema.name)

    def finish_all(self) -> None:
        """Replay rewrites that have a recorded intent and discard those that do not."""
        for name in files.list_subfolders(self.spark, self._folder()):
            self._finish(name)

    def _finish(self, name: str) -> None:
        journal = self._journal(name, TableSchema(name, {}))
        if intent_json := files.read_small_file(
            self.spark, f"{journal.path}/{_INTENT_FILE}"
        ):
            intent = json.loads(intent_json)
            schema = TableSchema(**intent["schema"])
            compression = intent.get("compression", ParquetTable.compression)
            table = ParquetTable(
                self.spark, f"{self.base}/{intent['table']}", schema, compression
            )
            staged_df = self._journal(name, schema).read()
            partitions = intent["partitions"]
            if partitions == [[]]:
                table.replace(staged_df, gather=False)
            else:
                table.replace_partitions(
                    staged_df, list(map(tuple, partitions)), gather=False
                )
            # Clear the intent first, so that a partially deleted journal is never replayed.
            files.write_note(self.spark, f"{journal.path}/{_INTENT_FILE}", "")
        if not files.is_empty(self.spark, journal.path):
            journal.empty()

    def _journal(self, name: str, schema: TableSchema) -> ParquetTable:
        unpartitioned_schema = TableSchema(name, schema.types)
        return ParquetTable(
            self.spark,
            f"{self._folder()}/{name}",
            unpartitioned_schema,
            compression="zstd",
        )

    def _folder(self) -> str:
        return f"{self.base}/state/rewrites"
