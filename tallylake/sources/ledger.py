"""Track which batches each job has processed."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from tallylake.schemas import TableSchema, string_columns
from tallylake.sources import files
from tallylake.sources.tables import ParquetTable, create_literal_df

LOAD_JOB = "transactions"
CURATED_JOB = "curated"
PROCESSED_DATES_KEY = "processed_ingest_dates"

ROW_COUNT_COLUMNS = ("rows_read", "duplicates", "valid", "rejected", "new_rows")
LEDGER_SCHEMA = TableSchema(
    "ledger",
    {
        **string_columns("ingest_date", "recorded_by"),
        "recorded_at": "timestamp",
        "reopened": "boolean",
        **dict.fromkeys(ROW_COUNT_COLUMNS, "bigint"),
    },
)


class Ledger:
    """A job's processed batches, stored as a JSON state file and an audit table.

    The state file, ``<job>_processed.json``, contains ``{"processed_ingest_dates": [...]}`` and is
    the source of truth. Other tools can read and edit it; removing a batch makes it pending again.
    The append-only audit table next to it gets a row each time a batch is processed or reopened.
    """

    def __init__(self, spark: SparkSession, folder: str, job: str) -> None:
        self._spark = spark
        self._table = ParquetTable(spark, f"{folder}/{job}", LEDGER_SCHEMA)
        self.path = f"{folder}/{job}_processed.json"

    def entries(self) -> DataFrame:
        """Return all audit entries, each with its timestamp, run name and any row counts."""
        return self._table.read()

    def finished(self) -> set[str]:
        return set(self._state().get(PROCESSED_DATES_KEY, ()))

    def pending(self, available_batches: Iterable[str]) -> list[str]:
        """Return the available batches that have not been processed, oldest first."""
        return sorted(set(available_batches) - self.finished())

    def record(
        self, entries: Sequence[Mapping[str, Any]], run_name: str | None = None
    ) -> None:
        """Mark batches as processed. Each entry has ``ingest_date`` and optional row counts."""
        if entries:
            self._append([{**entry, "reopened": False} for entry in entries], run_name)
            self._save(self.finished() | {entry["ingest_date"] for entry in entries})

    def reopen(self, batches: Iterable[str], run_name: str | None = None) -> None:
        """Mark processed batches as pending again because their rows have changed."""
        processed = self.finished()
        if reopened := sorted(processed.intersection(batches)):
            self._append(
                [{"ingest_date": batch, "reopened": True} for batch in reopened],
                run_name,
            )
            self._save(processed.difference(reopened))

    def _state(self) -> dict[str, Any]:
        state_json = files.read_small_file(self._spark, self.path)
        return {} if state_json is None else json.loads(state_json)

    def _save(self, processed: set[str]) -> None:
        state = self._state() | {PROCESSED_DATES_KEY: sorted(processed)}
        files.write_note(self._spark, self.path, json.dumps(state, indent=2) + "\n")

    def _append(
        self, entries: Sequence[Mapping[str, Any]], run_name: str | None
    ) -> None:
        audit_columns = {
            "recorded_by": lit(run_name or self._spark.sparkContext.applicationId),
            "recorded_at": current_timestamp(),
        }
        self._table.append(
            create_literal_df(self._spark, entries, LEDGER_SCHEMA.ddl).withColumns(
                audit_columns
            )
        )


def count_rows_per_batch(rows: DataFrame) -> Counter[str]:
    """Count the rows in each batch, collecting at most one entry per ingest date."""
    return Counter(dict(rows.groupBy("ingest_date").count().collect()))


def batches_in(rows: DataFrame) -> list[str]:
    """Return the distinct ingest dates in `rows`, oldest first."""
    return sorted(count_rows_per_batch(rows))


def filter_batches(rows: DataFrame, batches: Iterable[str]) -> DataFrame:
    """Filter to the given batches. Parquet statistics let Spark skip other batches' files."""
    return rows.filter(col("ingest_date").isin(sorted(batches)))


def filter_latest_batch(rows: DataFrame) -> DataFrame:
    """Filter to the latest ingest date, for example to select the current snapshot."""
    return rows.filter(col("ingest_date") == rows.agg(F.max("ingest_date")).scalar())
