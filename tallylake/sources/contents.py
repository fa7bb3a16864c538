"""Read-only access to a lake's datasets, from either a live lake or a Parquet export.

Reports read the source directly. Trial runs of jobs use a scratch lake restored from it.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallylake.concurrency import run_concurrently
from tallylake.schemas import FEEDS, TRANSACTIONS, Feed
from tallylake.sources import files
from tallylake.sources.lake import Lake, TypedLayer

# Run ID recorded for completed batches in a restored ledger.
RESTORED_RUN_ID = "earlier"


def open_source(spark: SparkSession, path: str) -> DatasetSource:
    """Return the dataset source for a path, which is either an export directory or a lake root."""
    if any(files.exists(spark, f"{path}/{layer}") for layer in ("raw", "transformed")):
        return LakeSource(spark, path)
    return ExportSource(spark, path)


@dataclass(frozen=True)
class DatasetSource(ABC):
    """A read-only source for the raw data, typed tables and ledgers under one directory."""

    spark: SparkSession
    folder: str

    @abstractmethod
    def raw(self, feed: Feed) -> DataFrame:
        """Read a feed's raw rows from all batches or snapshots, with every column as a string."""

    @abstractmethod
    def stored(self, feed: Feed) -> DataFrame:
        """Read a feed's table from the typed layer."""

    @abstractmethod
    def quarantined(self) -> DataFrame:
        """Read the transactions rejected by previous loads."""

    @abstractmethod
    def landing_lines(self) -> DataFrame:
        """Read landing files as ``file_path`` and ``line_text``; ``line_no`` gives the line order."""

    @abstractmethod
    def finished_batches(self, job: str) -> list[str]:
        """Return a job's completed batches, oldest first, with at most one per ingest date."""

    def typed_layer(self) -> TypedLayer:
        return TypedLayer(**{feed.name: self.stored(feed) for feed in FEEDS})

    def restore(
        self,
        raw: Sequence[Feed] = (),
        typed: Sequence[Feed] = (),
        jobs: Sequence[str] = (),
    ) -> Lake:
        """Restore the given raw feeds, typed tables and job ledgers into a new scratch lake."""
        lake = Lake.in_scratch(self.spark)
        run_concurrently(
            self.spark,
            *(partial(self._restore_table, lake, feed) for feed in typed),
            *(partial(lake.landing.repack, feed, self.raw(feed)) for feed in raw),
            *(partial(self._restore_ledger, lake, job) for job in jobs),
        )
        return lake

    def _restore_table(self, lake: Lake, feed: Feed) -> None:
        lake.typed(feed).replace(self.stored(feed), gather=False)

    def _restore_ledger(self, lake: Lake, job: str) -> None:
        entries = [{"ingest_date": batch} for batch in self.finished_batches(job)]
        lake.ledger(job).record(entries, RESTORED_RUN_ID)


class ExportSource(DatasetSource):
    """A dataset source backed by a directory of exported Parquet tables.

    The tables are ``raw_<dataset>``, ``stored_<dataset>``, ``stored_quarantine``, ``landing_lines``
    and ``load_state``, each with the suffix ``.parquet``.
    """

    def raw(self, feed: Feed) -> DataFrame:
        return self._read(f"raw_{feed.name}", feed.raw.ddl)

    def stored(self, feed: Feed) -> DataFrame:
        return self._read(f"stored_{feed.name}", feed.typed.ddl)

    def quarantined(self) -> DataFrame:
        return self._read("stored_quarantine", TRANSACTIONS.rejected.ddl)

    def landing_lines(self) -> DataFrame:
        return self._read(
            "landing_lines", "file_path string, line_no bigint, line_text string"
        )

    def finished_batches(self, job: str) -> list[str]:
        state_df = self._read("load_state", "job string, ingest_date string")
        return sorted(
            {row.ingest_date for row in state_df.filter(col("job") == job).collect()}
        )

    def _read(self, table: str, ddl: str) -> DataFrame:
        return self.spark.read.schema(ddl).parquet(
            files.literal(f"{self.folder}/{table}.parquet")
        )


class LakeSource(DatasetSource):
    """A dataset source backed by a live lake."""

    def raw(self, feed: Feed) -> DataFrame:
        landing = self._lake().landing
        batches = landing.batches(feed.name)
        is_partitioned = batches or feed.incremental
        return feed.raw.conform(
            landing.read(feed, batches) if is_partitioned else landing.read_flat(feed)
        )

    def stored(self, feed: Feed) -> DataFrame:
        return self._lake().typed(feed).read()

    def quarantined(self) -> DataFrame:
        return self._lake().quarantine(TRANSACTIONS).read()

    def landing_lines(self) -> DataFrame:
        return self._lake().landing.lines().select("file_path", "line_no", "line_text")

    def finished_batches(self, job: str) -> list[str]:
        return sorted(self._lake().ledger(job).finished())

    def _lake(self) -> Lake:
        return Lake(self.spark, self.folder)
