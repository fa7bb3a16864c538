"""Directory layout of the data lake.

::

    raw/<dataset>/ingest_date=<day>/   source files as delivered
    transformed/<dataset>/             typed layer: valid, standardized rows
    rejected/<dataset>/                quarantine: invalid rows and rejection reasons
    curated/<table>/                   fact table and aggregates
    state/                             processed batches, revisions, journals and indexes
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallylake.schemas import FEEDS, Feed, TableSchema, string_columns
from tallylake.sources import files
from tallylake.sources.landing import LandingZone
from tallylake.sources.ledger import Ledger
from tallylake.sources.revisions import RevisionTracker
from tallylake.sources.rewrites import RewriteJournal
from tallylake.sources.scratch import create_session_folder
from tallylake.sources.tables import ParquetTable, Partition, RollingTable, UpsertTable

_CORRECTION_LOG = TableSchema(
    "corrections",
    {
        **string_columns("ingest_date", "txn_id", "action"),
        "old_months": "array<struct<year: int, month: int>>",
    },
)


class TypedLayer(NamedTuple):
    """The four validated datasets, read from a lake or a lake export."""

    transactions: DataFrame
    customers: DataFrame
    accounts: DataFrame
    investments: DataFrame


class Lake:
    """Access to the tables under a base path, on any storage backend that Spark supports."""

    def __init__(self, spark: SparkSession, base: str) -> None:
        self.spark = spark
        self.base = files.qualify_path(spark, base)
        self.landing = LandingZone(spark, self.base)
        self.revisions = RevisionTracker(spark, f"{self.base}/state/revisions.json")

    @classmethod
    def recovered(cls, spark: SparkSession, base: str) -> Lake:
        """Open the lake for a job, completing any rewrites that an earlier job left unfinished."""
        lake = cls(spark, base)
        lake.recover()
        return lake

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in shared scratch storage. It is deleted when Spark exits."""
        return cls(spark, create_session_folder(spark, "lake"))

    def recover(self) -> None:
        RewriteJournal(self.spark, self.base).finish_all()

    def rewrite(
        self,
        table: ParquetTable,
        df: DataFrame,
        partitions: Sequence[Partition] = ((),),
    ) -> None:
        """Overwrite partitions, or the whole table, with `df`, which may read from that table."""
        RewriteJournal(self.spark, self.base).apply(table, df, partitions)

    def typed(self, feed: Feed) -> ParquetTable:
        """Return the table of valid rows for a feed."""
        return self.table("transformed", feed.typed)

    def typed_layer(self) -> TypedLayer:
        return TypedLayer(**{feed.name: self.typed(feed).read() for feed in FEEDS})

    def quarantine(self, feed: Feed) -> ParquetTable:
        """Return the table of rejected rows for a feed."""
        return self.table("rejected", feed.rejected)

    def curated(self, schema: TableSchema) -> ParquetTable:
        return self.table("curated", schema)

    def rolling(self, schema: TableSchema, layer: str = "curated") -> RollingTable:
        """Return a table that is recomputed from its previous state on each run."""
        return RollingTable(self.spark, f"{self.base}/{layer}/{schema.name}", schema)

    def upserted(self, schema: TableSchema) -> UpsertTable:
        """Return a curated table that receives a small upsert on each run."""
        return UpsertTable(self.spark, f"{self.base}/curated/{schema.name}", schema)

    def ledger(self, job: str) -> Ledger:
        return Ledger(self.spark, f"{self.base}/state", job)

    def stream_checkpoint(self, job: str) -> str:
        """Return a streaming job's checkpoint location, in the same lake as its output tables."""
        return f"{self.base}/state/streams/{job}"

    def correction_log(self) -> ParquetTable:
        """Return the log of each correction's action and the months it deleted rows from."""
        return self.table("state", _CORRECTION_LOG)

    def table(self, layer: str, schema: TableSchema) -> ParquetTable:
        """Return a table, using Snappy for compatibility if curated, else Zstandard for size."""
        compression = "snappy" if layer == "curated" else "zstd"
        return ParquetTable(
            self.spark, f"{self.base}/{layer}/{schema.name}", schema, compression
        )
