"""Register curated tables in the Spark catalog for SQL users and dashboards."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tallylake.schemas import CURATED, FACT, FLAT_FACT, TableSchema
from tallylake.sources.lake import Lake


class Catalog:
    """A database in the session catalog, containing external tables backed by a lake."""

    def __init__(self, lake: Lake, database: str) -> None:
        self._lake = lake
        self._spark = lake.spark
        self._database = _quote_identifier(database)
        self.database = database

    @classmethod
    @contextmanager
    def temporary(cls, lake: Lake) -> Iterator[Catalog]:
        """Yield a catalog whose uniquely named database is dropped on exit. Data files are kept."""
        catalog = cls(lake, f"lake_{uuid.uuid4().hex}")
        try:
            yield catalog
        finally:
            lake.spark.sql(f"DROP DATABASE IF EXISTS {catalog._database} CASCADE")

    def name(self, schema: TableSchema) -> str:
        """Return the qualified table name, quoted for SQL."""
        return f"{self._database}.{_quote_identifier(schema.name)}"

    def table(self, schema: TableSchema) -> DataFrame:
        return self._spark.table(self.name(schema))

    def partition_count(self, schema: TableSchema) -> int:
        """Return the number of partitions registered in the catalog for a table."""
        return len(self._spark.sql(f"SHOW PARTITIONS {self.name(schema)}").collect())

    def register(self, *schemas: TableSchema) -> None:
        """Register curated tables (all five by default) and discover new partitions.

        Run this after every build. It does not recreate existing tables or modify their data.
        """
        location = _quote_string(f"{self._lake.base}/catalog/{self.database}")
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION {location}"
        )
        for schema in schemas or CURATED:
            table_name = self.name(schema)
            table = self._lake.curated(schema)
            partition_columns = ", ".join(schema.partition_by)
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.ddl}) USING PARQUET "
                + (
                    f"PARTITIONED BY ({partition_columns}) "
                    if partition_columns
                    else ""
                )
                + f"LOCATION {_quote_string(table.path)}"
            )
            if partition_columns and table.exists():
                self._spark.catalog.recoverPartitions(table_name)
            else:
                self._spark.catalog.refreshTable(table_name)

    def create_flat_fact(self) -> None:
        """Create an unpartitioned copy of the registered fact table as a baseline for scan cost."""
        FLAT_FACT.conform(self.table(FACT)).write.saveAsTable(
            self.name(FLAT_FACT),
            format="parquet",
            mode="overwrite",
            path=self._lake.curated(FLAT_FACT).path,
            compression="snappy",
        )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
