"""Builders for small test datasets. All people, accounts and payments are fictional."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallylake.schemas import ACCOUNTS, CUSTOMERS, INVESTMENTS, TRANSACTIONS, Feed
from tallylake.sources.lake import TypedLayer
from tallylake.sources.tables import create_literal_df


def frame(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema. Pass dates and decimals as strings."""
    columns = StructType.fromDDL(ddl).names
    return create_literal_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], ddl
    )


def make_txn(
    txn_id: str, txn_date: str, amount: str, txn_type: str | None = "DEBIT", **overrides
) -> dict:
    """Build a typed transaction record, by default on account A1 and ingested on `txn_date`."""
    return {
        "txn_id": txn_id,
        "account_id": "A1",
        "txn_date": txn_date,
        "amount": amount,
        "txn_type": txn_type,
        "category": "Food",
        "merchant": "Corner Shop",
        "ingest_date": txn_date,
        "year": int(txn_date[:4]),
        "month": int(txn_date[5:7]),
        **overrides,
    }


def transactions(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_literal_df(spark, list(rows), TRANSACTIONS.typed.ddl)


def typed_layer(spark: SparkSession, txn_rows: Iterable[dict]) -> TypedLayer:
    """Build a typed layer with two customers. C1 owns A1 and A2, C2 owns A3, and A4 is orphaned."""
    day = "2025-01-01"
    customers = [
        ("C1", "Ada", "ada@example.com", "Oslo", "Retail", day, day),
        ("C2", "Bo", "bo@example.com", "Lima", None, day, day),
    ]
    accounts = [
        ("A1", "C1", "Savings", day, "100.00", "OPEN", day),
        ("A2", "C1", "Current", day, "0.00", "OPEN", day),
        ("A3", "C2", "Savings", day, "-5.00", "IDLE", day),
        ("A4", "C9", "Savings", day, "1.00", "OPEN", day),
    ]
    investments = [
        ("I1", "C1", "Bond", 2_000_000_000, "1.00", day, day),
        ("I2", "C1", "Bond", 2_000_000_000, "1.01", day, day),
        ("I3", "C9", "Bond", 1, "1.00", day, day),
    ]
    return TypedLayer(
        transactions(spark, txn_rows),
        frame(spark, CUSTOMERS.typed.ddl, customers),
        frame(spark, ACCOUNTS.typed.ddl, accounts),
        frame(spark, INVESTMENTS.typed.ddl, investments),
    )


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), "utf-8")


def write_landing_file(
    lake_dir: Path, feed: Feed, ingest_date: str | None, *lines: str, name: str = "a"
) -> None:
    """Write a raw file to the `ingest_date` partition, or to the feed's root directory if None."""
    header = [",".join(feed.fields)] if feed.file_format == "csv" else []
    parent = (
        lake_dir
        / "raw"
        / feed.name
        / (f"ingest_date={ingest_date}" if ingest_date else "")
    )
    write_lines(parent / f"{name}.{feed.file_format}", *header, *lines)


def list_data_files(directory: Path) -> set[Path]:
    """List Parquet files recursively. Names are unique per write, so equal sets mean no rewrite."""
    return set(directory.rglob("*.parquet"))


@contextmanager
def stopped_at(owner: type, method: str, after: bool = False) -> Iterator[None]:
    """Inject a failure before or after the first call to `method`, and expect the block to raise."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs) -> None:
        if after:
            original(*args, **kwargs)
        raise InterruptedError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, inject_failure)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
