"""Explicit schemas for every source feed and table in the lake.

Schemas are never inferred. Source files are read as strings so that validation sees bad values
instead of silent nulls, and tables are cast to their declared types before they are written.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

AMOUNT_TYPE = "decimal(12,2)"
BALANCE_TYPE = "decimal(14,2)"
TOTAL_TYPE = "decimal(22,2)"
NET_TYPE = "decimal(23,2)"
INVESTED_TYPE = "decimal(33,2)"
MEAN_TYPE = "decimal(13,2)"

MONTH_COLUMNS = ("year", "month")
TRANSACTION_KEY = ("txn_id", *MONTH_COLUMNS)
# Narrow columns that distinguish most of an account's transactions, used as a salt to reduce skew.
SALT_COLUMNS = ("txn_date", "amount")


@dataclass(frozen=True)
class TableSchema:
    """A table's name, ordered column types and partition columns."""

    name: str
    types: Mapping[str, str]
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{column}` {dtype}" for column, dtype in self.types.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{column}` AS {dtype}) AS `{column}`"
                for column, dtype in self.types.items()
            )
        )


def string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


@dataclass(frozen=True)
class Feed:
    """A file-based source dataset, with its fields in file order and their types after validation.

    The first field is the ID. An incremental feed delivers new rows in each batch; other feeds
    deliver a full snapshot.
    """

    name: str
    file_format: str
    types: Mapping[str, str]
    incremental: bool = False

    @property
    def fields(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.fields[0]

    @property
    def origin(self) -> list[str]:
        """The lineage columns that identify a row's source."""
        return ["source_file", "ingest_date"] if self.incremental else ["ingest_date"]

    @property
    def raw(self) -> TableSchema:
        """The schema of raw rows, with every column as a string."""
        return TableSchema(self.name, string_columns(*self.fields, *self.origin))

    @property
    def typed(self) -> TableSchema:
        """The schema of valid rows in the typed layer."""
        partition_columns = MONTH_COLUMNS if self.incremental else ()
        types = {
            **self.types,
            "ingest_date": "string",
            **dict.fromkeys(partition_columns, "int"),
        }
        return TableSchema(self.name, types, partition_columns)

    @property
    def rejected(self) -> TableSchema:
        """The schema of rejected rows in the quarantine table."""
        types = string_columns(*self.fields, "reject_reason", *self.origin)
        return TableSchema(
            self.name, types, ("ingest_date",) if self.incremental else ()
        )


TRANSACTIONS = Feed(
    "transactions",
    "csv",
    {
        **string_columns("txn_id", "account_id"),
        "txn_date": "date",
        "amount": AMOUNT_TYPE,
        **string_columns("txn_type", "category", "merchant"),
    },
    incremental=True,
)
CUSTOMERS = Feed(
    "customers",
    "json",
    {
        **string_columns("customer_id", "name", "email", "city", "segment"),
        "signup_date": "date",
    },
)
ACCOUNTS = Feed(
    "accounts",
    "csv",
    {
        **string_columns("account_id", "customer_id", "account_type"),
        "open_date": "date",
        "balance": BALANCE_TYPE,
        "status": "string",
    },
)
INVESTMENTS = Feed(
    "investments",
    "csv",
    {
        **string_columns("investment_id", "customer_id", "product"),
        "units": "int",
        "price": AMOUNT_TYPE,
        "trade_date": "date",
    },
)
SNAPSHOT_FEEDS = (CUSTOMERS, ACCOUNTS, INVESTMENTS)
FEEDS = (TRANSACTIONS, *SNAPSHOT_FEEDS)

_MONTH_TYPES = dict.fromkeys(MONTH_COLUMNS, "int")
CASH_FLOW_TYPES = {
    "txn_count": "bigint",
    "total_debit": TOTAL_TYPE,
    "total_credit": TOTAL_TYPE,
}
LIFETIME_TYPES = {**CASH_FLOW_TYPES, "first_txn_date": "date", "last_txn_date": "date"}

FACT = TableSchema(
    "fact_transactions",
    {
        **string_columns("txn_id", "customer_id", "account_id"),
        "txn_date": "date",
        "amount": AMOUNT_TYPE,
        **string_columns("txn_type", "category", "merchant"),
        **string_columns("account_type", "account_status", "segment", "city"),
        **_MONTH_TYPES,
    },
    MONTH_COLUMNS,
)
CUSTOMER_MONTHS = TableSchema(
    "monthly_spend_by_customer",
    {
        **_MONTH_TYPES,
        **string_columns("customer_id", "segment"),
        **CASH_FLOW_TYPES,
        "net_flow": NET_TYPE,
    },
    MONTH_COLUMNS,
)
CATEGORY_MONTHS = TableSchema(
    "category_summary_monthly",
    {
        **_MONTH_TYPES,
        "category": "string",
        "txn_count": "bigint",
        "total_amount": TOTAL_TYPE,
        "avg_amount": MEAN_TYPE,
        "max_amount": AMOUNT_TYPE,
    },
    MONTH_COLUMNS,
)
ACCOUNT_SUMMARY = TableSchema(
    "account_summary",
    {
        **string_columns("account_id", "customer_id", "account_type", "account_status"),
        **LIFETIME_TYPES,
    },
)
PORTFOLIO_SUMMARY = TableSchema(
    "portfolio_summary",
    {
        **string_columns("customer_id", "segment", "product"),
        "num_trades": "bigint",
        "total_units": "bigint",
        "total_invested": INVESTED_TYPE,
        "avg_price": MEAN_TYPE,
    },
)
CURATED = (FACT, CUSTOMER_MONTHS, CATEGORY_MONTHS, ACCOUNT_SUMMARY, PORTFOLIO_SUMMARY)
FLAT_FACT = TableSchema("fact_transactions_flat", FACT.types)
