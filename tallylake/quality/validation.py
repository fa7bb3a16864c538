"""Validation rules for raw rows, shared by batch loads, streams and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trim

from tallylake.functions.months import month_columns
from tallylake.functions.parsing import (
    parse_amount,
    parse_balance,
    parse_date,
    parse_integer,
)
from tallylake.functions.text import lower_case, title_case, upper_case
from tallylake.operators.dedupe import deduplicate_by_key
from tallylake.operators.rules import (
    ValidationRule,
    RuleSet,
    is_missing,
    is_not_positive,
    is_orphan,
    is_unparsable,
)
from tallylake.schemas import ACCOUNTS, CUSTOMERS, INVESTMENTS, TRANSACTIONS, Feed

# Validation rules and reject reasons for each feed, in evaluation order.
RULES = {
    TRANSACTIONS.name: RuleSet(
        parsers={"txn_date": parse_date, "amount": parse_amount},
        rules=(
            ValidationRule("null_txn_id", "txn_id", is_missing),
            ValidationRule("null_or_invalid_amount", "amount", is_unparsable),
            ValidationRule("non_positive_amount", "amount", is_not_positive),
            ValidationRule("invalid_date", "txn_date", is_unparsable),
            ValidationRule("orphan_account", "account_id", is_orphan),
        ),
        standardizers={
            "txn_type": upper_case,
            "category": title_case,
            "merchant": trim,
        },
    ),
    CUSTOMERS.name: RuleSet(
        parsers={"signup_date": parse_date},
        rules=(
            ValidationRule("null_customer_id", "customer_id", is_missing),
            ValidationRule("invalid_signup_date", "signup_date", is_unparsable),
        ),
        standardizers={
            "name": trim,
            "email": lower_case,
            "city": trim,
            "segment": title_case,
        },
    ),
    ACCOUNTS.name: RuleSet(
        parsers={"open_date": parse_date, "balance": parse_balance},
        rules=(
            ValidationRule("null_account_id", "account_id", is_missing),
            ValidationRule("null_customer_id", "customer_id", is_missing),
            ValidationRule("invalid_open_date", "open_date", is_unparsable),
            ValidationRule("invalid_balance", "balance", is_unparsable),
            ValidationRule("orphan_customer", "customer_id", is_orphan),
        ),
        standardizers={"account_type": title_case, "status": upper_case},
    ),
    INVESTMENTS.name: RuleSet(
        parsers={
            "units": parse_integer,
            "price": parse_amount,
            "trade_date": parse_date,
        },
        rules=(
            ValidationRule("null_investment_id", "investment_id", is_missing),
            ValidationRule("null_customer_id", "customer_id", is_missing),
            ValidationRule("invalid_units", "units", is_not_positive),
            ValidationRule("invalid_price", "price", is_not_positive),
            ValidationRule("invalid_trade_date", "trade_date", is_unparsable),
            ValidationRule("orphan_customer", "customer_id", is_orphan),
        ),
        standardizers={"product": title_case},
    ),
}


def get_dedup_order_columns(feed: Feed) -> list[str]:
    """Return the sort columns for deduplication within a batch. The lowest-sorting row is kept."""
    return [*(["source_file"] if feed.incremental else []), *feed.fields[1:]]


def deduplicate(feed: Feed, raw: DataFrame) -> DataFrame:
    """Keep one row per batch and id. Null ids within a batch count as duplicates of each other."""
    return deduplicate_by_key(
        feed.raw.conform(raw), [feed.key, "ingest_date"], get_dedup_order_columns(feed)
    )


def check(feed: Feed, raw: DataFrame, parents: DataFrame | None = None) -> DataFrame:
    """Add a ``reject_reason`` column. `parents` contains the known accounts or customers."""
    return RULES[feed.name].check(raw, parents)


def validate(
    feed: Feed,
    raw: DataFrame,
    parents: DataFrame | None = None,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate each batch and then validate it, so dropped duplicates never count as rejects.

    `origin` has the same rows as `raw` but is cheaper to read, e.g. the DataFrame before a shuffle.
    """
    origin = raw if origin is None else origin
    return RULES[feed.name].check(deduplicate(feed, raw), parents, origin=origin)


def accepted(feed: Feed, validated: DataFrame) -> DataFrame:
    """Return the valid rows in the typed layer's format. Extra columns pass through."""
    valid = RULES[feed.name].accepted(validated)
    return (
        valid.withColumns(month_columns(col("txn_date"))) if feed.incremental else valid
    )


def rejected(feed: Feed, validated: DataFrame) -> DataFrame:
    """Return the invalid rows, conformed to the quarantine schema."""
    return feed.rejected.conform(RULES[feed.name].rejected(validated))
