"""Input views of a lake shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans import curated, marts
from tallylake.schemas import TRANSACTIONS
from tallylake.sources.contents import open_source
from tallylake.sources.lake import Lake, TypedLayer


def typed_layer(spark: SparkSession, folder: str) -> TypedLayer:
    return open_source(spark, folder).typed_layer()


def stored_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return open_source(spark, folder).stored(TRANSACTIONS)


def fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return an unmaterialized view of transactions joined to known accounts and customers."""
    return marts.build_fact_view(typed_layer(spark, folder))


def read_fact_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return transactions and account owners separately, for reports that avoid most of the join."""
    typed = typed_layer(spark, folder)
    return typed.transactions, marts.get_account_owners(typed)


def aggregate_fact_by_account(
    spark: SparkSession, folder: str, *group_by: str
) -> DataFrame:
    """Aggregate fact rows by account and any additional `group_by` columns."""
    typed = typed_layer(spark, folder)
    return marts.aggregate_owned_accounts(
        typed.transactions, marts.get_account_owners(typed), *group_by
    )


def create_lake_with_fact(spark: SparkSession, folder: str) -> Lake:
    """Create a scratch lake containing only the fact table."""
    lake = Lake.in_scratch(spark)
    curated.write_fact(lake, typed_layer(spark, folder))
    return lake
