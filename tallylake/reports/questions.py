"""The nine business queries in Spark SQL, run against the registered curated tables.

Each file in ``sql/`` documents its business question and references only catalog tables, so an
analyst can also paste it into any SQL client after ``USE <database>``.
"""

from __future__ import annotations

from importlib import resources
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

QUERY_NAMES = (
    "monthly_volume",
    "mom_growth",
    "top_customers",
    "category_share",
    "account_type_cashflow",
    "segment_profile",
    "portfolio_by_segment",
    "outlier_transactions",
    "spend_concentration",
)

# The current database is shared by all threads in a session.
_DATABASE_SWITCH_LOCK = Lock()


def read_query_sql(name: str) -> str:
    if name not in QUERY_NAMES:
        raise ValueError(f"{name!r} is none of {QUERY_NAMES}")
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def run_queries(
    spark: SparkSession, database: str, *names: str
) -> dict[str, DataFrame]:
    """Run the named queries (all by default) against a catalog database."""
    with _DATABASE_SWITCH_LOCK:
        original_database = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(database)
        try:
            return {
                name: spark.sql(read_query_sql(name)) for name in names or QUERY_NAMES
            }
        finally:
            spark.catalog.setCurrentDatabase(original_database)
