"""Train the ML models and return their results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallylake.learning import (
    anomalies,
    baskets,
    categories,
    clusters,
    forecast,
    inactivity,
    merchants,
)
from tallylake.queries.inputs import fact_rows, stored_transactions

# Rows on or after this date are held out of training so they can be used to evaluate predictions.
HOLDOUT_START_DATE = date(2026, 4, 1)


def category_basket_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent category itemsets with at least 2% support across all customer-months."""
    return baskets.find_frequent_category_sets(fact_rows(spark, folder))


def customer_spend_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five behavioural segments by their category spend mix."""
    return clusters.cluster_customers_by_spend(fact_rows(spark, folder))


def predict_category(
    spark: SparkSession, folder: str, train_before: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict a category for uncategorized transactions and those in the holdout period."""
    predictions = categories.impute_categories(
        stored_transactions(spark, folder), train_before
    )
    return predictions.select("txn_id", "txn_date", "category", "predicted_category")


def predict_account_inactivity(
    spark: SparkSession,
    folder: str,
    learn_at: date = date(2026, 1, 1),
    score_at: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Return each account's inactivity risk for the holdout quarter with the actual outcome."""
    return inactivity.score_inactivity(
        stored_transactions(spark, folder), learn_at, score_at
    )


def forecast_category_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast next quarter's debit spend per segment and category by extrapolating the trend."""
    return forecast.forecast_spend(fact_rows(spark, folder))


def recommend_merchants(
    spark: SparkSession, folder: str, train_before: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Recommend five new merchants per customer, training on payments before the holdout period."""
    history = fact_rows(spark, folder).filter(col("txn_date") < train_before)
    return merchants.recommend_merchants(history)


def learned_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each debit by how anomalous its amount, merchant and timing are for its customer."""
    return anomalies.score_anomalies(fact_rows(spark, folder))
