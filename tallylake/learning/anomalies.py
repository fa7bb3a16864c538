"""Score each debit for anomalies relative to the customer's spending profile.

Profiles use leave-one-out statistics, so an outlier cannot mask itself. Customers with few debits
are smoothed towards a prior. Each component is a surprisal (negative log-likelihood), so the three
components sum to a single score.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
)

from tallylake.functions.money import is_debit
from tallylake.operators.joins import salted_lookup
from tallylake.sources.scratch import materialize

# Pseudo-counts: the number of debits a customer needs to outweigh each prior.
AMOUNT_PRIOR = 5
MERCHANT_PRIOR = 20
TIMING_PRIOR = 10
# Each month is split into five-day buckets; the 31st falls in the last bucket.
MONTH_BUCKETS = 6
# Variance floor: amounts within about 5% of the mean are never anomalous, even for steady spenders.
_MIN_VARIANCE = 0.05**2


def score_anomalies(fact: DataFrame) -> DataFrame:
    """Return each debit with its amount, merchant and timing surprisals, their sum and main cause.

    Amount surprisal is high if the log amount is far above the customer's mean for the category.
    Merchant surprisal is high if the merchant is rare both for the customer and overall. Timing
    surprisal is high if the customer rarely spends in that category in that day-of-month bucket.
    """
    bucket = least(floor((dayofmonth("txn_date") - 1) / 5), lit(MONTH_BUCKETS - 1))
    output_cols = [
        "txn_id",
        "txn_date",
        "customer_id",
        "category",
        "merchant",
        "amount",
    ]
    debits = materialize(fact.filter(is_debit()).select(*output_cols))
    features = {"size": log1p("amount"), "part": bucket}
    category_stats = _compute_category_stats(debits.withColumns(features))
    salted_join = partial(salted_lookup, spread_by=["txn_id"], origin=debits)
    # Add the wide category stats and the features last, to avoid shuffling them with every debit.
    joined = salted_join(
        debits, _compute_merchant_surprisal(debits), ["customer_id", "merchant"]
    )
    joined = salted_join(
        joined, category_stats, ["customer_id", "category"]
    ).withColumns(features)
    components = ("amount", "merchant", "timing")
    scores = [col(f"{name}_surprise") for name in components]
    causes = (when(s == greatest(*scores), name) for name, s in zip(components, scores))
    return (
        joined.withColumn("amount_surprise", _amount_surprisal())
        .withColumn("timing_surprise", _timing_surprisal())
        .select(*output_cols, *scores)
        .withColumns({"score": sum(scores), "main_cause": coalesce(*causes)})
    )


def _compute_category_stats(debits: DataFrame) -> DataFrame:
    """Aggregate amount and timing stats per customer and category, and join the global stats."""
    customer_stats = materialize(
        debits.groupBy("customer_id", "category").agg(
            count("*").alias("own_n"),
            F.sum("size").alias("own_sum"),
            expr("sum(size * size) AS own_squares"),
            array(*(count_if(col("part") == i) for i in range(MONTH_BUCKETS))).alias(
                "parts"
            ),
        )
    )
    global_stats = customer_stats.groupBy("category").agg(
        expr("sum(own_sum) / sum(own_n) AS usual_size"),
        expr("sum(own_squares) / sum(own_n) AS usual_square"),
    )
    return salted_lookup(
        customer_stats, global_stats, ["category"], spread_by=["customer_id"]
    )


def _amount_surprisal() -> Column:
    """Return the log amount's Student's t surprisal relative to the mean, or 0 if below it."""
    log_amount = col("size")
    weight = col("own_n") - 1 + AMOUNT_PRIOR
    mean = (col("own_sum") - log_amount + AMOUNT_PRIOR * col("usual_size")) / weight
    mean_sq = (
        col("own_squares")
        - log_amount * log_amount
        + AMOUNT_PRIOR * col("usual_square")
    ) / weight
    variance = greatest(mean_sq - mean * mean, lit(_MIN_VARIANCE))
    excess = greatest(log_amount - mean, lit(0.0))
    return (weight + 1) / 2 * log1p(excess * excess / variance / weight)


def _timing_surprisal() -> Column:
    """Return the day-of-month bucket's surprisal relative to uniform spending, floored at 0."""
    other_debit_count = get("parts", col("part").cast("int")) - 1
    prob = (other_debit_count + TIMING_PRIOR / MONTH_BUCKETS) / (
        col("own_n") - 1 + TIMING_PRIOR
    )
    return greatest(-log(prob * MONTH_BUCKETS), lit(0.0))


def _compute_merchant_surprisal(debits: DataFrame) -> DataFrame:
    """Compute each customer-merchant pair's surprisal in excess of the customer's mean."""
    visits = materialize(
        debits.groupBy("customer_id", "merchant").agg(count("*").alias("visits"))
    )
    total_visits = visits.agg(F.sum("visits")).scalar()
    merchant_totals = visits.groupBy("merchant").agg(
        F.sum("visits").alias("at_merchant")
    )
    customer_totals = visits.groupBy("customer_id").agg(
        F.sum("visits").alias("by_customer")
    )
    prob = (col("visits") - 1 + MERCHANT_PRIOR * col("at_merchant") / total_visits) / (
        col("by_customer") - 1 + MERCHANT_PRIOR
    )
    salted_join = partial(
        salted_lookup, spread_by=["customer_id", "merchant"], origin=visits
    )
    pair_counts = salted_join(visits, merchant_totals, ["merchant"])

    def compute_surprisal(stats: DataFrame) -> DataFrame:
        return salted_join(pair_counts, stats, ["customer_id"]).withColumn(
            "rarity", -log(prob)
        )

    mean = expr("sum(rarity * visits) / sum(visits) AS typical")
    baselines = (
        compute_surprisal(customer_totals)
        .groupBy("customer_id", "by_customer")
        .agg(mean)
    )
    return compute_surprisal(baselines).selectExpr(
        "customer_id", "merchant", "greatest(rarity - typical, 0) AS merchant_surprise"
    )
