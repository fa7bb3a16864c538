"""Predict which accounts will be inactive for the next quarter, using logistic regression."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_and,
    col,
    count_if,
    datediff,
    exp,
    lit,
    when,
)

from tallylake.sources.scratch import materialize

HORIZON_MONTHS = 3

# Feature expressions and the lower bounds on their coefficients. The bounds keep a few outlier
# accounts from making the model ignore idle time or treat activity as a predictor of inactivity.
_RISK_FEATURES = {
    "log1p(idle_days)": 0.1,
    "-log1p(recent_txns)": 0.0,
    "log1p(idle_days * txns / age_days)": 0.0,
    "-ln(txns / (age_days + 30))": 0.0,
}
# The L2 penalty is this divided by the minority class size, so it is stronger for small classes.
_REGULARIZATION = 2.0


def build_account_features(transactions: DataFrame, cutoff: date) -> DataFrame:
    """Build account features from before `cutoff`, labelled ``inactive`` over the next quarter."""
    txn_date, start = col("txn_date"), lit(cutoff)
    before_cutoff = txn_date < start
    return (
        transactions.filter(txn_date < add_months(start, HORIZON_MONTHS))
        .groupBy("account_id")
        .agg(
            count_if(before_cutoff).alias("txns"),
            count_if(
                before_cutoff & (txn_date >= add_months(start, -HORIZON_MONTHS))
            ).alias("recent_txns"),
            datediff(start, F.max(when(before_cutoff, txn_date))).alias("idle_days"),
            datediff(start, F.min(txn_date)).alias("age_days"),
            bool_and(before_cutoff).alias("inactive"),
        )
        .filter(col("txns") > 0)
    )


def score_inactivity(
    transactions: DataFrame, train_cutoff: date, score_cutoff: date
) -> DataFrame:
    """Train on the quarter after `train_cutoff` and score each account's risk at `score_cutoff`.

    Rows on or after `score_cutoff` determine the ``inactive`` label but do not leak into ``score``.
    """
    history = transactions.filter(col("txn_date") < score_cutoff)
    score = _fit_risk_model(materialize(build_account_features(history, train_cutoff)))
    features_df = build_account_features(transactions, score_cutoff)
    return features_df.select(
        "account_id", "idle_days", "inactive", score.alias("score")
    )


def _fit_risk_model(features_df: DataFrame) -> Column:
    """Return the fitted probability expression, or an idle-time heuristic if a class is missing."""
    class_counts = [
        count for _, count in features_df.groupBy("inactive").count().collect()
    ]
    if len(class_counts) < 2:
        return col("idle_days") / (col("idle_days") + 30 * HORIZON_MONTHS)
    feature_exprs = list(_RISK_FEATURES)
    reg_param = _REGULARIZATION / min(class_counts)
    train_df = features_df.select(
        array_to_vector(array(*map(F.expr, feature_exprs))).alias("features"),
        col("inactive").cast("double").alias("label"),
    )
    lower_bounds = Matrices.dense(1, len(feature_exprs), list(_RISK_FEATURES.values()))
    model = LogisticRegression(
        regParam=reg_param, maxIter=30, tol=1e-4, lowerBoundsOnCoefficients=lower_bounds
    ).fit(train_df)
    terms = (
        F.expr(expr) * float(coef)
        for expr, coef in zip(feature_exprs, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
