"""Impute missing transaction categories with naive Bayes over merchant, type and amount.

The model is a table of counts and prediction is a join, so it scales to any number of merchants
and nothing is collected to the driver.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, floor, log2, zeroifnull

from tallylake.operators.dedupe import top_per_group
from tallylake.operators.joins import lookup, salted_lookup
from tallylake.sources.scratch import materialize

_FALLBACK_FEATURES = ["txn_type", "amount_band"]
_FEATURES = ["merchant", *_FALLBACK_FEATURES]

# Additive smoothing: per category, a pseudo-count of 0.5 for each of about 80 (type, band) pairs.
_SHAPE_PRIOR, _CATEGORY_PRIOR = 0.5, 40


def impute_categories(transactions: DataFrame, train_before: date) -> DataFrame:
    """Train on labelled rows before `train_before` and predict the category of all other rows."""
    is_training = (col("txn_date") < train_before) & col("category").isNotNull()
    model = materialize(train(transactions.filter(is_training)))
    return predict(model, transactions.filter(~is_training))


def train(labelled: DataFrame) -> DataFrame:
    """Build the model by counting rows per merchant, type, amount band and category."""
    return (
        _with_features(labelled)
        .groupBy(*_FEATURES, "category")
        .agg(count("*").alias("seen"))
    )


def predict(model: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add ``predicted_category``, ignoring any existing category.

    A known merchant gets the most likely of its categories from training. An unknown or null
    merchant falls back to the most frequent category for the type and amount band, then to the most
    frequent overall. Each distinct combination of features is scored once.
    """

    def count_by(alias: str, *features: str) -> DataFrame:
        return model.groupBy(*features, "category").agg(F.sum("seen").alias(alias))

    def get_top_category(
        df: DataFrame, features: list[str], score_col: str
    ) -> DataFrame:
        top_df = top_per_group(df, features, [desc(score_col), "category"], 1)
        return top_df.select(*features, col("category").alias(f"by_{score_col}"))

    features_df = _with_features(transactions)
    category_counts = count_by("overall")
    fallback_counts = count_by("shape", *_FALLBACK_FEATURES)
    feature_combos = (
        features_df.filter(col("merchant").isNotNull()).select(*_FEATURES).distinct()
    )
    candidates = feature_combos.join(count_by("with_merchant", "merchant"), "merchant")
    candidates = lookup(
        candidates, fallback_counts, [*_FALLBACK_FEATURES, "category"], "left"
    )
    candidates = lookup(candidates, category_counts, ["category"])
    likelihood = (zeroifnull("shape") + _SHAPE_PRIOR) / (
        col("overall") + _CATEGORY_PRIOR
    )
    scored = candidates.withColumn("posterior", col("with_merchant") * likelihood)

    salted_join = partial(salted_lookup, spread_by=["txn_id"], origin=features_df)
    joined = salted_join(
        features_df,
        materialize(get_top_category(scored, _FEATURES, "posterior")),
        _FEATURES,
        "left",
    )
    joined = salted_join(
        joined,
        materialize(get_top_category(fallback_counts, _FALLBACK_FEATURES, "shape")),
        _FALLBACK_FEATURES,
        "left",
    )
    most_frequent = (
        category_counts.orderBy(desc("overall"), "category").limit(1).select("category")
    )
    prediction = coalesce("by_posterior", "by_shape", most_frequent.scalar())
    return joined.select(*transactions.columns, prediction.alias("predicted_category"))


def _with_features(transactions: DataFrame) -> DataFrame:
    """Add the log-scale ``amount_band``, with two bands per doubling of the amount."""
    return transactions.withColumn("amount_band", floor(log2(col("amount") + 1) * 2))
