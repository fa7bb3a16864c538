"""Frequent itemset mining over the categories in which each customer spends per month."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, size, sort_array, when

from tallylake.functions.money import is_debit
from tallylake.operators.joins import lookup
from tallylake.schemas import MONTH_COLUMNS
from tallylake.sources.scratch import materialize
from tallylake.sources.tables import create_empty_df

_BASKET_KEYS = ["customer_id", *MONTH_COLUMNS]


def find_frequent_category_sets(
    fact: DataFrame, min_support: Fraction = Fraction(1, 50)
) -> DataFrame:
    """Find all sets of two or more categories that meet `min_support` across customer-months.

    Infrequent categories are dropped before the baskets are built, so a basket stays small even
    if one customer uses a very large number of free-text categories.
    """
    debits = fact.filter(is_debit() & col("category").isNotNull())
    items = materialize(debits.select(*_BASKET_KEYS, "category").distinct())
    num_baskets = items.select(*_BASKET_KEYS).distinct().count()
    if not num_baskets:
        ddl = "categories array<string>, baskets bigint, support double"
        return create_empty_df(fact.sparkSession, ddl)
    min_count = math.ceil(min_support * num_baskets)

    frequent_categories = (
        items.groupBy("category").count().filter(col("count") >= min_count)
    )
    # Keep baskets with no frequent categories, empty, as they count in the support denominator.
    frequent_item = when(col("count").isNotNull(), col("category"))
    baskets = materialize(
        lookup(items, frequent_categories, ["category"], "left")
        .groupBy(*_BASKET_KEYS)
        .agg(collect_list(frequent_item).alias("items"))
        .select("items")
    )
    # Subtract 0.5 so that floating-point error cannot change the minimum count.
    model = FPGrowth(minSupport=(min_count - 0.5) / num_baskets).fit(baskets)
    return model.freqItemsets.filter(size("items") > 1).select(
        sort_array("items").alias("categories"),
        col("freq").alias("baskets"),
        (col("freq") / num_baskets).alias("support"),
    )
