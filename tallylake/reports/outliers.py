"""Detect unusually large debits per category.

The methods, from least to most robust, are z-score, interquartile range (IQR) and sigma clipping.

When `owners` is provided (see `tallylake.plans.marts`), thresholds are computed without the fact
join, and customers are looked up only for the debits that exceed them.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    floor,
    lit,
    sort_array,
    struct,
    when,
)

from tallylake.functions.moments import stddev_cents, mean_cents, moment_terms
from tallylake.functions.money import to_cents, is_debit
from tallylake.operators.joins import lookup
from tallylake.operators.running import exact_quantiles, with_running_totals
from tallylake.plans.marts import aggregate_fact, with_owner
from tallylake.schemas import BALANCE_TYPE, SALT_COLUMNS
from tallylake.sources.scratch import MaterializationChain, materialize

Z_SCORE_THRESHOLD = 3
IQR_MULTIPLIER = 3


def filter_categorized_debits(
    transactions: DataFrame, year: int | None = None
) -> DataFrame:
    """Return debits with a non-null category, optionally for one year, for outlier detection."""
    debits = transactions.filter(is_debit() & col("category").isNotNull())
    return debits if year is None else debits.filter(col("year") == year)


def category_baselines(debits: DataFrame, owners: DataFrame | None = None) -> DataFrame:
    """Compute ``mean_cents`` and ``deviation_cents`` for each category with non-zero variance."""
    terms = moment_terms(to_cents(col("amount")), lit(1))
    moments_df = aggregate_fact(debits, owners, ["category"], terms)
    return moments_df.select(
        "category",
        mean_cents().alias("mean_cents"),
        stddev_cents().alias("deviation_cents"),
    ).filter(col("deviation_cents") > 0)


def filter_z_score_outliers(debits: DataFrame, baselines_df: DataFrame) -> DataFrame:
    """Return debits over three standard deviations above their category mean, with ``z_score``."""
    excess = to_cents(col("amount")) - col("mean_cents")
    stddev = col("deviation_cents")
    outliers_df = lookup(
        debits, baselines_df, ["category"], where=excess > Z_SCORE_THRESHOLD * stddev
    )
    return outliers_df.select(*debits.columns, (excess / stddev).alias("z_score"))


def sigma_outliers(
    debits: DataFrame, owners: DataFrame | None = None, count: int = 20
) -> DataFrame:
    """Return the top `count` three-sigma outliers, ranked by z-score rounded to one decimal."""
    outliers_df = filter_z_score_outliers(
        debits, materialize(category_baselines(debits, owners))
    )
    return (
        _join_account_owners(
            outliers_df,
            owners,
            "txn_id",
            "customer_id",
            "category",
            "amount",
            "z_score",
        )
        .withColumn("z_score", F.round("z_score", 1))
        .orderBy(desc("z_score"), desc("amount"), "txn_id", "customer_id", "category")
        .limit(count)
    )


def quartile_outliers(debits: DataFrame, owners: DataFrame | None = None) -> DataFrame:
    """Return all fact rows above their category's upper outer Tukey fence, Q3 + 3 * IQR."""
    quartiles = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    upper_fence = col("q3") + IQR_MULTIPLIER * (col("q3") - col("q1"))
    histogram_df = aggregate_fact(
        debits, owners, ["category", "amount"], {"copies": lit(1)}
    )
    fences_df = exact_quantiles(
        histogram_df, ["category"], "amount", quartiles, "copies"
    )
    fences_df = materialize(
        fences_df.withColumn("fence", upper_fence.cast(BALANCE_TYPE))
    )
    outliers_df = lookup(
        debits, fences_df, ["category"], where=col("amount") > col("fence")
    )
    output_columns = (
        "txn_id",
        "txn_date",
        "customer_id",
        "category",
        "amount",
        "q1",
        "q3",
        "fence",
    )
    return _join_account_owners(outliers_df, owners, *output_columns)


def _join_account_owners(
    df: DataFrame, owners: DataFrame | None, *output_columns: str
) -> DataFrame:
    if owners is not None:
        required_columns = sorted(
            {"account_id", *SALT_COLUMNS, *output_columns} - {"customer_id"}
        )
        df = with_owner(materialize(df.select(*required_columns)), owners)
    return df.select(*output_columns)


def compute_clipped_baselines(
    debits: DataFrame, block_size: int = 100_000
) -> DataFrame:
    """Compute per-category baselines by applying three-sigma clipping until convergence.

    Only the upper tail is clipped, so the remaining amounts are always a prefix of the sorted
    values. Running totals can therefore precompute the next cutoff for each distinct amount,
    assuming it is the largest one left. Clipping then takes a single descending scan, regardless
    of the number of rounds. Amounts are scanned in blocks of `block_size`, with one Spark pass per
    block visited.
    """
    cents = to_cents(col("amount"))
    terms = {**moment_terms(cents, col("count")), "place": lit(1)}
    histogram_df = debits.groupBy("category", "amount").count()
    cutoffs_df = materialize(
        with_running_totals(histogram_df, ["category"], ["amount"], terms).select(
            "category",
            floor((col("place_total") - col("place")) / block_size).alias("block"),
            cents.alias("cents"),
            floor(mean_cents() + Z_SCORE_THRESHOLD * stddev_cents()).alias(
                "next_cutoff"
            ),
            col("n").alias("kept"),
            (col("n_total") - col("n")).alias("removed"),
            col("amount").alias("max_kept"),
            (mean_cents() / 100).alias("mean_amount"),
            (stddev_cents() / 100).alias("sd_amount"),
        )
    )
    state_df = cutoffs_df.filter(col("removed") == 0).selectExpr(
        "category", "cents AS cutoff", "0 AS rounds", "false AS settled"
    )
    chain = MaterializationChain()
    while not state_df.filter("NOT settled").isEmpty():
        updated_df = _clip_next_block(cutoffs_df, state_df.filter("NOT settled"))
        state_df = chain.advance(state_df.filter("settled").unionByName(updated_df))
    baselines_df = lookup(
        cutoffs_df, state_df, ["category"], where=col("cents") == col("cutoff")
    )
    return baselines_df.select(
        "category", "rounds", "kept", "removed", "max_kept", "mean_amount", "sd_amount"
    )


def _clip_next_block(cutoffs_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Advance each category's clipping state through the block with its largest unclipped amount."""
    state_columns = ["cutoff", "rounds", "settled"]
    remaining_df = lookup(
        cutoffs_df, state_df, ["category"], where=col("cents") <= col("cutoff")
    )
    next_block_df = remaining_df.groupBy("category", *state_columns).agg(
        F.min("block").alias("block")
    )
    steps_desc = sort_array(collect_list(struct("cents", "next_cutoff")), asc=False)

    def update_state(state: Column, step: Column) -> Column:
        clipped = struct(step.next_cutoff, state.rounds + 1, lit(False))
        converged = struct(step.cents, state.rounds, lit(True))
        state_type = "struct<cutoff: bigint, rounds: int, settled: boolean>"
        return (
            when(state.settled | (step.cents > state.cutoff), state)
            .when(step.next_cutoff < step.cents, clipped.cast(state_type))
            .otherwise(converged.cast(state_type))
        )

    return (
        lookup(cutoffs_df, next_block_df, ["category", "block"])
        .groupBy("category", *state_columns)
        .agg(steps_desc.alias("steps"))
        .select(
            "category",
            aggregate("steps", struct(*state_columns), update_state).alias("walk"),
        )
        .select("category", "walk.*")
    )
