"""Test validation at full volume by injecting labelled faults into valid rows."""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    elt,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
)

from tallylake.functions.text import title_case
from tallylake.operators.joins import flag_matched_keys
from tallylake.quality import validation
from tallylake.schemas import (
    MONTH_COLUMNS,
    TRANSACTION_KEY,
    TRANSACTIONS,
    TableSchema,
    string_columns,
)
from tallylake.sources.tables import create_literal_df

# Fraction of rows assigned each fault. A row gets at most one fault.
FAULT_RATES = {
    "null_amount": 0.008,
    "bad_date": 0.008,
    "negative_amount": 0.006,
    "orphan_account": 0.006,
    "messy_category": 0.010,
    "duplicate_txn": 0.010,
}

# Expected reject reason for each fault. Rows with any other fault must pass validation.
EXPECTED_REASONS = {
    "null_amount": "null_or_invalid_amount",
    "bad_date": "invalid_date",
    "negative_amount": "non_positive_amount",
    "orphan_account": "orphan_account",
}

# Invalid yyyy-MM-dd values: nonexistent dates, other formats and free text.
BAD_DATES = (
    "2026-02-29",
    "2026-04-31",
    "2026-13-01",
    "2026-7-4",
    "04/07/2026",
    "unknown",
)

NO_FAULT = "none"

FAULTY_TRANSACTIONS = TableSchema(
    "faulty_transactions",
    {
        **string_columns(*TRANSACTIONS.fields),
        **dict.fromkeys(MONTH_COLUMNS, "int"),
        "fault": "string",
    },
)
FAULT_GROUND_TRUTH = TableSchema(
    "fault_answer_key", {"fault": "string", "injected": "bigint"}
)

_NUM_SAMPLING_BUCKETS = 1_000_000


def assign_faults(transactions: DataFrame, seed: int = 0) -> DataFrame:
    """Label typed transactions with the ``fault`` to inject, which is null for most rows.

    Assignment hashes the row key, so it is deterministic across runs, retries and partitionings.
    """
    bucket = _hash_bucket(f"fault-{seed}", _NUM_SAMPLING_BUCKETS)
    thresholds = accumulate(
        round(rate * _NUM_SAMPLING_BUCKETS) for rate in FAULT_RATES.values()
    )
    faults = (
        when(bucket < threshold, fault)
        for fault, threshold in zip(FAULT_RATES, thresholds)
    )
    return transactions.withColumn("fault", coalesce(*faults))


def corrupt(labelled: DataFrame, *account_id_tables: DataFrame) -> DataFrame:
    """Convert labelled transactions to raw string columns and apply their faults.

    Orphan rows get an ``account_id`` that is absent from all `account_id_tables`.
    """
    fault = col("fault")
    category = col("category")
    txn_date = col("txn_date").cast("string")
    amount = col("amount").cast("string")

    # The maximum id plus a suffix sorts after every existing id, so it cannot collide with one.
    account_ids = reduce(
        DataFrame.union, (df.select("account_id") for df in account_id_tables)
    )
    max_id = account_ids.agg(F.max("account_id")).scalar()
    orphan_id = concat_ws("-", max_id, _hash_bucket("account", _NUM_SAMPLING_BUCKETS))

    # Skip uppercasing when it does not round-trip, e.g. "ß" becomes "SS".
    upper = F.upper(category)
    lower = F.lower(category)
    variants = (
        when(F.lower(upper) == lower, upper).otherwise(lower),
        lower,
        _pad_with_spaces(lower),
    )

    corrupted_columns = {
        "account_id": when(fault == "orphan_account", orphan_id).otherwise(
            col("account_id")
        ),
        "txn_date": when(
            fault == "bad_date", _choose_by_hash(*map(lit, BAD_DATES))
        ).otherwise(txn_date),
        "amount": when(fault == "null_amount", None)
        .when(fault == "negative_amount", concat(lit("-"), amount))
        .otherwise(amount),
        "category": when(
            fault == "messy_category", _choose_by_hash(*variants)
        ).otherwise(category),
    }
    copies = when(fault == "duplicate_txn", lit([1, 2])).otherwise(lit([1]))
    corrupted = labelled.withColumn("copy", explode(copies)).withColumns(
        corrupted_columns
    )
    return FAULTY_TRANSACTIONS.conform(corrupted)


def count_injected_faults(labelled: DataFrame) -> DataFrame:
    """Count rows per fault, reporting rows without a fault as ``none``."""
    return _aggregate_by_fault(labelled, injected=count("*"))


def score_fault_detection(
    transactions: DataFrame, accounts: DataFrame, seed: int = 0
) -> DataFrame:
    """Count injected rows per fault and how many the load's validation handled correctly.

    Only initially valid rows are used, with ids made unique across months. Fault labels are
    dropped before validation and joined back to its results.
    """
    positive = transactions.filter("amount > 0")
    valid = (
        flag_matched_keys(positive, accounts, "account_id", "known")
        .filter("known")
        .drop("known")
    )
    labelled = assign_faults(
        valid.withColumn("txn_id", concat_ws("-", *TRANSACTION_KEY)), seed
    )
    lineage_columns = {name: lit("injected") for name in TRANSACTIONS.origin}
    batch = (
        corrupt(labelled, accounts)
        .select(*TRANSACTIONS.fields)
        .withColumns(lineage_columns)
    )

    # Each id has at most two rows, so deduplication and the join below can share one shuffle by id.
    validated = validation.validate(
        TRANSACTIONS, batch.repartition("txn_id"), accounts, batch
    )
    results = (
        validation.RULES[TRANSACTIONS.name]
        .typed(validated)
        .selectExpr(
            "txn_id", "true AS judged", "reject_reason", "category AS loaded_category"
        )
    )
    expected_reason = coalesce(
        *(
            when(col("fault") == fault, reason)
            for fault, reason in EXPECTED_REASONS.items()
        )
    )
    is_correct = col("reject_reason").eqNullSafe(expected_reason)
    is_correct &= col("loaded_category").eqNullSafe(title_case(col("category")))
    row_scores = (
        labelled.join(results, "txn_id", "left")
        .groupBy("txn_id", "fault")
        .agg(((count("judged") == 1) & bool_and(is_correct)).alias("handled"))
    )
    scores = _aggregate_by_fault(
        row_scores, injected=count("*"), detected=count_if("handled")
    )
    return scores.withColumn("missed", col("injected") - col("detected"))


def _aggregate_by_fault(df: DataFrame, **count_exprs: Column) -> DataFrame:
    """Aggregate `count_exprs` by fault, filling in zeros for faults with no rows."""
    counts = df.groupBy(coalesce("fault", lit(NO_FAULT)).alias("fault")).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    fault_rows = [{"fault": fault} for fault in (*FAULT_RATES, NO_FAULT)]
    all_faults = create_literal_df(df.sparkSession, fault_rows, "fault string")
    return all_faults.join(counts, "fault", "left").fillna(0)


def _hash_bucket(salt: str, num_buckets: int) -> Column:
    return pmod(xxhash64(lit(salt), *TRANSACTION_KEY), lit(num_buckets))


def _choose_by_hash(*choices: Column) -> Column:
    return elt((_hash_bucket("variant", len(choices)) + 1).cast("int"), *choices)


def _pad_with_spaces(text: Column) -> Column:
    return concat(lit(" "), text, lit("  "))
