"""Merge clean transactions into a table that is partitioned by month."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallylake.concurrency import run_concurrently
from tallylake.functions.months import Month, in_months
from tallylake.operators.joins import SIEVE_CAPACITY, lookup, prefilter_by_keys
from tallylake.schemas import MONTH_COLUMNS, TRANSACTION_KEY, TRANSACTIONS
from tallylake.sources.lake import Lake
from tallylake.sources.ledger import CURATED_JOB, filter_batches
from tallylake.sources.scratch import staged
from tallylake.sources.tables import ParquetTable, Partition, count_rows_per_partition

# Merges the batches' clean rows into a lake and returns `count_by_partition` of the rows written.
Merge = Callable[[Lake, DataFrame, Sequence[str]], Counter[Partition]]


def count_by_partition(rows: DataFrame) -> Counter[Partition]:
    """Count typed transactions per batch, year and month."""
    return Counter(count_rows_per_partition(rows, ("ingest_date", *MONTH_COLUMNS)))


def any_batch_built(lake: Lake, batches: Sequence[str]) -> bool:
    """Check if any batch (e.g. a reopened one) is already curated, so new rows would be missed."""
    return not lake.ledger(CURATED_JOB).finished().isdisjoint(batches)


def add_new_rows(
    lake: Lake, clean: DataFrame, batches: Sequence[str]
) -> Counter[Partition]:
    """Run the default insert-only merge, which keeps the first row delivered per id and month.

    Existing rows are never updated, so new ones are appended as separate files. A late-arriving row
    requires a scan of its month's ids instead of a partition rewrite, and replays are idempotent.
    """
    table = lake.typed(TRANSACTIONS)
    row_counts = count_rows_per_partition(clean, MONTH_COLUMNS)
    if not row_counts:
        return Counter()
    if any_batch_built(lake, batches):
        lake.revisions.announce(row_counts)
    existing = table.read_partitions(row_counts)
    inserts = new_rows(
        clean, get_merge_candidates(existing, clean, row_counts), len(batches) > 1
    )
    prior_counts, _ = run_concurrently(
        lake.spark,
        lambda: count_by_partition(filter_batches(existing, batches)),
        lambda: table.append(inserts),
    )
    return (
        count_by_partition(filter_batches(table.read_partitions(row_counts), batches))
        - prior_counts
    )


def new_rows(
    clean: DataFrame, existing: DataFrame, several_batches: bool = True
) -> DataFrame:
    """Return the clean rows whose key (id and month) is not in `existing` or an earlier batch.

    Keys are unique within a batch, so there is no skew. The anti join and window share one shuffle.
    """
    key = list(TRANSACTION_KEY)
    unmatched = clean.join(existing.select(*key), key, "left_anti")
    if not several_batches:
        return unmatched
    is_first = col("ingest_date") == F.min("ingest_date").over(Window.partitionBy(*key))
    return (
        unmatched.withColumn("is_first", is_first).filter("is_first").drop("is_first")
    )


def get_merge_candidates(
    existing: DataFrame, clean: DataFrame, row_counts: Mapping[Month, int]
) -> DataFrame:
    """Return existing rows that may share a key with `clean`, given its row counts per month.

    Other months are pruned. A batch typically has one or two dense months and a few late-arriving
    rows in many others. Those sparse months are prefiltered to avoid shuffling all of their ids.
    """
    months = sorted(row_counts, key=row_counts.get)
    cumulative = [
        n for n in accumulate(map(row_counts.get, months)) if n <= SIEVE_CAPACITY
    ]
    is_sparse = in_months(months[: len(cumulative)])
    is_dense = in_months(months[len(cumulative) :])
    late_count = max(cumulative, default=0)
    prefiltered = prefilter_by_keys(
        existing.filter(is_sparse), clean.filter(is_sparse), ["txn_id"], late_count
    )
    return prefiltered.union(existing.filter(is_dense))


def swap_rows(
    lake: Lake, table: ParquetTable, deletes: DataFrame, inserts: DataFrame
) -> None:
    """Delete the rows matching the keys in `deletes` from a table and add the rows in `inserts`.

    Only months with deletes are rewritten; insert-only months are appended to. If a run fails
    between the two writes, a moved row exists in both months until the next run replaces both.
    """
    inserts = table.schema.conform(inserts)
    with staged(deletes.select(*TRANSACTION_KEY)) as keys:
        rewrite_months = table.partitions_of(keys)
        table.append(inserts.filter(~in_months(rewrite_months)))
        retained = lookup(
            table.read_partitions(rewrite_months), keys, TRANSACTION_KEY, "left_anti"
        )
        lake.rewrite(
            table,
            retained.unionByName(inserts.filter(in_months(rewrite_months))),
            rewrite_months,
        )
