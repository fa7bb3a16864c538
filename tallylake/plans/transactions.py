"""Load new transaction batches into the typed layer."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tallylake.concurrency import run_concurrently
from tallylake.functions.months import Month
from tallylake.plans.known_accounts import known_accounts
from tallylake.plans.merge import Merge, add_new_rows, new_rows, get_merge_candidates
from tallylake.plans.summary import RunSummary
from tallylake.quality import validation
from tallylake.quality.reconciliation import Reconciliation, reconcile
from tallylake.schemas import MONTH_COLUMNS, TRANSACTIONS
from tallylake.sources.lake import Lake
from tallylake.sources.ledger import LOAD_JOB
from tallylake.sources.scratch import materialize, released_afterwards, staged
from tallylake.sources.tables import count_rows_per_partition

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult(RunSummary):
    """Summary of a load, with the reconciliation of each processed batch."""

    reconciliations: Sequence[Reconciliation] = ()

    @property
    def already_present(self) -> int:
        """The number of valid rows skipped because they were already in the table."""
        return sum(batch.valid for batch in self.reconciliations) - self.new_rows

    def figures(self) -> dict[str, object]:
        return super().figures() | {"already_present": self.already_present}


def list_pending_batches(lake: Lake) -> list[str]:
    """List the landing batches that the next load will process, oldest first."""
    return lake.ledger(LOAD_JOB).pending(lake.landing.batches(TRANSACTIONS.name))


def load_transactions(
    spark: SparkSession,
    base: str,
    *,
    merge: Merge = add_new_rows,
    check_headers: bool = False,
    batches_per_commit: int | None = None,
    gate: Callable[[Sequence[Reconciliation]], None] | None = None,
    run_name: str | None = None,
) -> LoadResult:
    """Load every pending batch of the lake at `base` and return a summary of the run.

    By default all pending batches load in one pass, with the same result as loading them oldest
    first. `batches_per_commit` splits a large backlog into separately committed chunks. Fields map
    by position; with `check_headers`, a header mismatch fails its chunk before any row is written.

    A batch is committed to the ledger, under `run_name`, only once it is written and its counts
    reconcile; otherwise it stays pending while the others proceed. `gate` is called with each
    chunk's reconciliations just before the commit, and can abort the run by raising.
    """
    if batches_per_commit is not None and batches_per_commit < 1:
        raise ValueError("batches_per_commit must be at least 1")
    lake = Lake.recovered(spark, base)
    table = lake.typed(TRANSACTIONS)
    ledger = lake.ledger(LOAD_JOB)
    available = lake.landing.batches(TRANSACTIONS.name)
    finished = sorted(ledger.finished())
    pending = ledger.pending(available)
    log.info("%d of %d transaction batches are pending", len(pending), len(available))
    if not pending:
        return LoadResult(table, lambda: available, finished)
    chunk_size, all_results, months = batches_per_commit or len(pending), [], set()
    for start in range(0, len(pending), chunk_size):
        results, chunk_months = _load_batches(
            lake, pending[start : start + chunk_size], merge, check_headers
        )
        for result in results:
            result.report()
        if gate:
            gate(results)
        ledger.record([asdict(result) for result in results if result.passed], run_name)
        all_results += results
        months |= chunk_months
    rows_written = sum(result.new_rows for result in all_results)
    return LoadResult(
        table,
        lambda: available,
        finished,
        pending,
        sorted(months),
        rows_written,
        all_results,
    )


def preview_load(raw: DataFrame, accounts: DataFrame, existing: DataFrame) -> DataFrame:
    """Dry-run a load and return its counts per batch without modifying any table."""
    validated = materialize(validation.validate(TRANSACTIONS, raw, accounts))
    clean = validation.accepted(TRANSACTIONS, validated)
    rejects = validation.rejected(TRANSACTIONS, validated)
    inserts = new_rows(
        clean,
        get_merge_candidates(
            existing, clean, count_rows_per_partition(clean, MONTH_COLUMNS)
        ),
    )
    counts = reconcile(TRANSACTIONS, raw, clean, rejects, new_rows=inserts)
    return counts.selectExpr(
        "* EXCEPT (status)", "valid - new_rows AS already_present", "status"
    )


def _load_batches(
    lake: Lake, batches: Sequence[str], merge: Merge, check_headers: bool
) -> tuple[list[Reconciliation], set[Month]]:
    """Load batches, parsing their files once. Later steps read only the columns they need."""
    quarantine = lake.quarantine(TRANSACTIONS)
    partitions = [(batch,) for batch in batches]
    source = TRANSACTIONS.raw.conform(
        lake.landing.read(TRANSACTIONS, batches, check_headers)
    )
    with released_afterwards(), ExitStack() as stack:
        raw, accounts = run_concurrently(
            lake.spark,
            lambda: stack.enter_context(staged(source)),
            lambda: known_accounts(lake),
        )
        validated = stack.enter_context(
            staged(validation.validate(TRANSACTIONS, raw, accounts))
        )
        clean = validation.accepted(TRANSACTIONS, validated)

        def quarantine_and_reconcile() -> dict[str, dict]:
            quarantine.replace_partitions(
                validation.rejected(TRANSACTIONS, validated), partitions
            )
            counts = reconcile(
                TRANSACTIONS, raw, clean, quarantine.read_partitions(partitions)
            )
            return {batch.ingest_date: batch.asDict() for batch in counts.collect()}

        written_counts, counts = run_concurrently(
            lake.spark, lambda: merge(lake, clean, batches), quarantine_and_reconcile
        )
    written_per_batch = Counter()
    for (batch, *_), row_count in written_counts.items():
        written_per_batch[batch] += row_count
    results = [
        Reconciliation(
            TRANSACTIONS.name,
            **counts.get(batch, {"ingest_date": batch}),
            new_rows=written_per_batch[batch],
        )
        for batch in batches
    ]
    return results, {(year, month) for _, year, month in written_counts}
