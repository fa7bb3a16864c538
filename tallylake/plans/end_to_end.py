"""Run the end-to-end pipeline from landing files to queryable curated tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallylake.plans.curated import CuratedBuild, build_curated
from tallylake.plans.dimensions import load_dimensions
from tallylake.plans.transactions import load_transactions
from tallylake.quality.reconciliation import Reconciliation
from tallylake.sources.catalog import Catalog
from tallylake.sources.lake import Lake


class ReconciliationError(RuntimeError):
    """Raised when a load fails row count reconciliation."""


@dataclass(frozen=True)
class PipelineResult:
    """The load reconciliations and curated build summary for a pipeline run."""

    reconciliations: Sequence[Reconciliation]
    curated: CuratedBuild


def require_reconciled(results: Sequence[Reconciliation]) -> Sequence[Reconciliation]:
    """Return `results` if they all passed, otherwise raise `ReconciliationError`."""
    if failed := [result for result in results if not result.passed]:
        raise ReconciliationError(f"row counts do not add up: {failed}")
    return results


def raw_to_curated(
    spark: SparkSession,
    base: str,
    ingest_date: str | None = None,
    database: str | None = None,
) -> PipelineResult:
    """Load the snapshots, then the transactions, then build the curated layer.

    Each job reads the previous job's output and runs only if that job passed reconciliation. If
    `database` is given, the curated tables and their new partitions are registered in the catalog.
    """
    snapshot_results = require_reconciled(load_dimensions(spark, base, ingest_date))
    batch_results = require_reconciled(load_transactions(spark, base).reconciliations)
    build = build_curated(spark, base)
    if database:
        Catalog(Lake(spark, base), database).register()
    return PipelineResult([*snapshot_results, *batch_results], build)
