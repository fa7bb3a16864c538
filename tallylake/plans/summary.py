"""Run summary for incremental jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from tallylake.functions.months import Month
from tallylake.sources.tables import ParquetTable


@dataclass(frozen=True)
class RunSummary:
    """A job's batch state at the start of a run, plus the months and net row count it wrote.

    `finished` lists all batches completed before the run, and `pending` the ones it picked up.
    `available` and the table's row count may require a scan, so they are computed on demand.
    """

    table: ParquetTable
    available: Callable[[], Sequence[str]]
    finished: Sequence[str]
    pending: Sequence[str] = ()
    affected_months: Sequence[Month] = ()
    new_rows: int = 0

    def table_rows(self) -> int:
        return self.table.read().count()

    def figures(self) -> dict[str, object]:
        """Return the run metrics as a dict, with the table's row count and months as yyyy-MM."""
        return {
            "available": list(self.available()),
            "finished": list(self.finished),
            "pending": list(self.pending),
            "affected_months": [
                f"{year:04}-{month:02}" for year, month in self.affected_months
            ],
            "new_rows": self.new_rows,
            "table_rows": self.table_rows(),
        }
