"""Track changes to typed transactions other than a batch's initial load.

Corrections, quarantine releases, rollbacks and erasures modify months whose batches are already
marked as built. A job records those months here *before* modifying them. Downstream tables store
the revision count they last processed, so they catch up even if that job fails partway through.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallylake.functions.months import Month
from tallylake.sources import files


@dataclass(frozen=True)
class RevisionTracker:
    """The revision count and the months pending a rebuild, stored in a small JSON file."""

    spark: SparkSession
    path: str

    def announce(self, months: Iterable[Month]) -> None:
        """Record an upcoming change to `months`. If empty, only lifetime tables need a rebuild."""
        self._save(self.count() + 1, sorted({*months, *(self.unbuilt() or ())}))

    def count(self) -> int:
        return self._load()["revisions"]

    def unbuilt(self) -> list[Month] | None:
        """Return the months to rebuild in the curated layer, or None if it is up to date."""
        months = self._load()["unbuilt_months"]
        return None if months is None else list(map(tuple, months))

    def mark_built(self) -> None:
        if self.unbuilt() is not None:
            self._save(self.count(), None)

    def _load(self) -> dict:
        state_json = files.read_small_file(self.spark, self.path)
        return (
            json.loads(state_json)
            if state_json
            else {"revisions": 0, "unbuilt_months": None}
        )

    def _save(self, revision_count: int, months: list[Month] | None) -> None:
        state_json = json.dumps({"revisions": revision_count, "unbuilt_months": months})
        files.write_note(self.spark, self.path, state_json)
