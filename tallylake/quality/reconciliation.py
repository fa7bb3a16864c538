"""Reconcile row counts: every raw row must be a duplicate, rejected or valid."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    when,
    zeroifnull,
)

from tallylake.quality.validation import RULES
from tallylake.schemas import Feed

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Reconciliation:
    """The row counts of one loaded batch or snapshot."""

    dataset: str
    ingest_date: str | None
    rows_read: int = 0
    duplicates: int = 0
    valid: int = 0
    rejected: int = 0
    status: str = "PASS"
    new_rows: int | None = None

    @property
    def passed(self) -> bool:
        return self.status == "PASS"

    def report(self) -> None:
        """Log the row counts, at error level if reconciliation failed."""
        message = (
            "%(dataset)s of %(ingest_date)s: %(rows_read)d read, %(valid)d valid, "
            "%(rejected)d rejected, %(duplicates)d duplicates: %(status)s"
        )
        suffix = "" if self.new_rows is None else "; %(new_rows)d written"
        log.log(
            logging.INFO if self.passed else logging.ERROR,
            message + suffix,
            asdict(self),
        )


def reconcile(
    feed: Feed,
    raw: DataFrame,
    valid: DataFrame,
    rejected: DataFrame,
    **extra_dfs: DataFrame,
) -> DataFrame:
    """Return a load's row counts and reconciliation status per ``ingest_date``.

    Each count is computed independently from its own input, so a step that drops or multiplies
    rows results in ``FAIL``. In particular, ``duplicates`` comes from the raw ids rather than the
    deduplicated output. Each of `extra_dfs` is counted in a column named after its keyword.
    """
    key_counts = raw.groupBy("ingest_date", feed.key).count()
    counts = key_counts.selectExpr(
        "ingest_date", "count AS rows_read", "count - 1 AS duplicates"
    )
    for name, df in {"valid": valid, "rejected": rejected, **extra_dfs}.items():
        indicators = df.selectExpr("ingest_date", f"1L AS {name}")
        counts = counts.unionByName(indicators, allowMissingColumns=True)
    is_reconciled = expr("rows_read = valid + rejected + duplicates")
    return (
        counts.groupBy("ingest_date")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in counts.columns[1:]))
        .withColumn("status", when(is_reconciled, "PASS").otherwise("FAIL"))
    )


def profile_rejects(validated: DataFrame) -> DataFrame:
    """Return the reject count, source file count and reject rate per batch and reason."""
    reason_counts = validated.groupBy("ingest_date", "reject_reason").agg(
        count("*").alias("rejected"), count_distinct("source_file").alias("files")
    )
    batch_size = F.sum("rejected").over(Window.partitionBy("ingest_date"))
    rates = reason_counts.withColumn("share_of_batch", col("rejected") / batch_size)
    return rates.filter(col("reject_reason").isNotNull())


def explain_rejects(feed: Feed, quarantine: DataFrame) -> DataFrame:
    """Project quarantined rows to a schema shared by all feeds: id, reason and invalid value."""
    return quarantine.select(
        lit(feed.name).alias("dataset"),
        col(feed.key).alias("record_id"),
        "reject_reason",
        RULES[feed.name].bad_value().alias("bad_value"),
        "ingest_date",
    )
