"""Audits of landing data, to be run before it is loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    min_by,
    regexp_count,
    regexp_replace,
    struct,
    when,
)

from tallylake.functions.text import is_blank, concat_matching_names
from tallylake.quality import validation
from tallylake.schemas import CUSTOMERS, TRANSACTIONS, Feed
from tallylake.sources.lake import Lake
from tallylake.sources.landing import extract_ingest_date
from tallylake.sources.ledger import LOAD_JOB

_QUOTED_FIELD_PATTERN = r'(?<![^,])"(?:[^"]++|"")*+"(?![^,])'


def batch_inventory(lake: Lake) -> DataFrame:
    """List every landing batch with its file count, line count and pending status.

    A transaction batch is pending until it is recorded in the ledger. For other datasets, only the
    latest snapshot is pending.
    """
    pending_keys = []
    for dataset in lake.landing.datasets():
        batches = lake.landing.batches(dataset)
        is_incremental = dataset == TRANSACTIONS.name
        pending_batches = (
            lake.ledger(LOAD_JOB).pending(batches) if is_incremental else batches[-1:]
        )
        pending_keys += [f"{dataset}/{batch}" for batch in pending_batches]
    return (
        lake.landing.lines()
        .groupBy("dataset", "ingest_date")
        .agg(count_distinct("file_path").alias("files"), count("*").alias("line_count"))
        .withColumn(
            "pending", concat_ws("/", "dataset", "ingest_date").isin(pending_keys)
        )
    )


def audit_csv_files(lines: DataFrame, feed: Feed = TRANSACTIONS) -> DataFrame:
    """Check the header and the field count per line in each of a feed's CSV files.

    Fields map by position, so swapped columns and missing or extra fields all load without an
    error. `lines` has ``file_path``, ``line_no`` and ``line_text``. The header is identified inside
    the aggregation, so no file has to be sorted or collected.
    """
    text = col("line_text")
    expected_count = len(feed.fields)
    batch = extract_ingest_date(feed, col("file_path"))
    delimiter_count = regexp_count(
        regexp_replace(text, _QUOTED_FIELD_PATTERN, ""), lit(",")
    )
    field_count = when(~is_blank(text), delimiter_count + 1)
    line_stats = lines.withColumns({"ingest_date": batch, "width": field_count})
    is_non_blank = col("width").isNotNull()

    def header_matches(condition: Column) -> Column:
        return coalesce(
            min_by(condition, when(is_non_blank, col("line_no"))), lit(False)
        )

    def count_data_lines(condition: Column) -> Column:
        return count_if(condition) - header_matches(condition).cast("int")

    return (
        line_stats.filter(col("ingest_date").isNotNull())
        .groupBy("file_path", "ingest_date")
        .agg(
            header_matches(text == ",".join(feed.fields)).alias("header_ok"),
            count_data_lines(is_non_blank).alias("data_lines"),
            count_if(~is_non_blank).alias("blank_lines"),
            count_data_lines(col("width") < expected_count).alias("short_lines"),
            count_data_lines(col("width") > expected_count).alias("long_lines"),
        )
    )


def find_conflicting_duplicates(raw: DataFrame, feed: Feed = TRANSACTIONS) -> DataFrame:
    """Return the ids with conflicting duplicates within a batch, and the columns that differ."""
    keys = ["ingest_date", feed.key]
    fields = feed.fields[1:]
    # Wrap values in a struct so that min and max do not ignore nulls.
    has_conflict = {
        f: expr(f"min(struct(`{f}`)) != max(struct(`{f}`))") for f in fields
    }
    return (
        raw.filter(col(feed.key).isNotNull())
        .groupBy(*keys, *fields)
        .count()
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
            concat_matching_names(has_conflict).alias("differing_columns"),
        )
        .filter(col("versions") > 1)
    )


def profile_unparsable_values(raw: DataFrame, feed: Feed) -> DataFrame:
    """Profile the numbers and dates that fail to parse, grouped by format pattern.

    In ``shape``, ``9`` represents a digit and ``a`` a run of letters. This reduces many rejects to
    a few patterns that the feed's owner can act on, such as ``99/99/9999`` since a given batch.
    """
    parsers = validation.RULES[feed.name].parsers
    failures = (
        when(parse(col(f)).isNull(), col(f)).alias(f) for f, parse in parsers.items()
    )
    pattern = regexp_replace(regexp_replace("value", r"\p{L}+", "a"), "[0-9]", "9")
    return (
        raw.select("ingest_date", *failures)
        .unpivot("ingest_date", list(parsers), "field", "value")
        .filter(col("value").isNotNull())
        .groupBy(lit(feed.name).alias("dataset"), "field", pattern.alias("shape"))
        .agg(
            count("*").alias("row_count"),
            F.min("value").alias("example"),
            F.min("ingest_date").alias("first_seen"),
            F.max("ingest_date").alias("last_seen"),
        )
    )


def profile_standardization(raw: DataFrame, feed: Feed = TRANSACTIONS) -> DataFrame:
    """Profile standardization per batch and text field: changed values and distinct counts."""
    standardizers = validation.RULES[feed.name].standardizers
    raw_value = col("delivered")
    row_count = col("count")
    standardized = coalesce(
        *(
            when(col("field") == field, func(raw_value))
            for field, func in standardizers.items()
        )
    )
    return (
        raw.unpivot("ingest_date", list(standardizers), "field", "delivered")
        .filter(raw_value.isNotNull())
        .groupBy("ingest_date", "field", "delivered")
        .count()
        .groupBy("ingest_date", "field")
        .agg(
            F.sum(row_count).alias("filled"),
            F.sum(when(raw_value != standardized, row_count).otherwise(0)).alias(
                "changed"
            ),
            count("*").alias("spellings_before"),
            count_distinct(standardized).alias("spellings_after"),
        )
    )


def diff_snapshot(
    validated: DataFrame, existing: DataFrame, feed: Feed = CUSTOMERS
) -> DataFrame:
    """Compare a validated snapshot with the existing table and return one row per id that differs.

    ``change`` is ``added``, ``changed`` (with the ``changed_columns``), ``removed`` if the id is
    missing from the snapshot, or ``rejected`` if it is present but invalid.
    """
    fields = feed.fields[1:]
    values = struct(*fields)
    typed = validation.RULES[feed.name].typed(validated)
    incoming = typed.select(feed.key, values.alias("new"), "reject_reason")
    joined = existing.select(feed.key, values.alias("old")).join(
        incoming, feed.key, "full"
    )
    old = col("old")
    new = col("new")
    is_valid = col("reject_reason").isNull()
    change_type = (
        when(old.isNull(), when(is_valid, "added"))
        .when(new.isNull(), "removed")
        .when(~is_valid, "rejected")
        .when(old != new, "changed")
    )
    changed_cols = concat_matching_names(
        {field: ~old[field].eqNullSafe(new[field]) for field in fields}
    )
    return joined.select(
        feed.key,
        change_type.alias("change"),
        when(change_type == "changed", changed_cols).alias("changed_columns"),
    ).filter(col("change").isNotNull())
