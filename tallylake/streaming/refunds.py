"""Match streaming credits to the debits they may refund, regardless of which arrives first.

Any debit may be refunded later, so about two months of transactions must be retained. They are
stored as Parquet rather than in a stream-stream join's state store, which would need several
key-value operations per row and could not split a hot key.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, floor, lit, unix_date
from pyspark.sql.streaming import DataStreamWriter

from tallylake.functions.money import is_debit, is_plain_credit
from tallylake.operators.joins import salted_lookup, prefilter_by_keys
from tallylake.schemas import AMOUNT_TYPE, TableSchema, string_columns
from tallylake.sources.lake import Lake
from tallylake.sources.scratch import staged
from tallylake.sources.tables import count_rows_per_partition

REFUND_WINDOW_DAYS = 30
_DATE_BUCKET_DAYS = REFUND_WINDOW_DAYS + 1

_PAYMENT_TYPES = {**string_columns("account_id", "merchant"), "amount": AMOUNT_TYPE}
_PAYMENT_KEY = list(_PAYMENT_TYPES)
_CREDIT_DAY_KEY = [*_PAYMENT_KEY, "credit_date", "credit_is_new"]

# `stretch` is a date bucket one refund window wide, so matching rows are at most one bucket apart.
REFUND_CANDIDATES = TableSchema(
    "refund_candidates",
    {
        **string_columns("txn_id", "txn_type"),
        "txn_date": "date",
        **_PAYMENT_TYPES,
        "stretch": "int",
        "micro_batch": "bigint",
    },
    ("stretch", "micro_batch"),
)
REFUND_MATCHES = TableSchema(
    "refund_matches",
    {
        "credit_txn_id": "string",
        "credit_date": "date",
        "debit_txn_id": "string",
        "debit_date": "date",
        **_PAYMENT_TYPES,
        "micro_batch": "bigint",
    },
    ("micro_batch",),
)


def refund_matches(
    arrivals: DataFrame, lake: Lake, max_lag_days: int = 35
) -> DataStreamWriter:
    """Append each debit-credit pair once, in the micro-batch where its second row arrives.

    Batches must arrive in order. Rows dated after their ingest date, or more than `max_lag_days`
    before it, are dropped, which lets date buckets that can no longer match be evicted. A replayed
    micro-batch overwrites its own partitions.
    """
    state_table = lake.table("state", REFUND_CANDIDATES)
    matches_table = lake.curated(REFUND_MATCHES)

    def process_batch(batch_df: DataFrame, micro_batch: int) -> None:
        row_counts = count_rows_per_partition(batch_df, ["stretch", "ingest_date"])
        if not row_counts:
            return
        partitions = sorted({(bucket, micro_batch) for bucket, _ in row_counts})
        state_table.replace_partitions(
            batch_df.withColumn("micro_batch", lit(micro_batch)), partitions
        )
        candidate_buckets = {
            (bucket + offset,) for bucket, _ in partitions for offset in (-1, 0, 1)
        }
        new_df = state_table.read_partitions(partitions)
        candidates_df = state_table.read_partitions(candidate_buckets)
        debits, credits = _split_debits_and_credits(
            prefilter_by_keys(
                candidates_df, new_df, _PAYMENT_KEY, sum(row_counts.values())
            ),
            micro_batch,
        )
        with staged(_with_credit_days(debits, credits)) as matched_debits_df:
            pairs_df = salted_lookup(
                matched_debits_df, credits, _CREDIT_DAY_KEY, spread_by=["debit_txn_id"]
            )
            matches_df = pairs_df.withColumn("micro_batch", lit(micro_batch))
            matches_table.replace_partitions(matches_df, [(micro_batch,)])
        min_ingest_day = (
            date.fromisoformat(min(ingest_date for _, ingest_date in row_counts))
            - date(1970, 1, 1)
        ).days
        cutoff_bucket = (
            min_ingest_day - max_lag_days - REFUND_WINDOW_DAYS
        ) // _DATE_BUCKET_DAYS
        state_table.empty(
            {
                (bucket,)
                for bucket, _ in state_table.partitions()
                if bucket < cutoff_bucket
            }
        )

    lag_days = datediff(col("ingest_date").cast("date"), "txn_date")
    return (
        arrivals.filter(lag_days.between(0, max_lag_days) & col("merchant").isNotNull())
        .filter(is_debit() | is_plain_credit())
        .withColumn("stretch", floor(unix_date("txn_date") / _DATE_BUCKET_DAYS))
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", lake.stream_checkpoint(REFUND_MATCHES.name))
    )


def _split_debits_and_credits(
    candidates_df: DataFrame, micro_batch: int
) -> tuple[DataFrame, DataFrame]:
    def select_with_prefix(prefix: str, df: DataFrame) -> DataFrame:
        aliases = f"txn_id AS {prefix}_txn_id", f"txn_date AS {prefix}_date"
        return df.selectExpr(
            *_PAYMENT_KEY, *aliases, f"micro_batch = {micro_batch} AS {prefix}_is_new"
        )

    debits = candidates_df.filter(is_debit())
    credits = candidates_df.filter(is_plain_credit())
    return select_with_prefix("debit", debits), select_with_prefix("credit", credits)


def _with_credit_days(debits: DataFrame, credits: DataFrame) -> DataFrame:
    """Join each debit to the distinct credit dates for its payment key within the refund window.

    Debits from earlier micro-batches join only to dates with new credits. Joining the result back
    to the credits therefore yields only new pairs, so none are generated and then discarded,
    however often a payment key repeats.
    """
    credit_days_df = credits.select(*_CREDIT_DAY_KEY).distinct()
    in_window = datediff("credit_date", "debit_date").between(0, REFUND_WINDOW_DAYS)
    join_condition = in_window & (col("debit_is_new") | col("credit_is_new"))
    return salted_lookup(
        debits,
        credit_days_df,
        _PAYMENT_KEY,
        where=join_condition,
        spread_by=["debit_txn_id"],
    )
