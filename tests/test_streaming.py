"""Tests for streaming jobs with out-of-order arrivals and restarts, using synthetic data."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from tallylake.plans import marts
from tallylake.schemas import TRANSACTIONS
from tallylake.sources.tables import ParquetTable, RollingTable, UpsertTable
from tallylake.streaming import alerts, load, refunds, runner, totals
from tests.builders import (
    list_data_files,
    frame,
    stopped_at,
    transactions,
    make_txn,
    typed_layer,
)
from tests.comparison import collect_sorted_rows


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends any input and runs a job from its checkpoint until caught up."""
    input_dir = str(tmp_path / "inbox")

    def run_job(job, input_df=None) -> None:
        if input_df is not None:
            input_df.write.parquet(input_dir, "append")
        stream_df = (
            runner.create_file_stream_reader(spark)
            .schema(spark.read.parquet(input_dir).schema)
            .parquet(input_dir)
        )
        runner.start(spark, job(stream_df)).awaitTermination()

    return run_job


def raw(spark, *rows: tuple):
    """Build raw debits from (txn_id, txn_date, amount, source_file, ingest_date) tuples."""
    full_rows = [
        (row[0], "A1", *row[1:3], "debit", "food", None, *row[3:]) for row in rows
    ]
    return frame(spark, TRANSACTIONS.raw.ddl, full_rows)


@pytest.mark.parametrize("step", [1, -1], ids=["winners first", "winners last"])
def test_load_deduplicates_regardless_of_arrival_order(spark, lake, feed, step):
    txn_date = "2026-01-10"
    early_batch = "2026-02-01"
    late_batch = "2026-02-08"
    retained_rows = [
        ("T1", txn_date, "9", "b", early_batch),
        ("T2", txn_date, "9", "a", late_batch),
    ]
    dropped_rows = [
        ("T1", txn_date, "1", "a", late_batch),
        ("T2", txn_date, "1", "b", late_batch),
    ]
    # As a raw string, "+9" sorts before "1.00" even though it is numerically larger.
    retained_rows += [
        ("T3", txn_date, "+9", "a", late_batch),
        ("T3", "2026-02-01", "9", "z", late_batch),
    ]
    dropped_rows += [
        ("T3", txn_date, "1.00", "a", late_batch),
        ("T1", txn_date, "-1", "a", early_batch),
    ]
    job = partial(
        load.load_transactions, lake=lake, accounts=lambda: raw(spark, *retained_rows)
    )

    first_batch, second_batch = [retained_rows, dropped_rows][::step]
    feed(job, raw(spark, *first_batch))
    with stopped_at(load, "swap_rows", after=True):
        feed(job, raw(spark, *second_batch))
    feed(job)

    stored_rows = collect_sorted_rows(
        lake.table("transformed", load.STREAMED_TRANSACTIONS).read(),
        "txn_id",
        "month",
        "amount",
    )
    assert stored_rows == [
        ("T1", 1, "9.00"),
        ("T2", 1, "9.00"),
        ("T3", 1, "9.00"),
        ("T3", 2, "9.00"),
    ]
    rejects_df = lake.table("rejected", load.STREAMED_REJECTS).read()
    assert collect_sorted_rows(rejects_df, "amount", "reject_reason") == [
        ("-1", "non_positive_amount")
    ]


def test_replayed_micro_batch_is_not_double_counted(spark, lake, feed):
    owners_df = marts.get_account_owners(typed_layer(spark, []))
    job = partial(totals.daily_segment_volume, lake=lake, owners=lambda: owners_df)
    feed(
        job,
        transactions(
            spark,
            [make_txn("T1", "2020-01-01", "1.00"), make_txn("T2", "2026-01-01", "2")],
        ),
    )
    with stopped_at(RollingTable, "publish", after=True):
        feed(job, transactions(spark, [make_txn("T3", "2020-01-01", "4.00", "FEE")]))
    feed(job)
    assert collect_sorted_rows(lake.rolling(totals.DAILY_SEGMENT_VOLUME).read()) == [
        ("2020-01-01", "Retail", 2, "1.00", "4.00"),
        ("2026-01-01", "Retail", 1, "2.00", "0.00"),
    ]


def test_totals_reject_mismatched_checkpoint(spark, lake, feed):
    table = lake.rolling(totals.VALIDATION_COUNTS)
    table.publish(table.read(), 41)
    raw_df = raw(spark, ("T1", "2026-01-01", "1", "a", "2026-01-02"))
    with pytest.raises(Exception, match="do not belong together"):
        feed(
            partial(totals.validation_counts, lake=lake, accounts=lambda: raw_df),
            raw_df,
        )


def test_account_flows_upsert_only_changed_rows_and_recover_after_interruption(
    spark, lake, folder, feed
):
    job = partial(totals.account_flows, lake=lake)
    first_batch = [
        make_txn("T9", "2026-02-01", "5.00"),
        make_txn("T1", "2026-01-01", "3.00", account_id="A2"),
    ]
    feed(job, transactions(spark, first_batch))
    second_batch = [
        make_txn("T8", "2026-02-01", "20.00", "CREDIT"),
        make_txn("Z", "2025-01-01", "7.00", None),
    ]
    files_before = list_data_files(folder / "curated")
    with stopped_at(UpsertTable, "upsert", after=True):
        feed(job, transactions(spark, second_batch))
    feed(job)
    [new_file] = list_data_files(folder / "curated") ^ files_before
    assert pq.read_table(new_file)["account_id"].to_pylist() == ["A1"]
    assert collect_sorted_rows(lake.upserted(totals.ACCOUNT_FLOWS).read()) == [
        ("A1", 3, "15.00", "2026-02-01", "T9", "5.00"),
        ("A2", 1, "-3.00", "2026-01-01", "T1", "3.00"),
    ]


def test_redelivered_row_does_not_raise_duplicate_alert(spark, lake, feed):
    history = [
        make_txn(amount, "2026-01-01", amount) for amount in ("9.00", "10.00", "11.00")
    ]
    alerts.publish_baselines(lake, transactions(spark, history))
    job = partial(alerts.outlier_alerts, lake=lake)
    feed(job, raw(spark, ("T1", None, "14", "a", "1"), ("T2", None, "13", "a", "1")))
    feed(
        job, raw(spark, ("T1", None, "14.001", "a", "2"), (None, None, "99", "a", "2"))
    )
    assert collect_sorted_rows(lake.curated(alerts.OUTLIER_ALERTS).read()) == [
        ("T1", "Food", "14.00", 4.0)
    ]


def test_refunds_are_matched_once_regardless_of_arrival_order(spark, lake, feed):
    job = partial(refunds.refund_matches, lake=lake)
    first_batch = [
        make_txn("credit", "2026-03-02", "5.00", "CREDIT"),
        make_txn("same day", "2026-03-02", "5.00"),
        make_txn("next day", "2026-03-03", "5.00"),
        make_txn("other amount", "2026-03-01", "5.01"),
    ]
    second_batch = [
        make_txn("30 days before", "2026-01-31", "5.00", ingest_date="2026-03-07"),
        make_txn("31 days before", "2026-01-30", "5.00", ingest_date="2026-03-06"),
        make_txn("36 days late", "2026-02-01", "5.00", ingest_date="2026-03-09"),
        make_txn("later credit", "2026-04-02", "5.00", "CREDIT"),
        make_txn("no plain credit", "2026-03-04", "5.00", "REVERSAL"),
    ]
    feed(job, transactions(spark, first_batch))
    with stopped_at(ParquetTable, "replace_partitions", after=True):
        feed(job, transactions(spark, second_batch))
    feed(job)
    pairs = collect_sorted_rows(
        lake.curated(refunds.REFUND_MATCHES).read(), "credit_txn_id", "debit_txn_id"
    )
    assert pairs == [
        ("credit", "30 days before"),
        ("credit", "same day"),
        ("later credit", "next day"),
    ]
    assert [key for key in runner.STATE_SETTINGS if spark.conf.get(key, None)] == []


def test_refund_matching_is_incremental_and_evicts_expired_state(
    spark, lake, feed, monkeypatch
):
    job = partial(refunds.refund_matches, lake=lake)
    match_counts = []
    match_fn = refunds._with_credit_days
    monkeypatch.setattr(
        refunds,
        "_with_credit_days",
        lambda *args: match_counts.append(match_fn(*args).count()) or match_fn(*args),
    )
    old_txns = [
        make_txn("D1", "2026-01-10", "5.00"),
        make_txn("C1", "2026-01-11", "5.00", "CREDIT"),
    ]
    feed(job, transactions(spark, old_txns))
    boundary_credit = make_txn(
        "C2", "2026-02-09", "5.00", "CREDIT", ingest_date="2026-03-16"
    )
    feed(job, transactions(spark, [boundary_credit]))
    feed(job, transactions(spark, [make_txn("D2", "2026-06-01", "5.00")]))
    assert match_counts == [1, 1, 0]
    assert collect_sorted_rows(
        lake.table("state", refunds.REFUND_CANDIDATES).read(), "txn_id"
    ) == [("D2",)]


def test_state_partitions_and_bytes_per_trigger_are_configurable(
    spark, lake, folder, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    for txn_id in ("T1", "T2"):
        transactions(spark, [make_txn(txn_id, "2026-01-01", "1.00")]).write.parquet(
            input_dir, "append"
        )
    stream_df = (
        runner.create_file_stream_reader(spark, max_bytes=1)
        .schema(TRANSACTIONS.typed.ddl)
        .parquet(input_dir)
    )
    runner.start(
        spark, totals.account_flows(stream_df, lake), state_partitions=2
    ).awaitTermination()
    checkpoint_dir = folder / "state/streams/account_flows"
    assert len(list(checkpoint_dir.glob("state/0/[0-9]*"))) == 2
    assert len(list(checkpoint_dir.glob("commits/[0-9]*"))) == 2
