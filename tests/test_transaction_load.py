"""Tests for the transaction load and related jobs, using synthetic batches with invalid records."""

import pytest

from tallylake.plans import merge
from tallylake.plans.compaction import compact_transactions
from tallylake.plans.corrections import load_corrections
from tallylake.plans.known_accounts import known_accounts
from tallylake.plans.orphans import release_orphans
from tallylake.plans.transactions import load_transactions, list_pending_batches
from tallylake.quality import validation
from tallylake.quality.reconciliation import Reconciliation
from tallylake.queries.statements import build_statement
from tallylake.schemas import ACCOUNTS, TRANSACTIONS
from tallylake.sources.landing import LandingZone
from tallylake.sources.ledger import Ledger
from tallylake.sources.tables import ParquetTable
from tests.builders import (
    write_landing_file,
    list_data_files,
    stopped_at,
    transactions,
    make_txn,
    write_lines,
)
from tests.comparison import parametrize_query, collect_sorted_rows

FIRST = "2026-03-01"
SECOND = "2026-03-08"
THIRD = "2026-03-15"


def make_csv_line(txn_id, day="2026-01-10", amount="5", account="A1") -> str:
    return f"{txn_id},{account},{day},{amount},DEBIT,Food,Corner Shop"


def stored(lake, *columns: str) -> list[tuple]:
    return collect_sorted_rows(lake.typed(TRANSACTIONS).read(), *columns)


def quarantined(lake, *columns: str) -> list[tuple]:
    return collect_sorted_rows(lake.quarantine(TRANSACTIONS).read(), *columns)


@pytest.fixture(autouse=True)
def account_list(folder):
    """Write an account snapshot. A1 counts as known even though the account load would reject it."""
    write_landing_file(folder, ACCOUNTS, FIRST, "A1,,,not a date", ",C1")


@pytest.fixture
def two_months(spark, lake):
    rows = [make_txn("T1", "2026-01-10", "5.00"), make_txn("T2", "2026-02-10", "5.00")]
    lake.typed(TRANSACTIONS).replace(transactions(spark, rows))


def test_load_splits_batch_into_duplicate_rejected_and_valid_rows(spark, lake, folder):
    unnormalized_line = "T1,A1,2026-01-31, 1.005 , debit ,  eating OUT , Corner Shop\t"
    invalid_lines = [
        make_csv_line("", amount="abc"),
        make_csv_line("", day="never"),
        make_csv_line("T3", day="never", amount="NaN"),
        make_csv_line("T4", day="never", amount="-1"),
        make_csv_line("T5", day="2026-02-30", account="A9"),
        make_csv_line("T6", account="a1"),
        make_csv_line("T7", account=""),
    ]
    write_landing_file(
        folder,
        TRANSACTIONS,
        FIRST,
        unnormalized_line,
        unnormalized_line,
        "T2,A1,2026-02-01,0.004,,,",
        *invalid_lines,
    )

    results = load_transactions(spark, lake.base).reconciliations

    assert results == [
        Reconciliation("transactions", FIRST, 10, 2, 2, 6, "PASS", new_rows=2)
    ]
    assert stored(lake) == [
        (
            "T1",
            "A1",
            "2026-01-31",
            "1.01",
            "DEBIT",
            "Eating Out",
            "Corner Shop\t",
            FIRST,
            2026,
            1,
        ),
        ("T2", "A1", "2026-02-01", "0.00", None, None, None, FIRST, 2026, 2),
    ]
    assert quarantined(lake, "txn_id", "amount", "reject_reason") == [
        ("T3", "NaN", "null_or_invalid_amount"),
        ("T4", "-1", "non_positive_amount"),
        ("T5", "5", "invalid_date"),
        ("T6", "5", "orphan_account"),
        ("T7", "5", "orphan_account"),
        (None, "abc", "null_txn_id"),
    ]
    expected_lineage = f"raw/transactions/ingest_date={FIRST}/a.csv", FIRST
    assert set(quarantined(lake, "source_file", "ingest_date")) == {expected_lineage}


def test_deduplication_keeps_row_from_first_file_even_if_invalid(spark, lake, folder):
    write_landing_file(
        folder,
        TRANSACTIONS,
        FIRST,
        make_csv_line("T1", amount="x"),
        make_csv_line("T2", amount="9"),
        name="a",
    )
    write_landing_file(
        folder,
        TRANSACTIONS,
        FIRST,
        make_csv_line("T1"),
        make_csv_line("T2", amount="1"),
        name="b",
    )
    load_transactions(spark, lake.base)
    assert stored(lake, "txn_id", "amount") == [("T2", "9.00")]
    assert quarantined(lake, "txn_id", "amount") == [("T1", "x")]


@pytest.mark.parametrize(
    ("batches_per_commit", "sieve_capacity"), [(None, 100), (1, 1)]
)
def test_load_keeps_first_record_per_txn_id_and_month(
    spark, lake, folder, two_months, monkeypatch, batches_per_commit, sieve_capacity
):
    monkeypatch.setattr(merge, "SIEVE_CAPACITY", sieve_capacity)
    table_path = folder / "transformed/transactions"
    files_before = list_data_files(table_path)
    february_files = list_data_files(table_path / "year=2026/month=2")
    write_landing_file(
        folder,
        TRANSACTIONS,
        FIRST,
        make_csv_line("T2", "2026-02-11", "6"),
        make_csv_line("T3", amount="7"),
    )
    write_landing_file(
        folder,
        TRANSACTIONS,
        SECOND,
        make_csv_line("T3", amount="8"),
        make_csv_line("T1", "2026-03-01", "9"),
    )

    run = load_transactions(spark, lake.base, batches_per_commit=batches_per_commit)

    assert [(result.valid, result.new_rows) for result in run.reconciliations] == [
        (2, 1),
        (2, 1),
    ]
    assert run.figures() == {
        "available": [FIRST, SECOND],
        "finished": [],
        "pending": [FIRST, SECOND],
        "affected_months": ["2026-01", "2026-03"],
        "new_rows": 2,
        "already_present": 2,
        "table_rows": 4,
    }
    assert stored(lake, "txn_id", "month", "amount") == [
        ("T1", 1, "5.00"),
        ("T1", 3, "9.00"),
        ("T2", 2, "5.00"),
        ("T3", 1, "7.00"),
    ]
    assert (
        files_before < list_data_files(table_path)
        and list_data_files(table_path / "year=2026/month=2") == february_files
    )


def test_load_recovers_from_crash_before_ledger_write_then_skips_finished_batch(
    spark, lake, folder
):
    write_landing_file(
        folder,
        TRANSACTIONS,
        FIRST,
        make_csv_line("T1"),
        make_csv_line("T2", amount="0"),
    )
    with stopped_at(Ledger, "record"):
        load_transactions(spark, lake.base)
    files_after_crash = list_data_files(folder / "transformed")
    assert files_after_crash and list_pending_batches(lake) == [FIRST]

    rerun = load_transactions(spark, lake.base)
    assert [result.new_rows for result in rerun.reconciliations] == [0]
    assert list_data_files(folder / "transformed") == files_after_crash
    assert quarantined(lake, "txn_id") == [("T2",)]

    files_after_rerun = list_data_files(folder)
    write_landing_file(
        folder, TRANSACTIONS, FIRST, make_csv_line("T3"), name="too late"
    )
    noop_run = load_transactions(spark, lake.base)
    assert (
        noop_run.available() == noop_run.finished == [FIRST]
        and not noop_run.pending + noop_run.reconciliations
    )
    assert list_data_files(folder) == files_after_rerun


def test_batch_stays_pending_when_reconciliation_fails(
    spark, lake, folder, monkeypatch
):
    original_deduplicate = validation.deduplicate
    monkeypatch.setattr(
        validation,
        "deduplicate",
        lambda *args: original_deduplicate(*args).filter("txn_id != 'T2'"),
    )
    write_landing_file(
        folder, TRANSACTIONS, FIRST, make_csv_line("T1"), make_csv_line("T2")
    )
    write_landing_file(folder, TRANSACTIONS, SECOND, make_csv_line("T3"))
    results = load_transactions(spark, lake.base).reconciliations
    assert [result.status for result in results] == ["FAIL", "PASS"]
    assert list_pending_batches(lake) == [FIRST]


def test_check_headers_rejects_swapped_columns(spark, lake, folder):
    write_landing_file(folder, TRANSACTIONS, FIRST, make_csv_line("T1"))
    swapped_header = "txn_id,account_id,txn_date,amount,txn_type,merchant,category"
    write_lines(
        folder / f"raw/transactions/ingest_date={SECOND}/a.csv",
        swapped_header,
        make_csv_line("T2"),
    )
    with pytest.raises(Exception, match="header does not conform"):
        load_transactions(spark, lake.base, check_headers=True, batches_per_commit=1)
    assert stored(lake, "txn_id") == [("T1",)] and list_pending_batches(lake) == [
        SECOND
    ]


def test_batches_without_valid_rows_are_recorded_in_ledger(spark, lake, folder):
    write_landing_file(folder, TRANSACTIONS, FIRST, make_csv_line("T1", amount=""))
    write_landing_file(folder, TRANSACTIONS, SECOND)
    results = load_transactions(spark, lake.base).reconciliations
    assert [(result.rows_read, result.rejected) for result in results] == [
        (1, 1),
        (0, 0),
    ]
    assert stored(lake) == list_pending_batches(lake) == []


def test_known_accounts_rereads_only_changed_snapshots(lake, folder, monkeypatch):
    write_landing_file(folder, ACCOUNTS, SECOND, "A2")
    known_accounts(lake)
    index_files = list_data_files(folder)
    read_calls = []
    original_read = LandingZone.read_by_header
    monkeypatch.setattr(
        LandingZone,
        "read_by_header",
        lambda *args: read_calls.append(args[2]) or original_read(*args),
    )
    known_accounts(lake)
    assert list_data_files(folder) == index_files

    snapshot_dir = folder / f"raw/accounts/ingest_date={FIRST}"
    write_lines(
        snapshot_dir / "reordered.csv",
        "",
        '\ufeffstatus,"account_id"',
        "OPEN,A2",
        "OPEN,A3",
    )
    write_lines(snapshot_dir / "unrelated.csv", "branch,city", "B1,Oslo")
    expected_date_ranges = [
        ("A1", FIRST, FIRST),
        ("A2", FIRST, SECOND),
        ("A3", FIRST, FIRST),
    ]
    assert collect_sorted_rows(
        known_accounts(lake)
    ) == expected_date_ranges and read_calls == [[FIRST]]


def test_load_and_orphan_release_recognize_account_added_to_older_snapshot(
    spark, lake, folder
):
    write_landing_file(folder, ACCOUNTS, SECOND, "A2")
    write_landing_file(folder, TRANSACTIONS, SECOND, make_csv_line("T1", account="A9"))
    load_transactions(spark, lake.base)
    write_landing_file(folder, ACCOUNTS, FIRST, "A9", name="late")
    write_landing_file(folder, TRANSACTIONS, THIRD, make_csv_line("T2", account="A9"))
    load_transactions(spark, lake.base)
    assert (stored(lake, "txn_id"), quarantined(lake, "txn_id")) == (
        [("T2",)],
        [("T1",)],
    )
    assert release_orphans(spark, lake.base) == {(2026, 1): 1}
    assert (stored(lake, "txn_id"), quarantined(lake)) == ([("T1",), ("T2",)], [])


def test_load_parses_each_batch_once(
    shuffling_spark, folder, written_plans, monkeypatch
):
    write_landing_file(
        folder,
        TRANSACTIONS,
        FIRST,
        make_csv_line("T1"),
        make_csv_line("T1"),
        make_csv_line("T2", account="A9"),
    )
    original_validate = validation.validate

    def overwrite_source_and_validate(*args):
        write_landing_file(
            folder, TRANSACTIONS, FIRST, *["overwritten for the test"] * 9
        )
        return original_validate(*args)

    monkeypatch.setattr(validation, "validate", overwrite_source_and_validate)
    run = load_transactions(shuffling_spark, str(folder))
    assert run.reconciliations == [
        Reconciliation("transactions", FIRST, 3, 1, 1, 1, new_rows=1)
    ]
    assert sum(plan.count("FileScan csv") for plan in written_plans) == 2


def test_corrections_upsert_rows_across_month_partitions(
    spark, lake, folder, two_months
):
    february_path = folder / "transformed/transactions/year=2026/month=2"
    february_files = list_data_files(february_path)
    write_landing_file(
        folder,
        TRANSACTIONS,
        FIRST,
        make_csv_line("T1", amount="6"),
        make_csv_line("T2", "2026-02-10"),
    )
    write_landing_file(
        folder,
        TRANSACTIONS,
        SECOND,
        make_csv_line("T1", "2026-03-02", "7"),
        make_csv_line("T3", "2026-03-03"),
    )
    write_landing_file(
        folder, TRANSACTIONS, THIRD, make_csv_line("T1", amount="invalid")
    )

    load_corrections(spark, lake.base)

    assert stored(lake, "txn_id", "month", "amount", "ingest_date") == [
        ("T1", 3, "7.00", SECOND),
        ("T2", 2, "5.00", "2026-02-10"),
        ("T3", 3, "5.00", SECOND),
    ]
    actions = collect_sorted_rows(lake.correction_log().read(), "txn_id", "action")
    assert actions == [("T1", "update"), ("T2", "unchanged"), ("T3", "insert")]
    assert list_data_files(february_path) == february_files


def test_rerun_completes_correction_interrupted_between_writes(
    spark, lake, folder, two_months
):
    write_landing_file(folder, TRANSACTIONS, FIRST, make_csv_line("T1", "2026-03-02"))
    with stopped_at(merge, "lookup"):
        load_corrections(spark, lake.base)
    assert stored(lake, "txn_id", "month") == [("T1", 1), ("T1", 3), ("T2", 2)]
    load_corrections(spark, lake.base)
    assert stored(lake, "txn_id", "month") == [("T1", 3), ("T2", 2)]


def test_orphans_are_released_after_their_account_arrives(spark, lake, folder):
    orphan_lines = [
        make_csv_line("T1", account="A2"),
        make_csv_line("T2", account="A3"),
        make_csv_line("T3", "never", account="A2"),
    ]
    write_landing_file(folder, TRANSACTIONS, FIRST, *orphan_lines)
    load_transactions(spark, lake.base)
    write_landing_file(folder, ACCOUNTS, SECOND, "A2")

    with stopped_at(ParquetTable, "replace_partitions"):
        release_orphans(spark, lake.base)
    release_orphans(spark, lake.base)

    assert stored(lake, "txn_id", "amount", "ingest_date") == [("T1", "5.00", FIRST)]
    assert quarantined(lake, "txn_id") == [("T2",), ("T3",)]
    assert lake.revisions.unbuilt() == [(2026, 1)]


def test_compaction_rewrites_only_partitions_with_multiple_small_files(
    spark, lake, folder, two_months
):
    lake.typed(TRANSACTIONS).append(
        transactions(spark, [make_txn("T3", "2026-01-11", "1.00")])
    )
    rows_before = stored(lake)
    assert compact_transactions(spark, lake.base, small_file_bytes=100) == []
    assert compact_transactions(spark, lake.base) == [(2026, 1)]
    assert (
        len(list_data_files(folder / "transformed")) == 2
        and stored(lake) == rows_before
    )


def test_next_job_restores_partition_deleted_by_interrupted_compaction(
    spark, lake, two_months
):
    table = lake.typed(TRANSACTIONS)
    table.append(transactions(spark, [make_txn("T3", "2026-01-11", "1.00")]))
    rows_before = stored(lake)
    with stopped_at(ParquetTable, "replace_partitions"):
        compact_transactions(spark, lake.base)
    table.empty([(2026, 1)])
    load_transactions(spark, lake.base)
    assert stored(lake) == rows_before


def test_compaction_does_not_open_files_in_skipped_partitions(
    spark, lake, folder, two_months
):
    for file in list_data_files(folder):
        file.write_text("corrupted for the test, so that opening this file would fail")
    assert compact_transactions(spark, lake.base) == []


@parametrize_query("compact_transactions", "odd")
def test_compaction_after_load_preserves_row_counts_with_one_file_per_partition(answer):
    answer.assert_same(
        "SELECT year, month, rows_before, rows_after, files_after FROM answer",
        f"SELECT year, month, count(*), count(*), 1 FROM ({build_statement('load_transactions')}) "
        "GROUP BY year, month",
    )
    assert answer.value("SELECT max(files_before) FROM answer") > 1
