"""Tests for interrupting and rerunning jobs that revise an existing lake, using synthetic data."""

import json
from shutil import copytree

import pyarrow.parquet as pq
import pytest

from tallylake.plans import curated, marts
from tallylake.plans.account_totals import ACCOUNT_TOTALS, fold_account_totals
from tallylake.plans.corrections import load_corrections, propagate_corrections
from tallylake.plans.erasure import erase_departed_customers
from tallylake.plans.orphans import release_orphans
from tallylake.plans.rollback import roll_back
from tallylake.plans.transactions import load_transactions
from tallylake.schemas import (
    ACCOUNT_SUMMARY,
    ACCOUNTS,
    CATEGORY_MONTHS,
    CUSTOMER_MONTHS,
    CUSTOMERS,
    FACT,
    FEEDS,
    FLAT_FACT,
    LIFETIME_TYPES,
    PORTFOLIO_SUMMARY,
    TRANSACTIONS,
)
from tallylake.sources.lake import Lake
from tallylake.sources.ledger import CURATED_JOB, LOAD_JOB
from tests.builders import write_landing_file, list_data_files, stopped_at, typed_layer
from tests.comparison import collect_sorted_rows

FIRST = "2026-02-01"
SECOND = "2026-03-01"
THIRD = "2026-04-01"


def make_csv_line(txn_id: str, account: str, day: str, amount: str = "5") -> str:
    return f"{txn_id},{account},{day},{amount},DEBIT,Food,Corner Shop"


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    """Build a lake with two batches, a curated layer and account totals, and return its path."""
    folder = tmp_path_factory.mktemp("running")
    lake = Lake(spark, str(folder))
    for feed, df in zip(FEEDS, typed_layer(spark, [])):
        lake.typed(feed).replace(df)
    write_landing_file(folder, ACCOUNTS, FIRST, "A1", "A3")
    first_lines = make_csv_line("T1", "A1", "2025-12-05"), make_csv_line(
        "T2", "A3", "2026-01-06"
    )
    write_landing_file(
        folder,
        TRANSACTIONS,
        FIRST,
        *first_lines,
        make_csv_line("T3", "A2", "2026-01-07"),
    )
    second_lines = make_csv_line("T4", "A3", "2026-01-08"), make_csv_line(
        "T5", "A1", "2026-02-09"
    )
    write_landing_file(
        folder, TRANSACTIONS, SECOND, *second_lines, make_csv_line("T6", "A3", "never")
    )
    load_transactions(spark, lake.base)
    curated.build_curated(spark, lake.base)
    fold_account_totals(spark, lake.base)
    return folder


@pytest.fixture(autouse=True)
def running(original, folder):
    copytree(original, folder)


def read_stored_ids(lake) -> list[str]:
    return [
        txn_id
        for (txn_id,) in collect_sorted_rows(lake.typed(TRANSACTIONS).read(), "txn_id")
    ]


def list_month_files(folder, month: int) -> set:
    return {file for file in list_data_files(folder) if f"month={month}" in file.parts}


def assert_matches_full_rebuild(lake) -> None:
    typed = lake.typed_layer()
    fact_df = marts.build_fact_view(typed)
    summary_df = marts.account_summary(
        typed.transactions, marts.get_account_owners(typed)
    )
    expected = (
        (FACT, fact_df),
        (CUSTOMER_MONTHS, marts.monthly_spend_by_customer(fact_df)),
        (CATEGORY_MONTHS, marts.category_summary_monthly(fact_df)),
        (ACCOUNT_SUMMARY, summary_df),
        (
            PORTFOLIO_SUMMARY,
            marts.portfolio_summary(typed.investments, typed.customers),
        ),
    )
    for schema, expected_df in expected:
        assert collect_sorted_rows(lake.curated(schema).read()) == collect_sorted_rows(
            expected_df
        ), schema.name
    columns = "account_id", *LIFETIME_TYPES
    assert collect_sorted_rows(
        lake.rolling(ACCOUNT_TOTALS).read(), *columns
    ) == collect_sorted_rows(summary_df, *columns)


def interrupt_and_resume(job, folder) -> None:
    """Interrupt a job between its typed and curated writes, resume it, and check idempotency."""
    with stopped_at(curated, "rebuild"):
        job()
    job()
    written_files = list_data_files(folder)
    job()
    assert list_data_files(folder) == written_files


def test_corrected_row_is_counted_once_in_its_new_account_and_month(
    spark, lake, folder
):
    february_files = list_month_files(folder, 2)
    moved_line = make_csv_line("T1", "A3", "2026-03-01")
    new_amount_line = make_csv_line("T2", "A3", "2026-01-06", "7")
    write_landing_file(folder, TRANSACTIONS, THIRD, moved_line, new_amount_line)

    interrupt_and_resume(lambda: propagate_corrections(spark, lake.base), folder)

    totals = collect_sorted_rows(
        lake.rolling(ACCOUNT_TOTALS).read(), "account_id", "txn_count", "total_debit"
    )
    assert totals == [("A1", 1, "5.00"), ("A3", 3, "17.00")]
    assert (list_month_files(folder, 12), list_month_files(folder, 2)) == (
        set(),
        february_files,
    )
    assert_matches_full_rebuild(lake)


def test_released_orphan_updates_only_its_month_partition(spark, lake, folder):
    untouched_files = list_month_files(folder, 12) | list_month_files(folder, 2)
    write_landing_file(folder, ACCOUNTS, THIRD, "A2")

    interrupt_and_resume(lambda: release_orphans(spark, lake.base), folder)

    assert read_stored_ids(lake) == [
        "T1",
        "T2",
        "T3",
        "T4",
        "T5",
    ] and untouched_files < list_data_files(folder)
    assert collect_sorted_rows(lake.quarantine(TRANSACTIONS).read(), "txn_id") == [
        ("T6",)
    ]
    assert_matches_full_rebuild(lake)


def test_rolled_back_batches_are_fully_removed_and_can_be_reloaded(spark, lake, folder):
    december_files = list_month_files(folder, 12)

    interrupt_and_resume(lambda: roll_back(spark, lake.base, FIRST), folder)

    assert read_stored_ids(lake) == ["T1", "T2"]
    assert (list_month_files(folder, 12), list_month_files(folder, 2)) == (
        december_files,
        set(),
    )
    assert lake.quarantine(TRANSACTIONS).partitions() == [(FIRST,)]
    assert (
        lake.ledger(LOAD_JOB).finished()
        == lake.ledger(CURATED_JOB).finished()
        == {FIRST}
    )
    assert_matches_full_rebuild(lake)
    assert load_transactions(spark, lake.base).new_rows == 2


def test_rollback_uses_snappy_for_curated_tables_and_zstd_elsewhere(
    spark, lake, folder
):
    roll_back(spark, lake.base, FIRST)

    def get_codecs(layer: str) -> set[str]:
        footers = map(pq.read_metadata, list_data_files(folder / layer))
        return {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        }

    for layer in (
        "transformed",
        "rejected",
        "state/account_months",
        "state/account_years",
    ):
        assert get_codecs(layer) == {"ZSTD"}, layer
    assert get_codecs("curated") == {"SNAPPY"}


def test_rollback_raises_if_corrections_replaced_rows(spark, lake, folder):
    write_landing_file(
        folder, TRANSACTIONS, THIRD, make_csv_line("T1", "A1", "2025-12-05", "6")
    )
    load_corrections(spark, lake.base)
    with pytest.raises(ValueError, match="cannot be brought back"):
        roll_back(spark, lake.base, SECOND)


def test_erasure_removes_departed_customer_from_derived_tables(spark, lake, folder):
    lake.curated(FLAT_FACT).replace(lake.curated(FACT).read())
    other_reject_files = list_data_files(
        folder / f"rejected/transactions/ingest_date={SECOND}"
    )
    untouched_files = list_month_files(folder, 1) | other_reject_files
    assert erase_departed_customers(spark, lake.base) == 0
    write_landing_file(
        folder, CUSTOMERS, THIRD, '{"customer_id": "C2", "signup_date": "invalid"}'
    )

    interrupt_and_resume(lambda: erase_departed_customers(spark, lake.base), folder)

    assert read_stored_ids(lake) == ["T2", "T4"] and untouched_files < list_data_files(
        folder
    )
    for file in list_data_files(folder) - list_data_files(
        folder / "state/account_index"
    ):
        values = {
            str(v)
            for row in pq.ParquetFile(file).read().to_pylist()
            for v in row.values()
        }
        assert not values & {"C1", "A1", "A2", "I1", "T1", "T3", "T5"}, file
    assert_matches_full_rebuild(lake)


def test_erasure_rejects_snapshot_with_malformed_lines(spark, lake, folder):
    write_landing_file(
        folder, CUSTOMERS, THIRD, '{"customer_id": "C2"}', '{"customer_id": "C'
    )
    with pytest.raises(ValueError, match="1 unreadable"):
        erase_departed_customers(spark, lake.base)


def test_reopening_batch_in_state_file_propagates_late_files_to_all_tables(
    spark, lake, folder
):
    write_landing_file(
        folder,
        TRANSACTIONS,
        SECOND,
        make_csv_line("T7", "A1", "2026-02-10"),
        name="late",
    )
    state_file = folder / "state/transactions_processed.json"
    state_file.write_text(json.dumps({"processed_ingest_dates": [FIRST]}))

    result = load_transactions(spark, lake.base)
    curated.build_curated(spark, lake.base)
    fold_account_totals(spark, lake.base)

    assert (result.pending, result.new_rows, result.already_present) == ([SECOND], 1, 2)
    assert json.loads(state_file.read_text()) == {
        "processed_ingest_dates": [FIRST, SECOND]
    }
    assert collect_sorted_rows(lake.quarantine(TRANSACTIONS).read(), "txn_id") == [
        ("T3",),
        ("T6",),
    ]
    assert_matches_full_rebuild(lake)
