"""Test the curated build, catalog and maintenance jobs against hand-calculated expected values."""

import uuid

import pytest

from tallylake.functions.months import MonthRange
from tallylake.plans.account_totals import ACCOUNT_TOTALS, fold_account_totals
from tallylake.plans.corrections import load_corrections
from tallylake.plans.curated import JoinCheck, build_curated, write_fact
from tallylake.plans.restatement import restate_segments
from tallylake.reports.standard import run_report
from tallylake.schemas import (
    ACCOUNT_SUMMARY,
    ACCOUNTS,
    CATEGORY_MONTHS,
    CUSTOMER_MONTHS,
    CUSTOMERS,
    FACT,
    FEEDS,
    FLAT_FACT,
    PORTFOLIO_SUMMARY,
    TRANSACTIONS,
)
from tallylake.sources.catalog import Catalog
from tallylake.sources.ledger import CURATED_JOB, LOAD_JOB
from tallylake.sources.tables import ParquetTable
from tests.builders import (
    write_landing_file,
    list_data_files,
    stopped_at,
    transactions,
    make_txn,
    typed_layer,
)
from tests.comparison import collect_sorted_rows

BATCH = "2026-02-01"
ROWS = [
    make_txn("T1", "2025-12-05", "10.00", ingest_date=BATCH),
    make_txn("T2", "2026-01-06", "0.01", ingest_date=BATCH),
    make_txn("T3", "2026-01-07", "0.02", "FEE", account_id="A2", ingest_date=BATCH),
    make_txn(
        "T4",
        "2026-01-08",
        "7.00",
        None,
        account_id="A3",
        category=None,
        ingest_date=BATCH,
    ),
    make_txn("T5", "2026-01-09", "99.00", account_id="A4", ingest_date=BATCH),
]


@pytest.fixture
def loaded(spark, lake):
    """Return a lake whose typed layer contains one batch spanning two months."""
    for feed, df in zip(FEEDS, typed_layer(spark, ROWS)):
        lake.typed(feed).replace(df)
    lake.ledger(LOAD_JOB).record([{"ingest_date": BATCH}])
    return lake


def load_additional_rows(lake, *rows: dict) -> None:
    lake.typed(TRANSACTIONS).append(transactions(lake.spark, rows))
    lake.ledger(LOAD_JOB).record([{"ingest_date": row["ingest_date"]} for row in rows])


def table(lake, schema, *columns: str) -> list[tuple]:
    return collect_sorted_rows(lake.curated(schema).read(), *columns)


def test_initial_build_writes_all_tables_and_rerun_is_noop(spark, loaded, folder):
    build = build_curated(spark, loaded.base)

    assert build.months == [JoinCheck(2025, 12, 1, 1), JoinCheck(2026, 1, 4, 3)]
    assert build.figures() == {
        "available": [BATCH],
        "finished": [],
        "pending": [BATCH],
        "affected_months": ["2025-12", "2026-01"],
        "new_rows": 4,
        "table_rows": 4,
    }
    assert build.status == "FAIL"
    assert table(loaded, FACT, "txn_id", "customer_id", "account_type", "city") == [
        ("T1", "C1", "Savings", "Oslo"),
        ("T2", "C1", "Savings", "Oslo"),
        ("T3", "C1", "Current", "Oslo"),
        ("T4", "C2", "Savings", "Lima"),
    ]
    assert table(loaded, CUSTOMER_MONTHS) == [
        (2025, 12, "C1", "Retail", 1, "10.00", "0.00", "-10.00"),
        (2026, 1, "C1", "Retail", 2, "0.01", "0.02", "0.01"),
        (2026, 1, "C2", None, 1, "0.00", "0.00", "0.00"),
    ]
    assert table(loaded, CATEGORY_MONTHS) == [
        (2025, 12, "Food", 1, "10.00", "10.00", "10.00"),
        (2026, 1, "Food", 2, "0.03", "0.02", "0.02"),
        (2026, 1, None, 1, "7.00", "7.00", "7.00"),
    ]
    assert table(loaded, ACCOUNT_SUMMARY) == [
        ("A1", "C1", "Savings", "OPEN", 2, "10.01", "0.00", "2025-12-05", "2026-01-06"),
        ("A2", "C1", "Current", "OPEN", 1, "0.00", "0.02", "2026-01-07", "2026-01-07"),
        ("A3", "C2", "Savings", "IDLE", 1, "0.00", "0.00", "2026-01-08", "2026-01-08"),
    ]
    assert table(loaded, PORTFOLIO_SUMMARY) == [
        ("C1", "Retail", "Bond", 2, 4_000_000_000, "4020000000.00", "1.01")
    ]
    written_files = list_data_files(folder)
    noop_metrics = {
        "finished": [BATCH],
        "pending": [],
        "affected_months": [],
        "new_rows": 0,
    }
    assert build_curated(spark, loaded.base).figures() == build.figures() | noop_metrics
    assert list_data_files(folder) == written_files


def test_incremental_build_does_not_read_unaffected_partitions(spark, loaded, folder):
    build_curated(spark, loaded.base)
    unaffected_files = {
        file for file in list_data_files(folder / "curated") if "month=" in str(file)
    }
    unaffected_files |= list_data_files(folder / "state/account_months/year=2025")
    for file in unaffected_files:
        file.write_text("corrupted for the test, so that opening this file would fail")
    load_additional_rows(
        loaded,
        make_txn("T6", "2026-02-02", "1.00"),
        make_txn("T7", "2026-02-20", "2.00"),
    )
    load_additional_rows(loaded, make_txn("T8", "2026-03-01", "4.00"))

    build = build_curated(spark, loaded.base, until="2026-02-02")

    assert (build.pending, build.months) == (["2026-02-02"], [JoinCheck(2026, 2, 2, 2)])
    assert build.status == "PASS" and unaffected_files < list_data_files(folder)
    assert table(loaded, ACCOUNT_SUMMARY, "account_id", "total_debit")[0] == (
        "A1",
        "13.01",
    )
    volume_df = run_report(loaded, "monthly_volume", MonthRange.parse("2026-02..2026"))
    assert collect_sorted_rows(volume_df) == [(2026, 2, 2, "3.00", None)]


def test_interrupted_build_recovers_on_rerun(spark, loaded):
    with stopped_at(ParquetTable, "replace_partitions", after=True):
        build_curated(spark, loaded.base)
    assert table(loaded, FACT) and not table(loaded, CUSTOMER_MONTHS)
    assert build_curated(spark, loaded.base).pending == [BATCH]
    assert (len(table(loaded, FACT)), len(table(loaded, CUSTOMER_MONTHS))) == (4, 3)


def test_build_skips_batches_missing_from_load_ledger(spark, loaded, folder):
    write_landing_file(folder, TRANSACTIONS, "2026-03-01")
    loaded.typed(TRANSACTIONS).append(
        transactions(spark, [make_txn("T6", "2026-03-01", "1.00")])
    )
    assert build_curated(spark, loaded.base).pending == [BATCH]


def test_build_raises_when_snapshots_are_not_loaded(spark, lake):
    load_additional_rows(lake, *ROWS[:1])
    with pytest.raises(FileNotFoundError, match="load the snapshots first"):
        build_curated(spark, lake.base)


def test_lifetime_totals_include_externally_built_fact_table(spark, loaded):
    write_fact(loaded, loaded.typed_layer())
    loaded.ledger(CURATED_JOB).record([{"ingest_date": BATCH}])
    updated_accounts_df = typed_layer(spark, []).accounts.replace("OPEN", "FROZEN")
    loaded.typed(ACCOUNTS).replace(updated_accounts_df)
    load_additional_rows(loaded, make_txn("T6", "2026-02-02", "1.00"))

    build_curated(spark, loaded.base)
    statuses = table(
        loaded, ACCOUNT_SUMMARY, "account_id", "account_status", "txn_count"
    )
    assert statuses == [("A1", "FROZEN", 3), ("A2", "OPEN", 1), ("A3", "IDLE", 1)]

    build_curated(spark, loaded.base, full=True)
    assert set(table(loaded, FACT, "account_status")) == {("FROZEN",), ("IDLE",)}


def test_correction_that_empties_a_month_clears_its_curated_partitions(
    spark, loaded, folder
):
    build_curated(spark, loaded.base)
    write_landing_file(folder, ACCOUNTS, None, "A1")
    write_landing_file(
        folder, TRANSACTIONS, "2026-03-01", "T1,A1,2026-02-05,10,DEBIT,Food,Corner Shop"
    )
    load_corrections(spark, loaded.base)

    assert build_curated(spark, loaded.base).months[0] == JoinCheck(2025, 12, 0, 0)
    for schema in (FACT, CUSTOMER_MONTHS, CATEGORY_MONTHS):
        assert set(table(loaded, schema, "month")) == {(1,), (2,)}
    lifetime_totals = table(
        loaded, ACCOUNT_SUMMARY, "account_id", "txn_count", "first_txn_date"
    )
    assert lifetime_totals[0] == ("A1", 2, "2026-01-06")


def test_restate_segments_rewrites_only_affected_partitions(spark, loaded, folder):
    build_curated(spark, loaded.base)
    december_files = {
        file for file in list_data_files(folder) if "month=12" in file.parts
    }
    updated_customers_df = (
        typed_layer(spark, []).customers.filter("segment IS NULL").fillna("Premium")
    )
    loaded.typed(CUSTOMERS).replace(updated_customers_df)

    segment_changes_df = restate_segments(spark, loaded.base)

    assert collect_sorted_rows(segment_changes_df) == [
        (2026, 1, None, "Premium", 1, 1, "7.00")
    ]
    for schema in (FACT, CUSTOMER_MONTHS):
        segments = set(table(loaded, schema, "customer_id", "segment"))
        assert segments == {("C1", "Retail"), ("C2", "Premium")}
    assert december_files < list_data_files(folder) and len(table(loaded, FACT)) == 4
    assert collect_sorted_rows(restate_segments(spark, loaded.base)) == []


def test_account_totals_are_idempotent_and_include_late_arrivals(spark, loaded):
    assert fold_account_totals(spark, loaded.base) == [BATCH]
    load_additional_rows(
        loaded, make_txn("T6", "2025-11-01", "1.00", "CREDIT", ingest_date="2026-03-01")
    )
    assert fold_account_totals(spark, loaded.base) == ["2026-03-01"]
    assert fold_account_totals(spark, loaded.base, [BATCH, "2026-03-01"]) == []
    totals = collect_sorted_rows(loaded.rolling(ACCOUNT_TOTALS).read())
    assert totals[0] == ("A1", 3, "10.01", "1.00", "2025-11-01", "2026-01-06", 1)
    assert [row[-1] for row in totals[1:]] == [0, 0]


def test_catalog_exposes_new_partition_after_registration(spark, loaded):
    catalog = Catalog(loaded, f"test_{uuid.uuid4().hex}")
    write_fact(loaded, loaded.typed_layer(), [(2025, 12)])
    catalog.register()
    write_fact(loaded, loaded.typed_layer(), [(2026, 1)])
    assert (catalog.partition_count(FACT), catalog.table(FACT).count()) == (1, 1)
    for _ in range(2):
        catalog.register()
        catalog.create_flat_fact()
    assert catalog.partition_count(FACT) == 2
    assert (
        collect_sorted_rows(catalog.table(FLAT_FACT))
        == collect_sorted_rows(catalog.table(FACT))
        == table(loaded, FACT)
    )
