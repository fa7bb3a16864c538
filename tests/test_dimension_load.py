"""Tests for snapshot loads and account history, using synthetic batches with invalid records."""

import json

from tallylake.plans.account_history import ACCOUNT_HISTORY, update_account_history
from tallylake.plans.dimensions import load_dimensions, load_snapshot
from tallylake.quality.reconciliation import Reconciliation, explain_rejects
from tallylake.schemas import ACCOUNTS, CUSTOMERS, INVESTMENTS, SNAPSHOT_FEEDS
from tests.builders import write_landing_file
from tests.comparison import collect_sorted_rows

DAY = "2025-05-05"
OLD = "2026-01-01"
NEW = "2026-02-01"


def make_customer_json(customer_id, signup_date=DAY, **fields) -> str:
    return json.dumps(
        {"customer_id": customer_id, "signup_date": signup_date, **fields}
    )


def test_latest_snapshots_are_typed_and_checked_for_referential_integrity(
    spark, lake, folder
):
    ada = make_customer_json(
        "C1", name=" Ada ", email=" Ada@Example.COM", city="", segment="small FIRM"
    )
    write_landing_file(folder, CUSTOMERS, OLD, make_customer_json("C2"))
    write_landing_file(
        folder,
        CUSTOMERS,
        NEW,
        ada,
        ada,
        make_customer_json("C2", "2025-02-30"),
        make_customer_json(None),
        "{",
    )
    accounts = [
        f"A1,C1, fixed TERM,{DAY},-0.005, open ",
        ",,,,,",
        "A2,,,,,",
        "A3,C9,,soon,x,",
    ]
    write_landing_file(
        folder, ACCOUNTS, NEW, *accounts, f"A4,C9,,{DAY},NaN,", f"A5,C2,,{DAY},0,"
    )
    trades = [
        f"I1,C1,REIT, +3 ,0.004,{DAY}",
        "I2,C1,,1.5,x,",
        "I3,C1,,1,0,",
        "I4,C2,,1,1,",
    ]
    write_landing_file(
        folder, INVESTMENTS, OLD, *trades, f"I5,C2,,1,1,{DAY}", "I6,,,0,,", ",C1,,,,"
    )

    assert load_dimensions(spark, lake.base) == [
        Reconciliation(
            "customers", NEW, rows_read=5, duplicates=2, valid=1, rejected=2
        ),
        Reconciliation("accounts", NEW, rows_read=6, valid=1, rejected=5),
        Reconciliation("investments", OLD, rows_read=7, valid=1, rejected=6),
    ]
    assert [
        collect_sorted_rows(lake.typed(feed).read()) for feed in SNAPSHOT_FEEDS
    ] == [
        [("C1", "Ada", "ada@example.com", "", "Small Firm", DAY, NEW)],
        [("A1", "C1", "Fixed Term", DAY, "-0.01", "OPEN", NEW)],
        [("I1", "C1", "Reit", 3, "0.00", DAY, OLD)],
    ]
    rejected_dfs = (
        explain_rejects(feed, lake.quarantine(feed).read()) for feed in SNAPSHOT_FEEDS
    )
    assert [row[1:4] for df in rejected_dfs for row in collect_sorted_rows(df)] == [
        ("C2", "invalid_signup_date", "2025-02-30"),
        (None, "null_customer_id", None),
        ("A2", "null_customer_id", None),
        ("A3", "invalid_open_date", "soon"),
        ("A4", "invalid_balance", "NaN"),
        ("A5", "orphan_customer", "C2"),
        (None, "null_account_id", None),
        ("I2", "invalid_units", "1.5"),
        ("I3", "invalid_price", "0"),
        ("I4", "invalid_trade_date", None),
        ("I5", "orphan_customer", "C2"),
        ("I6", "null_customer_id", None),
        (None, "null_investment_id", None),
    ]


def test_snapshot_load_overwrites_table_and_quarantine(lake, folder):
    write_landing_file(
        folder,
        CUSTOMERS,
        None,
        make_customer_json("C1"),
        make_customer_json("C2", "never"),
    )
    load_snapshot(lake, CUSTOMERS, ingest_date=OLD)
    assert collect_sorted_rows(
        lake.typed(CUSTOMERS).read(), "customer_id", "ingest_date"
    ) == [("C1", OLD)]

    write_landing_file(folder, CUSTOMERS, NEW, make_customer_json("C2"))
    assert load_snapshot(lake, CUSTOMERS).passed
    assert collect_sorted_rows(
        lake.typed(CUSTOMERS).read(), "customer_id", "ingest_date"
    ) == [("C2", NEW)]
    assert collect_sorted_rows(lake.quarantine(CUSTOMERS).read()) == []


def test_account_history_handles_out_of_order_snapshots(spark, lake, folder):
    jan, feb, mar, apr = (f"2026-0{month}-01" for month in range(1, 5))
    snapshots = {
        jan: ["A1,C1,,,1,open", "A2,,,,,", "A3,C1,,,,OPEN"],
        mar: ["A1,C1,,,2,OPEN", "A2,,,,,", "A3,C1,,,,OPEN"],
        feb: ["A1,C1,,,3,FROZEN", "A2,,,,,"],
        apr: ["A1,C1,,,4, Open ", "A2,,,,,"],
    }
    for ingest_date, lines in snapshots.items():
        write_landing_file(folder, ACCOUNTS, ingest_date, *lines)
        assert update_account_history(spark, lake.base) == [ingest_date]
    assert update_account_history(spark, lake.base) == []
    assert collect_sorted_rows(lake.rolling(ACCOUNT_HISTORY).read()) == [
        ("A1", jan, feb, "C1", "OPEN", False),
        ("A1", feb, mar, "C1", "FROZEN", False),
        ("A1", mar, None, "C1", "OPEN", True),
        ("A2", jan, None, None, None, True),
        ("A3", jan, feb, "C1", "OPEN", False),
        ("A3", mar, apr, "C1", "OPEN", False),
    ]
