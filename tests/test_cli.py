"""End-to-end CLI tests, from synthetic landing files to printed reports."""

import json
import uuid
from pathlib import Path

import pytest

from tallylake import cli
from tallylake.quality.reconciliation import Reconciliation
from tallylake.reports.standard import AUDITS
from tallylake.schemas import ACCOUNTS, CUSTOMERS, INVESTMENTS, TRANSACTIONS
from tests.builders import write_landing_file
from tests.comparison import collect_sorted_rows

BATCH = "2026-03-01"
DATABASE = f"test_{uuid.uuid4().hex}"


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory) -> str:
    """Return the base path of a lake populated by running all three jobs once."""
    lake_dir = tmp_path_factory.mktemp("lake")
    write_landing_file(
        lake_dir, CUSTOMERS, None, '{"customer_id": "C1", "signup_date": "2025-01-01"}'
    )
    write_landing_file(lake_dir, ACCOUNTS, BATCH, "A1,C1,savings,2025-01-01,10,open")
    write_landing_file(lake_dir, INVESTMENTS, BATCH, "I1,C1,bond,2,50,2025-01-01")
    debits = [
        "T1,A1,2026-01-10,8,debit,food,Shop",
        "T2,A1,2026-02-10,10,debit,rent,Shop",
    ]
    write_landing_file(
        lake_dir, TRANSACTIONS, BATCH, *debits, "T3,A9,2026-02-10,1,debit,rent,Shop"
    )
    assert cli.main(["run", "--base", str(lake_dir), "--database", DATABASE]) == 0
    return str(lake_dir)


def test_run_registers_tables_in_catalog(spark, base):
    totals_df = spark.sql(
        f"SELECT account_type, total_debit FROM {DATABASE}.account_summary"
    )
    assert collect_sorted_rows(totals_df) == [("Savings", "18.00")]


def test_report_prints_to_stdout_or_writes_parquet(spark, base, tmp_path, capsys):
    cli.main(["report", "mom_growth", "--base", base])
    assert "|25.0" in capsys.readouterr().out
    output_path = str(tmp_path / "report")
    cli.main(
        [
            "report",
            "category_share",
            "--base",
            base,
            "--period=2026-02",
            "--output",
            output_path,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        ("Rent", "10.00", 100.0)
    ]


def test_job_prints_json_summary(base, capsys):
    assert cli.main(["load-transactions", "--base", base]) == 0
    summary = json.loads(capsys.readouterr().out)
    assert (summary["finished"], summary["pending"], summary["table_rows"]) == (
        [BATCH],
        [],
        2,
    )


def test_ask_runs_named_sql_query(base, capsys):
    cli.main(
        ["ask", "--base", base, "--database", DATABASE, "--question", "mom_growth"]
    )
    assert "|25.0" in capsys.readouterr().out


def test_lifetime_reports_reject_period_option(base):
    with pytest.raises(ValueError, match="lifetime totals"):
        cli.main(
            ["report", "account_type_cashflow", "--base", base, "--period", "2026"]
        )


@pytest.mark.parametrize("audit", AUDITS)
def test_every_audit_prints_a_table(base, audit, capsys):
    assert cli.main(["audit", audit, "--base", base]) == 0
    assert capsys.readouterr().out.startswith("+--")


@pytest.mark.parametrize(
    "command",
    [
        "load-transactions --as-corrections",
        "build-curated --until 2026-12-31",
        f"register --database {DATABASE} --flat-copy",
        "release-orphans",
        "restate-segments",
        "account-history",
        "account-totals",
        "compact",
        "correct",
        "erase-departed",
        f"roll-back --until {BATCH}",
    ],
    ids=lambda command: command.split()[0],
)
def test_maintenance_commands_preserve_transactions_in_up_to_date_lake(
    spark, base, command
):
    assert cli.main([*command.split(), "--base", base]) == 0
    for table in ("transformed/transactions", "curated/fact_transactions"):
        assert collect_sorted_rows(spark.read.parquet(f"{base}/{table}"), "txn_id") == [
            ("T1",),
            ("T2",),
        ]


def test_stream_load_reads_landing_directories(spark, base):
    assert cli.main(["stream-load", "--base", base]) == 0
    streamed_df = spark.read.parquet(f"{base}/transformed/streamed_transactions")
    assert collect_sorted_rows(streamed_df, "txn_id", "ingest_date") == [
        ("T1", BATCH),
        ("T2", BATCH),
    ]


def test_query_runs_on_exported_data(spark, export_dirs, capsys):
    assert cli.main(["query", "top_customers", "--base", export_dirs["odd"]]) == 0
    assert "|C0 " in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        ("dormant_accounts --set as_of=2027-02-10", "|2026-02-10   |365 "),
        ("batch_reconciliation", "|2              |PASS"),
        ("read_transaction_files", "|T3    |A9 "),
        ("raw_to_curated", "|2026|2    |NULL   |1 "),
    ],
)
def test_query_on_live_lake_is_read_only(base, capsys, command, printed):
    paths_before = set(Path(base).rglob("*"))
    assert cli.main(["query", *command.split(), "--base", base]) == 0
    assert printed in capsys.readouterr().out
    assert set(Path(base).rglob("*")) == paths_before


def test_rejects_unknown_query_parameter(spark):
    with pytest.raises(SystemExit, match="takes .'year'."):
        cli.main(["query", "robust_outliers", "--base", "unused", "--set", "month=1"])


def test_failed_reconciliation_returns_exit_code_1(spark, monkeypatch):
    failed_reconciliation = Reconciliation(
        "customers", BATCH, rows_read=1, status="FAIL"
    )
    monkeypatch.setattr(cli, "load_dimensions", lambda *args: [failed_reconciliation])
    assert cli.main(["load-dimensions", "--base", "unused"]) == 1


def test_rejects_malformed_cutoff_date(capsys):
    with pytest.raises(SystemExit):
        cli.main(["build-curated", "--base", "unused", "--until", "2026-5-1"])
    assert "--until" in capsys.readouterr().err
