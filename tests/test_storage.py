"""Tests for tables, ledgers, scratch storage and landing directories."""

import gzip
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from tallylake.concurrency import run_concurrently
from tallylake.plans.dimensions import load_snapshot
from tallylake.quality.deliveries import audit_csv_files
from tallylake.schemas import CUSTOMERS, TRANSACTIONS, TableSchema
from tallylake.sources import files, scratch
from tallylake.sources.contents import open_source
from tallylake.sources.lake import Lake
from tallylake.sources.tables import ParquetTable
from tallylake.sources.text_files import write_text_files
from tests.builders import (
    write_landing_file,
    list_data_files,
    frame,
    stopped_at,
    write_lines,
)
from tests.comparison import collect_sorted_rows

NUMBERS_SCHEMA = TableSchema("numbers", {"n": "int", "part": "string"}, ("part",))
TOTAL_SCHEMA = TableSchema("total", {"n": "int"})
LINES_DDL = "file_path string, line_no bigint, line_text string"


def test_missing_table_reads_as_empty(lake):
    table = lake.curated(NUMBERS_SCHEMA)
    assert not table.exists()
    assert table.read().dtypes == [("n", "int"), ("part", "string")]
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(table.data_files())
        == table.partitions()
        == []
    )


def test_replace_partitions_drops_empty_targets_and_preserves_other_partitions(
    spark, lake, folder
):
    table = lake.curated(NUMBERS_SCHEMA)
    table.replace(
        frame(
            spark, NUMBERS_SCHEMA.ddl, [(1, "kept"), (2, "changed"), (3, "10:00/50%")]
        )
    )
    untouched_files = list_data_files(folder / "curated/numbers/part=kept")

    updated_df = table.read_partitions([("changed",)]).withColumn("n", col("n") * 10)
    table.replace_partitions(updated_df, [("changed",), ("10:00/50%",)])

    assert collect_sorted_rows(table.read()) == [(1, "kept"), (20, "changed")]
    assert (
        table.partitions() == [("changed",), ("kept",)]
        and len(list_data_files(folder)) == 2
    )
    assert list_data_files(folder / "curated/numbers/part=kept") == untouched_files


def test_recovery_completes_rewrite_interrupted_after_partition_delete(
    spark, lake, folder
):
    table = lake.curated(NUMBERS_SCHEMA)
    table.replace(frame(spark, NUMBERS_SCHEMA.ddl, [(1, "kept"), (2, "changed")]))
    updated_df = table.read_partitions([("changed",)]).withColumn("n", col("n") * 10)
    with stopped_at(ParquetTable, "replace_partitions"):
        lake.rewrite(table, updated_df, [("changed",)])
    table.empty([("changed",)])

    for _ in range(2):
        Lake.recovered(spark, lake.base)
        assert collect_sorted_rows(table.read()) == [(1, "kept"), (20, "changed")]
    assert list_data_files(folder / "state") == set()


def test_recovery_discards_rewrite_interrupted_before_commit_marker(
    spark, lake, folder
):
    table = lake.curated(TOTAL_SCHEMA)
    table.replace(frame(spark, TOTAL_SCHEMA.ddl, [(1,)]))
    with stopped_at(files, "write_note"):
        lake.rewrite(table, table.read().selectExpr("n + 1 AS n"))
    lake.recover()
    assert (
        collect_sorted_rows(table.read()) == [(1,)]
        and list_data_files(folder / "state") == set()
    )
    lake.rewrite(table, table.read().selectExpr("n + 1 AS n"))
    assert collect_sorted_rows(table.read()) == [(2,)]


def test_upserts_are_compacted_once_larger_than_base_table(spark, lake, folder):
    schema = TableSchema("latest", NUMBERS_SCHEMA.types)
    table = lake.upserted(schema)
    for version, rows in {14: [(1, "a"), (2, "a")], 15: [(2, "b")]}.items():
        table.upsert(frame(spark, schema.ddl, rows), version)
    assert list_data_files(folder / "curated/latest/changes") == set()
    for version, rows in {15: [(2, "b")], 16: [(1, "c"), (3, "c")]}.items():
        table.upsert(frame(spark, schema.ddl, rows), version)
    assert collect_sorted_rows(table.read()) == [(1, "c"), (2, "b"), (3, "c")]


def test_append_ignores_temporary_files_from_aborted_write(spark, lake, folder):
    stale_task_dir = (
        folder / "curated/total/_temporary/0/task_202601010000_0001_m_000000"
    )
    frame(spark, TOTAL_SCHEMA.ddl, [(1,)]).write.parquet(str(stale_task_dir))
    table = lake.curated(TOTAL_SCHEMA)
    assert not table.exists()
    table.append(frame(spark, TOTAL_SCHEMA.ddl, [(2,)]))
    assert collect_sorted_rows(table.read()) == [(2,)]


def test_rolling_table_commits_rows_and_progress_atomically(spark, lake):
    table = lake.rolling(TOTAL_SCHEMA)
    assert table.progress() is None
    table.publish(frame(spark, TOTAL_SCHEMA.ddl, [(1,)]), "first")
    with stopped_at(files, "write_note"):
        table.publish(table.read().selectExpr("n + 1 AS n"), "second")
    assert (collect_sorted_rows(table.read()), table.progress()) == ([(1,)], "first")
    for progress in ("second", "third"):
        table.publish(table.read().selectExpr("n + 1 AS n"), progress)
    assert (collect_sorted_rows(table.read()), table.progress()) == ([(3,)], "third")


def test_ledger_updates_state_file_and_picks_up_external_edits(lake, folder):
    write_lines(
        folder / "state/job_processed.json", '{"processed_ingest_dates": ["1", "2"]}'
    )
    ledger = lake.ledger("job")
    available_batches = ["4", "3", "2", "1"]
    assert ledger.pending(available_batches) == ["3", "4"]
    ledger.record([{"ingest_date": "4"}])
    ledger.reopen(["1", "4"])
    assert ledger.pending(available_batches) == ["1", "3", "4"]
    ledger.record([{"ingest_date": "4"}])
    assert ledger.pending(available_batches) == ["1", "3"]
    assert lake.ledger("other job").finished() == set()
    state_file = folder / "state/job_processed.json"
    assert json.loads(state_file.read_text()) == {"processed_ingest_dates": ["2", "4"]}
    state_file.write_text('{"processed_ingest_dates": ["2"]}')
    assert ledger.pending(available_batches) == ["1", "3", "4"]


def test_materialization_chain_keeps_only_latest_table(spark):
    chain = scratch.MaterializationChain()
    first_df = chain.advance(spark.range(3, numPartitions=1))
    second_df = chain.advance(first_df.selectExpr("id + 1 AS id"))
    assert not Path(first_df.inputFiles()[0].removeprefix("file://")).parent.exists()
    assert collect_sorted_rows(second_df) == [(1,), (2,), (3,)]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_input_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    outer_dir = get_input_dir(scratch.materialize(spark.range(1)))
    with scratch.released_afterwards():
        scoped_dir = get_input_dir(scratch.materialize(spark.range(1)))
    assert outer_dir.exists() and not scoped_dir.exists()


def test_write_note_overwrites_file_on_non_local_filesystem(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.notes.link./lake", tmp_path.as_uri())
    for text in ("first", "second"):
        files.write_note(session, "viewfs://notes/lake/note", text)
        assert files.read_small_file(session, "viewfs://notes/lake/note") == text


def test_staged_data_is_written_to_checkpoint_dir_and_deleted_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with scratch.staged(spark.range(3, numPartitions=1)) as staged_df:
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert file.is_relative_to(checkpoint_dir) and staged_df.count() == 3
    assert checkpoint_dir.exists() and not file.parent.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_batch_discovery_lists_only_partitions_with_data_files(lake, folder):
    for batch in ("2026-02-01", "2026-01-01"):
        write_landing_file(
            folder, TRANSACTIONS, batch, f"T1,A1,{batch},1,DEBIT,Food,Shop"
        )
    raw_dir = folder / "raw/transactions"
    for invalid_path in (
        "ingest_date=2026-03-01",
        "old/ingest_date=2026-04-01/a.csv",
        "ingest_date=/a",
    ):
        write_lines(raw_dir / invalid_path, "header", "stray")
    write_lines(raw_dir / "ingest_date=2026-01-01/retry=1/a.csv", "header", "stray")
    write_lines(raw_dir / "ingest_date=2026-05-01/_SUCCESS")

    batches = lake.landing.batches("transactions")
    assert batches == ["2026-01-01", "2026-02-01"]
    assert collect_sorted_rows(
        lake.landing.read(TRANSACTIONS, batches), "txn_id", "source_file"
    ) == [("T1", f"raw/transactions/ingest_date={batch}/a.csv") for batch in batches]


def test_files_with_unusual_names_are_read_in_place(lake, folder):
    names = ["a.csv", "_b.csv", ".c.csv", "a 10:00.csv", "plain.csv.gz", "{é}*.csv"]
    batch_dir = folder / "raw/transactions/ingest_date=1"
    for name in [*names, "upload.csv._COPYING_"]:
        write_lines(batch_dir / name, "txn_id", name)
    for name in ("packed.csv.gz", "_packed.csv.gz"):
        (batch_dir / name).write_bytes(gzip.compress(f"txn_id\n{name}\n".encode()))
        names.append(name)
    expected = sorted(
        (name, f"raw/transactions/ingest_date=1/{name}", "1") for name in names
    )
    raw_df = lake.landing.read(TRANSACTIONS, ["1"])
    assert (
        collect_sorted_rows(raw_df, "txn_id", "source_file", "ingest_date") == expected
    )
    by_header_df = lake.landing.read_by_header(TRANSACTIONS, ["1"], "txn_id")
    assert collect_sorted_rows(by_header_df) == [(name, "1") for name in sorted(names)]


def test_unclosed_quote_corrupts_only_one_line(lake, folder):
    # The malformed line is synthetic test data.
    write_landing_file(
        folder,
        TRANSACTIONS,
        "1",
        'T1,"A1,2026',
        'T2,"",, 5 ,,,"The ""Inn"", Ltd",extra',
    )
    rows = collect_sorted_rows(
        lake.landing.read(TRANSACTIONS, ["1"]), *TRANSACTIONS.fields
    )
    assert rows[1:] == [("T2", None, None, " 5 ", None, None, 'The "Inn", Ltd')]


def test_json_line_must_be_exactly_one_object(lake, folder):
    # The malformed lines are synthetic test data.
    malformed_lines = [
        '{"customer_id": "C2", "na',
        '{"customer_id": "C3"}{"customer_id": "C4"}',
        "oops",
    ]
    malformed_lines += [
        '{"customer_id":"C1","signup_date":"2026-01-01"},"name":"Ada"',
        '{"customer_id":"C2"},"record":{"customer_id":"C3"}',
        '{"customer_id":"C4"},"whole":true} junk',
        '{"customer_id":"C5"},{"customer_id":"C6"}',
        '{"customer_id":"C7"},{}]} junk',
        '{"customer_id":"C8"}],"list":[{"customer_id":"C9"}',
        '],"list":[{"customer_id":"C10"}',
        '{"customer_id":"C11","name":"\\q"}',
        '{"customer_id":"C12",}',
    ]
    write_landing_file(
        folder, CUSTOMERS, "1", '{"customer_id": 1}', "{}", " ", *malformed_lines
    )
    rows = collect_sorted_rows(
        lake.landing.read(CUSTOMERS, ["1"]), *CUSTOMERS.fields, "malformed"
    )
    nulls = [None] * 5
    assert rows == [
        ("1", *nulls, False),
        (None, *nulls, False),
        *[(None, *nulls, True)] * 12,
    ]
    load_snapshot(lake, CUSTOMERS)
    assert collect_sorted_rows(lake.typed(CUSTOMERS).read()) == []


def test_write_text_files_reconstructs_files_in_line_order(spark, folder):
    lines = [
        ("x/a b.txt", 10, "é"),
        ("x/a b.txt", 2, ""),
        ("x/a b.txt", 1, " a"),
        ("y", 1, "b"),
    ]
    write_text_files(frame(spark, LINES_DDL, lines), str(folder))
    file_contents = {
        p.name: p.read_text("utf-8") for p in folder.rglob("[!.]*") if p.is_file()
    }
    assert file_contents == {"a b.txt": " a\n\né\n", "y": "b\n"}


def test_write_text_files_rejects_path_traversal(spark, folder):
    with pytest.raises(ValueError, match="leave the target"):
        write_text_files(
            frame(spark, LINES_DDL, [("x/../../outside", 1, "a")]), str(folder)
        )


def test_csv_audit_finds_header_when_file_is_split_across_partitions(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    write_landing_file(folder, TRANSACTIONS, "1", *["T1,too short"] * 100, "")
    write_lines(
        folder / "raw/transactions/ingest_date=1/b.csv", "", "amount,txn_id", ",,,,,,,"
    )
    audit_df = audit_csv_files(open_source(session, str(folder)).landing_lines())
    assert [row[2:] for row in collect_sorted_rows(audit_df)] == [
        (True, 100, 1, 100, 0),
        (False, 1, 1, 0, 1),
    ]
