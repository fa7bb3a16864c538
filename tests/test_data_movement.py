"""Tests for shuffle, sort and write counts in data lake jobs. All data is synthetic."""

from collections import defaultdict
from functools import cache

import pytest
from pyspark.sql import DataFrameWriter

from tallylake.plans import curated, erasure, marts
from tallylake.queries.index import QUERIES
from tallylake.schemas import CUSTOMERS, FACT, FEEDS, TRANSACTIONS
from tallylake.sources.contents import open_source
from tallylake.sources.lake import Lake
from tallylake.streaming.runner import replay
from tests.builders import (
    write_landing_file,
    stopped_at,
    transactions,
    make_txn,
    typed_layer,
)
from tests.comparison import get_physical_plan


@pytest.fixture(scope="module")
def writes_of(spark, export_dirs):
    """Return a function that captures a query's Parquet write plans, keyed by layer/table."""

    @cache
    def capture_write_plans(query: str) -> dict[str, list[str]]:
        plans = defaultdict(list)
        original_write = DataFrameWriter.parquet

        def record_plan_and_write(
            writer: DataFrameWriter, path: str, *args, **options
        ) -> None:
            plans["/".join(path.split("/")[-2:])].append(get_physical_plan(writer._df))
            original_write(writer, path, *args, **options)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
            QUERIES[query](spark, export_dirs["odd"])
        return dict(plans)

    return capture_write_plans


def count_shuffles(plans: list[str]) -> list[int]:
    return [plan.count("Exchange hashpartitioning") for plan in plans]


def test_erasure_rewrites_transactions_and_fact_without_rebalance(
    shuffling_spark, folder, written_plans
):
    rows = [
        make_txn("T1", "2026-01-01", "1.00"),
        make_txn("T2", "2026-01-02", "2.00", account_id="A3"),
    ]
    lake = Lake(shuffling_spark, str(folder))
    typed = typed_layer(shuffling_spark, rows)
    for feed in FEEDS:
        lake.typed(feed).replace(getattr(typed, feed.name))
    curated.write_fact(lake, lake.typed_layer())
    write_landing_file(folder, CUSTOMERS, "2026-02-01", '{"customer_id": "C1"}')
    plan_offset = len(written_plans)
    assert erasure.erase_departed_customers(shuffling_spark, lake.base) == 1
    full_row_plans = [
        plan for plan in written_plans[plan_offset:] if "merchant#" in plan
    ]
    assert ["REBALANCE" in plan for plan in full_row_plans] == [False] * 3
    assert [row.txn_id for row in lake.curated(FACT).read().collect()] == ["T1"]


def test_repack_compresses_landing_files(spark, lake, folder):
    field_exprs = [
        f"'some {name}' AS {name}" for name in (*TRANSACTIONS.fields, "source_file")
    ]
    df = spark.range(1000, numPartitions=1).selectExpr(
        *field_exprs, "'2026-01-01' AS ingest_date"
    )
    lake.landing.repack(TRANSACTIONS, df)
    assert sum(file.stat().st_size for file in folder.rglob("part-*")) < 10_000
    landing_df = TRANSACTIONS.raw.conform(
        lake.landing.read(TRANSACTIONS, ["2026-01-01"])
    )
    assert landing_df.collect() == TRANSACTIONS.raw.conform(df).collect()


def test_typed_layer_restore_does_not_shuffle(
    shuffling_spark, export_dirs, written_plans
):
    source = open_source(shuffling_spark, export_dirs["odd"])
    plan_offset = len(written_plans)
    restored_df = source.restore(typed=[TRANSACTIONS]).typed(TRANSACTIONS).read()
    assert count_shuffles(written_plans[plan_offset:]) == [0]
    assert restored_df.count() == source.stored(TRANSACTIONS).count()


@pytest.mark.parametrize(
    "table", ["curated/monthly_spend_by_customer", "state/account_months"]
)
def test_monthly_aggregate_writes_shuffle_once(writes_of, table):
    assert count_shuffles(writes_of("build_curated")[table]) == [1]


def test_monthly_subtotals_are_shuffled_only_for_yearly_rollup(writes_of):
    write_plans = writes_of("build_curated")
    assert count_shuffles(write_plans["state/account_years"]) == [1]
    assert "month#" not in write_plans["curated/account_summary"][0]


def test_rollback_rewrites_remaining_rows_without_shuffle(writes_of):
    assert count_shuffles(
        writes_of("rollback_batches")["transformed/transactions"]
    ) == [0, 0]


def test_refresh_writes_fact_without_shuffle(writes_of):
    assert count_shuffles(
        writes_of("refresh_curated")["curated/fact_transactions"]
    ) == [0, 0]


def test_refresh_aggregates_yearly_totals_without_sort(writes_of):
    plans = writes_of("refresh_curated")["state/account_years"]
    assert ["Sort" in plan for plan in plans] == [False, False]


def test_restatement_writes_from_journal_without_shuffle(writes_of):
    write_plans = writes_of("restate_segments")
    assert count_shuffles(write_plans["curated/fact_transactions"]) == [0, 0]
    assert count_shuffles(write_plans["curated/monthly_spend_by_customer"])[1:] == [0]


def test_corrections_upsert_materializes_only_unchanged_ids(spark, export_dirs):
    result_df = QUERIES["upsert_transaction_corrections"](spark, export_dirs["odd"])
    temp_files = [path for path in result_df.inputFiles() if "/tallylake-rows-" in path]
    assert temp_files
    unchanged_df = result_df.filter("action = 'unchanged'").select("txn_id", "action")
    assert sorted(spark.read.parquet(*temp_files).collect()) == sorted(
        unchanged_df.collect()
    )


def test_business_answers_query_writes_fact_without_shuffle(writes_of):
    assert count_shuffles(
        writes_of("catalog_business_answers")["curated/fact_transactions"]
    ) == [0]


def test_catalog_registration_joins_once_per_fact_write(writes_of, monkeypatch):
    join_calls, original_join = [], marts.with_owner
    monkeypatch.setattr(
        marts,
        "with_owner",
        lambda *args: join_calls.append(args) or original_join(*args),
    )
    assert (
        len(writes_of("register_catalog_tables")["curated/fact_transactions"])
        == len(join_calls)
        == 2
    )


def test_build_without_broadcast_shuffles_transactions_only_for_join(
    shuffling_spark, export_dirs, written_plans
):
    plan_offset = len(written_plans)
    QUERIES["build_curated"](shuffling_spark, export_dirs["odd"])
    [fact_plan] = [plan for plan in written_plans[plan_offset:] if "merchant#" in plan]
    assert "Join" in fact_plan and "REBALANCE" not in fact_plan


@pytest.mark.parametrize(("own_limit", "limit"), [(None, "25"), ("3", "3")])
def test_replay_sets_concurrent_writer_limit_unless_configured(spark, own_limit, limit):
    session = spark.newSession()
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    if own_limit:
        session.conf.set(config_key, own_limit)
    with stopped_at(DataFrameWriter, "parquet"):
        replay(
            transactions(session, [make_txn("T1", "2026-01-01", "1.00")]),
            lambda df: df.writeStream,
        )
    assert session.conf.get(config_key) == limit
