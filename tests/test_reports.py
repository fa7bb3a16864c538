"""Tests for curated-layer reports, layout scan metrics and iterative outlier rules."""

import statistics
from decimal import Decimal
from pathlib import Path
from random import Random

import pytest

from tallylake.functions.months import MonthRange
from tallylake.plans.curated import build_curated
from tallylake.queries.inputs import typed_layer
from tallylake.queries.layouts import (
    HALF_YEAR_QUERY,
    NINE_MONTH_QUERY,
    QUARTER_QUERY,
    PERIOD_QUERIES,
)
from tallylake.queries.statements import build_statement
from tallylake.reports import periods
from tallylake.reports.outliers import compute_clipped_baselines
from tallylake.reports.questions import run_queries
from tallylake.reports.standard import REPORTS, run_report
from tallylake.schemas import FACT, FLAT_FACT
from tallylake.sources.catalog import Catalog
from tallylake.sources.lake import Lake
from tests.builders import list_data_files, frame
from tests.comparison import (
    QueryResult,
    parametrize_query,
    get_physical_plan,
    collect_sorted_rows,
)

# Reports whose reference SQL statement is restricted to a period.
PERIOD_STATEMENTS = {
    "outlier_transactions": ("outlier_transactions", MonthRange.parse("2026")),
    "category_spend": (QUARTER_QUERY.name, QUARTER_QUERY.period),
    "segment_spend": (HALF_YEAR_QUERY.name, HALF_YEAR_QUERY.period),
}


@pytest.fixture(scope="module")
def built(spark, export_dirs, tmp_path_factory) -> Lake:
    lake = Lake(spark, str(tmp_path_factory.mktemp("built")))
    build_curated(spark, lake.base, source=typed_layer(spark, export_dirs["odd"]))
    periods.write_derived_layouts(lake)
    return lake


@pytest.mark.parametrize("report", REPORTS)
def test_curated_reports_match_typed_layer_results(built, export_dirs, report):
    name, period = PERIOD_STATEMENTS.get(report, (report, None))
    result = QueryResult.of(run_report(built, report, period), export_dirs["odd"])
    result.assert_equals(build_statement(name), ordered=True)


def test_sql_queries_return_all_columns_in_order(spark, built, export_dirs):
    with Catalog.temporary(built) as catalog:
        catalog.register()
        for name, df in run_queries(spark, catalog.database).items():
            QueryResult.of(df, export_dirs["odd"]).assert_equals(
                build_statement(name), ordered=True
            )
    assert spark.catalog.currentDatabase() == "default"
    assert (
        not spark.catalog.databaseExists(catalog.database)
        and built.curated(FACT).exists()
    )


def test_period_query_prunes_partitions_and_columns_and_pushes_down_filters(built):
    plan = get_physical_plan(QUARTER_QUERY.answer(built), "formatted")
    scan = dict(line.split(": ", 1) for line in plan.splitlines() if ": " in line)
    assert "year" in scan["PartitionFilters"] and "month" in scan["PartitionFilters"]
    assert "EqualTo(txn_type,DEBIT)" in scan["PushedFilters"]
    assert (
        scan["ReadSchema"]
        == "struct<amount:decimal(12,2),txn_type:string,category:string>"
    )


def test_scan_report_matches_files_on_disk(built):
    curated_dir = Path(built.base.removeprefix("file:")) / "curated"
    flat_files = list_data_files(curated_dir / FLAT_FACT.name)
    quarter_files = set(
        (curated_dir / FACT.name).glob("year=2026/month=[123]/*.parquet")
    )
    flat_size, quarter_size = (
        sum(f.stat().st_size for f in files) for files in (flat_files, quarter_files)
    )
    reduction_pct = pytest.approx(100 * (1 - quarter_size / flat_size), abs=0.05)
    report_df = periods.scan_report(built, [QUARTER_QUERY])
    assert collect_sorted_rows(
        report_df, "layout", "files", "bytes", "reduction_pct"
    ) == [
        ("flat", len(flat_files), flat_size, 0),
        ("partitioned", len(quarter_files), quarter_size, reduction_pct),
    ]


@parametrize_query("scan_report")
def test_scan_report_counts_rows_in_each_scope(answer):
    def build_where_clause(period: MonthRange) -> str:
        bounds = *period.first, *period.last
        return "WHERE year * 100 + month BETWEEN {}{:02} AND {}{:02}".format(*bounds)

    summary_sql = "(SELECT DISTINCT year, month, customer_id FROM fact)"
    scopes = [
        (
            NINE_MONTH_QUERY.name,
            "summary",
            f"{summary_sql} {build_where_clause(NINE_MONTH_QUERY.period)}",
        )
    ]
    for query in PERIOD_QUERIES:
        scopes += [(query.name, "flat", "fact")]
        scopes += [
            (query.name, "partitioned", f"fact {build_where_clause(query.period)}")
        ]
    answer.assert_same(
        "SELECT question, layout, rows_in_scope FROM answer",
        " UNION ALL ".join(
            "SELECT '{}', '{}', count(*) FROM {}".format(*s) for s in scopes
        ),
    )


def test_compare_layouts_counts_changed_row_in_both_directions(built, lake):
    fact_df = built.curated(FACT).read()
    lake.curated(FACT).replace(fact_df)
    lake.curated(FLAT_FACT).replace(fact_df.replace("Rent", "Housing", "category"))
    comparison_df = periods.compare_layouts(lake, [QUARTER_QUERY])
    assert collect_sorted_rows(comparison_df, "layout", "differing_rows") == [
        ("flat", 0),
        ("partitioned", 2),
    ]


def test_sigma_clipping_matches_python_reference_across_blocks(spark):
    rng = Random(6)
    cents_by_category = {
        "constant": [500] * 20,
        "long tail": [
            *rng.choices(range(100, 130), k=60),
            *(4**n * 100 for n in range(1, 13)),
        ],
        "twin peaks": [*rng.choices(range(100, 130), k=60), 10**6, 10**6],
    }
    expected = []
    for category, cents in cents_by_category.items():
        inliers, iterations = sorted(cents), 0
        while inliers[-1] > (
            cutoff := statistics.mean(inliers) + 3 * statistics.stdev(inliers)
        ):
            inliers, iterations = [
                value for value in inliers if value <= cutoff
            ], iterations + 1
        stats = (
            pytest.approx(f(inliers) / 100) for f in (statistics.mean, statistics.stdev)
        )
        counts = iterations, len(inliers), len(cents) - len(inliers)
        expected.append((category, *counts, f"{inliers[-1] / 100:.2f}", *stats))
    rows = [
        (name, str(Decimal(c) / 100))
        for name, cents in cents_by_category.items()
        for c in cents
    ]
    debits_df = frame(spark, "category string, amount decimal(12,2)", rows)
    assert expected[1][1] > 10
    assert (
        collect_sorted_rows(compute_clipped_baselines(debits_df, block_size=5))
        == expected
    )
