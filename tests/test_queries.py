"""Tests comparing built-in queries with reference SQL on realistic, edge-case and empty tables."""

import re
from concurrent.futures import wait

import pytest

from tallylake.queries.index import QUERIES
from tallylake.queries.statements import has_statement, build_statement
from tests.comparison import get_physical_plan

QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]
FORBIDDEN_OPERATOR_PATTERN = re.compile("Cartesian|NestedLoop|Python")
ORDERED_QUERIES = {
    "monthly_volume",
    "mom_growth",
    "top_customers",
    "category_share",
    "account_type_cashflow",
    "segment_profile",
    "portfolio_by_segment",
    "outlier_transactions",
    "spend_concentration",
    "quarter_category_spend",
    "period_top_customers",
    "period_top_customers_from_summary",
    "half_year_segment_spend",
}


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
@pytest.mark.parametrize("export", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(answer, query):
    answer.assert_equals(build_statement(query), ordered=query in ORDERED_QUERIES)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
@pytest.mark.parametrize("export", ["odd"])
def test_query_plan_has_no_cross_join_or_python_udf(answer):
    assert not FORBIDDEN_OPERATOR_PATTERN.search(get_physical_plan(answer.frame))


@pytest.mark.parametrize(
    "query", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
@pytest.mark.parametrize("export", ["empty"])
def test_query_without_reference_sql_handles_empty_tables(answer, query):
    fixed_row_counts = {
        "scan_report": 7,
        "fault_answer_key": 7,
        "fault_detection_score": 7,
    }
    assert answer.table.num_rows == fixed_row_counts.get(query, 0)


@pytest.mark.parametrize(("export", "query"), [("odd", "build_curated")])
def test_write_plans_have_no_cross_join_or_python_udf(
    answer, running_queries, written_plans
):
    wait(running_queries.values())
    assert any("SortMergeJoin" in plan for plan in written_plans)
    assert [
        plan for plan in written_plans if FORBIDDEN_OPERATOR_PATTERN.search(plan)
    ] == []
