"""Test that monetary sums stay exact when shuffled as integers. All amounts are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallylake.functions import money
from tallylake.schemas import TOTAL_TYPE
from tests.builders import frame, transactions, make_txn
from tests.comparison import collect_sorted_rows


def get_partial_sum_types(aggregated_df: DataFrame) -> list[str]:
    """Return the output types of the partial aggregation in the physical plan."""
    partial_agg = aggregated_df._jdf.queryExecution().sparkPlan().child()
    return [field.dataType().simpleString() for field in partial_agg.schema().fields()]


@pytest.mark.parametrize(
    "amounts",
    [
        [],
        [None],
        ["0.01", None, "999999.99", "1000000.00", "1000000.01"],
        ["-0.01", "-1999999.99", "1000000.50"],
        ["99999999999999999998.99", "0.99", "0.01"],
    ],
)
def test_compact_sum_is_exact_up_to_max_total(spark, amounts):
    amounts_df = frame(spark, f"amount {TOTAL_TYPE}", zip(amounts))
    result_df = amounts_df.agg(money.compact_sum(col("amount")).alias("total"))
    assert result_df.dtypes == [("total", TOTAL_TYPE)]
    assert result_df.first().total == sum(
        Decimal(amount) for amount in amounts if amount
    )


def test_subtotals_are_shuffled_as_integers(spark):
    ddl = f"txn_count bigint, total_debit {TOTAL_TYPE}, total_credit {TOTAL_TYPE}"
    subtotals_df = frame(spark, ddl, [(1, "2500000.01", "0.00"), (2, "0.99", "7.00")])
    totals_df = subtotals_df.agg(*money.cash_flow_rollup_aggs())
    assert get_partial_sum_types(totals_df) == ["bigint"] * 5
    assert collect_sorted_rows(totals_df) == [(3, "2500001.00", "7.00")]


def test_transaction_cash_flow_is_shuffled_as_integers(spark):
    txn_types = "DEBIT", "DEBIT", "FEE", None
    rows = [
        make_txn(f"T{i}", "2026-01-01", "9999999999.99", txn_type)
        for i, txn_type in enumerate(txn_types)
    ]
    totals_df = transactions(spark, rows).agg(*money.cash_flow_aggs())
    assert get_partial_sum_types(totals_df) == ["bigint"] * 5
    assert collect_sorted_rows(totals_df) == [(4, "19999999999.98", "9999999999.99")]
