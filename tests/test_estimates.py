"""Tests comparing sketch-based estimates with exact results."""

from tallylake.reports.estimates import find_frequent_values
from tallylake.schemas import TRANSACTIONS
from tests.comparison import parametrize_query, collect_sorted_rows


def assert_close_counts(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert that rows match, allowing the last column an error of 2% or 1, whichever is larger."""
    estimates, exact_counts = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimated, exact)
    )
    assert len(estimated) == len(exact) and estimates.keys() == exact_counts.keys()
    assert [
        key
        for key, n in exact_counts.items()
        if abs(estimates[key] - n) > max(0.02 * n, 1)
    ] == []


@parametrize_query("approx_active_customers")
def test_active_customer_counts_are_within_tolerance_at_each_rollup_level(answer):
    exact_sql = """
        SELECT segment, year, month, count(*), count(DISTINCT customer_id)
        FROM fact GROUP BY segment, ROLLUP (year, month)
    """
    assert_close_counts(answer.sql("FROM answer"), answer.sql(exact_sql))


@parametrize_query("approx_raw_column_profile")
def test_column_profile_is_exact_except_for_distinct_counts(answer):
    exact_sql = " UNION ALL ".join(
        f"""SELECT ingest_date, '{field}', count(*), count(*) - count({field}),
            max(length({field})), count(DISTINCT {field})
        FROM raw_transactions GROUP BY ingest_date""" for field in TRANSACTIONS.fields
    )
    assert_close_counts(answer.sql("FROM answer"), answer.sql(exact_sql))


@parametrize_query("approx_amount_quantiles")
def test_quantiles_are_observed_amounts_within_rank_tolerance(answer):
    groups = answer.sql("""
        SELECT year, month, category, list(amount)
        FROM stored_transactions WHERE txn_type = 'DEBIT' GROUP BY ALL
    """)
    estimates = {row[:3]: row[3:] for row in answer.sql("FROM answer")}
    assert len(groups) == answer.table.num_rows
    for *group_key, amounts in groups:
        row_count, *quantiles = estimates[tuple(group_key)]
        assert (
            row_count == len(amounts)
            and quantiles == sorted(quantiles)
            and set(quantiles) <= set(amounts)
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                sum(amount < value for amount in amounts)
                <= (probability + 0.001) * row_count + 1
            )
            assert (
                sum(amount <= value for amount in amounts)
                >= (probability - 0.001) * row_count - 1
            )


@parametrize_query("approx_frequent_keys")
def test_finds_all_frequent_keys_and_excludes_rare_keys(answer):
    row_count = answer.value("SELECT count(*) FROM stored_transactions")
    count_rows = answer.sql("""
        SELECT name, value, count(*)
        FROM (UNPIVOT stored_transactions ON account_id, merchant) GROUP BY ALL
    """)
    exact_counts = {row[:2]: row[2] for row in count_rows}
    estimates = {row[:2]: row[2] for row in answer.sql("FROM answer")}
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * row_count
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= 0.004 * row_count
            and abs(estimate - exact_counts[key]) <= 0.001 * row_count
        )


def test_finds_value_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    value = "CASE WHEN id % 200 = 0 THEN 'edge' WHEN id % 250 = 1 THEN 'rare' ELSE string(id) END"
    df = spark.range(200_000).selectExpr(f"{value} AS mixed", "string(NULL) AS missing")
    [(column, value, estimate)] = collect_sorted_rows(
        find_frequent_values(df, ["mixed", "missing"])
    )
    assert (column, value) == ("mixed", "edge") and abs(estimate - 1000) <= 70
