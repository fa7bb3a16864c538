"""Tests for fault injection and for scoring how well load validation detects the faults."""

import math
from dataclasses import replace

from tallylake.quality import faults, validation
from tests.builders import make_txn, typed_layer
from tests.comparison import parametrize_query, collect_sorted_rows

# SQL predicates, by field and fault, that the stored row (s) and output row (a) must satisfy.
EXPECTED_FAULT_CONDITIONS = {
    "amount": {
        "null_amount": "a.amount IS NULL",
        "negative_amount": "a.amount = '-' || s.amount",
    },
    "txn_date": {"bad_date": f"a.txn_date IN {faults.BAD_DATES}"},
    "account_id": {"orphan_account": """a.account_id NOT IN (
            SELECT account_id FROM stored_accounts UNION SELECT account_id FROM stored_transactions
        )"""},
    "category": {
        "messy_category": "lower(trim(a.category, ' ')) IS NOT DISTINCT FROM lower(s.category)"
    },
    "txn_type": {},
    "merchant": {},
}


@parametrize_query("inject_faults")
def test_fault_modifies_only_its_target_field(answer):
    for field, conditions in EXPECTED_FAULT_CONDITIONS.items():
        predicate = f"a.{field} IS NOT DISTINCT FROM s.{field}::VARCHAR"
        for fault, condition in conditions.items():
            predicate = f"if(fault = '{fault}', {condition}, {predicate})"
        join_sql = (
            "FROM answer a FULL JOIN stored_transactions s USING (txn_id, year, month)"
        )
        assert answer.sql(f"{join_sql} WHERE ({predicate}) IS NOT TRUE") == []


@parametrize_query("inject_faults")
def test_faults_match_configured_rates_and_only_duplicate_fault_adds_rows(answer):
    row_count = answer.value("SELECT count(*) FROM stored_transactions")
    row_counts_sql = "SELECT *, count(*) AS copies FROM answer GROUP BY ALL"
    assert (
        answer.sql(
            f"FROM ({row_counts_sql}) WHERE copies != if(fault = 'duplicate_txn', 2, 1)"
        )
        == []
    )
    fault_counts = dict(
        answer.sql(f"SELECT fault, count(*) FROM ({row_counts_sql}) GROUP BY fault")
    )
    assert sum(fault_counts.values()) == row_count
    for fault, rate in faults.FAULT_RATES.items():
        assert abs(fault_counts.get(fault, 0) - rate * row_count) <= 4 * math.sqrt(
            rate * row_count
        )


@parametrize_query("fault_detection_score")
def test_validation_detects_all_faults_without_false_positives(answer):
    assert answer.sql("FROM answer WHERE missed != 0 OR detected != injected") == []
    answer.assert_same(
        "SELECT count(DISTINCT fault), sum(injected) FROM answer",
        """SELECT 7, count(*) FROM stored_transactions SEMI JOIN stored_accounts USING (account_id)
        WHERE amount > 0""",
    )


def many_rows(spark):
    return typed_layer(
        spark, [make_txn(f"T{n}", "2026-01-01", "5.00") for n in range(2000)]
    )


def test_injected_fault_counts_are_independent_of_partitioning(spark):
    typed = many_rows(spark)
    corrupted_df = faults.corrupt(
        faults.assign_faults(typed.transactions.repartition(5)), typed.accounts
    )
    counts_df = (
        corrupted_df.distinct()
        .fillna({"fault": faults.NO_FAULT})
        .groupBy("fault")
        .count()
    )
    assert collect_sorted_rows(
        faults.count_injected_faults(faults.assign_faults(typed.transactions))
    ) == collect_sorted_rows(counts_df)


def test_detection_score_reports_misses_when_rules_are_removed(spark, monkeypatch):
    full_ruleset = validation.RULES["transactions"]
    rules = [
        rule for rule in full_ruleset.rules if rule.reason != "non_positive_amount"
    ]
    reduced_ruleset = replace(full_ruleset, rules=rules, standardizers={})
    monkeypatch.setitem(validation.RULES, "transactions", reduced_ruleset)
    typed = many_rows(spark)
    missed_df = faults.score_fault_detection(typed.transactions, typed.accounts).filter(
        "missed > 0"
    )
    assert collect_sorted_rows(missed_df, "fault", "detected") == [
        ("messy_category", 0),
        ("negative_amount", 0),
    ]
