"""Test edge cases in report business rules against hand-calculated expected values."""

from datetime import date
from fractions import Fraction

from tallylake.learning.baskets import find_frequent_category_sets
from tallylake.learning.forecast import forecast_spend
from tallylake.plans import marts
from tallylake.plans.account_history import with_status_as_of
from tallylake.plans.orphans import replay_orphans
from tallylake.quality import deliveries, stored, validation
from tallylake.reports import accounts, business, customers, outliers, spending
from tallylake.schemas import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from tests.builders import frame, transactions, make_txn, typed_layer
from tests.comparison import collect_sorted_rows

CUSTOMER_TOTALS_DDL = (
    "customer_id string, segment string, txn_count bigint, total_debit decimal(22,2)"
)


def make_fact_df(spark, *rows: dict):
    return marts.build_fact_view(typed_layer(spark, rows))


def test_growth_skips_months_without_debits_and_is_null_after_zero(spark):
    fact_df = make_fact_df(
        spark,
        make_txn("T1", "2025-11-01", "0.00"),
        make_txn("T2", "2025-12-01", "200.00"),
        make_txn("T3", "2026-01-01", "999.00", "CREDIT"),
        make_txn("T4", "2026-03-01", "199.99"),
    )
    assert collect_sorted_rows(business.mom_growth(fact_df)) == [
        (2025, 11, 0.0, None, None),
        (2025, 12, 200.0, 0.0, None),
        (2026, 3, 199.99, 200.0, -0.01),
    ]


def test_top_customers_breaks_ties_by_id(spark):
    spend = [
        ("b", None, 1, "5"),
        ("a", None, 1, "2"),
        ("a", None, 2, "3"),
        ("B", None, 1, "5"),
    ]
    top_df = business.top_customers(frame(spark, CUSTOMER_TOTALS_DDL, spend), count=2)
    assert [(row.customer_id, row.txns) for row in top_df.collect()] == [
        ("B", 1),
        ("a", 3),
    ]


def test_fewer_than_ten_customers_fill_the_first_deciles(spark):
    spend = [("a", None, 1, "0"), ("b", None, 1, "15"), ("c", None, 1, "1")]
    assert collect_sorted_rows(
        business.spend_concentration(frame(spark, CUSTOMER_TOTALS_DDL, spend))
    ) == [
        (1, 1, "15.00", 93.8),
        (2, 1, "1.00", 6.3),
        (3, 1, "0.00", 0.0),
    ]


def test_amount_at_exactly_three_sigma_is_not_an_outlier(spark):
    # The extremes are exactly three standard deviations from the mean with 19 amounts, and more with 20.
    rows = [
        make_txn(f"{size} {i}", "2026-01-01", amount, category=f"{size} rows")
        for size in (19, 20)
        for i, amount in enumerate(["0.70", "0.10", *["0.40"] * (size - 2)])
    ]
    outliers_df = outliers.sigma_outliers(make_fact_df(spark, *rows))
    assert collect_sorted_rows(outliers_df) == [("20 0", "C1", "20 rows", "0.70", 3.1)]


def test_statement_closing_balance_matches_stored_balance(spark):
    rows = [
        make_txn("T3", "2026-01-01", "30.00"),
        make_txn("T2", "2026-01-02", "5.00", "FEE"),
        make_txn("T10", "2026-01-02", "9.00", None),
        make_txn("T4", "2026-01-03", "1.00", account_id="unknown"),
    ]
    typed = typed_layer(spark, rows)
    assert collect_sorted_rows(
        accounts.build_statement_lines(typed.transactions, typed.accounts)
    ) == [
        ("A1", 1, "T3", "2026-01-01", "-30.00", "95.00"),
        ("A1", 2, "T10", "2026-01-02", "0.00", "95.00"),
        ("A1", 3, "T2", "2026-01-02", "5.00", "100.00"),
    ]


def test_dormancy_begins_on_day_180_and_ignores_later_transactions(spark):
    rows = [make_txn("T1", "2026-01-01", "1.00"), make_txn("T2", "2026-07-01", "1.00")]
    typed = typed_layer(
        spark, [*rows, make_txn("T3", "2026-01-02", "1.00", account_id="A3")]
    )
    dormant_df = accounts.find_dormant_accounts(
        typed.transactions, typed.accounts, date(2026, 6, 30)
    )
    assert collect_sorted_rows(dormant_df, "account_id", "idle_days") == [
        ("A1", 180),
        ("A4", 545),
    ]


def test_recurring_payments_span_year_end_but_not_missing_months(spark):
    days = [
        "2025-11-30",
        "2025-12-01",
        "2025-12-31",
        "2026-01-01",
        "2026-03-01",
        "2026-04-01",
    ]
    recurring_df = accounts.find_recurring_payments(
        transactions(spark, [make_txn(d, d, "9.99") for d in days])
    )
    assert collect_sorted_rows(recurring_df) == [
        ("A1", "Corner Shop", "9.99", "2025-11-30", "2026-01-01", 3, 4)
    ]


def test_rolling_window_covers_30_calendar_days_across_accounts(spark):
    fact_df = make_fact_df(
        spark,
        make_txn("T1", "2026-01-01", "1.00"),
        make_txn("T2", "2026-01-30", "2.00", account_id="A2"),
        make_txn("T3", "2026-01-31", "4.00"),
    )
    rolling_spend = collect_sorted_rows(
        customers.compute_rolling_spend(fact_df), "txn_date", "spend_30d"
    )
    assert rolling_spend == [
        ("2026-01-01", "1.00"),
        ("2026-01-30", "3.00"),
        ("2026-01-31", "6.00"),
    ]


def test_record_linkage_is_transitive_and_ignores_blank_keys(spark):
    customer_rows = [
        ("C3", " Ada@example.com", "Ada", None),
        ("C2", "ada@example.com", "Émile", "Oslo"),
        ("C1", "", "ÉMILE ", "oslo"),
        ("C4", "", "Emile", "Oslo"),
        ("C5", None, "Ada", None),
    ]
    customers_df = frame(
        spark,
        "customer_id string, email string, name string, city string",
        customer_rows,
    )
    groups = collect_sorted_rows(
        customers.link_customer_records(customers_df), "group_id", "group_size"
    )
    assert groups == [("C1", 3), ("C1", 3), ("C1", 3), ("C4", 1), ("C5", 1)]


def test_forecast_zero_fills_missing_months_and_is_non_negative(spark):
    fact_df = make_fact_df(
        spark,
        make_txn("T1", "2025-10-01", "6.00"),
        make_txn("T2", "2025-12-01", "6.00", category="Rent"),
    )
    assert collect_sorted_rows(forecast_spend(fact_df, months_ahead=1)) == [
        ("Retail", "Food", 2026, 1, -3.0, 0.0),
        ("Retail", "Rent", 2026, 1, 3.0, 8.0),
    ]


def test_cohort_retention_counts_distinct_customers_per_month_from_signup(spark):
    rows = [
        make_txn("T0", "2024-12-31", "1.00"),
        make_txn("T1", "2025-01-02", "1.00"),
        make_txn("T2", "2025-01-03", "1.00", account_id="A2"),
        make_txn("T3", "2026-02-01", "1.00"),
        make_txn("T4", "2026-02-01", "1.00", None, account_id="A3"),
    ]
    assert collect_sorted_rows(
        customers.compute_cohort_retention(typed_layer(spark, rows))
    ) == [
        ("2025-01", 0, 2, 1, 0.5),
        ("2025-01", 13, 2, 2, 1.0),
    ]


def test_cube_distinguishes_null_segment_from_subtotal_and_counts_distinct_customers(
    spark,
):
    rows = [
        make_txn("T1", "2026-01-01", "1.00"),
        make_txn("T2", "2026-02-01", "2.00", category="Rent"),
    ]
    typed = typed_layer(
        spark, [*rows, make_txn("T3", "2026-01-01", "4.00", account_id="A3")]
    )
    cube = collect_sorted_rows(
        spending.build_spend_cube(typed.transactions, marts.get_account_owners(typed))
    )
    assert len(cube) == 3 + 3 + 2 + 2 + 3 + 2 + 2 + 1
    assert cube[-5:] == [
        (5, None, "Retail", None, 2, 1, "3.00"),
        (5, None, None, None, 1, 1, "4.00"),
        (6, None, None, "Food", 2, 2, "5.00"),
        (6, None, None, "Rent", 1, 1, "2.00"),
        (7, None, None, None, 3, 2, "7.00"),
    ]


def test_year_without_transactions_maps_to_decile_0(spark):
    spend = [("a", 2025, "9"), ("b", 2025, "5"), ("b", 2026, "7"), ("c", 2026, "0")]
    totals_df = frame(
        spark, "customer_id string, year int, total_debit decimal(22,2)", spend
    )
    assert collect_sorted_rows(
        business.compute_decile_migration(totals_df, 2025, 2026)
    ) == [
        (0, 2, 1, "0.00", "0.00"),
        (1, 0, 1, "9.00", "0.00"),
        (2, 1, 1, "5.00", "7.00"),
    ]


def test_snapshot_diff_compares_standardized_values(spark):
    def make_customer(
        customer_id, city="Oslo", segment="Retail", signup="2025-01-01"
    ) -> tuple:
        return customer_id, "Ada", None, city, segment, signup, "2026-01-01"

    previous_df = frame(
        spark,
        CUSTOMERS.typed.ddl,
        map(make_customer, ("same", "moved", "gone", "broken")),
    )
    new_rows = [
        make_customer("same", " Oslo", "RETAIL"),
        make_customer("moved", None, "Premium"),
        make_customer("new"),
    ]
    new_rows += [
        make_customer("broken", signup="soon"),
        make_customer("never valid", signup="soon"),
    ]
    validated = validation.validate(
        CUSTOMERS, frame(spark, CUSTOMERS.raw.ddl, new_rows)
    )
    assert collect_sorted_rows(deliveries.diff_snapshot(validated, previous_df)) == [
        ("broken", "rejected", None),
        ("gone", "removed", None),
        ("moved", "changed", "city,segment"),
        ("new", "added", None),
    ]


def make_account_snapshots(spark, *rows: tuple):
    """Build a raw accounts DataFrame from (account ID, status, snapshot date) tuples."""
    return frame(
        spark, ACCOUNTS.raw.ddl, [(row[0], *[None] * 4, *row[1:]) for row in rows]
    )


def test_account_status_is_effective_from_snapshot_date_until_superseded(spark):
    snapshots = [
        ("A1", " open", "2026-02-01"),
        ("A2", "X", "2026-03-01"),
        ("A1", "IDLE", "2026-04-01"),
    ]
    days = ("2026-01-31", "2026-02-01", "2026-03-31", "2026-04-01")
    transactions_df = transactions(spark, [make_txn(day, day, "1.00") for day in days])
    enriched_df = with_status_as_of(
        transactions_df, make_account_snapshots(spark, *snapshots)
    )
    statuses = [
        status
        for _, status in collect_sorted_rows(enriched_df, "txn_id", "account_status")
    ]
    assert statuses == [None, "OPEN", "OPEN", "IDLE"]


def test_orphan_is_released_by_first_later_snapshot_containing_its_account(spark, lake):
    account_ids = ("stored", "listed in time", "listed later", "never listed", None)
    raw_rows = [
        (f"T{i}", account_id, "2026-01-05", "1", *[None] * 4, "2026-02-01")
        for i, account_id in enumerate(account_ids)
    ]
    snapshots = [("listed in time", None, "2026-02-01")]
    snapshots += [("listed later", None, day) for day in ("2026-04-01", "2026-03-01")]
    orphans_df = replay_orphans(
        lake,
        frame(spark, TRANSACTIONS.raw.ddl, raw_rows),
        make_account_snapshots(spark, *snapshots),
        frame(spark, "account_id string", [("stored",)]),
    )
    assert collect_sorted_rows(orphans_df, "txn_id", "released_on") == [
        ("T2", "2026-03-01"),
        ("T3", None),
    ]


def test_row_is_late_when_ingest_lag_exceeds_seven_days(spark):
    rows = [
        make_txn(f"T{i}", "2026-01-01", "1.00", ingest_date="2026-01-08")
        for i in range(98)
    ]
    rows += [make_txn("late", "2026-01-01", "2.00", ingest_date="2026-01-09")]
    rows += [make_txn("latest", "2026-01-02", "4.00", ingest_date="2026-02-01")]
    assert collect_sorted_rows(
        stored.profile_late_arrivals(transactions(spark, rows))
    ) == [(2026, 1, 100, 3, "2026-02-01", 2, "6.00", 30, 8)]


def test_quality_checks_count_failures_independently(spark):
    rows = [
        make_txn("T1", "2026-01-01", "1.00"),
        make_txn("T1", "2026-02-01", "0.00", "FEE", category=""),
        make_txn("T2", "2024-12-31", "1.00", None, ingest_date="2024-12-30"),
        make_txn("T3", "2026-01-01", "1.00", account_id="unknown"),
    ]
    assert collect_sorted_rows(
        stored.run_checks(typed_layer(spark, rows)).drop("status")
    ) == [
        ("account_customer_known", 4, 1),
        ("investment_customer_known", 3, 1),
        ("txn_account_known", 4, 1),
        ("txn_after_opening", 4, 1),
        ("txn_amount_positive", 4, 1),
        ("txn_category_filled", 4, 1),
        ("txn_id_unique", 4, 2),
        ("txn_not_in_future", 4, 1),
        ("txn_type_known", 4, 2),
    ]


def test_customer_overview_does_not_double_count_balances_or_trades(spark):
    rows = [make_txn("T1", "2026-01-01", "1.00"), make_txn("T2", "2026-01-02", "2.00")]
    rows += [make_txn("T3", "2026-01-03", "4.00", "FEE", account_id="A2")]
    assert collect_sorted_rows(
        customers.build_customer_overview(typed_layer(spark, rows))
    ) == [
        (
            "C1",
            "Retail",
            2,
            "100.00",
            3,
            "3.00",
            "4.00",
            "2026-01-03",
            2,
            "4020000000.00",
        ),
        ("C2", None, 1, "-5.00", 0, "0.00", "0.00", None, 0, "0.00"),
    ]


def test_category_set_at_exactly_min_support_is_frequent(spark):
    baskets = {"01": "ABC", "02": "AAB", "03": "C", "04": "D"}
    rows = [
        make_txn(c, f"2026-{month}-01", "1.00", category=c)
        for month, categories in baskets.items()
        for c in categories
    ]
    rows += [make_txn("no debit", "2026-03-01", "1.00", "CREDIT", category="A")]
    itemsets_df = find_frequent_category_sets(
        make_fact_df(spark, *rows), Fraction(1, 2)
    )
    assert collect_sorted_rows(itemsets_df) == [(["A", "B"], 2, 0.5)]
