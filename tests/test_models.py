"""Tests for the ML models, using simple baselines on holdout data and synthetic cases."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from tallylake.learning.anomalies import score_anomalies
from tallylake.learning.categories import impute_categories
from tallylake.learning.clusters import cluster_customers_by_spend
from tallylake.learning.inactivity import score_inactivity
from tallylake.learning.merchants import recommend_merchants
from tallylake.queries.inputs import stored_transactions
from tallylake.queries.models import HOLDOUT_START_DATE
from tests.builders import frame, transactions, make_txn
from tests.comparison import parametrize_query, collect_sorted_rows

HOLDOUT_FILTER = f"txn_date >= '{HOLDOUT_START_DATE}'"


def make_debits_df(spark, ddl: str, rows):
    return frame(spark, ddl, rows).selectExpr("*", "'DEBIT' AS txn_type")


@parametrize_query("customer_spend_clusters")
def test_customers_are_assigned_to_nearest_centroid(answer):
    rows = answer.sql("FROM answer ORDER BY customer_id")
    customer_categories = answer.sql("""
        SELECT customer_id, list(category) FROM fact
        WHERE txn_type = 'DEBIT' AND category IS NOT NULL GROUP BY ALL ORDER BY customer_id
    """)
    assert [row[:2] for row in rows] == [
        (customer, len(txn_categories))
        for customer, txn_categories in customer_categories
    ]
    categories = sorted(
        {
            category
            for _, txn_categories in customer_categories
            for category in txn_categories
        }
    )
    features = np.array(
        [
            [txn_categories.count(c) / len(txn_categories) for c in categories]
            for _, txn_categories in customer_categories
        ]
    )
    clusters = np.array([row[2] for row in rows])
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [features[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), clusters]
    assert [row[3] for row in rows] == pytest.approx(assigned_distances, abs=1e-7)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.98


def test_cluster_count_does_not_exceed_distinct_feature_vectors(spark):
    debits = [
        ("C1", "Food"),
        ("C2", "Food"),
        ("C2", "Food"),
        ("C3", "Food"),
        ("C3", "Rent"),
    ]
    clusters_df = cluster_customers_by_spend(
        make_debits_df(spark, "customer_id string, category string", debits)
    )
    first, second, third = clusters_df.orderBy("customer_id").collect()
    assert first.cluster == second.cluster and {first.cluster, third.cluster} == {0, 1}
    assert first.distance == second.distance == third.distance == 0


@parametrize_query("predict_category")
def test_holdout_and_unlabeled_rows_get_label_from_training_set(answer):
    answer.assert_same(
        "SELECT txn_id, txn_date, category FROM answer",
        f"""SELECT txn_id, txn_date, category FROM stored_transactions
        WHERE {HOLDOUT_FILTER} OR category IS NULL""",
    )
    labels_sql = f"SELECT category FROM stored_transactions WHERE NOT {HOLDOUT_FILTER}"
    assert (
        answer.sql(
            f"FROM answer WHERE (predicted_category IN ({labels_sql})) IS NOT TRUE"
        )
        == []
    )


@parametrize_query("predict_category", "sample")
def test_category_holdout_accuracy_meets_merchant_mode_baseline(answer):
    [(accuracy, baseline)] = answer.sql(f"""
        WITH usual AS (
            SELECT merchant, mode(category) AS usual_category
            FROM stored_transactions WHERE NOT {HOLDOUT_FILTER} GROUP BY merchant
        )
        SELECT count_if(predicted_category = category) / count(*),
            count_if(usual_category = category) / count(*)
        FROM answer JOIN stored_transactions USING (txn_id, txn_date, category)
        LEFT JOIN usual USING (merchant)
    """)
    assert accuracy >= baseline - 0.01


def test_amount_disambiguates_categories_for_same_merchant(spark):
    train_rows = [make_txn(f"F{n}", "2026-01-01", "4.00") for n in range(30)]
    train_rows += [
        make_txn(f"R{n}", "2026-01-01", "900.00", category="Rent") for n in range(20)
    ]
    test_rows = [
        make_txn("large", "2026-05-01", "910.00", category="Misleading"),
        make_txn("small", "2026-01-01", "4.10", category=None),
        make_txn("unheard of", "2026-05-01", "55.00", None, merchant=None),
    ]
    predictions_df = impute_categories(
        transactions(spark, train_rows + test_rows), HOLDOUT_START_DATE
    )
    expected = [("large", "Rent"), ("small", "Food"), ("unheard of", "Food")]
    assert (
        collect_sorted_rows(predictions_df, "txn_id", "predicted_category") == expected
    )


@parametrize_query("predict_account_inactivity")
def test_inactivity_auc_meets_idle_days_baseline_within_tolerance(answer):
    answer.assert_same(
        "SELECT account_id, idle_days, inactive FROM answer WHERE score BETWEEN 0 AND 1",
        f"""SELECT account_id, DATE '{HOLDOUT_START_DATE}' - max(txn_date) FILTER (NOT {HOLDOUT_FILTER}),
            NOT bool_or({HOLDOUT_FILTER})
        FROM stored_transactions WHERE txn_date < '2026-07-01'
        GROUP BY account_id HAVING NOT bool_and({HOLDOUT_FILTER})""",
    )
    [(auc, baseline_auc)] = answer.sql("""
        SELECT avg(sign(a.score - b.score) + 1) / 2, avg(sign(a.idle_days - b.idle_days) + 1) / 2
        FROM answer a, answer b WHERE a.inactive AND NOT b.inactive
    """)
    assert auc >= baseline_auc - 0.05


def test_holdout_data_does_not_leak_into_inactivity_score(spark, export_dirs):
    transactions_df = stored_transactions(spark, export_dirs["sample"])
    training_cutoff = date(2026, 1, 1)
    scores_with_holdout, scores_without_holdout = (
        dict(
            collect_sorted_rows(
                score_inactivity(df, training_cutoff, HOLDOUT_START_DATE),
                "account_id",
                "score",
            )
        )
        for df in (transactions_df, transactions_df.filter(f"NOT {HOLDOUT_FILTER}"))
    )
    assert scores_with_holdout == pytest.approx(scores_without_holdout)


def test_inactivity_model_uses_all_features_with_only_two_accounts(spark, monkeypatch):
    feature_counts = []
    original_fit = LogisticRegression.fit
    monkeypatch.setattr(
        LogisticRegression,
        "fit",
        lambda *args: feature_counts.append(len(args[1].first().features))
        or original_fit(*args),
    )
    rows = [make_txn("T1", "2025-06-01", "1"), make_txn("T2", "2026-02-01", "1")]
    rows += [make_txn("T3", "2025-03-01", "1", account_id="A2")]
    scores_df = score_inactivity(
        transactions(spark, rows), date(2026, 1, 1), HOLDOUT_START_DATE
    )
    (_, active_score), (_, inactive_score) = collect_sorted_rows(
        scores_df, "account_id", "score"
    )
    assert feature_counts == [4] and active_score < inactive_score


def get_merchants_by_customer(answer, condition: str) -> dict[str, set[str]]:
    rows = answer.sql(f"""
        SELECT customer_id, list(merchant) FROM fact
        WHERE txn_type = 'DEBIT' AND merchant IS NOT NULL AND {condition} GROUP BY ALL
    """)
    return defaultdict(set, {customer: set(merchants) for customer, merchants in rows})


@parametrize_query("recommend_merchants")
def test_recommends_five_unseen_merchants_per_customer_when_available(answer):
    train_history = get_merchants_by_customer(answer, f"NOT {HOLDOUT_FILTER}")
    merchants = set().union(*train_history.values())
    recommendations = defaultdict(dict)
    for customer, rank, merchant in answer.sql("FROM answer"):
        recommendations[customer][merchant] = rank
    assert recommendations.keys() <= train_history.keys()
    for customer, seen in train_history.items():
        unseen = merchants - seen
        assert recommendations[customer].keys() <= unseen
        assert (
            sorted(recommendations[customer].values()) == [1, 2, 3, 4, 5][: len(unseen)]
        )


@parametrize_query("recommend_merchants", "sample")
def test_recommendation_hits_meet_popularity_baseline(answer):
    train_history = get_merchants_by_customer(answer, f"NOT {HOLDOUT_FILTER}")
    holdout_history = get_merchants_by_customer(answer, HOLDOUT_FILTER)
    customer_counts = Counter(
        merchant for seen in train_history.values() for merchant in seen
    )
    popular_merchants = sorted(
        customer_counts, key=lambda merchant: (-customer_counts[merchant], merchant)
    )
    baseline_hits = sum(
        len(
            holdout_history[customer].intersection(
                [m for m in popular_merchants if m not in seen][:5]
            )
        )
        for customer, seen in train_history.items()
    )
    recommendations = answer.sql("SELECT customer_id, merchant FROM answer")
    assert (
        sum(
            merchant in holdout_history[customer]
            for customer, merchant in recommendations
        )
        >= baseline_hits
    )


def test_recommends_merchants_used_by_similar_customers(spark):
    debits = [
        (f"sailor {n}", merchant, None)
        for n in range(20)
        for merchant in ("Marina", "Chandler")
    ]
    debits += [
        (f"reader {n}", merchant, None)
        for n in range(30)
        for merchant in ("Books", "Café")
    ]
    debits += [("new reader", "Books", None), ("new sailor", "Marina", None)]
    history_df = make_debits_df(
        spark, "customer_id string, merchant string, city string", debits
    )
    recommendations_df = recommend_merchants(history_df, count=1).filter(
        "customer_id LIKE 'new%'"
    )
    assert collect_sorted_rows(recommendations_df) == [
        ("new reader", 1, "Café"),
        ("new sailor", 1, "Chandler"),
    ]


def test_merchants_outside_customer_top_three_affect_recommendations(spark):
    merchants = {
        category: [f"{category} {n}" for n in range(12)]
        for category in ("sails", "books")
    }
    debits = [
        (f"{category}{n}", merchant)
        for category in merchants
        for n in range(9)
        for merchant in merchants[category]
    ]
    top_merchants = ["Bakery", "Baths", "Bus"] * 2
    debits += [
        (f"local {n}", merchant) for n in range(30) for merchant in top_merchants
    ]
    debits += [
        (f"new to {category}", merchant)
        for category in merchants
        for merchant in top_merchants + merchants[category][1:]
    ]
    history_df = make_debits_df(spark, "customer_id string, merchant string", debits)
    recommendations_df = recommend_merchants(
        history_df.selectExpr("*", "'Oslo' AS city"), count=1
    )
    expected = [("new to books", 1, "books 0"), ("new to sails", 1, "sails 0")]
    assert (
        collect_sorted_rows(recommendations_df.filter("customer_id LIKE 'new%'"))
        == expected
    )


@parametrize_query("learned_anomaly_scores")
def test_every_debit_gets_one_finite_anomaly_score(answer):
    answer.assert_same(
        "SELECT txn_id, txn_date FROM answer WHERE isfinite(score) AND score >= 0",
        "SELECT txn_id, txn_date FROM fact WHERE txn_type = 'DEBIT'",
    )


def test_injected_anomalies_score_highest_and_report_main_cause(spark):
    # An amount of 900 is normal for one customer but anomalous for the other.
    normal_rows = [
        (
            f"{customer} {n}",
            f"2025-{n % 12 + 1:02}-03",
            customer,
            "Food",
            "Shop",
            str(base_amount + n % 4),
        )
        for customer, base_amount in (("modest", 20), ("lavish", 900))
        for n in range(48)
    ]
    anomalous_rows = [
        ("amount", "2025-06-03", "modest", "Food", "Shop", "900"),
        ("merchant", "2025-06-03", "modest", "Food", "Casino", "20"),
        ("timing", "2025-06-28", "modest", "Food", "Shop", "20"),
    ]
    ddl = "txn_id string, txn_date date, customer_id string, category string, merchant string"
    scores_df = score_anomalies(
        make_debits_df(
            spark, f"{ddl}, amount decimal(12,2)", normal_rows + anomalous_rows
        )
    )
    ranked = scores_df.orderBy("score", ascending=False).collect()
    assert sorted((row.txn_id, row.main_cause) for row in ranked[:3]) == [
        (cause, cause) for cause, *_ in anomalous_rows
    ]
    assert math.isfinite(ranked[0].score) and ranked[2].score > 5 * ranked[3].score
