"""Query plan tests with auto-broadcast disabled and a third of the rows skewed to one account."""

import statistics
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallylake.learning import anomalies, categories, merchants
from tallylake.plans import marts, restatement
from tallylake.quality import faults, validation
from tallylake.reports import business, outliers, questions, spending
from tallylake.schemas import INVESTMENTS, TRANSACTIONS
from tallylake.settings import overridden
from tallylake.sizing import fits_broadcast
from tallylake.sources.scratch import materialize
from tests.comparison import get_physical_plan

ROWS, TASKS = 24_000, 16


@pytest.fixture(scope="module")
def fact(spark) -> DataFrame:
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", TASKS)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_key = "string(if(id % 3 = 0, 0, id % 1999))"
    df = session.range(ROWS, numPartitions=4).selectExpr(
        "string(id) AS txn_id",
        *(
            f"{skewed_key} AS {name}"
            for name in ("account_id", "customer_id", "merchant")
        ),
        "DATE '2026-01-01' + int(id % 31) AS txn_date",
        "CAST(if(id % 500 = 1, 9999, id % 97 + 1) AS decimal(12,2)) AS amount",
        *("'DEBIT' AS txn_type", "'Food' AS category", "'Retail' AS segment"),
        *(
            "'a.csv' AS source_file",
            "'2026-02-01' AS ingest_date",
            "2026 AS year",
            "1 AS month",
        ),
    )
    return materialize(df)


@pytest.fixture(scope="module")
def owners(fact) -> DataFrame:
    owners_df = fact.select("account_id", "customer_id", "segment").filter(
        "account_id != '7'"
    )
    return materialize(owners_df.distinct().coalesce(1))


def typed(fact: DataFrame) -> DataFrame:
    return fact.select(*TRANSACTIONS.typed.columns)


def assert_no_join_skew(joined_df: DataFrame) -> None:
    """Assert that no partition of the final join exceeds three times the median row count."""
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.max(F.hash("*")))
        .collect()
    )
    row_counts = [count for _, count, _ in partition_stats]
    assert len(row_counts) == TASKS and max(row_counts) <= 3 * statistics.median(
        row_counts
    )


@pytest.mark.parametrize("hot_account", ["0", "unknown", None])
def test_orphan_check_handles_account_skew(fact, owners, hot_account):
    raw_df = TRANSACTIONS.raw.conform(fact.replace("0", hot_account, "account_id"))
    assert_no_join_skew(validation.validate(TRANSACTIONS, raw_df, owners))


def test_orphan_check_handles_investor_skew(fact, owners):
    columns = (
        "txn_id",
        "customer_id",
        "category",
        "month",
        "amount",
        "txn_date",
        "ingest_date",
    )
    raw_df = INVESTMENTS.raw.conform(
        fact.select(*columns).toDF(*INVESTMENTS.raw.columns)
    )
    assert_no_join_skew(validation.validate(INVESTMENTS, raw_df, owners))


def test_restatement_handles_customer_skew(fact, owners):
    assert_no_join_skew(
        restatement.restated(
            fact, owners.selectExpr("customer_id", "'X' AS new_segment")
        )
    )


def test_anomaly_scoring_handles_customer_skew(fact):
    assert_no_join_skew(anomalies.score_anomalies(fact))


def test_category_prediction_handles_merchant_skew(fact):
    assert_no_join_skew(
        categories.predict(materialize(categories.train(fact)), typed(fact))
    )


def test_candidate_generation_handles_skew_when_all_customers_share_a_join_key(owners):
    customers_df = owners.selectExpr(
        "customer_id", "3L AS merchants_paid", "array(0L) AS circles"
    )
    ranking_df = owners.sparkSession.range(1, 50).selectExpr(
        "id * 0 AS circle", "string(id) AS merchant", "1 / id AS share", "id AS place"
    )
    assert_no_join_skew(merchants.generate_candidates(customers_df, ranking_df, 5))


@pytest.mark.parametrize(
    "report",
    [
        business.monthly_volume,
        business.mom_growth,
        marts.category_summary_monthly,
        marts.monthly_spend_by_customer,
        outliers.category_baselines,
    ],
    ids=lambda report: report.__name__,
)
def test_report_aggregates_transactions_before_join(fact, owners, report):
    plan_below_join = get_physical_plan(report(typed(fact), owners)).partition("Join")[
        2
    ]
    assert "partial_sum" in plan_below_join.partition("FileScan")[0]


def test_report_avoids_shuffling_transactions_when_few_accounts_lack_an_owner(
    fact, owners
):
    with overridden(fact.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        volume_df = business.monthly_volume(typed(fact), owners)
        assert not fits_broadcast(owners) and "SortMergeJoin" not in get_physical_plan(
            volume_df
        )
    assert volume_df.first().txns == ROWS - fact.filter("account_id = '7'").count()


@pytest.mark.parametrize("rule", [outliers.sigma_outliers, outliers.quartile_outliers])
def test_only_outliers_are_joined_to_their_customers(fact, owners, rule, monkeypatch):
    join_input_counts = []
    monkeypatch.setattr(
        outliers,
        "with_owner",
        lambda *args: join_input_counts.append(args[0].count())
        or marts.with_owner(*args),
    )
    rule(typed(fact), owners)
    assert join_input_counts == [ROWS // 500]


def test_outlier_query_shuffles_only_top_debits_per_partition(fact):
    fact.createOrReplaceTempView("fact_transactions")
    result_df = fact.sparkSession.sql(questions.read_query_sql("outlier_transactions"))
    plan_nodes = get_physical_plan(result_df, "formatted").split("\n\n")
    [shuffle_input] = [
        child
        for child, node in pairwise(plan_nodes)
        if ") Exchange\n" in node and "txn_id#" in node
    ]
    assert "WindowGroupLimit" in shuffle_input and "20, Partial" in shuffle_input
    tied_ids = sorted(str(number) for number in range(1, ROWS, 500))
    assert [row.txn_id for row in result_df.collect()] == tied_ids[:20]


def test_cube_does_not_expand_customer_rows_for_subtotals(fact, owners):
    cube_df = spending.build_spend_cube(typed(fact), owners)
    expand_nodes = [
        node for node in get_physical_plan(cube_df).splitlines() if "Expand" in node
    ]
    assert len(expand_nodes) == 1 and "customer_id" not in expand_nodes[0]
    assert cube_df.filter("level = 7").first().customers == owners.count()


def test_fault_scoring_shuffles_only_batch_and_labels(fact, owners):
    with overridden(fact.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        score_df = faults.score_fault_detection(typed(fact), owners)
        assert not fits_broadcast(owners)
        exchanges = get_physical_plan(score_df).split("Exchange hashpartitioning(")[1:]
    shuffle_keys = [exchange.partition("#")[0] for exchange in exchanges]
    assert shuffle_keys.count("txn_id") == 2 and not [
        key for key in shuffle_keys if "account_id" in key
    ]


def test_anomaly_scoring_does_not_shuffle_customer_stats_with_debits(fact):
    plan_nodes = get_physical_plan(anomalies.score_anomalies(fact), "formatted").split(
        "\n\n"
    )
    exchanges = [
        node for node in plan_nodes if ") Exchange\n" in node and "txn_id#" in node
    ]
    assert len(exchanges) == 2
    assert not [node for node in exchanges if "own_sum#" in node or "size#" in node]
