"""Tests for generic operators against Python reference results and under data skew."""

import math
from fractions import Fraction
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, min_by, ntile, spark_partition_id

from tallylake.operators import joins
from tallylake.operators.components import connected_components
from tallylake.operators.dedupe import deduplicate_by_key, sort_key
from tallylake.operators.running import (
    exact_quantiles,
    with_row_number,
    with_running_totals,
    with_ntile,
)
from tests.builders import frame
from tests.comparison import in_order, get_physical_plan, collect_sorted_rows


@pytest.fixture
def hot_rows(spark):
    """Return 60,000 rows, a third sharing one key, with session thresholds scaled down to match."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(60_000, numPartitions=12)
    return df.selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5000) AS key", "md5(string(id)) AS load"
    )


def get_max_task_size(df) -> int:
    partition_stats = (
        df.groupBy(spark_partition_id()).agg(count("*"), F.max("load")).collect()
    )
    return max(row_count for _, row_count, _ in partition_stats)


DUPLICATE_ROWS = [
    ("a", None, 1),
    ("a", "z", 2),
    ("a", "Z", 3),
    (None, "y", 4),
    (None, "x", 5),
]
# The second string sorts before the first in UTF-8 but after it in UTF-16.
DUPLICATE_ROWS += [("b", "😀", 6), ("b", "Ａ", 7), ("c", None, 8)]


def test_deduplicate_keeps_first_row_in_byte_order_with_nulls_last(spark):
    df = frame(spark, "id string, text string, n int", DUPLICATE_ROWS).repartition(4)
    expected = [("a", 3), ("b", 7), ("c", 8), (None, 5)]
    assert (
        collect_sorted_rows(deduplicate_by_key(df, ["id"], ["text"]), "id", "n")
        == expected
    )
    assert (
        collect_sorted_rows(df.groupBy("id").agg(min_by("n", sort_key([col("text")]))))
        == expected
    )


def test_deduplicate_drops_duplicates_before_shuffle(hot_rows):
    pre_shuffle_plan = get_physical_plan(
        deduplicate_by_key(hot_rows, ["key"], ["id"])
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_null_keys_never_match_and_duplicate_keys_do_not_fan_out(request, session):
    spark = request.getfixturevalue(session)
    df = frame(spark, "id string", [("a",), ("A",), (None,)])
    lookup_df = frame(spark, "id string", [("a",), ("a",), (None,)])
    flagged_df = joins.flag_matched_keys(df, lookup_df, "id", "known")
    assert collect_sorted_rows(flagged_df) == [("A", False), ("a", True), (None, False)]


def test_lookup_is_broadcast_only_when_its_inputs_are_small(spark):
    df = spark.range(10**9)
    small_df, large_df = (
        spark.range(n).join(spark.range(5000), "id") for n in (5000, 10**8)
    )
    assert "SortMergeJoin" not in get_physical_plan(joins.lookup(df, small_df, ["id"]))
    assert "SortMergeJoin" in get_physical_plan(joins.lookup(df, large_df, ["id"]))


def test_lookup_splits_skewed_key_when_joining_to_aggregate(hot_rows):
    joined_df = joins.lookup(hot_rows, hot_rows.groupBy("key").count(), ["key"])
    assert joined_df.count() == 60_000
    assert get_max_task_size(joined_df) < 6_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_lookup(shuffling_spark, how):
    keys = ["hot"] * 40 + ["unlisted"] * 20 + [None] * 20 + ["rare"]
    df = frame(shuffling_spark, "n int, key string", enumerate(keys))
    lookup_rows = enumerate(["hot", "rare", None, "unused"])
    lookup_df = frame(shuffling_spark, "value int, key string", lookup_rows)
    salted_df = joins.salted_lookup(df, lookup_df, ["key"], how, spread_by=["n"])
    assert "_salt" in get_physical_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        joins.lookup(df, lookup_df, ["key"], how)
    )


def test_salted_lookup_splits_skewed_key_without_aqe(hot_rows):
    hot_rows.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    lookup_df = hot_rows.select("key").distinct()
    assert get_max_task_size(joins.lookup(hot_rows, lookup_df, ["key"])) > 20_000
    assert (
        get_max_task_size(
            joins.salted_lookup(hot_rows, lookup_df, ["key"], spread_by=["id"])
        )
        < 4_000
    )


def test_salted_lookup_rejects_mismatched_join_key_types(hot_rows):
    with pytest.raises(TypeError, match="same types"):
        joins.salted_lookup(
            hot_rows, hot_rows.selectExpr("int(key)"), ["key"], spread_by=["id"]
        )


def test_prefilter_is_skipped_when_key_count_exceeds_capacity(spark):
    df = spark.range(100)
    keys_df = spark.range(95, 200)
    assert collect_sorted_rows(joins.prefilter_by_keys(df, keys_df, ["id"], 105)) == [
        (n,) for n in range(95, 100)
    ]
    assert joins.prefilter_by_keys(df, keys_df, ["id"], joins.SIEVE_CAPACITY + 1) is df


def test_running_totals_match_python_cumulative_sums(shuffling_spark):
    rng = Random(3)
    groups = ["hot"] * 6 + ["a", "z", None]
    rows = in_order(
        (rng.choice(groups), n, rng.choice([None, -5, 1, 9])) for n in range(200)
    )
    expected = []
    for _, group_rows in groupby(rows, key=lambda row: row[0]):
        group_rows = list(group_rows)
        sums = list(accumulate(value or 0 for *_, value in group_rows))
        expected += [
            (*row, running_total, sums[-1])
            for row, running_total in zip(group_rows, sums)
        ]
    df = frame(shuffling_spark, "name string, n int, value int", rows)
    assert (
        collect_sorted_rows(
            with_running_totals(df, ["name"], ["n"], {"sum": col("value")})
        )
        == expected
    )


def test_row_number_distributes_skewed_group_across_tasks(hot_rows):
    numbered_df = with_row_number(hot_rows, ["key"], ["id"], "place")
    assert numbered_df.filter("key = 0").select("place").distinct().count() == 20_008
    assert get_max_task_size(numbered_df) < 6_000


def test_with_ntile_matches_builtin_ntile_across_group_sizes(shuffling_spark):
    rows = [(size, n) for size in (1, 3, 9, 10, 11, 19, 20, 127) for n in range(size)]
    df = frame(shuffling_spark, "size int, n int", rows)
    builtin_ntile = ntile(10).over(Window.partitionBy("size").orderBy(desc("n")))
    result_df = with_ntile(df, ["size"], [desc("n")], 10, "tile")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        df.withColumn("tile", builtin_ntile)
    )


def test_exact_quantiles_use_nearest_rank_method(shuffling_spark):
    rng = Random(4)
    groups = {
        size: sorted(rng.choices(range(30), k=size)) for size in (1, 2, 4, 5, 101)
    }
    probabilities = {"q1": Fraction(1, 4), "q3": Fraction(3, 4), "top": Fraction(1)}
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    df = frame(shuffling_spark, "size int, value int", rows)
    assert collect_sorted_rows(
        exact_quantiles(df, ["size"], "value", probabilities)
    ) == [
        (
            size,
            *(
                values[math.ceil(probability * size) - 1]
                for probability in probabilities.values()
            ),
        )
        for size, values in groups.items()
    ]


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = Random(5).sample(range(100), 100)
    star = [(250, leaf) for leaf in range(200, 300)]
    cycle = [(401, 402), (402, 400), (400, 401), (401, 400)]
    edges_df = frame(
        spark, "a int, b int", [*zip(chain, chain[1:]), *star, *cycle, (500, 500)]
    )
    non_root_nodes = [*range(1, 100), *range(201, 300), 401, 402]
    assert collect_sorted_rows(connected_components(edges_df)) == [
        (n, n // 100 * 100) for n in non_root_nodes
    ]
