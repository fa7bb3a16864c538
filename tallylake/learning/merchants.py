"""Recommend new merchants based on the payments of similar customers.

Each customer belongs to three communities (the ``circle`` column): a preference cluster, their
city, and the global population. Preference clusters are detected by label propagation on the
bipartite customer-merchant graph, so every merchant in a payment history contributes. Each
community ranks merchants by the share of its members who pay them, and a merchant's score for a
customer is the maximum share across their communities. The cost is linear in the number of
payments, as there are no pairwise comparisons between customers or between merchants.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    desc,
    explode,
    floor,
    isnull,
    least,
    length,
    lit,
    sequence,
    shiftright,
    sqrt,
    when,
    xxhash64,
)

from tallylake.functions.money import is_debit
from tallylake.operators.dedupe import sort_optimized_keys, top_per_group
from tallylake.operators.joins import salted_lookup
from tallylake.operators.running import with_row_number
from tallylake.sizing import get_shuffle_partitions
from tallylake.sources.scratch import MaterializationChain, materialize

# Smoothing prior for small communities: each gets this many pseudo-members with the global shares.
PRIOR_MEMBERS = 10

# A community id is the hash of its seed merchant, the hash of its city, or this constant.
_GLOBAL_COMMUNITY = 0
_MAX_PAGE_SIZE = 1 << 16
# The side of the graph that is updated in each propagation step, from the other side's labels.
_PROPAGATION_STEPS = ("customer_id", "merchant", "customer_id")


def recommend_merchants(fact: DataFrame, count: int = 5) -> DataFrame:
    """Return each paying customer's top `count` merchants, excluding those already paid.

    The result is exact. For a customer who has paid n merchants, at most n are excluded from a
    community's ranking, so their top merchants are within the first n + `count` of one of their
    communities.
    """
    city_community = when(col("city").isNotNull(), xxhash64(lit("city"), "city"))
    edges = materialize(
        fact.filter(is_debit() & col("merchant").isNotNull())
        .groupBy("customer_id", "merchant")
        .agg(F.count("*").alias("payments"), F.max(city_community).alias("city_circle"))
    )
    customers = materialize(_assign_communities(edges))
    rankings = materialize(_rank_merchants(edges, customers))

    already_paid = edges.select("customer_id", "merchant", lit(None).alias("share"))
    candidates = (
        generate_candidates(customers, rankings, count)
        .unionByName(already_paid)
        .groupBy("customer_id", "merchant")
        .agg(F.max("share").alias("score"), bool_or(isnull("share")).alias("is_paid"))
        .filter("NOT is_paid")
    )
    top_n = top_per_group(
        candidates,
        sort_optimized_keys(["customer_id"]),
        [desc("score"), "merchant"],
        count,
    )
    return top_n.select("customer_id", "position", "merchant")


def generate_candidates(
    customers: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Return enough of each community's top merchants to include `count` new ones per member.

    Rankings are split into pages whose size doubles up to a limit, so even a long payment history
    needs few pages. The first pages are hot keys shared by all customers, so the join is salted.
    """
    max_rank = col("merchants_paid") + count
    # Repartition explicitly: Spark's size estimates ignore the join fan-out and give too few tasks.
    customer_pages = (
        customers.repartition(
            get_shuffle_partitions(customers.sparkSession), "customer_id"
        )
        .withColumn("circle", explode("circles"))
        .withColumn("page", explode(sequence(lit(0), _page_for_rank(max_rank))))
    )
    pages = rankings.withColumn("page", _page_for_rank(col("place")))
    in_range = col("place") <= max_rank
    join_keys = ["circle", "page"]
    candidates = salted_lookup(
        customer_pages, pages, join_keys, where=in_range, spread_by=["customer_id"]
    )
    return candidates.select("customer_id", "merchant", "share")


def _page_for_rank(rank: Column) -> Column:
    doublings = length(F.bin(shiftright(least(rank, lit(_MAX_PAGE_SIZE - 1)), 3))) - 1
    return (doublings + floor(rank / _MAX_PAGE_SIZE)).cast("int")


def _assign_communities(edges: DataFrame) -> DataFrame:
    """Return each customer's community ids (``circles``) and distinct merchant count."""
    customers = edges.groupBy("customer_id").agg(
        F.count("*").alias("merchants_paid"), F.max("city_circle").alias("city_circle")
    )
    communities = array_compact(array("taste", "city_circle", lit(_GLOBAL_COMMUNITY)))
    return customers.join(_propagate_labels(edges), "customer_id").select(
        "customer_id", "merchants_paid", communities.alias("circles")
    )


def _propagate_labels(edges: DataFrame) -> DataFrame:
    """Assign each customer a preference cluster (``taste``) by label propagation.

    Every merchant starts with its own label, then customers and merchants are updated alternately.
    A node takes the label with the highest edge weight (payment count) divided by the square root
    of the label's total weight. Without this normalization, the largest cluster would absorb the
    others.
    """
    labels = edges.select("merchant", xxhash64("merchant").alias("taste")).distinct()
    chain = MaterializationChain()
    for node_column in _PROPAGATION_STEPS:
        labeled_edges = salted_lookup(
            edges, labels, labels.columns[:1], spread_by=[node_column]
        )
        weights = chain.advance(
            labeled_edges.groupBy(node_column, "taste").agg(
                F.sum("payments").alias("tie")
            )
        )
        label_totals = weights.groupBy("taste").agg(F.sum("tie").alias("size"))
        candidates = salted_lookup(
            weights, label_totals, ["taste"], spread_by=[node_column]
        )
        order_by = [(col("tie") / sqrt("size")).desc(), "taste"]
        top_labels = top_per_group(
            candidates, sort_optimized_keys([node_column]), order_by, 1
        )
        labels = top_labels.select(node_column, "taste")
    return labels


def _rank_merchants(edges: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank each community's merchants by smoothed ``share``; ``place`` is the 1-based rank."""
    community = explode("circles").alias("circle")
    total_customers = customers.agg(F.count("*")).scalar()
    sizes = (
        customers.select(community).groupBy("circle").agg(F.count("*").alias("size"))
    )
    global_shares = edges.groupBy("merchant").count()
    global_shares = global_shares.select(
        "merchant", (col("count") / total_customers).alias("reach")
    )
    payer_counts = materialize(
        salted_lookup(edges, customers, ["customer_id"], spread_by=["merchant"])
        .select(community, "merchant")
        .groupBy("circle", "merchant")
        .count()
    )
    lookup = partial(
        salted_lookup, spread_by=["circle", "merchant"], origin=payer_counts
    )
    share = (col("count") + PRIOR_MEMBERS * col("reach")) / (
        col("size") + PRIOR_MEMBERS
    )
    shares = lookup(
        lookup(payer_counts, sizes, ["circle"]), global_shares, ["merchant"]
    ).select("circle", "merchant", share.alias("share"))
    ranked = with_row_number(shares, ["circle"], [desc("share"), "merchant"], "place")
    return ranked.drop("place_total")
