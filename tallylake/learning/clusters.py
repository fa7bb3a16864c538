"""Behavioural segmentation: k-means over each customer's distribution of debits by category."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    expr,
    from_json,
    inline,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tallylake.concurrency import run_concurrently
from tallylake.functions.money import is_debit
from tallylake.operators.joins import lookup
from tallylake.operators.running import with_row_number
from tallylake.sources.scratch import materialize


def cluster_customers_by_spend(
    fact: DataFrame, k: int = 5, num_runs: int = 4
) -> DataFrame:
    """Assign each customer with debits a ``cluster`` and the ``distance`` to its centroid.

    The lowest-cost model out of `num_runs` is used. Cluster IDs start at 0 and no cluster is empty;
    there are fewer than `k` only if there are fewer distinct category distributions.
    """
    shares = materialize(_compute_category_shares(fact))
    if shares.isEmpty():
        return shares.selectExpr(
            "customer_id", "txns", "0 AS cluster", "0.0D AS distance"
        )
    estimators = (
        KMeans(k=k, seed=seed, maxIter=50, tol=1e-3) for seed in range(num_runs)
    )
    models = run_concurrently(
        fact.sparkSession, *(partial(est.fit, shares) for est in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    assignments = _fill_empty_clusters(
        best_model.setPredictionCol("cluster").transform(shares), k
    )
    return _with_distance(assignments).select(
        "customer_id", "txns", "cluster", "distance"
    )


def _compute_category_shares(fact: DataFrame) -> DataFrame:
    """Compute each customer's debit shares by category, as a ``mix`` array and a sparse vector."""
    debits = fact.filter(is_debit() & col("category").isNotNull())
    counts = materialize(debits.groupBy("customer_id", "category").count())
    category_index = with_row_number(
        counts.select("category").distinct(), [], ["category"], "axis"
    )
    shares = "transform(sort_array(counts), c -> (c.axis - 1 AS axis, c.count / txns AS share))"
    vector = _sparse_vector(col("axis_total"), col("mix.axis"), col("mix.share"))
    return (
        lookup(counts, category_index, ["category"])
        .groupBy("customer_id", "axis_total")
        .agg(
            F.sum("count").alias("txns"),
            expr("collect_list(struct(axis, count)) AS counts"),
        )
        .withColumn("mix", expr(shares))
        .select("customer_id", "txns", "mix", vector.alias("features"))
    )


def _sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    # Parsing from JSON is the only way to build a sparse vector without leaving the JVM.
    fields = {"type": lit(0), "size": size, "indices": indices, "values": values}
    vector = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(vector)), schema)["vector"]


def _with_distance(assignments: DataFrame) -> DataFrame:
    """Compute each customer's Euclidean distance to the centroid of their cluster's members."""
    shares = assignments.select("customer_id", "txns", "cluster", inline("mix"))
    cluster_sizes = assignments.groupBy("cluster").agg(count("*").alias("members"))
    share_sums = shares.groupBy("cluster", "axis").agg(F.sum("share").alias("share"))
    centroids = lookup(share_sums, cluster_sizes, ["cluster"]).selectExpr(
        "cluster", "axis", "share / members AS mean"
    )
    centroid_stats = centroids.groupBy("cluster").agg(
        count("*").alias("axes"), expr("sum(mean * mean) AS length2")
    )
    # For dimensions missing from a customer's vector, the difference is the centroid value itself.
    missing_dims_sql = "if(count(*) = axes, 0, greatest(length2 - sum(mean * mean), 0))"
    return (
        lookup(
            shares, lookup(centroids, centroid_stats, ["cluster"]), ["cluster", "axis"]
        )
        .groupBy("customer_id", "txns", "cluster", "axes", "length2")
        .agg(expr(f"sqrt(sum(pow(share - mean, 2)) + {missing_dims_sql}) AS distance"))
    )


def _fill_empty_clusters(assignments: DataFrame, k: int) -> DataFrame:
    """Split heterogeneous clusters while there are fewer than `k`, then renumber contiguously."""
    while True:
        bounds = assignments.groupBy("cluster").agg(
            F.min("mix").alias("one"), F.max("mix").alias("other")
        )
        splittable = dict(bounds.selectExpr("cluster", "one != other").collect())
        if len(splittable) == k or not any(splittable.values()):
            position = array_position(lit(sorted(splittable)), col("cluster"))
            return assignments.withColumn("cluster", (position - 1).cast("int"))
        source_id = min(
            cluster_id for cluster_id, can_split in splittable.items() if can_split
        )
        should_move = (
            col("mix")
            == bounds.filter(col("cluster") == source_id).select("one").scalar()
        )
        new_cluster = when(should_move, max(splittable) + 1).otherwise(col("cluster"))
        assignments = materialize(assignments.withColumn("cluster", new_cluster))
