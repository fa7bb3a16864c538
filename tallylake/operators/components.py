"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and no
step increases the edge count. Neighbourhoods are aggregated to their minimum, never collected, and
the joins are salted, so nodes can have arbitrarily high degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from tallylake.operators.joins import salted_lookup
from tallylake.sources.scratch import MaterializationChain


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its ``component``, given a two-column edge list.

    Isolated nodes and the smallest node of each component are omitted from the output.
    """
    src, dst = edges.columns
    checkpoints = MaterializationChain()
    current_edges = checkpoints.advance(
        edges.filter(col(src) != col(dst))
        .select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
        .distinct()
    )
    while not _has_converged(current_edges):
        current_edges = checkpoints.advance(
            _small_star(_large_star(current_edges), origin=current_edges)
        )
    return current_edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return (
        salted_lookup(edges, min_neighbours, ["low"], "left", spread_by=["high"])
        .select("high", coalesce("least", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame, origin: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = salted_lookup(
        edges, min_neighbours, ["high"], spread_by=["low"], origin=origin
    )
    return joined.select(new_high, "least").toDF("high", "low").distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lesser)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(has_lesser) AND count(*) > 1 AS tangled")
    )
    return nodes.filter("tangled").isEmpty()
