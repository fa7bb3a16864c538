"""Mix sources to target weights by upsampling and downsampling their documents.

Sizes are summed per source, a budget is allocated by weight, and each source's target becomes a
sampling rate. A document is emitted ``floor(rate)`` times, plus once more with probability equal to
the rate's fractional part. Sampling is hash-based, so reruns and task retries are deterministic.

Only the per-source sums are shuffled, as long as the rates table is small enough to broadcast.
Otherwise the join is salted, and nothing assumes that the sources fit in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tallylake.llm.columns import pack_columns, unpack_columns
from tallylake.operators.joins import salted_lookup
from tallylake.operators.running import with_row_number, with_running_totals
from tallylake.sources.scratch import materialize


def compute_source_sizes(
    docs: DataFrame, size: Column, source_column: str = "source"
) -> DataFrame:
    """Sum ``source_size`` per ``source``. Null sources form one group; null sizes count as 0."""
    grouped = docs.groupBy(col(source_column).alias("source"))
    return materialize(
        grouped.agg(zeroifnull(F.sum(size)).cast("long").alias("source_size"))
    )


def assign_weights_by_name(
    sources: DataFrame, weights: Mapping[str, float], others: float = 0
) -> DataFrame:
    """Add each source's ``weight``. Unlisted sources, including null, default to `others`."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(w) for w in weights.values()])
    )
    weight = try_element_at(weight_map.cast("map<string,double>"), "source")
    return sources.withColumn("weight", coalesce(weight, lit(float(others))))


def assign_weights_round_robin(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign weights round-robin to the sources in code point order, nulls last."""
    ranked_df = with_row_number(sources, [], [asc_nulls_last("source")], "_rank")
    index = ((col("_rank") - 1) % len(weights)).cast("int")
    return ranked_df.select(
        *sources.columns, lit([float(w) for w in weights])[index].alias("weight")
    )


def compute_sampling_rates(
    sources: DataFrame, *, share: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Add each weighted source's ``target`` size and the sampling ``rate`` needed to reach it.

    A budget of `share` times the total size is allocated by weight. Each target is capped at
    `max_rate` times its source's size, and the excess is redistributed to the other sources up to
    their own caps. A source that is empty or has no positive weight gets a target and rate of 0.
    """
    if share < 0 or max_rate <= 0:
        raise ValueError("share must not be negative and max_rate must be positive")
    size = col("source_size")
    weight = greatest("weight", lit(0.0))
    max_target = size * float(max_rate)
    cumulative_df = with_running_totals(
        sources,
        [],
        [try_divide(size, weight).asc_nulls_last(), "source"],
        {"_size": size, "_weight": weight},
    )
    # Water-filling: sources hit their caps in this order. Each row computes the budget per unit of
    # weight if exactly the preceding sources are capped. Wrong splits underestimate, so use the max.
    remaining_budget = col("_size_total") * float(share) - (
        col("_size") - size
    ) * float(max_rate)
    budget_per_weight = try_divide(
        remaining_budget, col("_weight_total") - col("_weight") + weight
    )
    scale = (
        cumulative_df.filter(weight > 0).agg(F.max(budget_per_weight)).first()[0] or 0.0
    )
    target = least(max_target, weight * scale)
    rate = when(size > 0, least(target / size, lit(float(max_rate)))).otherwise(0.0)
    return materialize(sources.withColumns({"target": target, "rate": rate}))


def with_copy_counts(
    docs: DataFrame,
    rates: DataFrame,
    *,
    source_column: str = "source",
    draw_by: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add each row's number of ``copies`` in the mixture, plus its ``source_size`` and ``target``.

    Rows with the same source and `draw_by` values (null-safe) get the same count; include the text
    column if ids may be missing. Sources missing from `rates` get zero copies. The three output
    columns overwrite existing columns of the same names.
    """
    packed_df = pack_columns(
        docs, source=col(source_column), draw=xxhash64(lit(seed), *draw_by)
    )
    lookup_df = rates.select("source", "source_size", "target", "rate")
    joined_df = salted_lookup(
        packed_df, lookup_df, ["source"], "left", spread_by=["draw"]
    )
    rate = zeroifnull("rate")
    uniform = shiftrightunsigned("draw", 11) / float(1 << 53)
    copies = floor(rate) + (uniform < rate - floor(rate)).cast("long")
    return unpack_columns(
        joined_df, source_size=col("source_size"), target=col("target"), copies=copies
    )


def resample_sources(
    docs: DataFrame,
    rates: DataFrame,
    *,
    source_column: str = "source",
    draw_by: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Build the mixture by emitting each row, unchanged, once per copy from `with_copy_counts`."""
    keys = {f"key_{i}": col(name) for i, name in enumerate(draw_by)}
    packed_df = pack_columns(docs, source=col(source_column), **keys)
    counts_df = with_copy_counts(packed_df, rates, draw_by=list(keys), seed=seed)
    repeats = explode(array_repeat(lit(True), col("copies").cast("int")))
    return unpack_columns(counts_df.select("row", repeats))
