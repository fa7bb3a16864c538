"""Score documents for toxicity with a convolutional classifier and apply per-language thresholds.

The classifier is trained on a bounded sample of labelled texts and then applied to each full text
without a shuffle. The text is its only input. Since its confidence varies by language, each
language's threshold is adjusted from the default as far as its labelled documents justify.

Labels are a table of ``doc_id`` and ``toxic``. Rows with a null id or label are ignored, any nonzero
label means toxic, and a document with conflicting labels is treated as toxic.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    first,
    floor,
    least,
    lit,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tallylake.llm import convnet
from tallylake.llm.batches import to_list_array, limit_arrow_batch_size, tokenize_texts
from tallylake.llm.columns import pack_columns, sanitize_text, unpack_columns
from tallylake.operators.joins import salted_lookup
from tallylake.sources.scratch import materialize, staged

DEFAULT_THRESHOLD = 0.7
_THRESHOLD_STEPS = 100
# An F1 gain equivalent to one example offsets the penalty for this many steps from the default.
_STEPS_PER_EXAMPLE = 20


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_toxic: int = 4_000,
    max_clean: int = 12_000,
    max_words: int = 8_000_000,
) -> convnet.ConvNet:
    """Fit the classifier to a sample of the labelled ``doc_id`` and ``text`` rows.

    Sampling is hash-based and deterministic. The sample is limited to `max_toxic` toxic documents,
    `max_clean` clean documents and `max_words` words in total. Texts longer than a tenth of
    `max_words` are excluded, and identical texts are deduplicated. If there are no labelled
    documents, every text scores 0.5.
    """

    @arrow_udf("array<int>")
    def hash_to_buckets(texts: pa.Array) -> pa.Array:
        tokens = tokenize_texts(texts)
        return to_list_array(
            convnet.hash_words(tokens.vocabulary)[tokens.ids].ravel(),
            2 * tokens.lengths,
        )

    limit_arrow_batch_size(docs.sparkSession)
    ordered_labels = _deduplicate_labels(labels).orderBy(xxhash64("doc_id"), "doc_id")
    sampled_labels = ordered_labels.filter("toxic").limit(max_toxic)
    sampled_labels = sampled_labels.union(
        ordered_labels.filter("NOT toxic").limit(max_clean)
    )
    features = (
        docs.select("doc_id", sanitize_text("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            xxhash64("text").alias("draw"),
            "toxic",
            hash_to_buckets("text").alias("buckets"),
        )
    )
    with staged(features) as staged_features:
        sample = _sample_within_budget(
            staged_features, max_toxic + max_clean, max_words
        )
    # Build views of the collected rows, sorted so their order is independent of task scheduling.
    order = np.argsort(sample["draw"].to_numpy()).tolist()
    examples = [sample["buckets"][i].values.to_numpy().reshape(-1, 2) for i in order]
    return convnet.fit(examples, sample["toxic"].to_numpy()[order])


def score(
    docs: DataFrame, model: convnet.ConvNet, text_column: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for each full text, replacing any column of that name.

    Null texts are scored as empty strings, and identical texts get identical scores.
    """

    @arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("score", predict_toxicity(sanitize_text(text_column)))


def calibrate_thresholds(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Select a ``threshold`` per labelled ``lang``, in steps of 0.01, using all its labelled rows.

    The objective is F1 times the size of the minority class, minus a penalty for the distance from
    `DEFAULT_THRESHOLD`. With few labels, the threshold moves only for a clear gain; with many, it
    maximizes F1; with only one class, it stays at the default. Ties go to the threshold closest to
    the default, then to the lowest. A null ``lang`` is treated as its own language.
    """
    score_bin = least(floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1))
    histogram = (
        scored.select("doc_id", "lang", score_bin.alias("step"))
        .join(_deduplicate_labels(labels), "doc_id")
        .groupBy("lang", "step")
        .agg(count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean"))
    )
    predicted_toxic = (col("step") >= col("cut")).cast("long")
    candidates = (
        histogram.withColumn(
            "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "cut")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.sum(predicted_toxic * col("toxic")).alias("caught"),
            F.sum(predicted_toxic * col("clean")).alias("wronged"),
        )
    )
    f1 = expr("2 * caught / greatest(toxic + caught + wronged, 1)")
    distance = F.abs(col("cut") - round(DEFAULT_THRESHOLD * _THRESHOLD_STEPS))
    objective = f1 * least("toxic", "clean") - distance / _STEPS_PER_EXAMPLE
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(objective.desc(), distance, "cut")
    )
    best = candidates.withColumn("place", rank).filter("place = 1")
    return materialize(
        best.select("lang", (col("cut") / _THRESHOLD_STEPS).alias("threshold"))
    )


def apply_thresholds(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the per-language ``threshold`` and flag rows that score at or above it as ``rejected``."""
    keyed = pack_columns(
        scored, lang=col("lang"), score=col("score"), doc_id=col("doc_id")
    )
    joined = salted_lookup(
        keyed, thresholds, ["lang"], "left", spread_by=["doc_id", "score"]
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return unpack_columns(
        joined, threshold=threshold, rejected=col("score") >= threshold
    )


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, *, keep_text: bool = True
) -> DataFrame:
    """Train and calibrate a classifier, adding ``score``, ``threshold`` and ``rejected`` to each row.

    Each text is scored once and never shuffled. The scored rows are materialized in a scratch table
    while the thresholds are calibrated; that table is much smaller with ``keep_text=False``.
    """
    scored = score(docs, train(docs, labels))
    scored = materialize(scored if keep_text else scored.drop("text"))
    return apply_thresholds(scored, calibrate_thresholds(scored, labels))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows not rejected by `classify_toxicity`, unchanged. Ids need not be unique."""
    packed = pack_columns(
        docs, **{name: col(name) for name in ("doc_id", "lang", "text")}
    )
    return unpack_columns(
        classify_toxicity(packed, labels, keep_text=False).filter("NOT rejected")
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("boolean").alias("toxic")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(bool_or("toxic").alias("toxic"))


def _sample_within_budget(
    features: DataFrame, max_texts: int, max_words: int
) -> pa.Table:
    """Collect the distinct texts with the smallest hashes, up to `max_texts` and `max_words`."""
    word_count = size("buckets") / 2
    eligible = features.filter(word_count <= max_words / 10).withColumn(
        "words", word_count
    )
    sizes = (
        eligible.select("draw", "words")
        .distinct()
        .orderBy("draw")
        .limit(max_texts)
        .toArrow()
    )
    sampled_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["words"].to_numpy()) <= max_words
    ]
    in_sample = (
        col("draw") <= int(sampled_hashes[-1]) if len(sampled_hashes) else lit(False)
    )
    grouped = eligible.filter(in_sample).groupBy("draw")
    sample = grouped.agg(
        bool_or("toxic").alias("toxic"), first("buckets").alias("buckets")
    )
    return sample.toArrow()
