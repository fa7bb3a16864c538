"""Predefined corpus queries, each a function of ``(spark, folder)`` that applies one operator.

The folder holds Parquet tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, toxic), ``conversations`` (conv_id, turn, role, text) and ``embeddings`` (vec_id,
embedding). Every query processes its full table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lower,
    lpad,
    monotonically_increasing_id,
    sha2,
)

from tallylake.llm import (
    backoff,
    bpe,
    chat,
    defaults,
    kdtree,
    mixing,
    secret_scan,
    simhash,
    sketches,
    toxicity,
    unigram,
)
from tallylake.llm.columns import word_count
from tallylake.llm.defaults import read_table
from tallylake.sources.scratch import materialize


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's candidate secrets with their scores, and its redacted text."""
    docs = read_table(spark, folder, "documents")
    scanned_df = secret_scan.scan(docs, defaults.secret_scanner(spark))
    return scanned_df.select("doc_id", "n_secrets", "findings", "redacted")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram stupid-backoff model built from all other documents."""
    return backoff.compute_backoff_scores(read_table(spark, folder, "documents"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Build a training example from each participant's perspective of each conversation."""
    return chat.build_participant_examples(read_table(spark, folder, "conversations"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding by quantized inner product."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", kdtree.quantize("embedding").alias("vector"))
    return kdtree.top_k(
        kdtree.build_forest(vectors), vectors.filter("vec_id % 100 = 0"), 10
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document adds to the mixture, alongside its source's size and target."""
    docs = read_table(spark, folder, "documents")
    size = word_count("text").alias("size")
    row_id = monotonically_increasing_id().alias("row")
    sizes_df = materialize(docs.select(row_id, "doc_id", "source", size))
    rates = defaults.compute_mixture_rates(sizes_df, col("size"))
    sampled_df = (
        mixing.resample_sources(sizes_df, rates)
        .groupBy("row")
        .agg(F.sum("size").alias("taken"))
    )
    mixture_df = (
        mixing.with_copy_counts(sizes_df, rates)
        .join(sampled_df, "row", "left")
        .fillna({"taken": 0})
    )
    return mixture_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    return bpe.round_trip(
        docs, defaults.load_bpe_vocabulary(tokenizer_dir), packed=True
    ).select(
        "doc_id",
        expr("length(token_ids) div 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and apply both the default and per-language thresholds.

    Labels of ``held_out`` documents are excluded from training.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    return toxicity.classify_toxicity(
        docs, defaults.read_training_labels(spark, folder), keep_text=False
    ).select(
        "doc_id",
        defaults.held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded sketch and estimated number of distinct shingles."""
    sketches_df = sketches.compare_versions(read_table(spark, folder, "documents"), [])
    fingerprint = sketches.sketch_to_hex("sketch").alias("fingerprint")
    return sketches_df.select("doc_id", fingerprint, "distinct_shingles")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near duplicates."""
    clusters_df = simhash.cluster_near_duplicates(
        read_table(spark, folder, "documents")
    )
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document."""
    model_path = defaults.resolve_tokenizer_path(defaults.PIECE_MODEL, tokenizer_dir)
    counts_df = unigram.count_tokens(read_table(spark, folder, "documents"), model_path)
    return counts_df.select("doc_id", "n_tokens")
