"""Turn raw documents into training tokens: filter, deduplicate, redact, resample and tokenize.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the
corpus tables, and receives the full output of the previous stage. All but the last preserve their
input columns, including any extras. Every stage accepts nulls, empty texts, duplicate rows and
empty tables; each operator documents how it handles them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tallylake.llm import bpe, defaults, mixing, secret_scan, simhash, toxicity
from tallylake.llm.columns import sanitize_text, word_count
from tallylake.sources.scratch import MaterializationChain, released_afterwards


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above their language's threshold."""
    return toxicity.drop_toxic(docs, defaults.read_training_labels(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per SimHash cluster. Null and zero-word texts share one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``, which is null for a null text."""
    redacted = secret_scan.redact(docs, defaults.secret_scanner(spark))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Duplicated rows keep their ID."""
    return mixing.resample_sources(
        docs, defaults.compute_mixture_rates(docs, word_count("text"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as BPE token IDs and flag whether it round-trips. Null texts have no IDs."""
    return bpe.round_trip(docs, defaults.load_bpe_vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == sanitize_text("text")).alias("round_trip"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and read back by the
    next stage, so losing an executor only reruns tasks of the current stage.
    """
    docs = defaults.read_table(spark, sf_dir, "documents")
    chain = MaterializationChain()
    for _, stage in STAGES:
        with released_afterwards():
            docs = chain.advance(stage(spark, docs, sf_dir))
    return docs
