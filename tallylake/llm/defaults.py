"""Inputs and production settings shared by the predefined queries and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tallylake.llm import bpe, mixing, secret_scan
from tallylake.llm.starter_findings import generate_synthetic_findings
from tallylake.sources import files

BPE_MODEL = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(files.literal(f"{folder}/{name}.parquet"))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_bpe_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    return bpe.Vocabulary.from_file(resolve_tokenizer_path(BPE_MODEL, folder))


def compute_mixture_rates(docs: DataFrame, size: Column) -> DataFrame:
    """Compute sampling rates that preserve corpus size, assigning `SOURCE_WEIGHTS` round-robin."""
    sources = mixing.assign_weights_round_robin(
        mixing.compute_source_sizes(docs, size), SOURCE_WEIGHTS
    )
    return mixing.compute_sampling_rates(sources, max_rate=MAX_REPEATS)


def secret_scanner(spark: SparkSession) -> secret_scan.Scanner:
    return secret_scan.train(generate_synthetic_findings(spark))


def held_out(doc_id: str = "doc_id") -> Column:
    """Return whether a document is in the one-third holdout set used to evaluate the classifier."""
    return (crc32(col(doc_id).cast("string")) % 3).eqNullSafe(1)


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~held_out())
