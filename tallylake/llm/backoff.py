"""Score documents under a stupid-backoff n-gram model (Brants et al. 2007) using distributed joins.

For each n-gram order, the documents are exploded into hashed n-grams, which are aggregated into a
hash-partitioned count table and then joined back to it. Each word is scored from the counts of all
orders, and the scores are summed per document. The full model is never broadcast or loaded into a
single task.

With one row per n-gram, row overhead would exceed the payload. Instead, documents are grouped into
*blocks* of one Arrow batch, and a block's n-grams in the same hash *shard* are stored as arrays in
one row. Each block is pre-aggregated to distinct n-grams and their counts. The most frequent
n-grams still occur in every block, so each shard is aggregated incrementally and joined to one
bucket of blocks (a *lot*) at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    try_divide,
)

from tallylake.llm.batches import (
    to_list_array,
    limit_arrow_batch_size,
    flatten_lists,
    hash_strings,
    lengths_to_offsets,
    tokenize_texts,
)
from tallylake.llm.columns import sanitize_text
from tallylake.settings import overridden
from tallylake.sizing import get_shuffle_partitions
from tallylake.sources.scratch import materialize

_KEY_RANGE = 1 << 63
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BLOCKS_PER_LOT = 1 << 18
# Reuse one shuffle by shard for the count and the join, and clean it up before the next order.
_SEQUENTIAL_SHUFFLE_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
# Rows can be megabytes in size, and Spark decodes up to 4,096 rows of a row group at once. Flush
# row groups at 4 MiB, before the first page fills, so the limit applies to the decoded size.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def compute_backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    *,
    order: int = 3,
    backoff: float = 0.4,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_ngrams: int = 1_000_000,
) -> DataFrame:
    """Score every row of `docs` against the n-gram counts of all of `corpus`.

    Without a corpus, scoring is leave-one-out: each document's own n-grams are subtracted from the
    counts, as it would otherwise never need to back off.

    Words are lower-cased runs of letters and digits. A word's score is the count of the longest
    known n-gram ending in it, divided by the count of that n-gram's context, times `backoff` for
    each context word dropped. Context never crosses document boundaries. Unigram counts are divided
    by the corpus word count (at least 1); an unknown word backs off once more, to a count of 1.

    Columns: ``doc_id``; ``n_words``; ``log10_score``, the sum over the words; ``perplexity``; and
    ``matched``, how many words were unknown and how many were scored by 1-grams, 2-grams and so on.
    A text that is null or has no words has score 0 and a null perplexity. Duplicate rows and rows
    with a duplicate or null integer id are scored as separate documents. Other columns are ignored.

    `shard_ngrams` is the approximate limit on n-grams in a task's memory; it never affects scores.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be positive and backoff within (0, 1]")
    spark = docs.sparkSession
    leave_one_out = corpus is None
    limit_arrow_batch_size(spark)
    blocks = _tokenize_into_blocks(
        docs.select(col(id_column).cast("long"), sanitize_text(text_column))
    )
    corpus_blocks = blocks
    if not leave_one_out:
        corpus_blocks = _tokenize_into_blocks(
            corpus.select(lit(None).cast("long"), sanitize_text(text_column))
        )
    corpus_words = _count_words(corpus_blocks)
    max_words = (
        corpus_words if leave_one_out else max(corpus_words, _count_words(blocks))
    )
    shards = max(2 * get_shuffle_partitions(spark), math.ceil(max_words / shard_ngrams))
    lots = max(1, math.ceil(blocks.count() / _BLOCKS_PER_LOT))

    counts_by_order = []
    for n in range(1, order + 1):
        ngrams = _extract_ngrams(blocks, n, shards)
        # Leave-one-out can prune singleton n-grams, as they occur in no other document.
        table = (
            _count_ngrams(ngrams, 2)
            if leave_one_out
            else _count_ngrams(_extract_ngrams(corpus_blocks, n, shards), 1)
        )
        with overridden(spark, _SEQUENTIAL_SHUFFLE_CONF):
            joined = _join_ngram_counts(ngrams, table, lots).withColumn("n", lit(n))
            counts_by_order.append(materialize(joined, _SMALL_ROW_GROUP_OPTIONS))

    def sum_scores(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _sum_scores(block, counts, order, backoff, corpus_words, leave_one_out)

    counts = reduce(DataFrame.unionByName, counts_by_order).groupBy("block")
    schema = "doc_id long, n_words long, log10_score double, matched array<long>"
    scores = blocks.groupBy("block").cogroup(counts).applyInArrow(sum_scores, schema)
    perplexity = F.pow(10.0, -try_divide("log10_score", "n_words")).alias("perplexity")
    return scores.select("doc_id", "n_words", "log10_score", perplexity, "matched")


def _tokenize_into_blocks(docs: DataFrame) -> DataFrame:
    """Tokenize the texts once, materializing the blocks so their ids stay stable downstream."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokenized = tokenize_texts(batch["text"])
            columns = {
                "doc_ids": batch["doc_id"],
                "lengths": tokenized.lengths.astype(np.int64),
                "words": tokenized.ids,
                "hashes": hash_strings(tokenized.vocabulary).view(np.int64),
            }
            yield pa.record_batch(
                {name: to_list_array(v, [len(v)]) for name, v in columns.items()}
            )

    schema = (
        "doc_ids array<long>, lengths array<long>, words array<int>, hashes array<long>"
    )
    blocks = docs.toDF("doc_id", "text").mapInArrow(tokenize_batches, schema)
    with_ids = blocks.withColumn("block", monotonically_increasing_id())
    return materialize(
        with_ids, _SMALL_ROW_GROUP_OPTIONS | {"parquet.block.row.count.limit": 1}
    )


def _count_words(blocks: DataFrame) -> int:
    return blocks.select(explode("lengths").alias("n")).agg(F.sum("n")).first()[0] or 0


def _extract_ngrams(blocks: DataFrame, n: int, shards: int) -> DataFrame:
    """Return each block's sorted distinct n-gram hashes and local counts, sharded by hash range."""

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            keys, counts = np.unique(_hash_ngrams(block, n)[0], return_counts=True)
            shard_ids, sizes = np.unique(
                keys // (_KEY_RANGE // shards + 1), return_counts=True
            )
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "block": np.full(len(shard_ids), block["block"][0].as_py()),
                    "keys": to_list_array(keys, sizes),
                    "counts": to_list_array(counts.astype(np.int32), sizes),
                }
            )

    schema = "shard long, block long, keys array<long>, counts array<int>"
    return blocks.mapInArrow(explode_blocks, schema).repartition("shard")


def _count_ngrams(ngrams: DataFrame, min_count: int) -> DataFrame:
    """Build the per-shard count table of n-grams that occur at least `min_count` times overall."""

    def count_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = []
        for batch in batches:
            columns = {
                "key": flatten_lists(batch["keys"]),
                "count": flatten_lists(batch["counts"]).astype(np.int64),
            }
            by_key = pa.concat_tables([*sums, pa.table(columns)]).group_by(
                "key", use_threads=False
            )
            sums = [
                by_key.aggregate([("count", "sum")]).rename_columns(["key", "count"])
            ]
        totals = sums[0].filter(pc.greater_equal(sums[0]["count"], min_count))
        keys, counts = (
            to_list_array(column.to_numpy(), [len(totals)]) for column in totals.columns
        )
        yield pa.record_batch(
            {"shard": batch["shard"][:1], "keys": keys, "counts": counts}
        )

    schema = "shard long, keys array<long>, counts array<long>"
    return ngrams.groupBy("shard").applyInArrow(count_shard, schema)


def _join_ngram_counts(ngrams: DataFrame, table: DataFrame, lots: int) -> DataFrame:
    """Left join to the count table by shard, replacing each key with its count (0 if unmatched)."""

    def join_shard(queries: pa.Table, lookup: pa.Table) -> pa.Table:
        indices = pc.index_in(
            flatten_lists(queries["keys"]), pa.array(flatten_lists(lookup["keys"]))
        )
        counts = pa.array(flatten_lists(lookup["counts"])).take(indices).fill_null(0)
        sizes = pc.list_value_length(queries["keys"]).to_numpy()
        return queries.select(["block", "shard"]).append_column(
            "counts", to_list_array(counts, sizes)
        )

    salted_ngrams = ngrams.withColumn("lot", pmod(F.hash("block"), lit(lots)))
    all_lots = explode(sequence(lit(0), lit(lots - 1)))
    replicated_counts = table.repartition("shard").withColumn("lot", all_lots)
    cogrouped = salted_ngrams.groupBy("shard", "lot").cogroup(
        replicated_counts.groupBy("shard", "lot")
    )
    return cogrouped.applyInArrow(
        join_shard, "block long, shard long, counts array<long>"
    )


def _hash_ngrams(
    block: pa.RecordBatch | pa.Table, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 63-bit hashes of a block's n-grams and the positions of their last words."""
    word_hashes = keys = flatten_lists(block["hashes"]).view(np.uint64)[
        flatten_lists(block["words"])
    ]
    for _ in range(n - 1):
        keys = np.roll(keys, 1)
        keys *= _GOLDEN_RATIO
        keys ^= keys >> np.uint64(29)
        keys += word_hashes
    doc_offsets = lengths_to_offsets(flatten_lists(block["lengths"]))
    has_context = np.ones(len(word_hashes) + n, bool)
    has_context[doc_offsets[:, None] + np.arange(n - 1)] = False
    end_positions = np.flatnonzero(has_context[: len(word_hashes)]).astype(np.int32)
    return (keys[end_positions] >> np.uint64(1)).view(np.int64), end_positions


def _counts_by_position(
    block: pa.Table, n: int, key_counts: np.ndarray, doc_indices: np.ndarray | None
) -> np.ndarray:
    """Return the count of the n-gram ending at each word, or -1 if there is none.

    `key_counts` holds the counts of the block's n-grams in key order. If `doc_indices` (each word's
    document) is given, occurrences within the same document are subtracted.
    """
    keys, end_positions = _hash_ngrams(block, n)
    end_positions = end_positions[np.argsort(keys, kind="stable")]
    keys.sort()
    is_new_key = np.diff(keys, prepend=-1) != 0
    ngram_counts = key_counts[np.cumsum(is_new_key, dtype=np.int32) - 1]
    if doc_indices is not None:
        run_ids = np.cumsum(
            is_new_key | (np.diff(doc_indices[end_positions], prepend=-1) != 0)
        )
        ngram_counts -= np.bincount(run_ids)[run_ids]
    counts = np.full(len(flatten_lists(block["words"])), -1)
    # Clamp to 0: singletons pruned from the count table are negative after the subtraction.
    counts[end_positions] = np.maximum(ngram_counts, 0, out=ngram_counts)
    return counts


def _sum_scores(
    block: pa.Table,
    ngram_counts: pa.Table,
    order: int,
    backoff: float,
    corpus_words: int,
    leave_one_out: bool,
) -> pa.Table:
    # Workers are reused, and NumPy cannot use memory that Arrow's pool retains from earlier stages.
    pa.default_memory_pool().release_unused()
    lengths = flatten_lists(block["lengths"])
    penalty = math.log10(backoff)
    doc_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    context_counts = np.maximum(corpus_words - lengths * leave_one_out, 1)[doc_indices]
    scores = -np.log10(context_counts)
    matched_order = np.zeros(len(doc_indices), np.int16)
    for n in range(1, order + 1):
        key_counts = flatten_lists(
            ngram_counts.filter(pc.equal(ngram_counts["n"], n)).sort_by("shard")[
                "counts"
            ]
        )
        counts = _counts_by_position(
            block, n, key_counts, doc_indices if leave_one_out else None
        )
        scores[counts >= 0] += penalty
        is_known = (counts > 0) & (context_counts > 0)
        scores[is_known], matched_order[is_known] = (
            np.log10(counts[is_known] / context_counts[is_known]),
            n,
        )
        context_counts = np.roll(counts, 1)
    match_counts = np.bincount(
        doc_indices * (order + 1) + matched_order, minlength=len(lengths) * (order + 1)
    )
    return pa.table(
        {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "n_words": lengths,
            "log10_score": np.bincount(doc_indices, scores, len(lengths)).astype(
                np.float64
            ),
            "matched": to_list_array(match_counts, np.full(len(lengths), order + 1)),
        }
    )
