"""Shared helpers for operators that process Arrow batches in Python."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MiB, unless the session already configures a limit.

    A worker uses a small multiple of the batch size in memory, and Spark's default batch size is
    eight times this limit.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: a shared vocabulary, flattened token ids and per-text lengths."""

    vocabulary: pa.Array
    ids: np.ndarray
    lengths: np.ndarray


def tokenize_texts(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lower-cased runs of letters and digits.

    The expensive Unicode operations run once per distinct whitespace-separated word in the batch.
    """
    words = pc.ascii_split_whitespace(texts)
    encoded_words = words.flatten().dictionary_encode()
    word_parts = pc.split_pattern_regex(
        pc.utf8_lower(encoded_words.dictionary), r"[^\pL\pM\pN]+"
    )
    is_non_empty = pc.not_equal(word_parts.flatten(), "")
    tokens = word_parts.flatten().filter(is_non_empty).dictionary_encode()
    tokens_per_word = np.bincount(
        pc.list_parent_indices(word_parts).filter(is_non_empty),
        minlength=len(word_parts),
    )
    token_ids = to_list_array(tokens.indices, tokens_per_word).take(
        encoded_words.indices
    )
    text_offsets = token_ids.offsets.to_numpy()[words.offsets.to_numpy()]
    return TokenizedTexts(
        tokens.dictionary, token_ids.flatten().to_numpy(), np.diff(text_offsets)
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.array(
        [xxhash.xxh64_intdigest(value, seed) for value in encoded], np.uint64
    )


def lengths_to_offsets(lengths: Any) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: Any, lengths: Any) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return pc.list_flatten(lists).to_numpy()


class BoundedCache(dict):
    """Memoizes a function for short keys. The cache is cleared when full to bound memory use."""

    CAPACITY = 400_000
    LONGEST_KEY = 48

    def __init__(self, compute: Callable[[Any], Any]) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, key: Hashable) -> Any:
        value = self._compute(key)
        if len(key) <= self.LONGEST_KEY:
            if len(self) >= self.CAPACITY:
                self.clear()
            self[key] = value
        return value
