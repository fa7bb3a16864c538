"""A convolutional text classifier (Kim 2014) over hashed words, in NumPy.

Each word is hashed twice, in full and by its prefix, and its vector is the sum of those two
buckets' embeddings. Filters of several widths are convolved over the vectors, each keeps its top k
activations across the text (k-max pooling; Kalchbrenner et al. 2014), and those feed a logistic
layer. Using k > 1 distinguishes a single ambiguous word from repeated use of such words.

Max pooling only backpropagates to the selected windows, so with random initialization a rare word
in a long text would hardly ever be learned. Each bucket therefore has an extra *evidence* feature:
a target encoding of how confidently it indicates the positive class. Training uses leave-one-out
evidence to avoid label leakage, so the filters rely on it only as far as it generalizes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallylake.llm.batches import hash_strings, lengths_to_offsets, tokenize_texts

_STEM_LENGTH = 5
_NUM_HASHES = 2
_WINDOWS_AT_ONCE = 1 << 14
_EXAMPLES_AT_ONCE = 1 << 10
_EVIDENCE_SIGMAS, _EVIDENCE_SCALE = 3.0, 4.0
# Negative activations are scaled rather than zeroed, so that harmless texts are ranked too.
_LEAKY_RELU_SLOPE = 0.1
_BATCH_SIZE = 32
_RATE, _EMBEDDING_RATE = 0.02, 0.05
_EMBEDDING_INIT_SCALE = 0.01
# Below this error, skip the embedding update: it is the costliest one and would change little.
_CONVERGENCE_THRESHOLD = 0.01
_PADDING_INDEX = -1


def hash_words(words: pa.Array) -> np.ndarray:
    """Return two 32-bit hash buckets per word: one for the full word and one for its stem."""
    stems = pc.utf8_slice_codeunits(words, 0, _STEM_LENGTH).dictionary_encode()
    stem_hashes = hash_strings(stems.dictionary, seed=1)[stems.indices.to_numpy()]
    return np.stack([hash_strings(words), stem_hashes], axis=1).astype(np.int32)


@dataclass
class ConvNet:
    """Classifier parameters, with one row per bucket seen in at least two training examples.

    All other buckets map to the last row, which is all zeros.
    """

    buckets: np.ndarray
    evidence: np.ndarray
    embeddings: np.ndarray
    filters: (
        np.ndarray
    )  # axes: (filter, window position, feature); zero beyond the filter's width
    filter_bias: np.ndarray
    weights: np.ndarray  # axes: (filter, activation rank)
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability of each text, without truncating it."""
        tokenized = tokenize_texts(texts)
        vectors = self._vectors(
            self._rows(hash_words(tokenized.vocabulary)), self.evidence
        )
        ids_per_text = np.split(
            tokenized.ids, lengths_to_offsets(tokenized.lengths)[1:]
        )[:-1]
        return np.array(
            [self._output(self._pool(vectors, ids)[0]) for ids in ids_per_text],
            np.float64,
        )

    def _rows(self, buckets: np.ndarray) -> np.ndarray:
        """Map each word's buckets to embedding row indices and append a padding entry."""
        rows = np.searchsorted(self.buckets, buckets)
        if len(self.buckets):
            rows[self.buckets.take(rows, mode="clip") != buckets] = _PADDING_INDEX
        return np.vstack([rows, np.full(_NUM_HASHES, _PADDING_INDEX)])

    def _vectors(self, rows: np.ndarray, evidence: np.ndarray) -> np.ndarray:
        word_rows, stem_rows = rows.T
        return np.hstack(
            [evidence[rows], self.embeddings[word_rows] + self.embeddings[stem_rows]]
        )

    def _pool(
        self, vectors: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's top k leaky ReLU activations and the word ids of their windows."""
        (num_filters, k), width = self.weights.shape, self.filters.shape[1]
        padding = np.full(width - 1, _PADDING_INDEX)
        offsets = np.arange(width)
        padded = np.concatenate([padding, ids, padding, np.full(k, _PADDING_INDEX)])
        filter_indices = np.arange(num_filters)
        maxima = []
        positions = []
        for start in range(0, len(padded) - width + 1, _WINDOWS_AT_ONCE):
            chunk = vectors.take(
                padded[start : start + _WINDOWS_AT_ONCE + width - 1], axis=0
            )
            windows = np.hstack(
                [chunk[offset : len(chunk) - width + 1 + offset] for offset in offsets]
            )
            feature_maps = self.filters.reshape(num_filters, -1) @ windows.T
            for _ in range(k):
                max_indices = feature_maps.argmax(axis=1)
                maxima.append(feature_maps[filter_indices, max_indices])
                positions.append(start + max_indices)
                feature_maps[filter_indices, max_indices] = -np.inf
        maxima = np.array(maxima) + self.filter_bias
        top_indices = np.argsort(-maxima, axis=0, kind="stable")[:k], filter_indices
        top_values = maxima[top_indices].T
        top_positions = np.array(positions)[top_indices].T
        return (
            np.maximum(top_values, _LEAKY_RELU_SLOPE * top_values),
            padded[top_positions[:, :, None] + offsets],
        )

    def _output(self, pooled: np.ndarray) -> float:
        return 0.5 + 0.5 * np.tanh(
            float(np.vdot(pooled, self.weights) + self.bias[0]) / 2
        )


def fit(
    examples: Sequence[np.ndarray],
    labels: Sequence[int],
    *,
    widths: Sequence[int] = (1, 2, 3),
    filters_per_width: int = 8,
    k_max: int = 3,
    dimensions: int = 14,
    steps: int = 400,
    seed: int = 0,
) -> ConvNet:
    """Train on 0/1 labels with cross-entropy loss. Each example is a text's `hash_words` output.

    Each filter keeps `k_max` activations; 1 is plain max pooling. Unless both classes are present,
    the model predicts the smoothed label mean for every text.
    """
    rng = np.random.default_rng(seed)
    labels = np.asarray(labels, np.int64)
    buckets, pos_counts, neg_counts = _count_bucket_frequencies(examples, labels)
    prior = (labels.sum() + 1) / (len(labels) + 2)
    filter_widths = np.repeat(widths, filters_per_width)
    filter_mask = (np.arange(max(widths)) < filter_widths[:, None])[:, :, None]
    filters = rng.normal(
        0, 0.1, (len(filter_widths), max(widths), _NUM_HASHES + dimensions)
    )
    filters[:, :, :_NUM_HASHES] = rng.uniform(
        0, 1, (len(filter_widths), max(widths), _NUM_HASHES)
    )
    embeddings = rng.standard_normal((len(buckets) + 1, dimensions), np.float32)
    embeddings *= _EMBEDDING_INIT_SCALE
    embeddings[_PADDING_INDEX] = 0
    model = ConvNet(
        buckets,
        _wilson_excess_over_prior(pos_counts, neg_counts, prior),
        embeddings,
        (filters * filter_mask).astype(np.float32),
        np.zeros(len(filter_widths), np.float32),
        np.zeros((len(filter_widths), k_max), np.float32),
        np.array([np.log(prior / (1 - prior))], np.float32),
    )
    if len(set(labels)) < 2:
        return model

    leave_one_out_evidence = _wilson_excess_over_prior(
        pos_counts, neg_counts - 1, prior
    ), _wilson_excess_over_prior(pos_counts - 1, neg_counts, prior)
    optimizer = _Adam(model.filters, model.filter_bias, model.weights, model.bias)
    for step in range(steps):
        gradients, lr_decay = [], 1 - step / steps
        for i in rng.integers(len(examples), size=_BATCH_SIZE):
            rows, label = model._rows(examples[i]), labels[i]
            vectors = model._vectors(rows, leave_one_out_evidence[label])
            pooled, top_windows = model._pool(vectors, np.arange(len(rows) - 1))
            error = model._output(pooled) - label
            conv_grad = (
                error * model.weights * np.where(pooled > 0, 1, _LEAKY_RELU_SLOPE)
            )
            window_grad = conv_grad[:, :, None, None].astype(np.float32)
            filter_grad = (window_grad * vectors[top_windows]).sum(axis=1) * filter_mask
            gradients.append(
                (filter_grad, conv_grad.sum(axis=1), error * pooled, error)
            )
            if abs(error) > _CONVERGENCE_THRESHOLD:
                update = (
                    _EMBEDDING_RATE
                    * lr_decay
                    * window_grad
                    * model.filters[:, None, :, _NUM_HASHES:]
                )
                np.subtract.at(
                    model.embeddings, rows[top_windows], update[:, :, :, None]
                )
                model.embeddings[_PADDING_INDEX] = 0
        optimizer.step(
            [np.mean(grads, axis=0) for grads in zip(*gradients)], _RATE * lr_decay
        )
    return model


def _count_bucket_frequencies(
    examples: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return buckets seen in at least two examples, with positive and negative example counts."""
    buckets = np.zeros(0, np.int32)
    for start in range(0, len(examples), _EXAMPLES_AT_ONCE):
        buckets = _sorted_unique(
            np.concatenate(examples[start : start + _EXAMPLES_AT_ONCE]), buckets
        )
    neg_counts, pos_counts = counts = np.zeros((2, len(buckets)), np.int32)
    for example, label in zip(examples, labels):
        counts[label, np.searchsorted(buckets, _sorted_unique(example))] += 1
    is_frequent = pos_counts + neg_counts >= 2
    return buckets[is_frequent], pos_counts[is_frequent], neg_counts[is_frequent]


def _sorted_unique(*buckets: np.ndarray) -> np.ndarray:
    values = np.sort(np.concatenate(buckets, axis=None))
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])


def _wilson_excess_over_prior(
    pos_counts: np.ndarray, neg_counts: np.ndarray, prior: float
) -> np.ndarray:
    """Score each bucket by how far its positive rate's Wilson lower bound exceeds the prior."""
    pos_counts = np.maximum(pos_counts, 0.0)
    neg_counts = np.maximum(neg_counts, 0.0)
    z = _EVIDENCE_SIGMAS
    totals = pos_counts + neg_counts
    margin = z * np.sqrt(pos_counts * neg_counts / np.maximum(totals, 1) + z * z / 4)
    excess = (pos_counts + z * z / 2 - margin) / (totals + z * z) - prior
    return np.append(_EVIDENCE_SCALE * np.maximum(excess, 0) / (1 - prior), 0).astype(
        np.float32
    )


class _Adam:
    """Adam optimizer (Kingma and Ba). Updates the parameter arrays in place."""

    def __init__(self, *parameters: np.ndarray) -> None:
        self._state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for (parameter, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-4)
