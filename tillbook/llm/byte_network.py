"""A small byte-level convolutional text classifier and its training loop, in NumPy.

1. Each text is split into overlapping chunks, so every short byte n-gram fits entirely in one.
2. Learned filters are convolved over each chunk, and their activations are max-pooled.
3. A hidden layer maps the pooled activations to the chunk's features.
4. Features are mean- and max-pooled over all chunks to compute the text's logit. The mean
   captures the text's overall content, and the max captures its most salient passage.

Bytes are one-hot encoded, so multiplying one by a filter reduces to a table lookup.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillbook.llm.arrays import flatten_binary_array, lengths_to_offsets

CHUNK_BYTES = 128
CHUNK_STEP = 112
FILTER_BYTES = 4
# Symbol used to right-pad texts shorter than one chunk.
PADDING = 256

_NUM_FILTERS = 32
_HIDDEN_SIZE = 16
# Sized so that a batch's activations fit in the CPU cache.
_CHUNK_BATCH_SIZE = 24
# Maximum number of chunks held in memory during inference, regardless of text length.
_CHUNKS_IN_MEMORY = 8192
_TEXTS_PER_CLASS = 8
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.05


class ChunkBatch(NamedTuple):
    """A batch of chunks: their symbols, non-padding fractions, and chunk counts per text."""

    symbols: np.ndarray
    filled: np.ndarray
    texts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, batch_size: int | None = None) -> Iterator[ChunkBatch]:
        """Yield chunks ``batch_size`` at a time, or all at once. A text may span several batches.

        A text's last chunk is aligned with its end. An empty text still produces one chunk.
        """
        data, offsets = flatten_binary_array(texts)
        sizes = np.diff(offsets)
        last_starts = np.maximum(sizes - CHUNK_BYTES, 0)
        chunk_offsets = lengths_to_offsets(-(-last_starts // CHUNK_STEP) + 1)
        batch_size = batch_size or max(chunk_offsets[-1], 1)
        for batch_start in range(0, chunk_offsets[-1], batch_size):
            chunk_ids = np.arange(
                batch_start, min(batch_start + batch_size, chunk_offsets[-1])
            )
            text_ids = np.searchsorted(chunk_offsets, chunk_ids, "right") - 1
            local_starts = np.minimum(
                (chunk_ids - chunk_offsets[text_ids]) * CHUNK_STEP,
                last_starts[text_ids],
            )
            starts = offsets[text_ids] + local_starts
            lengths = np.minimum(sizes[text_ids], CHUNK_BYTES)
            padded = np.pad(
                data[starts[0] : starts[-1] + CHUNK_BYTES], (0, CHUNK_BYTES)
            )
            symbols = sliding_window_view(padded, CHUNK_BYTES)[
                starts - starts[0]
            ].astype(np.int16)
            symbols[np.arange(CHUNK_BYTES) >= lengths[:, None]] = PADDING
            yield cls(
                symbols, lengths / CHUNK_BYTES, *np.unique(text_ids, return_counts=True)
            )


class Network(NamedTuple):
    """The weights of each layer. The last row of ``hidden`` and of ``output`` is their bias."""

    filters: np.ndarray
    hidden: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> Network:
        """Initialize a network that predicts a probability of 0.5 for every text."""
        filters = rng.normal(0, 0.2, (FILTER_BYTES, PADDING + 1, _NUM_FILTERS)).astype(
            np.float32
        )
        hidden = rng.normal(0, 0.2, (_NUM_FILTERS + 2, _HIDDEN_SIZE))
        return cls(
            filters, hidden - hidden.mean(axis=0), np.zeros(2 * _HIDDEN_SIZE + 1)
        )

    def with_odds_times(self, factor: float) -> Network:
        return self._replace(
            output=np.append(self.output[:-1], self.output[-1] + np.log(factor))
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict each text's probability, keeping only running aggregates between batches."""
        sums = np.zeros((len(texts), _HIDDEN_SIZE))
        counts = np.zeros(len(texts))
        maxima = np.full(sums.shape, -np.inf)
        for chunks in ChunkBatch.of(texts, _CHUNKS_IN_MEMORY):
            max_activations = self._pool(chunks.symbols, np.max)
            features = np.tanh(_hidden_input(max_activations, chunks) @ self.hidden)
            batch_sums, batch_maxima = _pool_by_text(features, chunks.counts)
            sums[chunks.texts] += batch_sums
            counts[chunks.texts] += chunks.counts
            maxima[chunks.texts] = np.maximum(maxima[chunks.texts], batch_maxima)
        return _sigmoid(_build_output_features(sums, maxima, counts) @ self.output)

    def gradient(self, texts: pa.Array, labels: np.ndarray) -> Network:
        """Compute the gradient of the mean cross-entropy loss with respect to every weight."""
        (chunks,) = ChunkBatch.of(texts)
        # Max pooling propagates gradients only to the bytes at each filter's argmax.
        peaks = self._pool(chunks.symbols, np.argmax)
        rows = np.arange(len(chunks.symbols))[:, None]
        taps = np.arange(FILTER_BYTES)[:, None, None]
        active_indices = (
            taps,
            chunks.symbols[rows, peaks + taps],
            np.arange(_NUM_FILTERS),
        )
        inputs = _hidden_input(self.filters[active_indices].sum(axis=0), chunks)
        features = np.tanh(inputs @ self.hidden)
        pooled = _build_output_features(
            *_pool_by_text(features, chunks.counts), chunks.counts
        )

        grad_logits = (_sigmoid(pooled @ self.output) - labels) / len(labels)
        grad_mean, grad_max = np.split(
            np.outer(grad_logits, self.output[:-1]), 2, axis=1
        )
        is_max = features == pooled[:, _HIDDEN_SIZE:-1].repeat(chunks.counts, axis=0)
        ties = np.add.reduceat(
            is_max, lengths_to_offsets(chunks.counts)[:-1], dtype=np.int64
        )
        grad_features = (grad_mean / chunks.counts[:, None]).repeat(
            chunks.counts, axis=0
        )
        grad_features += is_max * (grad_max / ties).repeat(chunks.counts, axis=0)
        grad_preactivation = grad_features * (1 - features**2)
        grad_filters = np.zeros(self.filters.shape)
        np.add.at(
            grad_filters,
            active_indices,
            grad_preactivation @ self.hidden[:_NUM_FILTERS].T,
        )
        return Network(
            grad_filters, inputs.T @ grad_preactivation, grad_logits @ pooled
        )

    def _pool(self, symbols: np.ndarray, reduce_fn) -> np.ndarray:
        """Convolve each chunk with each filter and reduce the activations across positions."""
        num_positions = CHUNK_BYTES - FILTER_BYTES + 1
        pooled = []
        for start in range(0, len(symbols), _CHUNK_BATCH_SIZE):
            batch = symbols[start : start + _CHUNK_BATCH_SIZE].T.astype(
                np.intp, order="C"
            )
            activations = self.filters[0].take(batch[:num_positions], axis=0)
            for tap in range(1, FILTER_BYTES):
                activations += self.filters[tap].take(
                    batch[tap : tap + num_positions], axis=0
                )
            pooled.append(reduce_fn(activations, axis=0))
        return np.concatenate(pooled)


def fit(texts: pa.Array, labels: np.ndarray, steps: int, seed: int = 0) -> Network:
    """Train with Adam on class-balanced mini-batches of full texts.

    Returns an untrained network if either class is missing.
    """
    rng = np.random.default_rng(seed)
    network = Network.untrained(rng)
    class_indices = [np.flatnonzero(labels == n) for n in (0, 1)]
    if not all(map(len, class_indices)):
        return network
    first_moments, second_moments = (
        [np.zeros(layer.shape) for layer in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = np.concatenate(
            [rng.choice(rows, _TEXTS_PER_CLASS) for rows in class_indices]
        )
        grads = network.gradient(texts.take(batch), labels[batch])
        _adam_step(
            network,
            grads,
            first_moments,
            second_moments,
            step,
            _LEARNING_RATE * (1 - (step - 1) / steps),
        )
    return network


def _adam_step(
    network: Network,
    grads: Network,
    first_moments: Sequence[np.ndarray],
    second_moments: Sequence[np.ndarray],
    step: int,
    rate: float,
) -> None:
    """Apply one Adam update in place, with the standard decay rates (beta1=0.9, beta2=0.999)."""
    for layer, grad, m, v in zip(network, grads, first_moments, second_moments):
        m += 0.1 * (grad - m)
        v += 0.001 * (grad**2 - v)
        direction = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        layer -= rate * (direction + _WEIGHT_DECAY * layer)


def _hidden_input(max_activations: np.ndarray, chunks: ChunkBatch) -> np.ndarray:
    return np.column_stack(
        [max_activations, chunks.filled, np.ones(len(max_activations))]
    )


def _pool_by_text(
    features: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = lengths_to_offsets(counts)[:-1]
    return np.add.reduceat(features, starts), np.maximum.reduceat(features, starts)


def _build_output_features(
    sums: np.ndarray, maxima: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    return np.column_stack([sums / counts[:, None], maxima, np.ones(len(counts))])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
