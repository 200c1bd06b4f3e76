"""A small byte-level convolutional network for classifying whole documents, implemented in NumPy.

Each document is split into overlapping chunks, which are convolved with learned filters and max-pooled.
The mean and maximum of the activations across all chunks feed a single logistic unit.

Each position has two inputs: its one-hot encoded byte and a repeat flag, set if it ends a byte sequence that
also occurred shortly before. A filter cannot compare two bytes, so it needs this flag to detect repetition.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from martwright.llm.arrays import lengths_to_offsets, concat_ranges, get_utf8_bytes

CHUNK_BYTES = 256
CHUNK_STRIDE = 224
REPEAT_BYTES = 8
MAX_REPEAT_DISTANCE = 24
# Symbols 0-255 are plain bytes, 256-511 are bytes with the repeat flag set, and 512 is padding.
PADDING_ID = 512
# Small enough for a batch's activations to fit in the CPU cache.
CHUNKS_PER_BATCH = 16


class Chunks(NamedTuple):
    """Chunked documents: `symbols` has one column per chunk, and `bounds` holds each document's column offsets."""

    symbols: np.ndarray
    bounds: np.ndarray


def split_into_chunks(texts: pa.Array) -> Chunks:
    """Split texts into overlapping chunks covering every byte. An empty or null text yields one padding chunk."""
    data, text_offsets = get_utf8_bytes(texts)
    lengths = np.diff(text_offsets)
    chunk_counts = 1 + np.maximum(-((CHUNK_BYTES - lengths) // CHUNK_STRIDE), 0)
    chunk_offsets = (
        concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * CHUNK_STRIDE
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        np.append(data, np.zeros(CHUNK_BYTES, np.uint8)), CHUNK_BYTES
    )
    chunks = np.ascontiguousarray(
        windows[np.repeat(text_offsets[:-1], chunk_counts) + chunk_offsets].T
    )

    symbols = chunks + 256 * _find_repeats(chunks).astype(np.int16)
    symbols[
        np.arange(CHUNK_BYTES)[:, None]
        >= np.repeat(lengths, chunk_counts) - chunk_offsets
    ] = PADDING_ID
    return Chunks(symbols, lengths_to_offsets(chunk_counts))


@dataclass(frozen=True)
class ByteNetwork:
    """Model weights. `byte_weights` and `echo_weights` (the repeat flag) have shape (width, channels, filters)."""

    byte_weights: np.ndarray
    echo_weights: np.ndarray
    filter_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, rng: np.random.Generator, filters: int = 16, width: int = 6
    ) -> "ByteNetwork":
        """Initialize random filters as defect detectors, since max pooling captures presence but not absence."""
        conv_layer = (
            rng.normal(0, 0.05, (width, 256, filters)),
            np.zeros((width, 1, filters)),
            -np.ones(filters),
        )
        output_layer = np.full(2 * filters, -0.1), np.full(1, 3.0)
        return cls(
            *(weights.astype(np.float32) for weights in (*conv_layer, *output_layer))
        )

    def weights(self) -> list[np.ndarray]:
        return list(vars(self).values())

    def probabilities(self, chunks: Chunks) -> np.ndarray:
        """Predict the probability of label 1 for each document."""
        maxima = np.concatenate(
            [batch.max(axis=0) for batch in self._activations(chunks.symbols)]
        )
        return self._output(_pool(self._responses(maxima), chunks.bounds))

    def gradients(self, chunks: Chunks, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the same order as `weights`."""
        batch_maxima = [
            (batch.max(axis=0), batch.argmax(axis=0))
            for batch in self._activations(chunks.symbols)
        ]
        maxima, max_positions = map(np.concatenate, zip(*batch_maxima))
        responses = self._responses(maxima)
        pooled = _pool(responses, chunks.bounds)
        grad_logits = (self._output(pooled) - labels) / len(labels)

        chunk_counts, (width, _, filters) = (
            np.diff(chunks.bounds),
            self.byte_weights.shape,
        )
        grad_mean_pool, grad_max_pool = np.hsplit(
            np.outer(grad_logits, self.output_weights), 2
        )
        is_maximum = responses == np.repeat(pooled[:, filters:], chunk_counts, axis=0)
        grad_max_pool /= np.add.reduceat(is_maximum, chunks.bounds[:-1], dtype=np.int64)
        grad_maxima = np.repeat(
            grad_mean_pool / chunk_counts[:, None], chunk_counts, axis=0
        )
        grad_maxima += np.repeat(grad_max_pool, chunk_counts, axis=0) * is_maximum
        grad_maxima *= -np.expm1(-responses)

        grad_tables = np.zeros((width, PADDING_ID + 1, filters))
        for shift, grad_table in enumerate(grad_tables):
            symbols_at_max = chunks.symbols[
                max_positions + shift, np.arange(len(maxima))[:, None]
            ]
            np.add.at(grad_table, (symbols_at_max, np.arange(filters)), grad_maxima)
        grad_plain = grad_tables[:, :256]
        grad_repeat = grad_tables[:, 256:PADDING_ID]
        grad_output = [grad_logits @ pooled, grad_logits.sum(keepdims=True)]
        return [
            grad_plain + grad_repeat,
            grad_repeat.sum(axis=1, keepdims=True),
            grad_maxima.sum(axis=0),
            *grad_output,
        ]

    def _activations(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of convolution outputs with shape (positions, chunks, filters).

        With one-hot inputs, the convolution reduces to a sum of table lookups.
        """
        table_parts = [
            self.byte_weights,
            self.byte_weights + self.echo_weights,
            np.zeros_like(self.echo_weights),
        ]
        tables = np.concatenate(table_parts, axis=1)
        num_positions = CHUNK_BYTES - len(tables) + 1
        for start in range(0, symbols.shape[1], CHUNKS_PER_BATCH):
            batch = symbols[:, start : start + CHUNKS_PER_BATCH].astype(np.intp)
            conv_output = tables[0].take(batch[:num_positions], axis=0)
            for shift in range(1, len(tables)):
                conv_output += tables[shift].take(
                    batch[shift : shift + num_positions], axis=0
                )
            yield conv_output

    def _responses(self, maxima: np.ndarray) -> np.ndarray:
        """Add the bias and apply softplus. With ReLU, the many good examples would leave every filter dead."""
        return np.logaddexp(maxima + self.filter_bias, 0)

    def _output(self, pooled: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            ((pooled * self.output_weights).sum(axis=1) + self.output_bias) / 2
        )


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    epochs: int = 3,
    batch_size: int = 32,
    lr: float = 0.05,
    decay: float = 0.3,
) -> ByteNetwork:
    """Train with AdamW and linear learning rate decay. Small samples get extra epochs to ensure enough steps."""
    rng = np.random.default_rng(0)
    network = ByteNetwork.untrained(rng)
    if not len(labels):
        return ByteNetwork(*map(np.zeros_like, network.weights()))
    steps_per_epoch = -(-len(labels) // batch_size)
    epochs = max(epochs, min(150 // steps_per_epoch, 40))
    batches = [
        batch
        for _ in range(epochs)
        for batch in np.array_split(rng.permutation(len(labels)), steps_per_epoch)
    ]

    moments = [np.zeros((2, *weights.shape)) for weights in network.weights()]
    for step, batch in enumerate(batches, start=1):
        step_size = lr * (1 - (step - 1) / len(batches))
        gradients = network.gradients(
            split_into_chunks(texts.take(batch)), labels[batch]
        )
        network.byte_weights[:] *= 1 - step_size * decay
        for weights, gradient, (first_moment, second_moment) in zip(
            network.weights(), gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= (
                step_size
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
            )
    return network


def _find_repeats(chunks: np.ndarray) -> np.ndarray:
    is_repeat = np.zeros(chunks.shape, bool)
    for distance in range(1, MAX_REPEAT_DISTANCE + 1):
        matches = chunks[distance:] == chunks[:-distance]
        match_length = 1
        while match_length < REPEAT_BYTES:
            matches = matches[match_length:] & matches[:-match_length]
            match_length = 2 * match_length
        is_repeat[-len(matches) :] |= matches
    return is_repeat


def _pool(responses: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    means = (
        np.add.reduceat(responses, offsets[:-1], dtype=np.float64)
        / np.diff(offsets)[:, None]
    )
    return np.hstack([means, np.maximum.reduceat(responses, offsets[:-1])])
