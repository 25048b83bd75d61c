"""A byte-level text quality classifier, implemented as a small convolutional network in NumPy.

Bytes are embedded, convolved with learned filters and max-pooled over 256-byte chunks, which
overlap by half and cover the whole text. A hidden layer encodes each chunk, and the mean of the
hidden activations gives one probability per text.

A chunk is two adjacent 128-byte cells, so overlapping bytes are convolved only once.
"""

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column

from gaugeflow.llm.examples import Examples
from gaugeflow.llm.logistic import sigmoid
from gaugeflow.llm.texts import map_texts, lengths_to_offsets, concat_ranges, to_strings

CELL_SIZE = 128
KERNEL_WIDTH = 8
EMBEDDING_DIM = 6
NUM_FILTERS = 32
HIDDEN_DIM = 16
PADDING = b"\xff"
CELLS_PER_BATCH = 16


@dataclass(frozen=True)
class ByteNetwork:
    """The weights and forward pass of the byte-level CNN."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        cells, cell_offsets, chunk_counts = _split_into_cells(texts)
        cell_maxima = np.concatenate(
            [
                self.responses(cells[start : start + CELLS_PER_BATCH]).max(axis=0)
                for start in range(0, len(cells), CELLS_PER_BATCH)
            ]
        )
        left_indices = concat_ranges(cell_offsets, chunk_counts)
        activations = self.describe(
            np.maximum(cell_maxima[left_indices], cell_maxima[left_indices + 1])
        )
        chunk_logits = activations.astype(float) @ self.output
        logit_sums = np.add.reduceat(
            chunk_logits, lengths_to_offsets(chunk_counts)[:-1]
        )
        return sigmoid(logit_sums / chunk_counts + self.output_bias)

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Embed and convolve rows of bytes. The result is indexed by position, row and filter."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, KERNEL_WIDTH * EMBEDDING_DIM, axis=1)[
            :, ::EMBEDDING_DIM
        ]
        flat_patches = patches.swapaxes(0, 1).reshape(-1, KERNEL_WIDTH * EMBEDDING_DIM)
        return (flat_patches @ self.filters.reshape(-1, NUM_FILTERS)).reshape(
            -1, len(windows), NUM_FILTERS
        )

    def describe(self, pooled: np.ndarray) -> np.ndarray:
        """Compute the hidden-layer activations from each chunk's max-pooled features."""
        return np.tanh(pooled @ self.hidden + self.hidden_bias)


def quality_score(text: Column | str, network: ByteNetwork) -> Column:
    """Return the probability that a text is high quality. Null and empty texts score as padding.

    The score depends only on the full text, whatever its length, so duplicates get the same score.
    """
    return map_texts(
        text, lambda: lambda texts: pa.array(network.probabilities(texts)), "double"
    )


def train_network(
    examples: Examples,
    steps: int = 300,
    batch_size: int = 32,
    chunks_per_text: int = 3,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> ByteNetwork:
    """Train all weights with Adam on the log loss. Without examples, every text scores 0.5.

    Each step samples a few chunks per text to estimate the mean over all of that text's chunks.
    """
    rng = np.random.default_rng(seed)
    weights = _init_weights(rng)
    if not len(examples.labels):
        return ByteNetwork(*weights)
    cells, cell_offsets, chunk_counts = _split_into_cells(examples.texts)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        text_indices = rng.integers(len(chunk_counts), size=(batch_size, 1))
        left_indices = cell_offsets[text_indices] + rng.integers(
            chunk_counts[text_indices].repeat(chunks_per_text, 1)
        )
        chunks = np.concatenate(
            [cells[left_indices, :CELL_SIZE], cells[left_indices + 1]], axis=-1
        )
        grads = compute_gradient(
            ByteNetwork(*weights), chunks, examples.labels[text_indices[:, 0]]
        )
        step_size = learning_rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for weight, grad, m, v in zip(
            weights, astuple(grads), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weight -= (
                step_size * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
    return ByteNetwork(*weights)


def compute_gradient(
    network: ByteNetwork, chunks: np.ndarray, labels: np.ndarray
) -> ByteNetwork:
    """Compute the gradient of the mean log loss for bytes indexed by text, chunk and position."""
    batch_size, chunks_per_text, chunk_length = chunks.shape
    windows = chunks.reshape(-1, chunk_length)
    feature_maps = network.responses(windows)
    pooled = feature_maps.max(axis=0)
    max_positions = feature_maps.argmax(axis=0)
    activations = network.describe(pooled)
    mean_activations = activations.reshape(
        batch_size, chunks_per_text, HIDDEN_DIM
    ).mean(axis=1)
    grad_logit = (
        sigmoid(mean_activations @ network.output + network.output_bias) - labels
    ) / batch_size
    grad_hidden = np.outer(
        grad_logit.repeat(chunks_per_text) / chunks_per_text, network.output
    ) * (1 - activations**2)
    grad_pooled = grad_hidden @ network.hidden.T
    # Only the bytes in each filter's argmax window get a gradient. Sum it by byte, filter and position.
    positions = max_positions[..., None] + np.arange(KERNEL_WIDTH)
    argmax_bytes = windows[np.arange(len(windows))[:, None, None], positions]
    bins = argmax_bytes.astype(np.intp).reshape(len(windows), -1) * (
        NUM_FILTERS * KERNEL_WIDTH
    )
    bins += np.arange(NUM_FILTERS * KERNEL_WIDTH)
    grad_by_byte = np.bincount(
        bins.ravel(), grad_pooled.repeat(KERNEL_WIDTH), 256 * NUM_FILTERS * KERNEL_WIDTH
    )
    grad_by_byte = grad_by_byte.reshape(256, NUM_FILTERS, KERNEL_WIDTH)
    return ByteNetwork(
        embedding=np.einsum("bfw,wef->be", grad_by_byte, network.filters),
        filters=np.einsum("bfw,be->wef", grad_by_byte, network.embedding),
        hidden=pooled.T @ grad_hidden,
        hidden_bias=grad_hidden.sum(axis=0),
        output=grad_logit @ mean_activations,
        output_bias=grad_logit.sum(keepdims=True),
    )


def _init_weights(rng: np.random.Generator) -> list[np.ndarray]:
    shapes_and_scales = [
        ((256, EMBEDDING_DIM), 0.3),
        (
            (KERNEL_WIDTH, EMBEDDING_DIM, NUM_FILTERS),
            (KERNEL_WIDTH * EMBEDDING_DIM) ** -0.5,
        ),
        ((NUM_FILTERS, HIDDEN_DIM), 0.5 * NUM_FILTERS**-0.5),
        (HIDDEN_DIM, 0),
        (HIDDEN_DIM, 0),
        (1, 0),
    ]
    return [
        rng.normal(0, scale, shape).astype(np.float32)
        for shape, scale in shapes_and_scales
    ]


def _split_into_cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the cells of all texts, plus each text's first cell index and chunk count.

    A cell includes the trailing bytes needed by its last kernel position. Texts are padded with a
    byte that never occurs in UTF-8, and an extra cell stops the kernel reading into the next text.
    """
    encoded = to_strings(texts.cast(pa.large_binary()))
    cell_counts = np.array([max(2, -(-len(text) // CELL_SIZE)) + 1 for text in encoded])
    padded = b"".join(
        text.ljust(n * CELL_SIZE, PADDING) for text, n in zip(encoded, cell_counts)
    )
    cells = sliding_window_view(
        np.frombuffer(padded, np.uint8), CELL_SIZE + KERNEL_WIDTH - 1
    )[::CELL_SIZE]
    return cells, lengths_to_offsets(cell_counts)[:-1], cell_counts - 2
