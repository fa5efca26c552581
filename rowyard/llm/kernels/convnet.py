"""A convolutional text classifier with hashed embeddings, multi-width filters and k-max pooling."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowyard.llm.kernels.arrays import as_bytes, lengths_to_offsets
from rowyard.llm.kernels.words import hash_words

WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 4
DIMENSIONS = 4
# Keep the top k activations per filter, since a single maximum may be noise.
POOL_TOP_K = 3
# A word embedding sums four table rows: two for the word, so that a single hash collision cannot
# conflate two words, and two for its stem, so that the model generalises to rarer word forms.
ROWS_PER_WORD = 4
STEM_BYTES = 6
TABLE_BITS = 20

_MAX_WIDTH = max(WIDTHS)
_PADDING_ROW = 1 << TABLE_BITS
_WORDS_AT_ONCE = 1 << 16
_BATCH_SIZE = 32
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


def embedding_rows(texts: pa.Array) -> list[np.ndarray]:
    """Return the embedding row indices of each text's lower-cased words, followed by padding."""
    normalised = [text.translate(_TO_SPACES) for text in as_bytes(pc.utf8_lower(texts))]
    words = hash_words(normalised)
    stems = ~hash_words(normalised, STEM_BYTES).values
    hashes = [
        values >> shift for values in (words.values, stems) for shift in (0, TABLE_BITS)
    ]
    rows = np.stack(hashes).astype(np.int32) & _PADDING_ROW - 1
    padding = np.full((ROWS_PER_WORD, _MAX_WIDTH), _PADDING_ROW, np.int32)
    bounds = zip(words.offsets, words.offsets[1:])
    return [
        np.concatenate([rows[:, start:end], padding], axis=1) for start, end in bounds
    ]


class ConvNet:
    """A binary text classifier, initialised to predict the prior probability of label 1."""

    def __init__(self, prior: float) -> None:
        rng = np.random.default_rng(0)
        widths = np.repeat(WIDTHS, FILTERS_PER_WIDTH)
        # All filters are padded to the maximum width. Taps beyond a filter's own width stay zero.
        self._taps = (np.arange(_MAX_WIDTH) < widths[:, None])[:, :, None]
        shape = (len(widths), _MAX_WIDTH, DIMENSIONS)
        self.table = np.zeros((_PADDING_ROW + 1, DIMENSIONS), np.float32)
        self.filters = (rng.normal(0, 0.2, shape) * self._taps).astype(np.float32)
        self.filters[:, :, 0] = self._taps[:, :, 0] / np.sqrt(widths)[:, None]
        self.biases = -np.tile(np.linspace(0, 1.5, FILTERS_PER_WIDTH), len(WIDTHS))
        self.outputs = np.full((len(widths), POOL_TOP_K), 0.1)
        self.intercept = np.array([np.log(prior / (1 - prior))])

    def score(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the probability of label 1 for each text, given its ``embedding_rows``."""
        return self._forward(texts)[0]

    def fit(self, texts: Sequence[np.ndarray], labels: np.ndarray, steps: int) -> None:
        """Minimise the log loss, using Adam for the dense weights and SGD for the embeddings."""
        rng = np.random.default_rng(0)
        self.table[:-1, 0] = _compute_log_count_ratios(texts, labels) / ROWS_PER_WORD
        optimiser = _Adam([self.filters, self.biases, self.outputs, self.intercept])
        for step in range(steps):
            batch_idx = rng.integers(len(texts), size=_BATCH_SIZE)
            dense_grads, rows, row_grads = self.gradients(
                [texts[i] for i in batch_idx], labels[batch_idx]
            )
            lr_decay = 1 - step / steps
            optimiser.step(dense_grads, 0.02 * lr_decay)
            np.subtract.at(self.table, rows, 0.05 * lr_decay * row_grads)
            self.table[_PADDING_ROW] = 0

    def gradients(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> tuple:
        """Compute the gradients of the mean log loss.

        Returns the dense weight gradients, the embedding row indices and those rows' gradients.
        """
        scores, pooled, rows = self._forward(texts)
        logit_grads = (scores - labels) / len(labels)
        pooled_grads = logit_grads[:, None, None] * self.outputs * (pooled > 0)
        dense_grads = [
            np.einsum("tfp,tfpsd->fsd", pooled_grads, self.table[rows].sum(0))
            * self._taps,
            pooled_grads.sum((0, 2)),
            np.einsum("t,tfp->fp", logit_grads, pooled),
            logit_grads.sum(keepdims=True),
        ]
        return dense_grads, rows, pooled_grads[..., None, None] * self.filters[:, None]

    def _forward(self, texts: Sequence[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Return the scores, the pooled activations and the embedding rows of their windows."""
        rows = np.concatenate(texts, axis=1)
        offsets = lengths_to_offsets([text.shape[1] for text in texts])
        top_values = np.full((len(texts), *self.outputs.shape), -np.inf)
        top_positions = np.zeros(top_values.shape, np.int64)
        filter_idx = np.arange(len(self.filters))[:, None]
        for start, activations in self._convolve(rows):
            end = start + activations.shape[1]
            for text in range(
                offsets.searchsorted(start, "right") - 1, offsets.searchsorted(end)
            ):
                low = max(offsets[text], start)
                high = min(offsets[text + 1] - _MAX_WIDTH + 1, end)
                if low < high:
                    values, positions = _k_max_pool(
                        activations[:, low - start : high - start]
                    )
                    values = np.concatenate([top_values[text], values], axis=1)
                    positions = np.concatenate(
                        [top_positions[text], positions + low], axis=1
                    )
                    top_k = np.argsort(-values, kind="stable")[:, :POOL_TOP_K]
                    top_values[text], top_positions[text] = (
                        values[filter_idx, top_k],
                        positions[filter_idx, top_k],
                    )
        pooled = np.maximum(top_values + self.biases[:, None], 0)
        logits = (pooled * self.outputs).sum((1, 2)) + self.intercept
        windows = rows[:, top_positions[..., None] + np.arange(_MAX_WIDTH)]
        return 0.5 + 0.5 * np.tanh(logits / 2), pooled, windows

    def _convolve(self, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Apply every filter to every window, yielding (start, activations) in bounded chunks."""
        for start in range(0, rows.shape[1] - _MAX_WIDTH + 1, _WORDS_AT_ONCE):
            chunk = rows[:, start : start + _WORDS_AT_ONCE + _MAX_WIDTH - 1]
            embeddings = sum(self.table.take(indices, axis=0) for indices in chunk).T
            n_windows = embeddings.shape[1] - _MAX_WIDTH + 1
            windows = np.concatenate(
                [embeddings[:, tap : tap + n_windows] for tap in range(_MAX_WIDTH)]
            )
            yield start, self.filters.reshape(len(self.filters), -1) @ windows


def _k_max_pool(activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``POOL_TOP_K`` largest values in each row and their positions.

    The selected entries of ``activations`` are overwritten with ``-inf``.
    """
    rows = np.arange(len(activations))
    values = np.empty((POOL_TOP_K, len(rows)))
    positions = np.empty((POOL_TOP_K, len(rows)), np.int64)
    for rank in range(POOL_TOP_K):
        positions[rank] = max_idx = activations.argmax(axis=1)
        values[rank], activations[rows, max_idx] = activations[rows, max_idx], -np.inf
    return values.T, positions.T


def _compute_log_count_ratios(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Return each row's log document frequency ratio for label 1, minus an uncertainty penalty.

    Max pooling only trains the top-scoring window of a long text. Initialising the embeddings with
    these values starts training at the discriminative words, instead of overfitting to whichever
    rare word happens to score highest.
    """
    counts = np.zeros((2, _PADDING_ROW + 1), np.float32)
    for rows, label in zip(texts, labels):
        counts[label, rows.ravel()] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    smoothed = counts + totals / totals.sum()
    log_ratio = np.log(smoothed[1] / totals[1] * totals[0] / smoothed[0])
    return np.maximum(log_ratio - 4 / np.sqrt(smoothed[1]), 0)[:-1]


class _Adam:
    def __init__(self, weights: list[np.ndarray]) -> None:
        self._weights, self._steps = weights, 0
        self._means = [np.zeros(weight.shape) for weight in weights]
        self._squares = [np.zeros(weight.shape) for weight in weights]

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        state = zip(self._weights, self._means, self._squares)
        for (weight, first_moment, second_moment), grad in zip(state, gradients):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
