"""A byte-level CNN based on Kim (2014): embedding, filters of several widths, max pooling, softmax.

Narrow filters are zero-padded to the maximum width, so a single matrix multiplication applies all filters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# This byte never occurs in UTF-8, so it is safe for padding short windows.
PADDING = 0xFF

# Adam's beta1 and beta2 (decay rates of the first and second moments) and epsilon.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-8
_WINDOW_BATCH_SIZE = 256

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class Architecture:
    """Network dimensions. Filters are applied at `window` positions, so windows overlap by `max(widths) - 1` bytes."""

    window: int = 64
    embedding: int = 8
    widths: tuple[int, ...] = (2, 3, 4, 5)
    filters_per_width: int = 16

    @property
    def window_bytes(self) -> int:
        return self.window + max(self.widths) - 1

    def taps(self) -> np.ndarray:
        """Return a boolean mask of the filter matrix entries that are in use."""
        filter_sizes = np.repeat(self.widths, self.filters_per_width) * self.embedding
        return np.arange(max(self.widths) * self.embedding)[:, None] < filter_sizes


def initialize_weights(
    architecture: Architecture, n_classes: int, rng: np.random.Generator
) -> Weights:
    tap_mask = architecture.taps()
    weights = {
        "embedding": rng.normal(size=(256, architecture.embedding)) * 0.3,
        "filters": rng.normal(size=tap_mask.shape)
        * tap_mask
        / np.sqrt(tap_mask.sum(axis=0)),
        "filter_bias": np.zeros(tap_mask.shape[1]),
        "output": rng.normal(size=(tap_mask.shape[1], n_classes))
        / np.sqrt(tap_mask.shape[1]),
        "output_bias": np.zeros(n_classes),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _apply_classifier_head(
    weights: Weights, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(pooled + weights["filter_bias"], 0)
    logits = hidden @ weights["output"] + weights["output_bias"]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _extract_patches(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return a view of the embedded input patches, with shape (positions, windows, taps)."""
    embedded = weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
    all_offsets = sliding_window_view(embedded, len(weights["filters"]), axis=1)
    return all_offsets[:, :: weights["embedding"].shape[1]].swapaxes(0, 1)


def predict_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return class probabilities for each byte window. Pooling uses a running maximum to keep activations in cache."""
    pooled = np.full(
        (len(windows), weights["filters"].shape[1]), -np.inf, weights["filters"].dtype
    )
    for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
        running_max = pooled[start : start + _WINDOW_BATCH_SIZE]
        activations = np.empty_like(running_max)
        for patch in _extract_patches(
            weights, windows[start : start + _WINDOW_BATCH_SIZE]
        ):
            np.maximum(
                running_max,
                np.matmul(patch, weights["filters"], out=activations),
                out=running_max,
            )
    return _apply_classifier_head(weights, pooled)[1]


def gradients(weights: Weights, windows: np.ndarray, labels: np.ndarray) -> Weights:
    """Compute the gradients of the mean cross-entropy. Max pooling backpropagates only through each filter's argmax."""
    patches = _extract_patches(weights, windows)
    rows = np.arange(len(windows))
    activations = patches @ weights["filters"]
    max_idx = activations.argmax(axis=0)
    hidden, logit_grads = _apply_classifier_head(weights, activations.max(axis=0))
    logit_grads[rows, labels] -= 1
    logit_grads /= len(windows)

    pooled_grads = (logit_grads @ weights["output"].T) * (hidden > 0)
    embed_dim = weights["embedding"].shape[1]
    byte_ids = windows[
        rows[:, None, None],
        max_idx[:, :, None] + np.arange(len(weights["filters"]) // embed_dim),
    ].ravel()
    byte_grads = (pooled_grads[:, :, None] * weights["filters"].T).reshape(
        -1, embed_dim
    )
    return {
        "embedding": np.stack(
            [np.bincount(byte_ids, column, 256) for column in byte_grads.T], axis=1
        ),
        "filters": np.einsum(
            "wft,wf->tf", patches[max_idx, rows[:, None]], pooled_grads
        ),
        "filter_bias": pooled_grads.sum(axis=0),
        "output": hidden.T @ logit_grads,
        "output_bias": logit_grads.sum(axis=0),
    }


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return a row of `size` bytes for each start offset, padded from the corresponding end offset onward."""
    windows = sliding_window_view(
        np.concatenate([data, np.full(size, PADDING, np.uint8)]), size
    )[starts]
    short_rows = np.flatnonzero(ends - starts < size)
    windows[short_rows] = np.where(
        np.arange(size) < (ends - starts)[short_rows, None],
        windows[short_rows],
        PADDING,
    )
    return windows


def train(
    texts: list[bytes],
    labels: np.ndarray,
    architecture: Architecture,
    steps: int,
    seed: int,
    batch_size: int = 96,
    learning_rate: float = 0.03,
) -> Weights:
    """Train with Adam on random windows of the texts. About half are truncated so the model also learns short texts."""
    rng = np.random.default_rng(seed)
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(text) for text in texts])
    text_ends = np.cumsum(sizes)
    weights = initialize_weights(architecture, labels.max() + 1, rng)
    tap_mask = architecture.taps()
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        text_idx = rng.integers(len(texts), size=batch_size)
        lengths = np.minimum(
            rng.integers(
                max(architecture.widths), 2 * architecture.window_bytes, batch_size
            ),
            sizes[text_idx],
        )
        ends = text_ends[text_idx] - rng.integers(sizes[text_idx] - lengths + 1)
        grads = gradients(
            weights,
            extract_windows(data, ends - lengths, ends, architecture.window_bytes),
            labels[text_idx],
        )
        grads["filters"] *= tap_mask
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - _SQUARE_DECAY**step)
            / (1 - _MEAN_DECAY**step)
        )
        for name, grad in grads.items():
            first_moments[name] += (1 - _MEAN_DECAY) * (grad - first_moments[name])
            second_moments[name] += (1 - _SQUARE_DECAY) * (
                grad**2 - second_moments[name]
            )
            weights[name] -= (
                step_size
                * first_moments[name]
                / (np.sqrt(second_moments[name]) + _EPSILON)
            )
    return weights
