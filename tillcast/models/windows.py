"""Sliding the model's window over sample blocks, inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillcast.models.batches import flatten_lists, list_lengths
from tillcast.models.lstm import Network, Predictor
from tillcast.operators.scaling import Scalers
from tillcast.schemas import WINDOW_FEATURES, WINDOW_ROWS

# Windows per pass through the network: wide enough for efficient matrix products, small enough for the cache.
BATCH_WIDTH = 256


class BlockWindows:
    """The standardised samples of one Arrow batch of blocks, whose `vectors` have been flattened.

    Per sample, `block` is its row in the batch, `number` its place in the block and `targets` its label.
    """

    def __init__(self, vectors: pa.Array, scalers: Scalers, dtype: type = np.float64):
        rows = flatten_lists(vectors).reshape(-1, len(WINDOW_FEATURES))
        self.counts = list_lengths(vectors) // len(WINDOW_FEATURES) - WINDOW_ROWS
        self.block = np.repeat(np.arange(len(self.counts)), self.counts)
        self.all = np.arange(len(self.block))
        self.number = self.all - (np.cumsum(self.counts) - self.counts)[self.block]
        self._first_rows = self.all + WINDOW_ROWS * self.block
        self._rows = ((rows - scalers.x_mean) / scalers.x_scale).astype(dtype)
        self.targets = (
            rows[self._first_rows + WINDOW_ROWS, 0] - scalers.y_mean
        ) / scalers.y_scale

    def batches(self, chosen: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The chosen samples in batches, each with its windows, which repeat to fill the last one."""
        for start in range(0, len(chosen), BATCH_WIDTH):
            samples = chosen[start : start + BATCH_WIDTH]
            first_rows = np.resize(self._first_rows[samples], BATCH_WIDTH)
            yield samples, self._rows[
                first_rows + np.arange(WINDOW_ROWS)[:, None]
            ].transpose(0, 2, 1)

    def predict(self, network: Network | Predictor, chosen: np.ndarray) -> np.ndarray:
        """The network's standardised predictions for the chosen samples."""
        parts = [
            network.predict(windows)[: len(samples)]
            for samples, windows in self.batches(chosen)
        ]
        return np.concatenate([np.empty(0), *parts])
