"""NumPy helpers for ragged arrays and hashing. A ragged array is stored as flattened values plus row lengths."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic pseudorandom odd multipliers. Each defines a permutation of integers of any bit width."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) for each start and length."""
    offsets = offsets_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of length `width` starting at each position, zero-padding past the end."""
    ngrams = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    current_width = 1
    for multiplier in odd_multipliers((width - 1).bit_length()):
        step = min(current_width, width - current_width)
        ngrams = ngrams[:-step] * multiplier + ngrams[step:]
        current_width = current_width + step
    return ngrams


def truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Keep the high 32 bits of each hash, which is enough when a word is compared with only a few others."""
    return (hashes >> 32).astype(np.uint32).view(np.int32)


def as_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split a byte buffer into an Arrow binary array with the given value lengths."""
    offsets = pa.py_buffer(offsets_of(lengths).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(data.tobytes())]
    )
