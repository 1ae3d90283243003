"""Shingle sets and their sketches: min-max signatures to find similar sets, parity bitmaps to prune candidates.

Min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013) keeps both the minimum and the maximum
of a set under each permutation. Each matches between two sets with probability equal to their Jaccard
similarity, so a signature needs half as many permutations as MinHash and its estimate has slightly lower variance.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tillcast.llm.arrays import (
    GOLDEN_GAMMA,
    as_binary_array,
    mix64,
    ngram_hashes,
    odd_multipliers,
    offsets_of,
    concat_ranges,
    run_start_mask,
)
from tillcast.llm.texts import hash_whitespace_tokens

PERMUTATIONS_PER_BAND = 3

_MIN_PARITY_BITS = 1024
_COMPARISON_BATCH_WORDS = 1 << 18


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the shingle count per text.

    A non-blank text with fewer than `width` words produces a single shingle.
    """
    words = hash_whitespace_tokens(texts)
    starts = offsets_of(words.counts + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = mix64(ngram_hashes(padded, width)[concat_ranges(starts[:-1], counts)])
    offsets = offsets_of(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], np.diff(offsets_of(distinct_mask)[offsets])


def _reduce_per_set(
    ufunc: np.ufunc, values: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    reduced = np.zeros(len(sizes), values.dtype)
    reduced[sizes > 0] = ufunc.reduceat(values, offsets_of(sizes)[:-1][sizes > 0])
    return reduced


def compute_fingerprints(shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Return a 128-bit fingerprint of each shingle set."""
    halves = [
        _reduce_per_set(np.add, shingles, sizes),
        _reduce_per_set(np.bitwise_xor, mix64(shingles), sizes),
    ]
    return as_binary_array(np.stack(halves, axis=1), np.full(len(sizes), 16))


def compute_signatures(
    shingles: np.ndarray, sizes: np.ndarray, permutations: int
) -> np.ndarray:
    """Return each set's min and max under each permutation, with shape (sets, permutations, 2). Empty sets get 0."""
    values = (shingles >> 32).astype(np.uint32)
    starts = offsets_of(sizes)[:-1][sizes > 0]
    extrema = np.empty((permutations, 2, len(starts)), np.uint32)
    permuted = np.empty_like(values)
    for (minima, maxima), multiplier in zip(
        extrema, odd_multipliers(permutations).astype(np.uint32)
    ):
        np.multiply(values, multiplier, out=permuted)
        np.minimum.reduceat(permuted, starts, out=minima)
        np.maximum.reduceat(permuted, starts, out=maxima)
    signatures = np.zeros((len(sizes), permutations, 2), np.uint32)
    signatures[sizes > 0] = extrema.transpose(2, 0, 1)
    return signatures


def required_band_count(similarity: float, miss_rate: float) -> int:
    """Return the minimum number of LSH bands for a false negative rate of at most `miss_rate` at `similarity`."""
    collision_prob = similarity ** (2 * PERMUTATIONS_PER_BAND)
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    )


def compute_band_keys(signatures: np.ndarray) -> np.ndarray:
    """Return one LSH bucket key per set and band, hashed from the band index and the band's minima and maxima."""
    banded = signatures.view(np.uint64).reshape(
        len(signatures), -1, PERMUTATIONS_PER_BAND
    )
    keys = np.arange(banded.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    for permutation in range(PERMUTATIONS_PER_BAND):
        keys = mix64(keys + banded[:, :, permutation])
    return keys.view(np.int64)


def build_parity_bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build one bitmap per set, in which each shingle flips one bit.

    The bitmap width is a power of two, with at least 2 bits per shingle.
    """
    widths = 1 << np.ceil(np.log2(np.maximum(2 * sizes, _MIN_PARITY_BITS))).astype(
        np.int64
    )
    offsets = offsets_of(widths)
    positions = np.repeat(offsets[:-1], sizes) + (
        shingles.view(np.int64) & np.repeat(widths - 1, sizes)
    )
    return as_binary_array(
        np.packbits(np.bincount(positions, minlength=offsets[-1]).astype(np.uint8) & 1),
        widths // 8,
    )


def candidate_pair_mask(
    bitmaps: Sequence[bytes], sizes: np.ndarray, similarity: Fraction
) -> np.ndarray:
    """Return a symmetric mask that is false only on the diagonal and for pairs guaranteed to be below `similarity`.

    Shared shingles flip the same bits, so the Hamming distance between two bitmaps is a lower bound on the size of
    the sets' symmetric difference. A wider bitmap is XOR-folded to the narrower width, which preserves the bound.
    """
    max_diff_ratio = (1 - similarity) / (1 + similarity)
    max_diff = (
        np.add.outer(sizes, sizes)
        * max_diff_ratio.numerator
        // max_diff_ratio.denominator
    )
    mask = np.abs(np.subtract.outer(sizes, sizes)) <= max_diff
    np.fill_diagonal(mask, False)
    bitmap_words = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps]
    widths = np.array([len(bitmap) for bitmap in bitmap_words])
    for width in set(widths.tolist()):
        set_indices = np.flatnonzero(
            (widths == width) | (widths > width) & mask[widths == width].any(axis=0)
        )
        folded = np.stack(
            [
                np.bitwise_xor.reduce(bitmap_words[index].reshape(-1, width))
                for index in set_indices
            ]
        )
        rows = np.flatnonzero(widths[set_indices] == width)
        for batch in np.array_split(
            rows, min(len(rows), 1 + len(rows) * folded.size // _COMPARISON_BATCH_WORDS)
        ):
            pairs = np.ix_(set_indices[batch], set_indices)
            mask[pairs] &= (
                np.bitwise_count(folded[batch, None] ^ folded).sum(axis=2)
                <= max_diff[pairs]
            )
    return mask & mask.T
