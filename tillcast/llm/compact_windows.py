"""Compact windows: group all passages of a text by min-hash without enumerating them.

For a given hash function, the tokens of a text form a Cartesian tree with the minimum at the root. The subtree of
the token at `centre` spans the tokens from `left` to `right`, and every passage in that span that contains the
centre has it as its min-hash (Feng and Deng, "Allign", 2021). Only subtrees at least as wide as a passage are needed,
about 2n / width of them (Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale", 2023).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tillcast.llm.arrays import (
    mix64,
    odd_multipliers,
    offsets_of,
    concat_ranges,
    run_start_mask,
)

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class CompactWindows(NamedTuple):
    """Subtree spans in text order, as inclusive positions in the concatenated tokens of several texts."""

    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray

    def passage_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last start position of each window's passages of `width` tokens."""
        return np.maximum(self.left, self.centre - width + 1), np.minimum(
            self.centre, self.right - width + 1
        )


class SignatureRuns(NamedTuple):
    """Runs of passages, starting from `first` to `last`, that share a `signature` and contain the token at `centre`."""

    signature: np.ndarray
    centre: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _sliding_minima(keys: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return keys


def _count_preceding_larger(keys: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Count the consecutive larger keys before each key, up to `limits`, using a sparse table of range minima."""
    sparse_table = [keys]
    for level in range(int(limits.max()).bit_length() - 1):
        step, previous = 1 << level, sparse_table[-1]
        sparse_table.append(
            np.concatenate(
                [previous[:step], np.minimum(previous[step:], previous[:-step])]
            )
        )
    prev_idx = np.arange(len(keys)) - 1
    counts = np.zeros(len(keys), np.int64)
    for level, minima in reversed(list(enumerate(sparse_table))):
        counts += (
            (counts + (1 << level) <= limits) & (minima[prev_idx - counts] > keys)
        ) * (1 << level)
    return counts


def _find_subtrees(keys: np.ndarray, offsets: np.ndarray) -> CompactWindows:
    """Return the subtree spans of the nodes that are at least as wide as a passage.

    Each span is bounded by the nearest smaller tokens, which are ancestors and therefore also in `keys`.
    """
    centre = (keys & _LOW_32_BITS_MASK).astype(np.int64)
    node = np.arange(len(keys))
    text_idx = np.searchsorted(offsets, centre, "right") - 1
    node_offsets = np.searchsorted(centre, offsets)
    max_left = node - node_offsets[text_idx]
    max_right = node_offsets[text_idx + 1] - node - 1
    n_left = _count_preceding_larger(keys, max_left)
    n_right = _count_preceding_larger(keys[::-1], max_right[::-1])[::-1]
    left = np.where(
        n_left == max_left, offsets[text_idx], centre[node - n_left - 1] + 1
    )
    right = (
        np.where(
            n_right == max_right,
            offsets[text_idx + 1],
            centre.take(node + n_right + 1, mode="clip"),
        )
        - 1
    )
    return CompactWindows(left, centre, right)


def generate_compact_windows(
    tokens: np.ndarray, counts: np.ndarray, width: int, n_hashes: int
) -> Iterator[CompactWindows]:
    """Yield the subtrees of at least `width` tokens for each hash function. Every text must be at least that long.

    Ties go to the leftmost token. A subtree is wide enough if and only if its root is the minimum of some passage.
    """
    offsets = offsets_of(counts)
    positions = np.arange(len(tokens), dtype=np.uint64)
    is_valid_start = np.ones(len(tokens), bool)
    is_valid_start[
        concat_ranges(offsets[1:] - width + 1, np.full(len(counts), width - 1))
    ] = False
    for multiplier in odd_multipliers(n_hashes):
        minima = _sliding_minima(
            (tokens * multiplier) & ~_LOW_32_BITS_MASK | positions, width
        )
        is_run_start = run_start_mask(minima)
        is_run_start[offsets[:-1]] = True
        yield _find_subtrees(
            minima[is_run_start & is_valid_start[: len(minima)]], offsets
        )


def join_windows(
    tokens: np.ndarray,
    windows_per_hash: Sequence[CompactWindows],
    width: int,
    band: int,
) -> SignatureRuns:
    """Interval-join the windows of several hash functions into runs of passages that share all their min-hashes."""
    start_ranges = [windows.passage_starts(width) for windows in windows_per_hash]
    first = np.sort(np.concatenate([first_starts for first_starts, _ in start_ranges]))
    first = first[run_start_mask(first)]
    signature = np.full(len(first), band, np.uint64)
    last = np.full(len(first), len(tokens))
    for windows, (first_starts, last_starts) in zip(windows_per_hash, start_ranges):
        window_idx = np.searchsorted(first_starts, first, "right") - 1
        centre = windows.centre[window_idx]
        last = np.minimum(last, last_starts[window_idx])
        signature = mix64(signature + tokens[centre])
    return SignatureRuns(signature.view(np.int64), centre, first, last)
