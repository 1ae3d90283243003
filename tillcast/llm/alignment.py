"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1

# Each cell packs the score in its high bits and the alignment's start column in its low bits, so one max tracks both.
_SCORE_SHIFT = 16


class Alignments(NamedTuple):
    """The best score for each pair and the corresponding word span [start, end) in the passage."""

    score: np.ndarray
    start: np.ndarray
    end: np.ndarray


def pad_sequences(sequences: list[np.ndarray], pad_value: int) -> np.ndarray:
    """Stack sequences as matrix columns, padded to the length of the longest."""
    matrix = np.full((max(map(len, sequences)), len(sequences)), pad_value, np.int64)
    for column, sequence in enumerate(sequences):
        matrix[: len(sequence), column] = sequence
    return matrix


def smith_waterman(queries: list[np.ndarray], passages: list[np.ndarray]) -> Alignments:
    """Align each query with its passage. Words are 32-bit integers, and sequences must be under 10,000 words.

    The scoring matrix is filled one query word at a time, vectorized over all pairs and passage words. The gap
    penalty is linear, so gaps along a row reduce to a cumulative maximum.
    """
    query_words = pad_sequences(queries, 1 << 40)
    passage_words = pad_sequences(passages, 1 << 41)
    columns = np.arange(len(passage_words) + 1, dtype=np.int32)[:, None]
    match, mismatch, gap = (
        np.int32(score << _SCORE_SHIFT)
        for score in (MATCH_SCORE, MISMATCH_SCORE, GAP_SCORE)
    )
    initial_row = np.repeat(columns, len(queries), axis=1)
    row, best = initial_row, initial_row.copy()
    for word in query_words:
        candidates = np.maximum(initial_row, row + gap)
        np.maximum(
            candidates[1:],
            row[:-1] + np.where(passage_words == word, match, mismatch),
            out=candidates[1:],
        )
        row = np.maximum.accumulate(candidates - columns * gap, axis=0) + columns * gap
        np.maximum(best, row, out=best)
    end = (best >> _SCORE_SHIFT).argmax(axis=0)
    score, start = np.divmod(best[end, np.arange(len(queries))], 1 << _SCORE_SHIFT)
    return Alignments(score, start, end)
