"""Local alignment of two word sequences (Smith and Waterman, J. Mol. Biol. 1981)."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The best alignment score and its word span ``[start, end)`` in the passage."""

    score: int
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment, using memory linear in the passage length."""
    score, query_end, passage_end = _find_best_cell(query, passage)
    _, _, span_length = _find_best_cell(
        query[:query_end][::-1], passage[:passage_end][::-1]
    )
    return Alignment(score, passage_end - span_length, passage_end)


def _find_best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the maximum of the scoring matrix and the row and column of its first occurrence."""
    best = (0, 0, 0)
    row = np.zeros(len(passage) + 1, np.int64)
    gap_penalties = GAP * np.arange(len(row))
    for row_index, word in enumerate(query, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        # With a linear gap penalty, scoring horizontal gaps reduces to a running maximum.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        column_index = int(row.argmax())
        if row[column_index] > best[0]:
            best = (int(row[column_index]), row_index, column_index)
    return best
