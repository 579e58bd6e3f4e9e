"""Longest-previous-factor arrays from a suffix array (Crochemore and Ilie, IPL 2008)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def longest_previous_factors(
    content: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with any earlier suffix, capped at ``depth``.

    ``starts`` lists the suffix offsets in ``content``; each suffix must have at least ``depth`` bytes.
    In the suffix array, a suffix's best earlier match is at its previous or next smaller position.
    """
    prefixes = sliding_window_view(content, depth)[starts]
    order = np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")
    prefixes = prefixes[order]
    mismatches = np.ones((len(order) - 1, depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[:, :depth])
    adjacent_lcp = mismatches.argmax(axis=1)

    factors = np.empty(len(order), np.intp)
    previous_lcp = _match_with_previous_smaller(order, adjacent_lcp)
    next_lcp = _match_with_previous_smaller(order[::-1], adjacent_lcp[::-1])[::-1]
    factors[order] = np.maximum(previous_lcp, next_lcp)
    return factors


def _match_with_previous_smaller(
    positions: np.ndarray, adjacent_lcp: np.ndarray
) -> np.ndarray:
    """Return each suffix's LCP length with the nearest preceding suffix that has a smaller position.

    ``adjacent_lcp`` holds the LCP lengths of adjacent suffixes. Vectorised pointer jumping tracks the
    minimum LCP along each path until it reaches a smaller position or the LCP drops to zero.
    """
    pointer = np.arange(len(positions)) - 1
    lcp = np.concatenate(([0], adjacent_lcp))
    active = np.arange(len(positions))
    while len(
        active := active[
            (lcp[active] > 0) & (positions[pointer[active]] > positions[active])
        ]
    ):
        skipped = pointer[active]
        lcp[active], pointer[active] = (
            np.minimum(lcp[active], lcp[skipped]),
            pointer[skipped],
        )
    return lcp
